"""Tests for document quality metrics and policies, using synthetic low-quality texts."""

import random
import re
from collections import Counter

import pyarrow.parquet
import pytest

from starload.llm.quality import (
    RULE_BITS,
    MINIMAL_POLICY,
    PROSE_POLICY,
    QualityPolicy,
    ablate_rules,
    apply_policy,
    document_quality,
    compute_quality_metrics,
)
from starload.sqltext import load_statement
from tests.llm.corpora import (
    make_documents_df,
    make_texts_by_id,
    generate_text,
    words_of,
)
from tests.support import (
    assert_same_table,
    to_multiset,
    create_df,
    get_query_plan,
    run_sql,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "é😀",
        "#<",
        "\xa0",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u2028",
    ]
    texts = make_texts_by_id(
        [
            *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(40)),
            *(" ".join(rng.choices("ab", k=size)) for size in range(25)),
            generate_text(1, 60_000) + " " + generate_text(1, 1000),
        ]
    )
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = compute_quality_metrics(make_documents_df(spark, texts)).select(
        columns
    )
    assert to_multiset(metrics_df) == to_multiset(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in texts.items()
    )


def test_each_rule_flags_only_its_target_document(spark):
    words = generate_text(2, 40).split()
    cases = {
        "": " ".join(words),
        "too_few_words": generate_text(2, 9),
        "repeated_passages": " ".join(words + words[:8]),
        "repeated_lines": "\nsubscribe today\n".join(words),
        "many_symbols": "$ ".join(words),
        "odd_word_length": " ".join(word * 6 for word in words),
        "few_letters": " ".join(f"{word}12345678" for word in words),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
    }
    result_df = apply_policy(
        compute_quality_metrics(
            make_documents_df(spark, dict(enumerate(cases.values())))
        )
    )
    assert to_multiset(
        result_df.select("doc_id", "failed_rules", "failure_bits", "kept")
    ) == to_multiset(
        (doc_id, rule, RULE_BITS.get(rule, 0), not rule)
        for doc_id, rule in enumerate(cases)
    )


def test_policies_and_ablations_evaluate_rules_from_failure_bitmask(spark):
    too_short_bit = RULE_BITS["too_few_words"]
    uppercase_bit = RULE_BITS["shouting"]
    rows = [
        (0, 50),
        (too_short_bit, 3),
        (uppercase_bit, 20),
        (uppercase_bit, 30),
        (too_short_bit | uppercase_bit, 4),
    ]
    metrics_df = create_df(spark, "failure_bits long, n_words long", rows)
    assert apply_policy(metrics_df, MINIMAL_POLICY).where("kept").count() == 3
    assert to_multiset(
        ablate_rules(metrics_df, [QualityPolicy(7, ("too_few_words", "shouting"))])
    ) == to_multiset(
        [
            (
                7,
                "too_few_words",
                2,
                7,
                1,
                3,
                too_short_bit | uppercase_bit,
                too_short_bit,
            ),
            (7, "shouting", 3, 54, 2, 50, too_short_bit | uppercase_bit, uppercase_bit),
        ]
    )
    with pytest.raises(ValueError, match="unknown rules"):
        QualityPolicy(8, ("too_dull",))


def test_empty_input_produces_empty_metrics(spark):
    metrics_df = compute_quality_metrics(make_documents_df(spark, {}))
    assert metrics_df.isEmpty()
    assert {
        row.failing_docs for row in ablate_rules(metrics_df, [PROSE_POLICY]).collect()
    } == {0}


def test_metrics_plan_has_no_python_udfs(spark, capsys):
    plan = get_query_plan(
        compute_quality_metrics(make_documents_df(spark, {1: "text"})), capsys
    )
    assert not re.search("Python|Arrow|Pandas", plan)


def test_job_matches_reference_sql_and_labels(spark, medium_data):
    result_df = document_quality(spark, medium_data)
    table = pyarrow.parquet.read_table(f"{medium_data}/documents.parquet")
    expected = run_sql(load_statement("document_quality"), medium_data, documents=table)
    assert_same_table(result_df.toArrow(), expected)
    labeled_df = result_df.join(
        spark.read.parquet(f"{medium_data}/labels.parquet"), "doc_id"
    )
    assert labeled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95
