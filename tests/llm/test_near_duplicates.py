"""Tests for near-duplicate grouping against a brute-force, all-pairs reference."""

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from starload.llm.near_duplicates import (
    MinMaxHash,
    _prune_by_overlap_bound,
    find_near_duplicate_groups,
)
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_side_table
from tests.llm.corpora import make_documents_df, make_texts_by_id, generate_text
from tests.support import to_multiset, create_session


def shingles(text: str | None, shingle_size: int) -> set:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size, 0) + 1) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def reference_duplicate_groups(texts: dict, shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i])) for i in texts
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> dict:
    """Return a large cluster with outliers and outlier subclusters, an edit chain, and short texts."""
    rng = random.Random(7)
    base_text = generate_text(1, 120)
    cluster = [apply_random_edits(base_text, rng.randrange(10), rng) for _ in range(60)]
    variants = [apply_random_edits(member, 1, rng) for member in cluster[:25]]
    chain = [generate_text(2, 120)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    long_text = generate_text(3, 50_000)
    short_texts = [
        "One",
        "one ",
        "É",
        "é",
        "a b",
        "A\tB",
        "b a",
        "a b c d e f",
        "a b c d e",
    ]
    other_texts = [
        long_text,
        f"{long_text} more",
        *short_texts,
        *(generate_text(seed, 30) for seed in range(10, 20)),
    ]
    return make_texts_by_id(rng.sample(cluster + variants + chain, 98) + other_texts)


@pytest.mark.parametrize(
    ("session", "settings"),
    [
        ("spark", MinMaxHash()),
        ("spark", MinMaxHash(shingle_words=2)),
        ("spark", MinMaxHash(shingle_words=2, block_documents=40)),
        ("large_spark", MinMaxHash(shingle_words=2, block_documents=3)),
    ],
)
def test_groups_match_all_pairs_reference(request, texts, session, settings):
    groups = find_near_duplicate_groups(
        make_documents_df(request.getfixturevalue(session), texts), settings
    )
    assert to_multiset(groups) == to_multiset(
        reference_duplicate_groups(texts, settings.shingle_words)
    )


def test_min_and_max_hashes_estimate_jaccard_and_bands_collide_at_expected_rate():
    settings = MinMaxHash(shingle_words=1)
    pair_vocabularies = [[f"{pair}-{n}" for n in range(100)] for pair in range(400)]
    left, right = (
        settings.shingle_sets(
            pa.array([" ".join(words[word_slice]) for words in pair_vocabularies])
        )
        for word_slice in (slice(0, 90), slice(10, 100))
    )
    agreement = (settings.signatures(left) == settings.signatures(right)).mean(
        axis=(0, 1)
    )
    assert agreement == pytest.approx([0.8, 0.8], abs=0.01)
    collisions = settings.band_keys(left).values == settings.band_keys(right).values
    assert np.mean(collisions) == pytest.approx(0.8**6, abs=0.015)
    assert settings.miss_probability < 1e-5


@pytest.mark.parametrize(
    "rows", [{}, make_texts_by_id([])], ids=["no-rows", "no-words"]
)
def test_documents_without_words_are_not_grouped(spark, rows):
    assert to_multiset(
        find_near_duplicate_groups(make_documents_df(spark, rows))
    ) == to_multiset((i, 0, i, True) for i in rows)


def test_prunes_shared_template_candidates_without_shingle_join(spark, monkeypatch):
    join_spy = Mock(wraps=lookup_join)
    monkeypatch.setattr("starload.llm.near_duplicates.lookup_join", join_spy)
    # All documents share 16 of 20 shingles. Documents 0 and 1 are identical, as are 2 and 3,
    # which are already in the same component.
    shingle_sets = spark.range(8).selectExpr(
        "id AS doc_id", "100 + 10 * if(id < 4, id div 2, id) AS own"
    )
    shingle_sets = shingle_sets.selectExpr(
        "doc_id", "sequence(1L, 16L) || sequence(own, own + 3) AS shingles"
    )
    members = spark.range(8).selectExpr(
        "array(2L, NULL) AS star",
        "id AS doc_id",
        "20L AS n_shingles",
        "if(id = 3, 2, id) AS component",
        "id NOT IN (2, 3) AS is_stray",
    )
    assert to_multiset(
        _prune_by_overlap_bound(members, shingle_sets, 80).select("doc_id")
    ) == to_multiset([(0,), (1,)])
    assert not any("shingle" in call.args[2] for call in join_spy.call_args_list)


def max_output_rows(plan) -> int:
    """Return the maximum output row count of any node in an executed plan."""
    metric = plan.metrics().get("numOutputRows")
    children = plan.children()
    child_maxima = [
        max_output_rows(children.apply(index)) for index in range(children.size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_maxima])


def test_common_shingles_are_not_exploded_per_near_duplicate(spark, monkeypatch):
    materialize_spy = Mock(wraps=materialize_side_table)
    monkeypatch.setattr(
        "starload.llm.near_duplicates.materialize_side_table", materialize_spy
    )
    doc_ids = create_session(spark, {"spark.sql.adaptive.enabled": "false"}).range(300)
    # All documents share 200 shingles, and each has one unique shingle.
    shingle_sets = doc_ids.selectExpr(
        "id AS doc_id", "sequence(1L, 200L) || array(1000 + id) AS shingles"
    )
    members = doc_ids.selectExpr(
        "array(0L, NULL) AS star",
        "id AS doc_id",
        "201L AS n_shingles",
        "if(id < 290, 0, id) AS component",
        "id >= 290 AS is_stray",
    )
    assert _prune_by_overlap_bound(members, shingle_sets, 80).count() == 300
    side_table = materialize_spy.call_args.args[0]
    assert len(side_table.collect()) == 300
    assert max_output_rows(side_table._jdf.queryExecution().executedPlan()) == 200 + 300
