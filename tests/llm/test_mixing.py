"""Tests for raking (iterative proportional fitting) and mixture sampling."""

import random

import pytest

from starload.llm.mixing import (
    DEFAULT_TARGETS,
    RakingConfig,
    TemperatureTarget,
    mix_documents,
    build_mixture_report,
    profile_documents,
)
from tests.llm.corpora import (
    make_documents_df,
    make_texts_by_id,
    generate_text,
    words_of,
)
from tests.support import to_multiset, create_df

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic long, n_tokens long"


def test_raking_matches_hand_computed_example(any_spark):
    """Raking preserves the odds ratio of 4, so equal marginals require a 2:1:1:2 token ratio."""
    token_counts = {("a", "x"): 400, ("a", "y"): 100, ("b", "x"): 200, ("b", "y"): 200}
    rows = [
        (doc_id, *cell, 0, token_counts[cell])
        for doc_id, cell in enumerate(token_counts, start=1)
    ]
    targets = {"source": TemperatureTarget(0), "lang": {"x": 5, "y": 5}}
    mixture = mix_documents(
        create_df(any_spark, PROFILE_SCHEMA, rows), targets, RakingConfig(1 / 3, 1e-3)
    )
    probabilities = dict(mixture.select("doc_id", "probability").collect())
    assert probabilities == pytest.approx({1: 0.25, 2: 0.5, 3: 0.25, 4: 0.5}, abs=1e-3)


def test_expected_and_sampled_shares_meet_targets_regardless_of_partitioning(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "web", "books", None, "spam"])
        lang = rng.choice(["en", "en", "de"] if source == "web" else ["en", "de", "fr"])
        rows.append(
            (doc_id, source, lang, rng.choice([0, 1, 1, 2]), rng.randrange(200))
        )
    targets = {
        "source": {"web": 2, "books": 1, None: 1, "absent": 9},
        "lang": TemperatureTarget(0.5),
        "topic": {"0": 1, "1": 1, "2": 1},
    }
    profiles = create_df(spark, PROFILE_SCHEMA, rows)
    mixture = mix_documents(profiles, targets, RakingConfig(token_share=0.3))
    report = build_mixture_report(mixture, targets).collect()
    source_targets = {
        row.label: row.target for row in report if row.dimension == "source"
    }
    assert source_targets == {"web": 0.5, "books": 0.25, None: 0.25, "spam": 0}
    for row in report:
        assert row.expected == pytest.approx(row.target, abs=1e-4)
        assert row.drawn == pytest.approx(row.target, abs=0.02)
    repartitioned = mix_documents(
        profiles.repartition(7), targets, RakingConfig(token_share=0.3)
    )
    assert to_multiset(repartitioned.select("doc_id", "selected")) == to_multiset(
        mixture.select("doc_id", "selected")
    )


def test_label_with_too_few_tokens_is_fully_sampled(spark):
    rows = [
        (1, "large", None, 0, 990),
        (2, "small", None, 0, 10),
        (3, "small", None, 0, None),
    ]
    mixture = mix_documents(
        create_df(spark, PROFILE_SCHEMA, rows), {"source": TemperatureTarget(0)}
    )
    probabilities = dict(mixture.select("doc_id", "probability").collect())
    assert probabilities == pytest.approx({1: 250 / 990, 2: 1, 3: 0})


def test_profiles_count_all_tokens_and_assign_same_topic_to_same_vocabulary(spark):
    words = generate_text(1, 50).split()
    texts = make_texts_by_id(
        [" ".join(words), " ".join(words[::-1] * 1000).upper(), generate_text(2, 5)]
    )
    profiles = profile_documents(make_documents_df(spark, texts))
    rows = {
        row.doc_id: row for row in mix_documents(profiles, DEFAULT_TARGETS).collect()
    }
    for doc_id, text in texts.items():
        assert rows[doc_id].n_tokens == len(words_of(text))
        assert (rows[doc_id].probability > 0) == bool(words_of(text))
    assert len(rows) == len(texts) and rows[-2].topic == rows[-1].topic


def test_empty_input_returns_empty_mixture(spark):
    assert mix_documents(
        profile_documents(make_documents_df(spark, {})), DEFAULT_TARGETS
    ).isEmpty()
