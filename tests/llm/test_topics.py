"""Tests for topic modeling, using synthetic documents with known subjects."""

import random
from collections import Counter

import pytest

from starload.llm.mixing import (
    DEFAULT_TARGETS,
    RakingConfig,
    mix_documents,
    build_mixture_report,
    profile_documents,
)
from starload.llm.topics import TopicModel
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_texts_by_id,
    generate_text,
)
from tests.support import to_multiset, create_df

LANGUAGES = ("en", "en", "de", None)
SUBJECTS = (0, 0, 0, 1, 1, 2, 3)


def get_language_and_subject(doc_id: int) -> tuple[str | None, int]:
    return LANGUAGES[doc_id % len(LANGUAGES)], SUBJECTS[doc_id % len(SUBJECTS)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate documents that mix language-wide, subject-specific and document-specific words."""
    rng, documents = random.Random(4), []
    for doc_id in range(840):
        lang, subject = get_language_and_subject(doc_id)
        seed = 10_000 + 10 * LANGUAGES.index(lang)
        common_words = generate_text(seed, 40).split()
        subject_words = generate_text(seed + 1 + subject, 80).split()
        words = [
            *rng.choices(common_words, k=90),
            *rng.choices(subject_words, k=50),
            generate_text(doc_id, 40),
        ]
        documents.append((doc_id, " ".join(words), lang, rng.choice("aab"), None))
    return documents


@pytest.fixture(scope="module")
def profiles(spark, rows):
    return profile_documents(create_df(spark, DOCUMENTS_SCHEMA, rows))


def test_topic_purity_is_high_within_languages(profiles):
    counts = Counter(
        (row.topic, *get_language_and_subject(row.doc_id)) for row in profiles.collect()
    )
    top_subject_counts = {
        (topic, lang): count for (topic, lang, _), count in counts.most_common()[::-1]
    }
    assert sum(top_subject_counts.values()) >= 0.9 * counts.total()


def test_mixture_targets_remain_feasible_with_learned_topics(profiles):
    mixture = mix_documents(profiles, DEFAULT_TARGETS, RakingConfig(token_share=0.3))
    for row in build_mixture_report(mixture, DEFAULT_TARGETS).collect():
        assert row.expected == pytest.approx(row.target, abs=1e-3)


def test_topics_are_independent_of_partitioning_and_row_order(
    large_spark, rows, profiles
):
    docs_df = create_df(large_spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(7)
    assert to_multiset(profile_documents(docs_df)) == to_multiset(profiles)


def test_duplicate_and_empty_texts_get_topic_0(spark):
    docs_df = make_documents_df(spark, make_texts_by_id([generate_text(1, 30)] * 4))
    assert to_multiset(profile_documents(docs_df).select("topic")) == {(0,): 7}


def test_model_rejects_zero_topics():
    with pytest.raises(ValueError, match="not usable"):
        TopicModel(topics=0)
