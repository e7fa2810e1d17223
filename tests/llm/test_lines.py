"""Tests for line deduplication against a brute-force, all-pairs reference."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.lines import (
    EditDistanceBound,
    _get_candidate_texts,
    _verified,
    edit_distance,
    remove_lines,
    repeated_lines,
)
from tests.llm.corpora import (
    make_documents_df,
    make_texts_by_id,
    generate_text,
    words_of,
)
from tests.support import to_multiset


def levenshtein(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def reference_duplicate_lines(texts: dict, bound: EditDistanceBound) -> list[tuple]:
    tokenize = words_of if bound.unit == "word" else list
    lines = [
        ((doc_id, line_number), tokenize(line))
        for doc_id, text in sorted(texts.items())
        for line_number, line in enumerate((text or "").split("\n"))
        if words_of(line)
    ]
    duplicates = []
    for index, (position, tokens) in enumerate(lines):
        matches = [
            (distance > 0, earlier_position, distance)
            for earlier_position, earlier_tokens in lines[:index]
            if (distance := levenshtein(tokens, earlier_tokens))
            <= bound.edits * (min(len(tokens), len(earlier_tokens)) >= bound.min_tokens)
        ]
        if matches:
            duplicates.append((*position, *min(matches)[1:]))
    return duplicates


@given(*[st.lists(st.integers(0, 2), max_size=7)] * 2, st.integers(0, 3))
def test_edit_distance_is_exact_within_bound(left, right, max_edits):
    actual = edit_distance(np.array(left), np.array(right), max_edits)
    assert actual == min(levenshtein(left, right), max_edits + 1)


@pytest.mark.parametrize(
    ("session", "bound"),
    [
        ("spark", EditDistanceBound()),
        ("large_spark", EditDistanceBound(edits=2, min_tokens=4)),
        ("spark", EditDistanceBound(unit="character", min_tokens=9)),
    ],
)
def test_duplicates_match_all_pairs_reference(request, session, bound):
    rng = random.Random(5)

    def generate_line() -> str:
        return " ".join(rng.choices(["a", "b", "é", "a "], k=rng.randrange(10)))

    texts = make_texts_by_id(
        "\n".join(generate_line() for _ in range(6)) for _ in range(35)
    )
    expected = reference_duplicate_lines(texts, bound)
    assert {distance for *_, distance in expected} == set(range(bound.edits + 1))
    docs = make_documents_df(request.getfixturevalue(session), texts)
    assert to_multiset(repeated_lines(docs, bound)) == to_multiset(expected)


def test_keeps_first_occurrence_for_long_lines_and_large_clusters(spark):
    long_line = generate_text(6, 30_000)
    cluster = [f"posted on day {day} by the editor" for day in range(3000)]
    texts = {
        1: f"{long_line} end\n\n  kept   as written \n",
        2: f"{long_line} finish\nkept as written\n\nits own",
        3: "\n".join(cluster),
        4: f"{cluster[7]}\n",
        5: None,
        6: "",
    }
    docs = make_documents_df(spark, texts)
    assert to_multiset(
        remove_lines(docs, repeated_lines(docs), carry=["lang"])
    ) == to_multiset(
        [
            (1, texts[1], "en", 0, 0, False),
            (2, "\nits own", None, 1, 1, False),
            (3, cluster[0], "en", 0, 2999, False),
            (4, "", None, 1, 0, True),
            (5, None, "en", 0, 0, False),
            (6, "", None, 0, 0, False),
        ]
    )


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    """Return a copy of the words with random deletions, insertions and substitutions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        n_removed, n_added = rng.choice([(1, 0), (0, 1), (1, 1)])
        words[index : index + n_removed] = [f"typo{rng.randrange(3)}"] * n_added
    return words


def test_removes_all_lines_of_near_duplicate_with_multiple_edits_per_line(spark):
    rng = random.Random(1)
    lines = [generate_text(size, size).split() for size in (25, 60, 130, 147, 3000)]
    edited_lines = [apply_random_edits(words, len(words) // 12, rng) for words in lines]
    texts = {
        1: "\n".join(map(" ".join, lines)),
        2: "\n".join(map(" ".join, edited_lines)),
    }
    docs = make_documents_df(spark, texts)
    assert to_multiset(remove_lines(docs, repeated_lines(docs))) == to_multiset(
        [(1, texts[1], 0, 0, False), (2, "", 0, 5, True)]
    )


def test_length_scaled_bound_matches_all_pairs_reference(any_spark):
    rng = random.Random(2)
    cluster_specs = [
        (19, 15),
        (21, 25),
        (31, 90),
        (50, 12),
        *((n_words, 3) for n_words in range(22, 45)),
    ]
    lines = [
        apply_random_edits(
            generate_text(seed, n_words).split(), rng.randint(1, n_words // 10 + 1), rng
        )
        for seed, (n_words, n_lines) in enumerate(cluster_specs)
        for _ in range(n_lines)
    ]
    lines += [
        f"{generate_text(99, 30)} {generate_text(100 + n, 1 + n % 7)}".split()
        for n in range(50)
    ]
    lines += [
        apply_random_edits(["over", "again"] * 16, 1 + n % 4, rng) for n in range(20)
    ]
    rng.shuffle(lines)
    expected = []
    for index, words in enumerate(lines):
        matches = [
            (distance > 0, (earlier_index, 0), distance)
            for earlier_index, earlier_words in enumerate(lines[:index])
            if len(set(words) - set(earlier_words))
            <= (max_edits := min(len(words), len(earlier_words)) // 10)
            and (distance := levenshtein(words, earlier_words)) <= max_edits
        ]
        if matches:
            expected.append((index, 0, *min(matches)[1:]))
    assert {distance for *_, distance in expected} >= {1, 2, 3, 4}
    docs = make_documents_df(any_spark, dict(enumerate(map(" ".join, lines))))
    assert to_multiset(repeated_lines(docs)) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, {})
    assert remove_lines(docs, repeated_lines(docs)).isEmpty()


def test_rejects_bound_that_would_match_everything():
    with pytest.raises(ValueError):
        EditDistanceBound(edits=2, min_tokens=2)


def test_shared_passage_does_not_trigger_all_pairs_verification(spark, monkeypatch):
    verify_spy = Mock(wraps=_verified)
    monkeypatch.setattr("starload.llm.lines._verified", verify_spy)
    prefixes = [
        [f"own{doc_id}x{index}" for index in range(12)] for doc_id in range(200)
    ]
    prefixes.append(prefixes[150][:5] + ["other"] * 7)
    texts = {
        doc_id: " ".join([*words, generate_text(7, 60)])
        for doc_id, words in enumerate(prefixes)
    }
    assert to_multiset(repeated_lines(make_documents_df(spark, texts))) == to_multiset(
        [(200, 0, (150, 0), 7)]
    )
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 5 * len(
        texts
    )


def test_shuffles_only_candidate_texts_for_verification(spark):
    lines = spark.range(100).selectExpr(
        "id AS doc_id", "0 AS line", "'a' text", "1 AS length"
    )
    candidates = lines.filter("doc_id IN (5, 9)").selectExpr(
        "struct(doc_id, line) AS place", "struct(2L AS doc_id, line) AS earlier"
    )
    assert to_multiset(
        _get_candidate_texts(candidates, lines).select("place.doc_id")
    ) == to_multiset([(2,), (5,), (9,)])
