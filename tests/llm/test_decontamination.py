"""Tests for greedy string tiling against a brute-force reference. Benchmark items are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.decontamination import (
    TilingConfig,
    find_benchmark_overlaps,
    flag_contaminated,
    greedy_string_tiling,
)
from tests.llm.corpora import (
    make_documents_df,
    make_texts_by_id,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import to_multiset, create_df


def reference_greedy_tiling(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []

    def get_match_length(item_start: int, text_start: int) -> int:
        pairs = [*zip(item[item_start:], text[text_start:]), (0, 1)]
        return next(length for length, (a, b) in enumerate(pairs) if a != b)

    while True:
        matches = [
            (-get_match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        ]
        negated_length, i, j = min(matches, default=(0, 0, 0))
        if (length := -negated_length) < min_match:
            return tiles
        item[i : i + length], text[j : j + length] = ["<item>"] * length, [
            "<text>"
        ] * length
        tiles.append((i, j, length))


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id long, text string", items)
    )


@given(*[st.lists(st.integers(10, 12), max_size=25)] * 2, st.integers(1, 4))
def test_tiles_match_reference_implementation(item, text, min_match):
    tiles = greedy_string_tiling(
        np.array(item, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == reference_greedy_tiling(item, text, min_match)


def test_overlaps_match_all_pairs_reference(any_spark):
    rng = random.Random(8)
    items = [
        (n, " ".join(rng.choices("abcd", k=rng.randrange(2, 16)))) for n in range(12)
    ]
    texts = make_texts_by_id(
        " ".join(rng.choices("abcde", k=rng.randrange(40))) for _ in range(40)
    )
    expected = []
    for doc_id, text in texts.items():
        for item_id, item in items:
            tiles = reference_greedy_tiling(item.split(), words_of(text), 3)
            if 100 * sum(length for *_, length in tiles) >= 60 * len(item.split()):
                expected.append((doc_id, item_id, *tiles))
    docs = make_documents_df(any_spark, texts)
    config = TilingConfig(min_match=3, min_percent=60)
    overlaps = find_benchmark_overlaps(
        docs, create_benchmark_df(any_spark, items), config
    ).collect()
    assert len(expected) > 20
    assert to_multiset(
        (row.doc_id, row.item_id, *row.tiles) for row in overlaps
    ) == to_multiset(expected)


def test_flags_reordered_and_reformatted_items_but_not_common_phrases(spark):
    common_phrase = "which of the following is true"
    first, second, third = (generate_text(seed, 8) for seed in (1, 2, 3))
    item = f"{common_phrase} {first} {second} {third}"
    items = [
        (5, item),
        (4, item),
        (None, generate_text(9, 12)),
        (6, None),
        (7, ""),
        (8, "too short"),
    ]
    texts = {
        1: f"{generate_text(10, 60_000)} {item}",
        2: f"{third}. {generate_text(11, 9)}\n{first.upper()}, -- {generate_text(12, 9)} ({second})",
        3: f"{common_phrase} {generate_text(13, 30)} too short",
        4: generate_text(9, 12),
        5: None,
    }
    docs = make_documents_df(spark, texts)
    assert to_multiset(
        flag_contaminated(
            docs, find_benchmark_overlaps(docs, create_benchmark_df(spark, items))
        )
    ) == to_multiset(
        [
            (1, True, 1, 4, 1.0),
            (2, True, 1, 4, 0.8),
            (3, False, 0, None, 0.0),
            (4, True, 1, None, 1.0),
            (5, False, 0, None, 0.0),
        ]
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [({}, [(1, generate_text(1, 9))]), ({1: generate_text(1, 9)}, [])],
)
def test_empty_corpus_or_benchmark_returns_no_overlaps(spark, texts, items):
    assert find_benchmark_overlaps(
        make_documents_df(spark, texts), create_benchmark_df(spark, items)
    ).isEmpty()
