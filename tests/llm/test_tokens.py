"""Tests that token hashes are equal if and only if the tokens are equal."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starload.llm.tokens import KarpRabin, hash_words
from tests.llm.corpora import words_of

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\0", "é", "\xa0", "1234567", " ", "\n", "\x0b"]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1))
def test_hash_equality_matches_word_equality_at_any_length(texts):
    hashed = hash_words(pa.array(["cut off", *texts]).slice(1))
    assert hashed.lengths.tolist() == [len(words_of(text)) for text in texts]
    words = words_of(" ".join(texts))
    hashes = hashed.values.tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(*[st.lists(st.integers(0, 2**64 - 1), max_size=5)] * 3)
def test_shifted_span_hashes_sum_to_hash_of_concatenation(prefix, gap, suffix):
    full_hasher, concat_hasher = (
        KarpRabin(np.array(tokens, np.uint64))
        for tokens in (prefix + gap + suffix, prefix + suffix)
    )
    starts, stops = np.array(
        [[0, len(prefix + gap)], [len(prefix), len(prefix + gap + suffix)]]
    )
    span_hashes = full_hasher.of(starts, stops, np.array([0, len(prefix)]))
    assert (
        span_hashes.sum()
        == concat_hasher.of(np.array([0]), np.array([len(prefix + suffix)]))[0]
    )
