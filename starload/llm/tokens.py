"""Texts as arrays of 64-bit token hashes, for the steps that run on Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2**21
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about two megabytes of ``text``, which bounds a task's memory."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        _, starts, sizes = np.unique(
            ends // _SLICE_BYTES, return_index=True, return_counts=True
        )
        for start, size in zip(starts, sizes):
            yield batch.slice(start, size)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit words in which every bit affects all others (SplitMix64)."""
    values = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class KarpRabin:
    """Running polynomial sums over tokens, from which the hash of any stretch follows at once."""

    def __init__(self, tokens: np.ndarray):
        self._powers = _powers(_HASH_BASE, len(tokens) + 1)
        self._inverse_powers = _powers(_HASH_BASE_INVERSE, len(tokens) + 1)
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * self._powers[:-1], out=self._sums[1:])

    def of(
        self, start: np.ndarray, stop: np.ndarray, moved_to: np.ndarray | int = 0
    ) -> np.ndarray:
        """The hashes of ``tokens[start:stop]``.

        Pieces that are ``moved_to`` consecutive places add up to the hash of their concatenation.
        """
        shift = self._inverse_powers[start] * self._powers[moved_to]
        return (self._sums[stop] - self._sums[start]) * shift


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def window_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """A well-mixed hash of the ``width`` tokens from each position on; fewer near the end."""
    sums = tokens.copy()
    for step, power in enumerate(_powers(_HASH_BASE, width)[1:], start=1):
        sums[:-step] += tokens[step:] * power
    return splitmix64(sums)


@dataclass(frozen=True)
class RaggedArray:
    """Many sequences laid end to end: number ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> Self:
        """Cut ``values`` into consecutive sequences."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:stop] for start, stop in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def only(self, indices: np.ndarray) -> Self:
        """The same sequences with only the values at the ascending ``indices``."""
        return type(self)(self.values[indices], np.searchsorted(indices, self.offsets))

    def owners(self, indices: np.ndarray) -> np.ndarray:
        """The number of the sequence that holds each of ``indices``."""
        return np.searchsorted(self.offsets, indices, side="right") - 1

    def has_room(self, width: int) -> np.ndarray:
        """For each value, whether its sequence has ``width`` values from there on."""
        ends = np.repeat(self.offsets[1:], self.lengths)
        return np.arange(width, len(self.values) + width) <= ends

    def to_arrow(self) -> pa.ListArray:
        """A column of type ``array<long>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def hash_words(
    texts: pa.Array, normalise: Callable[[pa.Array], pa.Array] | None = None
) -> RaggedArray:
    """The words of each text, split at ASCII white space.

    ``normalise`` rewrites the distinct words. Those that it empties are left out.
    """
    pieces = pc.ascii_split_whitespace(texts)
    if normalise:
        encoded = pieces.flatten().dictionary_encode()
        tokens = _hash_strings(normalise(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
    else:
        tokens = _hash_strings(pieces.flatten())
    words = RaggedArray.of_lengths(tokens, pc.list_value_length(pieces).to_numpy())
    return words.only(np.flatnonzero(tokens != _hash_strings(pa.array([""]))))


def _hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Short strings, which is nearly all, are hashed as two 64-bit words without a Python loop."""
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    starts, sizes = bounds[:-1], np.diff(bounds)
    padded = bytes(data or b"") + bytes(8)
    eight_from = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def leading(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    hashes = splitmix64(
        leading(starts, sizes) + sizes.astype(np.uint64) * np.uint64(_HASH_BASE)
    )
    longer = np.flatnonzero(sizes > 8)
    hashes[longer] = splitmix64(
        hashes[longer] ^ leading(starts[longer] + 8, sizes[longer] - 8)
    )
    longest = longer[sizes[longer] > 16]
    spans = zip(bounds[longest].tolist(), bounds[longest + 1].tolist())
    hashes[longest] = np.array(
        [xxhash.xxh3_64_intdigest(padded[a:b]) for a, b in spans], np.uint64
    )
    return hashes


def hash_characters(texts: pa.Array) -> RaggedArray:
    """The code points of each text."""
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), "<u4")
    return RaggedArray.of_lengths(splitmix64(points), pc.utf8_length(texts).to_numpy())


def letters_and_digits(words: pa.Array) -> pa.Array:
    """Words in lower case and without punctuation."""
    return pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL\pN]+", ""))
