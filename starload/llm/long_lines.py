"""Near-duplicate search for long lines using q-gram prefix filtering.

Given ``k + 1`` non-overlapping q-grams of a line, any ``k`` edits leave at least one intact. Each
line ranks its q-grams in the same global order and selects a prefix containing ``k + 1``
non-overlapping ones. The prefixes of two neighbours then share a q-gram (Xiao, Wang and Lin,
VLDB 2008).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starload.llm.tokens import RaggedArray, window_hashes
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_side_table

_RANK_BITS = 5
_PARITY_WORD_COUNT = 8
# Maximum number of early candidate lines per q-gram in each pass; None means all remaining ones.
_CANDIDATES_PER_PASS = (1, 32, None)


def hash_qgrams(lines: RaggedArray, width: int) -> RaggedArray:
    """Hash every q-gram of ``width`` tokens in each line."""
    hashes = RaggedArray(window_hashes(lines.values, width), lines.offsets)
    return hashes.only(np.flatnonzero(lines.has_room(width)))


def compute_parity_signatures(lines: RaggedArray) -> RaggedArray:
    """Compute a fixed-size bit signature per line, where each token's hash selects a bit to flip.

    Tokens common to two lines cancel out when their signatures are XORed, however many there are.
    """
    sizes = np.full(len(lines.lengths), _PARITY_WORD_COUNT)
    signatures = RaggedArray.of_lengths(np.zeros(sizes.sum(), np.uint64), sizes)
    word, bit = np.divmod(
        lines.values % np.uint64(64 * _PARITY_WORD_COUNT), np.uint64(64)
    )
    word_indices = np.repeat(signatures.offsets[:-1], lines.lengths) + word.astype(
        np.int64
    )
    np.bitwise_xor.at(signatures.values, word_indices, np.uint64(1) << bit)
    return signatures


def select_prefix_qgrams(
    lines: RaggedArray, width: int, required_counts: np.ndarray
) -> RaggedArray:
    """Select a prefix for each line that contains ``required_counts`` non-overlapping q-grams.

    Q-grams are ranked by content. Those centred on their minimum token hash rarely overlap, so
    they rank first.
    """
    tokens = lines.values
    hashes = window_hashes(lines.values, width)
    padded = np.concatenate([tokens, np.zeros(width, np.uint64)])
    is_off_centre = np.zeros(len(tokens), bool)
    for step in range(width):
        is_off_centre |= (
            padded[step:][: len(tokens)] < padded[width // 2 :][: len(tokens)]
        )
    ranks = (hashes >> np.uint64(64 - _RANK_BITS)).astype(np.int16)
    ranks += is_off_centre.astype(np.int16) << _RANK_BITS
    starts = np.flatnonzero(
        lines.has_room(width) & np.repeat(required_counts > 0, lines.lengths)
    )
    prefix_mask = _compute_prefix_mask(
        RaggedArray(ranks, lines.offsets).only(starts), starts, width, required_counts
    )
    return RaggedArray(hashes, lines.offsets).only(starts[prefix_mask])


def select_rarest_qgrams(lines: DataFrame, width: int) -> DataFrame:
    """Select each line's rarest q-grams, keeping only those that also occur elsewhere.

    ``lines`` has ``place``, ``length``, ``pieces`` (all q-grams) and ``needed`` (the required
    number of non-overlapping q-grams). Returns ``place``, ``length`` and ``piece``. A line with
    enough unique text produces no rows, even if it quotes a very common passage.
    """

    def select_prefix(
        shared_qgrams: pa.Array, counts: pa.Array, required_counts: pa.Array
    ) -> pa.Array:
        counts = counts.to_numpy()
        ranks = RaggedArray.of_lengths(np.zeros(counts.sum(), np.int64), counts)
        entries = shared_qgrams.flatten()
        sizes = pc.list_value_length(shared_qgrams).to_numpy()
        qgrams = RaggedArray.of_lengths(entries.field("piece").to_numpy(), sizes)
        starts = (
            np.repeat(ranks.offsets[:-1], sizes) + entries.field("start").to_numpy()
        )
        ranks.values[starts] = (
            1 + np.arange(len(starts)) - np.repeat(qgrams.offsets[:-1], sizes)
        )
        prefix_mask = _compute_prefix_mask(
            ranks, np.arange(len(ranks.values)), width, required_counts.to_numpy()
        )
        return qgrams.only(np.flatnonzero(prefix_mask[starts])).to_arrow()

    line_cols = ("place", "length", "needed")
    qgrams = lines.select(*line_cols, posexplode("pieces").alias("start", "piece"))
    counts = materialize_side_table(qgrams.groupBy("piece").count().filter("count > 1"))
    by_frequency = sort_array(collect_list(struct("count", "piece", "start")))
    ranked = (
        lookup_join(qgrams, counts, ["piece"])
        .groupBy(*line_cols)
        .agg(by_frequency.alias("shared"))
    )
    prefix = arrow_udf(select_prefix, "array<long>")(
        "shared", col("length") - width + 1, "needed"
    )
    return ranked.select(
        "place", "length", explode(array_distinct(prefix)).alias("piece")
    )


def find_earlier_neighbours(
    qgrams: DataFrame,
    signatures: DataFrame,
    edits_at: Callable[[Column], Column],
    verify: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Yield each pass's matches among lines sharing a q-gram, covering each line's earliest match.

    A line leaves the search only when no unchecked candidate precedes its best match so far. A
    cluster of near duplicates is thus resolved by its earliest members, avoiding an all-pairs
    comparison. Pairs that only share a passage are pruned by their parity ``signatures``, without
    reading their text.
    """
    probes = qgrams.withColumn("best", col("place"))
    candidates = alias_as_earlier(qgrams)
    for limit in _CANDIDATES_PER_PASS:
        if probes.isEmpty():
            return
        if limit != 1:
            candidates = lookup_join(
                candidates, probes.select("piece").distinct(), ["piece"], "left_semi"
            )
        pass_candidates = candidates
        if limit:
            buckets = candidates.groupBy("piece", pmod(xxhash64("earlier"), lit(limit)))
            earliest_per_bucket = buckets.agg(
                F.min(struct("earlier", "earlier_length")).alias("first")
            )
            pass_candidates = materialize_side_table(
                earliest_per_bucket.select("piece", "first.*")
            )
        if limit == 1:
            pairs = lookup_join(
                probes, pass_candidates, ["piece"], where=expr("earlier < best")
            )
        else:
            pairs = _find_candidate_pairs(probes, pass_candidates, signatures, edits_at)
        matches = materialize_side_table(verify(pairs))
        yield matches
        if limit:
            candidates = materialize_side_table(
                candidates.join(pass_candidates, ["piece", "earlier"], "left_anti")
            )
            next_candidates = candidates.groupBy("piece").agg(
                F.min("earlier").alias("next")
            )
            probes = probes.join(matches, "place", "left").select(
                *qgrams.columns, coalesce("earlier", "best").alias("best")
            )
            probes = materialize_side_table(
                lookup_join(
                    probes,
                    next_candidates,
                    ["piece"],
                    "left_semi",
                    where=expr("next < best"),
                )
            )


def _find_candidate_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    signatures: DataFrame,
    edits_at: Callable[[Column], Column],
) -> DataFrame:
    """Join probe lines to earlier candidates on q-gram, applying length and parity filters.

    A substitution flips at most two signature bits. An insertion or deletion flips one bit and
    changes the length by one.
    """
    max_edits = edits_at(least("length", "earlier_length"))
    length_diff = expr("abs(length - earlier_length)")
    hamming_distance = sum(
        expr(f"bit_count(parity[{word}] ^ earlier_parity[{word}])")
        for word in range(_PARITY_WORD_COUNT)
    )
    join_condition = (
        expr("earlier < best")
        & (length_diff <= max_edits)
        & (hamming_distance + length_diff <= 2 * max_edits)
    )
    candidates = candidates.join(
        signatures.toDF("earlier", "earlier_parity").hint("merge"), "earlier"
    )
    probes = probes.join(signatures.hint("merge"), "place")
    return lookup_join(
        probes, materialize_side_table(candidates), ["piece"], where=join_condition
    )


def alias_as_earlier(qgrams: DataFrame) -> DataFrame:
    """Alias the position and length columns for the earlier side of a q-gram self-join."""
    return qgrams.selectExpr("piece", "place AS earlier", "length AS earlier_length")


def _compute_prefix_mask(
    ranks: RaggedArray, starts: np.ndarray, width: int, required_counts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of each line's prefix q-grams.

    Binary-searches for the lowest rank cutoff with ``required_counts`` non-overlapping q-grams.
    """
    low = np.zeros(len(required_counts), ranks.values.dtype)
    high = np.full_like(low, ranks.values.max(initial=0))
    while (low < high).any():
        mid = (low + high) // 2
        selected = np.flatnonzero(ranks.values <= np.repeat(mid, ranks.lengths))
        offsets = np.searchsorted(selected, ranks.offsets)
        positions = starts[selected]
        next_disjoint = np.arange(1, len(positions) + 1)
        for step in range(1, width):
            next_disjoint[:-step] += positions[step:] < positions[:-step] + width
        cursors = offsets[:-1].copy()
        ends = offsets[1:]
        remaining = required_counts * (low < high)
        active = np.arange(len(required_counts))
        while len(
            active := active[(remaining[active] > 0) & (cursors[active] < ends[active])]
        ):
            remaining[active] -= 1
            cursors[active] = next_disjoint[cursors[active]]
        low = np.where(remaining, mid + 1, low)
        high = np.where(remaining, high, mid)
    return ranks.values <= np.repeat(high, ranks.lengths)
