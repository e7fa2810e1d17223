"""Detect benchmark contamination in documents using greedy string tiling (Wise, 1993).

A seed is a word n-gram of the minimum match length. Documents and benchmark items are joined on
their seeds. Each candidate pair is tiled, longest match first, and reported if the tiles cover
enough of the item. Tiles may appear in any order, so reordered items are also detected.

Full texts are read once and never shuffled: a fixed-size Bloom filter over the benchmark seeds
reduces each document to the few words that could be part of a tile.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    min_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starload.llm.corpus import map_and_materialize, select_document_texts
from starload.llm.tokens import (
    KarpRabin,
    RaggedArray,
    hash_words,
    letters_and_digits,
    split_batches,
    window_hashes,
)
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_side_table
from starload.sources.inputs import read_input

# Maximum number of 64-bit blocks in the Bloom filter (32 MiB).
_MAX_FILTER_CELLS = 2**22
# A seed's low bits select its block. The six bits at each of these offsets select a bit within it.
_BLOOM_PROBE_SHIFTS = (40, 46, 52, 58)
# Sentinels for tiled words. They differ so that no match can span a tiled region.
_TILED_IN_ITEM, _TILED_IN_TEXT = 1, 2
_TILES_TYPE = pa.list_(
    pa.struct(dict.fromkeys(["item_start", "doc_start", "words"], pa.int64()))
)


@dataclass(frozen=True)
class TilingConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Attributes:
        min_match: seed length and minimum tile length, in words.
        min_percent: minimum percentage of the item's words that tiles must cover.
    """

    min_match: int = 5
    min_percent: int = 50

    def __post_init__(self):
        if self.min_match < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(f"not usable settings: {self}")


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: TilingConfig = TilingConfig()
) -> DataFrame:
    """Match documents to the benchmark items (``item_id``, ``text``) they contain.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles``. Each tile has zero-based word
    offsets ``item_start`` and ``doc_start``, and a length ``words``. Case and punctuation are
    ignored. Ties in match length are broken by item offset, then document offset.

    Null texts and texts shorter than a seed never match, and documents of any length are scanned
    in full. Items are deduplicated by text, keeping the smallest id. Null and duplicate document
    ids are handled by ``deduplicate_by_key``.
    """
    unique_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    unique_items = unique_items.dropna(subset="text").withColumn(
        "item", xxhash64("text")
    )
    items = unique_items.select("item", "text").mapInArrow(
        partial(_extract_item_features, settings),
        "item long, item_words array<long>, seeds array<long>",
    )
    items = materialize_side_table(items.join(unique_items.drop("text"), "item"))
    item_seeds = items.select(
        "item",
        size("item_words").alias("size"),
        posexplode("seeds").alias("start", "seed"),
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    excerpts = map_and_materialize(
        select_document_texts(docs),
        partial(_extract_excerpts, settings, seed_filter),
        "doc_id long, doc_words array<long>, places array<long>, seeds array<long>",
    )
    doc_seeds = excerpts.select(
        "doc_id", explode(array_distinct("seeds")).alias("seed")
    )

    prefix_seeds = materialize_side_table(
        _select_prefix_seeds(item_seeds, doc_seeds, settings)
    )
    candidates = (
        lookup_join(doc_seeds, prefix_seeds, ["seed"])
        .select("doc_id", "item")
        .distinct()
    )
    pairs = lookup_join(
        materialize_side_table(candidates), items.drop("seeds"), ["item"]
    )
    pairs = pairs.join(excerpts.drop("seeds"), "doc_id")

    def tile_batch(
        item_words: pa.Array, doc_words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(
                c.to_numpy(zero_copy_only=False)
                for c in (item_words, doc_words, positions)
            )
        )
        return pa.array(
            [_tile_excerpt(*row, settings.min_match) for row in rows], _TILES_TYPE
        )

    tile_udf = arrow_udf(
        tile_batch, "array<struct<item_start long, doc_start long, words long>>"
    )
    tiled = pairs.select(
        *("doc_id", "item_id", size("item_words").alias("size")),
        tile_udf("item_words", "doc_words", "places").alias("tiles"),
    )
    covered_words = expr("aggregate(tiles.words, 0L, (total, words) -> total + words)")
    return (
        materialize_side_table(tiled)
        .filter(100 * covered_words >= settings.min_percent * col("size"))
        .select(
            "doc_id",
            "item_id",
            (covered_words / col("size")).alias("coverage"),
            "tiles",
        )
    )


def flag_contaminated(docs: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Return ``contaminated``, ``n_items`` and the highest-coverage item for each document.

    Coverage ties are broken by the smallest ``item_id``. Clean documents have a null ``item_id``
    and a ``coverage`` of 0.
    """
    top_item = min_by("item_id", struct(-col("coverage"), "item_id"))
    overlap_stats = overlaps.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        top_item.alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    flagged = doc_ids.join(overlap_stats, "doc_id", "left").fillna(
        0, ["n_items", "coverage"]
    )
    is_contaminated = (col("n_items") > 0).alias("contaminated")
    return flagged.select("doc_id", is_contaminated, "n_items", "item_id", "coverage")


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. Saturation adds false positives but never false negatives."""
    n_blocks = min(1 << (4 * item_seeds.count()).bit_length(), _MAX_FILTER_CELLS)
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_PROBE_SHIFTS
    )
    block_masks = item_seeds.groupBy(expr(f"seed & {n_blocks - 1}")).agg(
        expr(f"bit_or({mask})")
    )
    indices, values = (column.to_numpy() for column in block_masks.toArrow().columns)
    blocks = np.zeros(n_blocks, np.int64)
    blocks[indices] = values
    return blocks


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    seeds = seeds.view(np.int64)
    seed_blocks = blocks[seeds & (len(blocks) - 1)]
    indices = np.flatnonzero(seed_blocks)
    for shift in _BLOOM_PROBE_SHIFTS:
        indices = indices[
            seed_blocks[indices] >> (seeds[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _select_prefix_seeds(
    item_seeds: DataFrame, doc_seeds: DataFrame, settings: TilingConfig
) -> DataFrame:
    """Prefix-filter each item's seeds so that any matching document still shares at least one.

    An item's most frequent seeds are dropped while their combined coverage stays below the
    threshold. This stops common phrases from causing a join explosion without losing any match.
    """
    doc_frequencies = doc_seeds.groupBy("seed").agg(count("*").alias("docs"))
    matched = lookup_join(item_seeds, doc_frequencies, ["seed"])
    word_position = explode(sequence("start", col("start") + settings.min_match - 1))
    min_words = ceil(col("size") * settings.min_percent / 100).cast("int")
    cutoffs = (
        matched.withColumn("word", word_position)
        .groupBy("item", "size", "word")
        .agg(F.max("docs").alias("docs"))
        .groupBy("item", "size")
        .agg(
            get(sort_array(collect_list("docs"), asc=False), min_words - 1).alias(
                "cutoff"
            )
        )
    )
    return (
        matched.join(cutoffs, "item")
        .filter("docs <= cutoff")
        .select("seed", "item")
        .distinct()
    )


def _extract_item_features(
    settings: TilingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = hash_words(batch["text"], letters_and_digits)
        ngrams = RaggedArray(
            window_hashes(words.values, settings.min_match), words.offsets
        )
        seeds = ngrams.only(np.flatnonzero(words.has_room(settings.min_match)))
        yield pa.record_batch(
            {
                "item": batch["item"],
                "item_words": words.to_arrow(),
                "seeds": seeds.to_arrow(),
            }
        )


def _extract_excerpts(
    settings: TilingConfig, seed_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate seeds, their words and word positions for documents with a filter hit."""
    for batch in split_batches(batches):
        words = hash_words(batch["text"], letters_and_digits)
        ngrams = RaggedArray(
            window_hashes(words.values, settings.min_match), words.offsets
        )
        starts = _probe_bloom_filter(ngrams.values, seed_filter.value)
        starts = starts[
            starts + settings.min_match <= words.offsets[words.owners(starts) + 1]
        ]
        covered = np.unique(starts[:, None] + np.arange(settings.min_match))
        excerpt = words.only(covered)
        positions = RaggedArray(
            covered - words.offsets[words.owners(covered)], excerpt.offsets
        )
        columns = {
            "doc_id": batch["doc_id"],
            "doc_words": excerpt.to_arrow(),
            "places": positions.to_arrow(),
            "seeds": ngrams.only(starts).to_arrow(),
        }
        yield pa.record_batch(columns).filter(excerpt.lengths > 0)


def _tile_excerpt(
    item: np.ndarray, words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    text, positions = np.insert(words, gaps, _TILED_IN_TEXT), np.insert(
        positions, gaps, -1
    )
    tiles = greedy_string_tiling(item.view(np.uint64), text.view(np.uint64), min_match)
    return [
        (item_start, positions[start], length) for item_start, start, length in tiles
    ]


def greedy_string_tiling(
    item: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Repeatedly mark the longest common run of unmarked words, down to ``min_match`` words.

    Returns (item start, text start, length) tuples in marking order. The search length is halved
    only when no match of that length remains, which avoids enumerating short matches early.
    """
    item, text, tiles = item.copy(), text.copy(), []
    search_length = min(len(item), len(text))
    while search_length >= min_match:
        matches = _find_maximal_matches(item, text, search_length)
        if not matches:
            search_length = (
                max(search_length // 2, min_match) if search_length > min_match else 0
            )
            continue
        max_length = max(length for _, _, length in matches)
        for item_start, text_start, length in sorted(
            m for m in matches if m[2] == max_length
        ):
            item_slice = item[item_start:][:length]
            text_slice = text[text_start:][:length]
            if np.array_equal(item_slice, text_slice):
                item_slice[:], text_slice[:] = _TILED_IN_ITEM, _TILED_IN_TEXT
                tiles.append((item_start, text_start, length))
    return tiles


def _find_maximal_matches(
    item: np.ndarray, text: np.ndarray, min_length: int
) -> list[tuple[int, int, int]]:
    """Find common runs of at least ``min_length`` words that cannot be extended at either end."""

    def compute_rolling_hashes(words: np.ndarray) -> np.ndarray:
        starts = np.arange(len(words) - min_length + 1)
        return KarpRabin(words).of(starts, starts + min_length)

    item_starts_by_hash: dict[int, list[int]] = {}
    for start, key in enumerate(compute_rolling_hashes(item).tolist()):
        item_starts_by_hash.setdefault(key, []).append(start)
    matches = []
    for text_start, key in enumerate(compute_rolling_hashes(text).tolist()):
        for start in item_starts_by_hash.get(key, ()):
            if start and text_start and item[start - 1] == text[text_start - 1]:
                continue
            max_length = min(len(item) - start, len(text) - text_start)
            mismatches = item[start:][:max_length] != text[text_start:][:max_length]
            length = int(mismatches.argmax()) if mismatches.any() else max_length
            if length >= min_length:
                matches.append((start, text_start, length))
    return matches


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    docs = read_input(spark, data_dir, "documents")
    overlaps = find_benchmark_overlaps(docs, read_input(spark, data_dir, "benchmark"))
    return flag_contaminated(docs, overlaps)
