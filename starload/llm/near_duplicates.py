"""Near-duplicate detection with min-max hashing (Ji, Li, Yan, Tian and Zhang, ICDM 2013).

Each permutation of the shingles yields two signature values, its minimum and its maximum. Each
matches between two documents with a probability equal to their Jaccard similarity, so half as many
permutations are needed as with standard MinHash, and the estimate has a slightly lower variance.

Documents that share an LSH band are candidates, and edges are verified against the full shingle
sets. No step materializes all pairs in a group: identical sets are deduplicated first, and each
task compares a block of bounded size and returns only a spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starload.llm.corpus import map_and_materialize, select_document_texts
from starload.llm.tokens import (
    RaggedArray,
    hash_words,
    splitmix64,
    split_batches,
    window_hashes,
)
from starload.operators.components import connected_components
from starload.operators.lookup import Lookup, lookup_join, lookup_joins
from starload.runtime import materialize_as_table, materialize_side_table
from starload.sources.inputs import read_input

_SHINGLE_SETS_SCHEMA = "doc_id long, shingles array<long>"
_EDGES_SCHEMA = "doc_id long, leader long"
_SHINGLE_STATS_SCHEMA = "star array<long>, shingle long, component long, last_component long, doc_id long, holders long"
_MAX_MATRIX_CELLS = 2**22
# First-pass block size, as a fraction of the full block size.
_FIRST_PASS_SHARE = 1 / 8
# Stars with the same core component are merged if each contains at least this fraction of it.
_MERGED_SHARE = 1 / 16


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and hashing parameters for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle. A shorter text becomes a single shingle.
        min_percent: minimum Jaccard similarity, in percent, for an edge between two documents.
        bands, band_permutations: signature dimensions; see ``miss_probability``.
        block_documents, block_shingles: size thresholds for splitting a candidate group into
            blocks across tasks. They do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_permutations: int = 3
    block_documents: int = 512
    block_shingles: int = 2**19

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise ValueError(f"not usable settings: {self}")

    @property
    def miss_probability(self) -> float:
        """Probability that a pair exactly at the threshold shares no band (default: 5 in 10^6)."""
        band_match_prob = (self.min_percent / 100) ** (2 * self.band_permutations)
        return (1 - band_match_prob) ** self.bands

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing."""
        words = hash_words(pc.ascii_lower(texts))
        windows = RaggedArray(
            window_hashes(words.values, self.shingle_words), words.offsets
        )
        sets = []
        for tokens, shingles in zip(words, windows):
            if len(tokens) < self.shingle_words:
                sets.append(window_hashes(tokens, self.shingle_words)[:1])
            else:
                ordered = np.sort(shingles[: len(tokens) - self.shingle_words + 1])
                sets.append(
                    ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
                )
        return RaggedArray.of_lengths(
            np.concatenate(sets), [len(hashes) for hashes in sets]
        )

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Return the minimum and maximum of each non-empty set under each permutation."""
        starts = shingle_sets.offsets[:-1][shingle_sets.lengths > 0]
        n_perms = self.bands * self.band_permutations
        shingles = shingle_sets.values.astype(np.uint32)
        signatures = np.empty((len(starts), n_perms, 2), np.uint32)
        seeds = splitmix64(np.arange(2 * n_perms)).astype(np.uint32).reshape(n_perms, 2)
        for index, (mask, multiplier) in enumerate(seeds):
            permuted = (shingles ^ mask) * (multiplier | np.uint32(1))
            signatures[:, index, 0] = np.minimum.reduceat(permuted, starts)
            signatures[:, index, 1] = np.maximum.reduceat(permuted, starts)
        return signatures

    def band_keys(self, shingle_sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket key per band for each set. Empty sets have no keys."""
        shape = (-1, self.bands, self.band_permutations)
        signatures = self.signatures(shingle_sets).view(np.uint64).reshape(shape)
        keys = splitmix64(np.arange(self.bands))
        for permutation in range(self.band_permutations):
            keys = splitmix64(keys + signatures[:, :, permutation])
        return RaggedArray.of_lengths(
            keys.ravel(), (shingle_sets.lengths > 0) * self.bands
        )


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    A text that is null or has no words has no shingles or edges. Texts are never truncated.
    Null and duplicate ids are handled as in ``deduplicate_by_key``.
    """
    texts = select_document_texts(docs)
    schema = "doc_id long, n_shingles long, digest binary, bands array<long>"
    sketches = map_and_materialize(texts, partial(_compute_sketches, settings), schema)
    canonical_ids = _find_duplicate_keys(
        sketches.filter("n_shingles > 0"), "digest", "original"
    )
    sketches = lookup_join(sketches, canonical_ids, ["digest"], "left")
    sketches = sketches.withColumn("original", coalesce("original", "doc_id"))

    stars = materialize_side_table(
        _merge_buckets_into_stars(sketches.filter("doc_id = original"))
    )
    candidates = lookup_join(texts, stars.select("doc_id").distinct(), ["doc_id"])
    shingle_sets = map_and_materialize(
        candidates, partial(_compute_shingle_sets, settings), _SHINGLE_SETS_SCHEMA
    )
    components = _find_candidate_components(stars, shingle_sets, settings)

    labels = components.select(col("doc_id").alias("original"), "component")
    labelled = lookup_join(sketches, labels, ["original"], "left")
    component = coalesce("component", "original")
    is_canonical = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def _find_duplicate_keys(df: DataFrame, key: str, min_id_col: str) -> DataFrame:
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias(min_id_col), count("*").alias("size")
    )
    return materialize_side_table(groups.filter("size > 1").drop("size"))


def _merge_buckets_into_stars(sketches: DataFrame) -> DataFrame:
    """Merge LSH buckets with the same minimum ``doc_id`` into one candidate group (``star``).

    Any two documents with a common band share a star, but a document belongs to far fewer stars
    than buckets, so its shingles are shuffled only a few times.
    """
    buckets = sketches.select("doc_id", "n_shingles", explode("bands").alias("band"))
    members = lookup_join(
        buckets, _find_duplicate_keys(buckets, "band", "star"), ["band"]
    )
    return members.select("star", "doc_id", "n_shingles").distinct()


def _find_candidate_components(
    stars: DataFrame, shingle_sets: DataFrame, settings: MinMaxHash
) -> DataFrame:
    """Return each candidate's ``doc_id`` and ``component``, exact for all pairs sharing a star.

    A small star is resolved in a single task. For a large star, a first pass connects most of the
    group in linear time, and a second pass compares only the unresolved members.
    """

    def compute_edges(tasks: DataFrame) -> DataFrame:
        task_inputs = lookup_join(
            shingle_sets, tasks.select("star", "task", "doc_id"), ["doc_id"]
        )
        return task_inputs.groupBy("star", "task").applyInArrow(
            lambda block: _build_spanning_forest(block, settings.min_percent),
            _EDGES_SCHEMA,
        )

    block_counts = stars.groupBy("star").agg(
        _required_block_count(settings, _FIRST_PASS_SHARE)
    )
    large_stars = materialize_as_table(block_counts.filter("blocks > 1"))
    members = lookup_join(stars, large_stars, ["star"], "left")
    small_star_docs = members.filter("blocks IS NULL")
    large_star_docs = members.filter("blocks IS NOT NULL")
    tasks = small_star_docs.selectExpr("star", "0L AS task", "doc_id").union(
        _assign_overlapping_blocks(large_star_docs)
    )
    components = connected_components(
        shingle_sets.select("doc_id"), compute_edges(tasks)
    )
    components = materialize_side_table(components.withColumnRenamed("node", "doc_id"))
    if large_stars.isEmpty():
        return components

    unresolved = _filter_unresolved_stars(
        lookup_join(large_star_docs, components, ["doc_id"])
    )
    candidates = _prune_by_overlap_bound(
        materialize_side_table(unresolved), shingle_sets, settings.min_percent, settings
    )
    new_edges = compute_edges(
        _assign_comparison_tasks(materialize_side_table(candidates), settings)
    )
    return _merge_components(materialize_as_table(new_edges), components)


def _assign_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Assign each document a block in its first two large stars, so overlaps connect the blocks."""
    doc_stars = members.groupBy("doc_id").agg(
        sort_array(collect_list(struct("star", "blocks"))).alias("stars")
    )
    first_two_stars = posexplode(
        expr("array(stars[0], coalesce(get(stars, 1), stars[0]))")
    )
    assignments = doc_stars.select(
        "doc_id", first_two_stars.alias("draw", "choice")
    ).select("doc_id", "draw", "choice.*")
    return assignments.select(
        "star", _assign_block_id(col("draw"), 2 * col("blocks")).alias("task"), "doc_id"
    )


def _filter_unresolved_stars(members: DataFrame) -> DataFrame:
    """Return the members of stars that span more than one component.

    Members of a star's largest component (its core) need no further comparison with each other;
    the rest are flagged ``is_stray``. Stars that each contain a large fraction of the same core
    are merged, so that their non-core members are compared with it only once.
    """
    component_counts = members.groupBy("star", "component", "size").count()
    cores = component_counts.groupBy("star").agg(
        F.max(struct("count", "component", "size")).alias("core"),
        count("*").alias("parts"),
    )
    members = lookup_join(
        members, materialize_as_table(cores.filter("parts > 1")), ["star"]
    )
    should_merge = col("core.count") >= _MERGED_SHARE * col("core.size")
    return members.select(
        array("core.component", when(~should_merge, col("star"))).alias("star"),
        *("doc_id", "n_shingles", "component"),
        (col("component") != col("core.component")).alias("is_stray"),
    ).distinct()


def _prune_by_overlap_bound(
    members: DataFrame,
    shingle_sets: DataFrame,
    min_percent: int,
    block_settings: MinMaxHash = MinMaxHash(),
) -> DataFrame:
    """Return the members that could still match a document in another component of their star.

    A document's overlap with any such match is bounded by its overlap with all other components
    combined. This prunes documents that only share a passage or template. The bound is the
    document's shingle count, minus shingles unique to it, minus shingles found in exactly the
    members of its component. Both counts come from one aggregation, which avoids joining shingles
    back to their documents.
    """
    shingle_stats = _aggregate_shingles_by_block(
        members, shingle_sets, block_settings
    ).groupBy("star", "shingle")
    shingle_stats = shingle_stats.agg(
        F.min("component").alias("component"),
        F.max("last_component").alias("last_component"),
        F.min("doc_id").alias("doc_id"),
        F.sum("holders").alias("holders"),
    )
    component_keys = ["star", "component"]
    exclusive = shingle_stats.filter("component = last_component").groupBy(
        *component_keys, "doc_id", "holders"
    )
    exclusive = materialize_side_table(exclusive.count())
    component_sizes = members.groupBy(component_keys).agg(count("*").alias("holders"))
    doc_exclusive = exclusive.filter("holders = 1").selectExpr(
        "star", "doc_id", "count AS of_one"
    )
    component_exclusive = exclusive.filter("holders > 1").join(
        component_sizes, [*component_keys, "holders"]
    )
    lookups = [
        Lookup(doc_exclusive, ["star", "doc_id"]),
        Lookup(
            component_exclusive.selectExpr(*component_keys, "count AS of_all"),
            component_keys,
        ),
        Lookup(
            members.groupBy("star").agg(F.min("n_shingles").alias("smallest")), ["star"]
        ),
    ]
    max_overlap = expr("n_shingles - zeroifnull(of_one) - zeroifnull(of_all)")
    bounds = lookup_joins(members, lookups, "left").withColumn("common", max_overlap)
    min_union_size = expr("n_shingles + greatest(smallest - common, 0)")
    return bounds.filter(100 * col("common") >= min_percent * min_union_size)


def _aggregate_shingles_by_block(
    members: DataFrame, shingle_sets: DataFrame, settings: MinMaxHash
) -> DataFrame:
    """Pre-aggregate shingle statistics over bounded blocks of each star's members.

    Near-duplicates share most shingles, so a block yields only slightly more rows than one member.
    """
    block_counts = materialize_as_table(
        members.groupBy("star").agg(_required_block_count(settings))
    )
    assignments = lookup_join(members, block_counts, ["star"]).select(
        "star",
        "component",
        "doc_id",
        _assign_block_id(lit(0), col("blocks")).alias("block"),
    )
    block_inputs = lookup_join(shingle_sets, assignments, ["doc_id"])
    return block_inputs.groupBy("star", "block").applyInArrow(
        _compute_shingle_stats, _SHINGLE_STATS_SCHEMA
    )


def _assign_comparison_tasks(members: DataFrame, settings: MinMaxHash) -> DataFrame:
    """Pair each non-core block with every block of its star, creating one task per pair."""
    block_counts = (
        members.groupBy("star", "is_stray")
        .agg(_required_block_count(settings))
        .groupBy("star")
        .agg(
            expr("sum(if(is_stray, blocks, 0)) AS strays"),
            F.sum("blocks").alias("blocks"),
        )
    )
    members = lookup_join(
        members, materialize_as_table(block_counts.filter("strays > 0")), ["star"]
    )
    # Non-core blocks get the lowest block ids.
    n_non_core = col("strays")
    n_blocks = col("blocks")
    is_non_core = col("is_stray")
    block_id = _assign_block_id(
        is_non_core, when(is_non_core, n_non_core).otherwise(n_blocks - n_non_core)
    )
    block_id += when(is_non_core, 0).otherwise(n_non_core)
    other_block_ids = sequence(
        lit(0), when(is_non_core, n_blocks).otherwise(n_non_core) - 1
    )
    block_pairs = members.select(
        "star", "doc_id", block_id.alias("own"), explode(other_block_ids).alias("other")
    )
    return block_pairs.withColumn("task", sort_array(array("own", "other")))


def _merge_components(edges: DataFrame, components: DataFrame) -> DataFrame:
    """Merge components connected by the new edges and relabel their documents."""
    endpoint_lookups = [
        Lookup(
            components.selectExpr(
                f"doc_id AS {endpoint}", f"component AS of_{endpoint}"
            ),
            [endpoint],
        )
        for endpoint in edges.columns
    ]
    component_edges = (
        lookup_joins(edges, endpoint_lookups)
        .drop(*edges.columns)
        .filter("of_doc_id <> of_leader")
    )
    nodes = component_edges.select(explode(array(*component_edges.columns))).distinct()
    merged = connected_components(nodes, component_edges).toDF(
        "component", "joined", "parts"
    )
    relabelled = lookup_join(
        components, materialize_as_table(merged), ["component"], "left"
    )
    return relabelled.select(
        "doc_id", coalesce("joined", "component").alias("component")
    )


def _required_block_count(settings: MinMaxHash, size_fraction: float = 1) -> Column:
    by_documents = count("*") / settings.block_documents
    by_shingles = F.sum("n_shingles") / settings.block_shingles
    return ceil(greatest(by_documents, by_shingles) / size_fraction).alias("blocks")


def _assign_block_id(salt: Column, n_blocks: Column) -> Column:
    return pmod(xxhash64(salt, "star", "doc_id"), n_blocks)


def _compute_sketches(
    settings: MinMaxHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = settings.shingle_sets(batch["text"])
        sketches = {
            "doc_id": batch["doc_id"],
            "n_shingles": shingle_sets.lengths,
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
                pa.binary(),
            ),
            "bands": settings.band_keys(shingle_sets).to_arrow(),
        }
        yield pa.record_batch(sketches)


def _compute_shingle_sets(
    settings: MinMaxHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingle_sets = settings.shingle_sets(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "shingles": shingle_sets.to_arrow()}
        )


def _compute_shingle_stats(block: pa.Table) -> pa.Table:
    """Return the component range, minimum ``doc_id`` and document count per shingle in a block."""
    exploded = block.select(["component", "doc_id"]).take(
        pc.list_parent_indices(block["shingles"])
    )
    exploded = exploded.append_column("shingle", pc.list_flatten(block["shingles"]))
    stats = exploded.group_by("shingle", use_threads=False).aggregate(
        [
            ("component", "min"),
            ("component", "max"),
            ("doc_id", "min"),
            ("doc_id", "count"),
        ]
    )
    columns = {
        "star": block["star"].take(np.zeros(len(stats), np.int64)),
        "shingle": stats["shingle"],
        "component": stats["component_min"],
        "last_component": stats["component_max"],
        "doc_id": stats["doc_id_min"],
        "holders": stats["doc_id_count"],
    }
    return pa.table(columns)


def _build_spanning_forest(block: pa.Table, min_percent: int) -> pa.Table:
    """Link each document in a block to the smallest ``doc_id`` reachable through verified edges."""
    block = block.sort_by("doc_id")
    sizes = pc.list_value_length(block["shingles"]).to_numpy().astype(np.int64)
    intersections = _compute_intersection_sizes(
        pc.list_flatten(block["shingles"]).to_numpy(), sizes
    )
    adjacency = 100 * intersections >= min_percent * (
        sizes[:, None] + sizes - intersections
    )
    roots = np.full(len(block), -1)
    for root in range(len(block)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    ids = block["doc_id"].to_numpy()
    is_non_root = ids != ids[roots]
    return pa.table({"doc_id": ids[is_non_root], "leader": ids[roots][is_non_root]})


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets via an incidence matrix product."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_first = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_ids = set_ids[is_shared]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1
    column_count = columns.max(initial=-1) + 1
    chunk_width = math.ceil(_MAX_MATRIX_CELLS / len(sizes))
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for offset in range(0, column_count, chunk_width):
        start, stop = np.searchsorted(columns, [offset, offset + chunk_width])
        incidence = np.zeros(
            (len(sizes), min(chunk_width, column_count - offset)), np.float32
        )
        incidence[set_ids[start:stop], columns[start:stop] - offset] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, *, shingle_words: int = 2
) -> DataFrame:
    """Group documents at 80% Jaccard similarity (word bigrams by default); keep one per group."""
    docs = read_input(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinMaxHash(shingle_words))
