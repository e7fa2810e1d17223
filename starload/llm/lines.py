"""Exact and near-duplicate line removal using a deletion-neighbourhood join.

Two lines within ``k`` edits become equal when at most ``k`` tokens are deleted from each (Bocek,
Hunt and Stiller, 2007). Each line emits its deletion variants as hashed join keys, the resulting
candidate pairs are verified by edit distance, and the earliest line is kept.

Two lossless steps reduce the join input: exact duplicates are collapsed into their first
occurrence, and lines that share no segment with another are skipped, as they have no neighbours.

The edit distance bound scales with line length. Long lines would produce too many variants, so
their candidates come from shared q-grams instead (``long_lines``), also without losing matches.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, islice
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    ltrim,
    min_by,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from starload.llm.corpus import (
    bind_once,
    map_and_materialize,
    deduplicate_by_key,
    select_document_texts,
)
from starload.llm.long_lines import (
    alias_as_earlier,
    find_earlier_neighbours,
    select_prefix_qgrams,
    compute_parity_signatures,
    hash_qgrams,
    select_rarest_qgrams,
)
from starload.llm.tokens import (
    KarpRabin,
    RaggedArray,
    hash_characters,
    hash_words,
    splitmix64,
    split_batches,
)
from starload.operators.lookup import (
    Lookup,
    fixed_width_bytes,
    lookup_join,
    salted_join,
)
from starload.runtime import materialize_as_table, materialize_side_table
from starload.sources.inputs import read_input

_VARIANTS_PER_BATCH = 2**18
# Lines sharing a q-gram are compared pairwise up to this group size; larger groups use a
# multi-pass search. This affects only the query plan, not the result.
_SMALL_GROUP_SIZE = 8
_LINE_LENGTH_SENTINEL = 2**31
_TOKENISERS = {"word": hash_words, "character": hash_characters}


@dataclass(frozen=True)
class EditDistanceBound:
    """Edit distance threshold for treating two lines as duplicates.

    Attributes:
        edits: maximum number of token insertions, deletions or substitutions. A line of ``n``
            tokens has about ``n ** edits`` variants.
        unit: tokenisation unit, ``word`` or ``character``.
        min_tokens: shorter lines match only their exact duplicates. With the defaults, neighbours
            share at least 80% of their words.
        tokens_per_edit: if set, allow one edit per this many tokens of the shorter line, when
            that exceeds ``edits``.
    """

    edits: int = 1
    unit: str = "word"
    min_tokens: int = 5
    tokens_per_edit: int | None = None

    def __post_init__(self):
        if self.unit not in _TOKENISERS or not 0 <= self.edits < self.min_tokens:
            raise ValueError(f"not a usable edit bound: {self}")
        if self.tokens_per_edit is not None and self.tokens_per_edit < 2:
            raise ValueError(f"an edit for every token would match everything: {self}")

    @property
    def grows_at(self) -> int:
        """The minimum line length at which more than ``edits`` edits are allowed."""
        if self.tokens_per_edit is None:
            return _LINE_LENGTH_SENTINEL
        return max(self.min_tokens, (self.edits + 1) * self.tokens_per_edit)

    @property
    def piece_width(self) -> int:
        """The q-gram width giving lines of length >= ``grows_at`` more disjoint q-grams than edits."""
        return (self.edits + 1) * self.tokens_per_edit // (self.edits + 2)

    def edits_at(self, length: Column) -> Column:
        """Return the maximum edits allowed for a pair whose shorter line has ``length`` tokens."""
        scaled_edits = floor(length / (self.tokens_per_edit or _LINE_LENGTH_SENTINEL))
        return greatest(lit(self.edits), scaled_edits)

    def tokens(self, lines: pa.Array) -> RaggedArray:
        """Return the token hashes of each line."""
        return _TOKENISERS[self.unit](lines)


DEFAULT_BOUND = EditDistanceBound(tokens_per_edit=10)


def repeated_lines(
    docs: DataFrame, bound: EditDistanceBound = DEFAULT_BOUND
) -> DataFrame:
    """Find lines within ``bound`` of an earlier line, even if that line is itself a duplicate.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by zero-based line number. Returns
    ``doc_id``, ``line``, ``earlier`` and ``distance``. ``earlier`` is the position of the line's
    first occurrence or, for a first occurrence, of its earliest neighbour. Blank lines are never
    duplicates, so null or empty text yields no rows. Lines are compared without truncation. Null
    and duplicate ids are handled by ``deduplicate_by_key``.
    """
    texts = select_document_texts(docs)
    schema = "doc_id long, line int, digest binary, length int, segments array<long>"
    lines = map_and_materialize(texts, partial(_extract_line_features, bound), schema)
    distinct_lines = lines.groupBy("digest", "length", "segments").agg(
        _min_line_position().alias("earlier"), count("*").alias("copies")
    )
    distinct_lines = materialize_as_table(distinct_lines)
    originals = distinct_lines.filter("copies > 1").select("digest", "earlier")
    exact_duplicates = lookup_join(lines, originals, ["digest"]).filter(
        col("earlier") < _line_position()
    )
    shared_segments = materialize_side_table(_filter_shared_segments(distinct_lines))
    suspects = materialize_as_table(_with_line_text(shared_segments, texts))
    neighbours = reduce(
        DataFrame.unionByName, _find_neighbours(shared_segments, suspects, bound)
    )
    near_duplicates = _select_earliest_neighbour(neighbours).select(
        "place.*", "earlier", "distance"
    )
    return exact_duplicates.select(
        "doc_id", "line", "earlier", lit(0).alias("distance")
    ).union(near_duplicates)


def remove_lines(
    docs: DataFrame, duplicates: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Remove the lines found by ``repeated_lines``, keeping the rest unchanged and in order.

    Returns ``doc_id``, ``text``, the passthrough columns in ``carry``, the removed line counts
    ``n_exact`` and ``n_near``, and ``emptied``, which flags documents left blank by the removal.
    Null text stays null.
    """
    removals = duplicates.groupBy("doc_id").agg(
        collect_list("line").alias("_removed"),
        count_if(col("distance") > 0).alias("_near"),
    )
    removed = col("_removed")
    near_count = zeroifnull("_near")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
        return concat_ws("\n", transform(kept_indices, lambda index: lines[index]))

    old_lines = split("text", "\n")
    new_text = when(removed.isNull(), col("text")).otherwise(
        bind_once(old_lines, rebuild_text)
    )
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", *carry)
    cleaned = lookup_join(
        unique_docs, materialize_side_table(removals), ["doc_id"], "left"
    ).select(
        "doc_id",
        new_text.alias("text"),
        *carry,
        (zeroifnull(array_size(removed)) - near_count).alias("n_exact"),
        near_count.alias("n_near"),
    )
    has_removals = col("n_exact") + col("n_near") > 0
    return cleaned.withColumn(
        "emptied", has_removals & (ltrim("text", lit(whitespace)) == "")
    )


def _line_position() -> Column:
    return struct("doc_id", "line")


def _min_line_position() -> Column:
    """Return a group's earliest line position. A numeric key, unlike a struct, avoids a sort."""
    order_key = col("doc_id").cast("decimal(19,0)") * 2**31 + col("line")
    return struct(*(min_by(name, order_key).alias(name) for name in ("doc_id", "line")))


def _filter_shared_segments(distinct_lines: DataFrame) -> DataFrame:
    segment = explode(array_distinct("segments")).alias("segment")
    segments = distinct_lines.select("earlier.*", "length", segment)
    counts = segments.groupBy("segment").count()
    return lookup_join(
        segments, materialize_side_table(counts.filter("count > 1")), ["segment"]
    )


def _with_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    def attach_text(lines: Column) -> Column:
        return transform(
            "wanted", lambda entry: entry.withField("text", lines[entry["line"]])
        )

    lines_by_doc = positions.groupBy("doc_id").agg(
        collect_set(struct("line", "length")).alias("wanted")
    )
    return lookup_join(texts, materialize_side_table(lines_by_doc), ["doc_id"]).select(
        "doc_id", inline(bind_once(split("text", "\n"), attach_text))
    )


def _find_neighbours(
    shared_segments: DataFrame, suspects: DataFrame, bound: EditDistanceBound
) -> Iterator[DataFrame]:
    """Yield DataFrames of matches with columns ``place``, ``earlier`` and ``distance``.

    Their union includes each line's earliest neighbour.
    """
    length = col("length")
    position = _line_position().alias("place")

    def filter_by_length(pairs: DataFrame) -> DataFrame:
        max_edits = bound.edits_at(least(length, "earlier_length"))
        within_bound = F.abs(length - col("earlier_length")) <= max_edits
        return pairs.filter(within_bound).select("place", "earlier").distinct()

    long_line_keys = shared_segments.filter(length >= bound.grows_at)
    is_rare = col("count") <= _SMALL_GROUP_SIZE
    rare_keys = long_line_keys.filter(is_rare).select(
        position, length, col("segment").alias("piece")
    )
    long_pairs = filter_by_length(
        rare_keys.join(alias_as_earlier(rare_keys), "piece").filter("earlier < place")
    )
    short_pairs = _join_variants(
        suspects.filter(length < bound.grows_at + bound.edits), bound
    )
    yield _verified(short_pairs.union(long_pairs), suspects, bound)

    hot_keys = long_line_keys.filter(~is_rare)
    if hot_keys.isEmpty():
        return
    # Shorter q-grams need less unique text to distinguish lines that share a passage.
    width = (bound.piece_width + 1) // 2

    def compute_qgrams(texts: pa.Array) -> pa.Array:
        return hash_qgrams(bound.tokens(texts), width).to_arrow()

    def compute_parity(texts: pa.Array) -> pa.Array:
        return compute_parity_signatures(bound.tokens(texts)).to_arrow()

    hot_key_lines = suspects.join(hot_keys, ["doc_id", "line"], "left_semi")
    hot_key_lines = hot_key_lines.select(
        "*",
        arrow_udf(compute_qgrams, "array<long>")("text").alias("pieces"),
        arrow_udf(compute_parity, "array<long>")("text").alias("parity"),
    )
    hot_key_lines = materialize_side_table(hot_key_lines)
    lines = hot_key_lines.select(
        position, length, "pieces", (bound.edits_at(length) + 1).alias("needed")
    )
    yield from find_earlier_neighbours(
        materialize_side_table(select_rarest_qgrams(lines, width)),
        hot_key_lines.select(position, "parity"),
        bound.edits_at,
        lambda pairs: _verified(filter_by_length(pairs), hot_key_lines, bound),
    )


def _join_variants(suspects: DataFrame, bound: EditDistanceBound) -> DataFrame:
    """Pair each line with the earliest lines that share a deletion variant within the bound.

    Two lines with a common variant differ by their deletions, and a deletion at the same gap on
    both sides counts as one substitution. With the variant and substituted gaps as the join key,
    a line only needs to join the earliest line per deletion count, however many share the key.
    """
    schema = "doc_id long, line int, variant long, gaps array<int>"
    variants = suspects.mapInArrow(partial(_emit_variants, bound), schema)
    line_id = xxhash64("doc_id", "line")
    variant_flags = variants.groupBy("variant").agg(
        (F.min(line_id) < F.max(line_id)).alias("is_shared")
    )
    shared_variants = materialize_side_table(
        variant_flags.filter("is_shared").select("variant")
    )
    subsets_sql = "sequence(0, shiftleft(1, size(gaps)) - 1)"
    replaced_sql = "filter(gaps, (gap, index) -> bit_get(subset, index) = 1)"
    keyed = lookup_join(variants, shared_variants, ["variant"], "left_semi").select(
        _line_position().alias("place"),
        size("gaps").alias("deleted"),
        expr(f"explode(transform({subsets_sql}, subset -> {replaced_sql}))").alias(
            "replaced"
        ),
        "variant",
    )
    keyed = materialize_as_table(
        keyed.withColumn("key", xxhash64("variant", "replaced"))
    )
    earliest = keyed.groupBy("key", col("deleted").alias("inserted")).agg(
        F.min("place").alias("earlier")
    )
    join_condition = expr(
        f"earlier < place AND deleted + inserted - size(replaced) <= {bound.edits}"
    )
    return (
        salted_join(keyed, earliest, ["key"], where=join_condition)
        .select("place", "earlier")
        .distinct()
    )


def _verified(
    candidates: DataFrame, suspects: DataFrame, bound: EditDistanceBound
) -> DataFrame:
    def compute_distances(
        left_texts: pa.Array, right_texts: pa.Array, limits: pa.Array
    ) -> pa.Array:
        pairs = zip(
            bound.tokens(left_texts), bound.tokens(right_texts), limits.to_pylist()
        )
        distances = pa.array([edit_distance(*pair) for pair in pairs], pa.int32())
        return pc.if_else(pc.less_equal(distances, limits), distances, None)

    candidates = materialize_side_table(candidates)
    texts = _get_candidate_texts(candidates, suspects)
    earlier_texts = texts.toDF("earlier", "earlier_text", "earlier_length")
    pairs = salted_join(candidates, earlier_texts, ["earlier"])
    max_edits = bound.edits_at(least("length", "earlier_length"))
    distance = arrow_udf(compute_distances, "int")("text", "earlier_text", max_edits)
    return _select_earliest_neighbour(
        pairs.join(texts, "place").withColumn("distance", distance)
    )


def _get_candidate_texts(candidates: DataFrame, suspects: DataFrame) -> DataFrame:
    """Return the line texts in ``suspects``, keyed by ``place``.

    If the candidate positions fit in a broadcast, keep only those lines to avoid a shuffle.
    """
    texts = suspects.select(_line_position().alias("place"), "text", "length")
    positions = candidates.select(explode(array("place", "earlier")).alias("place"))
    size_bytes = fixed_width_bytes(2 * candidates.count(), 4)
    if Lookup(positions, ["place"], table_bytes=size_bytes).fits_a_broadcast():
        return lookup_join(
            texts, positions, ["place"], "left_semi", table_bytes=size_bytes
        )
    return texts


def _select_earliest_neighbour(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("place")
        .agg(expr("min(struct(earlier, distance)) FILTER (WHERE distance IS NOT NULL)"))
        .toDF("place", "neighbour")
        .filter("neighbour IS NOT NULL")
        .select("place", "neighbour.*")
    )


def edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int:
    """Return the Levenshtein distance between two token arrays, capped at ``max_edits + 1``.

    Tracks the furthest row reached on each diagonal of the DP table per edit (Ukkonen, 1985).
    """
    left, right = left.tolist(), right.tolist()
    target_diag = len(right) - len(left)
    if abs(target_diag) > max_edits or len(set(left).difference(right)) > max_edits:
        return max_edits + 1
    furthest_rows = {0: -1}
    for edits in range(max_edits + 1):
        get_prev_row = furthest_rows.get
        furthest_rows = {}
        remaining_edits = max_edits - edits
        min_diag = max(-edits, -len(left), target_diag - remaining_edits)
        max_diag = min(edits, len(right), target_diag + remaining_edits)
        for diag in range(min_diag, max_diag + 1):
            end = min(len(left), len(right) - diag)
            row = max(
                get_prev_row(diag, -2) + 1,
                get_prev_row(diag + 1, -2) + 1,
                get_prev_row(diag - 1, -2),
            )
            while row < end and left[row] == right[row + diag]:
                row += 1
            furthest_rows[diag] = min(row, end)
        if furthest_rows.get(target_diag) == len(left):
            return edits
    return max_edits + 1


def _extract_line_features(
    bound: EditDistanceBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_lines = pc.split_pattern(batch["text"], "\n")
        texts = doc_lines.flatten()
        doc_indices = pc.list_parent_indices(doc_lines).to_numpy()
        lines = bound.tokens(texts)
        features = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "line": (
                np.arange(len(texts)) - doc_lines.offsets.to_numpy()[doc_indices]
            ).astype(np.int32),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(line) for line in lines], pa.binary()
            ),
            "length": lines.lengths.astype(np.int32),
            "segments": _compute_blocking_keys(lines, bound).to_arrow(),
        }
        yield pa.record_batch(features).filter(
            pc.not_equal(pc.ascii_trim_whitespace(texts), "")
        )


def _compute_blocking_keys(lines: RaggedArray, bound: EditDistanceBound) -> RaggedArray:
    """Compute blocking keys such that any two lines within the bound share at least one."""
    segments = _compute_segment_keys(lines, bound)
    if bound.tokens_per_edit is None:
        return segments
    required_counts = (lines.lengths // bound.tokens_per_edit + 1) * (
        lines.lengths >= bound.grows_at
    )
    qgrams = select_prefix_qgrams(lines, bound.piece_width, required_counts)
    insert_indices = np.repeat(qgrams.offsets[:-1], segments.lengths)
    keys = np.insert(qgrams.values, insert_indices, segments.values)
    return RaggedArray(keys, qgrams.offsets + segments.offsets)


def _compute_segment_keys(lines: RaggedArray, bound: EditDistanceBound) -> RaggedArray:
    """Compute blocking keys for pairs whose shorter line has under ``bound.grows_at`` tokens.

    If the shorter line is split into ``edits + 1`` segments, at least one also occurs in the
    longer line, at a shift bounded by the number of segments on either side of it
    (Li, Deng, Wang and Feng, VLDB 2011).
    """
    is_eligible = (lines.lengths >= bound.min_tokens) & (
        lines.lengths < bound.grows_at + bound.edits
    )
    starts = lines.offsets[:-1][is_eligible]
    lengths = lines.lengths[is_eligible]
    hashes = KarpRabin(lines.values)
    n_segments = bound.edits + 1
    keys = []
    for length_diff in range(n_segments):
        shorter_lengths = lengths - length_diff
        for segment in range(n_segments):
            start, stop = (
                starts + shorter_lengths * boundary // n_segments
                for boundary in (segment, segment + 1)
            )
            n_after = bound.edits - segment
            for shift in range(
                max(-segment, length_diff - n_after),
                min(segment, length_diff + n_after) + 1,
            ):
                segment_tag = splitmix64(shorter_lengths * n_segments + segment)
                keys.append(hashes.of(start + shift, stop + shift) + segment_tag)
    return RaggedArray.of_lengths(
        np.stack(keys, axis=1).ravel(), is_eligible * len(keys)
    )


def _emit_variants(
    bound: EditDistanceBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = bound.tokens(batch["text"])
        hashes = KarpRabin(lines.values)
        for n_deletions in range(bound.edits + 1):
            for line_indices, deleted_indices in _iter_deletions(lines, n_deletions):
                line_starts = lines.offsets[line_indices]
                line_ends = lines.offsets[line_indices + 1]
                starts = np.column_stack([line_starts, deleted_indices + 1])
                stops = np.column_stack([deleted_indices, line_ends])
                variant_positions = (
                    starts - line_starts[:, None] - np.arange(n_deletions + 1)
                )
                offsets = np.arange(len(line_indices) + 1, dtype=np.int32) * n_deletions
                gaps = variant_positions[:, 1:].ravel().astype(np.int32)
                variants = {
                    "doc_id": batch["doc_id"].take(line_indices),
                    "line": batch["line"].take(line_indices),
                    "variant": hashes.of(starts, stops, variant_positions)
                    .sum(axis=1)
                    .view(np.int64),
                    "gaps": pa.ListArray.from_arrays(offsets, gaps),
                }
                yield pa.record_batch(variants)


def _iter_deletions(
    lines: RaggedArray, n_deletions: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Enumerate every combination of ``n_deletions`` tokens within each line.

    Yields chunks of (line indices, token indices), with one row per combination.
    """
    if n_deletions == 0:
        yield np.arange(len(lines.lengths)), np.empty((len(lines.lengths), 0), np.int64)
    elif n_deletions == 1:
        for start in range(0, len(lines.values), _VARIANTS_PER_BATCH):
            chunk = np.arange(
                start, min(start + _VARIANTS_PER_BATCH, len(lines.values))
            )
            yield lines.owners(chunk), chunk[:, None]
    else:
        ranges = map(range, lines.offsets[:-1], lines.offsets[1:])
        deletions = (
            combo for indices in ranges for combo in combinations(indices, n_deletions)
        )
        while len(chunk := np.array(list(islice(deletions, _VARIANTS_PER_BATCH)))):
            yield lines.owners(chunk[:, 0]), chunk


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents with duplicate lines removed, allowing one edit per ten words."""
    docs = read_input(spark, data_dir, "documents")
    return remove_lines(docs, repeated_lines(docs))
