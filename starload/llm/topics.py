"""Assign topics to an unlabeled corpus using spherical k-means (Dhillon and Modha, 2001).

Each document's distinct words are feature-hashed into a low-dimensional vector. The component
shared by its language is then removed: otherwise the topics would replicate the languages, and no
data mixture could meet targets for both. Each training iteration reads the vectors of all
documents, never their text. Sums use integer arithmetic, so the topics do not depend on how the
rows are partitioned.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starload.llm.corpus import map_and_materialize
from starload.llm.tokens import RaggedArray

# L2 norms that vectors are scaled to before rounding. Document vector components fit in an int8.
_DOCUMENT_NORM = 127
_CENTROID_NORM = 4096
_SLICE_ROWS = 1024


@dataclass(frozen=True)
class TopicModel:
    """Hyperparameters for topic clustering.

    Attributes:
        topics: Maximum number of topics.
        languages: Number of largest languages that get their own centroid. Documents in other
            languages are assigned to the nearest of these centroids.
        dimensions: Dimensionality of a document vector, which is also its size in bytes.
        passes: Maximum number of k-means iterations. Training stops early if no centroid changes.
        start_documents: Number of documents, sampled by hash, to choose the initial centroids from.
    """

    topics: int = 8
    languages: int = 256
    dimensions: int = 256
    passes: int = 5
    start_documents: int = 1024

    def __post_init__(self):
        if min(vars(self).values()) < 1:
            raise ValueError(f"not usable settings: {self}")

    def vectors(self, words: RaggedArray) -> pa.Array:
        """Encode each document's distinct words as a normalized vector by signed feature hashing."""
        num_docs = len(words.lengths)
        doc_indices = np.repeat(np.arange(num_docs), words.lengths)
        pairs = np.sort(doc_indices << 32 | words.values.astype(np.uint32))
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        buckets = (pairs >> 32) * self.dimensions + (
            pairs & 2**31 - 1
        ) % self.dimensions
        sums = np.bincount(
            buckets, 1 - 2 * (pairs >> 31 & 1), num_docs * self.dimensions
        )
        return _pack_vectors(sums.reshape(num_docs, self.dimensions))


def with_topics(df: DataFrame, model: TopicModel) -> DataFrame:
    """Cluster the documents and replace the ``vector`` column with ``topic``.

    Expects a materialized DataFrame with ``doc_id``, ``lang`` and ``vector`` columns.

    The ``lang`` labels, including null, are only used to compute language centroids. A document's
    topic assignment depends on its words alone. It gets the nearest topic, with ties going to the
    lowest ID, so a document with no words, or none that distinguish it within its language, gets
    topic 0. Topic IDs are shared across languages, but an ID represents the same subject only to
    the extent that the languages share vocabulary.
    """

    def assign_topics(vectors: pa.Array) -> pa.Array:
        return pa.array(_find_nearest_centroids(vectors, centroids), pa.int64())

    language_centroids = _compute_language_centroids(df, model)
    df = map_and_materialize(
        df, partial(_remove_language_component, language_centroids), df.schema.toDDL()
    )
    centroids = _fit_centroids(df, model)
    return df.withColumn("topic", arrow_udf(assign_topics, "long")("vector")).drop(
        "vector"
    )


def _compute_language_centroids(df: DataFrame, model: TopicModel) -> np.ndarray:
    labeled_df = df.select(xxhash64("lang").alias("language"), "vector")
    totals_df = _sum_vectors_by_key(
        labeled_df, lambda batch: batch["language"].to_numpy()
    )
    l1_norm = expr("aggregate(total, 0L, (size, entry) -> size + abs(entry))")
    return _totals_to_centroids(
        totals_df.orderBy(l1_norm.desc(), "key").take(model.languages), model
    )


def _remove_language_component(
    languages: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Subtract each vector's projection onto the nearest language centroid."""
    unit_centroids = _scale_to_norm(languages, 1)
    for batch in batches:
        for offset in range(0, len(batch), _SLICE_ROWS):
            chunk = batch.slice(offset, _SLICE_ROWS)
            vectors = _unpack_vectors(chunk["vector"])
            directions = unit_centroids[
                _find_nearest_centroids(chunk["vector"], languages)
            ]
            residuals = np.rint(
                vectors - directions * (vectors * directions).sum(axis=1, keepdims=True)
            )
            yield chunk.set_column(
                chunk.schema.get_field_index("vector"),
                "vector",
                _pack_vectors(residuals),
            )


def _fit_centroids(df: DataFrame, model: TopicModel) -> np.ndarray:
    """Fit the topic centroids. Only the initialization sample and cluster sums are collected."""
    df = df.filter(col("vector") != lit(bytes(model.dimensions)))
    sample_rows = (
        df.orderBy(xxhash64("doc_id")).select("vector").take(model.start_documents)
    )
    if not sample_rows:
        return np.zeros((1, model.dimensions))
    centroids = _init_centroids(
        _unpack_vectors(pa.array([row.vector for row in sample_rows])), model.topics
    )
    for _ in range(model.passes):
        totals_df = _sum_vectors_by_key(
            df.select("vector"),
            lambda batch: _find_nearest_centroids(batch["vector"], centroids),
        )
        previous_centroids, centroids = centroids, _totals_to_centroids(
            sorted(totals_df.collect()), model
        )
        if np.array_equal(previous_centroids, centroids):
            break
    return centroids


def _init_centroids(candidates: np.ndarray, num_centroids: int) -> np.ndarray:
    """Greedily select centroids to maximize candidates' total similarity to their nearest one."""
    candidates = candidates.astype(np.float64)
    similarity = candidates @ candidates.T
    max_similarity = np.zeros(len(candidates))
    selected_indices = []
    for _ in range(num_centroids):
        selected_indices.append(
            np.maximum(similarity, max_similarity).sum(axis=1).argmax()
        )
        max_similarity = np.maximum(similarity[selected_indices[-1]], max_similarity)
    return candidates[selected_indices]


def _sum_vectors_by_key(
    df: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Sum the vectors for each ``key`` into ``total``. Only per-batch partial sums are shuffled."""
    partial_sums_df = df.mapInArrow(
        partial(_compute_partial_sums, keys_of), "key long, total array<long>"
    )
    return (
        partial_sums_df.select("key", posexplode("total").alias("place", "entry"))
        .groupBy("key", "place")
        .agg(F.sum("entry").alias("entry"))
        .groupBy("key")
        .agg(sort_array(collect_list(struct("place", "entry")))["entry"].alias("total"))
    )


def _compute_partial_sums(
    keys_of: Callable[[pa.RecordBatch], np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = keys_of(batch)
        sort_indices = np.argsort(keys)
        unique_keys, group_offsets = np.unique(keys[sort_indices], return_index=True)
        groups = np.split(
            _unpack_vectors(batch["vector"])[sort_indices], group_offsets[1:]
        )
        totals = [group.sum(axis=0, dtype=np.int64) for group in groups]
        yield pa.record_batch({"key": unique_keys, "total": totals})


def _totals_to_centroids(totals: list[Row], model: TopicModel) -> np.ndarray:
    """Scale sums to integer centroids small enough for exact float32 dot products with documents."""
    sums = np.array([row.total for row in totals]).reshape(-1, model.dimensions)
    return np.rint(_scale_to_norm(sums, _CENTROID_NORM)).astype(np.float32)


def _find_nearest_centroids(vectors: pa.Array, centroids: np.ndarray) -> np.ndarray:
    return (_unpack_vectors(vectors) @ centroids.T).argmax(axis=1)


def _scale_to_norm(vectors: np.ndarray, norm: int) -> np.ndarray:
    """Scale integer-valued row vectors to the given L2 norm. Zero vectors are left unchanged."""
    return norm * (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    )


def _pack_vectors(vectors: np.ndarray) -> pa.Array:
    quantized = np.rint(_scale_to_norm(vectors, _DOCUMENT_NORM)).astype(np.int8)
    return pa.array([row.tobytes() for row in quantized], pa.binary())


def _unpack_vectors(vectors: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.int8).reshape(
        len(vectors), -1
    )
