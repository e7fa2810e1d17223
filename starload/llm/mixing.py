"""Corpus sampling to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Documents are grouped into cells, one per combination of labels such as source, language and topic.
Cell token counts are raked one dimension at a time until every label has its target share.
A document's sampling probability is its cell's ratio of fitted tokens to available tokens.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from starload import limits
from starload.functions.draws import deterministic_randint
from starload.llm.corpus import map_and_materialize, deduplicate_by_key
from starload.llm.tokens import hash_words, split_batches
from starload.llm.topics import TopicModel, with_topics
from starload.operators.lookup import lookup_join, measure_bytes, salted_join
from starload.runtime import materialize_as_table
from starload.sources.inputs import read_input

_SAMPLING_RESOLUTION = 2**40


@dataclass(frozen=True)
class TemperatureTarget:
    """Target that weights each label by ``tokens ** exponent``: 1 is proportional, 0 is uniform."""

    exponent: float


MixtureTarget = Mapping[str | None, float] | TemperatureTarget
DEFAULT_TARGETS = {
    "source": TemperatureTarget(0.5),
    "lang": TemperatureTarget(0.7),
    "topic": TemperatureTarget(0.5),
}


@dataclass(frozen=True)
class RakingConfig:
    """Sampling and convergence settings for raking.

    Attributes:
        token_share: fraction of all tokens to sample.
        tolerance: the fit converges when no probability changes by more than this in a sweep.
        max_sweeps: maximum number of sweeps over the dimensions.
    """

    token_share: float = 0.5
    tolerance: float = 1e-6
    max_sweeps: int = 200
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.token_share <= 1 or self.max_sweeps < 1:
            raise ValueError(f"not usable settings: {self}")


def profile_documents(docs: DataFrame, model: TopicModel = TopicModel()) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``n_tokens`` (words) and ``topic`` per document.

    Topics are learned from the whole corpus, for datasets without their own labels; see
    ``with_topics``. Null or empty text gets zero tokens and topic 0, and text is never truncated.
    Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id", "text", "lang", "source").fillna(
        {"text": ""}
    )
    schema = "doc_id long, source string, lang string, n_tokens long, vector binary"
    features = map_and_materialize(
        unique_docs, partial(_profile_batches, model), schema
    )
    return materialize_as_table(with_topics(features, model))


def mix_documents(
    profiles: DataFrame,
    targets: Mapping[str, MixtureTarget],
    settings: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Sample documents so that each label's token share matches its target in every dimension.

    ``profiles`` has one row per document, with ``doc_id``, ``n_tokens`` and a column for each
    target. Returns those columns plus ``probability`` and ``selected``. Sampling uses a hash of
    the id and the seed, so it is reproducible on any cluster.

    A target maps labels, as strings, to weights; omitted labels get zero weight. Null is treated
    as a regular label. Sampling is without replacement, so a label with too few tokens is included
    in full and stays below its target, as ``build_mixture_report`` shows. Documents without tokens
    have probability 0, and empty input gives an empty result.
    """
    if not targets:
        raise ValueError("at least one dimension needs a target")
    labels = array(*(col(name).cast("string") for name in targets))
    docs = profiles.select("doc_id", *targets, "n_tokens", labels.alias("_cell"))
    cells = (
        docs.groupBy("_cell").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0")
    )
    cells = _with_token_targets(
        materialize_as_table(cells), list(targets.values()), settings.token_share
    )
    size_bytes = measure_bytes(cells)
    is_small = size_bytes <= limits.broadcast_bytes(profiles.sparkSession)
    rates = (_rake_locally if is_small else _rake_distributed)(
        cells, len(targets), settings
    )
    docs_with_rates = lookup_join(
        docs, rates, ["_cell"], "left", table_bytes=size_bytes
    )
    probability = when(col("n_tokens") > 0, col("_rate")).otherwise(0.0)
    random_value = (
        deterministic_randint(
            "doc_id", settings.seed, "mixture", 0, _SAMPLING_RESOLUTION - 1
        )
        / _SAMPLING_RESOLUTION
    )
    return docs_with_rates.select(
        *("doc_id", *targets, "n_tokens"),
        probability.alias("probability"),
        (random_value < probability).alias("selected"),
    )


def build_mixture_report(
    mixture: DataFrame, targets: Mapping[str, MixtureTarget]
) -> DataFrame:
    """Report the token share per ``dimension`` and ``label`` at each stage of mixing.

    The shares are ``available``, ``target``, ``expected`` (from the sampling probabilities) and
    ``drawn`` (actually sampled). A share is null when its total is zero.
    """
    tokens = col("n_tokens")
    reports = []
    for name, target in targets.items():
        label_totals = mixture.groupBy(col(name).cast("string").alias("label")).agg(
            F.sum(tokens).alias("available"),
            F.sum(tokens * col("probability")).alias("expected"),
            F.sum(tokens * col("selected").cast("int")).alias("drawn"),
        )
        weight = _target_weight(target, col("label"), col("available"))
        label_totals = materialize_as_table(
            label_totals.where("available > 0").withColumn("target", weight)
        )
        share_cols = ["available", "target", "expected", "drawn"]
        totals = label_totals.select(*map(F.sum, share_cols)).first()
        shares = (
            try_divide(c, lit(total)).alias(c) for c, total in zip(share_cols, totals)
        )
        reports.append(
            label_totals.select(lit(name).alias("dimension"), "label", *shares)
        )
    return reduce(DataFrame.union, reports)


def _target_weight(target: MixtureTarget, label: Column, tokens: Column) -> Column:
    if isinstance(target, TemperatureTarget):
        return F.pow(tokens, target.exponent)
    if any(weight < 0 for weight in target.values()):
        raise ValueError("a target weight is negative")
    weights = {
        str(name): float(weight) for name, weight in target.items() if name is not None
    }
    weight_map = map_from_arrays(
        lit(list(weights)).cast("array<string>"),
        lit(list(weights.values())).cast("array<double>"),
    )
    label_weight = coalesce(try_element_at(weight_map, label), lit(0.0))
    return when(label.isNull(), float(target.get(None, 0))).otherwise(label_weight)


def _null_safe_label_key(dimension: int) -> Column:
    """Return a cell's label as a single-element array, for use as a null-safe join key."""
    return F.slice("_cell", dimension + 1, 1)


def _with_token_targets(
    cells: DataFrame, targets: Sequence[MixtureTarget], token_share: float
) -> DataFrame:
    """Add ``goal<n>``: the target token count for the cell's label in dimension ``n``."""
    for dimension, target in enumerate(targets):
        labelled = cells.withColumn("label", _null_safe_label_key(dimension))
        marginal = labelled.groupBy("label").agg(F.sum("tokens").alias("tokens"))
        weight = _target_weight(target, col("label")[0], col("tokens"))
        scale = marginal.agg(
            try_divide(F.sum("tokens") * token_share, F.sum(weight))
        ).first()[0]
        token_targets = marginal.select(
            "label", (weight * (scale or 0.0)).alias(f"goal{dimension}")
        )
        cells = materialize_as_table(
            lookup_join(labelled, token_targets, ["label"]).drop("label")
        )
    return cells


def _rake_locally(
    cells: DataFrame, dimensions: int, settings: RakingConfig
) -> DataFrame:
    """Fit sampling rates on the driver. ``cells`` must be small enough to collect."""
    table = cells.orderBy("_cell").toArrow()
    tokens = table["tokens"].to_numpy()
    marginals = [
        (
            pd.factorize(
                pc.list_element(table["_cell"], n).to_pandas(), use_na_sentinel=False
            )[0],
            table[f"goal{n}"].to_numpy(),
        )
        for n in range(dimensions)
    ]
    rates = np.full(len(tokens), settings.token_share)
    for _ in range(settings.max_sweeps):
        prev_rates = rates
        for labels, token_targets in marginals:
            fitted = np.bincount(labels, rates * tokens)[labels]
            factors = np.divide(
                token_targets, fitted, out=np.zeros(len(rates)), where=fitted > 0
            )
            rates = np.minimum(rates * factors, 1.0)
        if np.abs(rates - prev_rates).max(initial=0) <= settings.tolerance:
            break
    return cells.sparkSession.createDataFrame(
        pa.table({"_cell": table["_cell"], "_rate": rates})
    )


def _rake_distributed(
    cells: DataFrame, dimensions: int, settings: RakingConfig
) -> DataFrame:
    """Fit sampling rates in Spark for any number of cells, at a cost of several jobs per sweep."""
    cells = cells.withColumn("_rate", lit(settings.token_share))
    for _ in range(settings.max_sweeps):
        cells = cells.withColumn("before", col("_rate"))
        for dimension in range(dimensions):
            labelled = cells.withColumn("label", _null_safe_label_key(dimension))
            fitted = labelled.groupBy("label").agg(
                expr("sum(_rate * tokens) AS fitted")
            )
            rate = expr(
                f"least(_rate * zeroifnull(try_divide(goal{dimension}, fitted)), 1)"
            )
            raked = salted_join(labelled, fitted, ["label"]).withColumn("_rate", rate)
            cells = materialize_as_table(raked.drop("label", "fitted"))
        if cells.where(
            F.abs(col("_rate") - col("before")) > settings.tolerance
        ).isEmpty():
            break
    return cells.select("_cell", "_rate")


def _profile_batches(
    model: TopicModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = hash_words(pc.utf8_lower(batch["text"]))
        columns = {name: batch[name] for name in ("doc_id", "source", "lang")}
        yield pa.record_batch(
            columns | {"n_tokens": words.lengths, "vector": model.vectors(words)}
        )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus, rebalancing its sources, languages and topics."""
    profiles = profile_documents(read_input(spark, data_dir, "documents"))
    return mix_documents(profiles, DEFAULT_TARGETS)
