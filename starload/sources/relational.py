"""Relational sources for imports, backed by either a JDBC database or DataFrames."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import pairwise
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from starload.functions.dates import timestamp_literal

ROWS_PER_RANGE = 1_000_000
_MIN_ROWS_PER_RANGE = 20_000

# How to partition a read on an integer column: a range count, the upper bounds of all ranges but
# the last (see ``compute_balanced_ranges``), or None to derive the range count from the row count.
Ranges = int | Sequence[int] | None


class IncrementalBatch(NamedTuple):
    """Rows after the previous watermark, up to and including the new watermark ``mark``."""

    rows: DataFrame
    mark: datetime


class SourceTable(Protocol):
    """A table or query in the source system."""

    def read(self, split_by: str | None = None, ranges: Ranges = None) -> DataFrame:
        """Read every row once, in parallel ranges if ``split_by`` names an integer column."""

    def read_after(
        self, column: str, watermark: datetime, split_by: str, ranges: Ranges
    ) -> IncrementalBatch:
        """Read the rows where ``column`` is above ``watermark``, up to its current maximum.

        The upper bound is captured first and applies to every range. Rows that arrive during the
        read are therefore above it and are picked up by the next incremental batch.
        """


class SourceQueries(Protocol):
    """Query interface to the source system."""

    def query(self, sql: str) -> SourceTable:
        """Return a source for a query written in the source system's SQL dialect."""


def range_count(spark: SparkSession, row_count: int, ranges: int | None) -> int:
    """Return ``ranges`` if set, otherwise a count that caps range size and utilizes the cluster."""
    if ranges is None:
        parallelism = min(
            spark.sparkContext.defaultParallelism, row_count // _MIN_ROWS_PER_RANGE
        )
        return max(math.ceil(row_count / ROWS_PER_RANGE), parallelism, 1)
    if ranges < 1:
        raise ValueError("there must be at least one range")
    return ranges


@dataclass(frozen=True)
class JdbcSource:
    """A table, or a subquery written as ``(SELECT ...) name``, read over JDBC.

    ``options`` are passed to Spark's JDBC reader; put credentials there. ``key`` is the default
    integer column for partitioning reads. Column names must resolve in the database without
    quoting. Ranges have equal width unless explicit bounds are given.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    key: str | None = None

    def read(self, split_by: str | None = None, ranges: Ranges = None) -> DataFrame:
        if not (split_by := split_by or self.key):
            return self._load(self.table)
        key_stats = self._measure(self.table, split_by)
        return self._load(self.table, self._predicates(split_by, ranges, *key_stats))

    def read_after(
        self, column: str, watermark: datetime, split_by: str, ranges: Ranges
    ) -> IncrementalBatch:
        # The JDBC driver translates the {ts ...} escape into a native timestamp literal.
        incremental_sql = (
            f"SELECT * FROM {self.table} WHERE {column} > {{ts '{watermark}'}}"
        )
        *key_stats, new_watermark = self._measure(
            f"({incremental_sql}) newer", split_by, f"MAX({column}) AS newest"
        )
        new_watermark = new_watermark or watermark
        bounded_sql = (
            f"({incremental_sql} AND {column} <= {{ts '{new_watermark}'}}) newer"
        )
        return IncrementalBatch(
            self._load(bounded_sql, self._predicates(split_by, ranges, *key_stats)),
            new_watermark,
        )

    def _measure(self, table: str, split_by: str, *extra_aggs: str) -> tuple:
        # Push the aggregates down to the database; Spark would fetch every key over one connection.
        stats_sql = (
            f"COUNT(*) AS row_total, MIN({split_by}) AS low, MAX({split_by}) AS high"
        )
        return self._load(
            f"(SELECT {', '.join([stats_sql, *extra_aggs])} FROM {table}) bounds"
        ).first()

    def _predicates(
        self,
        key: str,
        ranges: Ranges,
        row_count: int,
        min_key: int | None,
        max_key: int | None,
    ) -> list[str] | None:
        if min_key is None:
            return None
        if not isinstance(ranges, Sequence):
            num_ranges = range_count(self.spark, int(row_count), ranges)
            key_span = int(max_key) - int(min_key)
            ranges = [
                int(min_key) + key_span * index // num_ranges
                for index in range(1, num_ranges)
            ]
        if not (bounds := sorted(set(ranges))):
            return None
        inner_predicates = [
            f"{key} > {lower} AND {key} <= {upper}" for lower, upper in pairwise(bounds)
        ]
        return [
            f"{key} <= {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} > {bounds[-1]}",
        ]

    def _load(self, table: str, predicates: list[str] | None = None) -> DataFrame:
        options = {"preferTimestampNTZ": "true", "fetchsize": "10000", **self.options}
        properties = {name: str(value) for name, value in options.items()}
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )
        return df.toDF(*(name.lower() for name in df.columns))


@dataclass(frozen=True)
class JdbcDatabase:
    """A source database accessed over JDBC."""

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, name: str, key: str | None = None) -> JdbcSource:
        """Return a source for the table ``name``, with reads range-partitioned by ``key``."""
        return JdbcSource(self.spark, self.url, name, self.options, key)

    def query(self, sql: str) -> JdbcSource:
        return self.table(f"({sql}) source_query")


@dataclass(frozen=True)
class DataFrameSource:
    """A source table backed by a DataFrame, such as an archived extract.

    Ranges are balanced by row count unless explicit bounds are given.
    """

    rows: DataFrame

    def read(self, split_by: str | None = None, ranges: Ranges = None) -> DataFrame:
        if not split_by:
            return self.rows
        return _repartition_by_key_range(
            self.rows,
            split_by,
            ranges,
            *self.rows.agg(*_key_stats_aggs(split_by)).first(),
        )

    def read_after(
        self, column: str, watermark: datetime, split_by: str, ranges: Ranges
    ) -> IncrementalBatch:
        incremental_df = self.rows.filter(col(column) > timestamp_literal(watermark))
        *key_stats, new_watermark = incremental_df.agg(
            *_key_stats_aggs(split_by), F.max(column)
        ).first()
        new_watermark = new_watermark or watermark
        bounded_df = incremental_df.filter(
            col(column) <= timestamp_literal(new_watermark)
        )
        return IncrementalBatch(
            _repartition_by_key_range(bounded_df, split_by, ranges, *key_stats),
            new_watermark,
        )


@dataclass(frozen=True)
class DataFrameDatabase:
    """A source database backed by named DataFrames and queried with Spark SQL."""

    spark: SparkSession
    tables: Mapping[str, DataFrame]

    def query(self, sql: str) -> DataFrameSource:
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in self.tables
        )
        escaped_sql = sql.replace("{", "{{").replace("}", "}}")
        df = self.spark.sql(f"WITH {ctes} SELECT * FROM ({escaped_sql})", **self.tables)
        return DataFrameSource(df)


def _key_stats_aggs(key: str) -> list[Column]:
    return [
        count("*"),
        count(key),
        kll_sketch_agg_bigint(col(key).cast("bigint"), 8192),
    ]


def _repartition_by_key_range(
    df: DataFrame,
    key: str,
    ranges: Ranges,
    row_count: int,
    key_count: int,
    sketch: bytes,
) -> DataFrame:
    if not isinstance(ranges, Sequence):
        num_ranges = range_count(df.sparkSession, row_count, ranges)
        if num_ranges == 1 or not key_count:
            return df
        ranks = expr(
            f"array({', '.join(f'{index / num_ranges}D' for index in range(1, num_ranges))})"
        )
        quantiles = kll_sketch_get_quantile_bigint(lit(sketch), ranks)
        ranges = df.sparkSession.range(1, numPartitions=1).select(quantiles).first()[0]
    bounds = sorted(ranges)

    def count_bounds_sql(comparison: str) -> str:
        steps = ", ".join(
            str(2**power) for power in range(len(bounds).bit_length(), -1, -1)
        )
        probe = (
            f"get(array({', '.join(f'{bound}L' for bound in bounds)}), n + step - 1)"
        )
        binary_search_step = (
            f"(n, step) -> if({probe} {comparison} `{key}`, n + step, n)"
        )
        return f"aggregate(array({steps}), 0, {binary_search_step})"

    # Spread a skewed key across the ranges it spans, and null keys across all ranges.
    first_range = count_bounds_sql("<")
    last_range = f"nvl2(`{key}`, {count_bounds_sql('<=')}, {len(bounds)})"
    range_id = expr(
        f"{first_range} + pmod(spark_partition_id(), {last_range} - {first_range} + 1)"
    )
    return (
        df.withColumn("_range", range_id)
        .repartitionById(len(bounds) + 1, "_range")
        .drop("_range")
    )
