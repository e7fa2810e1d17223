"""Skew-aware joins between a large table and a lookup table with few rows per key.

A lookup table within the broadcast limit is broadcast, which avoids shuffling the large side.
Otherwise both sides are shuffled: each hot key is salted in proportion to its share of the rows,
and only the lookup rows for hot keys are replicated.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from starload import limits
from starload.runtime import cached, repartition_by_row_count
from starload.sources.literals import literal_dataframe

# Fraction of rows sampled to detect hot keys. It only affects the plan; every row is joined.
_SAMPLE_FRACTION = 0.01
_ROWS_PER_TASK = 1_000_000
_TABLE_BYTES_PER_TILE = 32 * 2**20
_SALT_COUNTS_SCHEMA = (
    StructType().add("_key_hash", LongType()).add("_salts", IntegerType())
)


def fixed_width_bytes(row_count: int, column_count: int) -> int:
    """Return the in-memory size of fixed-width rows: 8 bytes per column, plus 8 for null flags."""
    return row_count * 8 * (column_count + 1)


def size_in_bytes_agg(rows: DataFrame) -> Column:
    """Build an aggregate expression for the in-memory size of ``rows`` in bytes."""
    sizes = (
        _value_bytes(col(f"`{field.name}`"), field.dataType) for field in rows.schema
    )
    return zeroifnull(F.sum(sum(sizes, lit(8).cast("long"))))


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, StringType | BinaryType):
        return 8 + zeroifnull(octet_length(value))
    if isinstance(data_type, StructType):
        return 16 + sum(
            _value_bytes(value[field.name], field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_bytes = aggregate(
            value, lit(0), lambda acc, x: acc + _value_bytes(x, data_type.elementType)
        )
        return 24 + zeroifnull(element_bytes)
    return 8


def measure_bytes(rows: DataFrame) -> int:
    """Compute the in-memory size of ``rows`` in bytes in a single pass."""
    return rows.select(size_in_bytes_agg(rows)).first()[0]


@dataclass(frozen=True)
class HotKeys:
    """Skewed join keys, identified by hash, and the number of salt buckets each one needs.

    ``row_count`` is the estimated total row count, including keys that are not hot.
    """

    key_hash: Column
    salts: dict[int, int]
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect keys with more than half the rows of an average shuffle partition.

        This yields fewer than two hot keys per partition. A key must also reach the session's hot
        key threshold, which prevents false positives from noise in a small sample.
        """
        return cls.of_each(rows, [keys])[0]

    @classmethod
    def of_each(cls, rows: DataFrame, key_sets: Sequence[Sequence[str]]) -> list[Self]:
        """Detect the hot keys for each set of join keys in a single pass over ``rows``."""
        if not key_sets:
            return []
        spark = rows.sparkSession
        max_salts = 2 * limits.get_shuffle_partitions(spark)
        hashes = [_key_hash(rows, keys) for keys in key_sets]
        sample_counts = (
            rows.select(array(*hashes).alias("hashes"))
            .sample(fraction=_SAMPLE_FRACTION, seed=0)
            .select(posexplode("hashes").alias("join", "hash"))
            .groupingSets([["join"], ["join", "hash"]], "join", "hash")
            .count()
        )
        counts_by_join = [{} for _ in key_sets]
        top_counts = sample_counts.orderBy(desc("count"), "hash").take(
            len(key_sets) * (max_salts + 1)
        )
        for join_index, key, count in top_counts:
            counts_by_join[join_index][key] = count
        row_count = round(counts_by_join[0].get(None, 0) / _SAMPLE_FRACTION)
        min_sample_count = limits.get_hot_key_threshold(spark) * _SAMPLE_FRACTION

        def allocate_salts(key_counts: dict[int | None, int]) -> dict[int, int]:
            total = key_counts.pop(None, 0)
            return {
                key: math.ceil(max_salts * count / total)
                for key, count in key_counts.items()
                if count >= min_sample_count and max_salts * count > total
            }

        return [
            cls(key_hash, allocate_salts(counts), row_count)
            for key_hash, counts in zip(hashes, counts_by_join)
        ]

    def with_one_salt(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's ``_salt`` values.

        The salt is derived from the input partition ID. Unlike a random number, it is stable
        across task retries, and unlike a row hash, it can spread exact duplicates.
        """
        return self._with_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1))")

    def with_every_salt(self, table: DataFrame) -> DataFrame:
        """Replicate each row once for every ``_salt`` value of its key."""
        return self._with_salt(table, "explode(sequence(0, coalesce(_salts, 1) - 1))")

    def _with_salt(self, rows: DataFrame, salt_expr: str) -> DataFrame:
        counts = broadcast(
            literal_dataframe(
                rows.sparkSession, self.salts.items(), _SALT_COUNTS_SCHEMA
            )
        )
        joined = rows.join(counts, self.key_hash == col("_key_hash"), "left")
        return joined.withColumn("_salt", expr(salt_expr)).drop(
            *_SALT_COUNTS_SCHEMA.names
        )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join ``keys`` and an optional extra join condition, ``where``.

    ``table_bytes`` is a known upper bound on the table's size, which avoids measuring it. A
    ``recurring`` lookup is one of many run by the same driver, so it has a lower broadcast limit.
    """

    table: DataFrame
    keys: Sequence[str]
    where: Column | None = None
    table_bytes: float | None = None
    recurring: bool = False

    def fits_a_broadcast(self) -> bool:
        """Return whether the table is within the session's broadcast limit."""
        size = (
            measure_bytes(self.table) if self.table_bytes is None else self.table_bytes
        )
        get_limit = (
            limits.recurring_broadcast_bytes
            if self.recurring
            else limits.broadcast_bytes
        )
        return size <= get_limit(self.table.sparkSession)


def lookup_joins(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each lookup table in order, broadcasting or salting to avoid skew.

    Hot keys are detected in a single pass for all tables that are too large to broadcast.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_like: a cheaper DataFrame with the same hot keys, sampled instead of ``rows``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    large_indices = [
        index for index, lookup in enumerate(lookups) if not lookup.fits_a_broadcast()
    ]
    keys_df = rows if keys_like is None else keys_like
    hot_keys_by_index = dict(
        zip(
            large_indices,
            HotKeys.of_each(keys_df, [lookups[i].keys for i in large_indices]),
        )
    )
    for index, lookup in enumerate(lookups):
        if hot_keys := hot_keys_by_index.get(index):
            table = _salt_for_merge_join(hot_keys, lookup.table)
            keys = [*lookup.keys, "_salt"]
            salted = repartition_by_row_count(
                hot_keys.with_one_salt(rows), hot_keys.row_count, *keys
            )
            rows = _join(salted, table, keys, how, lookup.where)
        else:
            rows = _join(rows, broadcast(lookup.table), lookup.keys, how, lookup.where)
    return rows


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
    table_bytes: float | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a single lookup table. See ``lookup_joins``."""
    return lookup_joins(
        rows, [Lookup(table, keys, where, table_bytes)], how, keys_like=keys_like
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    where: Column | None = None,
) -> DataFrame:
    """Run a salted join to a table that grows with ``rows`` and is never measured or broadcast."""
    return lookup_join(rows, table, keys, how, where=where, table_bytes=math.inf)


@contextmanager
def repeated_lookup(
    rows: DataFrame,
    keys: Sequence[str],
    table_bytes: int,
    then_grouped_by: str,
    times: int = 1,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins ``rows`` to a lookup table, for ``times`` iterations.

    ``rows`` is partitioned once and cached, so only the lookup tables are transferred. They are
    broadcast if their combined size is within the limit. The join then needs no particular
    partitioning, so ``rows`` is partitioned for the aggregation that follows each join. Keys must
    be unique within a group, so that no group is larger than the lookup table.

    Otherwise ``rows`` is partitioned into a square grid of tiles, by join key on one axis and by
    group on the other. Each lookup row is replicated to one grid row and each group is read from
    one grid column, regardless of how many rows the key or group has.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_tasks = limits.get_shuffle_partitions(spark)
    if times * table_bytes <= limits.broadcast_bytes(spark):
        # Spark does not coalesce small cached partitions, so set the partition count explicitly.
        num_tasks = min(max(cores, rows.count() // _ROWS_PER_TASK), max_tasks)
        partitioned = rows.repartition(num_tasks, then_grouped_by).sortWithinPartitions(
            then_grouped_by
        )
        with cached(partitioned) as cached_df:
            yield lambda table: _join(cached_df, broadcast(table), keys)
        return
    target_grid_size = math.ceil(
        max(math.sqrt(2 * cores), table_bytes / _TABLE_BYTES_PER_TILE)
    )
    grid_size = min(target_grid_size, math.isqrt(max_tasks))
    first_tile = pmod(_key_hash(rows, keys), grid_size) * grid_size
    tile_keys = ["_salt", *keys]

    def partition_by_tile(df: DataFrame, offset: Column) -> DataFrame:
        tile_id = (first_tile + col("_salt")).cast("int")
        salted = df.withColumn("_salt", offset).withColumn("_salt", tile_id)
        return salted.repartitionById(
            grid_size * grid_size, "_salt"
        ).sortWithinPartitions(*tile_keys)

    all_offsets = explode(sequence(lit(0), lit(grid_size - 1)))
    with cached(
        partition_by_tile(rows, pmod(xxhash64(then_grouped_by), grid_size))
    ) as tiles:
        yield lambda table: _join(
            tiles, partition_by_tile(table, all_offsets).hint("merge"), tile_keys
        )


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*(col(key).try_cast(rows.schema[key].dataType) for key in keys))


def _salt_for_merge_join(hot_keys: HotKeys, table: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark may underestimate this large table from its compressed files.
    return hot_keys.with_every_salt(table).hint("merge")


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    aliases = {key: f"_table_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    joined = rows.join(table.withColumnsRenamed(aliases), condition, how)
    return joined.drop("_salt", *aliases.values())


def filter_to_key_range(
    table: DataFrame, table_key: str, rows: DataFrame, key: str
) -> DataFrame:
    """Filter ``table`` to keys between the minimum and maximum key in ``rows``.

    Use this before joining a daily batch to the full history. If keys increase over time, file
    statistics let the scan skip most of the table. A single old key in ``rows`` can still cause a
    full scan, so add a ``merge`` hint to that join: increasing keys compress so well that Spark
    may estimate a table with millions of them to be small enough to broadcast.
    """
    min_key, max_key = rows.agg(F.min(key), F.max(key)).first()
    return table.filter(col(table_key).between(lit(min_key), lit(max_key)))
