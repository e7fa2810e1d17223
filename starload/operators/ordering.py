"""Window-style calculations that stay parallel regardless of group size.

A window function processes a whole group in one task, or the whole table if it is unpartitioned.
These operators sort rows into equally sized range partitions instead. Each range is processed
independently, and only one partial aggregate per range is propagated to subsequent ranges.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from starload import limits
from starload.runtime import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)
_ALL_ROWS = (Window.unboundedPreceding, Window.unboundedFollowing)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as ``output_col``, sorted by ``order_by``, from ``after + 1``.

    The result is independent of the partitioning as long as tied rows are identical. Ties stay in
    one range partition, so if there may be many, add ``READ_POSITION`` as the final sort key.
    """
    sorted_df = _sort_into_ranges(df, order_by)
    range_stats = (
        sorted_df.groupBy("_range").agg(F.min("_position"), count("*")).collect()
    )
    offsets = [0] * (1 + max((summary[0] for summary in range_stats), default=0))
    for range_id, first_position, row_count in sorted(range_stats):
        offsets[range_id] = after + 1 - first_position
        after += row_count
    row_number = expr(
        f"_position + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return sorted_df.withColumn(output_col, row_number).drop("_range", "_position")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum of an integer column, or 0 if there is none. New keys start after it."""
    return df.agg(F.max(key)).first()[0] or 0


def _sort_into_ranges(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows, adding a ``_range`` partition ID and a ``_position`` consecutive within it.

    Checkpointing fixes the range boundaries, which Spark would otherwise resample on each action.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(position_cols))


@dataclass(frozen=True)
class OrderedGroups:
    """Builder for window aggregates. Each method adds a column; ``rows`` returns the result."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[str]
    _is_split: bool

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Create a builder, range-partitioning only if a group exceeds the window row limit."""
        max_group_size = (
            df.groupBy(*group_by).count().agg(F.max("count")).first()[0] or 0
        )
        if max_group_size <= limits.get_max_window_rows(df.sparkSession):
            return cls(df, group_by, order_by, False)
        return cls(
            _sort_into_ranges(df, [*group_by, *order_by]), group_by, ["_position"], True
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop("_range", "_position")

    def sum_before(self, output_col: str, value: Column) -> Self:
        """Add the running sum of ``value`` over the group's preceding rows; 0 on its first row."""
        return self._add(
            output_col,
            value,
            aggregate=F.sum,
            frame=_PRECEDING_ROWS,
            summary=F.sum(value),
            merge=lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        )

    def sum_of_group(self, output_col: str, value: Column) -> Self:
        """Add the sum of ``value`` over the whole group."""
        return self._add(
            output_col,
            value,
            aggregate=F.sum,
            frame=_ALL_ROWS,
            summary=F.sum(value),
            merge=lambda local, carry: coalesce(carry, local),
        )

    def last_before(self, output_col: str, value: Column) -> Self:
        """Add the last non-null ``value`` from the group's preceding rows, if any."""
        return self._add(
            output_col,
            value,
            aggregate=lambda column: last(column, ignorenulls=True),
            frame=_PRECEDING_ROWS,
            summary=max_by(value, when(value.isNotNull(), col("_position"))),
            merge=coalesce,
        )

    def _add(
        self,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column], Column],
        frame: tuple[int, int],
        summary: Column,
        merge: Callable[[Column, Column], Column],
    ) -> Self:
        """Aggregate within each range and across the range summaries, then merge both results."""
        partition_cols = [*self._group, "_range"] if self._is_split else self._group
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*self._order)
            .rowsBetween(*frame)
        )
        df = self._rows.withColumn(output_col, aggregate(value).over(window))
        if not self._is_split:
            return replace(
                self, _rows=df.withColumn(output_col, merge(col(output_col), lit(None)))
            )

        range_window = Window.partitionBy(*self._group).orderBy("_range")
        summaries = self._rows.groupBy(*partition_cols).agg(summary.alias("_summary"))
        carry_df = summaries.select(
            struct(*partition_cols).alias("_piece"),
            aggregate(col("_summary"))
            .over(range_window.rowsBetween(*frame))
            .alias("_carried"),
            count("*").over(range_window.rowsBetween(*_ALL_ROWS)).alias("_pieces"),
        )
        # Only a range's first and last groups can span ranges, so at most two rows per range
        # are broadcast.
        carry_df = broadcast(carry_df.filter("_pieces > 1"))
        df = df.join(carry_df, struct(*partition_cols) == col("_piece"), "left")
        df = df.withColumn(output_col, merge(col(output_col), col("_carried")))
        return replace(self, _rows=df.drop(*carry_df.columns))


def exact_quantiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, parts: int
) -> DataFrame:
    """Compute the quantiles that split each group into ``parts`` equal parts, without interpolation.

    Returns one row per group and ``cut`` from 1 to ``parts - 1``, holding the value at position
    ``ceil(cut * n / parts)`` among the group's ``n`` values in ascending order.
    """
    frequency = col("copies")
    value_counts = df.groupBy(*group_by, value_col).agg(count("*").alias("copies"))
    cumulative_counts = (
        OrderedGroups.of(materialize(value_counts), group_by, [value_col])
        .sum_before("below", frequency)
        .sum_of_group("n", frequency)
        .rows
    )
    first_cut = f"below * {parts} div n + 1"
    last_cut = f"least((below + copies) * {parts} div n, {parts - 1})"
    return cumulative_counts.filter(f"{first_cut} <= {last_cut}").select(
        *group_by,
        expr(f"explode(sequence({first_cut}, {last_cut}))").alias("cut"),
        value_col,
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, ranked from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a very large
    group sends at most ``n`` rows per partition to its task.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
