"""Point-in-time joins that match each row to the dimension version valid on its date."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    collect_set,
    explode,
    expr,
    lit,
    max_by,
    sort_array,
)

from starload.functions.dates import CALENDAR_START, ONE_DAY, OPEN_END_DATE
from starload.operators.dimension import Dimension, has_nonempty_interval, valid_on
from starload.operators.lookup import Lookup, lookup_joins, measure_bytes
from starload.runtime import materialize


@dataclass(frozen=True)
class Timeline:
    """A dimension's history as non-overlapping periods, each mapped to a single version.

    Where stored versions overlap, the highest surrogate key takes precedence. Resolving overlaps
    once on the dimension prevents join fan-out, so facts need no deduplication afterwards. It
    also limits each member to at most one period per day, regardless of how many versions it has.

    A ``recurring`` timeline is rebuilt for every load, as is its ``Lookup``.
    """

    dimension: Dimension
    periods: DataFrame
    size_bytes: int
    recurring: bool = False

    @classmethod
    def of(
        cls, versions: DataFrame, dimension: Dimension, attributes: Sequence[str] = ()
    ) -> Self:
        """Build a timeline of the full history with the surrogate key and ``attributes``."""
        versions = _select_version_columns(versions, dimension, attributes).filter(
            has_nonempty_interval()
        )
        # Each version adds at most two period boundaries.
        return cls(
            dimension,
            _split_into_disjoint_periods(versions, dimension),
            2 * measure_bytes(versions),
        )

    @classmethod
    def with_gaps(
        cls, versions: DataFrame, dimension: Dimension, flag_col: str
    ) -> Self:
        """Build a full timeline, filling gaps with periods that have a null surrogate key.

        ``flag_col`` is true for every period, which distinguishes a gap from an unknown member.
        """
        calendar_periods = versions.select(
            dimension.key,
            lit(CALENDAR_START).alias("effective_date"),
            lit(OPEN_END_DATE).alias("expiry_date"),
        )
        padded = versions.unionByName(calendar_periods, allowMissingColumns=True)
        timeline = cls.of(padded, dimension)
        return replace(
            timeline, periods=timeline.periods.withColumn(flag_col, lit(True))
        )

    @classmethod
    def of_day(
        cls, versions: DataFrame, dimension: Dimension, as_of_date: date
    ) -> Self:
        """Build a timeline for a single date, which is sufficient for a daily load."""
        valid_df = _select_version_columns(versions, dimension, ()).filter(
            valid_on(as_of_date)
        )
        periods = valid_df.groupBy(dimension.key).agg(
            lit(as_of_date).alias("_from"),
            lit(as_of_date + ONE_DAY).alias("_until"),
            F.max(dimension.surrogate_key).alias(dimension.surrogate_key),
        )
        return cls(dimension, periods, measure_bytes(valid_df), recurring=True)

    def renamed(self, surrogate_key: str) -> Self:
        """Return a copy with the surrogate key column renamed, for a role-playing dimension."""
        periods = self.periods.withColumnRenamed(
            self.dimension.surrogate_key, surrogate_key
        )
        return replace(self, periods=periods)

    def materialized(self) -> Self:
        """Return a materialized copy for reuse across jobs or micro-batches."""
        return replace(self, periods=materialize(self.periods))


def join_point_in_time(
    df: DataFrame, date_col: str, timelines: Sequence[Timeline], how: str = "inner"
) -> DataFrame:
    """Join each row to the version in each timeline that is valid on the date in ``date_col``.

    A row in a gap between versions has no match: an ``inner`` join drops it and a ``left`` join
    returns nulls.
    """
    lookups, boundary_cols = [], []
    for index, timeline in enumerate(timelines):
        start_col = f"_from{index}"
        end_col = f"_until{index}"
        periods = timeline.periods.withColumnsRenamed(
            {"_from": start_col, "_until": end_col}
        )
        in_period = expr(f"{start_col} <= `{date_col}` AND `{date_col}` < {end_col}")
        keys = [timeline.dimension.key]
        lookups.append(
            Lookup(periods, keys, in_period, timeline.size_bytes, timeline.recurring)
        )
        boundary_cols += [start_col, end_col]
    return lookup_joins(df, lookups, how).drop(*boundary_cols)


def _select_version_columns(
    versions: DataFrame, dimension: Dimension, attributes: Sequence[str]
) -> DataFrame:
    return versions.select(
        dimension.key,
        "effective_date",
        "expiry_date",
        dimension.surrogate_key,
        *attributes,
    )


def _split_into_disjoint_periods(
    versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Split each member's versions at every boundary; keep the highest surrogate key per period."""
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    attributes = versions.columns[4:]
    max_key_aggs = [
        F.max(surrogate_key).alias(surrogate_key),
        *(max_by(name, surrogate_key).alias(name) for name in attributes),
    ]
    # After deduplication, a member's row count and date set are bounded by the calendar size.
    intervals = versions.groupBy(key, "effective_date", "expiry_date").agg(
        *max_key_aggs
    )
    window = Window.partitionBy(key)
    boundaries = array_union(
        collect_set("effective_date").over(window),
        collect_set("expiry_date").over(window),
    )
    boundary_indices = """
        sequence(array_position(_bounds, effective_date), array_position(_bounds, expiry_date) - 1)
    """
    periods = (
        intervals.withColumn("_bounds", sort_array(boundaries))
        .withColumn("_index", explode(expr(boundary_indices)))
        .withColumns(
            {"_from": expr("_bounds[_index - 1]"), "_until": expr("_bounds[_index]")}
        )
    )
    return periods.groupBy(key, "_from", "_until").agg(*max_key_aggs)
