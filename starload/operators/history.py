"""Operators to rebuild, repair and purge slowly changing dimension (SCD) history."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import DateType, StructType

from starload.functions.dates import OPEN_END_DATE
from starload.operators.dimension import (
    Dimension,
    has_nonempty_interval,
    is_open,
    valid_on,
)
from starload.operators.ordering import OrderedGroups, number_rows
from starload.sources.literals import literal_dataframe

_EXTRACT_DAYS_SCHEMA = (
    StructType()
    .add("snapshot_date", DateType())
    .add("_day_before", DateType())
    .add("_day_after", DateType())
)


def build_history_from_extracts(
    snapshots: DataFrame, dimension: Dimension, dates: Sequence[date]
) -> DataFrame:
    """Build the dimension in a single pass, with the same result as merging each daily snapshot.

    ``dates`` are the ``snapshot_date`` values in ascending order. Each version covers a run of
    consecutive snapshots in which a member is present with unchanged versioned attributes.
    """
    key = dimension.key
    attributes = [
        name for name in snapshots.columns if name not in (key, "snapshot_date")
    ]
    window = Window.partitionBy(key).orderBy("snapshot_date")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    previous = lag(struct("snapshot_date", *dimension.versioned)).over(window)
    expected_previous = struct(
        col("_day_before").alias("snapshot_date"), *dimension.versioned
    )
    is_run_start = ~previous.eqNullSafe(expected_previous)
    latest_values = {
        name: last(name).over(full_window) for name in dimension.overwritten
    }
    runs = (
        _deduplicate_snapshots(snapshots, dates)
        .withColumns({"_starts_run": is_run_start, **latest_values})
        .withColumn("version", count_if("_starts_run").over(window).cast("int"))
        .groupBy(key, "version")
        .agg(
            *(min_by(name, "snapshot_date").alias(name) for name in attributes),
            F.min("snapshot_date").alias("effective_date"),
            F.max(coalesce("_day_after", lit(OPEN_END_DATE))).alias("expiry_date"),
        )
    )
    return number_rows(runs, ["effective_date", key], dimension.surrogate_key).select(
        dimension.surrogate_key,
        key,
        *attributes,
        "version",
        "effective_date",
        "expiry_date",
    )


def diff_extracts(snapshots: DataFrame, key: str, dates: Sequence[date]) -> DataFrame:
    """Return the changes between consecutive snapshots.

    Each change is one row with the key, the later ``snapshot_date`` and a ``change_type`` (insert,
    update or delete). The ``before`` and ``after`` structs hold the attributes for updates and are
    null otherwise.
    """
    attributes = [
        name for name in snapshots.columns if name not in (key, "snapshot_date")
    ]
    window = Window.partitionBy(key).orderBy("snapshot_date")
    compared = _deduplicate_snapshots(snapshots, dates).withColumns(
        {
            "after": struct(*attributes),
            "before": lag(struct(*attributes)).over(window),
            "_arrived": ~lag("snapshot_date")
            .over(window)
            .eqNullSafe(col("_day_before")),
            "_leaves": ~lead("snapshot_date")
            .over(window)
            .eqNullSafe(col("_day_after")),
        }
    )
    upsert_type = (
        "CASE WHEN _arrived THEN 'insert' WHEN before <> after THEN 'update' END"
    )
    changes = compared.selectExpr(
        key,
        "before",
        "after",
        f"""stack(2, snapshot_date, {upsert_type}, _day_after, if(_leaves, 'delete', NULL))
            AS (snapshot_date, change_type)""",
    )
    update_only_cols = {
        name: expr(f"if(change_type = 'update', {name}, NULL)")
        for name in ("before", "after")
    }
    return changes.filter("change_type IS NOT NULL").withColumns(update_only_cols)


def _deduplicate_snapshots(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Drop duplicate rows and add the previous and next snapshot dates.

    With one row per member and snapshot, window partitions are bounded by the number of dates.
    """
    adjacent_dates = zip(dates, [None, *dates], [*dates[1:], None])
    dates_df = literal_dataframe(
        snapshots.sparkSession, adjacent_dates, _EXTRACT_DAYS_SCHEMA
    )
    return snapshots.distinct().join(broadcast(dates_df), "snapshot_date")


def repair_intervals(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Truncate overlapping versions at the next effective date, drop empty ones and renumber.

    If a member has several versions with the same effective date, only the highest surrogate key
    is kept. Deduplicating first bounds each window partition by the number of dates.
    """
    dedup_keys = [dimension.key, "effective_date"]
    value_cols = [name for name in versions.columns if name not in dedup_keys]
    deduplicated = (
        versions.filter(has_nonempty_interval())
        .groupBy(*dedup_keys)
        .agg(max_by(struct(*value_cols), dimension.surrogate_key).alias("row"))
        .select(*dedup_keys, "row.*")
    )
    window = Window.partitionBy(dimension.key).orderBy("effective_date")
    repaired_cols = {
        "expiry_date": least("expiry_date", lead("effective_date").over(window)),
        "version": row_number().over(window),
    }
    return deduplicated.withColumns(repaired_cols).select(versions.columns)


def number_runs(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Renumber ``version`` so that adjacent rows with equal versioned attributes share a number."""
    end_state = struct(col("expiry_date").alias("day"), *dimension.versioned)
    start_state = struct(col("effective_date").alias("day"), *dimension.versioned)
    is_run_start = (~col("_previous").eqNullSafe(start_state)).cast("int")
    runs = (
        OrderedGroups.of(
            versions, [dimension.key], ["effective_date", dimension.surrogate_key]
        )
        .last_before("_previous", end_state)
        .sum_before("_runs_before", is_run_start)
        .rows
    )
    run_number = (col("_runs_before") + is_run_start).cast("int")
    return runs.withColumn("version", run_number).select(versions.columns)


def merge_runs(runs: DataFrame, dimension: Dimension) -> DataFrame:
    """Collapse each run from ``number_runs`` to its first row, with its last row's expiry date."""
    run_keys = [dimension.key, "version"]
    sort_key = struct("effective_date", dimension.surrogate_key)
    first_row_cols = [
        name for name in runs.columns if name not in (*run_keys, "expiry_date")
    ]
    merged = runs.groupBy(*run_keys).agg(
        min_by(struct(*first_row_cols), sort_key).alias("first"),
        max_by("expiry_date", sort_key).alias("expiry_date"),
    )
    return merged.select(*run_keys, "first.*", "expiry_date").select(runs.columns)


def roll_back(versions: DataFrame, last_good_day: date) -> DataFrame:
    """Restore the versions to their state after the load of ``last_good_day``.

    Overwritten (SCD Type 1) columns have no history, so they keep their current values.
    """
    expiry = col("expiry_date")
    restored_expiry = when(expiry > last_good_day, lit(OPEN_END_DATE)).otherwise(expiry)
    retained_versions = versions.filter(col("effective_date") <= last_good_day)
    return retained_versions.withColumn("expiry_date", restored_expiry)


def purge_unused_versions(
    versions: DataFrame, dimension: Dimension, usage: DataFrame
) -> DataFrame:
    """Keep only versions that are open or referenced by a (key, date) row in ``usage``."""
    # Deduplicate so that a hot key is matched once per date rather than once per transaction.
    usage_dates = usage.toDF("_key", "_day").distinct()
    join_condition = (col(dimension.key) == col("_key")) & valid_on(col("_day"))
    referenced_versions = versions.filter(~is_open()).join(
        usage_dates, join_condition, "left_semi"
    )
    return versions.filter(is_open()).unionByName(referenced_versions)
