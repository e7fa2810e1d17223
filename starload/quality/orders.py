"""Reconciliation of staged order lines against the load output."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lead,
    when,
    zeroifnull,
)

from starload import schemas
from starload.functions.dates import (
    CALENDAR_START,
    OPEN_END_DATE,
    build_date_dimension,
    truncate_to_day,
    timestamp_literal,
)
from starload.functions.money import total
from starload.operators.ordering import number_rows
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.plans import star
from starload.runtime import materialize
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import Table

# Numbers are bucketed into blocks of 2 ** _BLOCK_BITS to bound the window partition size.
_BLOCK_BITS = 14


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the maximal ranges of integers missing between a column's minimum and maximum.

    Gaps within a block are found with a per-block window. Only the block boundaries are sorted
    globally, to find the gaps between blocks.
    """
    numbers = df.selectExpr(
        f"`{column}` AS n", f"shiftright(`{column}`, {_BLOCK_BITS}) AS block"
    )
    next_number = lead("n").over(Window.partitionBy("block").orderBy("n"))
    within_block_pairs = numbers.distinct().select(
        col("n").alias("below"), next_number.alias("above")
    )

    block_bounds = numbers.groupBy("block").agg(
        F.max("n").alias("below"), F.min("n").alias("above")
    )
    ranked_blocks = number_rows(block_bounds, ["block"], "place")
    cross_block_pairs = ranked_blocks.selectExpr("place + 1 AS place", "below").join(
        ranked_blocks.select("place", "above"), "place"
    )
    adjacent_pairs = within_block_pairs.unionByName(cross_block_pairs.drop("place"))
    return adjacent_pairs.filter("above - 1 > below").selectExpr(
        "below + 1 AS gap_start",
        "above - 1 AS gap_end",
        "above - 1 - below AS missing_count",
    )


def count_lines_per_day(lines: DataFrame) -> DataFrame:
    """Count lines ordered and entered per day, zero-filled between the first and last event."""
    events = lines.selectExpr(
        "stack(2, date(order_date), true, date(entry_date), false) AS (date, is_order)"
    )
    daily_counts = materialize(
        events.filter(col("date").between(CALENDAR_START, OPEN_END_DATE))
        .groupBy("date")
        .agg(
            expr("count_if(is_order) AS ordered"),
            expr("count_if(NOT is_order) AS entered"),
        )
    )
    first_day, last_day = daily_counts.agg(F.min("date"), F.max("date")).first()
    dim_date = build_date_dimension(
        lines.sparkSession, first_day or OPEN_END_DATE, last_day or CALENDAR_START
    )
    return dim_date.join(daily_counts, "date", "left").selectExpr(
        *dim_date.columns,
        "coalesce(ordered, 0) AS lines_ordered",
        "coalesce(entered, 0) AS lines_entered",
    )


def reconcile_days(lines: DataFrame, timelines: Sequence[Timeline]) -> DataFrame:
    """Compare counts and amounts of staged lines and the resulting facts for each order day.

    Late-arriving facts were entered after their order day, so a same-day load misses them.
    """
    is_fact = star.has_valid_dates() & expr(
        "customer_sk IS NOT NULL AND product_sk IS NOT NULL"
    )
    is_late = is_fact & (truncate_to_day("entry_date") > col("order_day"))
    amount = col("order_amount")
    return (
        join_point_in_time(star.with_order_day(lines), "order_day", timelines, "left")
        .groupBy("order_day")
        .agg(
            count("*").alias("staged_lines"),
            total(amount).alias("staged_amount"),
            count_if(is_fact).alias("fact_lines"),
            total(when(is_fact, amount)).alias("fact_amount"),
            count_if(is_late).alias("late_lines"),
            total(when(is_late, amount)).alias("late_amount"),
        )
        .withColumn("dropped_lines", expr("staged_lines - fact_lines"))
    )


def reconcile_orders(
    lines: DataFrame, dim_order: DataFrame, loaded_until: date
) -> DataFrame:
    """Find orders missing from staging or the dimension, or whose stored date matches no line.

    An order is expected in the dimension if it has a line entered before ``loaded_until``.
    """
    stored_orders = dim_order.selectExpr(
        "order_sk AS order_number", "effective_date AS stored_date", "true AS is_stored"
    )
    staged_order_days = (
        star.with_order_day(lines)
        .groupBy("order_number", "order_day")
        .agg(
            count("*").alias("line_count"),
            bool_or(col("entry_date") < timestamp_literal(loaded_until)).alias(
                "is_due"
            ),
        )
    )
    problem_sql = """
        CASE
            WHEN count(is_stored) = 0 THEN if(bool_or(is_due), 'missing_in_dimension', NULL)
            WHEN count(line_count) = 0 THEN 'missing_in_staging'
            WHEN NOT bool_or(order_day <=> stored_date) THEN 'date_mismatch'
        END
    """
    return (
        staged_order_days.join(stored_orders, "order_number", "full")
        .groupBy("order_number")
        .agg(
            expr(problem_sql).alias("problem"),
            F.max("stored_date").alias("stored_date"),
            F.min("order_day").alias("staged_date"),
            zeroifnull(F.sum("line_count")).alias("line_count"),
        )
        .filter("problem IS NOT NULL")
    )


def order_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the staged order numbers, which may indicate rows skipped during ingestion."""
    return find_missing_ranges(
        read_input(spark, data_dir, "sales_order"), "order_number"
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order lines per calendar day to detect days with no ingestion run."""
    return count_lines_per_day(read_input(spark, data_dir, "sales_order"))


def dropped_lines_report(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Quarantine staged order lines that produce no fact row, recording the rejection reason."""
    timelines = star.build_timelines_with_gaps(
        read_input(spark, data_dir, "dim_customer"),
        read_input(spark, data_dir, "dim_product"),
    )
    classified = star.classify_lines(
        read_input(spark, data_dir, "sales_order"), timelines
    )
    quarantine = Table(
        work_folder(spark, root), "dropped_lines", schemas.DROPPED_ORDER_LINES
    )
    quarantine.replace(classified.filter("reason IS NOT NULL"))
    return quarantine.read()


def daily_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts and amounts between staged lines and the resulting facts."""
    lines = read_input(spark, data_dir, "sales_order")
    return reconcile_days(lines, star.read_timelines(spark, data_dir))


def order_dimension_reconciliation(
    spark: SparkSession, data_dir: str, *, loaded_until: date = date(2024, 3, 1)
) -> DataFrame:
    """Compare the order dimension with staging to find missing, orphaned and misdated orders."""
    lines = read_input(spark, data_dir, "sales_order")
    return reconcile_orders(
        lines, read_input(spark, data_dir, "dim_order"), loaded_until
    )
