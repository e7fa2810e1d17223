"""Sequence, deduplicate and bucket staged order lines, and detect stale surrogate keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct

from starload import schemas
from starload.functions.dates import timestamp_literal
from starload.functions.money import total
from starload.operators.copies import READ_POSITION, with_read_position
from starload.operators.ordering import number_rows
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.operators.scd import merge_extract
from starload.plans.star import with_order_day
from starload.runtime import materialize, run_concurrently
from starload.schemas import CUSTOMERS
from starload.sources.catalog import Database
from starload.sources.folders import work_folder
from starload.sources.inputs import get_extract, read_input
from starload.sources.tables import VersionedTable

ARRIVAL_ORDER = (
    "entry_date",
    "order_number",
    "product_code",
    "customer_number",
    "order_date",
    "order_amount",
)


def order_row_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign staged order lines deterministic, gapless, 1-based row numbers in arrival order."""
    lines = read_input(spark, data_dir, "sales_order")
    sort_keys = [*map(asc_nulls_last, ARRIVAL_ORDER), READ_POSITION]
    numbered = number_rows(with_read_position(lines), sort_keys, "row_seq")
    return numbered.select("row_seq", *lines.columns)


def order_staging_dedup(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Remove exact duplicates appended by retried imports from a stored copy of order staging.

    ``copies`` records the number of times each line occurred.
    """
    schema = schemas.columns(schemas.SALES_ORDER, copies=schemas.BIGINT)
    table = VersionedTable(
        work_folder(spark, root) / "staging", "sales_order_copy", schema
    )
    table.start_from(
        read_input(spark, data_dir, "sales_order").withColumn("copies", lit(1))
    )
    deduped = (
        table.read()
        .groupBy(*schemas.SALES_ORDER.names)
        .agg(F.sum("copies").alias("copies"))
    )
    table.publish(deduped, "distinct")
    return table.read()


def bucketed_order_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    max_order_lines: int = 10_000_000,
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Write lines and orders bucketed by order key, then aggregate each order without a shuffle.

    Defaults to one bucket per shuffle partition and a run-specific database. An order is treated
    as a skewed key only if its exact line count exceeds ``max_order_lines``.
    """
    catalog = Database.create(work_folder(spark, root) / "bucketed", database)
    staged = read_input(spark, data_dir, "sales_order")
    dim_order = read_input(spark, data_dir, "dim_order")
    line_counts = staged.groupBy("order_number").count()
    lines, orders, skewed_order_count = run_concurrently(
        spark,
        lambda: catalog.replace_bucketed_table(
            "sales_order", staged, "order_number", buckets
        ),
        lambda: catalog.replace_bucketed_table(
            "dim_order", dim_order, "order_sk", buckets
        ),
        line_counts.filter(col("count") > max_order_lines).count,
    )
    # One task reads a whole bucket. If a bucket is skewed, grouping on a derived key makes
    # Spark read regular file splits instead, and shuffle only their partial aggregates.
    group_key = struct("order_number") if skewed_order_count else col("order_number")
    totals = lines.groupBy(group_key.alias("order_sk")).agg(
        count("*").alias("line_count"), total("order_amount").alias("amount")
    )
    if skewed_order_count:
        totals = totals.withColumn("order_sk", col("order_sk.order_number"))
    return orders.select("order_sk", "effective_date").join(
        totals.hint("merge"), "order_sk"
    )


def fact_rekey_after_late_extract(
    spark: SparkSession, data_dir: str, *, load_day: date = date(2024, 3, 1)
) -> DataFrame:
    """Return the order lines whose customer key changes once a late-arriving extract is merged."""
    stored = read_input(spark, data_dir, "dim_customer")
    extract = get_extract(read_input(spark, data_dir, "customer_snapshot"), load_day)
    # A merge changes nothing before its load day, so earlier lines and versions are filtered out.
    is_unexpired = col("expiry_date") > load_day
    merged = merge_extract(stored, extract, CUSTOMERS, load_day).filter(is_unexpired)
    timelines = run_concurrently(
        spark,
        lambda: Timeline.of(stored.filter(is_unexpired), CUSTOMERS).renamed(
            "old_customer_sk"
        ),
        lambda: Timeline.of(materialize(merged), CUSTOMERS).renamed("new_customer_sk"),
    )
    lines = read_input(spark, data_dir, "sales_order")
    recent_lines = with_order_day(
        lines.filter(col("order_date") >= timestamp_literal(load_day))
    )
    joined = join_point_in_time(recent_lines, "order_day", timelines, "left")
    return joined.filter("NOT old_customer_sk <=> new_customer_sk").drop(
        "entry_date", "order_day"
    )
