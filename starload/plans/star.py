"""Transform staged order lines into rows of the order dimension and both fact tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, lit, pmod, xxhash64

from starload.functions.dates import (
    CALENDAR_START,
    OPEN_END_DATE,
    date_key,
    truncate_to_day,
    in_time_range,
)
from starload.operators.pairs import generate_incremental_pairs, generate_pairs
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.runtime import run_concurrently
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.inputs import read_input

# Product pairs are generated among facts that share these keys.
BASKET_KEYS = ["order_sk", "order_date"]
_PAIRS_PER_PART = 2_000_000

# The first matching reason for dropping a line from the facts, or null if the line is valid.
_DROP_REASON = f"""
    CASE
        WHEN customer_number IS NULL OR product_code IS NULL
            OR order_date IS NULL OR entry_date IS NULL THEN 'missing_value'
        WHEN order_day NOT BETWEEN DATE '{CALENDAR_START}' AND DATE '{OPEN_END_DATE}'
            THEN 'outside_calendar'
        WHEN entry_date < order_day OR entry_date >= DATE '{OPEN_END_DATE}' THEN 'outside_window'
        WHEN customer_known IS NULL THEN 'unknown_customer'
        WHEN customer_sk IS NULL THEN 'no_customer_version'
        WHEN product_known IS NULL THEN 'unknown_product'
        WHEN product_sk IS NULL THEN 'no_product_version'
    END
"""


def with_order_day(lines: DataFrame) -> DataFrame:
    """Add ``order_day``, which determines a line's dimension versions and its fact partition."""
    return lines.withColumn("order_day", truncate_to_day("order_date"))


def has_valid_dates() -> Column:
    """Check that a line was ordered in the calendar range and entered on or after its order day."""
    return (
        in_time_range("order_date", CALENDAR_START, OPEN_END_DATE)
        & in_time_range("entry_date", CALENDAR_START, OPEN_END_DATE)
        & (col("entry_date") >= truncate_to_day("order_date"))
    )


def timelines(
    dim_customer: DataFrame,
    dim_product: DataFrame,
    customer_attributes: Sequence[str] = (),
    product_attributes: Sequence[str] = (),
) -> list[Timeline]:
    """Build customer and product timelines for point-in-time lookups on any day."""
    return run_concurrently(
        dim_customer.sparkSession,
        lambda: Timeline.of(dim_customer, CUSTOMERS, customer_attributes),
        lambda: Timeline.of(dim_product, PRODUCTS, product_attributes),
    )


def build_timelines_for_day(
    dim_customer: DataFrame, dim_product: DataFrame, day: date
) -> list[Timeline]:
    """Build customer and product timelines for point-in-time lookups on a single day."""
    return run_concurrently(
        dim_customer.sparkSession,
        lambda: Timeline.of_day(dim_customer, CUSTOMERS, day),
        lambda: Timeline.of_day(dim_product, PRODUCTS, day),
    )


def build_timelines_with_gaps(
    dim_customer: DataFrame, dim_product: DataFrame
) -> list[Timeline]:
    """Build customer and product timelines that include validity gaps, for ``classify_lines``."""
    return run_concurrently(
        dim_customer.sparkSession,
        lambda: Timeline.with_gaps(dim_customer, CUSTOMERS, "customer_known"),
        lambda: Timeline.with_gaps(dim_product, PRODUCTS, "product_known"),
    )


def resolve_lines(lines: DataFrame, dimensions: Sequence[Timeline]) -> DataFrame:
    """Add ``order_day`` and the versions valid on that day, dropping invalid or unmatched lines."""
    return join_point_in_time(
        with_order_day(lines.filter(has_valid_dates())), "order_day", dimensions
    )


def classify_lines(lines: DataFrame, dimensions: Sequence[Timeline]) -> DataFrame:
    """Return all lines with their surrogate keys and a drop ``reason`` (null for valid lines)."""
    joined = join_point_in_time(with_order_day(lines), "order_day", dimensions, "left")
    return joined.withColumn("reason", expr(_DROP_REASON))


def read_timelines(
    spark: SparkSession,
    data_dir: str,
    customer_attributes: Sequence[str] = (),
    product_attributes: Sequence[str] = (),
) -> list[Timeline]:
    """Read the input customer and product dimensions as timelines for lookups on any day."""
    return timelines(
        read_input(spark, data_dir, "dim_customer"),
        read_input(spark, data_dir, "dim_product"),
        customer_attributes,
        product_attributes,
    )


def read_sales(
    spark: SparkSession,
    data_dir: str,
    customer_attributes: Sequence[str] = (),
    product_attributes: Sequence[str] = (),
) -> DataFrame:
    """Read and resolve all input lines, with dimension attributes as of each line's order day."""
    dimensions = read_timelines(
        spark, data_dir, customer_attributes, product_attributes
    )
    return resolve_lines(read_input(spark, data_dir, "sales_order"), dimensions)


def count_lines(spark: SparkSession, data_dir: str) -> int:
    """Count the input lines, an upper bound on the row count of ``read_sales``."""
    return read_input(spark, data_dir, "sales_order").count()


def read_categorised_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the resolved lines with a non-null ``product_category`` as of their order day."""
    sales = read_sales(spark, data_dir, product_attributes=["product_category"])
    return sales.filter("product_category IS NOT NULL")


def build_order_dimension_rows(lines: DataFrame) -> DataFrame:
    """Build one dimension row per order, effective from the earliest order day of its lines."""
    orders = lines.groupBy("order_number").agg(
        F.min(truncate_to_day("order_date")).alias("effective_date")
    )
    return orders.selectExpr(
        "order_number AS order_sk",
        "order_number",
        "1 AS version",
        "effective_date",
        f"DATE '{OPEN_END_DATE}' AS expiry_date",
    )


def build_sales_facts(resolved: DataFrame) -> DataFrame:
    """Convert resolved lines to ``fact_sales_order`` rows."""
    return resolved.withColumn("order_date_sk", date_key("order_day")).selectExpr(
        "order_number AS order_sk",
        "customer_sk",
        "product_sk",
        "order_date_sk",
        "order_amount",
        "CAST(order_day AS STRING) AS order_date",
    )


def build_pair_facts(facts: DataFrame) -> DataFrame:
    """Build ``com_sales_order`` rows by pairing facts with different products per order and day."""
    return _as_pair_facts(generate_pairs(facts, BASKET_KEYS, "product_sk"))


def pair_facts_by_day(facts: DataFrame) -> DataFrame:
    """Build ``build_pair_facts`` rows for many days, partitioned to avoid a shuffle on write.

    Each day is one bucket; days with very many pairs are split into several by order number hash.
    """
    basket_sizes = facts.groupBy(*BASKET_KEYS).agg(count("*").alias("n"))
    day_sizes = basket_sizes.groupBy("order_date").agg(
        expr("sum(n * (n + 1) div 2) AS work_rows"), F.max("n").alias("largest")
    )
    day_stats = day_sizes.withColumn(
        "parts", ceil(col("work_rows") / _PAIRS_PER_PART)
    ).collect()
    num_buckets = lit(1)
    if map_entries := [
        f"'{day.order_date}', {day.parts}L" for day in day_stats if day.parts > 1
    ]:
        num_buckets = expr(
            f"coalesce(try_element_at(map({', '.join(map_entries)}), order_date), 1)"
        )
    pairs = generate_pairs(
        facts.withColumn("part", pmod(xxhash64("order_sk"), num_buckets)),
        [*BASKET_KEYS, "part"],
        "product_sk",
        largest_group=max((day.largest for day in day_stats), default=0),
        layout=["order_date", "part"],
        work_rows=sum(day.work_rows for day in day_stats),
    )
    return _as_pair_facts(pairs)


def build_incremental_pair_facts(
    new_facts: DataFrame, existing_facts: DataFrame
) -> DataFrame:
    """Build the new ``com_sales_order`` rows from adding ``new_facts`` to ``existing_facts``."""
    return _as_pair_facts(
        generate_incremental_pairs(new_facts, existing_facts, BASKET_KEYS, "product_sk")
    )


def _as_pair_facts(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        # The condition is always true. Referencing both columns keeps the two sides of the
        # self-join identical, so Spark reuses one shuffle.
        "if(product_sk1 < product_sk2, order_date_sk1, order_date_sk2) AS date_sk",
        "if(product_sk1 < product_sk2, customer_sk1, customer_sk2) AS customer_sk",
        "order_sk",
        "product_sk1",
        "order_amount1 AS amount1",
        "product_sk2",
        "order_amount2 AS amount2",
        "order_date",
    )
