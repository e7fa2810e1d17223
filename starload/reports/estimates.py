"""Approximate reports built from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)
from pyspark.sql.types import BinaryType

from starload.functions.dates import truncate_to_month, seconds_between
from starload.plans.star import read_categorised_sales
from starload.schemas import BIGINT, DATE, TEXT, columns
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import Table

DAILY_BUYER_SKETCHES = columns(
    product_category=TEXT, order_day=DATE, line_count=BIGINT, buyers=BinaryType()
)
# 2 ** 14 HyperLogLog registers: at most 16 KB per sketch, and a standard error under 1%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000


def build_daily_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of buyers per category and day."""
    return sales.groupBy("product_category", "order_day").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_number", _REGISTER_BITS).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category and ``period`` (each yyyy-MM month, plus ``all``)."""
    periods = explode(array(date_format("order_day", "yyyy-MM"), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("product_category", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers"),
        )
    )


def arrival_lag_percentiles(lines: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of the order-to-entry lag in seconds, by order month.

    Each result is an observed value, with no interpolation.
    """
    lag_seconds = seconds_between("order_date", "entry_date")
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly_percentiles = (
        lines.dropna(subset=["order_date", "entry_date"])
        .groupBy(truncate_to_month("order_date").alias("order_month"))
        .agg(
            count("*").alias("line_count"),
            lit(list(percentiles)).alias("percentile"),
            percentile_approx(lag_seconds, probabilities, _RANK_ACCURACY).alias(
                "lag_seconds"
            ),
        )
    )
    return monthly_percentiles.select(
        "order_month", "line_count", inline(arrays_zip("percentile", "lag_seconds"))
    ).select("order_month", "percentile", "line_count", "lag_seconds")


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Estimate each category's distinct buyers by month and overall, from stored daily sketches."""
    sketch_table = Table(
        work_folder(spark, root), "daily_buyer_sketches", DAILY_BUYER_SKETCHES
    )
    sketch_table.replace(
        build_daily_buyer_sketches(read_categorised_sales(spark, data_dir))
    )
    return estimate_distinct_buyers(sketch_table.read())


def approx_arrival_lag_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate arrival lag percentiles by order month, to size the lookback window for rebuilds."""
    return arrival_lag_percentiles(
        read_input(spark, data_dir, "sales_order"), percentiles
    )
