"""Co-purchase analysis by product category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct

from starload import limits
from starload.functions.dates import truncate_to_month
from starload.functions.money import cast_to_total_type, total
from starload.operators.lookup import HotKeys
from starload.operators.pairs import generate_pairs
from starload.plans.star import read_categorised_sales
from starload.runtime import repartition_by_row_count, materialize

# Orders are counted once per month, so all steps before the final sum can be partitioned by these.
_ORDER_KEYS = ["order_number", "order_month"]
_BASKET_KEYS = [*_ORDER_KEYS, "order_day"]


def aggregate_category_pairs(sales: DataFrame) -> DataFrame:
    """Aggregate the count and amount of co-purchased line pairs by month and category pair.

    Line pairs are never generated. Their totals are derived from each order's per-category line
    counts and amounts, minus the contribution of same-product pairs.

    Lines are shuffled once by order, then aggregated, paired and counted within each partition.
    This uses window functions because chained group-bys would hold several hash tables in one
    task at a time. Skewed orders too large for one task are aggregated across many tasks instead.
    """
    lines = materialize(
        sales.select(
            "order_number",
            "order_day",
            col("product_category").alias("category"),
            "product_code",
            "order_amount",
        )
    ).withColumn("order_month", truncate_to_month("order_day"))
    hot_keys = HotKeys.of(lines, _ORDER_KEYS)
    is_hot_key = hot_keys.key_hash.isin(list(hot_keys.salts))
    # Size partitions for both the input lines and the category pairs generated from them.
    work_rows = 2 * hot_keys.row_count
    non_skewed = repartition_by_row_count(
        lines.filter(~is_hot_key).repartition(*_ORDER_KEYS), work_rows, *_ORDER_KEYS
    )
    category_totals = _totals_in_place(non_skewed)
    if hot_keys.salts:
        category_totals = category_totals.unionByName(
            _aggregate_totals_distributed(lines.filter(is_hot_key))
        )
    day_window = Window.partitionBy(*_ORDER_KEYS, "category1", "category2").orderBy(
        "order_day"
    )
    return (
        _aggregate_basket_pairs(
            category_totals, lines.select("category").distinct().count(), work_rows
        )
        .withColumn("is_first_day", row_number().over(day_window) == 1)
        .groupBy("order_month", "category1", "category2")
        .agg(
            F.sum("pairs").alias("pair_count"),
            expr("count(order_number) FILTER (WHERE is_first_day)").alias(
                "order_count"
            ),
            total("amount").alias("amount"),
        )
    )


def _totals_in_place(lines: DataFrame) -> DataFrame:
    """Compute line and pair counts and amounts per basket and category using window functions."""
    product_window = Window.partitionBy(*_BASKET_KEYS, "category", "product_code")
    ordered_window = Window.partitionBy(*_BASKET_KEYS, "category").orderBy(
        "product_code"
    )
    category_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = lines.withColumn("repeats", count("*").over(product_window)).select(
        *_BASKET_KEYS,
        "category",
        row_number().over(ordered_window).alias("place"),
        count("*").over(category_window).alias("lines"),
        cast_to_total_type(F.sum("order_amount").over(category_window)).alias("amount"),
        F.sum("repeats").over(category_window).alias("same_product_pairs"),
        F.sum(expr("repeats * order_amount"))
        .over(category_window)
        .alias("same_product_amount"),
    )
    return _with_intra_category_pairs(totals.filter("place = 1"))


def _aggregate_totals_distributed(lines: DataFrame) -> DataFrame:
    """Compute the same totals as ``_totals_in_place`` without shuffling a basket to one task."""
    return _with_intra_category_pairs(
        lines.groupBy(*_BASKET_KEYS, "category", "product_code")
        .agg(count("*").alias("lines"), total("order_amount").alias("amount"))
        .groupBy(*_BASKET_KEYS, "category")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(amount) AS amount"),
            expr("sum(CAST(lines AS DECIMAL(18)) * lines) AS same_product_pairs"),
            expr("sum(lines * amount) AS same_product_amount"),
        )
    )


def _with_intra_category_pairs(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        *_BASKET_KEYS,
        "category",
        "lines",
        "amount",
        "(CAST(lines AS DECIMAL(18)) * lines - same_product_pairs) div 2 AS own_pairs",
        "lines * amount - same_product_amount AS own_amount",
    )


def _aggregate_basket_pairs(
    category_totals: DataFrame, category_count: int, work_rows: int
) -> DataFrame:
    """Compute the number of line ``pairs`` and their ``amount`` per basket and category pair.

    A category with intra-category pairs is duplicated and paired with its copy, so a single pass
    produces both intra-category and cross-category pairs.
    """
    copy_flags = expr("explode(if(own_pairs > 0, array(false, true), array(false)))")
    items = (
        category_totals.withColumn("is_copy", copy_flags)
        .withColumn("item", struct("category", "is_copy"))
        .drop("category", "is_copy")
    )
    max_basket_size = 2 * category_count
    if max_basket_size > limits.get_max_pair_rows(category_totals.sparkSession):
        # Pair generation then makes extra passes to detect oversized baskets that need tiling.
        items, max_basket_size = materialize(items), None
    is_cross_category = """
        NOT item1.is_copy AND category1 < category2
        AND order_number IS NOT NULL AND order_day IS NOT NULL
    """
    return (
        generate_pairs(
            items, _BASKET_KEYS, "item", max_basket_size, _ORDER_KEYS, work_rows
        )
        .selectExpr("*", "item1.category AS category1", "item2.category AS category2")
        .filter(f"if(item2.is_copy, category1 <=> category2, {is_cross_category})")
        .selectExpr(
            *_BASKET_KEYS,
            "category1",
            "category2",
            "if(item2.is_copy, own_pairs1, lines1 * lines2) AS pairs",
            "if(item2.is_copy, own_amount1, amount1 * lines2 + amount2 * lines1) AS amount",
        )
    )


def category_pair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the co-purchase fact by month and product category pair."""
    return aggregate_category_pairs(read_categorised_sales(spark, data_dir))
