"""Sales reports by period, geography and product.

Each report takes ``sales`` as returned by ``read_sales`` or ``Warehouse.sales``: one row per fact,
with the dimension attributes as of its order day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    grouping_id,
    lag,
    lead,
    lit,
    sequence,
)

from starload.functions.dates import truncate_to_month
from starload.functions.money import cast_to_total_type, total
from starload.operators.dimension import get_latest_versions
from starload.operators.ordering import top_n_per_group
from starload.plans.star import count_lines, read_categorised_sales, read_sales
from starload.runtime import repartition_by_row_count, materialize
from starload.schemas import BIGINT, DATE, PRODUCTS, TOTAL, columns
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import PartitionedTable

PRODUCT_MONTHS = columns(
    product_code=BIGINT,
    order_month=DATE,
    order_count=BIGINT,
    amount=TOTAL,
    cumulative_amount=TOTAL,
)


def calendar_rollup(sales: DataFrame, line_count: int = 0) -> DataFrame:
    """Roll up lines, distinct orders and customers, and amount by month, quarter, year and overall.

    Distinct counts are not additive across months. To avoid recomputing them at each level, an
    order or customer is counted only in its first active month of each period. ``line_count``
    is an upper bound on the row count of ``sales``, used only to size partitions.
    """
    entities = sales.selectExpr(
        "order_day",
        """stack(2, true, order_number, order_amount, false, customer_number, NULL)
            AS (is_order, id, order_amount)""",
    )
    entity_window = Window.partitionBy("is_order", "id").orderBy("order_month")
    entity_months = _aggregate_sales(entities, "is_order", "id", "order_month")
    monthly_totals = (
        repartition_by_row_count(entity_months, line_count, "is_order", "id")
        .withColumn("earlier_month", lag("order_month").over(entity_window))
        .groupBy("is_order", "order_month", "earlier_month")
        .agg(
            count("*").alias("parties"),
            F.sum("line_count").alias("line_count"),
            F.sum("amount").alias("amount"),
        )
    )
    periods = monthly_totals.selectExpr(
        "*",
        """stack(4,
            'month', order_month,
            'quarter', trunc(order_month, 'quarter'),
            'year', trunc(order_month, 'year'),
            'total', NULL
        ) AS (level, period_start)""",
    )
    grand_total_placeholder = sales.sparkSession.sql("SELECT 'total' AS level")
    is_first_in_period = "(earlier_month IS NULL OR earlier_month < period_start)"
    return (
        periods.unionByName(grand_total_placeholder, allowMissingColumns=True)
        .groupBy(
            "level",
            expr("year(period_start) AS year"),
            expr("tinyint(if(level = 'year', NULL, quarter(period_start))) AS quarter"),
            expr("tinyint(if(level = 'month', month(period_start), NULL)) AS month"),
        )
        .agg(
            expr("sum(if(is_order, line_count, 0)) AS line_count"),
            expr(
                f"sum(if(is_order AND {is_first_in_period}, parties, 0)) AS order_count"
            ),
            expr(
                f"sum(if(NOT is_order AND {is_first_in_period}, parties, 0)) AS customer_count"
            ),
            total("amount").alias("amount"),
        )
    )


def sales_cube(sales: DataFrame, *keys: str) -> DataFrame:
    """Compute line count and amount for each subset of ``keys``, which may include ``order_month``.

    ``rolled_up`` is the grouping ID: one bit is set per rolled-up key, with the last key as the
    least significant bit. It distinguishes subtotals from null key values.
    """
    # Pre-aggregate to the finest grain, since cube duplicates its input for every grouping set.
    return (
        _aggregate_sales(sales, *keys)
        .cube(*keys)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_count").alias("line_count"),
            total("amount").alias("amount"),
        )
        .select("rolled_up", *keys, "line_count", "amount")
    )


def sales_by_category_transition(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate sales by the product's category at order time and its latest category."""
    latest_products = get_latest_versions(dim_product, PRODUCTS)
    return (
        _aggregate_sales(sales, "product_code", "product_category")
        .join(
            latest_products.selectExpr(
                "product_code", "product_category AS category_now"
            ),
            "product_code",
        )
        .groupBy(col("product_category").alias("category_then"), "category_now")
        .agg(
            count("*").alias("product_count"),
            F.sum("line_count").alias("line_count"),
            total("amount").alias("amount"),
        )
    )


def best_sellers(sales: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products by amount per month and category, ties broken by lowest code."""
    group_keys = ["order_month", "product_category"]
    product_sales = _aggregate_sales(sales, *group_keys, "product_code")
    ranked = top_n_per_group(
        product_sales, group_keys, [desc("amount"), "product_code"], top, "sales_rank"
    )
    return ranked.select(
        *group_keys, "sales_rank", "product_code", "line_count", "amount"
    )


def monthly_product_sales(sales: DataFrame, line_count: int = 0) -> DataFrame:
    """Return one row per product and month, from its first sale to the last sale of any product.

    ``line_count`` is an upper bound on the row count of ``sales``, used only to size partitions.
    """
    sales = repartition_by_row_count(sales, line_count, "product_code", "order_number")
    monthly_sales = materialize(
        sales.groupBy(
            "product_code", truncate_to_month("order_day").alias("month")
        ).agg(
            count_distinct("order_number").alias("orders"),
            total("order_amount").alias("sold"),
        )
    )
    last_month = monthly_sales.agg(F.max("month")).first()[0]
    product_window = Window.partitionBy("product_code").orderBy("month")
    fill_end_month = coalesce(
        add_months(lead("month").over(product_window), -1), lit(last_month)
    )
    return (
        monthly_sales.withColumn(
            "cumulative_amount", cast_to_total_type(F.sum("sold").over(product_window))
        )
        .withColumn("quiet_until", fill_end_month)
        .selectExpr(
            "*",
            "explode(sequence(month, quiet_until, INTERVAL 1 MONTH)) AS order_month",
        )
        .selectExpr(
            "product_code",
            "order_month",
            "if(order_month = month, orders, 0) AS order_count",
            "if(order_month = month, sold, 0) AS amount",
            "cumulative_amount",
        )
    )


def daily_trend(sales: DataFrame, key: str) -> DataFrame:
    """Return zero-filled daily amounts per ``key`` with rolling 7-day and month-to-date sums."""
    daily_sales = materialize(_aggregate_sales(sales, key, "order_day"))
    first_day, last_day = daily_sales.agg(
        F.min("order_day"), F.max("order_day")
    ).first()
    date_spine = sequence(lit(first_day).cast("date"), lit(last_day).cast("date"))
    daily_series = (
        daily_sales.select(key)
        .distinct()
        .withColumn("order_day", explode(date_spine))
        .unionByName(daily_sales, allowMissingColumns=True)
        .groupBy(key, "order_day")
        .agg(total("amount").alias("amount"))
    )
    rolling_7d_window = Window.partitionBy(key).orderBy("order_day").rowsBetween(-6, 0)
    mtd_window = Window.partitionBy(key, truncate_to_month("order_day")).orderBy(
        "order_day"
    )
    return daily_series.select(
        "*",
        cast_to_total_type(F.sum("amount").over(rolling_7d_window)).alias("amount_7d"),
        cast_to_total_type(F.sum("amount").over(mtd_window)).alias("month_to_date"),
    )


def _aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    return (
        sales.withColumn("order_month", truncate_to_month("order_day"))
        .groupBy(*keys)
        .agg(count("*").alias("line_count"), total("order_amount").alias("amount"))
    )


def sales_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, orders, customers and sales by month, quarter, year and in total."""
    return calendar_rollup(read_sales(spark, data_dir), count_lines(spark, data_dir))


def sales_state_category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by customer state, product category and month, with every subtotal."""
    sales = read_sales(spark, data_dir, ["customer_state"], ["product_category"])
    return sales_cube(sales, "customer_state", "product_category", "order_month")


def category_sales_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales by historical category with sales restated to each product's latest one."""
    sales = read_sales(spark, data_dir, product_attributes=["product_category"])
    return sales_by_category_transition(
        sales, read_input(spark, data_dir, "dim_product")
    )


def top_products_by_category_month(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank the best-selling products of each category and month."""
    return best_sellers(read_categorised_sales(spark, data_dir), top)


def product_monthly_snapshot_fact(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write and return monthly and cumulative sales per product, including months with no sales."""
    table = PartitionedTable(
        work_folder(spark, root),
        "fact_product_month",
        PRODUCT_MONTHS,
        partition_by="order_month",
    )
    table.replace(
        monthly_product_sales(read_sales(spark, data_dir), count_lines(spark, data_dir))
    )
    return table.read()


def category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zero-filled daily sales per category with rolling 7-day and month-to-date sums."""
    return daily_trend(read_categorised_sales(spark, data_dir), "product_category")
