"""Order reports: headers, amount outliers and a denormalized export of order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from starload import schemas
from starload.functions.money import total
from starload.operators.lookup import lookup_join
from starload.operators.ordering import exact_quantiles
from starload.operators.point_in_time import join_point_in_time
from starload.plans import star
from starload.runtime import materialize, ensure_min_parallelism
from starload.sources.folders import work_folder
from starload.sources.formats import GZIPPED_CSV, QUOTED_CSV
from starload.sources.inputs import read_input
from starload.sources.tables import Table

EXPORTED_CUSTOMER_COLUMNS = (
    "customer_name",
    "customer_street_address",
    "customer_state",
)
EXPORTED_PRODUCT_COLUMNS = ("product_name", "product_category")
FLAT_ORDER_LINES = schemas.columns(
    schemas.SALES_ORDER,
    **dict.fromkeys(EXPORTED_CUSTOMER_COLUMNS + EXPORTED_PRODUCT_COLUMNS, schemas.TEXT),
)


def order_headers(lines: DataFrame) -> DataFrame:
    """Aggregate lines by order, setting ``is_conflicting`` if customer or order time differs."""
    conflict_sql = "min(customer_number) < max(customer_number) OR min(order_date) < max(order_date)"
    return lines.groupBy("order_number").agg(
        F.min("customer_number").alias("customer_number"),
        F.min("order_date").alias("ordered_at"),
        F.max("entry_date").alias("completed_at"),
        count("*").alias("line_count"),
        count_distinct("product_code").alias("product_count"),
        total("order_amount").alias("amount"),
        expr(f"({conflict_sql}) IS TRUE").alias("is_conflicting"),
    )


def find_amount_outliers(lines: DataFrame, factor: int) -> DataFrame:
    """Return lines above ``factor`` times the lower median of their product's positive amounts."""
    valid_lines = lines.filter("product_code IS NOT NULL AND order_amount > 0")
    medians = exact_quantiles(
        valid_lines, ["product_code"], "order_amount", parts=2
    ).selectExpr("product_code", "order_amount AS median_amount")
    is_outlier = col("order_amount") > col("median_amount") * factor
    return lookup_join(
        valid_lines, materialize(medians), ["product_code"], where=is_outlier
    )


def order_header_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to one row per order, flagging conflicting customers or order times."""
    return order_headers(read_input(spark, data_dir, "sales_order"))


def order_amount_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 50
) -> DataFrame:
    """Flag lines far above their product's median amount as likely data entry errors."""
    return find_amount_outliers(read_input(spark, data_dir, "sales_order"), factor)


def order_lines_flat_export(
    spark: SparkSession,
    data_dir: str,
    *,
    compressed: bool = True,
    root: str | None = None,
) -> DataFrame:
    """Export every order line to CSV with its dimension attributes as of the order date.

    Lines without a matching customer or product version are kept with null attributes. Because
    attributes repeat on every line, files are gzipped unless ``compressed`` is false. Returns
    the data read back from the exported files.
    """
    customers, products = star.read_timelines(
        spark, data_dir, EXPORTED_CUSTOMER_COLUMNS, EXPORTED_PRODUCT_COLUMNS
    )
    lines = star.with_order_day(
        ensure_min_parallelism(read_input(spark, data_dir, "sales_order"))
    )
    file_format = GZIPPED_CSV if compressed else QUOTED_CSV
    export_table = Table(
        work_folder(spark, root), "order_lines_export", FLAT_ORDER_LINES, file_format
    )
    # Join customers last, since their columns are the widest and would inflate any later shuffle.
    export_table.replace(
        join_point_in_time(lines, "order_day", [products, customers], "left")
    )
    return export_table.read()
