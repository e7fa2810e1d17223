"""Profiling and change detection for the daily extracts before they are merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr
from pyspark.sql.types import StringType

from starload.functions.text import DELIMITERS, TAB, build_char_class
from starload.operators.history import diff_extracts
from starload.sources.inputs import list_extract_days, read_input


def profile_text_columns(snapshots: DataFrame) -> DataFrame:
    """Compute exact statistics per extract and string column, checking each distinct value once."""
    string_columns = [
        field.name
        for field in snapshots.schema
        if isinstance(field.dataType, StringType)
    ]
    value_counts = (
        snapshots.unpivot("snapshot_date", string_columns, "column_name", "value")
        .groupBy("snapshot_date", "column_name", "value")
        .agg(count("*").alias("copies"))
        .withColumn(
            "has_delimiter", col("value").rlike(build_char_class(DELIMITERS + TAB))
        )
    )
    return value_counts.groupBy("snapshot_date", "column_name").agg(
        expr("sum(copies) AS row_count"),
        expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        expr("sum(if(value = '', copies, 0)) AS empty_count"),
        expr("count(value) AS distinct_count"),
        expr("max(char_length(value)) AS max_length"),
        expr("sum(if(has_delimiter, copies, 0)) AS delimiter_count"),
    )


def _any_changed_sql(*column_names: str) -> str:
    return " OR ".join(f"NOT before.{name} <=> after.{name}" for name in column_names)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the extracts' string columns for nulls, distinct values, lengths and delimiters."""
    customer_profile = profile_text_columns(
        read_input(spark, data_dir, "customer_snapshot")
    )
    return customer_profile.union(
        profile_text_columns(read_input(spark, data_dir, "product_snapshot"))
    )


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full customer extracts into a CDC feed of inserts, updates and deletes."""
    snapshots = read_input(spark, data_dir, "customer_snapshot")
    return diff_extracts(
        snapshots, "customer_number", list_extract_days(snapshots)
    ).selectExpr(
        "customer_number",
        "snapshot_date",
        "change_type",
        f"{_any_changed_sql('customer_name')} AS name_changed",
        f"{_any_changed_sql('customer_street_address')} AS address_changed",
        f"{_any_changed_sql('customer_zip_code', 'customer_city', 'customer_state')} AS other_changed",
    )


def product_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive full product extracts into a CDC feed of inserts, updates and deletes."""
    snapshots = read_input(spark, data_dir, "product_snapshot")
    return diff_extracts(
        snapshots, "product_code", list_extract_days(snapshots)
    ).selectExpr(
        "product_code",
        "snapshot_date",
        "change_type",
        f"{_any_changed_sql('product_name')} AS name_changed",
        f"{_any_changed_sql('product_category')} AS category_changed",
    )
