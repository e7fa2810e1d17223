"""Dry runs of dimension merges. A truncated extract shows up as a large number of deletes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload.operators.scd import DimensionDiff
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.inputs import get_extract, read_input


def customer_merge_preview(
    spark: SparkSession, data_dir: str, *, load_day: date = date(2024, 3, 1)
) -> DataFrame:
    """List the customer versions that a day's merge would expire, rename or insert."""
    extract = get_extract(read_input(spark, data_dir, "customer_snapshot"), load_day)
    versions = read_input(spark, data_dir, "dim_customer")
    return DimensionDiff.between(versions, extract, CUSTOMERS).actions(load_day)


def product_merge_preview(
    spark: SparkSession, data_dir: str, *, load_day: date = date(2024, 3, 1)
) -> DataFrame:
    """List the product versions that a day's merge would expire or insert."""
    extract = get_extract(read_input(spark, data_dir, "product_snapshot"), load_day)
    versions = read_input(spark, data_dir, "dim_product")
    return DimensionDiff.between(versions, extract, PRODUCTS).actions(load_day)
