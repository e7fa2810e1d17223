"""Initial full load of an empty warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starload.functions.dates import CALENDAR_START
from starload.operators.dimension import KeyMode
from starload.plans.daily import StagedData
from starload.plans.dimensions import load_dimension, load_orders
from starload.plans.facts import rebuild_all_partitions
from starload.plans.warehouse import Warehouse, open_warehouse
from starload.plans.window import ChangeWindow
from starload.runtime import run_concurrently
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.inputs import get_latest_extract, read_input


def run_initial_load(
    warehouse: Warehouse, staged: StagedData, key_mode: KeyMode = KeyMode.SEQUENCE
) -> None:
    """Load the date, customer, product and order dimensions, then both fact tables for all days.

    Initial versions are effective from ``CALENDAR_START`` so that historical orders match them.
    """
    warehouse.fix_key_mode(key_mode)
    window = ChangeWindow(CALENDAR_START)
    customers, products = (
        replace(dim, key_mode=key_mode) for dim in (CUSTOMERS, PRODUCTS)
    )
    run_concurrently(
        warehouse.spark,
        lambda: load_dimension(
            warehouse.dim_customer, customers, staged.customers, CALENDAR_START
        ),
        lambda: load_dimension(
            warehouse.dim_product, products, staged.products, CALENDAR_START
        ),
        lambda: load_orders(warehouse.dim_order, window.select(staged.orders)),
        warehouse.ensure_calendar,
    )
    window.store(warehouse)
    rebuild_all_partitions(warehouse, staged.orders, warehouse.timelines())


def warehouse_initial_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Load an empty warehouse from the latest extracts and all orders; return the sales facts."""
    warehouse = open_warehouse(spark, data_dir, root)
    staged = StagedData(
        get_latest_extract(read_input(spark, data_dir, "customer_snapshot")),
        get_latest_extract(read_input(spark, data_dir, "product_snapshot")),
        read_input(spark, data_dir, "sales_order"),
    )
    run_initial_load(warehouse, staged)
    return warehouse.fact_sales_order.read()
