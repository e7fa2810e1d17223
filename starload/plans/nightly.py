"""End-to-end nightly load from a source database or raw files, through staging, to fact tables."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload.functions.dates import timestamp_literal
from starload.ingest.imports import (
    OrderImport,
    get_customer_staging,
    import_snapshot,
    get_product_staging,
)
from starload.ingest.text_loads import TextStaging
from starload.plans.daily import DailyLoad, StagedData
from starload.plans.facts import find_days_with_late_facts, rebuild_partitions
from starload.plans.warehouse import DIMENSIONS, Warehouse, open_warehouse
from starload.runtime import materialize, run_concurrently
from starload.sources.folders import Folder
from starload.sources.inputs import read_input
from starload.sources.relational import DataFrameSource, SourceTable


class NightlySource(Protocol):
    """A source of customers, products and orders for the nightly load."""

    def stage(self, root: Folder, since: date) -> StagedData:
        """Refresh staging; return the extracts and the orders entered on or after ``since``."""

    def staged_orders(self, root: Folder, since: date) -> DataFrame:
        """Return the staged order lines entered on or after ``since``."""


@dataclass(frozen=True)
class SourceDatabase:
    """The three tables of the operational database, staged as delimited text.

    Each is read in ``ranges`` parallel splits. The default depends on the table's row count.
    """

    customer: SourceTable
    product: SourceTable
    sales_order: SourceTable
    ranges: int | None = None

    def stage(self, root: Folder, since: date) -> StagedData:
        customers = get_customer_staging(root)
        products = get_product_staging(root)
        run_concurrently(
            root.spark,
            lambda: import_snapshot(self.customer, customers, self.ranges),
            lambda: import_snapshot(self.product, products, self.ranges),
            lambda: OrderImport(root, self.ranges).run(self.sales_order),
        )
        # Materialize the orders: a load scans them several times, and text is slow to parse.
        orders = materialize(self.staged_orders(root, since))
        return StagedData(customers.read(), products.read(), orders)

    def staged_orders(self, root: Folder, since: date) -> DataFrame:
        return OrderImport(root).entered_since(since)


@dataclass(frozen=True)
class ImportFiles:
    """Numbered lines from customer, product and order files. Staging quarantines invalid lines."""

    customer: DataFrame
    product: DataFrame
    sales_order: DataFrame

    def stage(self, root: Folder, since: date) -> StagedData:
        staging = TextStaging(root)
        run_concurrently(
            root.spark,
            lambda: staging.customers.load(self.customer),
            lambda: staging.products.load(self.product),
            lambda: staging.orders.load(self.sales_order),
        )
        orders = self.staged_orders(root, since)
        return StagedData(staging.customers.rows(), staging.products.rows(), orders)

    def staged_orders(self, root: Folder, since: date) -> DataFrame:
        return (
            TextStaging(root)
            .orders.rows()
            .filter(col("entry_date") >= timestamp_literal(since))
        )


def backfill_late_orders(
    warehouse: Warehouse, source: NightlySource, load_day: date
) -> list[date]:
    """Rebuild and return earlier days with late-arriving facts entered on or after ``load_day``."""
    dimensions = warehouse.timelines()
    days = find_days_with_late_facts(
        source.staged_orders(warehouse.root, load_day), dimensions, load_day
    )
    if days:
        # Lines entered before their order day produce no facts, so skip entries before days[0].
        rebuild_partitions(
            warehouse, source.staged_orders(warehouse.root, days[0]), dimensions, days
        )
    return days


def daily_load_from_text(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 6),
    root: str | None = None,
) -> DataFrame:
    """Run the nightly load from raw import files and return the day's sales facts.

    Rejected lines are quarantined. A dimension member with no valid line is treated as deleted.
    """
    warehouse = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    files = ImportFiles(
        read_input(spark, data_dir, "customer_text"),
        read_input(spark, data_dir, "product_text"),
        read_input(spark, data_dir, "order_text"),
    )
    DailyLoad(warehouse, files.stage(warehouse.root, load_day), load_day).run()
    return warehouse.fact_sales_order.read([str(load_day)])


def daily_load_from_source(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    ranges: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run the nightly load from the source tables and return the day's sales facts.

    The day's extracts and the order lines simulate the source database. They pass through the
    delimited staging tables, where line breaks inside values are replaced with spaces.
    """
    warehouse = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    inputs = StagedData.from_inputs(spark, data_dir, load_day)
    tables = map(DataFrameSource, (inputs.customers, inputs.products, inputs.orders))
    database = SourceDatabase(*tables, ranges)
    DailyLoad(warehouse, database.stage(warehouse.root, load_day), load_day).run()
    return warehouse.fact_sales_order.read([str(load_day)])
