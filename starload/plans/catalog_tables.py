"""Manage staging and warehouse data as typed, partitioned and bucketed Spark catalog tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct
from pyspark.sql.types import StructType

from starload import limits, schemas
from starload.functions.dates import build_date_dimension
from starload.functions.money import total
from starload.functions.text import CONTROL_A, TAB
from starload.plans.daily import DailyLoad, StagedData
from starload.plans.logs import MaintenanceLog
from starload.plans.warehouse import DIMENSIONS, FACTS, Warehouse, open_warehouse
from starload.runtime import run_concurrently
from starload.sources.catalog import Database, TableDefinition
from starload.sources.folders import work_folder
from starload.sources.inputs import get_latest_extract, read_input
from starload.sources.tables import AppendTable

LOAD_BATCH = "load_batch"
STAGING_TABLES = (
    TableDefinition("customer", schemas.CUSTOMER, separator=TAB),
    TableDefinition("product", schemas.PRODUCT, separator=CONTROL_A),
    TableDefinition("sales_order", schemas.SALES_ORDER, separator=TAB),
    TableDefinition("cdc_time", schemas.CDC_TIME, separator=CONTROL_A),
)


def warehouse_table_definitions(buckets: int) -> list[TableDefinition]:
    """Define the date dimension as text, and the other dimensions and facts as bucketed ORC."""
    bucketed_table = partial(TableDefinition, buckets=buckets)
    fact_table = partial(
        bucketed_table, cluster_by="order_sk", partition_by="order_date"
    )
    return [
        TableDefinition("dim_date", schemas.DIM_DATE, separator=","),
        bucketed_table("dim_customer", schemas.DIM_CUSTOMER, cluster_by="customer_sk"),
        bucketed_table("dim_product", schemas.DIM_PRODUCT, cluster_by="product_sk"),
        bucketed_table("dim_order", schemas.DIM_ORDER, cluster_by="order_sk"),
        fact_table("fact_sales_order", schemas.FACT_SALES_ORDER),
        fact_table("com_sales_order", schemas.COM_SALES_ORDER),
    ]


def publish_clustered(
    warehouse: Warehouse, database: Database, buckets: int
) -> dict[str, list[str]]:
    """Sync the tables in ``warehouse_table_definitions`` from a warehouse to a catalog database.

    Facts and orders share the same bucketing, so joining and grouping by order needs no shuffle.
    The sync is incremental: facts are copied by day, and the order dimension by batch, which is
    why it is partitioned by ``load_batch``. The customer and product dimensions are copied in
    full if they changed. Returns the copied parts, keyed by table name.

    Raises:
        LoadOrderError: maintenance is incomplete, so facts and dimensions are inconsistent.
    """
    MaintenanceLog(warehouse.root).require_finished()

    def publish_table(table: TableDefinition) -> list[str]:
        source_table = getattr(warehouse, table.name)
        read_fn = (
            source_table.read if table.partition_by else lambda _: source_table.read()
        )
        if isinstance(source_table, AppendTable):
            schema = StructType(list(table.schema)).add(LOAD_BATCH, schemas.TEXT)
            table = replace(table, schema=schema, partition_by=LOAD_BATCH)
            read_fn = partial(source_table.read_labelled, LOAD_BATCH)
        return database.mirror(table, source_table.parts(), read_fn)

    tables = warehouse_table_definitions(buckets)
    copied_parts = run_concurrently(
        warehouse.spark, *(partial(publish_table, table) for table in tables)
    )
    return {table.name: parts for table, parts in zip(tables, copied_parts) if parts}


@dataclass(frozen=True)
class WarehouseCatalog:
    """The staging and warehouse databases, which hold ten tables in total."""

    staging: Database
    warehouse: Database
    buckets: int

    def recreate(self) -> None:
        """Create all ten tables empty, first dropping any that were previously created here."""
        for database, table in self._tables().values():
            database.recreate_table(table)

    def insert(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Append each DataFrame to the table named by its key."""
        targets = [self._tables()[name] for name in dfs_by_table]
        writes = (
            partial(database.insert, table, dfs_by_table[table.name])
            for database, table in targets
        )
        run_concurrently(self.staging.folder.spark, *writes)

    def describe(self) -> DataFrame:
        """Return each column's type, partition and bucket flags and counts, read via the catalog."""
        spark = self.staging.folder.spark
        profile_dfs = (
            _describe(spark, db.name, table.name)
            for db, table in self._tables().values()
        )
        return reduce(DataFrame.union, profile_dfs)

    def _tables(self) -> dict[str, tuple[Database, TableDefinition]]:
        staging_tables = {table.name: (self.staging, table) for table in STAGING_TABLES}
        warehouse_tables = {
            table.name: (self.warehouse, table)
            for table in warehouse_table_definitions(self.buckets)
        }
        return staging_tables | warehouse_tables


def _describe(spark: SparkSession, database: str, table: str) -> DataFrame:
    column_stats = [
        struct(
            lit(table).alias("table_name"),
            lit(column.name).alias("column_name"),
            lit(column.dataType).alias("data_type"),
            lit(column.isPartition).alias("is_partition"),
            lit(column.isBucket).alias("is_bucket_key"),
            count("*").alias("row_count"),
            (count("*") - count(column.name)).alias("null_count"),
            count_distinct(column.name).alias("distinct_count"),
        )
        for column in spark.catalog.listColumns(f"{database}.{table}")
    ]
    summary_df = spark.table(f"{database}.{table}").agg(
        array(*column_stats).alias("columns")
    )
    return summary_df.select(inline("columns"))


def warehouse_catalog_init(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int = 8,
    staging_database: str | None = None,
    warehouse_database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Create and populate the staging and warehouse databases, and profile all their columns."""
    folder = work_folder(spark, root) / "databases"
    catalog = WarehouseCatalog(
        Database.create(folder / "staging", staging_database),
        Database.create(folder / "warehouse", warehouse_database),
        buckets,
    )
    catalog.recreate()
    read_table = partial(read_input, spark, data_dir)
    snapshot_tables = ("customer", "product")
    passthrough_tables = ("sales_order", "cdc_time", *DIMENSIONS, *FACTS)
    catalog.insert(
        {
            name: get_latest_extract(read_table(f"{name}_snapshot")).distinct()
            for name in snapshot_tables
        }
        | {name: read_table(name) for name in passthrough_tables}
        | {"dim_date": build_date_dimension(spark)}
    )
    return catalog.describe()


def daily_load_to_catalog(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    buckets: int | None = None,
    database: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Run a daily load, publish to bucketed catalog tables, and query the day's order totals.

    Defaults to one bucket per shuffle partition.
    """
    warehouse = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    warehouse.ensure_calendar()
    DailyLoad(
        warehouse, StagedData.from_inputs(spark, data_dir, load_day), load_day
    ).run()
    target_db = clustered_database(warehouse, database)
    publish_clustered(
        warehouse, target_db, buckets or limits.get_shuffle_partitions(spark)
    )
    return order_totals(target_db, load_day)


def clustered_database(warehouse: Warehouse, name: str | None = None) -> Database:
    """Create a database for ``publish_clustered``. Each name gets its own directory and tables."""
    return Database.create(
        warehouse.root / "clustered" / (name or "unnamed-database"), name
    )


def order_totals(database: Database, day: date) -> DataFrame:
    """Return ``line_count`` and ``amount`` per order for one day, from the published tables."""
    read_table = database.folder.spark.table
    facts_df = read_table(f"{database.name}.fact_sales_order").filter(
        col("order_date") == str(day)
    )
    return (
        facts_df.join(
            read_table(f"{database.name}.dim_order").hint("merge"), "order_sk"
        )
        .groupBy("order_sk", "order_number")
        .agg(count("*").alias("line_count"), total("order_amount").alias("amount"))
        .drop("order_sk")
    )
