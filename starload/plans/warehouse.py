"""Warehouse table definitions and access."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starload import schemas
from starload.errors import StarloadError
from starload.functions.dates import build_date_dimension
from starload.operators.dimension import KeyMode
from starload.operators.lookup import Lookup, lookup_joins
from starload.operators.point_in_time import Timeline
from starload.plans import star
from starload.runtime import run_concurrently
from starload.sources.catalog import Database
from starload.sources.folders import Folder, work_folder
from starload.sources.formats import COMMA_TEXT, CONTROL_A_TEXT
from starload.sources.inputs import read_input
from starload.sources.tables import (
    AppendTable,
    PartitionedTable,
    StoredTable,
    Table,
    VersionedTable,
)

DIMENSIONS = ("dim_customer", "dim_product", "dim_order")
FACTS = ("fact_sales_order", "com_sales_order")
_TEXT_VERSIONS = "_text_versions"


class Warehouse:
    """A star schema with all of its state stored under one root folder.

    Set ``text_versions`` for dimensions imported from a legacy loader that stored version numbers
    as strings. The setting is persisted in the warehouse.
    """

    def __init__(self, root: Folder, text_versions: bool = False) -> None:
        if text_versions:
            root.touch(_TEXT_VERSIONS)
        version_type = schemas.TEXT if root.has(_TEXT_VERSIONS) else schemas.INT
        customer_schema = schemas.with_column_types(
            schemas.DIM_CUSTOMER, version=version_type
        )
        product_schema = schemas.with_column_types(
            schemas.DIM_PRODUCT, version=version_type
        )
        self.root = root
        self.spark = root.spark
        self.cdc_time = Table(root, "cdc_time", schemas.CDC_TIME, CONTROL_A_TEXT)
        self.dim_date = Table(root, "dim_date", schemas.DIM_DATE, COMMA_TEXT)
        self.dim_customer = VersionedTable(root, "dim_customer", customer_schema)
        self.dim_product = VersionedTable(root, "dim_product", product_schema)
        self.dim_order = AppendTable(root, "dim_order", schemas.DIM_ORDER)
        self.resolved_lines = Table(root, "resolved_lines", schemas.FACT_SALES_ORDER)
        self.fact_sales_order = PartitionedTable(
            root,
            "fact_sales_order",
            schemas.FACT_SALES_ORDER,
            partition_by="order_date",
        )
        self.com_sales_order = PartitionedTable(
            root, "com_sales_order", schemas.COM_SALES_ORDER, partition_by="order_date"
        )

    def adopt(self, **tables: DataFrame) -> None:
        """Seed tables from external data, skipping any that already exist in the warehouse."""
        copy_tasks = [
            partial(getattr(self, name).start_from, df) for name, df in tables.items()
        ]
        run_concurrently(self.spark, *copy_tasks)

    def fix_key_mode(self, mode: KeyMode) -> None:
        """Persist the key assignment mode, or raise if a different mode is already recorded.

        Mixing modes would assign the same key to different dimension members.
        """
        markers = self.root / "_key_mode"
        if not (recorded := markers.find("[a-z]*")):
            markers.touch(str(mode))
        elif recorded != [(mode,)]:
            raise StarloadError(
                f"this warehouse has {recorded[0][0]} keys, not {mode} ones"
            )

    def fact_days(self) -> list[date]:
        """Return the days with a partition in either fact table, in ascending order."""
        days = {*self.fact_sales_order.partitions(), *self.com_sales_order.partitions()}
        return sorted(map(date.fromisoformat, days))

    def ensure_calendar(self) -> None:
        """Write the static date dimension if it does not exist."""
        if not self.dim_date.exists():
            self.dim_date.replace(build_date_dimension(self.spark))

    def timelines(self) -> list[Timeline]:
        """Read the stored customer and product dimensions as timelines for lookups on any day."""
        return star.timelines(self.dim_customer.read(), self.dim_product.read())

    def described_facts(
        self,
        customer_attributes: Sequence[str] = (),
        product_attributes: Sequence[str] = (),
    ) -> DataFrame:
        """Return the stored sales facts enriched with natural keys and dimension attributes."""
        customers = self.dim_customer.read()[
            "customer_sk", "customer_number", *customer_attributes
        ]
        products = self.dim_product.read()[
            "product_sk", "product_code", *product_attributes
        ]
        # These tables hold every version, and the lookups are repeated after each load or rollback.
        lookups = [
            Lookup(customers, ["customer_sk"], recurring=True),
            Lookup(products, ["product_sk"], recurring=True),
        ]
        return lookup_joins(self.fact_sales_order.read(), lookups)

    def sales(
        self,
        customer_attributes: Sequence[str] = (),
        product_attributes: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``described_facts`` with the column names that the reports expect."""
        facts = self.described_facts(customer_attributes, product_attributes)
        sales = facts.selectExpr(
            "order_sk AS order_number", "date(order_date) AS order_day", "*"
        )
        return sales.drop("order_sk", "order_date", "order_date_sk")

    def publish_in(self, database: Database) -> None:
        """Publish the dimension and fact tables as SQL views in ``database``.

        Dimension views are pinned to the current table version, so republish after each load.
        """
        orc_tables = (
            self.dim_customer,
            self.dim_product,
            self.dim_order,
            self.fact_sales_order,
            self.com_sales_order,
        )
        for table in orc_tables:
            database.replace_view(table.name, _build_view_query(table, "orc.`{}`"))
        column_names = ", ".join(self.dim_date.schema.names)
        database.replace_view(
            "dim_date",
            _build_view_query(self.dim_date, f"csv.`{{}}` AS days ({column_names})"),
        )


def _build_view_query(table: StoredTable, source_template: str) -> str:
    """Build a query that casts a table's current files to its declared schema.

    The query returns no rows if the table has no files.
    """
    types = {field.name: field.dataType.simpleString() for field in table.schema}
    if location := table.location():
        select_list = ", ".join(
            f"CAST({name} AS {types[name]}) AS {name}" for name in types
        )
        return f"SELECT {select_list} FROM {source_template.format(location)}"
    nulls = ", ".join(f"CAST(NULL AS {types[name]}) AS {name}" for name in types)
    return f"SELECT {nulls} WHERE false"


def open_warehouse(
    spark: SparkSession, data_dir: str, root: str | None, *seed_tables: str
) -> Warehouse:
    """Open the warehouse at ``root``, or create one, seeding it from the named input dimensions."""
    warehouse = Warehouse(work_folder(spark, root))
    warehouse.adopt(**{name: read_input(spark, data_dir, name) for name in seed_tables})
    return warehouse
