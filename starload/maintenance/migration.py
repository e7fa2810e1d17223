"""Migrate a legacy warehouse to the current star schema.

In the legacy layout all versions of a member use its natural key as their surrogate key, so a fact
cannot reference a specific version. Version numbers are strings such as ``2.0``, and every rerun
of a load appended duplicate rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, struct

from starload import schemas
from starload.operators.copies import replicate_rows
from starload.operators.dimension import Dimension, version_number
from starload.operators.history import repair_intervals
from starload.operators.ordering import number_rows
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.plans import star
from starload.plans.warehouse import Warehouse
from starload.runtime import materialize, run_concurrently
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import Table, VersionedTable

_LABEL = "migration"
_FACT_DEDUP_COLUMNS = [
    "order_number",
    "customer_number",
    "product_code",
    "order_day",
    "order_amount",
]
UNRESOLVED_FACTS = schemas.columns(
    order_number=schemas.BIGINT,
    customer_number=schemas.BIGINT,
    product_code=schemas.BIGINT,
    order_day=schemas.DATE,
    order_amount=schemas.AMOUNT,
)


@dataclass(frozen=True)
class LegacyWarehouse:
    """The legacy tables and the staged order lines that the facts were loaded from."""

    dim_customer: DataFrame
    dim_product: DataFrame
    dim_order: DataFrame
    fact_sales_order: DataFrame
    sales_order: DataFrame


def clean_legacy_dimension(legacy_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Deduplicate versions, repair overlaps and assign each version a unique surrogate key.

    If a member has several versions with the same effective date, the highest version number is
    kept. New keys are ordered by effective date and then natural key, matching the daily loads.
    """
    key = dimension.key
    surrogate_key = dimension.surrogate_key
    versions = legacy_df.drop(surrogate_key).withColumn(
        "version", version_number(legacy_df)
    )
    tiebreakers = [
        name for name in versions.columns if name not in ("version", "expiry_date")
    ]
    precedence = struct("version", "expiry_date", *tiebreakers)
    repaired = repair_intervals(
        versions.withColumn(surrogate_key, precedence), dimension
    )
    return number_rows(
        repaired.drop(surrogate_key), ["effective_date", key], surrogate_key
    )


def deduplicate_legacy_facts(legacy_facts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return distinct legacy facts with natural keys and their true row count in ``copies``.

    Duplicates may come from reruns or from repeated order lines, and only staging distinguishes
    them. ``copies`` is the staged count capped at the loaded count, or 1 if missing from staging.
    """
    loaded = legacy_facts.selectExpr(
        "order_sk",
        "customer_sk",
        "product_sk",
        "try_cast(order_date AS DATE)",
        "order_amount",
    ).toDF(*_FACT_DEDUP_COLUMNS)
    staged = star.with_order_day(lines.filter(star.has_valid_dates())).select(
        _FACT_DEDUP_COLUMNS
    )
    combined = loaded.selectExpr("*", "true AS is_fact").union(
        staged.selectExpr("*", "false")
    )
    copies = expr(
        "least(count_if(is_fact), greatest(count_if(NOT is_fact), 1)) AS copies"
    )
    return combined.groupBy(_FACT_DEDUP_COLUMNS).agg(copies).filter("copies > 0")


def unresolved_facts_table(warehouse: Warehouse) -> Table:
    """Return the table of legacy facts with no matching version in the migrated dimensions."""
    return Table(warehouse.root, "unresolved_legacy_facts", UNRESOLVED_FACTS)


def migrate(legacy: LegacyWarehouse, warehouse: Warehouse) -> None:
    """Populate ``warehouse`` with cleaned dimensions, rekeyed sales facts and pair facts.

    Orders referenced by facts but missing from the order dimension are backfilled.
    """
    spark = warehouse.spark

    def migrate_dim(
        table: VersionedTable, versions: DataFrame, dimension: Dimension
    ) -> Timeline:
        table.publish(clean_legacy_dimension(versions, dimension), _LABEL)
        return Timeline.of(table.read(), dimension)

    facts, *timelines = run_concurrently(
        spark,
        lambda: materialize(
            deduplicate_legacy_facts(legacy.fact_sales_order, legacy.sales_order)
        ),
        lambda: migrate_dim(warehouse.dim_customer, legacy.dim_customer, CUSTOMERS),
        lambda: migrate_dim(warehouse.dim_product, legacy.dim_product, PRODUCTS),
    )
    duplicates = replicate_rows(
        facts.withColumn("copies", col("copies") - 1), "copies", "copy"
    )
    lines = facts.select(_FACT_DEDUP_COLUMNS).union(
        duplicates.select(_FACT_DEDUP_COLUMNS)
    )
    rekeyed = materialize(join_point_in_time(lines, "order_day", timelines, "left"))
    is_resolved = isnotnull("customer_sk") & isnotnull("product_sk")
    sales = star.build_sales_facts(rekeyed.filter(is_resolved))
    orders = legacy.dim_order.selectExpr(
        "order_number", "effective_date AS order_date"
    ).union(facts.select("order_number", "order_day"))
    run_concurrently(
        spark,
        lambda: warehouse.dim_order.append(
            star.build_order_dimension_rows(orders), _LABEL
        ),
        warehouse.ensure_calendar,
        lambda: unresolved_facts_table(warehouse).replace(rekeyed.filter(~is_resolved)),
        lambda: warehouse.fact_sales_order.replace(sales),
        lambda: warehouse.com_sales_order.replace(
            star.pair_facts_by_day(sales), laid_out=True
        ),
    )


def legacy_warehouse_migration(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Migrate the legacy dimensions and facts, and return the new sales fact table."""
    legacy = LegacyWarehouse(
        dim_customer=read_input(spark, data_dir, "legacy_dim_customer"),
        dim_product=read_input(spark, data_dir, "legacy_dim_product"),
        dim_order=read_input(spark, data_dir, "dim_order"),
        fact_sales_order=read_input(spark, data_dir, "legacy_fact_sales_order"),
        sales_order=read_input(spark, data_dir, "sales_order"),
    )
    warehouse = Warehouse(work_folder(spark, root))
    migrate(legacy, warehouse)
    return warehouse.fact_sales_order.read()
