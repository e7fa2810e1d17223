"""Maintenance jobs that correct dimension tables between loads.

Each job publishes a new table version, so an interrupted run leaves the previous one intact.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starload import schemas
from starload.errors import LoadOrderError
from starload.functions.dates import truncate_to_day
from starload.operators import history
from starload.operators.lookup import lookup_join
from starload.operators.ordering import get_max_key
from starload.operators.scd import DimensionDiff
from starload.plans.dimensions import load_label
from starload.plans.logs import LoadLog, MaintenanceLog, retire_keys
from starload.plans.warehouse import open_warehouse
from starload.runtime import materialize
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.folders import Folder
from starload.sources.inputs import get_latest_extract, read_input
from starload.sources.tables import AppendTable, VersionedTable

COMPACTION = "compaction"
PRODUCT_KEY_MAP = schemas.columns(
    schemas.columns(
        product_sk=schemas.BIGINT, product_code=schemas.BIGINT, kept_sk=schemas.BIGINT
    ),
    schemas.VALIDITY,
)


def _next_change_label(table: VersionedTable, change_type: str) -> str:
    """Return a label for the next table version that is stable until that version is published.

    A retry therefore replaces side-table rows written under this label instead of duplicating them.
    """
    return f"{change_type}-{table.version()}"


def product_key_map_table(root: Folder) -> AppendTable:
    """Return the table mapping each product version to its surviving key, per compaction."""
    return AppendTable(root, "dim_product_key_map", PRODUCT_KEY_MAP)


def compact_products(table: VersionedTable) -> DataFrame:
    """Merge consecutive identical product versions, publish the result and return the key map.

    The caller must finish the ``MaintenanceLog`` entry once no fact references an old key.
    """
    label = _next_change_label(table, COMPACTION)
    MaintenanceLog(table.root).begin(label)
    retire_keys(table.root, table.name, get_max_key(table.read(), "product_sk"))
    runs_df = materialize(history.number_runs(table.read(), PRODUCTS))
    compacted_df = materialize(history.merge_runs(runs_df, PRODUCTS))
    join_keys = ["product_code", "version"]
    surviving_df = compacted_df.selectExpr(
        *join_keys, "product_sk AS kept_sk", "effective_date", "expiry_date"
    )
    key_map_table = product_key_map_table(table.root)
    key_map_table.append(
        lookup_join(runs_df.select("product_sk", *join_keys), surviving_df, join_keys),
        label,
    )
    table.publish(compacted_df, label)
    return key_map_table.read([label])


def customer_name_overwrite(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Overwrite customer names from the latest extract (SCD Type 1); return the updated versions."""
    table = open_warehouse(spark, data_dir, root, "dim_customer").dim_customer
    extract_df = get_latest_extract(read_input(spark, data_dir, "customer_snapshot"))
    diff = DimensionDiff.between(table.read(), extract_df, CUSTOMERS)
    table.publish(diff.overwritten_versions(), "names")
    return diff.stale_versions().selectExpr(
        "customer_sk",
        "customer_number",
        "version",
        "customer_name AS old_name",
        "new_customer_name AS new_name",
    )


def unused_version_purge(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Delete expired customer versions that no order line references; return the remaining rows."""
    table = open_warehouse(spark, data_dir, root, "dim_customer").dim_customer
    order_lines_df = read_input(spark, data_dir, "sales_order")
    references_df = order_lines_df.select(
        "customer_number", truncate_to_day("order_date")
    )
    table.publish(
        history.purge_unused_versions(table.read(), CUSTOMERS, references_df), "purge"
    )
    return table.read()


def dimension_interval_repair(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Fix overlapping intervals and duplicate current rows in the customer dimension; return it.

    Dropped versions are saved to ``dim_customer_dropped`` because facts may reference them, and
    their surrogate keys are never reused.
    """
    table = open_warehouse(spark, data_dir, root, "dim_customer").dim_customer
    existing_df = table.read()
    label = _next_change_label(table, "repair")
    retire_keys(table.root, table.name, get_max_key(existing_df, "customer_sk"))
    repaired_df = history.repair_intervals(existing_df, CUSTOMERS)
    dropped_df = existing_df.join(
        repaired_df.select("customer_sk"), "customer_sk", "left_anti"
    )
    AppendTable(table.root, "dim_customer_dropped", table.schema).append(
        dropped_df, label
    )
    table.publish(repaired_df, label)
    return table.read()


def dimension_version_compaction(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Merge consecutive identical product versions; return the map of old to surviving keys.

    The map is stored in ``dim_product_key_map`` for rekeying the facts. If the warehouse contains
    facts, loads are blocked until ``compact_and_rekey`` has rekeyed them.
    """
    warehouse = open_warehouse(spark, data_dir, root, "dim_product")
    key_map_df = compact_products(warehouse.dim_product)
    if not warehouse.fact_days():
        MaintenanceLog(warehouse.root).finish()
    return key_map_df


def dimension_rollback(
    spark: SparkSession,
    data_dir: str,
    *,
    last_good_day: date = date(2024, 1, 31),
    root: str | None = None,
) -> DataFrame:
    """Restore the product dimension to its state at the end of ``last_good_day``, and return it.

    Later days can then be merged again.

    Raises:
        LoadOrderError: the warehouse has later loads or facts, whose keys would be reassigned to
            other products. ``roll_back_warehouse`` rolls those back along with the dimensions.
    """
    warehouse = open_warehouse(spark, data_dir, root, "dim_product")
    loaded_days = [*warehouse.fact_days(), *LoadLog(warehouse.root).days()]
    if max(loaded_days, default=last_good_day) > last_good_day:
        raise LoadOrderError(
            f"{max(loaded_days)} has been loaded; roll back the whole warehouse"
        )
    MaintenanceLog(warehouse.root).require_finished()
    table = warehouse.dim_product
    table.publish(
        history.roll_back(table.read(), last_good_day), load_label(last_good_day)
    )
    return table.read()
