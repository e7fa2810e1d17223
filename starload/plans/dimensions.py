"""Load the customer, product and order dimensions."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starload import schemas
from starload.errors import LoadOrderError
from starload.functions.dates import (
    CALENDAR_START,
    OPEN_END_DATE,
    truncate_to_day,
    in_time_range,
)
from starload.operators.dimension import Dimension, KeyMode
from starload.operators.history import build_history_from_extracts
from starload.operators.lookup import filter_to_key_range
from starload.operators.scd import assign_surrogate_keys, merge_extract
from starload.plans.logs import MaintenanceLog, last_retired_key
from starload.plans.star import build_order_dimension_rows
from starload.plans.warehouse import open_warehouse
from starload.plans.window import ChangeWindow
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.folders import work_folder
from starload.sources.inputs import list_extract_days, get_extract, read_input
from starload.sources.tables import AppendTable, VersionedTable

_LOAD_LABEL_PREFIX = "load-"

PRODUCTS_BY_CATEGORY = Dimension(
    name="product",
    key="product_code",
    versioned=("product_category",),
    overwritten=("product_name",),
    key_mode=KeyMode.NATURAL,
)


def load_label(load_day: date) -> str:
    """Return the label that identifies a dimension write for ``load_day``."""
    return f"{_LOAD_LABEL_PREFIX}{load_day}"


def load_day_in(label: str) -> date | None:
    """Parse the day from a label that starts with a ``load_label``, otherwise return ``None``."""
    if not label.startswith(_LOAD_LABEL_PREFIX):
        return None
    return date.fromisoformat(
        label.removeprefix(_LOAD_LABEL_PREFIX)[: len("yyyy-mm-dd")]
    )


def latest_load_day(table: VersionedTable) -> date | None:
    """Return the last day merged into a dimension table, if any."""
    return next(filter(None, map(load_day_in, reversed(table.labels()))), None)


def load_dimension(
    table: VersionedTable, dimension: Dimension, extract_df: DataFrame, load_day: date
) -> None:
    """Merge a full extract into a dimension table and publish the result.

    Raises:
        InvalidExtractError: the extract has null or conflicting keys.
        LoadOrderError: a later day has been merged, so this one would make the history
            inconsistent, or warehouse maintenance is incomplete.
    """
    MaintenanceLog(table.root).require_finished()
    latest_day = latest_load_day(table)
    if latest_day and load_day < latest_day:
        raise LoadOrderError(
            f"{table.name} is loaded up to {latest_day}; cannot merge {load_day}"
        )
    max_retired_key = last_retired_key(table.root, table.name)
    merged_df = merge_extract(
        table.read(), extract_df, dimension, load_day, max_retired_key
    )
    table.publish(merged_df, load_label(load_day))


def load_orders(
    dim_order: AppendTable, lines_df: DataFrame, load_day: date | None = None
) -> None:
    """Append the orders in ``lines_df`` that are not yet in the order dimension.

    If ``load_day`` is given, the batch is labelled so that it can be rolled back.
    """
    existing_df = filter_to_key_range(
        dim_order.read(), "order_sk", lines_df, "order_number"
    )
    label = load_day and f"{load_label(load_day)}-{uuid.uuid4().hex}"
    existing_keys_df = existing_df.select("order_sk").hint("merge")
    dim_order.append(
        build_order_dimension_rows(lines_df).join(
            existing_keys_df, "order_sk", "left_anti"
        ),
        label,
    )


def add_inferred_members(
    table: VersionedTable, dimension: Dimension, lines_df: DataFrame
) -> DataFrame:
    """Insert inferred members for keys that appear in order lines but not in the dimension.

    Each has null attributes and is effective from its first order date, so all of its lines match
    a version. Returns the inferred members with the ``line_count`` of lines referencing each.
    """
    MaintenanceLog(table.root).require_finished()
    key, dim_df = dimension.key, table.read()
    unmatched_df = (
        lines_df.filter(
            col(key).isNotNull()
            & in_time_range("order_date", CALENDAR_START, OPEN_END_DATE)
        )
        .groupBy(key)
        .agg(
            F.min(truncate_to_day("order_date")).alias("effective_date"),
            count("*").alias("line_count"),
        )
        .join(dim_df.select(key).distinct(), key, "left_anti")
    )
    max_retired_key = last_retired_key(table.root, table.name)
    inferred_df = assign_surrogate_keys(
        unmatched_df, dim_df, dimension, max_retired_key
    ).selectExpr(
        dimension.surrogate_key,
        key,
        "1 AS version",
        "effective_date",
        f"DATE '{OPEN_END_DATE}' AS expiry_date",
        "line_count",
    )
    if not inferred_df.isEmpty():
        table.publish(
            dim_df.unionByName(inferred_df, allowMissingColumns=True), "inferred"
        )
    return inferred_df


def customer_dimension_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Merge a day's customer extract, treating address as SCD Type 2 and name as Type 1."""
    table = open_warehouse(spark, data_dir, root, "dim_customer").dim_customer
    extract_df = get_extract(read_input(spark, data_dir, "customer_snapshot"), load_day)
    load_dimension(table, CUSTOMERS, extract_df, load_day)
    return table.read()


def product_dimension_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Merge a day's product extract, treating name and category as SCD Type 2."""
    table = open_warehouse(spark, data_dir, root, "dim_product").dim_product
    extract_df = get_extract(read_input(spark, data_dir, "product_snapshot"), load_day)
    load_dimension(table, PRODUCTS, extract_df, load_day)
    return table.read()


def order_dimension_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Add the orders entered since the load day to the insert-only order dimension."""
    table = open_warehouse(spark, data_dir, root, "dim_order").dim_order
    lines_df = ChangeWindow(load_day).select(read_input(spark, data_dir, "sales_order"))
    load_orders(table, lines_df, load_day)
    return table.read()


def configured_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    dimension: Dimension = PRODUCTS_BY_CATEGORY,
    root: str | None = None,
) -> DataFrame:
    """Incrementally load any dimension from its configuration and daily snapshots.

    Snapshots are read from the input table ``<dimension.name>_snapshot``. Pending snapshots are
    merged in date order, and the dimension is published after each one.
    """
    snapshots_df = read_input(spark, data_dir, f"{dimension.name}_snapshot")
    uses_natural_key = dimension.key_mode == KeyMode.NATURAL
    key_type = (
        snapshots_df.schema[dimension.key].dataType
        if uses_natural_key
        else schemas.BIGINT
    )
    schema = schemas.columns(
        schemas.columns(**{dimension.surrogate_key: key_type}),
        snapshots_df.drop("snapshot_date").schema,
        schemas.VALIDITY,
    )
    table = VersionedTable(work_folder(spark, root), dimension.table_name, schema)
    last_merged_day = latest_load_day(table)
    for day in list_extract_days(snapshots_df):
        if last_merged_day is None or day > last_merged_day:
            load_dimension(table, dimension, get_extract(snapshots_df, day), day)
    return table.read()


def customer_history_from_snapshots(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild a lost customer dimension using only the daily snapshots."""
    table = open_warehouse(spark, data_dir, root).dim_customer
    return _rebuild_dimension(
        table, CUSTOMERS, read_input(spark, data_dir, "customer_snapshot")
    )


def product_history_from_snapshots(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild a lost product dimension using only the daily snapshots."""
    table = open_warehouse(spark, data_dir, root).dim_product
    return _rebuild_dimension(
        table, PRODUCTS, read_input(spark, data_dir, "product_snapshot")
    )


def _rebuild_dimension(
    table: VersionedTable, dimension: Dimension, snapshots_df: DataFrame
) -> DataFrame:
    days = list_extract_days(snapshots_df)
    if days:
        table.publish(
            build_history_from_extracts(snapshots_df, dimension, days),
            load_label(days[-1]),
        )
    return table.read()


def inferred_customer_members(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Insert and return inferred members for late-arriving customers that already have orders."""
    table = open_warehouse(spark, data_dir, root, "dim_customer").dim_customer
    return add_inferred_members(
        table, CUSTOMERS, read_input(spark, data_dir, "sales_order")
    )


def inferred_product_members(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Insert and return inferred members for products ordered before appearing in any extract."""
    table = open_warehouse(spark, data_dir, root, "dim_product").dim_product
    return add_inferred_members(
        table, PRODUCTS, read_input(spark, data_dir, "sales_order")
    )
