"""Maintenance jobs that keep fact tables consistent with their dimensions and with each other."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, xxhash64

from starload import schemas
from starload.functions.money import cast_to_total_type, total
from starload.maintenance.dimensions import (
    COMPACTION,
    compact_products,
    product_key_map_table,
)
from starload.operators.dimension import KeyMode
from starload.operators.lookup import Lookup, lookup_join, lookup_joins
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.plans import star
from starload.plans.facts import rebuild_pairs
from starload.plans.logs import MaintenanceLog
from starload.plans.warehouse import FACTS, Warehouse, open_warehouse
from starload.runtime import materialize
from starload.schemas import CUSTOMERS, PRODUCTS


def rekey_products(warehouse: Warehouse, key_map_df: DataFrame) -> None:
    """Remap each fact's ``product_sk`` to its ``kept_sk``, rewriting only affected partitions."""
    changed_keys_df = key_map_df.filter("product_sk <> kept_sk").select(
        "product_sk", "kept_sk"
    )
    sales_table = warehouse.fact_sales_order
    affected_df = lookup_join(
        sales_table.read(), changed_keys_df, ["product_sk"], "left_semi"
    )
    days = [day for (day,) in affected_df.select("order_date").distinct().collect()]
    joined_df = lookup_join(
        sales_table.read(days), changed_keys_df, ["product_sk"], "left"
    )
    rekeyed_df = joined_df.withColumn("product_sk", coalesce("kept_sk", "product_sk"))
    _replace_fact_partitions(warehouse, days, rekeyed_df)


def refresh_stale_keys(warehouse: Warehouse) -> list[str]:
    """Remap stale surrogate keys to the dimension version valid on each fact's order date.

    Orphaned keys, and keys whose member has no version on that date, are left unchanged. Rewrites
    only the affected partitions of both fact tables and returns their dates.
    """
    MaintenanceLog(warehouse.root).require_finished()
    dimension_tables = {
        CUSTOMERS: warehouse.dim_customer,
        PRODUCTS: warehouse.dim_product,
    }
    stale_lookups = []
    timelines = []
    refreshed_keys = {}
    for dimension, table in dimension_tables.items():
        key = dimension.surrogate_key
        versions_df = table.read()
        validity_exprs = [
            f"effective_date AS {key}_from",
            f"expiry_date AS {key}_until",
        ]
        is_stale = expr(f"order_day < {key}_from OR order_day >= {key}_until")
        stale_lookups.append(
            Lookup(
                versions_df.selectExpr(key, dimension.key, *validity_exprs),
                [key],
                is_stale,
            )
        )
        timelines.append(
            Timeline.of(versions_df, dimension).renamed(f"valid_{key}").materialized()
        )
        refreshed_keys[key] = coalesce(f"valid_{key}", key)

    def with_valid_keys(facts_df: DataFrame) -> DataFrame:
        joined_df = lookup_joins(star.with_order_day(facts_df), stale_lookups, "left")
        return join_point_in_time(joined_df, "order_day", timelines, "left")

    sales_table = warehouse.fact_sales_order
    affected_df = with_valid_keys(sales_table.read()).dropna(
        "all", subset=[f"valid_{k}" for k in refreshed_keys]
    )
    days = sorted(
        day for (day,) in affected_df.select("order_date").distinct().collect()
    )
    _replace_fact_partitions(
        warehouse,
        days,
        with_valid_keys(sales_table.read(days)).withColumns(refreshed_keys),
    )
    return days


def _replace_fact_partitions(
    warehouse: Warehouse, days: list[str], rekeyed_df: DataFrame
) -> None:
    rekeyed_df = materialize(rekeyed_df.select(schemas.FACT_SALES_ORDER.names))
    # Write the pairs first: while sales still has the old keys, a retry finds the same partitions.
    rebuild_pairs(warehouse, days, rekeyed_df)
    warehouse.fact_sales_order.replace_partitions(days, rekeyed_df)


def compact_and_rekey(warehouse: Warehouse) -> None:
    """Merge consecutive identical product versions and remap both fact tables to surviving keys.

    Each key map is applied once, and loads are blocked until then. A retry resumes the pending map.
    """
    warehouse.fix_key_mode(KeyMode.SEQUENCE)
    log = MaintenanceLog(warehouse.root)
    table = warehouse.dim_product
    pending_label = log.unfinished() or ""
    if pending_label.startswith(COMPACTION) and pending_label in table.labels():
        key_map_df = product_key_map_table(warehouse.root).read([pending_label])
    else:
        key_map_df = compact_products(table)
    rekey_products(warehouse, key_map_df)
    log.finish()


def repair_pairs(warehouse: Warehouse) -> DataFrame:
    """Reconcile the pair fact with the sales fact and rebuild mismatched date partitions.

    Partitions are first compared by row count and a sum of row hashes, without shuffling any pairs.
    Only mismatches are compared row by row, counting duplicates. Returns one report row per day.
    """
    MaintenanceLog(warehouse.root).require_finished()
    sales_table = warehouse.fact_sales_order
    pairs_table = warehouse.com_sales_order
    pair_columns = schemas.COM_SALES_ORDER.names

    def build_signed_pairs(days: list[str] | None) -> DataFrame:
        expected_df = star.build_pair_facts(sales_table.read(days)).withColumn(
            "sign", lit(-1)
        )
        return (
            pairs_table.read(days).withColumn("sign", lit(1)).unionByName(expected_df)
        )

    row_hash = xxhash64(*pair_columns, *map(isnull, pair_columns)).cast("decimal(20,0)")
    sales_days_df = sales_table.read().select("order_date").distinct()
    reconciliation_df = materialize(
        build_signed_pairs(None)
        .unionByName(sales_days_df, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            expr("count_if(sign > 0) AS pairs_before"),
            ((F.sum("sign") != 0) | (F.sum(row_hash * col("sign")) != 0)).alias(
                "rebuilt"
            ),
        )
    )
    days = [
        day
        for (day,) in reconciliation_df.filter("rebuilt").select("order_date").collect()
    ]
    discrepancies_df = materialize(
        build_signed_pairs(days)
        .groupBy(pair_columns)
        .agg(F.sum("sign").alias("excess"))
        .groupBy("order_date")
        .agg(
            expr("sum(greatest(-excess, 0)) AS missing_pairs"),
            expr("sum(greatest(excess, 0)) AS surplus_pairs"),
        )
    )
    rebuild_pairs(warehouse, days, sales_table.read_in_bounded_tasks(days))
    total_amount = cast_to_total_type(total("amount1") + total("amount2")).alias(
        "amount_after"
    )
    repaired_totals_df = (
        pairs_table.read()
        .groupBy("order_date")
        .agg(count("*").alias("pairs_after"), total_amount)
    )
    report_df = reconciliation_df.join(discrepancies_df, "order_date", "left").join(
        repaired_totals_df, "order_date", "left"
    )
    report_df = report_df.fillna(0).fillna(False)
    return report_df.select(
        *("order_date", "pairs_before", "missing_pairs", "surplus_pairs"),
        *("rebuilt", "pairs_after", "amount_after"),
    )


def fact_rekey_after_compaction(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Compact the product dimension and rekey both fact tables; return the sales fact."""
    warehouse = open_warehouse(spark, data_dir, root, "dim_product", *FACTS)
    compact_and_rekey(warehouse)
    return warehouse.fact_sales_order.read()


def stale_fact_key_repair(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Remap stale fact keys to the versions valid on the order date; return the sales fact."""
    warehouse = open_warehouse(
        spark, data_dir, root, "dim_customer", "dim_product", *FACTS
    )
    refresh_stale_keys(warehouse)
    return warehouse.fact_sales_order.read()


def pair_fact_repair(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the partitions where the bought-together fact does not match the sales fact."""
    return repair_pairs(open_warehouse(spark, data_dir, root, *FACTS))
