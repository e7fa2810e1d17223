"""Replay quarantined order lines once late-arriving dimension rows have been loaded."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starload import schemas
from starload.operators.lookup import Lookup, lookup_join, lookup_joins
from starload.plans import star
from starload.plans.dimensions import load_orders
from starload.plans.logs import MaintenanceLog
from starload.plans.warehouse import DIMENSIONS, FACTS, Warehouse, open_warehouse
from starload.runtime import materialize, run_concurrently
from starload.schemas import BIGINT, TEXT
from starload.sources.inputs import read_input
from starload.sources.tables import PartitionedTable, Table, VersionedTable

REPLAYED_LINES = schemas.columns(
    schemas.SALES_ORDER,
    outcome=TEXT,
    customer_sk=BIGINT,
    product_sk=BIGINT,
    pair_count=BIGINT,
)
_REPLAY_LABEL_PREFIX = "replay-"


def order_quarantine(warehouse: Warehouse) -> VersionedTable:
    """Return the table of order lines awaiting retry, each with its latest rejection reason."""
    return VersionedTable(
        warehouse.root, "order_quarantine", schemas.DROPPED_ORDER_LINES
    )


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Retry every quarantined line and return it with its ``outcome``, keys and ``pair_count``.

    New facts and pairs are staged first, then their files are moved into the daily partitions.
    Existing rows are not rewritten, and an interrupted run resumes by moving the remaining files.
    """
    quarantine = order_quarantine(warehouse)
    log = MaintenanceLog(warehouse.root)
    pending_label = log.unfinished() or ""
    label = (
        pending_label
        if pending_label.startswith(_REPLAY_LABEL_PREFIX)
        else f"{_REPLAY_LABEL_PREFIX}{quarantine.version()}"
    )
    log.require_finished(unless=label)
    staging_dir = warehouse.root / "replays" / label
    outcomes = Table(staging_dir, "outcomes", REPLAYED_LINES)
    targets = (warehouse.fact_sales_order, warehouse.com_sales_order)
    facts, pairs = (
        PartitionedTable(
            staging_dir, table.name, table.schema, partition_by=table.partition_by
        )
        for table in targets
    )
    if not pending_label:
        _stage_replay(
            warehouse, quarantine.read().drop("reason"), outcomes, facts, pairs
        )
        log.begin(label)

    replayed = outcomes.read()
    load_orders(warehouse.dim_order, replayed.filter("outcome = 'loaded'"))
    for target, staging_table in zip(targets, (facts, pairs)):
        target.take_files_of(staging_table)
    if label not in quarantine.labels():
        rejected = replayed.filter("outcome <> 'loaded'").withColumnRenamed(
            "outcome", "reason"
        )
        quarantine.publish(rejected, label)
    log.finish()
    return replayed


def _stage_replay(
    warehouse: Warehouse,
    lines: DataFrame,
    outcomes: Table,
    facts: PartitionedTable,
    pairs: PartitionedTable,
) -> None:
    timelines = star.build_timelines_with_gaps(
        warehouse.dim_customer.read(), warehouse.dim_product.read()
    )
    classified = materialize(star.classify_lines(lines, timelines))
    new_facts = star.build_sales_facts(classified.filter("reason IS NULL"))
    days = [day for (day,) in new_facts.select("order_date").distinct().collect()]
    baskets = new_facts.select(star.BASKET_KEYS).distinct()
    stored_facts = warehouse.fact_sales_order.read(days)
    matched_facts = materialize(
        lookup_join(stored_facts, baskets, star.BASKET_KEYS, "left_semi")
    )
    run_concurrently(
        warehouse.spark,
        lambda: facts.replace(new_facts),
        lambda: pairs.replace(
            star.build_incremental_pair_facts(new_facts, matched_facts)
        ),
        lambda: outcomes.replace(
            _with_outcomes(classified, new_facts.union(matched_facts))
        ),
    )


def _with_outcomes(classified: DataFrame, basket_facts: DataFrame) -> DataFrame:
    """Add ``outcome`` to every line and ``pair_count`` to the loaded lines.

    ``pair_count`` is the number of facts with the same order and day but a different product.
    """
    basket_keys = ["order_number", "order_day"]
    products = basket_facts.selectExpr(
        "order_sk AS order_number", "date(order_date) AS order_day", "product_sk"
    ).dropna()
    product_counts = materialize(
        products.groupBy(*basket_keys, "product_sk").agg(count("*").alias("alike"))
    )
    basket_sizes = product_counts.groupBy(*basket_keys).agg(
        F.sum("alike").alias("size")
    )
    # Avoid a broadcast: both lookups scale with the line count and would pass through the driver.
    lookups = [
        Lookup(product_counts, [*basket_keys, "product_sk"], table_bytes=math.inf),
        Lookup(basket_sizes, basket_keys, table_bytes=math.inf),
    ]
    loaded = lookup_joins(classified.filter("reason IS NULL"), lookups)
    loaded = loaded.selectExpr("*", "'loaded' AS outcome", "size - alike AS pair_count")
    rejected = classified.filter("reason IS NOT NULL")
    rejected = rejected.selectExpr(*schemas.SALES_ORDER.names, "reason AS outcome")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def dropped_lines_replay(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Load the quarantined order lines whose keys now resolve, and return every line's outcome."""
    warehouse = open_warehouse(spark, data_dir, root, *DIMENSIONS, *FACTS)
    lines = read_input(spark, data_dir, "order_quarantine")
    order_quarantine(warehouse).start_from(lines.withColumn("reason", lit(None)))
    return replay_quarantine(warehouse)
