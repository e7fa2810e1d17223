"""Load the sales and product pair fact tables for one day, selected days, or the full history."""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from starload.functions.dates import (
    CALENDAR_START,
    ONE_DAY,
    truncate_to_day,
    timestamp_literal,
    is_on_day,
    in_time_range,
)
from starload.functions.money import total
from starload.operators.lookup import filter_to_key_range
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.plans import star
from starload.plans.logs import MaintenanceLog
from starload.plans.warehouse import Warehouse, open_warehouse
from starload.plans.window import ChangeWindow
from starload.runtime import materialize, run_concurrently
from starload.sources.inputs import read_input
from starload.sources.tables import PartitionedTable


def facts_of_day(
    lines: DataFrame,
    window: ChangeWindow,
    dim_order: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Build sales facts from the load day's lines in the window that match all three dimensions."""
    day_lines = window.select(lines).filter(is_on_day("order_date", window.load_day))
    orders, dimensions = run_concurrently(
        lines.sparkSession,
        lambda: filter_to_key_range(dim_order, "order_sk", day_lines, "order_number"),
        lambda: star.build_timelines_for_day(
            dim_customer, dim_product, window.load_day
        ),
    )
    resolved = join_point_in_time(
        star.with_order_day(day_lines), "order_day", dimensions
    )
    return star.build_sales_facts(resolved).join(
        orders.hint("merge"), "order_sk", "left_semi"
    )


def rebuild_all_partitions(
    warehouse: Warehouse, lines: DataFrame, dimensions: Sequence[Timeline]
) -> None:
    """Overwrite both fact tables from ``lines``, deriving pairs from the stored sales facts."""
    MaintenanceLog(warehouse.root).require_finished()
    warehouse.fact_sales_order.replace(
        star.build_sales_facts(star.resolve_lines(lines, dimensions))
    )
    pairs = star.pair_facts_by_day(warehouse.fact_sales_order.read_in_bounded_tasks())
    warehouse.com_sales_order.replace(pairs, laid_out=True)


def rebuild_partitions(
    warehouse: Warehouse,
    lines: DataFrame,
    dimensions: Sequence[Timeline],
    days: Collection[date],
) -> None:
    """Overwrite only the partitions for ``days`` in both fact tables."""
    MaintenanceLog(warehouse.root).require_finished()
    if not days:
        return
    # The range filter is logically redundant, but unlike the list of days it can be pushed down.
    lines_in_range = lines.filter(
        in_time_range("order_date", min(days), max(days) + ONE_DAY)
    )
    day_lines = lines_in_range.filter(truncate_to_day("order_date").isin(*days))
    facts = star.build_sales_facts(star.resolve_lines(day_lines, dimensions))
    partitions = [str(day) for day in days]
    warehouse.fact_sales_order.replace_partitions(partitions, facts)
    stored_facts = warehouse.fact_sales_order.read_in_bounded_tasks(partitions)
    rebuild_pairs(warehouse, partitions, stored_facts)


def rebuild_pairs(
    warehouse: Warehouse, days: Collection[str], facts: DataFrame
) -> None:
    """Overwrite the pair partitions for ``days`` from ``facts``, the sales facts for those days."""
    if days:
        pairs = star.pair_facts_by_day(facts)
        warehouse.com_sales_order.replace_partitions(days, pairs, laid_out=True)


def find_days_with_late_facts(
    lines: DataFrame, dimensions: Sequence[Timeline], since: date
) -> list[date]:
    """Return the order days before ``since`` with late-arriving facts entered on or after it."""
    is_late = in_time_range("order_date", CALENDAR_START, since) & (
        col("entry_date") >= timestamp_literal(since)
    )
    late_facts = star.resolve_lines(lines.filter(is_late), dimensions)
    return sorted(day for (day,) in late_facts.select("order_day").distinct().collect())


def restate_late_orders(
    warehouse: Warehouse, lines: DataFrame, dimensions: Sequence[Timeline], since: date
) -> DataFrame:
    """Rebuild the partitions before ``since`` with late-arriving facts entered on or after it.

    Returns each rebuilt day with its stored row counts before and after.
    """
    days = find_days_with_late_facts(lines, dimensions, since)
    counts_before = materialize(
        _count_partition_rows(warehouse, days, "before").drop("amount_before")
    )
    rebuild_partitions(warehouse, lines, dimensions, days)
    comparison = _count_partition_rows(warehouse, days, "after").join(
        counts_before, "order_date", "left"
    )
    return comparison.fillna(0, ["facts_before", "pairs_before"]).select(
        "order_date",
        "facts_before",
        "facts_after",
        "pairs_before",
        "pairs_after",
        "amount_after",
    )


def _count_partition_rows(
    warehouse: Warehouse, days: Collection[date], suffix: str
) -> DataFrame:
    partitions = [str(day) for day in days]
    facts = warehouse.fact_sales_order.read(partitions)
    pairs = warehouse.com_sales_order.read(partitions)
    return (
        facts.unionByName(pairs, allowMissingColumns=True)
        .groupBy("order_date")
        .agg(
            count("product_sk").alias(f"facts_{suffix}"),
            count("product_sk1").alias(f"pairs_{suffix}"),
            total("order_amount").alias(f"amount_{suffix}"),
        )
    )


def daily_sales_fact_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write and return the sales fact partition for the load day in the control table."""
    table = open_warehouse(spark, data_dir, root).fact_sales_order
    return _load_window_partition(spark, data_dir, table, lambda facts: facts)


def daily_product_pair_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Write and return the product pair partition for the load day in the control table."""
    table = open_warehouse(spark, data_dir, root).com_sales_order
    return _load_window_partition(
        spark, data_dir, table, lambda facts: star.build_pair_facts(materialize(facts))
    )


def _load_window_partition(
    spark: SparkSession,
    data_dir: str,
    table: PartitionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    window = ChangeWindow.from_control(read_input(spark, data_dir, "cdc_time"))
    if window is None:
        return table.read([])
    facts = facts_of_day(
        read_input(spark, data_dir, "sales_order"),
        window,
        read_input(spark, data_dir, "dim_order"),
        read_input(spark, data_dir, "dim_customer"),
        read_input(spark, data_dir, "dim_product"),
    )
    table.replace_partition(str(window.load_day), transform(facts))
    return table.read([str(window.load_day)])


def fact_history_backfill(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Backfill all sales facts, using the dimension versions valid on each line's order day."""
    table = open_warehouse(spark, data_dir, root).fact_sales_order
    table.replace(star.build_sales_facts(star.read_sales(spark, data_dir)))
    return table.read()


def pair_history_backfill(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Backfill the product pair fact table for all days."""
    table = open_warehouse(spark, data_dir, root).com_sales_order
    facts = materialize(star.build_sales_facts(star.read_sales(spark, data_dir)))
    table.replace(star.pair_facts_by_day(facts), laid_out=True)
    return table.read()


def late_order_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    since: date = date(2024, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Load late-arriving orders into both fact tables, rebuilding only the affected partitions.

    A warehouse without facts is first seeded from the lines entered before ``since``. Returns
    each rebuilt day with its stored row counts before and after.
    """
    warehouse = open_warehouse(spark, data_dir, root)
    lines = read_input(spark, data_dir, "sales_order")
    dimensions = star.read_timelines(spark, data_dir)
    dimensions = run_concurrently(
        spark, *(timeline.materialized for timeline in dimensions)
    )
    sales = warehouse.fact_sales_order
    pairs = warehouse.com_sales_order
    if not sales.partitions():
        on_time_lines = lines.filter(col("entry_date") < timestamp_literal(since))
        sales.replace(
            star.build_sales_facts(star.resolve_lines(on_time_lines, dimensions))
        )
    if not pairs.partitions():
        pairs.replace(
            star.pair_facts_by_day(sales.read_in_bounded_tasks()), laid_out=True
        )
    return restate_late_orders(warehouse, lines, dimensions, since)
