"""Roll back nightly loads across the warehouse so that they can be rerun."""

from datetime import date
from functools import partial

from starload.errors import LoadOrderError
from starload.plans.dimensions import load_day_in, load_label
from starload.plans.logs import LoadLog, MaintenanceLog
from starload.plans.warehouse import Warehouse
from starload.plans.window import ChangeWindow
from starload.runtime import run_concurrently
from starload.sources.literals import empty_dataframe
from starload.sources.tables import AppendTable, PartitionedTable, VersionedTable


def roll_back_warehouse(warehouse: Warehouse, last_good_day: date) -> list[date]:
    """Restore every table to its state before the first load after ``last_good_day``.

    Dimensions are restored from their stored versions, including overwritten names. Later days
    have their fact partitions truncated and are reopened in the load log, so they must be reloaded
    before any subsequent day. Loads are blocked until the rollback completes; rerun it if it is
    interrupted. Returns the days that need to be reloaded.

    Raises:
        LoadOrderError: Another maintenance operation is unfinished, or has modified a dimension
            since the loads being rolled back. Retained facts could then reference keys that are
            missing from the restored dimension.
    """
    dimensions = (warehouse.dim_customer, warehouse.dim_product)
    writes_to_keep = [
        _count_writes_to_keep(table, last_good_day) for table in dimensions
    ]
    maintenance_log = MaintenanceLog(warehouse.root)
    load_log = LoadLog(warehouse.root)
    maintenance_log.begin(f"rollback-{last_good_day}")
    days_to_reload = [day for day in load_log.days() if day > last_good_day]
    run_concurrently(
        warehouse.spark,
        *(
            partial(_restore_table, *restore_args, last_good_day)
            for restore_args in zip(dimensions, writes_to_keep)
        ),
        partial(_roll_back_orders, warehouse.dim_order, last_good_day),
        partial(_truncate_partitions, warehouse.fact_sales_order, days_to_reload),
        partial(_truncate_partitions, warehouse.com_sales_order, days_to_reload),
        partial(ChangeWindow(last_good_day).store, warehouse),
    )
    for day in days_to_reload:
        if load_log.finished(day):
            load_log.reopen(day)
    maintenance_log.finish()
    return days_to_reload


def _count_writes_to_keep(table: VersionedTable, last_good_day: date) -> int:
    """Return the number of table writes that precede the loads being rolled back."""
    labels = table.labels()
    keep_count = len(labels)
    for index in reversed(range(len(labels))):
        if day := load_day_in(labels[index]):
            if day <= last_good_day:
                break
            keep_count = index
    if non_load_labels := [
        label for label in labels[keep_count:] if not load_day_in(label)
    ]:
        raise LoadOrderError(
            f"{table.name} was changed by {', '.join(non_load_labels)} after those loads"
        )
    return keep_count


def _restore_table(table: VersionedTable, writes: int, last_good_day: date) -> None:
    if writes < len(table.labels()):
        table.publish(table.read_after(writes), load_label(last_good_day))


def _roll_back_orders(dim_order: AppendTable, last_good_day: date) -> None:
    labels = dim_order.labels()
    for label in labels:
        # A label that occurs twice has already been superseded by an empty batch.
        if (load_day_in(label) or date.min) > last_good_day and labels.count(
            label
        ) == 1:
            dim_order.append(
                empty_dataframe(dim_order.root.spark, dim_order.schema), label
            )


def _truncate_partitions(facts: PartitionedTable, days: list[date]) -> None:
    for day in days:
        facts.replace_partition(
            str(day), empty_dataframe(facts.root.spark, facts.schema)
        )
