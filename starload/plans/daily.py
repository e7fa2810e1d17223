"""Daily incremental load from the staging tables into the warehouse."""

import logging
from collections.abc import Callable
from contextlib import ExitStack, nullcontext
from dataclasses import dataclass, replace
from datetime import date
from enum import StrEnum
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

from starload.errors import InvalidExtractError, LoadOrderError
from starload.functions.dates import CALENDAR_START, ONE_DAY, date_range, get_load_day
from starload.functions.money import cast_to_total_type, total
from starload.operators.dimension import KeyMode, is_open, with_fact_keys
from starload.plans import star
from starload.plans.dimensions import latest_load_day, load_dimension, load_orders
from starload.plans.facts import facts_of_day
from starload.plans.logs import LoadLog, MaintenanceLog
from starload.plans.warehouse import DIMENSIONS, Warehouse, open_warehouse
from starload.plans.window import ChangeWindow
from starload.runtime import cached, run_concurrently
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.inputs import get_extract, read_input

log = logging.getLogger(__name__)


class Step(StrEnum):
    """A step of the daily load. Its value is the name of the single table it writes."""

    WINDOW = "cdc_time"
    CUSTOMERS = "dim_customer"
    PRODUCTS = "dim_product"
    ORDERS = "dim_order"
    KEYS = "resolved_lines"
    SALES = "fact_sales_order"
    PAIRS = "com_sales_order"


# Each step depends on all steps in earlier stages. Steps within a stage run concurrently.
STAGES = (
    (Step.WINDOW,),
    (Step.CUSTOMERS, Step.PRODUCTS, Step.ORDERS),
    (Step.KEYS,),
    (Step.SALES, Step.PAIRS),
)


@dataclass(frozen=True)
class StagedData:
    """Inputs to one load: the day's full customer and product extracts and staged order lines."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    @classmethod
    def from_inputs(cls, spark: SparkSession, data_dir: str, load_day: date) -> Self:
        """Read the extracts for ``load_day`` from the snapshot tables, plus all staged orders."""
        return cls(
            get_extract(read_input(spark, data_dir, "customer_snapshot"), load_day),
            get_extract(read_input(spark, data_dir, "product_snapshot"), load_day),
            read_input(spark, data_dir, "sales_order"),
        )

    def require_members(self) -> None:
        """Raise an ``InvalidExtractError`` if either extract is empty."""
        if self.customers.isEmpty() or self.products.isEmpty():
            raise InvalidExtractError(
                "an extract is empty, and merging it would close all members"
            )


@dataclass(frozen=True)
class DailyLoad:
    """A single day's load, which can be interrupted at any point and resumed.

    A step is recorded in the ``LoadLog`` once its table is written. Downstream steps do not read
    the table until then, and every step is idempotent.

    Attributes:
        key_mode: how surrogate keys are assigned to new dimension rows.
        allow_gap: load this day even if days were missed since the last load. The skipped days
            can then no longer be loaded, only rebuilt from staging.
        refuse_empty_extracts: fail on an empty extract instead of expiring every dimension member.
    """

    warehouse: Warehouse
    staged: StagedData
    load_day: date
    key_mode: KeyMode = KeyMode.SEQUENCE
    allow_gap: bool = False
    refuse_empty_extracts: bool = False

    def run(self, until: Step | None = None) -> None:
        """Run the pending steps, limited to ``until`` and its dependencies if given."""
        self._check_may_run()
        if self.refuse_empty_extracts:
            self.staged.require_members()
        finished = self.finished_steps()
        # Cache the change window so every step that selects it from staging can reuse it.
        window_lines_df = ChangeWindow(self.load_day).select(self.staged.orders)
        with nullcontext() if self.staged.orders.is_cached else cached(window_lines_df):
            for stage in STAGES:
                steps = [until] if until in stage else stage
                pending = [
                    partial(self._run_step, step)
                    for step in steps
                    if step not in finished
                ]
                run_concurrently(self.warehouse.spark, *pending)
                if until in stage:
                    return

    def redo(self) -> None:
        """Rerun every step, for example to pick up orders staged since the last run."""
        self._check_may_run()
        self._log.reopen(self.load_day)
        self.run()

    def run_step(self, step: Step) -> None:
        """Run a single step.

        Raises:
            LoadOrderError: an upstream step, the previous load or maintenance is incomplete, a
                later day has been loaded, or an earlier day is missing.
        """
        self._check_may_run()
        finished = self.finished_steps()
        for stage in STAGES:
            if step in stage:
                break
            if missing := [upstream for upstream in stage if upstream not in finished]:
                raise LoadOrderError(
                    f"{step} of {self.load_day} needs {', '.join(missing)} first"
                )
        self._run_step(Step(step))

    def finished_steps(self) -> set[Step]:
        """Return the steps completed by the latest attempt to load this day."""
        return set(map(Step, self._log.finished(self.load_day)))

    @property
    def _log(self) -> LoadLog:
        return LoadLog(self.warehouse.root)

    def _run_step(self, step: Step) -> None:
        self._write(step)
        self._log.record(self.load_day, step)
        log.info("load of %s: %s is written", self.load_day, step)

    def _check_may_run(self) -> None:
        self.warehouse.fix_key_mode(self.key_mode)
        MaintenanceLog(self.warehouse.root).require_finished()
        latest_day = last_loaded_day(self.warehouse)
        expected_day = get_catch_up_start(self.warehouse)
        if latest_day and latest_day > self.load_day:
            raise LoadOrderError(
                f"{latest_day} has been loaded; cannot load {self.load_day}"
            )
        if expected_day is None or self.load_day <= expected_day:
            return
        # An incomplete load cannot be resumed after a later one, so its facts would be missing.
        if expected_day == latest_day:
            raise LoadOrderError(
                f"finish the load of {latest_day} before that of {self.load_day}"
            )
        if not self.allow_gap:
            last_missed_day = self.load_day - ONE_DAY
            missed_days = (
                expected_day
                if expected_day == last_missed_day
                else f"{expected_day} to {last_missed_day}"
            )
            raise LoadOrderError(
                f"no load has run for {missed_days}; catch up before {self.load_day}"
            )

    def _stored_window(self) -> ChangeWindow:
        window = ChangeWindow.from_control(self.warehouse.cdc_time.read())
        if window is None or window.load_day != self.load_day:
            raise LoadOrderError(
                f"the control table is not set to {self.load_day}; redo that day"
            )
        return window

    def _write(self, step: Step) -> None:
        warehouse = self.warehouse
        staged = self.staged
        day = self.load_day
        customer_dimension = replace(CUSTOMERS, key_mode=self.key_mode)
        product_dimension = replace(PRODUCTS, key_mode=self.key_mode)
        match step:
            case Step.WINDOW:
                ChangeWindow(day).store(warehouse)
            case Step.CUSTOMERS:
                load_dimension(
                    warehouse.dim_customer, customer_dimension, staged.customers, day
                )
            case Step.PRODUCTS:
                load_dimension(
                    warehouse.dim_product, product_dimension, staged.products, day
                )
            case Step.ORDERS:
                load_orders(
                    warehouse.dim_order,
                    self._stored_window().select(staged.orders),
                    day,
                )
            case Step.KEYS:
                facts_df = facts_of_day(
                    staged.orders,
                    self._stored_window(),
                    warehouse.dim_order.read(),
                    with_fact_keys(warehouse.dim_customer.read(), customer_dimension),
                    with_fact_keys(warehouse.dim_product.read(), product_dimension),
                )
                warehouse.resolved_lines.replace(facts_df)
            case Step.SALES:
                facts_df = warehouse.resolved_lines.read()
                warehouse.fact_sales_order.replace_partition(str(day), facts_df)
            case Step.PAIRS:
                pairs_df = star.build_pair_facts(warehouse.resolved_lines.read())
                warehouse.com_sales_order.replace_partition(str(day), pairs_df)


def last_loaded_day(warehouse: Warehouse) -> date | None:
    """Return the latest day a daily load merged into a dimension, excluding the initial load."""
    days = {
        latest_load_day(warehouse.dim_customer),
        latest_load_day(warehouse.dim_product),
    }
    return max(days - {None, CALENDAR_START}, default=None)


def catch_up(
    warehouse: Warehouse,
    get_staged_data: Callable[[date], StagedData],
    first_day: date,
    last_day: date,
    **options,
) -> None:
    """Backfill a date range in order, resuming from the first incomplete day.

    A day's change window contains those of all later days, so the staged orders are read once and
    only reread when a day's order source differs.

    ``options`` are passed to each ``DailyLoad``.
    """
    source_df = None
    with ExitStack() as cache_stack:
        for day in date_range(first_day, last_day):
            staged = get_staged_data(day)
            load = DailyLoad(warehouse, staged, day, **options)
            if load.finished_steps() == set(Step):
                continue
            if source_df is None or not _is_same_file_scan(source_df, staged.orders):
                cache_stack.close()
                source_df = staged.orders
                window_lines_df = cache_stack.enter_context(
                    cached(ChangeWindow(day).select(source_df))
                )
            replace(load, staged=replace(staged, orders=window_lines_df)).run()


def _is_same_file_scan(first: DataFrame, second: DataFrame) -> bool:
    # Spark treats two reads of a directory as equivalent even if files were added in between.
    files = set(first.inputFiles())
    return (
        bool(files)
        and first.sameSemantics(second)
        and files == set(second.inputFiles())
    )


def get_catch_up_start(warehouse: Warehouse) -> date | None:
    """Return the day a backfill must start from, or ``None`` if nothing has been loaded."""
    if latest_day := last_loaded_day(warehouse):
        is_incomplete = (
            0 < len(LoadLog(warehouse.root).finished(latest_day)) < len(Step)
        )
        return latest_day if is_incomplete else latest_day + ONE_DAY
    if latest_load_day(warehouse.dim_product) == CALENDAR_START:
        # The initial load may have covered only part of its last day.
        return max(warehouse.fact_days(), default=None)
    return None


def warehouse_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return control totals for the three dimensions and both fact tables, one row per table."""

    def compute_totals(
        table, open_row_count=None, max_key=None, amount=None
    ) -> DataFrame:
        return table.read().agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(open_row_count).cast("bigint").alias("open_rows"),
            lit(max_key).cast("bigint").alias("max_key"),
            lit(amount).cast("decimal(28,2)").alias("amount"),
        )

    open_row_count = count_if(is_open())
    totals_dfs = [
        compute_totals(warehouse.dim_customer, open_row_count, F.max("customer_sk")),
        compute_totals(warehouse.dim_product, open_row_count, F.max("product_sk")),
        compute_totals(warehouse.dim_order, open_row_count, F.max("order_sk")),
        compute_totals(warehouse.fact_sales_order, amount=total("order_amount")),
        compute_totals(
            warehouse.com_sales_order,
            amount=cast_to_total_type(total("amount1") + total("amount2")),
        ),
    ]
    return reduce(DataFrame.unionByName, totals_dfs)


def daily_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date | None = date(2024, 3, 2),
    root: str | None = None,
) -> DataFrame:
    """Run all load steps for the day before ``run_date`` and return that day's sales facts.

    If ``run_date`` is ``None``, today's date is used.
    """
    warehouse = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    load_day = get_load_day(run_date)
    DailyLoad(
        warehouse, StagedData.from_inputs(spark, data_dir, load_day), load_day
    ).run()
    return warehouse.fact_sales_order.read([str(load_day)])


def daily_load_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Simulate recovery from an interrupted daily load and return the control totals.

    The load stops after the customer dimension and again between the two fact tables, then runs
    to completion and is restarted once more. Each restart relies only on persisted state.
    """
    warehouse_root = open_warehouse(spark, data_dir, root, *DIMENSIONS).root

    def create_load() -> DailyLoad:
        staged = StagedData.from_inputs(spark, data_dir, load_day)
        return DailyLoad(Warehouse(warehouse_root), staged, load_day)

    create_load().run(until=Step.CUSTOMERS)
    create_load().run(until=Step.SALES)
    create_load().run()
    create_load().run()
    return warehouse_control_totals(Warehouse(warehouse_root))


def missed_days_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 5),
    root: str | None = None,
) -> DataFrame:
    """Backfill the daily loads missed during an outage and return those days' sales facts."""
    warehouse = open_warehouse(spark, data_dir, root, *DIMENSIONS)
    catch_up(
        warehouse, partial(StagedData.from_inputs, spark, data_dir), first_day, last_day
    )
    return warehouse.fact_sales_order.read(
        [str(day) for day in date_range(first_day, last_day)]
    )
