import shutil
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from starload.errors import LoadOrderError
from starload.functions.dates import OPEN_END_DATE
from starload.jobs import JOBS
from starload.plans.daily import DailyLoad, Step, catch_up
from starload.plans.facts import restate_late_orders
from starload.plans.warehouse import DIMENSIONS, Warehouse, open_warehouse
from starload.quality.facts import find_invalid_foreign_keys
from starload.reports.sales import calendar_rollup, sales_cube
from starload.sources.catalog import Database
from starload.sources.folders import Folder
from starload.sqltext import load_statement
from tests import shop
from tests.awkward_data import generate_edge_case_tables
from tests.shop import JANUARY, JUNE, MARCH
from tests.support import (
    Stop,
    assert_same_table,
    to_multiset,
    day,
    run_sql,
    write_inputs,
)


def create_daily_load(warehouse: Warehouse, load_date, extra_orders=()) -> DailyLoad:
    staged = shop.create_staged_data(warehouse.spark, load_date, extra_orders)
    return DailyLoad(Warehouse(warehouse.root), staged, load_date, allow_gap=True)


def list_files(folder: Folder, pattern: str) -> set[Path]:
    return set(Path(folder.path).glob(pattern))


@pytest.fixture(scope="module")
def saved_states(spark, tmp_path_factory) -> dict:
    """Snapshot the warehouse directory after each load and return the paths by load date."""
    base_dir = tmp_path_factory.mktemp("states")
    warehouse = Warehouse(Folder(spark, str(base_dir / "live")))
    snapshots = {}
    for load_date in (JANUARY, MARCH, JUNE):
        create_daily_load(warehouse, load_date).run()
        snapshots[load_date] = shutil.copytree(
            base_dir / "live", base_dir / str(load_date)
        )
    return snapshots


@pytest.fixture
def loaded_through(saved_states, spark, tmp_path):
    def restore_snapshot(load_date) -> Warehouse:
        path = shutil.copytree(saved_states[load_date], tmp_path / str(load_date))
        return Warehouse(Folder(spark, str(path)))

    return restore_snapshot


def test_three_loads_produce_expected_tables(loaded_through):
    warehouse = loaded_through(JUNE)
    assert shop.read_warehouse_tables(warehouse) == shop.EXPECTED_TABLES
    assert to_multiset(warehouse.cdc_time.read()) == to_multiset(
        [(OPEN_END_DATE, JUNE)]
    )


def test_rerunning_completed_load_is_a_noop(loaded_through):
    warehouse = loaded_through(MARCH)
    files_before = list_files(warehouse.root, "**/*")
    create_daily_load(warehouse, MARCH).run()
    assert list_files(warehouse.root, "**/*") == files_before


def test_redo_adds_only_newly_staged_rows(loaded_through):
    warehouse = loaded_through(MARCH)
    expected = shop.read_warehouse_tables(warehouse)
    create_daily_load(
        warehouse, MARCH, [shop.order_line(107, 6, 1, "2018-03-01 09:00", 5)]
    ).redo()
    expected["dim_order"] += to_multiset([(107, 107, 1, MARCH, OPEN_END_DATE)])
    expected["fact_sales_order"] += to_multiset(
        [(107, 6, 1, shop.MARCH_DATE_KEY, 5, "2018-03-01")]
    )
    assert shop.read_warehouse_tables(warehouse) == expected


def test_crash_after_each_write_causes_no_data_loss_or_duplicates(
    loaded_through, monkeypatch
):
    warehouse = loaded_through(JANUARY)
    crashed_steps = set()
    original_touch = Folder.touch

    def crash_before_each_marker_once(folder, name):
        if name not in crashed_steps:
            crashed_steps.add(name)
            raise Stop
        original_touch(folder, name)

    monkeypatch.setattr(Folder, "touch", crash_before_each_marker_once)
    while crashed_steps != set(Step):
        with pytest.raises(Stop):
            create_daily_load(warehouse, MARCH).run()
    create_daily_load(warehouse, MARCH).run()
    assert shop.read_warehouse_tables(warehouse) == shop.read_warehouse_tables(
        loaded_through(MARCH)
    )


def test_rejects_out_of_order_steps_and_load_dates(loaded_through):
    warehouse = loaded_through(JANUARY)
    with pytest.raises(LoadOrderError, match="needs cdc_time"):
        create_daily_load(warehouse, MARCH).run_step(Step.CUSTOMERS)

    create_daily_load(warehouse, MARCH).run(until=Step.CUSTOMERS)
    assert create_daily_load(warehouse, MARCH).finished_steps() == {
        Step.WINDOW,
        Step.CUSTOMERS,
    }
    with pytest.raises(LoadOrderError, match="needs dim_product, dim_order"):
        create_daily_load(warehouse, MARCH).run_step(Step.SALES)
    with pytest.raises(LoadOrderError, match="finish the load of 2018-03-01"):
        create_daily_load(warehouse, JUNE).run()
    with pytest.raises(LoadOrderError, match="cannot load 2018-01-01"):
        create_daily_load(warehouse, JANUARY).redo()


def test_late_orders_use_point_in_time_dimensions_and_preserve_other_partitions(
    spark, loaded_through
):
    warehouse = loaded_through(JUNE)
    late_row = shop.order_line(106, 1, 3, "2018-02-28 08:00", 1, entered="2018-04-01")
    orders_df = shop.create_staged_data(spark, JUNE, [late_row]).orders
    dimensions = warehouse.timelines()
    files_before = list_files(warehouse.root, "**/part-*")

    report_df = restate_late_orders(warehouse, orders_df, dimensions, since=MARCH)
    assert to_multiset(report_df) == to_multiset(
        [("2018-02-28", 0, 2, 0, 1, Decimal(7001))]
    )
    rerun_report_df = restate_late_orders(warehouse, orders_df, dimensions, since=MARCH)
    assert to_multiset(rerun_report_df) == to_multiset(
        [("2018-02-28", 2, 2, 1, 1, Decimal(7001))]
    )
    pairs_df = warehouse.com_sales_order.read(["2018-02-28"])
    assert to_multiset(pairs_df) == to_multiset(
        [(shop.MARCH_DATE_KEY - 1, 1, 106, 2, 7000, 3, 1, "2018-02-28")]
    )
    assert files_before < list_files(warehouse.root, "**/part-*")


def test_initial_load_populates_all_tables(spark, small_data, folder):
    JOBS["warehouse_initial_load"](spark, small_data, root=folder.path)
    warehouse = Warehouse(folder)
    query = f"WITH facts AS ({load_statement('warehouse_initial_load')}) {load_statement('pairs_of_facts')}"
    assert_same_table(
        warehouse.com_sales_order.read().toArrow(), run_sql(query, small_data)
    )
    facts_df = warehouse.fact_sales_order.read()
    assert facts_df.join(warehouse.dim_order.read(), "order_sk", "left_anti").isEmpty()
    dim_date_df = warehouse.dim_date.read()
    date_keys_df = dim_date_df.selectExpr(
        "date_sk AS order_date_sk", "string(date) AS order_date"
    )
    assert facts_df.join(date_keys_df, date_keys_df.columns, "left_anti").isEmpty()


def test_reports_on_stored_facts_match_reference_sql_on_inputs(spark, tmp_path):
    data_dir = write_inputs(tmp_path, **generate_edge_case_tables())
    warehouse = open_warehouse(spark, data_dir, None, *DIMENSIONS)
    JOBS["fact_history_backfill"](spark, data_dir, root=warehouse.root.path)
    sales_df = warehouse.sales(["customer_state"], ["product_category"])
    cube_df = sales_cube(sales_df, "customer_state", "product_category", "order_month")
    reports = {
        "sales_calendar_rollup": calendar_rollup(sales_df),
        "sales_state_category_cube": cube_df,
    }
    for name, report_df in reports.items():
        assert_same_table(report_df.toArrow(), run_sql(load_statement(name), data_dir))


def test_fact_audit_detects_missing_and_expired_dimension_keys(loaded_through):
    warehouse = loaded_through(JUNE)
    assert find_invalid_foreign_keys(warehouse).isEmpty()
    dim_customer = warehouse.dim_customer
    dim_product = warehouse.dim_product
    dim_customer.publish(dim_customer.read().filter("customer_sk <> 7"), "damaged")
    dim_product.publish(
        dim_product.read().withColumn("expiry_date", lit(MARCH)), "damaged"
    )
    assert to_multiset(find_invalid_foreign_keys(warehouse)) == to_multiset(
        [
            ("2018-03-01", "customer", "missing", 2, 3000),
            ("2018-03-01", "product", "not_valid", 3, 6000),
        ]
    )


def test_published_views_match_stored_table_schemas_and_rows(
    spark, loaded_through, folder
):
    for warehouse in (Warehouse(folder), loaded_through(JUNE)):
        database = Database.create(warehouse.root / "catalog")
        warehouse.publish_in(database)
        for name, rows in shop.read_warehouse_tables(warehouse).items():
            view_df = spark.table(f"{database.name}.{name}")
            assert view_df.dtypes == getattr(warehouse, name).read().dtypes
            assert to_multiset(view_df) == rows
