"""Tests that a catch-up reads staged orders once and loads the correct lines for each date."""

from dataclasses import replace
from unittest.mock import Mock

from starload import schemas
from starload.plans import daily
from starload.plans.daily import StagedData, catch_up
from starload.plans.warehouse import Warehouse
from starload.sources.inputs import read_input
from tests import shop
from tests.shop import MARCH, order_line
from tests.support import parse_timestamp, to_multiset, day, write_inputs

NEXT_DAY = day("2018-03-02")
# Synthetic order lines covering duplicates, early and late entry dates, and nulls.
ORDER_LINES = [
    order_line(1, 1, 1, "2018-03-01 09:00", 10),
    order_line(2, 1, 1, "2018-03-01 23:00", 20, entered="2018-03-02 01:00"),
    *[order_line(3, 2, 2, "2018-03-02 09:00", 30)] * 2,
    order_line(3, 2, 1, "2018-03-02 09:00", 31, entered="2018-03-01 09:00"),
    order_line(4, None, 1, "2018-03-02 09:00", 40),
    (5, 1, 1, parse_timestamp("2018-03-02 09:00"), None, None),
    order_line(6, 1, 1, "2018-02-28 09:00", 60),
]


def read_fact_rows(warehouse: Warehouse):
    return to_multiset(
        warehouse.fact_sales_order.read().select(
            "order_sk", "order_amount", "order_date"
        )
    )


def test_catch_up_reads_staged_orders_once(spark, folder, tmp_path, monkeypatch):
    data_dir = write_inputs(tmp_path / "inputs", sales_order=ORDER_LINES)

    def get_staged_data(_load_date) -> StagedData:
        orders_df = read_input(spark, data_dir, "sales_order")
        return replace(shop.create_staged_data(spark, MARCH), orders=orders_df)

    cache_spy = Mock(wraps=daily.cached)
    monkeypatch.setattr(daily, "cached", cache_spy)
    warehouse = Warehouse(folder)
    catch_up(warehouse, get_staged_data, MARCH, NEXT_DAY)
    assert read_fact_rows(warehouse) == to_multiset(
        [(1, 10, "2018-03-01"), (2, 20, "2018-03-01"), *[(3, 30, "2018-03-02")] * 2]
    )
    assert to_multiset(warehouse.dim_order.read().select("order_sk")) == to_multiset(
        [(1,), (2,), (3,), (4,)]
    )
    assert cache_spy.call_count == 1
    assert not cache_spy.call_args.args[0].is_cached


def test_catch_up_reads_files_that_arrive_between_loads(spark, folder, tmp_path):
    new_orders_by_date = {MARCH: [], NEXT_DAY: ORDER_LINES}

    def get_staged_data(load_date) -> StagedData:
        write_inputs(
            tmp_path / "inputs" / str(load_date),
            sales_order=new_orders_by_date[load_date],
        )
        orders_df = spark.read.schema(schemas.SALES_ORDER).parquet(
            str(tmp_path / "inputs"),
            recursiveFileLookup=True,
            pathGlobFilter="sales_order.*",
        )
        return replace(shop.create_staged_data(spark, MARCH), orders=orders_df)

    warehouse = Warehouse(folder)
    catch_up(warehouse, get_staged_data, MARCH, NEXT_DAY)
    assert read_fact_rows(warehouse) == to_multiset([(3, 30, "2018-03-02")] * 2)
