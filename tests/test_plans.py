"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from fractions import Fraction
from unittest.mock import Mock

import pytest

from starload import schemas
from starload.baskets.similarity import find_prefix_matches
from starload.jobs import JOBS
from starload.operators.lookup import HotKeys
from starload.plans import daily, star
from starload.plans.facts import facts_of_day
from starload.plans.window import ChangeWindow
from starload.sources.inputs import read_input
from tests.support import day, get_query_plan, create_session, write_inputs


def find_scan_node(plan: str, table: str) -> str:
    return next(node for node in plan.split("\n\n") if f"{table}.parquet" in node)


def test_daily_fact_load_pushes_down_date_and_order_filters(spark, small_data, capsys):
    lines_df, *dimensions = (
        read_input(spark, small_data, name)
        for name in ("sales_order", "dim_order", "dim_customer", "dim_product")
    )
    plan = get_query_plan(
        facts_of_day(lines_df, ChangeWindow(day("2024-02-29")), *dimensions), capsys
    )
    assert "GreaterThanOrEqual(order_date,2024-02-29T00:00)" in find_scan_node(
        plan, "sales_order"
    )
    assert "LessThan(order_date,2024-03-01T00:00)" in find_scan_node(
        plan, "sales_order"
    )
    assert "GreaterThanOrEqual(order_sk," in find_scan_node(plan, "dim_order")
    assert "customer_name" not in find_scan_node(plan, "dim_customer")
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_reports_prune_unused_columns(any_spark, small_data, capsys):
    counts_df = star.read_sales(any_spark, small_data).groupBy("order_day").count()
    scan = find_scan_node(get_query_plan(counts_df, capsys), "sales_order")
    assert "order_amount" not in scan and "order_number" not in scan


def test_pair_facts_reuse_shuffle_exchange(spark, small_data, folder, capsys):
    facts_df = JOBS["daily_sales_fact_load"](spark, small_data, root=folder.path)
    pairs_df = star.build_pair_facts(facts_df)
    pairs_df.collect()
    assert "ReusedExchange" in get_query_plan(pairs_df, capsys)


def test_multi_day_pairs_are_not_shuffled_after_generation(spark, small_data, capsys):
    facts_df = read_input(spark, small_data, "fact_sales_order").to(
        schemas.FACT_SALES_ORDER
    )
    operators = re.findall(
        r"^\(\d+\) (\w+)",
        get_query_plan(star.pair_facts_by_day(facts_df), capsys),
        re.M,
    )
    assert operators.count("Exchange") == 1
    assert operators.index("Exchange") < operators.index("Generate")


def test_hot_keys_for_two_large_dimensions_are_detected_in_one_pass(
    large_spark, small_data, monkeypatch
):
    hot_keys_spy = Mock(wraps=HotKeys.of_each)
    monkeypatch.setattr(HotKeys, "of_each", hot_keys_spy)
    star.read_sales(large_spark, small_data)
    assert [call.args[1] for call in hot_keys_spy.call_args_list] == [
        [["customer_number"], ["product_code"]]
    ]


def test_daily_load_scans_staging_window_once(spark, small_data, monkeypatch, capsys):
    plans = []

    def capture_plan(*args):
        facts_df = facts_of_day(*args)
        plans.append(get_query_plan(facts_df, capsys))
        return facts_df

    monkeypatch.setattr(daily, "facts_of_day", capture_plan)
    JOBS["daily_warehouse_load"](spark, small_data)
    assert (
        "InMemoryTableScan" in plans[0] and plans[0].count("sales_order.parquet") == 1
    )


def test_prefix_matches_scale_linearly_with_catalogue_size_under_customer_skew(spark):
    def count_prefix_matches(product_count: int) -> int:
        # Five customers buy every product; the others each buy five adjacent products.
        purchases_df = spark.range(10 * product_count).selectExpr(
            "id div 10 AS product_code",
            "if(id % 10 < 5, -1 - id % 10, id div 10 + id % 10) AS customer_number",
        )
        return find_prefix_matches(purchases_df, 10, Fraction(2, 5)).count()

    assert count_prefix_matches(4000) < 4.1 * count_prefix_matches(1000)


@pytest.mark.parametrize("partitions", ["4", "200"])
def test_bucketed_tables_join_without_a_shuffle(spark, medium_data, capsys, partitions):
    session = create_session(spark, {"spark.sql.shuffle.partitions": partitions})
    plan = get_query_plan(
        JOBS["bucketed_order_tables"](session, medium_data, buckets=3), capsys
    )
    assert plan.count("Bucketed: true") == 2 and "Exchange" not in plan


def test_skewed_bucket_disables_bucketed_scan(spark, tmp_path, capsys):
    lines = [(i % 2 * i, None, None, None, None, None) for i in range(20_000)]
    data_dir = write_inputs(tmp_path, sales_order=lines)
    totals_df = JOBS["bucketed_order_tables"](spark, data_dir, max_order_lines=9_999)
    assert "Bucketed: false" in get_query_plan(totals_df, capsys)
