"""Scalability tests: broadcast sizes, rows per task and file sizes stay bounded as tables grow."""

import gzip
import re
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, spark_partition_id, upper

from starload import limits, schemas
from starload.baskets.cooccurrence import Baskets
from starload.ingest.parsing import flag_duplicate_keys
from starload.jobs import JOBS
from starload.maintenance.replay import _with_outcomes
from starload.models import recommendations
from starload.operators import scd
from starload.operators.lookup import lookup_join, repeated_lookup
from starload.operators.scd import merge_extract
from starload.plans import star
from starload.plans.dimensions import load_orders
from starload.plans.facts import facts_of_day, rebuild_all_partitions
from starload.plans.warehouse import Warehouse
from starload.plans.window import ChangeWindow
from starload.reports.customers import customer_value
from starload.reports.sales import monthly_product_sales
from starload.sources.folders import Folder
from starload.sources.inputs import get_extract, read_input
from tests.support import to_multiset, day, get_query_plan, create_session, write_inputs

LINES, TASK_ROWS = 6_000, 500
FIRST_DAY = day("2023-11-01")


def order_lines(spark: SparkSession) -> DataFrame:
    """Generate order lines spread over 100 days, with three lines per order."""
    return spark.range(LINES, numPartitions=2).selectExpr(
        "id div 3 AS order_number",
        "id div 3 % 500 AS customer_number",
        "id % 300 AS product_code",
        "CAST(DATE '2023-11-01' + int(id div 60) AS TIMESTAMP_NTZ) AS order_date",
        "TIMESTAMP_NTZ '2024-03-01' AS entry_date",
        "CAST(id % 97 AS DECIMAL(18, 2)) AS order_amount",
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> str:
    scd_values = (1, day("2023-01-01"), day("2050-01-01"))
    # All names and addresses are synthetic.
    return write_inputs(
        tmp_path_factory.mktemp("shop"),
        sales_order=order_lines(spark).collect(),
        dim_customer=[
            (n, n, f"Shop {n}", f"{n} High St", 1, "A", "B", *scd_values)
            for n in range(500)
        ],
        dim_product=[
            (n, n, f"Product {n}", "Kitchen", *scd_values) for n in range(300)
        ],
        customer_snapshot=[
            (
                n,
                f"Shop {n}",
                f"{n} High St" if n % 5 else f"{n} Low St",
                1,
                "A",
                "B",
                FIRST_DAY,
            )
            for n in range(500)
        ],
        product_snapshot=[
            (n, f"Product {n}", "Kitchen", FIRST_DAY) for n in range(300)
        ],
    )


@pytest.fixture(scope="module")
def tight_spark(spark) -> SparkSession:
    """Return a session whose two shuffle partitions are far too few for the test data."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        limits.TASK_ROWS: str(TASK_ROWS),
    }
    return create_session(spark, settings)


@pytest.fixture(scope="module")
def frugal_spark(spark) -> SparkSession:
    """Return a session in which each test dimension uses much of the broadcast limit."""
    return create_session(spark, {limits.BROADCAST_BYTES: "40000"})


def broadcast_keys(plan: str) -> set[str]:
    """Return the join keys of the lookup tables broadcast in a query plan."""
    joins = [
        node
        for node in plan.split("\n\n")
        if re.match(r"\(\d+\) BroadcastHashJoin", node)
    ]
    return set(re.findall(r"_table_(\w+)#", "".join(joins)))


def max_partition_size(df: DataFrame) -> int:
    return max(to_multiset(df.select(spark_partition_id())).values())


def get_shuffle_partition_counts(plan: str, *keys: str) -> set[int]:
    """Return the partition counts of the shuffles that hash-partition on exactly ``keys``."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return set(map(int, re.findall(rf"hashpartitioning\({keys_pattern}(\d+)\)", plan)))


def test_order_history_is_not_broadcast_despite_small_files(
    spark, shop, folder, capsys
):
    lines, *dimensions = (
        read_input(spark, shop, name)
        for name in ("sales_order", "dim_customer", "dim_product")
    )
    dim_order = Warehouse(folder).dim_order
    dim_order.start_from(
        star.build_order_dimension_rows(lines.filter("order_number <> 7"))
    )
    table_spy = Mock(wraps=dim_order)
    load_orders(table_spy, lines)
    new_orders = table_spy.append.call_args.args[0]
    facts = facts_of_day(
        lines, ChangeWindow(day("2023-11-01")), dim_order.read(), *dimensions
    )
    assert (
        to_multiset(new_orders.select("order_sk")) == to_multiset([(7,)])
        and facts.count() == 60
    )
    assert "SortMergeJoin LeftAnti" in get_query_plan(new_orders, capsys)
    assert "SortMergeJoin LeftSemi" in get_query_plan(facts, capsys)


def test_daily_load_broadcasts_only_small_dimensions(spark, frugal_spark, shop, capsys):
    def build_facts(session: SparkSession) -> DataFrame:
        table_names = ("sales_order", "dim_customer", "dim_product")
        lines, *dimensions = (read_input(session, shop, name) for name in table_names)
        return facts_of_day(
            lines,
            ChangeWindow(FIRST_DAY),
            star.build_order_dimension_rows(lines),
            *dimensions,
        )

    default_df = build_facts(spark)
    low_limit_df = build_facts(frugal_spark)
    assert broadcast_keys(get_query_plan(default_df, capsys)) == {
        "customer_number",
        "product_code",
    }
    assert broadcast_keys(get_query_plan(low_limit_df, capsys)) == set()
    assert low_limit_df.count() == 60 and to_multiset(low_limit_df) == to_multiset(
        default_df
    )


def test_daily_load_to_catalog_does_not_broadcast_large_dimensions(
    frugal_spark, shop, monkeypatch, capsys
):
    plans = []

    def build_facts_and_capture_plan(*args) -> DataFrame:
        facts = facts_of_day(*args)
        plans.append(get_query_plan(facts, capsys))
        return facts

    monkeypatch.setattr(
        "starload.plans.daily.facts_of_day", build_facts_and_capture_plan
    )
    totals = JOBS["daily_load_to_catalog"](frugal_spark, shop, load_day=FIRST_DAY)
    assert to_multiset(totals) == to_multiset(
        (order, 3, 9 * order + 3) for order in range(20)
    )
    assert list(map(broadcast_keys, plans)) == [set()]
    assert "Broadcast" not in get_query_plan(totals, capsys)


def test_merge_broadcasts_changed_members_only_within_limit(
    spark, frugal_spark, shop, capsys
):
    def run_merge(session: SparkSession) -> DataFrame:
        extract = get_extract(read_input(session, shop, "customer_snapshot"), FIRST_DAY)
        versions = read_input(session, shop, "dim_customer")
        return merge_extract(versions, extract, schemas.CUSTOMERS, FIRST_DAY)

    default_df = run_merge(spark)
    low_limit_df = run_merge(frugal_spark)
    assert broadcast_keys(get_query_plan(default_df, capsys)) == {"customer_number"}
    assert broadcast_keys(get_query_plan(low_limit_df, capsys)) == set()
    assert low_limit_df.count() == 600 and to_multiset(low_limit_df) == to_multiset(
        default_df
    )


def create_changed_customers(
    spark: SparkSession, data_dir: str, damaged: int
) -> DataFrame:
    """Return the keys of customers that need a new version.

    The extract renames every customer, and the first ``damaged`` have three conflicting open rows.
    """
    # Simulate corruption with extra open rows whose addresses sort before and after all others.
    dim_customer = read_input(spark, data_dir, "dim_customer")
    conflicting_rows = dim_customer.filter(col("customer_number") < damaged).withColumn(
        "customer_street_address", explode(lit(["!", "~"]))
    )
    extract = get_extract(read_input(spark, data_dir, "customer_snapshot"), FIRST_DAY)
    renamed = extract.withColumn("customer_name", upper("customer_name"))
    diff = scd.DimensionDiff.between(
        dim_customer.union(conflicting_rows), renamed, schemas.CUSTOMERS
    )
    return diff.next_versions(FIRST_DAY).select("customer_number")


def test_only_corrupt_members_are_checked_against_open_rows(spark, shop, monkeypatch):
    join_spy = Mock(wraps=scd.lookup_joins)
    monkeypatch.setattr(scd, "lookup_joins", join_spy)
    changed_customers = create_changed_customers(spark, shop, damaged=3)
    assert to_multiset(changed_customers) == to_multiset((n,) for n in range(0, 500, 5))
    tables = [
        lookup.table for call in join_spy.call_args_list for lookup in call.args[1]
    ]
    assert [table.count() for table in tables] == [3, 2]


def test_corrupt_members_are_not_broadcast_above_limit(
    frugal_spark, shop, monkeypatch, capsys
):
    materialize_spy = Mock(wraps=scd.materialize)
    monkeypatch.setattr(scd, "materialize", materialize_spy)
    changed_customers = create_changed_customers(frugal_spark, shop, damaged=400)
    assert to_multiset(changed_customers) == to_multiset((n,) for n in range(0, 500, 5))
    plan = get_query_plan(materialize_spy.call_args.args[0], capsys)
    assert "_is_matched" in plan and "Broadcast" not in plan


def test_fact_enrichment_does_not_broadcast_dimension_history(
    frugal_spark, shop, tmp_path, capsys
):
    warehouse = Warehouse(Folder(frugal_spark, str(tmp_path / "tables")))
    warehouse.adopt(
        dim_customer=read_input(frugal_spark, shop, "dim_customer"),
        dim_product=read_input(frugal_spark, shop, "dim_product"),
    )
    sales = star.read_sales(frugal_spark, shop).filter(col("order_day") == FIRST_DAY)
    warehouse.fact_sales_order.replace(star.build_sales_facts(sales))
    enriched = warehouse.described_facts().select(
        "order_sk", "customer_number", "product_code"
    )
    assert broadcast_keys(get_query_plan(enriched, capsys)) == set()
    assert to_multiset(enriched) == to_multiset(
        (line // 3, line // 3, line) for line in range(60)
    )


def test_replay_does_not_broadcast_pair_counts(spark, capsys):
    classified = star.with_order_day(order_lines(spark)).selectExpr(
        "*",
        "customer_number AS customer_sk",
        "product_code AS product_sk",
        "string(NULL) AS reason",
    )
    outcomes = _with_outcomes(classified, star.build_sales_facts(classified))
    assert to_multiset(outcomes.select("outcome", "pair_count")) == to_multiset(
        [("loaded", 2)] * LINES
    )
    assert get_query_plan(outcomes, capsys).count("SortMergeJoin Inner") == 2


def test_duplicate_key_check_does_not_broadcast_line_ids(spark, capsys):
    parsed = spark.range(LINES).selectExpr(
        "id AS line_id",
        "'products' AS file_name",
        "string(id div 3) AS line_text",
        "'ok' AS status",
        "id div 3 AS product_code",
    )
    flagged = flag_duplicate_keys(parsed, schemas.columns(product_code=schemas.BIGINT))
    accepted_ids = [line.line_id for line in flagged.collect() if line.status == "ok"]
    assert sorted(accepted_ids) == list(range(0, LINES, 3))
    assert "Broadcast" not in get_query_plan(flagged, capsys)


@pytest.mark.parametrize("count", [4_000, 16_000])
def test_lookup_join_scales_shuffle_partitions_with_row_count(tight_spark, count):
    df = tight_spark.range(count)
    joined = lookup_join(df, df.selectExpr("id", "-id AS value"), ["id"])
    assert joined.filter("value = -id").count() == count
    assert max_partition_size(joined) < 2 * TASK_ROWS


def test_calendar_rollup_scales_partitions_with_line_count(
    spark, tight_spark, shop, capsys
):
    report = JOBS["sales_calendar_rollup"](tight_spark, shop)
    assert get_shuffle_partition_counts(
        get_query_plan(report, capsys), "is_order", "id"
    ) == {LINES // TASK_ROWS}
    assert to_multiset(report) == to_multiset(
        JOBS["sales_calendar_rollup"](spark, shop)
    )


def test_export_compression_reduces_size_and_preserves_content(spark, shop, tmp_path):
    export = JOBS["order_lines_flat_export"]
    exported = export(spark, shop, root=str(tmp_path / "packed"))
    compressed_parts = [
        file.read_bytes() for file in (tmp_path / "packed").rglob("part-*")
    ]
    lines = b"".join(map(gzip.decompress, compressed_parts)).splitlines()
    assert len(lines) == LINES and 3 * sum(map(len, compressed_parts)) < sum(
        map(len, lines)
    )
    assert to_multiset(exported) == to_multiset(
        export(spark, shop, compressed=False, root=str(tmp_path / "plain"))
    )
    uncompressed = b"".join(
        file.read_bytes() for file in (tmp_path / "plain").rglob("part-*")
    )
    assert sorted(lines) == sorted(uncompressed.splitlines())


def test_repeated_lookups_share_broadcast_limit_and_avoid_reshuffling(spark, capsys):
    edges = spark.range(10_000).selectExpr("id % 100 AS key", "id div 100 AS partner")
    scores = spark.range(100).selectExpr("int(id) AS key", "id AS score")
    size_bytes = limits.broadcast_bytes(spark) // 10
    with repeated_lookup(edges, ["key"], size_bytes, "partner", times=20) as join:
        partner_totals = join(scores).groupBy("partner").sum("score")
        assert to_multiset(partner_totals) == to_multiset(
            (partner, 4950) for partner in range(100)
        )
        plan = get_query_plan(partner_totals, capsys)
    executed_plan = plan.partition("\n+- == Initial Plan ==")[0]
    plan_above_cache_scan = executed_plan.partition("SortMergeJoin")[2].partition(
        "InMemoryTableScan"
    )[0]
    assert "Broadcast" not in plan
    assert plan_above_cache_scan and not re.search(
        "Exchange|Sort", plan_above_cache_scan
    )


def test_baskets_and_pair_counts_have_bounded_partitions(tight_spark, capsys):
    lines = tight_spark.range(LINES).selectExpr(
        "id div 3 AS order_number", "id AS product_code"
    )
    baskets = Baskets.of(lines)
    pairs = baskets.pairs_beside(None)
    assert to_multiset(pairs.groupBy("pair_orders").count()) == to_multiset(
        [(1, LINES)]
    )
    assert get_shuffle_partition_counts(
        get_query_plan(pairs, capsys), "order_number"
    ) == {2 * LINES // TASK_ROWS}
    assert (
        max(max_partition_size(baskets.items), max_partition_size(pairs))
        < 2 * TASK_ROWS
    )


def test_recommendation_aggregations_have_bounded_partitions(spark, monkeypatch):
    expected = to_multiset(recommendations.recommend(order_lines(spark), 10))
    settings = {"spark.sql.shuffle.partitions": "2", limits.TASK_ROWS: str(TASK_ROWS)}
    materialize_spy = Mock(wraps=recommendations.materialize)
    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    actual = recommendations.recommend(order_lines(create_session(spark, settings)), 10)
    assert to_multiset(actual) == expected
    assert (
        max(max_partition_size(call.args[0]) for call in materialize_spy.call_args_list)
        < 2 * TASK_ROWS
    )


def test_multi_day_pair_facts_have_bounded_partitions(tight_spark):
    key_renames = {"customer_number": "customer_sk", "product_code": "product_sk"}
    facts = star.build_sales_facts(
        star.with_order_day(order_lines(tight_spark)).withColumnsRenamed(key_renames)
    )
    pairs = star.pair_facts_by_day(facts)
    assert to_multiset(pairs) == to_multiset(star.build_pair_facts(facts))
    assert max_partition_size(pairs) < 2 * TASK_ROWS


def test_sales_facts_read_for_pairing_have_bounded_partitions(
    spark, shop, tmp_path, monkeypatch
):
    rows_per_day = 20
    num_days = 5 * spark.sparkContext.defaultParallelism
    session = create_session(spark, {limits.TASK_ROWS: str(rows_per_day)})
    lines = session.range(rows_per_day * num_days).selectExpr(
        "id div 2 AS order_number",
        "id div 2 % 500 AS customer_number",
        "id % 300 AS product_code",
        f"CAST(DATE '{FIRST_DAY}' + int(id div {rows_per_day}) AS TIMESTAMP_NTZ) AS order_date",
        "TIMESTAMP_NTZ '2040-01-01' AS entry_date",
        "CAST(1 AS DECIMAL(18, 2)) AS order_amount",
    )
    pairing_spy = Mock(wraps=star.pair_facts_by_day)
    monkeypatch.setattr(star, "pair_facts_by_day", pairing_spy)
    warehouse = Warehouse(Folder(session, str(tmp_path / "tables")))
    rebuild_all_partitions(warehouse, lines, star.read_timelines(session, shop))
    (sales,) = pairing_spy.call_args.args
    assert to_multiset(sales) == to_multiset(warehouse.fact_sales_order.read())
    assert warehouse.com_sales_order.read().count() == rows_per_day * num_days // 2
    assert max_partition_size(sales) <= 2 * rows_per_day


def test_product_order_counts_scale_partitions_with_line_count(
    tight_spark, monkeypatch, capsys
):
    sales = star.with_order_day(order_lines(tight_spark))
    monkeypatch.setattr("starload.reports.sales.materialize", lambda df: df)
    report = monthly_product_sales(sales, LINES)
    assert get_shuffle_partition_counts(
        get_query_plan(report, capsys), "product_code", "order_number"
    ) == {LINES // TASK_ROWS}
    assert to_multiset(report) == to_multiset(monthly_product_sales(sales))


def test_customer_order_counts_scale_partitions_with_line_count(tight_spark, capsys):
    sales = star.with_order_day(order_lines(tight_spark))
    reporting_day = day("2024-03-06")
    report = customer_value(sales, reporting_day, LINES)
    plan = get_query_plan(report, capsys)
    assert get_shuffle_partition_counts(plan, "customer_number", "order_number") == {
        LINES // TASK_ROWS
    }
    assert to_multiset(report) == to_multiset(customer_value(sales, reporting_day))
