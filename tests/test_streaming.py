"""Streaming results must match batch results regardless of arrival order or crash point."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from starload import schemas
from starload.plans import star
from starload.sources.folders import Folder
from starload.sources.inputs import INPUT_SCHEMAS, read_input
from starload.sources.tables import AppendTable, VersionedTable
from starload.sqltext import load_statement
from starload.streaming.dimensions import (
    ExtractMergeSink,
    OrderDimensionSink,
    with_extract_row_count,
)
from starload.streaming.facts import HourlySalesSink, ProductPairSink, SalesFactSink
from starload.streaming.running import FileStream
from starload.streaming.staging import OrderStagingSink
from tests.awkward_data import generate_edge_case_tables
from tests.shop import order_line
from tests.support import (
    Stop,
    assert_same_table,
    to_multiset,
    create_df,
    get_query_plan,
    run_sql,
    stop,
    write_inputs,
)

TABLES = generate_edge_case_tables(seed=4)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("inputs"), **TABLES)


def run_with_crash_and_restart(stream: FileStream, sink) -> None:
    """Fail after the sink writes a micro-batch but before the checkpoint commit, then restart."""

    def failing_sink(batch_df, label):
        sink(batch_df, label)
        raise Stop

    with pytest.raises(StreamingQueryException, match="Stop"):
        stream.start(failing_sink).awaitTermination()
    stream.start(sink).awaitTermination()


def stream_in_random_order(folder, table_name: str, sink) -> None:
    rows = random.Random(0).sample(TABLES[table_name], len(TABLES[table_name]))
    stream = FileStream(folder, INPUT_SCHEMAS[table_name])
    stream.deliver(create_df(folder.spark, stream.schema, rows[0::2]), "first")
    stream.start(sink).awaitTermination()
    stream.deliver(create_df(folder.spark, stream.schema, rows[1::2]), "second")
    run_with_crash_and_restart(stream, sink)


def assert_matches_reference_sql(df, statement_name: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(load_statement(statement_name), data_dir))


def test_order_staging(folder, data_dir):
    sink = OrderStagingSink(folder)
    stream_in_random_order(folder, "order_text", sink)
    assert_matches_reference_sql(sink.staging.read(), "stream_order_staging", data_dir)
    rejected_sql = f"""
        SELECT order_text.*, status
        FROM order_text JOIN ({load_statement("order_text_load")}) USING (line_id) WHERE status <> 'ok'
    """
    assert_same_table(sink.quarantine.read().toArrow(), run_sql(rejected_sql, data_dir))


def test_sales_facts(spark, folder, data_dir):
    dimensions = [
        read_input(spark, data_dir, name) for name in ("dim_customer", "dim_product")
    ]
    sink = SalesFactSink(folder, star.build_timelines_with_gaps(*dimensions))
    stream_in_random_order(folder, "sales_order", sink)
    assert_matches_reference_sql(sink.facts.read(), "stream_fact_load", data_dir)
    assert_matches_reference_sql(sink.dropped.read(), "dropped_lines_report", data_dir)


def test_fact_and_dropped_tables_share_cached_batch(
    spark, folder, data_dir, monkeypatch, capsys
):
    dimensions = [
        read_input(spark, data_dir, name) for name in ("dim_customer", "dim_product")
    ]
    sink = SalesFactSink(folder, star.build_timelines_with_gaps(*dimensions))
    original_append = AppendTable.append

    def assert_cached_and_append(table, df, label):
        assert sink.facts.labels() == [label]
        assert "InMemoryTableScan" in get_query_plan(df, capsys)
        original_append(table, df, label)

    monkeypatch.setattr(AppendTable, "append", assert_cached_and_append)
    sink(read_input(spark, data_dir, "sales_order"), "batch-0")
    assert_matches_reference_sql(sink.facts.read(), "stream_fact_load", data_dir)
    assert_matches_reference_sql(sink.dropped.read(), "dropped_lines_report", data_dir)


def test_product_pairs(folder, data_dir):
    sink = ProductPairSink(folder)
    stream_in_random_order(folder, "sales_order", sink)
    assert_matches_reference_sql(sink.pairs.read(), "stream_product_pairs", data_dir)


def test_hourly_sales(spark, folder, data_dir):
    sink = HourlySalesSink(folder, read_input(spark, data_dir, "dim_product"))
    stream_in_random_order(folder, "sales_order", sink)
    assert_matches_reference_sql(sink.read(), "stream_hourly_sales", data_dir)


def test_extract_is_merged_once_and_only_when_complete(spark, folder, data_dir):
    table = VersionedTable(folder, "dim_customer", schemas.DIM_CUSTOMER)
    table.start_from(read_input(spark, data_dir, "dim_customer"))
    extracts_df = with_extract_row_count(
        read_input(spark, data_dir, "customer_snapshot")
    )
    rows = extracts_df.orderBy("snapshot_date").collect()
    split_index = rows[0].extract_rows + 5
    stream = FileStream(folder, extracts_df.schema)
    sink = ExtractMergeSink(table, schemas.CUSTOMERS)

    stream.deliver(create_df(spark, stream.schema, rows[:split_index]), "first")
    run_with_crash_and_restart(stream, sink)
    assert table.labels() == ["start", "load-2024-03-01"]

    stream.deliver(create_df(spark, stream.schema, rows[split_index:]), "second")
    stream.start(sink).awaitTermination()
    assert len(table.labels()) == 6
    assert_matches_reference_sql(table.read(), "stream_customer_dimension", data_dir)


def test_retrying_failed_delivery_does_not_duplicate_rows(spark, folder, monkeypatch):
    stream = FileStream(folder, schemas.columns(id=schemas.BIGINT))
    batch_counts = []
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "move_to", stop)
        stream.deliver(spark.range(10), "only")
    for _ in range(2):
        stream.deliver(spark.range(10), "only")
    stream.start(
        lambda batch_df, _: batch_counts.append(batch_df.count())
    ).awaitTermination()
    assert batch_counts == [10]


def test_batch_stores_only_new_orders_and_earlier_dates(spark, folder):
    sink = OrderDimensionSink(folder)
    batches = {
        "new": [(1, 5), (2, 5)],
        "known": [(1, 5), (2, 6)],
        "earlier": [(1, 4), (2, 5)],
    }
    for label, orders in batches.items():
        lines = [
            order_line(order_number, 1, 1, f"2018-03-0{day}", 1)
            for order_number, day in orders
        ]
        sink(create_df(spark, schemas.SALES_ORDER, lines), label)
    assert [sink.changes.read([label]).count() for label in batches] == [2, 0, 1]
    assert to_multiset(
        sink.read().selectExpr("order_sk", "day(effective_date)")
    ) == to_multiset([(1, 4), (2, 5)])


def test_running_stream_processes_files_as_they_arrive(spark, folder):
    stream = FileStream(folder, schemas.columns(id=schemas.BIGINT), files_per_batch=1)
    batch_counts = {}
    query = stream.start(
        lambda batch_df, label: batch_counts.update({label: batch_df.count()}),
        "0 seconds",
    )
    try:
        for num_rows in (3, 4):
            stream.deliver(spark.range(num_rows, numPartitions=1), f"of-{num_rows}")
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_counts == {"batch-0": 3, "batch-1": 4}
