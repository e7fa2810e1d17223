"""Tests for imports and staging. All customers and malformed lines are synthetic."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from starload import schemas
from starload.errors import ChangedFileError
from starload.ingest.imports import OrderImport, compute_balanced_ranges
from starload.ingest.parsing import parse_orders
from starload.ingest.source_rows import CustomerInserter, OrderGenerator
from starload.ingest.text_loads import TextStaging
from starload.jobs import JOBS
from starload.sources.folders import Folder
from starload.sources.relational import DataFrameSource
from starload.sources.tables import AppendTable
from tests.awkward_data import generate_edge_case_tables
from tests.shop import ORDERS, order_line
from tests.support import (
    Stop,
    parse_timestamp,
    to_multiset,
    day,
    create_df,
    create_session,
    stop,
    write_inputs,
)

ORDER_TIMESTAMP = "2024-03-06 09:30:00"


def order_text(number="1", ordered=ORDER_TIMESTAMP, amount="5"):
    return "\t".join([number, "2", "3", ordered, f"{ORDER_TIMESTAMP}.0", amount])


def test_parse_orders_assigns_first_matching_status(spark):
    expected_statuses = {
        order_text(number="0" * 17 + "1", amount="-" + "9" * 16 + ".99"): "ok",
        None: "field_count",
        "": "field_count",
        order_text() + "\t": "field_count",
        order_text(number="9" * 19): "bad_value",
        order_text(number="\\N", amount="null"): "bad_value",
        order_text(ordered="2023-02-29 09:30:00"): "bad_value",
        order_text(ordered="0000-01-01 00:00:00"): "bad_value",
        order_text(amount="5\r"): "bad_value",
        order_text(ordered="\\N"): "missing_value",
    }
    lines = create_df(
        spark, schemas.TEXT_LINES, [(0, "f", text) for text in expected_statuses]
    )
    assert (
        dict(parse_orders(lines).select("line_text", "status").collect())
        == expected_statuses
    )


def test_order_files_load_exactly_once_after_failed_ledger_write(
    spark, folder, monkeypatch
):
    loader = TextStaging(folder).orders
    first_file = [
        (1, "a", order_text("1")),
        (2, "a", order_text("1")),
        (3, "a", "cut off"),
    ]
    second_file = [(4, "b", order_text("2"))]
    original_append = AppendTable.append

    def fail_on_ledger_append(table, *args):
        return stop() if table == loader.ledger else original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(AppendTable, "append", fail_on_ledger_append)
        loader.load(create_df(spark, schemas.TEXT_LINES, first_file))
    assert loader.rows().isEmpty()

    for batch in (first_file, first_file + second_file, second_file):
        loader.load(create_df(spark, schemas.TEXT_LINES, batch))
    with pytest.raises(ChangedFileError, match="^a has changed"):
        loader.load(
            create_df(
                spark, schemas.TEXT_LINES, [*first_file, (5, "a", order_text("3"))]
            )
        )
    assert to_multiset(loader.rows()) == to_multiset(
        (n, 2, 3, parse_timestamp(ORDER_TIMESTAMP), parse_timestamp(ORDER_TIMESTAMP), 5)
        for n in (1, 1, 2)
    )
    assert to_multiset(loader.quarantine.read()) == to_multiset(
        [(3, "a", "cut off", "field_count")]
    )


def test_extract_load_overwrites_staging_and_quarantines_rejected_lines(spark, folder):
    loader = TextStaging(folder).products
    loader.load(create_df(spark, schemas.TEXT_LINES, [(1, "old", "9\x01Gone\x01Old")]))
    raw_lines = [
        "1\x01Lamp\x01\\N",
        "01\x01Other\x01",
        "2\tTabs\there",
        "x\x01Bad\x01Key",
    ]
    loader.load(
        create_df(
            spark,
            schemas.TEXT_LINES,
            [(n, "new", text) for n, text in enumerate(raw_lines)],
        )
    )
    assert to_multiset(loader.rows()) == to_multiset([(1, "Lamp", None)])
    statuses = enumerate(["duplicate", "wrong_separator", "bad_key"], start=1)
    assert to_multiset(loader.quarantine.read()) == to_multiset(
        (n, "new", raw_lines[n], status) for n, status in statuses
    )


def test_import_loads_rows_exactly_once_after_failed_watermark_write(
    spark, folder, monkeypatch
):
    new_line = order_line(200, 1, 1, "2018-03-05 10:00:00.000001", 1)

    def run_import(rows):
        OrderImport(folder, ranges=2).run(
            DataFrameSource(create_df(spark, schemas.SALES_ORDER, rows))
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Folder, "touch", stop)
        run_import(ORDERS)
    run_import([*ORDERS, new_line, new_line])
    run_import([*ORDERS, new_line, new_line])

    importer = OrderImport(folder)
    assert to_multiset(importer.staging.read()) == to_multiset(
        [(*row, 1) for row in ORDERS] + [(*new_line, 2)] * 2
    )
    assert importer.mark() == new_line[4]
    recent = importer.entered_since(day("2018-03-03"))
    assert to_multiset(recent) == to_multiset([new_line, new_line])
    assert all("run-2" in path for path in recent.inputFiles())


@pytest.mark.parametrize("ranges", [None, 8, [5, 10**12]])
def test_dataframe_source_reads_rows_once_in_balanced_ranges_despite_gaps_nulls_and_skew(
    spark, ranges
):
    key_expr = (
        f"CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN 5 ELSE {10**12} + id END"
    )
    source_df = spark.range(0, 90_000, 1, 12).selectExpr(f"{key_expr} AS key", "id")
    result_df = DataFrameSource(source_df).read("key", ranges)
    assert result_df.exceptAll(source_df).isEmpty()
    partition_sizes = [
        size for _, size in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000 and len(partition_sizes) > 1
    assert ranges != 8 or max(partition_sizes) < 90_000 / 4


def test_customer_inserts_are_validated_coerced_and_numbered_sequentially(folder):
    inserter = CustomerInserter(folder)
    batch = [
        ("Alder", "1 Way", "00170", "Eastfield", "EF"),
        (None, "2 Way", 1, "Eastfield", "EF"),
        ("Cedar", "3 Way", "17-050", "Eastfield", "EF"),
        ("Damson", "4 Way", 1, "x" * 33, "EF"),
        ("", "5 Way", 17050, "\U0001f600" * 32, "EF"),
    ]
    inserter.insert(batch, "first")
    inserter.insert(batch, "first")
    inserter.insert(batch[:1], "second")
    inserted = inserter.customers.read()[
        "customer_number", "customer_name", "customer_zip_code"
    ]
    assert to_multiset(inserted) == to_multiset(
        [(1, "Alder", 170), (2, "", 17050), (3, "Alder", 170)]
    )
    rejected = inserter.rejected.read().select("line_id", "status")
    assert to_multiset(rejected) == to_multiset(
        [(2, "missing_value"), (3, "bad_zip"), (4, "too_long")]
    )


def test_generated_orders_follow_existing_orders_and_cover_value_ranges(
    any_spark, tmp_path
):
    existing_orders = generate_edge_case_tables()["sales_order"]
    data_dir = write_inputs(tmp_path, sales_order=existing_orders)
    rows = sorted(JOBS["order_source_generate"](any_spark, data_dir).collect())
    assert [row.order_number for row in rows] == list(
        range(1, len(existing_orders) + 1001)
    )
    sorted_nulls_first = sorted(
        existing_orders, key=lambda row: [(value is not None, value) for value in row]
    )
    assert [row[1:] for row in rows[: len(existing_orders)]] == [
        row[1:] for row in sorted_nulls_first
    ]

    generated = rows[len(existing_orders) :]
    pair_counts = Counter((row.customer_number, row.product_code) for row in generated)
    assert set(pair_counts) == {(c, p) for c in range(1, 7) for p in range(1, 4)}
    assert 30 < min(pair_counts.values()) and max(pair_counts.values()) < 85
    assert {row.order_date.month for row in generated} == set(range(1, 12))
    for row in generated:
        assert (
            parse_timestamp("2018-01-01")
            <= row.order_date
            == row.entry_date
            < parse_timestamp("2018-11-23")
        )
        assert row.order_date.microsecond == 0
        assert 1000 <= row.order_amount <= 9999 and row.order_amount % 1 == Decimal(0)


def test_same_seed_generates_same_orders_regardless_of_parallelism(spark):
    generator = OrderGenerator(count=200, seed=5)
    serial_spark, parallel_spark = (
        create_session(spark, {"spark.sql.leafNodeDefaultParallelism": num_tasks})
        for num_tasks in ("1", "7")
    )
    assert to_multiset(generator.orders(serial_spark)) == to_multiset(
        generator.orders(parallel_spark)
    )
    assert to_multiset(generator.orders(serial_spark)) != to_multiset(
        replace(generator, seed=6).orders(serial_spark)
    )


@pytest.mark.parametrize("ranges", [1, 16])
@pytest.mark.parametrize("row_count", [5, 300_000])
def test_import_ranges_are_balanced_for_skewed_and_large_keys(spark, row_count, ranges):
    key_expr = f"CASE id % 9 WHEN 0 THEN 42 WHEN 1 THEN -id * id ELSE {9 * 10**17} + id div 50 END"
    df = spark.range(row_count).selectExpr(f"{key_expr} AS n")
    key_counts = dict(df.groupBy("n").count().collect())
    splits = compute_balanced_ranges(df, "n", ranges).collect()

    assert [split.split_no for split in splits] == list(range(1, len(splits) + 1))
    assert len(splits) <= ranges and sum(split.rows for split in splits) == row_count
    for _, min_key, max_key, count in splits:
        assert count == sum(
            key_counts[key] for key in key_counts if min_key <= key <= max_key
        )
        assert min_key in key_counts and max_key in key_counts
        assert count <= row_count / ranges + row_count / 200 + key_counts[max_key]
