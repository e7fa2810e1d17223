"""Tests for table storage and file formats. All edge-case strings are synthetic."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from starload.errors import ForeignTableError, IncompleteTableError
from starload.schemas import AMOUNT, BIGINT, DATE, TIMESTAMP_NTZ, TEXT, columns
from starload.sources import formats
from starload.sources.catalog import Database
from starload.sources.folders import Folder
from starload.sources.tables import (
    AppendTable,
    PartitionedTable,
    Table,
    UpsertTable,
    VersionedTable,
)
from starload.sources.text_files import read_text_lines
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.support import parse_timestamp, to_multiset, day, create_df, create_session

COUNT_SCHEMA = columns(n=BIGINT, part=TEXT)
TEXT_SCHEMA = columns(id=BIGINT, first=TEXT, last=TEXT)
DELIMITED_FORMATS = [formats.TAB_TEXT, formats.COMMA_TEXT, formats.CONTROL_A_TEXT]
LOSSLESS_FORMATS = [formats.ORC, formats.PARQUET, formats.QUOTED_CSV]


def inject_write_failure(rows):
    disk_full_error = expr("if(spark_partition_id() >= 0, raise_error('full'), n)")
    return rows.repartition(1).withColumn("n", disk_full_error)


def round_trip(folder: Folder, schema: StructType, rows, file_format):
    table = Table(folder, "copy", schema, file_format)
    table.replace(create_df(folder.spark, schema, rows))
    return table.read()


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("n").alias("n"))


@pytest.mark.parametrize("file_format", DELIMITED_FORMATS + LOSSLESS_FORMATS)
def test_formats_preserve_numeric_and_datetime_values(folder, file_format):
    schema = columns(id=BIGINT, amount=AMOUNT, day=DATE, moment=TIMESTAMP_NTZ)
    rows = [
        (
            -(2**63),
            Decimal("-9999999999999999.99"),
            day("0001-01-01"),
            parse_timestamp("0001-01-01"),
        ),
        (
            2**63 - 1,
            Decimal("0.00"),
            day("2050-01-01"),
            parse_timestamp("9999-12-31 23:59:59.999999"),
        ),
        (None, None, None, None),
    ]
    assert to_multiset(round_trip(folder, schema, rows, file_format)) == to_multiset(
        rows
    )


@pytest.mark.parametrize("file_format", LOSSLESS_FORMATS)
def test_lossless_formats_preserve_all_text(folder, file_format):
    rows = [(1, first, last) for first in EDGE_CASE_TEXTS for last in EDGE_CASE_TEXTS]
    assert to_multiset(
        round_trip(folder, TEXT_SCHEMA, rows, file_format)
    ) == to_multiset(rows)


@pytest.mark.parametrize("file_format", DELIMITED_FORMATS)
def test_delimited_formats_replace_only_delimiters(folder, file_format):
    delimiters_to_spaces = str.maketrans(
        dict.fromkeys("\n\r\x01" + file_format.separator, " ")
    )
    actual_df = round_trip(
        folder, TEXT_SCHEMA, [(1, text, text) for text in EDGE_CASE_TEXTS], file_format
    )
    expected = [
        text and text.translate(delimiters_to_spaces) for text in EDGE_CASE_TEXTS
    ]
    assert to_multiset(actual_df) == to_multiset((1, text, text) for text in expected)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(' ",\\\n\r\t\0#N﻿é', max_size=6), min_size=30, max_size=40))
def test_quoted_csv_preserves_special_characters(spark, tmp_path_factory, texts):
    rows = [(None, first, last) for first in texts for last in texts]
    folder = Folder(spark, str(tmp_path_factory.mktemp("csv")))
    assert to_multiset(
        round_trip(folder, TEXT_SCHEMA, rows, formats.QUOTED_CSV)
    ) == to_multiset(rows)


def test_quoted_csv_is_readable_by_other_tools(folder):
    round_trip(folder, TEXT_SCHEMA, [(1, 'a "b",\r\nc\\', " d ")], formats.QUOTED_CSV)
    records = []
    for path in Path(folder.path, "copy").glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.reader(file)
    assert records == [["1", 'a "b",\r\nc\\', " d "]]


def test_reading_partially_written_table_raises(spark, folder):
    table = Table(folder, "counts", COUNT_SCHEMA)
    table.replace(create_df(spark, COUNT_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="full"):
        table.replace(inject_write_failure(create_df(spark, COUNT_SCHEMA, [(2, "a")])))
    with pytest.raises(IncompleteTableError):
        table.read()


def test_rejects_path_traversal_in_names(spark, folder):
    df = create_df(spark, COUNT_SCHEMA, [(1, "a")])
    with pytest.raises(ValueError):
        Table(folder, "..", COUNT_SCHEMA)
    with pytest.raises(ValueError):
        PartitionedTable(
            folder, "t", COUNT_SCHEMA, partition_by="part"
        ).replace_partition("a/..", df)
    with pytest.raises(ValueError):
        AppendTable(folder, "t", COUNT_SCHEMA).append(df, "a/../..")


def test_rejects_overwriting_foreign_folders_and_tables(spark, folder):
    df = create_df(spark, COUNT_SCHEMA, [(1, "a")])
    foreign_file = Path(folder.path, "counts", "part=a", "keep.txt")
    foreign_file.parent.mkdir(parents=True)
    foreign_file.touch()
    with pytest.raises(ForeignTableError):
        Table(folder, "counts", COUNT_SCHEMA).replace(df)
    with pytest.raises(ForeignTableError):
        PartitionedTable(
            folder, "counts", COUNT_SCHEMA, partition_by="part"
        ).replace_partition("a", df)

    database = Database.create(folder)
    df.write.saveAsTable(f"{database.name}.theirs")
    with pytest.raises(ForeignTableError):
        Database(database.name, folder / "ours").replace_bucketed_table(
            "theirs", df, "n"
        )
    assert foreign_file.exists() and to_multiset(
        spark.table(f"{database.name}.theirs")
    ) == to_multiset(df)


def test_overwrites_only_target_partitions_even_with_empty_input(spark, folder):
    table = PartitionedTable(folder, "counts", COUNT_SCHEMA, partition_by="part")
    table.replace(create_df(spark, COUNT_SCHEMA, [(1, part) for part in "abcde"]))
    table.replace_partition("a", create_df(spark, COUNT_SCHEMA, [(2, "a")]))
    table.replace_partition("b", create_df(spark, COUNT_SCHEMA, []))
    table.replace_partitions(
        ["c", "d", "f"], create_df(spark, COUNT_SCHEMA, [(3, "c"), (3, "e")])
    )
    assert to_multiset(table.read()) == to_multiset([(2, "a"), (3, "c"), (1, "e")])
    assert to_multiset(table.read(["c", "d", "z"])) == to_multiset([(3, "c")])


def test_full_overwrite_removes_old_partitions_in_dynamic_mode(spark, folder):
    dynamic_spark = create_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    table = PartitionedTable(
        Folder(dynamic_spark, folder.path), "counts", COUNT_SCHEMA, partition_by="part"
    )
    table.replace(create_df(dynamic_spark, COUNT_SCHEMA, [(1, "a")]))
    table.replace(create_df(dynamic_spark, COUNT_SCHEMA, [(2, "b")]))
    assert to_multiset(table.read()) == to_multiset([(2, "b")])


def test_failed_publish_keeps_previous_version_current(spark, folder):
    table = VersionedTable(folder, "counts", COUNT_SCHEMA)
    assert table.read().isEmpty()
    table.start_from(create_df(spark, COUNT_SCHEMA, [(1, "a")]))
    with pytest.raises(Exception, match="full"):
        table.publish(inject_write_failure(table.read()), "next")
    assert to_multiset(table.read()) == to_multiset([(1, "a")])

    table.publish(table.read().withColumn("n", col("n") + 1), "next")
    table.start_from(create_df(spark, COUNT_SCHEMA, [(9, "z")]))
    assert to_multiset(table.read()) == to_multiset([(2, "a")])
    assert table.labels() == ["start", "next"]


def test_appended_batch_is_read_once_and_only_when_committed(spark, folder):
    table = AppendTable(folder, "counts", COUNT_SCHEMA, partition_by="part")
    for n, label in [(1, "first"), (2, "second"), (3, "second"), (4, "third")]:
        table.append(create_df(spark, COUNT_SCHEMA, [(n, "a")]), label)
    next(Path(table.folder.path).glob("*third/_SUCCESS")).unlink()
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (3, "a")])
    assert (
        to_multiset(table.read_except("second"))
        == to_multiset(table.read(["first"]))
        == to_multiset([(1, "a")])
    )


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, folder):
    table = UpsertTable(folder, "counts", COUNT_SCHEMA, partition_by="part")
    table.upsert(create_df(spark, COUNT_SCHEMA, [(1, "a"), (1, "b")]), "one", add_up)
    changes_df = create_df(spark, COUNT_SCHEMA, [(5, "b"), (7, "c")])
    with pytest.raises(Exception, match="full"):
        table.upsert(inject_write_failure(changes_df), "two", add_up)
    for _ in range(2):
        table.upsert(changes_df, "two", add_up)
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (6, "b"), (7, "c")])
    assert [part for _, part in table.folder.find("*two/part=*")] == [
        "part=b",
        "part=c",
    ]


def test_text_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    texts = [f"line {number}\r" if number % 7 else "" for number in range(900)]
    (tmp_path / "a.txt").write_text("\n".join(texts[:700]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(texts[700:]) + "\n")
    small_split_spark = create_session(
        spark, {"spark.sql.files.maxPartitionBytes": "500"}
    )
    lines_df = read_text_lines(small_split_spark, str(tmp_path))
    assert to_multiset(lines_df.select("line_id", "line_text")) == to_multiset(
        enumerate(texts, start=1)
    )
