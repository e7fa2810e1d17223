"""Tests for the WARC data source, using synthetic pages and corrupt files."""

import gzip
import io
import random
from datetime import UTC, datetime

import pyarrow.parquet
import pytest
from pyspark.sql import datasource as api

from starload.llm.warc.pages import archive_round_trip, build_page_records, read_pages
from starload.llm.warc.records import (
    CorruptArchiveError,
    encode_record,
    encode_gzip_member,
    read_records,
)
from starload.llm.warc.source import WarcReader, read_warc, write_warc
from starload.sqltext import load_statement
from tests.llm.corpora import with_conflicting_columns
from tests.support import (
    assert_same_table,
    to_multiset,
    create_df,
    get_query_plan,
    run_sql,
)

CAPTURE_TIME = datetime(2024, 3, 1, tzinfo=UTC)
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 0\r\n\r\n",
    random.Random(1).randbytes(200_000),
]
RECORDS = [
    encode_record({"WARC-Type": f"type{n}"}, block) for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "one-member": gzip.compress(b"".join(RECORDS)),
    "member-per-record": b"".join(map(gzip.compress, RECORDS)),
    "sized-members": b"".join(encode_gzip_member(record, 6) for record in RECORDS),
}
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 2\r\n"
    b"Note: folded\r\n line\r\n\r\nhi\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
)


def read_blocks(data: bytes, header_filter=bool) -> list[bytes]:
    return [block for _, block in read_records(io.BytesIO(data), header_filter)]


def write_archive(spark, rows, output_dir, **options) -> str:
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )
    write_warc(build_page_records(pages_df, CAPTURE_TIME), str(output_dir), **options)
    return str(output_dir)


@pytest.mark.parametrize("data", LAYOUTS.values(), ids=LAYOUTS)
def test_each_layout_supports_full_and_filtered_reads_and_detects_truncation(data):
    assert read_blocks(data) == BLOCKS
    assert (
        read_blocks(data * 2, lambda headers: headers["warc-type"] == "type1")
        == [BLOCKS[1]] * 2
    )
    with pytest.raises(CorruptArchiveError):
        read_blocks(data[:-100])


def test_sized_members_are_valid_gzip_and_skip_decompression_when_filtered_out():
    data = bytearray(LAYOUTS["sized-members"])
    assert gzip.decompress(data) == LAYOUTS["plain"]
    data[-1000] ^= 0xFF
    assert (
        read_blocks(data * 2, lambda headers: headers["warc-type"] != "type2")
        == BLOCKS[:2] * 2
    )
    with pytest.raises(CorruptArchiveError):
        read_blocks(data)


@pytest.mark.parametrize(("session", "compression"), [("spark", 3), ("large_spark", 0)])
def test_pages_round_trip_with_deduplicated_payloads(
    request, tmp_path, session, compression
):
    spark = request.getfixturevalue(session)
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        large_html,
        small_html,
        large_html,
        small_html,
        large_html,
        None,
        "",
        "\r\n\r\nWARC/1.1\0😀" * 100_000,
    ]
    rows = [
        (page_id, f"http://a.example/{page_id}", html)
        for page_id, html in enumerate(htmls)
    ]
    rows += [(8, None, "no url"), (9, "http://a.example/\r\nWARC-Type: x", "odd url")]
    edge_case_rows = [rows[0], (None, None, large_html)]
    uri = write_archive(
        spark, rows + edge_case_rows, tmp_path, compression=compression, file_bytes=1000
    )
    (tmp_path / "lost-task.warc.gz.open").write_bytes(b"half a file")
    pages_df = read_pages(spark, uri)
    assert to_multiset(
        pages_df.selectExpr("page_id", "record_type", "refers_to", "string(payload)")
    ) == to_multiset(
        (
            page_id,
            *(("revisit", 4) if page_id in (0, 2) else ("response", None)),
            html or "",
        )
        for page_id, _, html in rows
    )


def test_only_header_predicates_are_pushed_down(spark, tmp_path, capsys):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    condition = "record_type IN ('response', 'x') AND content_length > 5 AND length(payload) = 4"
    filtered_df = read_warc(spark, str(tmp_path), condition)
    messages_df = filtered_df.selectExpr("http_headers", "string(payload)")
    assert to_multiset(messages_df) == to_multiset([("HTTP/1.0 200 OK", "body")])
    post_scan_filter = (
        get_query_plan(filtered_df, capsys).partition("Condition :")[2].splitlines()[0]
    )
    assert "payload" in post_scan_filter and "record_type" not in post_scan_filter


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    types_df = read_warc(spark, str(tmp_path)).select("record_type")
    union_df = types_df.filter("record_type = 'response'").union(
        types_df.filter("record_type = 'warcinfo'")
    )
    assert (
        to_multiset(union_df)
        == to_multiset(types_df)
        == to_multiset([("response",), ("warcinfo",)])
    )


@pytest.mark.parametrize(
    ("predicate", "types"),
    [
        (api.IsNull(("target_uri",)), ["warcinfo"]),
        (api.StringStartsWith(("target_uri",), "http://a."), ["response"]),
        (api.Not(api.StringContains(("target_uri",), "other")), ["response"]),
        (
            api.Not(api.EqualNullSafe(("target_uri",), "other")),
            ["warcinfo", "response"],
        ),
        (api.Not(api.In(("record_type",), ("warcinfo", None))), []),
        (api.LessThanOrEqual(("content_length",), 2), ["warcinfo"]),
    ],
)
def test_pushed_predicates_follow_sql_null_semantics(tmp_path, predicate, types):
    (tmp_path / "foreign.warc").write_bytes(THIRD_PARTY_WARC)
    reader = WarcReader({"path": str(tmp_path), "payloads": "false"})
    assert not reader.pushFilters([predicate])
    rows = [
        row for batch in reader.read(*reader.partitions()) for row in batch.to_pylist()
    ]
    assert [(row["record_type"], row["payload"]) for row in rows] == [
        (t, None) for t in types
    ]


def test_small_files_share_a_partition_and_corruption_raises_unless_skipped(tmp_path):
    for file_index, copies in enumerate([9, 1, 1, 1]):
        (tmp_path / f"{file_index}.warc").write_bytes(
            THIRD_PARTY_WARC * copies + b"garbage"
        )
    options = {"path": str(tmp_path), "partition_bytes": str(4 * len(THIRD_PARTY_WARC))}
    partitions = WarcReader(options).partitions()
    assert [len(partition.value) for partition in partitions] == [1, 3]
    with pytest.raises(CorruptArchiveError, match="1.warc"):
        list(WarcReader(options).read(partitions[1]))
    [batch] = WarcReader({**options, "skip_damaged": "true"}).read(partitions[1])
    assert batch["headers"].to_pylist() == [[("note", "folded line")], []] * 3


def test_empty_input_produces_no_records(spark, tmp_path):
    assert read_pages(spark, write_archive(spark, [], tmp_path / "none")).isEmpty()


def test_job_matches_reference_sql(spark, small_data):
    pages = pyarrow.parquet.read_table(f"{small_data}/pages.parquet")
    expected = run_sql(load_statement("archive_round_trip"), small_data, pages=pages)
    assert_same_table(archive_round_trip(spark, small_data).toArrow(), expected)
