"""Archive web pages with payload deduplication, and read them back."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    try_element_at,
    when,
)

from starload.llm.corpus import deduplicate_by_key
from starload.llm.warc.source import read_warc, write_warc
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_as_table
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def build_page_records(
    pages_df: DataFrame, captured_at: datetime, min_revisit_bytes: int = 1000
) -> DataFrame:
    """Build one WARC record per page (``page_id``, ``url``, ``html``) for ``write_warc``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes a response record and the rest become revisit records that reference it. Null
    ``html`` becomes an empty payload, null ``url`` becomes ``about:blank``, and payloads are never
    truncated. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    warc_date = lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))
    df = (
        deduplicate_by_key(pages_df, "page_id", "html", "url")
        .fillna({"html": "", "url": "about:blank"})
        .withColumns({"sha1": sha1("html"), "bytes": octet_length("html")})
    )
    originals_df = (
        df.filter(col("bytes") >= min_revisit_bytes)
        .groupBy("sha1", "bytes")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    df = lookup_join(df, materialize_as_table(originals_df), ["sha1", "bytes"], "left")
    is_revisit = coalesce(col("page_id") != col("original.page_id"), lit(False))
    extra_headers = {
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
    }
    headers = map_from_arrays(lit(list(extra_headers)), array(*extra_headers.values()))
    return df.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id(warc_date, col("page_id"), col("sha1")).alias("record_id"),
        warc_date.alias("date"),
        col("url").alias("target_uri"),
        concat(lit("sha1:"), "sha1").alias("payload_digest"),
        when(
            is_revisit, _record_id(warc_date, col("original.page_id"), col("sha1"))
        ).alias("refers_to"),
        lit("application/http; msgtype=response").alias("content_type"),
        headers.alias("headers"),
        concat(lit(_HTTP_HEADERS), "bytes").alias("http_headers"),
        when(~is_revisit, col("html").cast("binary")).alias("payload"),
    )


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID, so a revisit can reference a response written by another task."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        md5(concat_ws(" ", *parts)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def read_pages(spark: SparkSession, uri: str) -> DataFrame:
    """Read response and revisit records, resolving each revisit to its full payload.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (the ``page_id`` of the response
    that a revisit references) and ``payload``. The last two are null if that response is missing.
    """

    def read_by_type(record_type: str, **options: bool) -> DataFrame:
        page_id = try_element_at("headers", lit(PAGE_ID_HEADER.lower())).try_cast(
            "long"
        )
        records_df = read_warc(spark, uri, col("record_type") == record_type, **options)
        return records_df.withColumns({"page_id": page_id, "url": col("target_uri")})

    page_columns = ["page_id", "url", "record_type"]
    responses_df = read_by_type("response")
    revisits_df = read_by_type("revisit", payloads=False).selectExpr(
        *page_columns, "refers_to AS record_id"
    )
    revisits_df = materialize_as_table(revisits_df)
    referenced_df = lookup_join(
        responses_df, revisits_df.select("record_id").distinct(), ["record_id"]
    )
    referenced_df = referenced_df.groupBy("record_id").agg(
        F.max("page_id").alias("refers_to"), F.max("payload").alias("payload")
    )
    resolved_df = lookup_join(
        revisits_df, materialize_as_table(referenced_df), ["record_id"], "left"
    )
    response_pages_df = responses_df.select(
        *page_columns, lit(None).cast("long").alias("refers_to"), "payload"
    )
    return response_pages_df.unionByName(resolved_df.drop("record_id"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's payload metadata."""
    uri = (work_folder(spark) / "archives").uri()
    write_warc(
        build_page_records(read_input(spark, data_dir, "pages"), datetime.now(UTC)), uri
    )
    return read_pages(spark, uri).select(
        "page_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
