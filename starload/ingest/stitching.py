"""Reassembly of multiline records that were split by line breaks embedded in field values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    when,
)

from starload import schemas
from starload.functions.text import TAB, build_char_class, split_fields
from starload.operators.ordering import OrderedGroups
from starload.sources.inputs import read_input


def merge_multiline_records(
    lines_df: DataFrame, separator: str, field_count: int
) -> DataFrame:
    """Merge each record's lines into one row, joined by spaces. Skip unreadable (null) lines.

    A record begins at the start of a file or at a line starting with a numeric key and separator.
    """
    start_line_id = when(
        col("line_text").rlike(rf"\A[0-9]+{build_char_class(separator)}"),
        col("line_id"),
    )
    with_start_df = (
        OrderedGroups.of(
            lines_df.filter("line_text IS NOT NULL"), ["file_name"], ["line_id"]
        )
        .last_before("earlier_start", start_line_id)
        .rows
    )
    # Lines before a file's first key have a null start ID, so they are grouped into one record.
    records_df = with_start_df.groupBy(
        "file_name", coalesce(start_line_id, "earlier_start")
    ).agg(sort_array(collect_list(struct("line_id", "line_text"))).alias("lines"))
    return records_df.selectExpr(
        "lines[0].line_id AS first_line_id",
        "file_name",
        "CAST(size(lines) AS BIGINT) AS line_count",
        "array_join(lines.line_text, ' ') AS record_text",
    ).withColumn(
        "is_complete", size(split_fields("record_text", separator)) == field_count
    )


def customer_text_stitch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble customer records that span multiple lines of an import file."""
    lines_df = read_input(spark, data_dir, "customer_text")
    return merge_multiline_records(lines_df, TAB, len(schemas.CUSTOMER))
