"""Read raw import files as a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from starload.operators.ordering import number_rows


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``line_id``, ``file_name`` and ``line_text`` rows.

    Line IDs start at 1 and follow file order, even when a large file is split across tasks.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("line_text"),
    )
    numbered = number_rows(lines, ["file_name", "block_start", "read_order"], "line_id")
    return numbered.select("line_id", "file_name", "line_text")
