"""Distinguish and replicate exact duplicate rows without skewing them onto a single task."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, monotonically_increasing_id

from starload import limits

READ_POSITION = "_read_position"
_COPIES_PER_CHUNK = 10_000


def with_read_position(df: DataFrame) -> DataFrame:
    """Add ``READ_POSITION``, a unique row ID that lets a shuffle spread out duplicate rows.

    The input must come from files or a checkpoint with no shuffle in between. Otherwise a
    retried task may read the rows in a different order.
    """
    return df.withColumn(READ_POSITION, monotonically_increasing_id())


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    The copies are split into chunks, which are repartitioned across all tasks before exploding.
    """
    chunk_starts = f"sequence(0L, `{count_column}` - 1, {_COPIES_PER_CHUNK})"
    copy_indices = (
        f"sequence(_start, least(_start + {_COPIES_PER_CHUNK}, `{count_column}`) - 1)"
    )
    return (
        df.filter(col(count_column) > 0)
        .withColumn("_start", explode(expr(chunk_starts)))
        .repartition(
            limits.get_shuffle_partitions(df.sparkSession), *df.columns, "_start"
        )
        .withColumn(index_column, explode(expr(copy_indices)))
        .drop("_start")
    )
