"""Compact the small files that a streaming load leaves in each daily partition."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    expr,
    input_file_block_start,
    input_file_name,
    struct,
)

from starload import schemas
from starload.functions.money import total
from starload.operators.copies import READ_POSITION, with_read_position
from starload.operators.lookup import lookup_join
from starload.runtime import materialize
from starload.sources.literals import literal_dataframe
from starload.sources.tables import CompactableTable

log = logging.getLogger(__name__)

_COMPACTION_PLAN_SCHEMA = schemas.columns(
    order_date=schemas.TEXT, first=schemas.INT, files=schemas.INT
)


def compact_partitions(
    facts: CompactableTable, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact each daily partition with excess files to ``ceil(rows / rows_per_file)`` files.

    Returns every day's file counts before and after, and its control totals after compaction. Run
    it between micro-batches, since the table supports only one writer at a time.
    """
    if rows_per_file < 1:
        raise ValueError("a file must hold at least one row")
    partitions = _with_file_name(facts.read()).groupBy("order_date")
    partitions = materialize(
        partitions.agg(
            count_distinct("file").alias("files_before"),
            ceil(count("*") / rows_per_file).alias("files_needed"),
        ).withColumn("rewritten", expr("files_before > files_needed"))
    )
    if target_counts := dict(
        partitions.filter("rewritten").select("order_date", "files_needed").collect()
    ):
        for path in facts.fold(
            _repartition_into_files(facts.read(target_counts), target_counts)
        ):
            log.info("no longer read, and free to delete: %s", path)

    order_stats = (
        _with_file_name(facts.read())
        .groupBy("order_date", "file", "order_sk")
        .agg(count("*").alias("row_count"), total("order_amount").alias("amount"))
    )
    stats_after = order_stats.groupBy("order_date").agg(
        count_distinct("file").alias("files_after"),
        F.sum("row_count").alias("row_count"),
        count_distinct("order_sk").alias("order_count"),
        total("amount").alias("amount"),
    )
    return partitions.join(stats_after, "order_date").select(
        *("order_date", "files_before", "files_after", "rewritten"),
        *("row_count", "order_count", "amount"),
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file", input_file_name())


def _repartition_into_files(
    df: DataFrame, file_counts_by_day: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file, distributing each day's rows round-robin.

    Rows within a file split are read sequentially, so the row counts per split are enough to
    number a day's rows without sorting them.
    """
    plan_rows, total_files = [], 0
    for day, file_count in sorted(file_counts_by_day.items()):
        plan_rows.append((day, total_files, file_count))
        total_files += file_count
    split = struct(input_file_name(), input_file_block_start())
    indexed = with_read_position(df.withColumn("split", split))
    day_window = Window.partitionBy("order_date").orderBy("start")
    splits = (
        indexed.groupBy("order_date", "split")
        .agg(F.min(READ_POSITION).alias("start"), count("*").alias("size"))
        .withColumn(
            "shift", F.sum("size").over(day_window) - col("size") - col("start")
        )
        .join(
            literal_dataframe(df.sparkSession, plan_rows, _COMPACTION_PLAN_SCHEMA),
            "order_date",
        )
        .select("split", "shift", "first", "files")
    )
    task_id = expr(f"int(first + pmod({READ_POSITION} + shift, files))")
    joined = lookup_join(indexed, materialize(splits), ["split"])
    return joined.select(*df.columns, task_id.alias("task")).repartitionById(
        total_files, "task"
    )
