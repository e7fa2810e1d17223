"""Streaming ingestion of order import files into the staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starload import schemas
from starload.ingest.parsing import OK, parse_orders
from starload.operators.lookup import filter_to_key_range
from starload.runtime import cached, run_concurrently
from starload.sources.folders import Folder, work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import AppendTable
from starload.streaming.running import FileStream, split_into_batches


class OrderStagingSink:
    """Appends deduplicated valid order lines to staging and quarantines invalid ones."""

    def __init__(self, folder: Folder) -> None:
        self.staging = AppendTable(folder, "sales_order", schemas.SALES_ORDER)
        self.quarantine = AppendTable(
            folder, "sales_order_quarantine", schemas.REJECTED_TEXT_LINES
        )

    def __call__(self, lines: DataFrame, label: str) -> None:
        is_valid = col("status") == OK
        with cached(parse_orders(lines)) as parsed:
            run_concurrently(
                lines.sparkSession,
                lambda: self._stage(parsed.filter(is_valid), label),
                lambda: self.quarantine.append(parsed.filter(~is_valid), label),
            )

    def _stage(self, valid: DataFrame, label: str) -> None:
        cols = schemas.SALES_ORDER.names
        staged = self.staging.read_except(label)
        candidates = filter_to_key_range(
            staged, "order_number", valid, "order_number"
        ).hint("merge")
        self.staging.append(
            valid.select(cols).distinct().join(candidates, cols, "left_anti"), label
        )


def stream_order_staging(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3, root: str | None = None
) -> DataFrame:
    """Replay the raw order files as a stream and return the resulting staging table.

    Duplicates are removed no matter how late they arrive; no row is dropped for being late.
    """
    folder = work_folder(spark, root) / "order_staging_stream"
    lines = read_input(spark, data_dir, "order_text")
    sink = OrderStagingSink(folder)
    batches = split_into_batches(lines, col("line_id"), deliveries)
    FileStream(folder, lines.schema).replay(batches, sink)
    return sink.staging.read()
