"""A sales summary by day and product, updated incrementally with each batch."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from starload.functions.dates import ONE_DAY, truncate_to_day, timestamp_literal
from starload.functions.money import cast_to_total_type, total
from starload.schemas import BIGINT, DATE, TOTAL, columns
from starload.sources.folders import Folder, work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import UpsertTable

SALES_SUMMARY = columns(
    order_day=DATE,
    product_code=BIGINT,
    line_count=BIGINT,
    amount=TOTAL,
    last_batch=DATE,
)


class SalesSummary:
    """The sales summary table. Each batch rewrites only the affected ``order_day`` partitions."""

    def __init__(self, root: Folder) -> None:
        self._table = UpsertTable(
            root, "sales_summary", SALES_SUMMARY, partition_by="order_day"
        )

    def read(self) -> DataFrame:
        """Return one row per order day and product."""
        return self._table.read()

    def applied_batches(self) -> list[date]:
        """Return the batches in the summary, in the order they were applied."""
        return [date.fromisoformat(label) for label in self._table.labels()]

    def apply(self, batch: date, lines: DataFrame) -> None:
        """Upsert a batch of order lines into the summary. Reapplying a batch is a no-op."""
        changes = lines.select(
            truncate_to_day("order_date").alias("order_day"),
            "product_code",
            lit(1).cast("bigint").alias("line_count"),
            cast_to_total_type("order_amount").alias("amount"),
            lit(batch).alias("last_batch"),
        )
        self._table.upsert(changes, str(batch), _aggregate_summary)


def _aggregate_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_day", "product_code").agg(
        F.sum("line_count").alias("line_count"),
        total("amount").alias("amount"),
        F.max("last_batch").alias("last_batch"),
    )


def sales_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    first_batch: date = date(2024, 2, 29),
    root: str | None = None,
) -> DataFrame:
    """Upsert each day's newly entered lines into the stored sales summary, and return it.

    Lines entered before ``first_batch`` belong to that batch. The last batch is replayed to
    simulate at-least-once delivery.
    """
    summary = SalesSummary(work_folder(spark, root))
    lines = read_input(spark, data_dir, "sales_order").dropna(
        subset=["product_code", "order_date", "entry_date"]
    )
    batch_days = lines.select(
        greatest(truncate_to_day("entry_date"), lit(first_batch))
    ).distinct()
    batches = sorted(day for (day,) in batch_days.collect())
    for batch in batches + batches[-1:]:
        entry_date = col("entry_date")
        in_batch = entry_date < timestamp_literal(batch) + lit(ONE_DAY)
        if batch > first_batch:
            in_batch &= entry_date >= timestamp_literal(batch)
        summary.apply(batch, lines.filter(in_batch))
    return summary.read()
