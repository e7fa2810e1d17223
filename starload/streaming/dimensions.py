"""Streaming loads for the order and customer dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from starload import schemas
from starload.functions.dates import OPEN_END_DATE, timestamp_literal
from starload.operators.dimension import Dimension
from starload.operators.lookup import filter_to_key_range
from starload.plans.dimensions import latest_load_day, load_dimension
from starload.plans.star import build_order_dimension_rows
from starload.sources.folders import Folder, work_folder
from starload.sources.inputs import get_extract, read_input
from starload.sources.literals import literal_dataframe
from starload.sources.tables import AppendTable, VersionedTable
from starload.streaming.running import FileStream, split_into_batches, replay_orders


class OrderDimensionSink:
    """Upserts orders. A late line can backdate a streamed order, but never a batch-loaded one.

    Each micro-batch appends only new orders and effective dates that moved earlier. Existing
    files are never rewritten, so the cost does not grow with the table's history.
    """

    def __init__(self, folder: Folder) -> None:
        schema = schemas.columns(schemas.DIM_ORDER, change=schemas.TEXT)
        self.changes = AppendTable(folder, "dim_order", schema)

    def start_from(self, dim_order: DataFrame) -> None:
        """Initialize from the batch-loaded dimension, unless a dimension is already stored."""
        self.changes.start_from(dim_order.withColumn("change", lit("adopted")))

    def read(self) -> DataFrame:
        """Return the dimension with one row per order."""
        changes = self.changes.read()
        date_updates = changes.filter("change = 'lowered'").groupBy("order_sk")
        earliest_dates = date_updates.agg(F.min("effective_date").alias("lowered_date"))
        orders = changes.filter("change <> 'lowered'").join(
            earliest_dates, "order_sk", "left"
        )
        effective_date = coalesce("lowered_date", "effective_date")
        return orders.withColumn("effective_date", effective_date).select(
            schemas.DIM_ORDER.names
        )

    def __call__(self, lines: DataFrame, label: str) -> None:
        lines = lines.filter(col("entry_date") < timestamp_literal(OPEN_END_DATE))
        candidates = filter_to_key_range(
            self.changes.read_except(label), "order_sk", lines, "order_number"
        )
        existing = candidates.groupBy("order_sk").agg(
            F.min("effective_date").alias("stored_date"),
            expr("bool_or(change = 'adopted') AS is_adopted"),
        )
        change_type = expr("""
            CASE
                WHEN is_adopted IS NULL THEN 'added'
                WHEN is_adopted OR effective_date IS NULL OR effective_date >= stored_date THEN NULL
                ELSE 'lowered'
            END
        """)
        joined = build_order_dimension_rows(lines).join(
            existing.hint("merge"), "order_sk", "left"
        )
        self.changes.append(
            joined.withColumn("change", change_type).dropna(subset="change"), label
        )


class ExtractMergeSink:
    """Merges each full extract into a dimension once all of its rows have arrived.

    A missing key is treated as a delete, so a partial extract must never be merged. Every row
    carries ``snapshot_date`` and ``extract_rows`` (its extract's row count) and is buffered in the
    ``received`` table until that count is reached. Extracts must start arriving in date order.
    """

    def __init__(self, table: VersionedTable, dimension: Dimension) -> None:
        self.table = table
        self._dimension = dimension

    def __call__(self, rows: DataFrame, label: str) -> None:
        folder = self.table.root
        received = AppendTable(
            folder, "received", rows.schema, partition_by="snapshot_date"
        )
        received.append(rows, label)
        pending = received.read()
        if last_merged_day := latest_load_day(self.table):
            pending = pending.filter(col("snapshot_date") > last_merged_day)
        completeness = pending.groupBy("snapshot_date").agg(
            expr("count(*) >= max(extract_rows)")
        )
        for day, is_complete in sorted(completeness.collect()):
            if not is_complete:
                break
            extract = get_extract(pending, day).drop("extract_rows")
            load_dimension(self.table, self._dimension, extract, day)


def with_extract_row_count(snapshots: DataFrame) -> DataFrame:
    """Add each extract's row count as ``extract_rows``, as required by ``ExtractMergeSink``."""
    counts = snapshots.groupBy("snapshot_date").count().collect()
    schema = schemas.columns(snapshot_date=schemas.DATE, extract_rows=schemas.BIGINT)
    daily_counts = literal_dataframe(snapshots.sparkSession, counts, schema)
    return snapshots.join(broadcast(daily_counts), "snapshot_date")


def stream_order_dimension(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3, root: str | None = None
) -> DataFrame:
    """Replay the order lines as a stream and return the resulting order dimension."""
    folder = work_folder(spark, root) / "order_dimension_stream"
    sink = OrderDimensionSink(folder)
    sink.start_from(read_input(spark, data_dir, "dim_order"))
    replay_orders(read_input(spark, data_dir, "sales_order"), folder, sink, deliveries)
    return sink.read()


def stream_customer_dimension(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3, root: str | None = None
) -> DataFrame:
    """Replay the customer extracts as a stream and return the resulting customer dimension."""
    folder = work_folder(spark, root) / "customer_dimension_stream"
    table = VersionedTable(folder, "dim_customer", schemas.DIM_CUSTOMER)
    table.start_from(read_input(spark, data_dir, "dim_customer"))
    extracts = with_extract_row_count(read_input(spark, data_dir, "customer_snapshot"))
    FileStream(folder, extracts.schema).replay(
        split_into_batches(extracts, col("snapshot_date"), deliveries),
        ExtractMergeSink(table, schemas.CUSTOMERS),
    )
    return table.read()
