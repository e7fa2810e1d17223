"""Streaming loads that build facts and aggregates from order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, isnotnull

from starload import schemas
from starload.functions.dates import truncate_to_hour, truncate_to_month
from starload.functions.money import cast_to_total_type, total
from starload.operators.lookup import filter_to_key_range, lookup_join
from starload.operators.pairs import generate_incremental_pairs
from starload.operators.point_in_time import Timeline, join_point_in_time
from starload.plans import star
from starload.runtime import cached, materialize, run_concurrently
from starload.schemas import AMOUNT, BIGINT, DATE, TIMESTAMP_NTZ, TEXT, TOTAL, columns
from starload.sources.folders import Folder, work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import AppendTable, CompactableTable, UpsertTable
from starload.streaming.running import replay_orders

PAIRABLE_LINES = columns(
    order_number=BIGINT,
    order_day=DATE,
    product_code=BIGINT,
    amount=AMOUNT,
    entry_date=TIMESTAMP_NTZ,
)
PRODUCT_PAIRS = columns(
    order_number=BIGINT,
    order_day=DATE,
    product_code1=BIGINT,
    amount1=AMOUNT,
    product_code2=BIGINT,
    amount2=AMOUNT,
    paired_at=TIMESTAMP_NTZ,
)
HOURLY_SALES = columns(
    order_hour=TIMESTAMP_NTZ,
    product_category=TEXT,
    line_count=BIGINT,
    late_lines=BIGINT,
    amount=TOTAL,
)


def streaming_fact_table(folder: Folder) -> CompactableTable:
    """Return the streaming sales fact table. ``compact_partitions`` compacts its small files."""
    schema = schemas.FACT_SALES_ORDER
    return CompactableTable(
        folder, "fact_sales_order", schema, partition_by="order_date"
    )


class SalesFactSink:
    """Appends each line to its order date partition, or to a reject table with a reason.

    ``dimensions`` come from ``star.build_timelines_with_gaps`` and are never refreshed.
    """

    def __init__(self, folder: Folder, dimensions: Sequence[Timeline]) -> None:
        self.facts = streaming_fact_table(folder)
        self.dropped = AppendTable(folder, "dropped_lines", schemas.DROPPED_ORDER_LINES)
        self._dimensions = run_concurrently(
            folder.spark, *(dim.materialized for dim in dimensions)
        )

    def __call__(self, lines: DataFrame, label: str) -> None:
        with cached(star.classify_lines(lines, self._dimensions)) as classified:
            # Write sequentially: concurrent writes would each miss the cache and compute the batch.
            self.facts.append(
                star.build_sales_facts(classified.filter("reason IS NULL")), label
            )
            self.dropped.append(classified.filter("reason IS NOT NULL"), label)


class ProductPairSink:
    """Pairs each incoming line with lines of the same order and day, across all micro-batches."""

    def __init__(self, folder: Folder) -> None:
        self.pairs = AppendTable(folder, "product_pairs", PRODUCT_PAIRS)
        self._seen = AppendTable(folder, "paired_lines", PAIRABLE_LINES)

    def __call__(self, lines: DataFrame, label: str) -> None:
        valid = star.with_order_day(
            lines.filter(star.has_valid_dates() & isnotnull("product_code"))
        )
        self._seen.append(valid.withColumnRenamed("order_amount", "amount"), label)
        incoming = self._seen.read([label])

        join_keys = ["order_number", "order_day"]
        existing = self._seen.read_except(label)
        candidates = filter_to_key_range(
            existing, "order_number", incoming, "order_number"
        )
        matched = lookup_join(
            candidates, incoming.select(join_keys).distinct(), join_keys, "left_semi"
        )
        pairs = generate_incremental_pairs(
            incoming, materialize(matched), join_keys, "product_code"
        )
        paired_at = greatest("entry_date1", "entry_date2")
        self.pairs.append(pairs.withColumn("paired_at", paired_at), label)


class HourlySalesSink:
    """Aggregates sales by order hour and category, rewriting only the months a batch affects."""

    def __init__(self, folder: Folder, dim_product: DataFrame) -> None:
        schema = columns(HOURLY_SALES, order_month=DATE)
        self._table = UpsertTable(
            folder, "hourly_sales", schema, partition_by="order_month"
        )
        categories = Timeline.of(dim_product, schemas.PRODUCTS, ["product_category"])
        self._categories = categories.materialized()

    def read(self) -> DataFrame:
        """Return one row per hour and category. Lines entered over 24h after ordering are late."""
        return self._table.read().select(HOURLY_SALES.names)

    def __call__(self, lines: DataFrame, label: str) -> None:
        dated_lines = star.with_order_day(lines.filter("order_date IS NOT NULL"))
        changes = join_point_in_time(
            dated_lines, "order_day", [self._categories], "left"
        ).select(
            truncate_to_hour("order_date").alias("order_hour"),
            "product_category",
            expr("1L AS line_count"),
            expr(
                "if(entry_date - order_date > INTERVAL 24 HOURS, 1L, 0L) AS late_lines"
            ),
            cast_to_total_type("order_amount").alias("amount"),
            truncate_to_month("order_date").alias("order_month"),
        )
        self._table.upsert(changes, label, _aggregate_hourly_sales)


def _aggregate_hourly_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_month", "order_hour", "product_category").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("late_lines").alias("late_lines"),
        total("amount").alias("amount"),
    )


def stream_fact_load(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3, root: str | None = None
) -> DataFrame:
    """Replay the order lines as a stream and return the resulting sales fact table."""
    folder = work_folder(spark, root) / "sales_fact_stream"
    dimensions = star.build_timelines_with_gaps(
        read_input(spark, data_dir, "dim_customer"),
        read_input(spark, data_dir, "dim_product"),
    )
    sink = SalesFactSink(folder, dimensions)
    replay_orders(read_input(spark, data_dir, "sales_order"), folder, sink, deliveries)
    return sink.facts.read()


def stream_product_pairs(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3, root: str | None = None
) -> DataFrame:
    """Replay the order lines as a stream and return the pairs of products bought together."""
    folder = work_folder(spark, root) / "product_pair_stream"
    sink = ProductPairSink(folder)
    replay_orders(read_input(spark, data_dir, "sales_order"), folder, sink, deliveries)
    return sink.pairs.read()


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3, root: str | None = None
) -> DataFrame:
    """Replay the order lines as a stream and return hourly sales per product category."""
    folder = work_folder(spark, root) / "hourly_sales_stream"
    sink = HourlySalesSink(folder, read_input(spark, data_dir, "dim_product"))
    replay_orders(read_input(spark, data_dir, "sales_order"), folder, sink, deliveries)
    return sink.read()
