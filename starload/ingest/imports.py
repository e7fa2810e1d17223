"""Imports from the operational database into delimited staging tables."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, kll_sketch_agg_bigint, lit

from starload import schemas
from starload.functions.dates import timestamp_literal
from starload.sources.folders import Folder, work_folder
from starload.sources.formats import CONTROL_A_TEXT, TAB_TEXT
from starload.sources.inputs import (
    list_extract_days,
    get_extract,
    get_latest_extract,
    read_input,
)
from starload.sources.literals import literal_dataframe
from starload.sources.relational import (
    DataFrameDatabase,
    DataFrameSource,
    Ranges,
    SourceQueries,
    SourceTable,
)
from starload.sources.tables import AppendTable, Table

log = logging.getLogger(__name__)

INITIAL_WATERMARK = datetime(1900, 1, 1)
LINES_WITH_PRODUCTS_QUERY = """
    SELECT o.*, p.product_name, p.product_category
    FROM sales_order o LEFT JOIN product p ON p.product_code = o.product_code
"""
_WATERMARK_FORMAT = "%Y-%m-%dT%H-%M-%S.%f"


def get_customer_staging(root: Folder) -> Table:
    """Return the customer staging table, stored as tab-delimited text."""
    return Table(root / "staging", "customer", schemas.CUSTOMER, TAB_TEXT)


def get_product_staging(root: Folder) -> Table:
    """Return the product staging table, stored as U+0001-delimited text."""
    return Table(root / "staging", "product", schemas.PRODUCT, CONTROL_A_TEXT)


def import_snapshot(source: SourceTable, staging: Table, ranges: Ranges = None) -> None:
    """Overwrite a staging table with a full snapshot of the source table."""
    staging.replace(source.read(ranges=ranges))


def import_query(
    source: SourceQueries,
    query: str,
    split_by: str,
    ranges: Ranges,
    root: Folder,
    target: str,
) -> Table:
    """Overwrite the tab-delimited staging table ``target`` with the result of a source query.

    The result is read in parallel, range-partitioned on the integer column ``split_by``, and
    determines the table's schema.
    """
    result_df = source.query(query).read(split_by, ranges)
    staging = Table(root / "staging", target, result_df.schema, TAB_TEXT)
    staging.replace(result_df)
    return staging


class OrderImport:
    """Incrementally appends new orders to staging, resuming from a saved watermark.

    Only order lines entered strictly after the watermark are fetched. Late-arriving lines with
    an entry time at or before the watermark are missed; ``order_number_gaps`` detects these.
    Each run's watermark is stored as the name of an empty marker file, so saving it is atomic.
    """

    def __init__(self, root: Folder, ranges: Ranges = None) -> None:
        schema = schemas.columns(schemas.SALES_ORDER, import_run=schemas.INT)
        self.staging = AppendTable(root / "staging", "sales_order", schema, TAB_TEXT)
        self._marks = root / "staging" / "sales_order_marks"
        self._ranges = ranges

    def run(self, source: SourceTable) -> None:
        """Import the order lines entered after the current watermark."""
        runs = self.staging.labels()
        if runs and runs[-1] not in self._marks_by_run():
            # The last run was interrupted after appending but before saving its watermark.
            max_entry_date = (
                self.staging.read(runs[-1:]).agg(F.max("entry_date")).first()[0]
            )
            self._save_mark(runs[-1], max_entry_date or INITIAL_WATERMARK)
        new_orders_df, watermark = source.read_after(
            "entry_date", self.mark(), "order_number", self._ranges
        )
        run_id = len(runs) + 1
        self.staging.append(
            new_orders_df.withColumn("import_run", lit(run_id)), f"run-{run_id}"
        )
        # Save the initial watermark for an empty run so that readers skip it.
        self._save_mark(
            f"run-{run_id}", watermark if watermark > self.mark() else INITIAL_WATERMARK
        )
        log.info("order import %d: staged up to %s", run_id, watermark)

    def mark(self) -> datetime:
        """Return the saved watermark: the latest entry time in staging."""
        return max(self._marks_by_run().values(), default=INITIAL_WATERMARK)

    def entered_since(self, day: date) -> DataFrame:
        """Return staged lines entered on or after ``day``, skipping runs with older watermarks."""
        runs = [
            run
            for run, watermark in self._marks_by_run().items()
            if watermark.date() >= day
        ]
        return (
            self.staging.read(runs)
            .filter(col("entry_date") >= timestamp_literal(day))
            .drop("import_run")
        )

    def _marks_by_run(self) -> dict[str, datetime]:
        markers = self._marks.find("run-*/[0-9]*")
        return {
            run: datetime.strptime(watermark, _WATERMARK_FORMAT)
            for run, watermark in markers
        }

    def _save_mark(self, run: str, watermark: datetime) -> None:
        (self._marks / run).touch(watermark.strftime(_WATERMARK_FORMAT))


def customer_snapshot_import(
    spark: SparkSession,
    data_dir: str,
    *,
    source: SourceTable | None = None,
    ranges: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Import a full customer snapshot into staging and return the staged rows.

    If ``source`` is omitted, the archived extracts are replayed, each overwriting the last.
    """
    staging = get_customer_staging(work_folder(spark, root))
    for table in (
        [source]
        if source
        else _build_snapshot_sources(spark, data_dir, "customer_snapshot")
    ):
        import_snapshot(table, staging, ranges)
    return staging.read()


def product_snapshot_import(
    spark: SparkSession,
    data_dir: str,
    *,
    source: SourceTable | None = None,
    ranges: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Import a full product snapshot into staging and return the staged rows.

    If ``source`` is omitted, the archived extracts are replayed, each overwriting the last.
    """
    staging = get_product_staging(work_folder(spark, root))
    for table in (
        [source]
        if source
        else _build_snapshot_sources(spark, data_dir, "product_snapshot")
    ):
        import_snapshot(table, staging, ranges)
    return staging.read()


def _build_snapshot_sources(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[DataFrameSource]:
    snapshots_df = read_input(spark, data_dir, table_name)
    # Treat an empty archive as a single empty source table.
    extract_days = list_extract_days(snapshots_df) or [None]
    return [
        DataFrameSource(get_extract(snapshots_df, day).distinct())
        for day in extract_days
    ]


def order_incremental_import(
    spark: SparkSession,
    data_dir: str,
    *,
    source: SourceTable | None = None,
    import_days: tuple[date | None, ...] = (
        date(2024, 3, 1),
        date(2024, 3, 4),
        None,
        None,
    ),
    ranges: int | None = None,
    root: str | None = None,
) -> DataFrame:
    """Import orders incrementally and return the staged rows with their import run numbers.

    If ``source`` is given, a single import runs. Otherwise, one import runs per cutoff date in
    ``import_days``, over the input lines entered before that date; ``None`` means no cutoff.
    If ``ranges`` is omitted, the number of ranges is derived from the number of new lines.
    """
    importer = OrderImport(work_folder(spark, root), ranges)
    for table in (
        [source]
        if source
        else _build_cumulative_order_sources(spark, data_dir, import_days)
    ):
        importer.run(table)
    return importer.staging.read()


def _build_cumulative_order_sources(
    spark: SparkSession, data_dir: str, cutoff_days: Sequence[date | None]
) -> list[DataFrameSource]:
    orders_df = read_input(spark, data_dir, "sales_order")
    entry_date = col("entry_date")
    return [
        DataFrameSource(
            orders_df.filter(entry_date < timestamp_literal(day)) if day else orders_df
        )
        for day in cutoff_days
    ]


def source_query_import(
    spark: SparkSession,
    data_dir: str,
    *,
    source: SourceQueries | None = None,
    query: str = LINES_WITH_PRODUCTS_QUERY,
    split_by: str = "order_number",
    ranges: int | None = None,
    target: str = "order_products",
    root: str | None = None,
) -> DataFrame:
    """Stage a source query's result using a range-partitioned read and return the staged rows.

    If ``source`` is omitted, the input order lines and the latest product extract are used as
    the ``sales_order`` and ``product`` tables.
    """
    if source is None:
        products_df = get_latest_extract(
            read_input(spark, data_dir, "product_snapshot")
        ).distinct()
        orders_df = read_input(spark, data_dir, "sales_order")
        source = DataFrameDatabase(
            spark, {"sales_order": orders_df, "product": products_df}
        )
    return import_query(
        source, query, split_by, ranges, work_folder(spark, root), target
    ).read()


def compute_balanced_ranges(df: DataFrame, column: str, ranges: int) -> DataFrame:
    """Split an integer column into at most ``ranges`` ranges with nearly equal row counts.

    Split points come from a KLL quantile sketch, which unlike ``percentile_approx`` preserves
    the precision of 64-bit keys. The returned bounds and counts are exact.
    """
    if ranges < 1:
        raise ValueError("there must be at least one range")
    keys_df = df.select(col(column).cast("bigint").alias("key")).dropna()
    ranks = ", ".join(f"{index / ranges}D" for index in range(1, ranges + 1))
    sketch_df = keys_df.agg(
        kll_sketch_agg_bigint("key", 8192).alias("sketch"), count("*").alias("n")
    )
    quantiles_df = sketch_df.selectExpr(
        f"if(n = 0, array(0L), kll_sketch_get_quantile_bigint(sketch, array({ranks})))"
    )
    when_clauses = " ".join(
        f"WHEN key <= {bound}L THEN {bound}L" for bound in quantiles_df.first()[0][:-1]
    )
    upper_bound = expr(f"CASE {when_clauses} END" if when_clauses else "0L")
    range_stats = (
        keys_df.groupBy(upper_bound)
        .agg(F.min("key"), F.max("key"), count("*"))
        .collect()
    )
    schema = schemas.columns(
        split_no=schemas.INT,
        first_key=schemas.BIGINT,
        last_key=schemas.BIGINT,
        rows=schemas.BIGINT,
    )
    sorted_stats = sorted(tuple(row[1:]) for row in range_stats)
    splits = [
        (split_no, *stats) for split_no, stats in enumerate(sorted_stats, start=1)
    ]
    return literal_dataframe(df.sparkSession, splits, schema)


def approx_import_splits(
    spark: SparkSession, data_dir: str, *, ranges: int = 16
) -> DataFrame:
    """Compute order-number ranges with nearly equal row counts for a parallel import."""
    splits_df = compute_balanced_ranges(
        read_input(spark, data_dir, "sales_order"), "order_number", ranges
    )
    return splits_df.toDF("split_no", "first_order", "last_order", "line_count")
