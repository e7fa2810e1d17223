"""Loaders that stage raw import files and quarantine the lines that fail validation."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.types import StructType

from starload import schemas
from starload.errors import ChangedFileError
from starload.ingest import parsing
from starload.ingest.parsing import OK
from starload.runtime import cached, ensure_min_parallelism, run_concurrently
from starload.sources.folders import Folder, work_folder
from starload.sources.inputs import read_input
from starload.sources.tables import AppendTable, Table

_ACCEPTED_FILTER = f"status = '{OK}'"
_REJECTED_FILTER = f"status <> '{OK}'"
_LEDGER_SCHEMA = schemas.columns(file_name=schemas.TEXT, fingerprint=schemas.BIGINT)


class ExtractFileLoader:
    """Loads a full extract from files into staging. Each load overwrites the previous one."""

    def __init__(
        self,
        folder: Folder,
        name: str,
        schema: StructType,
        parse: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.staging = Table(
            folder, name, schemas.columns(schema, line_id=schemas.BIGINT)
        )
        self.quarantine = Table(
            folder, f"{name}_quarantine", schemas.REJECTED_TEXT_LINES
        )
        self._record = schema
        self._parse = parse

    def load(self, lines_df: DataFrame) -> None:
        """Stage the first valid line per key and quarantine invalid and duplicate lines."""
        with cached(self._parse(lines_df)) as parsed_df:
            validated_df = parsing.flag_duplicate_keys(parsed_df, self._record)
            run_concurrently(
                lines_df.sparkSession,
                lambda: self.staging.replace(validated_df.filter(_ACCEPTED_FILTER)),
                lambda: self.quarantine.replace(validated_df.filter(_REJECTED_FILTER)),
            )

    def rows(self) -> DataFrame:
        """Return the staged extract."""
        return self.staging.read().drop("line_id")

    def outcome(self) -> DataFrame:
        """Return the status of every loaded line, with parsed values for accepted lines."""
        return _union_load_results(self.staging.read(), self.quarantine.read())


class OrderFileLoader:
    """Loads order files into staging idempotently, skipping files that were already loaded.

    A load is committed by writing its file names to the ledger as the final step. If it fails
    before then, the next load reuses its label and supersedes any partial output.
    """

    def __init__(self, folder: Folder) -> None:
        staged_schema = schemas.columns(
            schemas.SALES_ORDER, file_name=schemas.TEXT, line_id=schemas.BIGINT
        )
        self.staging = AppendTable(folder, "sales_order", staged_schema)
        self.quarantine = AppendTable(
            folder, "sales_order_quarantine", schemas.REJECTED_TEXT_LINES
        )
        self.ledger = AppendTable(folder, "loaded_files", _LEDGER_SCHEMA)

    def load(self, lines_df: DataFrame) -> None:
        """Load new files, staging their valid lines and quarantining the invalid ones.

        Raises:
            ChangedFileError: a previously loaded file has changed, so skipping it would lose data.
        """
        committed_loads = self.ledger.labels()
        if committed_loads:
            self._refuse_changed_files(lines_df)
        label = f"load-{len(committed_loads) + 1}"
        new_lines_df = ensure_min_parallelism(lines_df).join(
            self.ledger.read(), "file_name", "left_anti"
        )
        with cached(parsing.parse_orders(new_lines_df)) as parsed_df:
            run_concurrently(
                lines_df.sparkSession,
                lambda: self.staging.append(parsed_df.filter(_ACCEPTED_FILTER), label),
                lambda: self.quarantine.append(
                    parsed_df.filter(_REJECTED_FILTER), label
                ),
            )
            self.ledger.append(_compute_file_fingerprints(parsed_df), label)

    def rows(self) -> DataFrame:
        """Return the staged order lines from all committed loads."""
        return self.staging.read(self.ledger.labels()).select(schemas.SALES_ORDER.names)

    def outcome(self) -> DataFrame:
        """Return the status of every loaded line, with parsed values for accepted lines."""
        committed_loads = self.ledger.labels()
        return _union_load_results(
            self.staging.read(committed_loads).drop("file_name"),
            self.quarantine.read(committed_loads),
        )

    def _refuse_changed_files(self, lines_df: DataFrame) -> None:
        incoming_df = _compute_file_fingerprints(lines_df).withColumnRenamed(
            "fingerprint", "offered"
        )
        already_loaded_df = incoming_df.join(self.ledger.read(), "file_name")
        if changed_file := already_loaded_df.filter("offered <> fingerprint").first():
            raise ChangedFileError(
                f"{changed_file.file_name} has changed since it was loaded"
            )


class TextStaging:
    """Staging area for customer, product and order import files."""

    def __init__(self, root: Folder) -> None:
        folder = root / "text_staging"
        self.customers = ExtractFileLoader(
            folder, "customer", schemas.CUSTOMER, parsing.parse_customers
        )
        self.products = ExtractFileLoader(
            folder, "product", schemas.PRODUCT, parsing.parse_products
        )
        self.orders = OrderFileLoader(folder)


def _compute_file_fingerprints(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with an order-independent hash of its lines."""
    fingerprint = xxhash64(F.sum(xxhash64("line_text").cast("decimal(28)")))
    return lines_df.groupBy("file_name").agg(fingerprint.alias("fingerprint"))


def _union_load_results(staged_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    rejected_df = quarantined_df.select("line_id", "status")
    return rejected_df.unionByName(
        staged_df.withColumn("status", lit(OK)), allowMissingColumns=True
    )


def order_text_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate and stage raw order files, and return the load result for each line."""
    loader = TextStaging(work_folder(spark, root)).orders
    loader.load(read_input(spark, data_dir, "order_text"))
    return loader.outcome()


def customer_text_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate and stage a raw customer extract, and return the load result for each line."""
    loader = TextStaging(work_folder(spark, root)).customers
    loader.load(read_input(spark, data_dir, "customer_text"))
    return loader.outcome()


def product_text_load(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Validate and stage a raw product extract, and return the load result for each line."""
    loader = TextStaging(work_folder(spark, root)).products
    loader.load(read_input(spark, data_dir, "product_text"))
    return loader.outcome()
