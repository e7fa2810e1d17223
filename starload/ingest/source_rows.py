"""Insertion of synthetic orders and new customers into source tables, with sequential keys."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, timestamp_add

from starload import schemas
from starload.functions.dates import timestamp_literal, parse_day
from starload.functions.draws import deterministic_randint
from starload.functions.text import TAB, matches_pattern
from starload.ingest.parsing import OK, ZIP_PATTERN, first_failed_check, split_lines
from starload.operators.copies import READ_POSITION, with_read_position
from starload.operators.ordering import get_max_key, number_rows
from starload.runtime import run_concurrently
from starload.sources.folders import Folder, work_folder
from starload.sources.inputs import read_input
from starload.sources.literals import literal_dataframe
from starload.sources.tables import AppendTable, VersionedTable

# Maximum lengths of the customer table's string columns, in characters.
CUSTOMER_WIDTHS = {
    "customer_name": 128,
    "customer_street_address": 256,
    "customer_city": 32,
    "customer_state": 32,
}
_CUSTOMER_VALUE_COLUMNS = schemas.CUSTOMER.names[1:]
NEW_CUSTOMER_SCHEMA = schemas.columns(
    line_id=schemas.BIGINT, **dict.fromkeys(_CUSTOMER_VALUE_COLUMNS, schemas.TEXT)
)


@dataclass(frozen=True)
class OrderGenerator:
    """Generates uniformly random orders. All bounds are inclusive except ``end``."""

    count: int = 1000
    customers: tuple[int, int] = (1, 6)
    products: tuple[int, int] = (1, 3)
    amounts: tuple[int, int] = (1000, 9999)
    start: date | str = "2018-1-1"
    end: date | str = "2018-11-23"
    seed: int = 0

    def orders(self, spark: SparkSession) -> DataFrame:
        """Generate orders numbered from 1. A given seed produces the same rows on any cluster."""
        start = parse_day(self.start)
        total_seconds = int((parse_day(self.end) - start).total_seconds())
        offset_seconds = deterministic_randint(
            "id", self.seed, "order time", 0, total_seconds - 1
        )
        ordered_at = timestamp_add("SECOND", offset_seconds, timestamp_literal(start))
        amount = deterministic_randint("id", self.seed, "amounts", *self.amounts)
        return spark.range(1, self.count + 1).select(
            col("id").alias("order_number"),
            deterministic_randint("id", self.seed, "customers", *self.customers).alias(
                "customer_number"
            ),
            deterministic_randint("id", self.seed, "products", *self.products).alias(
                "product_code"
            ),
            ordered_at.alias("order_date"),
            ordered_at.alias("entry_date"),
            amount.cast(schemas.AMOUNT).alias("order_amount"),
        )


def append_and_renumber_orders(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Append new orders after the existing ones and renumber all rows from 1."""
    columns = schemas.SALES_ORDER.names
    combined_df = existing_df.selectExpr(*columns, "false AS is_added").union(
        new_df.selectExpr(*columns, "true")
    )
    numbered_df = number_rows(
        with_read_position(combined_df), ["is_added", *columns, READ_POSITION], "number"
    )
    return numbered_df.withColumn("order_number", col("number")).select(columns)


class CustomerInserter:
    """Inserts customers with auto-incremented keys, enforcing the source table's constraints."""

    def __init__(self, root: Folder) -> None:
        folder = root / "source"
        customer_schema = schemas.columns(schemas.CUSTOMER, line_id=schemas.BIGINT)
        self.customers = AppendTable(folder, "customer", customer_schema)
        rejected_schema = schemas.columns(NEW_CUSTOMER_SCHEMA, status=schemas.TEXT)
        self.rejected = AppendTable(folder, "customer_rejected", rejected_schema)

    def insert(
        self,
        batch: DataFrame | Iterable[Sequence],
        label: str,
        numbered_elsewhere: DataFrame | None = None,
    ) -> None:
        """Append the valid customers in a batch. No-op if ``label`` was already inserted.

        Invalid rows go to ``rejected`` with status ``missing_value``, ``bad_zip`` or ``too_long``.

        Args:
            batch: a DataFrame with the ``NEW_CUSTOMER_SCHEMA`` columns, or literal rows of name,
                street address, zip, city and state.
            numbered_elsewhere: other rows whose ``customer_number`` values are already in use.
        """
        if label in self.customers.labels():
            return
        spark = self.customers.root.spark
        validated_df = _validate_customers(
            batch
            if isinstance(batch, DataFrame)
            else _create_customer_batch(spark, batch)
        )
        existing_keys_df = self.customers.read().select("customer_number")
        if numbered_elsewhere is not None:
            existing_keys_df = existing_keys_df.union(
                numbered_elsewhere.select("customer_number")
            )
        _, max_key = run_concurrently(
            spark,
            lambda: self.rejected.append(
                validated_df.filter(col("status") != OK), label
            ),
            lambda: get_max_key(existing_keys_df, "customer_number"),
        )
        accepted_df = validated_df.filter(col("status") == OK)
        numbered_df = number_rows(
            accepted_df, ["line_id"], "customer_number", after=max_key
        )
        self.customers.append(numbered_df, label)


def _create_customer_batch(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    string_rows = [
        (line_id, *(None if value is None else str(value) for value in row))
        for line_id, row in enumerate(rows, start=1)
    ]
    return literal_dataframe(spark, string_rows, NEW_CUSTOMER_SCHEMA)


def _validate_customers(batch_df: DataFrame) -> DataFrame:
    length_checks = [
        f"char_length({name}) > {width}" for name, width in CUSTOMER_WIDTHS.items()
    ]
    failure_conditions = {
        "missing_value": expr(
            " OR ".join(f"{name} IS NULL" for name in _CUSTOMER_VALUE_COLUMNS)
        ),
        "bad_zip": ~matches_pattern("customer_zip_code", ZIP_PATTERN),
        "too_long": expr(" OR ".join(length_checks)),
    }
    return batch_df.select(
        *NEW_CUSTOMER_SCHEMA.names,
        first_failed_check(failure_conditions).alias("status"),
    )


def order_source_generate(
    spark: SparkSession,
    data_dir: str,
    *,
    generator: OrderGenerator = OrderGenerator(),
    root: str | None = None,
) -> DataFrame:
    """Generate load-test data: append random orders to a copy of the order table and renumber."""
    table = VersionedTable(
        work_folder(spark, root) / "source", "sales_order", schemas.SALES_ORDER
    )
    table.start_from(read_input(spark, data_dir, "sales_order"))
    table.publish(
        append_and_renumber_orders(table.read(), generator.orders(spark)), "generated"
    )
    return table.read()


def customer_bulk_insert(
    spark: SparkSession, data_dir: str, *, label: str = "bulk", root: str | None = None
) -> DataFrame:
    """Bulk insert new customers from a customer file and return the accepted rows.

    Customer numbers in the file are ignored; new ones start after the highest archived number.
    """
    lines_df = split_lines(
        read_input(spark, data_dir, "customer_text"), TAB, schemas.CUSTOMER
    )
    inserter = CustomerInserter(work_folder(spark, root))
    snapshots_df = read_input(spark, data_dir, "customer_snapshot")
    inserter.insert(
        lines_df.filter("has_all_fields"), label, numbered_elsewhere=snapshots_df
    )
    return inserter.customers.read([label])
