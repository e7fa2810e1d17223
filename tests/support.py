"""Helpers shared by the tests."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starload import limits
from starload.sources.inputs import INPUT_SCHEMAS
from starload.sources.literals import literal_dataframe

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    limits.WINDOW_ROWS: "5",
    limits.PAIR_ROWS: "4",
    limits.HOT_ROWS: "1",
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


class Stop(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def stop(*_arguments, **_options):
    raise Stop


def create_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return literal_dataframe(spark, rows, struct_type)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def write_inputs(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
        pyarrow.parquet.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(query: str, data_dir: str, **tables: pyarrow.Table) -> pyarrow.Table:
    """Run a DuckDB query against the input tables and any additional ``tables``."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).to_arrow_table()


def to_tuples(table: pyarrow.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_table(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order.

    Floating-point values are compared with a relative tolerance of 1e-9.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    float_columns = [
        field.name for field in actual.schema if pyarrow.types.is_floating(field.type)
    ]
    assert to_multiset(to_tuples(actual.drop_columns(float_columns))) == to_multiset(
        to_tuples(expected.drop_columns(float_columns))
    )
    sort_keys = [
        (name, "ascending") for name in actual.schema.names if name not in float_columns
    ]
    for name in float_columns:
        expected_values = expected.sort_by(sort_keys)[name].to_pylist()
        assert actual.sort_by(sort_keys)[name].to_pylist() == pytest.approx(
            expected_values, rel=1e-9
        )
