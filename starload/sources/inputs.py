"""Job input tables, read from a directory with one Parquet file or subdirectory per table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload import schemas

_DATED_FACTS = schemas.with_column_types(
    schemas.FACT_SALES_ORDER, order_date=schemas.DATE
)
INPUT_SCHEMAS = {
    "sales_order": schemas.SALES_ORDER,
    "customer_snapshot": schemas.CUSTOMER_SNAPSHOT,
    "product_snapshot": schemas.PRODUCT_SNAPSHOT,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_order": schemas.DIM_ORDER,
    "cdc_time": schemas.CDC_TIME,
    "order_text": schemas.TEXT_LINES,
    "customer_text": schemas.TEXT_LINES,
    "product_text": schemas.TEXT_LINES,
    "fact_sales_order": schemas.columns(_DATED_FACTS, load_batch=schemas.INT),
    "com_sales_order": schemas.with_column_types(
        schemas.COM_SALES_ORDER, order_date=schemas.DATE
    ),
    "order_quarantine": schemas.SALES_ORDER,
    "legacy_dim_customer": schemas.LEGACY_DIM_CUSTOMER,
    "legacy_dim_product": schemas.LEGACY_DIM_PRODUCT,
    "legacy_fact_sales_order": _DATED_FACTS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, applying its declared schema if it has one."""
    reader = (
        spark.read.schema(INPUT_SCHEMAS[name]) if name in INPUT_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def list_extract_days(snapshots_df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        day for (day,) in snapshots_df.select("snapshot_date").distinct().collect()
    )


def get_extract(snapshots_df: DataFrame, snapshot_date: date | None) -> DataFrame:
    """Return the full extract for ``snapshot_date`` from a table of daily snapshots."""
    return snapshots_df.filter(col("snapshot_date") == lit(snapshot_date)).drop(
        "snapshot_date"
    )


def get_latest_extract(snapshots_df: DataFrame) -> DataFrame:
    """Return the most recent extract, or an empty DataFrame if there are no snapshots."""
    return get_extract(
        snapshots_df, snapshots_df.agg(F.max("snapshot_date")).first()[0]
    )
