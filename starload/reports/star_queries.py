"""Query the stored star schema through the catalog, as an analyst or BI tool would."""

from pyspark.sql import DataFrame, SparkSession

from starload.plans.warehouse import open_warehouse
from starload.sources.catalog import Database

# Pre-aggregate facts by customer version and day to reduce join skew from high-volume customers.
CITY_SALES = """
    WITH sales AS (
        SELECT customer_sk, order_date_sk, count(*) AS line_count, sum(order_amount) AS amount
        FROM {database}.fact_sales_order
        GROUP BY customer_sk, order_date_sk
    )
    SELECT
        year, quarter, month, month_name, customer_state, customer_city,
        sum(line_count) AS line_count,
        CAST(coalesce(sum(amount), 0) AS DECIMAL(28, 2)) AS amount
    FROM sales
    JOIN {database}.dim_date ON date_sk = order_date_sk
    JOIN {database}.dim_customer USING (customer_sk)
    GROUP BY ALL
"""


def city_sales(database: Database) -> DataFrame:
    """Query monthly sales per customer city from the warehouse tables published in ``database``."""
    return database.folder.spark.sql(CITY_SALES.format(database=database.name))


def city_sales_from_catalog(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Publish the warehouse as a catalog database, and report monthly sales per city in SQL."""
    warehouse = open_warehouse(
        spark, data_dir, root, "dim_customer", "fact_sales_order"
    )
    warehouse.ensure_calendar()
    database = Database.create(warehouse.root / "catalog")
    warehouse.publish_in(database)
    return city_sales(database)
