"""Load a legacy warehouse that uses natural keys as surrogate keys, without migrating it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starload.operators.dimension import Dimension, KeyMode, valid_on, version_number
from starload.operators.lookup import Lookup, lookup_joins
from starload.plans.daily import DailyLoad, StagedData
from starload.plans.warehouse import Warehouse
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.folders import work_folder
from starload.sources.inputs import read_input


def read_facts_with_versions(warehouse: Warehouse, day: date) -> DataFrame:
    """Read a day's sales facts with the highest customer and product versions valid on that day.

    When all versions of a member share one key, the key alone does not identify the version.
    """

    def build_version_lookup(versions: DataFrame, dimension: Dimension) -> Lookup:
        max_version = F.max(version_number(versions)).alias(f"{dimension.name}_version")
        join_key = dimension.surrogate_key
        members = versions.filter(valid_on(day)).groupBy(
            col(dimension.key).alias(join_key)
        )
        return Lookup(members.agg(max_version), [join_key])

    facts = warehouse.fact_sales_order.read([str(day)])
    customers = build_version_lookup(warehouse.dim_customer.read(), CUSTOMERS)
    products = build_version_lookup(warehouse.dim_product.read(), PRODUCTS)
    enriched_facts = lookup_joins(facts, [customers, products])
    return enriched_facts.select(*facts.columns, "customer_version", "product_version")


def natural_key_daily_load(
    spark: SparkSession,
    data_dir: str,
    *,
    load_day: date = date(2024, 3, 1),
    root: str | None = None,
) -> DataFrame:
    """Run a complete daily load on unmigrated legacy dimensions; return the day's sales facts."""
    warehouse = Warehouse(work_folder(spark, root), text_versions=True)
    warehouse.adopt(
        dim_customer=read_input(spark, data_dir, "legacy_dim_customer"),
        dim_product=read_input(spark, data_dir, "legacy_dim_product"),
        dim_order=read_input(spark, data_dir, "dim_order"),
    )
    staged = StagedData.from_inputs(spark, data_dir, load_day)
    DailyLoad(warehouse, staged, load_day, key_mode=KeyMode.NATURAL).run()
    return read_facts_with_versions(warehouse, load_day)
