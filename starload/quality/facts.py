"""Referential integrity checks for the stored sales fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from starload.functions.money import total
from starload.operators.lookup import Lookup, lookup_joins
from starload.plans.warehouse import DIMENSIONS, Warehouse, open_warehouse


def find_invalid_foreign_keys(warehouse: Warehouse) -> DataFrame:
    """Find facts whose referenced dimension row is missing or not valid on the order date.

    Returns one row per ``order_date``, ``dimension`` and ``problem`` (``missing`` or
    ``not_valid``), with the fact count and total amount. The result is empty if all keys are valid.
    """
    dimension_tables = {
        "customer": warehouse.dim_customer,
        "product": warehouse.dim_product,
        "order": warehouse.dim_order,
    }
    lookups, checks = [], {}
    for name, table in dimension_tables.items():
        validity_columns = [
            f"effective_date AS {name}_from",
            f"expiry_date AS {name}_until",
        ]
        lookups.append(
            Lookup(
                table.read().selectExpr(f"{name}_sk", *validity_columns), [f"{name}_sk"]
            )
        )
        checks[name] = expr(f"""
            CASE
                WHEN {name}_until IS NULL THEN 'missing'
                WHEN {name}_from <= date(order_date) AND date(order_date) < {name}_until THEN NULL
                ELSE 'not_valid'
            END
        """)
    checked_facts = lookup_joins(
        warehouse.fact_sales_order.read(), lookups, "left"
    ).withColumns(checks)
    return (
        checked_facts.unpivot(
            ["order_date", "order_amount"],
            list(dimension_tables),
            "dimension",
            "problem",
        )
        .filter("problem IS NOT NULL")
        .groupBy("order_date", "dimension", "problem")
        .agg(count("*").alias("fact_count"), total("order_amount").alias("amount"))
    )


def fact_integrity_audit(
    spark: SparkSession, data_dir: str, *, root: str | None = None
) -> DataFrame:
    """Report daily counts of stored sales facts with missing or invalid dimension keys."""
    return find_invalid_foreign_keys(
        open_warehouse(spark, data_dir, root, *DIMENSIONS, "fact_sales_order")
    )
