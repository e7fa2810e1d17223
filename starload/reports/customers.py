"""Customer reports: RFM scores, cohort retention and address changes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    lit,
    months_between,
    struct,
)

from starload.functions.dates import truncate_to_month
from starload.functions.money import cast_to_total_type, total
from starload.operators.ordering import OrderedGroups, exact_quantiles
from starload.plans.star import count_lines, read_sales
from starload.runtime import repartition_by_row_count, materialize
from starload.sources.inputs import read_input


def customer_value(
    sales: DataFrame, reporting_day: date, line_count: int = 0
) -> DataFrame:
    """Compute recency, frequency and spend per customer from sales before ``reporting_day``.

    ``line_count`` is an upper bound on the row count of ``sales``, used only to size partitions.
    """
    prior_sales = sales.filter(col("order_day") < reporting_day)
    prior_sales = repartition_by_row_count(
        prior_sales, line_count, "customer_number", "order_number"
    )
    return prior_sales.groupBy("customer_number").agg(
        datediff(lit(reporting_day), F.max("order_day")).alias("recency_days"),
        count_distinct("order_number").alias("order_count"),
        total("order_amount").alias("amount"),
    )


def with_rfm_scores(customers: DataFrame) -> DataFrame:
    """Add a score from 1 to 5 for each of the three metrics from ``customer_value``.

    A score is 1 plus the number of full quintiles of customers with a strictly worse value, so
    ties get the same score. Using four quintile boundaries per metric avoids ranking customers.
    """
    customers = materialize(customers)
    metrics = {
        "r_score": cast_to_total_type(-col("recency_days")),
        "f_score": cast_to_total_type("order_count"),
        "m_score": cast_to_total_type("amount"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    scores = dict.fromkeys(metrics, lit(1))
    for boundary in exact_quantiles(
        metric_values, ["score"], "merit", parts=5
    ).collect():
        scores[boundary.score] += (metrics[boundary.score] > boundary.merit).cast("int")
    return customers.withColumns(scores)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for each first-purchase cohort."""
    first_month = F.min("order_month").over(Window.partitionBy("customer_number"))
    months_since = months_between("order_month", "cohort_month").cast("int")
    cohorts = (
        sales.groupBy(
            "customer_number", truncate_to_month("order_day").alias("order_month")
        )
        .agg(F.sum("order_amount").alias("amount"))
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"), total("amount").alias("amount"))
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", cohort_size).selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "amount",
    )


def count_state_transitions(dim_customer: DataFrame) -> DataFrame:
    """Count street address changes between consecutive versions by previous and new state."""
    address_columns = ["effective_date", "customer_street_address", "customer_state"]
    versions = dim_customer.select("customer_number", "customer_sk", *address_columns)
    ordered_versions = OrderedGroups.of(
        versions, ["customer_number"], ["effective_date", "customer_sk"]
    )
    address_changes = ordered_versions.last_before(
        "old", struct(*address_columns)
    ).rows.filter(
        "old IS NOT NULL AND NOT old.customer_street_address <=> customer_street_address"
    )
    return address_changes.groupBy(
        col("old.customer_state").alias("from_state"),
        col("customer_state").alias("to_state"),
    ).agg(
        count("*").alias("move_count"),
        count_distinct("customer_number").alias("customer_count"),
        avg(datediff("effective_date", "old.effective_date")).alias(
            "avg_days_before_move"
        ),
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, *, reporting_day: date = date(2024, 3, 6)
) -> DataFrame:
    """Score each customer with purchases from 1 to 5 on recency, frequency and monetary value."""
    sales = read_sales(spark, data_dir)
    return with_rfm_scores(
        customer_value(sales, reporting_day, count_lines(spark, data_dir))
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts defined by first order month."""
    return cohort_retention(read_sales(spark, data_dir))


def customer_moves_between_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count street address changes by origin and destination state."""
    return count_state_transitions(read_input(spark, data_dir, "dim_customer"))
