"""Data quality checks for the stored customer and product dimensions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from starload.functions.dates import OPEN_END_DATE
from starload.functions.money import cast_to_total_type
from starload.operators.dimension import (
    Dimension,
    has_nonempty_interval,
    is_open,
    get_latest_versions,
)
from starload.operators.lookup import lookup_join
from starload.runtime import materialize
from starload.schemas import CUSTOMERS, PRODUCTS
from starload.sources.inputs import get_latest_extract, read_input


def find_integrity_violations(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per member and violated invariant.

    Validity gaps and members without an open row are allowed. Rows are pre-aggregated by member
    and effective date, which avoids pairwise version comparisons and limits each window
    partition to one row per calendar day.
    """
    key = dimension.key
    type1_attributes = (
        struct(*dimension.overwritten) if dimension.overwritten else lit(0)
    )
    intervals = versions.groupBy(key, "effective_date").agg(
        count("*").alias("row_count"),
        count_if(is_open()).alias("open_rows"),
        count_if(has_nonempty_interval()).alias("covering_rows"),
        F.max(when(has_nonempty_interval(), col("expiry_date"))).alias("covered_until"),
        F.min(type1_attributes).alias("least_name"),
        F.max(type1_attributes).alias("greatest_name"),
    )
    member_checks = (
        _with_prior_coverage(intervals, key)
        .groupBy(key)
        .agg(
            expr("sum(row_count) AS version_count"),
            expr("sum(open_rows) > 1 AS multiple_open"),
            expr(
                "max(covering_rows + if(effective_date < covered_before, 1, 0)) > 1 AS overlap"
            ),
            expr("sum(covering_rows) < sum(row_count) AS empty_interval"),
            expr("min(least_name) <> max(greatest_name) AS name_mismatch"),
        )
    )
    sequence_checks = versions.groupBy(key).agg(
        expr(
            """min(version) <> 1 OR max(version) <> count(*) OR count(DISTINCT version) <> count(*)
            AS version_sequence"""
        )
    )
    checks = member_checks.join(sequence_checks, key).unpivot(
        [key, "version_count"], None, "problem", "found"
    )
    return checks.filter("found").select(
        lit(dimension.name).alias("dimension"),
        col(key).alias("natural_key"),
        "problem",
        "version_count",
    )


def count_daily_changes(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Count versions ``opened`` and ``closed`` and the net change in ``members`` per change date.

    A member with overlapping versions is counted once. Versions are not exploded into daily rows.
    """
    intervals = (
        versions.filter(has_nonempty_interval())
        .groupBy(dimension.key, "effective_date")
        .agg(F.max("expiry_date").alias("covered_until"))
    )
    event_columns = "(day, opened, closed, members)"
    member_events = (
        _with_prior_coverage(intervals, dimension.key)
        .withColumn("covered_from", greatest("effective_date", "covered_before"))
        .filter("covered_from < covered_until")
        .selectExpr(
            f"stack(2, covered_from, 0, 0, 1, covered_until, 0, 0, -1) AS {event_columns}"
        )
    )
    version_events = versions.selectExpr(
        f"stack(2, effective_date, 1, 0, 0, expiry_date, 0, 1, 0) AS {event_columns}"
    )
    return (
        version_events.union(member_events)
        .filter(col("day") < OPEN_END_DATE)
        .groupBy(lit(dimension.name).alias("dimension"), "day")
        .agg(*(F.sum(name).alias(name) for name in ("opened", "closed", "members")))
    )


def fill_daily_series(changes: DataFrame) -> DataFrame:
    """Fill date gaps in the output of ``count_daily_changes`` and add a running member count."""
    day_window = Window.partitionBy("dimension").orderBy("day")
    date_ranges = changes.withColumns(
        {
            "has_begun": F.sum("opened").over(day_window) > 0,
            "members_valid": F.sum("members").over(day_window),
            "last_quiet_day": coalesce(lead("day").over(day_window) - 1, "day"),
        }
    )
    daily_series = date_ranges.withColumn(
        "calendar_day", explode(sequence("day", "last_quiet_day"))
    )
    return daily_series.filter("has_begun").selectExpr(
        "dimension",
        "calendar_day",
        "if(calendar_day = day, opened, 0) AS versions_opened",
        "if(calendar_day = day, closed, 0) AS versions_closed",
        "members_valid",
    )


def _with_prior_coverage(intervals: DataFrame, key: str) -> DataFrame:
    """Add ``covered_before``, the maximum ``covered_until`` of the member's earlier versions."""
    member_window = Window.partitionBy(key).orderBy("effective_date")
    max_prior_expiry = F.max("covered_until").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals.withColumn("covered_before", max_prior_expiry)


def find_attribute_drift(
    versions: DataFrame, extract: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per open version and untracked column that differs from the source.

    Rows about to be superseded are excluded, since the new version will refresh their values.
    """
    tracked = (dimension.key, *dimension.versioned, *dimension.overwritten)
    untracked = [name for name in extract.columns if name not in tracked]
    source = extract.withColumnsRenamed(
        {name: f"source_{name}" for name in extract.columns if name != dimension.key}
    )
    match_conditions = [
        "true",
        *(f"{name} <=> source_{name}" for name in dimension.versioned),
    ]
    is_same_version = expr(" AND ".join(match_conditions))
    matched = lookup_join(
        versions.filter(is_open()), source, [dimension.key], where=is_same_version
    )
    stack_args = ", ".join(
        f"'{name}', string({name}), string(source_{name})" for name in untracked
    )
    unpivoted = matched.selectExpr(
        dimension.surrogate_key,
        dimension.key,
        f"stack({len(untracked)}, {stack_args}) AS (column_name, stored_value, source_value)",
    )
    return unpivoted.filter("NOT stored_value <=> source_value").select(
        dimension.surrogate_key,
        "column_name",
        dimension.key,
        "stored_value",
        "source_value",
    )


def orders_after_retirement(versions: DataFrame, lines: DataFrame) -> DataFrame:
    """For each product without an open version, total the lines ordered since its last expiry."""
    active_products = versions.filter(is_open()).select("product_code").distinct()
    retired_products = materialize(
        get_latest_versions(versions.filter(~is_open()), PRODUCTS, by="expiry_date")
        .join(active_products, "product_code", "left_anti")
        .selectExpr("product_code", "product_name", "expiry_date AS retired_on")
    )
    is_after_retirement = expr("order_date >= retired_on")
    matched_lines = lookup_join(
        lines,
        retired_products.drop("product_name"),
        ["product_code"],
        where=is_after_retirement,
    )
    totals = matched_lines.groupBy("product_code").agg(
        count("*").alias("line_count"), F.sum("order_amount").alias("amount")
    )
    return retired_products.join(totals, "product_code", "left").withColumns(
        {"line_count": zeroifnull("line_count"), "amount": cast_to_total_type("amount")}
    )


def dimension_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customers and products whose versions violate a dimension invariant."""
    customer_violations = find_integrity_violations(
        read_input(spark, data_dir, "dim_customer"), CUSTOMERS
    )
    return customer_violations.union(
        find_integrity_violations(read_input(spark, data_dir, "dim_product"), PRODUCTS)
    )


def dimension_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of opened versions, closed versions and valid members per dimension."""
    customer_changes = count_daily_changes(
        read_input(spark, data_dir, "dim_customer"), CUSTOMERS
    )
    product_changes = count_daily_changes(
        read_input(spark, data_dir, "dim_product"), PRODUCTS
    )
    return fill_daily_series(customer_changes.union(product_changes))


def untracked_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List zip, city and state values left stale because they never trigger a new version."""
    extract = get_latest_extract(
        read_input(spark, data_dir, "customer_snapshot")
    ).distinct()
    return find_attribute_drift(
        read_input(spark, data_dir, "dim_customer"), extract, CUSTOMERS
    )


def retired_product_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products without an open version, with their order totals since retirement."""
    versions = read_input(spark, data_dir, "dim_product")
    return orders_after_retirement(versions, read_input(spark, data_dir, "sales_order"))
