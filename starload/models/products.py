"""Demand forecasting per product category, and category prediction from product names."""

from datetime import date

import numpy
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
)

from starload.functions.dates import ONE_DAY, truncate_to_day, date_range, in_time_range
from starload.functions.text import lower_ascii
from starload.operators.dimension import get_latest_versions
from starload.operators.lookup import lookup_join
from starload.runtime import materialize
from starload.schemas import PRODUCTS
from starload.sources.inputs import read_input

# Fitting a slope needs a few weeks of history; with less, it only captures weekly seasonality.
MIN_TREND_DAYS = 28
# Half-life, in days, of the exponential decay used to weight a category's share of demand.
_SHARE_HALF_LIFE = 60
# Product codes divisible by this value are held out to evaluate the suggestions.
_HOLDOUT_INTERVAL = 7


def forecast_totals(
    history: list[int], horizon: int, min_trend_days: int = MIN_TREND_DAYS
) -> list[float]:
    """Forecast a daily series using a linear trend with multiplicative day-of-week seasonality.

    A history shorter than ``min_trend_days`` uses a constant trend.
    """
    totals = numpy.array(history, dtype=float)
    days = numpy.arange(len(totals) + horizon)
    past = days[: len(totals)]
    future = days[len(totals) :]
    coeffs = numpy.polyfit(
        past, totals, deg=1 if len(totals) >= max(min_trend_days, 2) else 0
    )
    trend = numpy.polyval(coeffs, days).clip(min=0)
    observed = numpy.bincount(past % 7, totals, minlength=7)
    expected = numpy.bincount(past % 7, trend[past], minlength=7)
    weekday_factor = (observed + 1) / (expected + 1)
    return (trend[future] * weekday_factor[future % 7]).tolist()


def forecast_demand(
    lines: DataFrame,
    dim_product: DataFrame,
    first_day: date,
    last_day: date,
    horizon: int,
    min_trend_days: int = MIN_TREND_DAYS,
) -> DataFrame:
    """Return forecast and actual line counts per category for ``horizon`` days after ``last_day``.

    Products are grouped by their latest category. A single category is too noisy to estimate trend
    or weekly seasonality, so both are fitted on daily totals and the forecast is allocated
    top-down by each category's recency-weighted share.
    """
    forecast_days = date_range(last_day + ONE_DAY, last_day + ONE_DAY * horizon)
    latest = get_latest_versions(dim_product, PRODUCTS)
    categories = materialize(latest.select("product_code", "product_category").dropna())
    lines = lines.filter(
        in_time_range("order_date", first_day, forecast_days[-1] + ONE_DAY)
    )
    demand = materialize(
        lookup_join(lines, categories, ["product_code"])
        .groupBy("product_category", truncate_to_day("order_date").alias("order_day"))
        .agg(count("*").alias("actual_lines"))
    )

    decay = F.pow(0.5, datediff(lit(last_day), "order_day") / _SHARE_HALF_LIFE)
    weighted_lines = F.sum(col("actual_lines") * decay.cast("decimal(10,9)"))
    training = demand.filter(col("order_day") <= last_day)
    daily = (
        training.groupBy("order_day")
        .agg(F.sum("actual_lines"), weighted_lines)
        .collect()
    )
    totals = {day: line_count for day, line_count, _ in daily}
    history = [totals.get(day, 0) for day in date_range(first_day, last_day)]
    predicted_totals = forecast_totals(history, horizon, min_trend_days)
    share = weighted_lines.cast("double") / float(
        sum(weighted for _, _, weighted in daily) or 1
    )

    forecasts = (
        training.groupBy("product_category")
        .agg(share.alias("share"))
        .select("*", posexplode(lit(predicted_totals)).alias("ahead", "total"))
        .withColumn("order_day", date_add(lit(forecast_days[0]), "ahead"))
    )
    return forecasts.join(demand, ["product_category", "order_day"], "left").selectExpr(
        "product_category",
        "order_day",
        "coalesce(actual_lines, 0) AS actual_lines",
        "share * total AS forecast_lines",
    )


def suggest_categories(products: DataFrame, training: DataFrame) -> DataFrame:
    """Add a ``suggested_category`` predicted by weighted voting over product name tokens.

    Each token votes for its most frequent category. Its weight is the square of that category's
    smoothed share, so one discriminative token outweighs several generic ones. Names with no
    known token fall back to the most common category.
    """
    token_counts = (
        _tokenize_names(training)
        .groupBy("word", "product_category")
        .agg(count("*").alias("n"))
    )
    votes = materialize(
        token_counts.groupBy("word").agg(
            expr("min(struct(-n, product_category)).product_category AS category"),
            expr("CAST(pow(max(n) / (sum(n) + 2), 2) AS DECIMAL(8, 7)) AS weight"),
        )
    )
    predictions = (
        lookup_join(_tokenize_names(products), votes, ["word"])
        .groupBy("product_code", "category")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("product_code")
        .agg(expr("min(struct(-weight, category)).category AS suggested_category"))
    )
    category_counts = training.groupBy("product_category").count()
    most_common = category_counts.selectExpr(
        "min(struct(-count, product_category)).product_category"
    ).first()
    suggestion = coalesce("suggested_category", lit(most_common[0]))
    joined = products.join(predictions, "product_code", "left")
    return joined.withColumn("suggested_category", suggestion)


def _tokenize_names(products: DataFrame) -> DataFrame:
    tokens = regexp_extract_all(
        lower_ascii("product_name"), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return products.withColumn("word", explode(array_distinct(tokens)))


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2023, 9, 1),
    last_day: date = date(2024, 2, 14),
    horizon: int = 14,
    min_trend_days: int = MIN_TREND_DAYS,
) -> DataFrame:
    """Forecast daily order line counts per product category and return them with the actuals.

    A slope is fitted only if the training period spans at least ``min_trend_days``.
    """
    lines = read_input(spark, data_dir, "sales_order")
    dim_product = read_input(spark, data_dir, "dim_product")
    return forecast_demand(
        lines, dim_product, first_day, last_day, horizon, min_trend_days
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for every named product, to fill missing values and audit existing ones.

    ``data_split`` indicates whether the product was used for training (``train``), was held out
    for evaluation (``test``), or has no category (``unlabelled``).
    """
    data_split = f"""
        CASE
            WHEN product_category IS NULL THEN 'unlabelled'
            WHEN product_code % {_HOLDOUT_INTERVAL} = 0 THEN 'test'
            ELSE 'train'
        END
    """
    latest = get_latest_versions(read_input(spark, data_dir, "dim_product"), PRODUCTS)
    named_products = latest.filter("product_name <> ''")
    named_products = materialize(
        named_products.withColumn("data_split", expr(data_split))
    )
    suggested = suggest_categories(
        named_products, named_products.filter("data_split = 'train'")
    )
    return suggested.select(
        "product_code", "product_category", "data_split", "suggested_category"
    )
