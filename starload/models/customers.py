"""Customer segmentation and repeat-purchase propensity scoring."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    when,
)

from starload.functions.dates import CALENDAR_START, truncate_to_day, timestamp_literal
from starload.plans.star import with_order_day
from starload.reports.customers import customer_value
from starload.runtime import materialize
from starload.sources.inputs import read_input


def segment_customers(customers: DataFrame, segments: int, seed: int = 0) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``customer_value``.

    The three RFM features are heavy-tailed, so they are log-transformed and standardised before
    clustering. Zero-variance features are dropped.
    """
    customers = materialize(customers)
    features = [
        log1p(greatest(col(name).cast("double"), lit(0.0)))
        for name in ("recency_days", "order_count", "amount")
    ]
    stat_exprs = [array(avg(feature), stddev_pop(feature)) for feature in features]
    feature_stats = customers.agg(*stat_exprs).first()
    standardised = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
        if stddev and stddev > 1e-12
    ]
    if not standardised:
        return customers.withColumn("segment", lit(0))
    points = customers.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=segments, seed=seed, maxIter=60, tol=0.01, predictionCol="segment"
    ).fit(points)
    return model.transform(points).drop("features")


def build_purchase_features(
    order_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build ``features`` and the ``ordered_again`` label for each customer seen before ``cutoff``.

    ``order_days`` must be unique on ``customer_number`` and ``order_day``. Features use only the
    days before the cutoff, and the label uses only the ``horizon`` starting at the cutoff.
    """
    order_age = datediff(lit(cutoff), "order_day")
    past_order_age = when(order_age > 0, order_age)

    def count_active_days(lookback_days: int) -> Column:
        return count_if(past_order_age <= lookback_days)

    age_features = [F.min(past_order_age), F.max(past_order_age)]
    frequency_features = [
        count(past_order_age),
        count_active_days(30),
        count_active_days(60),
    ]
    return (
        order_days.groupBy("customer_number")
        .agg(
            array(*map(log1p, age_features + frequency_features)).alias("features"),
            bool_or(order_age.between(1 - horizon.days, 0)).alias("ordered_again"),
            bool_or(order_age > 0).alias("is_customer"),
        )
        .filter("is_customer")
        .drop("is_customer")
    )


def score_repeat_purchases(lines: DataFrame, cutoff: date, until: date) -> DataFrame:
    """Predict each existing customer's ``probability`` of ordering again in ``[cutoff, until)``.

    A logistic regression is trained on the equal-length period ending at the cutoff, so later
    lines cannot leak into the predictions. ``ordered_again`` is the observed outcome.
    """
    order_days = materialize(
        lines.select(
            "customer_number", truncate_to_day("order_date").alias("order_day")
        )
        .dropna()
        .distinct()
    )
    horizon = until - cutoff
    training = materialize(
        build_purchase_features(order_days, cutoff - horizon, horizon).select(
            array_to_vector("features").alias("features"),
            expr("double(ordered_again) AS label"),
        )
    )
    sample_count, positive_count = training.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if 0 < positive_count < sample_count:
        model = LogisticRegression(regParam=0.01).fit(training)
        # Round to five decimals to mask nondeterminism from the order of gradient summation.
        intercept, *weights = (
            round(float(w), 5) for w in (model.intercept, *model.coefficients)
        )
        log_odds = sum(
            get("features", index) * weight for index, weight in enumerate(weights)
        )
        probability = 1 / (1 + exp(-(intercept + log_odds)))
    else:
        probability = lit((positive_count + 1) / (sample_count + 2))
    customers = build_purchase_features(order_days, cutoff, horizon)
    return customers.select(
        "customer_number", "ordered_again", probability.alias("probability")
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    reporting_day: date = date(2024, 3, 6),
    segments: int = 5,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) as of the reporting day."""
    lines = read_input(spark, data_dir, "sales_order").filter(
        isnotnull("customer_number")
        & (col("order_date") >= timestamp_literal(CALENDAR_START))
    )
    return segment_customers(
        customer_value(with_order_day(lines), reporting_day), segments
    )


def repeat_purchase_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 2, 1),
    until: date = date(2024, 3, 1),
) -> DataFrame:
    """Score each customer's repeat-purchase probability to identify churn risk."""
    return score_repeat_purchases(
        read_input(spark, data_dir, "sales_order"), cutoff, until
    )
