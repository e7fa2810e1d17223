"""Tests for ML models and approximate aggregates against held-out data or exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import numpy
import pytest

from starload.functions.dates import OPEN_END_DATE, date_range
from starload.jobs import JOBS
from starload.models.products import forecast_totals
from starload.sqltext import load_statement
from tests.awkward_data import generate_edge_case_tables
from tests.shop import order_line
from tests.support import (
    parse_timestamp,
    to_multiset,
    day,
    run_sql,
    to_tuples,
    write_inputs,
)

INVALID_ORDER_LINES = [
    (1, None, None, parse_timestamp("2024-01-01"), None, None),
    (1, 99, 1, None, None, None),
    (1, 99, 1, parse_timestamp("2099-12-31"), None, None),
]


@pytest.fixture(params=["supplied", "awkward"])
def either_data(request, medium_data, tmp_path) -> str:
    if request.param == "supplied":
        return medium_data
    return write_inputs(tmp_path, **generate_edge_case_tables())


def get_purchases_by_customer(
    data_dir: str, date_condition: str
) -> dict[int, set[int]]:
    query = f"""
        SELECT customer_number, list(product_code) FROM sales_order
        WHERE customer_number IS NOT NULL AND product_code IS NOT NULL AND order_date {date_condition}
        GROUP BY ALL
    """
    return {
        customer: set(products)
        for customer, products in to_tuples(run_sql(query, data_dir))
    }


def get_offers_by_customer(spark, data_dir: str) -> dict[int, list]:
    offers = defaultdict(list)
    for row in sorted(JOBS["product_recommendations"](spark, data_dir).collect()):
        offers[row.customer_number].append(row)
    return offers


def test_recommends_ten_or_all_remaining_unpurchased_products(any_spark, either_data):
    purchases = get_purchases_by_customer(either_data, "< '2024-02-01'")
    catalogue = set().union(*purchases.values())
    offers = get_offers_by_customer(any_spark, either_data)
    assert set(offers) <= set(purchases)
    for customer, purchased in purchases.items():
        ranked_offers = offers[customer]
        products = {offer.product_code for offer in ranked_offers}
        scores = [offer.score for offer in ranked_offers]
        assert products <= catalogue - purchased and len(products) == min(
            10, len(catalogue - purchased)
        )
        assert [offer.offer_rank for offer in ranked_offers] == list(
            range(1, len(products) + 1)
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )


def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, medium_data
):
    train_purchases = get_purchases_by_customer(medium_data, "< '2024-02-01'")
    test_purchases = get_purchases_by_customer(medium_data, ">= '2024-02-01'")
    buyer_counts = Counter(
        product for purchased in train_purchases.values() for product in purchased
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    offers = get_offers_by_customer(spark, medium_data)
    hits = baseline_hits = 0
    for customer in train_purchases.keys() & test_purchases.keys():
        hits += any(
            offer.product_code in test_purchases[customer] for offer in offers[customer]
        )
        unpurchased = [
            product
            for product in best_sellers
            if product not in train_purchases[customer]
        ]
        baseline_hits += not test_purchases[customer].isdisjoint(unpurchased[:10])
    assert hits > 1.25 * baseline_hits > 0


def test_offer_scores_match_brute_force_scoring(spark, tmp_path):
    lines = generate_edge_case_tables()["sales_order"]
    train_lines = [
        row
        for row in lines
        if None not in row[:4] and row[3] < parse_timestamp("2024-02-01")
    ]
    orders_by_product = defaultdict(set)
    purchases = defaultdict(set)
    for order, customer, product, *_ in train_lines:
        orders_by_product[product].add(order)
        purchases[customer].add(product)
    buyer_counts = Counter(
        product for purchased in purchases.values() for product in purchased
    )

    def compute_confidence(antecedent, consequent):
        support_count = len(
            orders_by_product[antecedent] & orders_by_product[consequent]
        )
        confidence = support_count / len(orders_by_product[antecedent])
        return confidence if support_count >= 3 and confidence >= 0.05 else 0

    offers = get_offers_by_customer(spark, write_inputs(tmp_path, sales_order=lines))
    for customer, purchased in purchases.items():
        scores = [
            buyer_counts[product] / buyer_counts.total()
            + mean(compute_confidence(item, product) for item in purchased) / 4
            for product in buyer_counts.keys() - purchased
        ]
        top_scores = sorted(scores, reverse=True)[:10]
        assert [offer.score for offer in offers[customer]] == pytest.approx(
            top_scores, abs=1e-6
        )


def test_segmentation_recovers_five_synthetic_clusters(spark, tmp_path):
    profiles = [
        ("2024-03-05", 1, "1.00"),
        ("2024-03-05", 40, "9000.00"),
        ("2011-01-01", 1, "-7.00"),
        ("2011-01-01", 40, "9000.00"),
        ("2023-12-01", 1, "900000.00"),
    ]
    lines = [
        order_line(customer * 100 + order, customer, None, order_date, amount)
        for customer in range(50)
        for order_date, order_count, amount in [profiles[customer % 5]]
        for order in range(order_count)
    ]
    data_dir = write_inputs(
        tmp_path, sales_order=lines + lines[:3] + INVALID_ORDER_LINES
    )
    rows = JOBS["customer_segments"](spark, data_dir).collect()
    assignments = {(row.customer_number % 5, row.segment) for row in rows}
    assert (
        len(rows) == 50
        and len(assignments) == len({segment for _, segment in assignments}) == 5
    )


def test_active_customers_score_higher_than_churned_customers(spark, tmp_path):
    weeks = [str(day("2023-09-04") + timedelta(weeks=week)) for week in range(26)]
    lines = [
        order_line(1, customer, None, week, 0)
        for customer in range(20)
        for week in (
            weeks[:: 1 + customer % 3] if customer < 10 else weeks[: customer - 8]
        )
    ]
    data_dir = write_inputs(
        tmp_path, sales_order=lines + lines[:9] + INVALID_ORDER_LINES
    )
    rows = sorted(JOBS["repeat_purchase_scores"](spark, data_dir).collect())
    assert [row.ordered_again for row in rows] == [True] * 10 + [False] * 10
    assert [row.probability > 0.5 for row in rows] == [True] * 10 + [False] * 10


def test_forecast_captures_synthetic_weekly_seasonality(spark, tmp_path):
    lines_per_weekday = [6, 6, 6, 6, 4, 1, 0]
    lines = [
        order_line(1, None, product, str(date), 0)
        for date in date_range(day("2023-09-01"), day("2024-02-28"))
        for product in (1, 1, 2, 3) * lines_per_weekday[date.weekday()]
    ]
    categories = [(1, "Old"), (1, "Lamps"), (2, "lamps"), (3, None)]
    products = [
        (key, code, None, category, 1, day("2024-01-01"), OPEN_END_DATE)
        for key, (code, category) in enumerate(categories)
    ]
    data_dir = write_inputs(
        tmp_path, sales_order=lines + INVALID_ORDER_LINES, dim_product=products
    )
    rows = JOBS["category_demand_forecast"](spark, data_dir).collect()
    assert Counter(row.product_category for row in rows) == {"Lamps": 14, "lamps": 14}
    assert all(abs(row.forecast_lines - row.actual_lines) < 0.5 for row in rows)


def test_segments_are_compact_and_have_correct_rfm_features(spark, medium_data):
    rows = JOBS["customer_segments"](spark, medium_data).collect()
    rfm_query = """
        SELECT
            customer_number, DATE '2024-03-06' - max(order_date::DATE),
            count(DISTINCT order_number), coalesce(sum(order_amount), 0)
        FROM sales_order
        WHERE customer_number IS NOT NULL AND order_date::DATE BETWEEN '2010-01-01' AND '2024-03-05'
        GROUP BY customer_number
    """
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        to_tuples(run_sql(rfm_query, medium_data))
    )

    features = numpy.log1p(
        numpy.array([row[1:4] for row in rows], dtype=float).clip(min=0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = numpy.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = numpy.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.97
    assert ((features - centroids[segments]) ** 2).sum() <= 0.33 * (features**2).sum()


@pytest.mark.parametrize("amounts", [[5], [5, 5, 5], [5, 5, 900]])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, amounts):
    lines = [
        order_line(n, n, 1, "2024-01-05", amount) for n, amount in enumerate(amounts)
    ]
    rows = JOBS["customer_segments"](
        spark, write_inputs(tmp_path, sales_order=lines)
    ).collect()
    assert len(rows) == len(amounts) and len({row.segment for row in rows}) == len(
        set(amounts)
    )


def test_repeat_purchase_scores_meet_auc_threshold(spark, medium_data):
    rows = JOBS["repeat_purchase_scores"](spark, medium_data).collect()
    labels_query = """
        SELECT customer_number, bool_or(date_trunc('month', order_date) = '2024-02-01')
        FROM sales_order WHERE customer_number IS NOT NULL
        GROUP BY customer_number HAVING min(order_date) < '2024-02-01'
    """
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        to_tuples(run_sql(labels_query, medium_data))
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    positive_scores = numpy.array(
        [row.probability for row in rows if row.ordered_again]
    )
    negative_scores = numpy.array(
        [row.probability for row in rows if not row.ordered_again]
    )
    assert (
        1 + numpy.sign(positive_scores[:, None] - negative_scores).mean()
    ) / 2 >= 0.75


def test_forecast_beats_category_mean_baseline(spark, medium_data):
    daily_counts_query = f"""
        SELECT product_category, order_date::DATE, count(*)
        FROM sales_order JOIN ({load_statement("latest_products")}) USING (product_code)
        WHERE product_category IS NOT NULL AND order_date >= '2023-09-01'
        GROUP BY ALL
    """
    counts = {
        (category, date): count
        for category, date, count in to_tuples(run_sql(daily_counts_query, medium_data))
    }
    means = Counter()
    for (category, date), count in counts.items():
        if date <= day("2024-02-14"):
            means[category] += count / 167
    rows = JOBS["category_demand_forecast"](spark, medium_data).collect()

    days = [day("2024-02-15") + timedelta(days=offset) for offset in range(14)]
    expected = [
        (category, date, counts.get((category, date), 0))
        for category in means
        for date in days
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    assert all(0 <= row.forecast_lines < math.inf for row in rows)
    error = sum(abs(row.forecast_lines - row.actual_lines) for row in rows)
    assert error <= 0.7 * sum(
        abs(means[row.product_category] - row.actual_lines) for row in rows
    )


def test_forecast_totals_follow_weekly_seasonality_and_are_non_negative():
    week = [900, 1000, 1100, 1000, 900, 300, 200]
    assert forecast_totals(week * 30 + week[:3], 4) == pytest.approx(week[3:], rel=0.03)
    assert forecast_totals(list(range(60, 0, -2)), 10)[-1] == 0
    assert forecast_totals([0], 2) == [0, 0]


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        ("product_recommendations", "2024-02-01", ""),
        ("repeat_purchase_scores", "2024-02-01", "ordered_again"),
        ("category_demand_forecast", "2024-02-15", "actual_lines"),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, small_data, tmp_path, job, cutoff, outcome
):
    lines = to_tuples(
        run_sql(f"FROM sales_order WHERE order_date < '{cutoff}'", small_data)
    )
    products = to_tuples(run_sql("FROM dim_product", small_data))
    pre_cutoff_data = write_inputs(
        tmp_path, sales_order=reversed(lines), dim_product=products
    )
    predictions = [
        to_multiset(JOBS[job](spark, data).drop(outcome))
        for data in (small_data, pre_cutoff_data)
    ]
    assert predictions[0] and predictions[0] == predictions[1]


def test_category_suggestions_meet_held_out_accuracy_threshold(spark, medium_data):
    rows = JOBS["product_category_suggestions"](spark, medium_data).collect()
    held_out = [row for row in rows if row.data_split == "test"]
    correct_count = sum(
        row.suggested_category == row.product_category for row in held_out
    )
    assert len(held_out) > 100 and correct_count >= 0.65 * len(held_out)


def test_suggestions_depend_only_on_product_name_and_training_data(spark, tmp_path):
    products = [
        (1, "Desk lamp", "Lighting"),
        (2, "Desk chair", "Seating"),
        (3, "Garden chair", "Seating"),
        (4, "FLOOR LAMP", None),
        (5, "???", None),
        (6, "", "Lighting"),
        (7, "floor lamp", "Held out"),
        (8, None, "Lighting"),
    ]
    versions = [
        (row[0], *row, 1, day("2024-01-01"), day("2050-01-01")) for row in products
    ]
    result_df = JOBS["product_category_suggestions"](
        spark, write_inputs(tmp_path, dim_product=versions)
    )
    assert to_multiset(result_df.drop("product_category")) == to_multiset(
        [
            (1, "train", "Lighting"),
            (2, "train", "Seating"),
            (3, "train", "Seating"),
            (4, "unlabelled", "Lighting"),
            (5, "unlabelled", "Seating"),
            (7, "test", "Lighting"),
        ]
    )


def test_approx_distinct_buyers_are_close_to_exact_counts(spark, either_data):
    exact_counts_query = f"""
        SELECT
            product_category, coalesce(strftime(order_month, '%Y-%m'), 'all'),
            count(*), count(DISTINCT customer_number)
        FROM ({load_statement("resolved_sales")}) WHERE product_category IS NOT NULL
        GROUP BY product_category, ROLLUP (order_month)
    """
    exact_counts = {
        row[:3]: row[3] for row in to_tuples(run_sql(exact_counts_query, either_data))
    }
    rows = JOBS["approx_distinct_buyers"](spark, either_data).collect()
    estimates = {row[:3]: row[3] for row in rows}
    assert estimates == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, either_data):
    lags = defaultdict(list)
    timestamps = run_sql("SELECT order_date, entry_date FROM sales_order", either_data)
    for ordered_at, entered_at in to_tuples(timestamps):
        if ordered_at and entered_at:
            whole_seconds = abs(entered_at - ordered_at) // timedelta(seconds=1)
            sign = 1 if entered_at >= ordered_at else -1
            lags[ordered_at.date().replace(day=1)].append(sign * whole_seconds)
    rows = JOBS["approx_arrival_lag_quantiles"](spark, either_data).collect()
    expected = [
        (month, p, len(lags[month])) for month in lags for p in (50, 90, 95, 99)
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    for month, percentile, count, lag in rows:
        sorted_lags = sorted(lags[month])
        min_rank = bisect_left(sorted_lags, lag) + 1
        max_rank = bisect_right(sorted_lags, lag)
        tolerance = count / 1000 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance
        )
