"""Check report, audit and basket jobs against hand-calculated results on synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from starload.functions.dates import OPEN_END_DATE
from starload.jobs import JOBS
from tests.shop import order_line
from tests.support import parse_timestamp, to_multiset, day, write_inputs

JAN, JAN_31, FEB, FEB_2, FEB_3 = (
    day(f"2024-{month_day}")
    for month_day in ("01-01", "01-31", "02-01", "02-02", "02-03")
)
_ = None

# The large-data plans treat order 6 as oversized. Order 5 has no product, so it is not a basket.
BASKETS = {
    (1, 1): [1, 1, 2, 3, None],
    (2, 2): [1, 2, 3],
    (3, 3): [1, 2],
    (4, 3): [4],
    (5, 3): [None],
    (6, 9): [1, 2, 3, 4, 5, 6],
}
BASKET_TABLES = {
    "sales_order": [
        (*key, code, _, _, _) for key, codes in BASKETS.items() for code in codes
    ]
}
BASKET_RESULTS = {
    "product_pair_rules": (
        {"min_orders": 3},
        [
            (1, 2, 4, 0.8, 1.0, 1.25),
            (2, 1, 4, 0.8, 1.0, 1.25),
            (1, 3, 3, 0.6, 0.75, 1.25),
            (2, 3, 3, 0.6, 0.75, 1.25),
            (3, 1, 3, 0.6, 1.0, 1.25),
            (3, 2, 3, 0.6, 1.0, 1.25),
        ],
    ),
    "bought_together_partners": (
        {"top": 2},
        [
            (1, 1, 2, 4),
            (1, 2, 3, 3),
            (2, 1, 1, 4),
            (2, 2, 3, 3),
            (3, 1, 1, 3),
            (3, 2, 2, 3),
        ]
        + [(code, rank, rank, 1) for code in (4, 5, 6) for rank in (1, 2)],
    ),
    "frequent_product_sets": (
        {"min_orders": 3},
        [
            (1, 2, _, _, 2, 4),
            (1, 3, _, _, 2, 3),
            (2, 3, _, _, 2, 3),
            (1, 2, 3, _, 3, 3),
        ],
    ),
    "approx_frequent_pairs": ({"one_in": 6}, [(1, 2, 4, 22)]),
    "product_bundle_groups": (
        {},
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)],
    ),
    "product_copurchase_rank": (
        {"iterations": 1},
        [(1, 5, 0.2139), (2, 5, 0.2139), (3, 5, 0.195)]
        + [(code, 5, 0.1257) for code in (4, 5, 6)],
    ),
    "approx_similar_products": (
        {"min_buyers": 2},
        [
            (1, 2, 4, 1.0),
            (1, 3, 3, 0.75),
            (2, 3, 3, 0.75),
            (1, 4, 2, 0.5),
            (2, 4, 2, 0.5),
        ],
    ),
}

# In February customer 1 moves, product 10 changes its category and product 20 is withdrawn.
WITHDRAWN_PRODUCT_LINE = order_line(5, 1, 20, "2024-02-02", 600)
LINE_WITH_NULLS = (6, _, _, _, _, Decimal(1))
SALES_TABLES = {
    "dim_customer": [
        (1, 1, "Alder", "1 Way", 1, "York", "PA", 1, JAN, FEB),
        (2, 1, "Alder", "2 Way", 1, "Troy", "NY", 2, FEB, OPEN_END_DATE),
        (3, 2, "Birch", " 1 WAY", 1, "York", _, 1, JAN, OPEN_END_DATE),
    ],
    "customer_snapshot": [
        (1, "Alder", "2 Way", 2, "Troy", "NY", FEB_3),
        (2, "Birch", " 1 WAY", 1, "York", "PA", FEB_3),
    ],
    "dim_product": [
        (1, 10, "Lamp", "Light", 1, JAN, FEB),
        (2, 10, "Lamp", "Sale", 2, FEB, OPEN_END_DATE),
        (3, 20, "Bulb", "Light", 1, JAN, FEB),
        (4, 30, "Damaged", _, 1, JAN, OPEN_END_DATE),
        (5, 30, "Damaged", _, 1, FEB, OPEN_END_DATE),
    ],
    "dim_order": [
        (1, 1, 1, JAN_31, OPEN_END_DATE),
        (2, 2, 1, JAN_31, OPEN_END_DATE),
        (9, 9, 1, _, OPEN_END_DATE),
    ],
    "sales_order": [
        *[order_line(1, 1, 10, "2024-01-31", 5)] * 2,
        order_line(1, 1, 20, "2024-01-31", 10),
        order_line(2, 1, 10, "2024-02-02", 7, entered="2024-02-03"),
        (5, 2, 10, parse_timestamp("2024-02-02"), parse_timestamp("2024-02-02"), _),
        WITHDRAWN_PRODUCT_LINE,
        LINE_WITH_NULLS,
    ],
    "customer_text": [
        (1, "a", "1\tAlder\tFirst"),
        (2, "a", _),
        (3, "a", ""),
        (4, "a", "Way\t1\tYork\tPA"),
        (5, "a", "2\tcut off"),
        (6, "b", "no key"),
    ],
}
SALES_RESULTS = {
    "sales_calendar_rollup": [
        ("month", 2024, 1, 1, 3, 1, 1, 20),
        ("month", 2024, 1, 2, 2, 2, 2, 7),
        ("quarter", 2024, 1, _, 5, 3, 2, 27),
        ("year", 2024, _, _, 5, 3, 2, 27),
        ("total", _, _, _, 5, 3, 2, 27),
    ],
    "sales_state_category_cube": [
        *[
            (0, "PA", "Light", JAN, 3, 20),
            (0, "NY", "Sale", FEB, 1, 7),
            (0, _, "Sale", FEB, 1, 0),
        ],
        *[
            (1, "PA", "Light", _, 3, 20),
            (1, "NY", "Sale", _, 1, 7),
            (1, _, "Sale", _, 1, 0),
        ],
        *[(2, "PA", _, JAN, 3, 20), (2, "NY", _, FEB, 1, 7), (2, _, _, FEB, 1, 0)],
        *[(3, "PA", _, _, 3, 20), (3, "NY", _, _, 1, 7), (3, _, _, _, 1, 0)],
        *[(4, _, "Light", JAN, 3, 20), (4, _, "Sale", FEB, 2, 7)],
        *[(5, _, "Light", _, 3, 20), (5, _, "Sale", _, 2, 7)],
        *[(6, _, _, JAN, 3, 20), (6, _, _, FEB, 2, 7), (7, _, _, _, 5, 27)],
    ],
    "category_sales_then_and_now": [
        ("Light", "Sale", 1, 2, 10),
        ("Light", "Light", 1, 1, 10),
        ("Sale", "Sale", 1, 2, 7),
    ],
    "top_products_by_category_month": [
        (JAN, "Light", 1, 10, 2, 10),
        (JAN, "Light", 2, 20, 1, 10),
        (FEB, "Sale", 1, 10, 2, 7),
    ],
    "product_monthly_snapshot_fact": [
        *[(10, JAN, 1, 10, 10), (10, FEB, 2, 7, 17)],
        *[(20, JAN, 1, 10, 10), (20, FEB, 0, 0, 10)],
    ],
    "category_daily_trend": [
        *[
            ("Light", JAN_31, 20, 20, 20),
            ("Light", FEB, 0, 20, 0),
            ("Light", FEB_2, 0, 20, 0),
        ],
        *[("Sale", JAN_31, 0, 0, 0), ("Sale", FEB, 0, 0, 0), ("Sale", FEB_2, 7, 7, 7)],
    ],
    "category_pair_sales": [(JAN, "Light", "Light", 2, 1, 30)],
    "customer_moves_between_states": [("PA", "NY", 1, 1, 31)],
    "customer_rfm_scores": [(1, 33, 2, 27, 1, 3, 3), (2, 33, 1, 0, 1, 1, 1)],
    "customer_cohort_retention": [
        (JAN, 0, 1, 1, 1, 20),
        (JAN, 1, 1, 1, 1, 7),
        (FEB, 0, 1, 1, 1, 0),
    ],
    "order_amount_outliers": [(*WITHDRAWN_PRODUCT_LINE, 10)],
    "order_header_fact": [
        (
            1,
            1,
            parse_timestamp("2024-01-31"),
            parse_timestamp("2024-01-31"),
            3,
            2,
            20,
            False,
        ),
        (
            2,
            1,
            parse_timestamp("2024-02-02"),
            parse_timestamp("2024-02-03"),
            1,
            1,
            7,
            False,
        ),
        (
            5,
            1,
            parse_timestamp("2024-02-02"),
            parse_timestamp("2024-02-02"),
            2,
            2,
            600,
            True,
        ),
        (6, _, _, _, 1, 0, 1, False),
    ],
    "retired_product_orders": [(20, "Bulb", FEB, 1, 600)],
    "order_number_gaps": [(3, 4, 2)],
    "dropped_lines_report": [
        (*WITHDRAWN_PRODUCT_LINE, "no_product_version"),
        (*LINE_WITH_NULLS, "missing_value"),
    ],
    "daily_load_reconciliation": [
        (JAN_31, 3, 20, 3, 20, 0, 0, 0),
        (FEB_2, 3, 607, 2, 7, 1, 7, 1),
        (_, 1, 1, 0, 0, 0, 0, 1),
    ],
    "order_dimension_reconciliation": [
        (2, "date_mismatch", JAN_31, FEB_2, 1),
        (5, "missing_in_dimension", _, FEB_2, 2),
        (9, "missing_in_staging", _, _, 0),
    ],
    "calendar_coverage": [
        (5144, JAN_31, 1, "January", 1, 2024, 3, 3),
        (5145, FEB, 2, "February", 1, 2024, 0, 0),
        (5146, FEB_2, 2, "February", 1, 2024, 3, 2),
        (5147, FEB_3, 2, "February", 1, 2024, 0, 1),
    ],
    "customer_address_clusters": [(1, 1, 2), (2, 1, 2)],
    "untracked_attribute_drift": [
        (2, "customer_zip_code", 1, "1", "2"),
        (3, "customer_state", 2, _, "PA"),
    ],
    "dimension_integrity_audit": [
        ("product", 30, violation, 2)
        for violation in ("multiple_open", "overlap", "version_sequence")
    ],
    "customer_text_stitch": [
        (1, "a", 3, "1\tAlder\tFirst  Way\t1\tYork\tPA", True),
        (5, "a", 1, "2\tcut off", False),
        (6, "b", 1, "no key", False),
    ],
}
CASES = [
    *((job, plans) for job in BASKET_RESULTS for plans in ("small-data", "large-data")),
    *((job, "small-data") for job in SALES_RESULTS),
]


@pytest.fixture(scope="module")
def results(spark, large_spark, tmp_path_factory):
    baskets_dir = write_inputs(tmp_path_factory.mktemp("baskets"), **BASKET_TABLES)
    sales_dir = write_inputs(tmp_path_factory.mktemp("sales"), **SALES_TABLES)

    def run_job(job: str, plans: str) -> list:
        session = large_spark if plans == "large-data" else spark
        if job in BASKET_RESULTS:
            return JOBS[job](session, baskets_dir, **BASKET_RESULTS[job][0]).collect()
        return JOBS[job](session, sales_dir).collect()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_job, *case) for case in CASES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("job", "plans"), CASES)
def test_job_returns_expected_rows(results, job, plans):
    expected = BASKET_RESULTS[job][1] if job in BASKET_RESULTS else SALES_RESULTS[job]
    rows = results[job, plans].result()
    rounded_rows = (
        [round(v, 4) if isinstance(v, float) else v for v in row] for row in rows
    )
    assert to_multiset(rounded_rows) == to_multiset(expected)
