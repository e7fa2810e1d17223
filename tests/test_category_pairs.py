"""Tests for category pair aggregation: parity with a Python reference, and shuffle behavior."""

import random
import re
from collections import defaultdict
from decimal import Decimal
from itertools import combinations
from unittest.mock import Mock

from starload import limits
from starload.baskets import categories
from starload.baskets.categories import aggregate_category_pairs
from tests.support import to_multiset, day, create_df, get_query_plan, create_session

SALES = """
    order_number bigint, order_day date, product_category string, product_code bigint,
    order_amount decimal(18,2)
"""
MAY = day("2024-05-01")


def generate_sales_rows() -> list[tuple]:
    """Generate orders spanning days and months, with duplicates and null or negative amounts."""
    rng = random.Random(3)
    order_dates = [MAY, day("2024-05-31"), day("2024-06-01")]
    products = [*zip(["Toys", "Toys", "Toys", "toys", "", "Äpfel", "Äpfel"], range(7))]
    amounts = [None, Decimal("-0.05"), Decimal("19.99"), Decimal("9999999999999999.99")]
    sales = [
        (
            rng.randrange(12),
            rng.choice(order_dates),
            *rng.choice(products),
            rng.choice(amounts),
        )
        for _ in range(150)
    ]
    return sales + sales[:30]


def reference_category_pairs(sales: list[tuple]) -> list[tuple]:
    pairs_by_key = defaultdict(list)
    for first, second in combinations(sales, 2):
        if first[:2] == second[:2] and first[3] != second[3]:
            key = (first[1].replace(day=1), *sorted([first[2], second[2]]))
            pairs_by_key[key].append((first[0], (first[4] or 0) + (second[4] or 0)))
    return [
        (
            *key,
            len(pairs),
            len({order for order, _ in pairs}),
            sum(amount for _, amount in pairs),
        )
        for key, pairs in pairs_by_key.items()
    ]


def generate_sales_df(spark, num_rows: int, order_number_expr: str = "id div 4"):
    """Generate order lines that cycle through four products, two per category."""
    return spark.range(num_rows, numPartitions=4).selectExpr(
        f"{order_number_expr} AS order_number",
        f"DATE '{MAY}' AS order_day",
        "if(id % 4 < 2, 'Books', 'Toys') AS product_category",
        "id % 4 AS product_code",
        "CAST(1 AS DECIMAL(18, 2)) AS order_amount",
    )


def tasks_of_shuffles_by_order(plan: str) -> list[int]:
    shuffles = re.findall(r"hashpartitioning\((.*), (\d+)\)", plan)
    return [
        int(num_partitions)
        for keys, num_partitions in shuffles
        if "order_number" in keys
    ]


def test_totals_match_reference_implementation(any_spark):
    sales = generate_sales_rows()
    assert to_multiset(
        aggregate_category_pairs(create_df(any_spark, SALES, sales))
    ) == to_multiset(reference_category_pairs(sales))


def test_empty_input_produces_no_pairs(spark):
    assert aggregate_category_pairs(create_df(spark, SALES, [])).isEmpty()


def test_lines_with_a_null_key_pair_only_within_their_category(any_spark):
    amount = Decimal(1)
    basket = [("Books", 1, amount), ("Books", None, amount), ("Toys", 3, amount)]
    sales = [
        *((None, MAY, *line) for line in basket),
        *((1, None, *line) for line in basket),
        *(
            (2, MAY, *line)
            for line in [(None, 1, amount), (None, 2, amount), ("Toys", 3, amount)]
        ),
    ]
    assert to_multiset(
        aggregate_category_pairs(create_df(any_spark, SALES, sales))
    ) == to_multiset(
        [
            (MAY, "Books", "Books", 1, 0, 2),
            (None, "Books", "Books", 1, 1, 2),
            (MAY, None, None, 1, 1, 2),
        ]
    )


def test_lines_are_shuffled_once_and_partitions_scale_with_input(spark, capsys):
    session = create_session(spark, {limits.TASK_ROWS: "1000"})
    plans = [
        get_query_plan(aggregate_category_pairs(generate_sales_df(session, n)), capsys)
        for n in (20_000, 80_000)
    ]
    small_input_partitions, large_input_partitions = map(
        tasks_of_shuffles_by_order, plans
    )
    assert len(small_input_partitions) == len(large_input_partitions) == 1
    assert large_input_partitions[0] > 3 * small_input_partitions[0]
    # Only the last aggregation builds hash tables, one on each side of its shuffle.
    buffering_operators = re.findall(r"^\(\d+\) (Sort|HashAggregate)$", plans[0], re.M)
    assert buffering_operators == ["Sort", "Sort", "HashAggregate", "HashAggregate"]


def test_skewed_order_is_not_aggregated_in_a_single_task(spark, monkeypatch):
    totals_spy = Mock(wraps=categories._totals_in_place)
    monkeypatch.setattr(categories, "_totals_in_place", totals_spy)
    pairs_df = aggregate_category_pairs(
        generate_sales_df(spark, 40_000, "if(id < 12000, -1, id div 4)")
    )
    count_per_product_pair = 3_000**2 + 7_000
    assert to_multiset(pairs_df) == to_multiset(
        [
            (
                MAY,
                "Books",
                "Books",
                count_per_product_pair,
                7_001,
                2 * count_per_product_pair,
            ),
            (
                MAY,
                "Books",
                "Toys",
                4 * count_per_product_pair,
                7_001,
                8 * count_per_product_pair,
            ),
            (
                MAY,
                "Toys",
                "Toys",
                count_per_product_pair,
                7_001,
                2 * count_per_product_pair,
            ),
        ]
    )
    assert totals_spy.call_args.args[0].filter("order_number = -1").isEmpty()
