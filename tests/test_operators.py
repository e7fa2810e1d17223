"""Tests for the core operators against plain Python reference implementations and under key skew."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    lit,
    spark_partition_id,
    zeroifnull,
)

from starload import limits
from starload.operators.components import connected_components
from starload.operators.copies import READ_POSITION, replicate_rows, with_read_position
from starload.operators.dimension import Dimension
from starload.operators.lookup import (
    HotKeys,
    lookup_join,
    measure_bytes,
    repeated_lookup,
)
from starload.operators.ordering import (
    OrderedGroups,
    exact_quantiles,
    number_rows,
    top_n_per_group,
)
from starload.operators.pairs import (
    generate_incremental_pairs,
    generate_pairs,
    tiled_join,
)
from starload.operators.point_in_time import Timeline, join_point_in_time
from tests.support import to_multiset, day, create_df, get_query_plan, create_session


def create_skewed_df(spark, row_count=120_000):
    """Create a DataFrame with half of its rows on key 0 and the rest spread over 1,000 keys."""
    return spark.range(0, row_count, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id % 2000) AS key", "id"
    )


def max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture(scope="module")
def wide_spark(spark):
    settings = {
        limits.BROADCAST_BYTES: "0",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return create_session(spark, settings)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_spark, how):
    df = create_skewed_df(any_spark, 20_000).withColumn(
        "key", expr("if(id % 3 = 0, NULL, key)")
    )
    lookup_df = any_spark.range(1500).selectExpr(
        "CAST(id % 1000 AS INT) AS key", "id AS value"
    )
    assert len(HotKeys.of(df, ["key"]).salts) == 2
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_hot_key_detection_ignores_sampling_noise(spark):
    session = create_session(spark, {"spark.sql.shuffle.partitions": "200"})
    assert not HotKeys.of(session.range(20_000).toDF("key"), ["key"]).salts


def test_batched_hot_key_detection_matches_individual_detection(spark):
    df = create_skewed_df(spark).withColumn("other", expr("if(id % 3 = 0, 7, id)"))
    batched = HotKeys.of_each(df, [["key"], ["id"], ["other"]])
    individual = [HotKeys.of(df, [column]) for column in ("key", "id", "other")]
    assert [hot_keys.salts for hot_keys in batched] == [
        hot_keys.salts for hot_keys in individual
    ]
    assert [len(hot_keys.salts) for hot_keys in batched] == [1, 0, 1]


def test_measure_bytes_includes_nested_and_binary_values(spark):
    df = spark.range(1).selectExpr(
        "CAST(repeat('x', 1000) AS BINARY) AS raw",
        "array_repeat(struct(repeat('y', 10)), 50) AS a",
    )
    assert measure_bytes(df) == 8 + 1008 + 24 + 50 * (16 + 18)


def test_lookup_distributes_hot_key_across_partitions(wide_spark):
    lookup_df = wide_spark.range(2000).toDF("key")
    assert (
        max_partition_fraction(
            lookup_join(create_skewed_df(wide_spark), lookup_df, ["key"])
        )
        < 0.2
    )


def test_lookup_broadcasts_only_within_size_threshold(spark, capsys):
    def get_join_plan(threshold: int) -> str:
        session = create_session(spark, {limits.BROADCAST_BYTES: str(threshold)})
        lookup_df = session.range(10).selectExpr(
            "id AS key", "repeat('x', 100) AS text"
        )
        assert measure_bytes(lookup_df) == 1240
        return get_query_plan(
            lookup_join(create_skewed_df(session), lookup_df, ["key"]), capsys
        )

    assert "SortMergeJoin" not in get_join_plan(1240)
    assert "SortMergeJoin" in get_join_plan(1239)


def test_repeated_lookup_matches_plain_join_for_each_table(any_spark):
    df = create_skewed_df(any_spark, 10_000)
    with repeated_lookup(df, ["key"], table_bytes=1000, then_grouped_by="id") as join:
        for size in (3, 40):
            lookup_df = any_spark.range(size).selectExpr("id AS key", "-id AS value")
            assert to_multiset(join(lookup_df)) == to_multiset(
                df.join(lookup_df, "key")
            )


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_gapless_regardless_of_partitioning(any_spark, partitions):
    values = [None, None, *[5] * 40, *range(-20, 30, 3)]
    df = create_df(any_spark, "v bigint", [(value,) for value in values]).repartition(
        partitions
    )
    numbered_df = number_rows(df, [desc_nulls_last("v")], "n", after=100)
    expected = [*sorted(values[2:], reverse=True), None, None]
    assert to_multiset(numbered_df.select("n", "v")) == to_multiset(
        enumerate(expected, start=101)
    )


def test_row_numbering_distributes_duplicates_across_partitions(wide_spark):
    duplicates_df = with_read_position(create_skewed_df(wide_spark).drop("id"))
    numbered_df = number_rows(duplicates_df, ["key", READ_POSITION], "n")
    assert max_partition_fraction(numbered_df) < 0.2


def test_running_aggregates_carry_across_range_partitions(any_spark):
    rng = random.Random(0)
    group_keys = ["hot", "hot", "hot", "a", "b", None]
    mostly_null = [None] * 9 + [1, 50]
    rows = [
        (rng.choice(group_keys), position, rng.choice(mostly_null))
        for position in range(200)
    ]
    groups = defaultdict(list)
    for row in rows:
        groups[row[0]].append(row)
    expected = []
    for group_rows in groups.values():
        values = [value for _, _, value in group_rows]
        prefix_sums = list(accumulate((value or 0 for value in values), initial=0))
        last_values = accumulate([None, *values], lambda last, value: value or last)
        expected += [
            (*row, *running, prefix_sums[-1])
            for row, *running in zip(group_rows, prefix_sums, last_values)
        ]

    value = col("v")
    result = (
        OrderedGroups.of(
            create_df(any_spark, "g string, place int, v int", rows), ["g"], ["place"]
        )
        .sum_before("sum", value)
        .last_before("last", value)
        .sum_of_group("all", zeroifnull(value))
    )
    assert to_multiset(result.rows) == to_multiset(expected)


def test_skewed_group_is_sorted_across_partitions(wide_spark):
    ordered = OrderedGroups.of(create_skewed_df(wide_spark), ["key"], ["id"])
    assert (
        max_partition_fraction(ordered.sum_before("n", lit(1)).rows.filter("n >= 0"))
        < 0.3
    )


@pytest.mark.parametrize("parts", [2, 5])
def test_exact_quantiles_return_observed_values(any_spark, parts):
    rng = random.Random(parts)
    groups = {
        size: sorted(rng.randrange(30) for _ in range(size))
        for size in (1, 2, 5, 6, 99)
    }
    df = create_df(
        any_spark, "g int, v int", [(g, v) for g in groups for v in groups[g]]
    )
    expected = [
        (size, quantile, values[math.ceil(quantile * size / parts) - 1])
        for size, values in groups.items()
        for quantile in range(1, parts)
    ]
    assert to_multiset(exact_quantiles(df, ["g"], "v", parts)) == to_multiset(expected)


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(create_skewed_df(spark), ["key"], ["id"], 2, "place")
    assert "Partial" in get_query_plan(top_df, capsys)
    assert to_multiset(top_df.filter("key = 0")) == to_multiset([(0, 0, 1), (0, 2, 2)])


def test_pairs_match_nested_loop(any_spark):
    rng = random.Random(1)
    lines = [
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(12), position)
        for position in range(70)
    ]
    lines += [
        (4, 1, None),
        (4, 2, None),
        (5, 1, 0),
        *[(1, 3, None)] * 15,
        *[(6, 1, 0)] * 9,
    ]
    lines += [(7, item, 0) for item in (1, 2, 3) for _ in range(4 + item)]
    expected = [
        a + b[1:] for a, b in product(lines, lines) if a[0] == b[0] and a[1] < b[1]
    ]
    pairs_df = generate_pairs(
        create_df(any_spark, "g int, item int, value int", lines), ["g"], "item"
    )
    assert to_multiset(
        pairs_df.select("g", "item1", "value1", "item2", "value2")
    ) == to_multiset(expected)


def test_replicated_rows_are_numbered_across_chunks(spark):
    replicated_df = replicate_rows(
        create_df(spark, "n bigint", [(0,), (1,), (20_001,)]), "n", "copy"
    )
    assert to_multiset(replicated_df) == to_multiset(
        (count, index) for count in (1, 20_001) for index in range(count)
    )


def test_duplicate_lines_are_paired_across_partitions_without_self_pairs(wide_spark):
    lines_df = wide_spark.range(0, 1_000_002, 1, 8).selectExpr(
        "7 AS g", "least(id, 2) AS item"
    )
    pairs_df = generate_pairs(lines_df, ["g"], "item")
    counts_df = pairs_df.groupBy("item1", "item2").count()
    assert to_multiset(counts_df) == to_multiset(
        [(0, 1, 1), (0, 2, 1_000_000), (1, 2, 1_000_000)]
    )
    assert max_partition_fraction(pairs_df) < 0.2


def test_large_group_is_paired_across_partitions(wide_spark):
    pairs_df = generate_pairs(
        wide_spark.range(4000).selectExpr("7 AS g", "id AS item"), ["g"], "item"
    )
    assert pairs_df.count() == math.comb(4000, 2)
    assert max_partition_fraction(pairs_df) < 0.2


def test_connected_components_handles_long_chains_and_star_graphs(any_spark):
    chain = random.Random(2).sample(range(-4930, 70), 5000)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 480)),
        (900, 900),
    ]
    nodes = [*chain, *range(400, 480), 500, 900, 901]
    components_df = connected_components(
        create_df(any_spark, "n bigint", [(node,) for node in nodes]),
        create_df(any_spark, "a bigint, b bigint", edges * 2),
    )
    expected = [(node, -4930, 5000) for node in chain]
    expected += [(node, 400, 81) for node in (*range(400, 480), 500)]
    assert to_multiset(components_df) == to_multiset(
        [*expected, (900, 900, 1), (901, 901, 1)]
    )


def test_point_in_time_join_selects_max_valid_key_without_fan_out(any_spark):
    rng = random.Random(3)
    days = [day("2024-01-01") + timedelta(days=offset) for offset in range(14)]
    versions = [
        (
            key,
            rng.choice([1, 1, *range(8)]),
            rng.choice(days),
            rng.choice(days),
            f"v{key}",
        )
        for key in range(40)
    ]
    probes = list(product([*range(9), None], [*days, None]))

    def find_valid_version(natural_key, as_of):
        keys = [
            v[0]
            for v in versions
            if v[1] == natural_key and as_of and v[2] <= as_of < v[3]
        ]
        return (max(keys), f"v{max(keys)}") if keys else (None, None)

    schema = "shop_sk bigint, shop bigint, effective_date date, expiry_date date, sign string"
    timeline = Timeline.of(
        create_df(any_spark, schema, versions), Dimension("shop", "shop"), ["sign"]
    )
    joined_df = join_point_in_time(
        create_df(any_spark, "shop bigint, d date", probes), "d", [timeline], "left"
    )
    assert to_multiset(joined_df) == to_multiset(
        (*probe, *find_valid_version(*probe)) for probe in probes
    )


def test_tiled_join_matches_plain_join_and_handles_skew_on_both_sides(spark):
    session = create_session(
        spark, {"spark.sql.shuffle.partitions": "16", limits.PAIR_ROWS: "20"}
    )
    left_df = create_skewed_df(session, 400)
    right_df = create_skewed_df(session, 300).toDF("key", "other")
    joined_df = tiled_join(left_df, right_df, ["key"])
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))
    assert max_partition_fraction(joined_df) < 0.2


def test_late_row_is_paired_without_recomputing_existing_pairs(spark):
    existing_df = spark.range(300_000).selectExpr("1 AS basket", "id AS item")
    late_df = create_df(spark, "basket int, item long", [(1, 7)])
    new_pairs_df = generate_incremental_pairs(late_df, existing_df, ["basket"], "item")
    counts_df = new_pairs_df.selectExpr(
        "count_if(item1 = 7)", "count_if(item2 = 7)", "count(*)"
    )
    assert tuple(counts_df.first()) == (299_992, 7, 299_999)
