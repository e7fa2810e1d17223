"""Product similarity based on the Jaccard similarity of buyer sets."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from starload import limits
from starload.operators.lookup import Lookup, lookup_join, lookup_joins
from starload.operators.ordering import OrderedGroups
from starload.operators.pairs import tiled_join
from starload.runtime import materialize, run_concurrently
from starload.sources.inputs import read_input

_PAIR_COLUMNS = ["product_code1", "product_code2", "buyers1", "buyers2"]


def find_similar_products(
    purchases: DataFrame, min_buyers: int, min_similarity: float
) -> DataFrame:
    """Find product pairs whose buyer sets have a Jaccard similarity of at least ``min_similarity``.

    ``purchases`` must be materialized and unique on (``product_code``, ``customer_number``). Only
    candidates from ``find_prefix_matches`` are fully compared, and there are no false negatives.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    threshold = Fraction(str(min_similarity))
    # Minimum number of shared buyers for two sets of these sizes to meet the threshold.
    min_overlap = _ceil_fraction_sql(threshold / (1 + threshold), "(buyers1 + buyers2)")
    prefix_extension = "least(extra1, extra2)"
    candidates = (
        find_prefix_matches(purchases, min_buyers, threshold)
        .filter(
            "buyers1 < buyers2 OR buyers1 = buyers2 AND product_code1 < product_code2"
        )
        .filter(
            f"buyers1 >= {min_overlap} AND least(remaining1, remaining2) + {prefix_extension} >= {min_overlap}"
        )
        .groupBy(*_PAIR_COLUMNS, "extra1", "extra2")
        .count()
        .filter(f"count >= least(1 + {prefix_extension}, {min_overlap})")
    )
    left_purchases, right_purchases = (
        purchases.withColumnRenamed("product_code", f"product_code{side}")
        for side in (1, 2)
    )
    candidate_buyers = tiled_join(
        materialize(candidates.select(_PAIR_COLUMNS)), left_purchases, ["product_code1"]
    )
    return (
        lookup_join(
            candidate_buyers,
            right_purchases,
            ["product_code2", "customer_number"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared_buyers"))
        .filter(f"shared_buyers >= {min_overlap}")
        .selectExpr(
            "least(product_code1, product_code2) AS product_code1",
            "greatest(product_code1, product_code2) AS product_code2",
            "shared_buyers",
            "shared_buyers / (buyers1 + buyers2 - shared_buyers) AS similarity",
        )
    )


def find_prefix_matches(
    purchases: DataFrame, min_buyers: int, threshold: Fraction
) -> DataFrame:
    """Return one row per buyer shared by one product's short prefix and another's long prefix.

    Implements prefix filtering (Xiao et al., WWW 2008; Wang et al., SIGMOD 2012). With buyers
    sorted from most to least selective, the prefixes of two similar products must overlap, and a
    shorter prefix suffices for the smaller buyer set. Customers who buy nearly everything sort
    last, so they appear in a short prefix only if they alone can make two products similar.

    A prefix is extended by one ``extra`` buyer if that buyer has purchased few products. Two
    extended prefixes must share two buyers, which prunes most false positives.
    """
    max_breadth = limits.get_max_pair_rows(purchases.sparkSession)
    overlap_ratios = {1: 2 * threshold / (1 + threshold), 2: threshold}
    min_overlap = {
        side: _ceil_fraction_sql(ratio, "buyers")
        for side, ratio in overlap_ratios.items()
    }
    ordered = _order_buyers_by_selectivity(purchases, min_buyers).sum_before(
        "ahead", lit(1)
    )
    for side in overlap_ratios:
        is_extension = (
            f"buyers - ahead = {min_overlap[side]} - 1 AND breadth <= {max_breadth}"
        )
        ordered = ordered.sum_of_group(f"extra{side}", expr(f"int({is_extension})"))
    in_prefix = {
        side: f"buyers - ahead + extra{side} >= {min_overlap[side]}"
        for side in overlap_ratios
    }
    prefixes = materialize(ordered.rows.filter(" OR ".join(in_prefix.values())))
    short_prefixes, long_prefixes = (
        prefixes.filter(in_prefix[side]).selectExpr(
            "customer_number",
            f"product_code AS product_code{side}",
            f"buyers AS buyers{side}",
            f"buyers - ahead AS remaining{side}",
            f"extra{side}",
        )
        for side in overlap_ratios
    )
    return tiled_join(short_prefixes, long_prefixes, ["customer_number"])


def _ceil_fraction_sql(ratio: Fraction, count_sql: str) -> str:
    return f"(({ratio.numerator} * {count_sql} + {ratio.denominator - 1}) div {ratio.denominator})"


def _order_buyers_by_selectivity(
    purchases: DataFrame, min_buyers: int
) -> OrderedGroups:
    """Sort each product's purchases by ``breadth``, the number of products the customer bought.

    Also adds the product's buyer count as ``buyers`` and drops products below ``min_buyers``.
    """
    products = purchases.groupBy("product_code").agg(count("*").alias("buyers"))
    customers = purchases.groupBy("customer_number").agg(count("*").alias("breadth"))
    products, customers = run_concurrently(
        purchases.sparkSession,
        lambda: materialize(products.filter(col("buyers") >= min_buyers)),
        lambda: materialize(customers),
    )
    with_counts = lookup_joins(
        purchases,
        [Lookup(products, ["product_code"]), Lookup(customers, ["customer_number"])],
    )
    return OrderedGroups.of(
        with_counts, ["product_code"], ["breadth", "customer_number"]
    )


def approx_similar_products(
    spark: SparkSession,
    data_dir: str,
    *,
    min_buyers: int = 10,
    min_similarity: float = 0.4,
) -> DataFrame:
    """Find product pairs with similar buyer sets, without comparing all pairs."""
    lines = read_input(spark, data_dir, "sales_order")
    purchases = materialize(
        lines.select("product_code", "customer_number").dropna().distinct()
    )
    return find_similar_products(purchases, min_buyers, min_similarity)
