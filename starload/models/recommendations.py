"""Product recommendations based on popularity and association rules."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc

from starload.baskets.cooccurrence import Baskets
from starload.baskets.rules import mine_pair_rules
from starload.functions.dates import timestamp_literal
from starload.operators.lookup import lookup_join
from starload.operators.ordering import number_rows, top_n_per_group
from starload.runtime import repartition_by_row_count, materialize, run_concurrently
from starload.sources.inputs import read_input

# Confidence is scaled to integer votes so that sums do not depend on the order of addition.
_VOTES_PER_RULE = 1_000_000


@dataclass(frozen=True)
class RuleSettings:
    """Thresholds and scoring weight for association rules.

    Attributes:
        min_orders: the minimum support of a rule, as a number of baskets.
        min_confidence: the minimum share of the antecedent's baskets that contain the consequent.
        weight: the weight of the rules in a score, relative to a weight of 1 for popularity.
    """

    min_orders: int = 3
    min_confidence: float = 0.05
    weight: float = 0.25


def recommend(
    lines: DataFrame, offers: int, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Rank the top ``offers`` unpurchased products for each customer in ``lines``.

    A product's score is its share of all purchases, plus the weighted mean confidence of the
    association rules from the customer's products to it. A top-scoring product is either a rule
    consequent or one of the most popular unpurchased products. Scoring only those candidates
    gives the same result as scoring the whole catalogue for every customer.
    """
    spark = lines.sparkSession
    keys = ["customer_number", "product_code"]
    purchases = materialize(
        repartition_by_row_count(lines.select(keys), lines.count(), *keys).distinct()
    )
    buyer_counts = purchases.groupBy("product_code").agg(count("*").alias("buyers"))
    products, customers, rules, purchase_count = run_concurrently(
        spark,
        lambda: number_rows(buyer_counts, [desc("buyers"), "product_code"], "place"),
        lambda: materialize(
            purchases.groupBy("customer_number").agg(count("*").alias("owns"))
        ),
        lambda: _build_association_rules(lines, settings),
        purchases.count,
    )
    related = lookup_join(
        purchases.toDF("customer_number", "antecedent"), rules, ["antecedent"]
    )
    ranks = _candidate_ranks(
        _join_attributes(purchases, products, customers), customers, offers
    )
    popular = lookup_join(ranks, products, ["place"])

    candidates = (
        related.selectExpr(*keys, "votes", "false AS is_owned")
        .union(popular.selectExpr(*keys, "0", "false"))
        .union(purchases.selectExpr(*keys, "0", "true"))
    )
    # This estimate assumes one related product per purchase. It is only used to size partitions.
    candidate_count = 2 * purchase_count + offers * customers.count()
    unpurchased = (
        repartition_by_row_count(candidates, candidate_count, *keys)
        .groupBy(*keys)
        .agg(F.sum("votes").alias("votes"), bool_or("is_owned").alias("is_owned"))
        .filter("NOT is_owned")
    )
    mean_confidence = col("votes") / _VOTES_PER_RULE / col("owns")
    score = col("buyers") / purchase_count + settings.weight * mean_confidence
    scored = _join_attributes(materialize(unpurchased), products, customers).withColumn(
        "score", score
    )
    sort_keys = [desc("score"), "product_code"]
    ranked = top_n_per_group(
        scored, ["customer_number"], sort_keys, offers, "offer_rank"
    )
    return ranked.select("customer_number", "offer_rank", "product_code", "score")


def _build_association_rules(lines: DataFrame, settings: RuleSettings) -> DataFrame:
    rules = mine_pair_rules(Baskets.of(lines), settings.min_orders)
    return rules.filter(col("confidence") >= settings.min_confidence).selectExpr(
        "antecedent",
        "consequent AS product_code",
        f"bigint(confidence * {_VOTES_PER_RULE}) AS votes",
    )


def _join_attributes(
    pairs: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    with_product = lookup_join(pairs, products, ["product_code"])
    return lookup_join(with_product, customers, ["customer_number"], keys_like=pairs)


def _candidate_ranks(
    purchases: DataFrame, customers: DataFrame, offers: int
) -> DataFrame:
    """Return popularity ranks that cover each customer's top unpurchased products.

    Such a product is at most ``offers`` ranks below the top or below a purchased product, and its
    rank is at most ``offers`` plus the number of products purchased.
    """
    purchased_ranks = purchases.filter(f"place < owns + {offers}").select(
        "customer_number", "place"
    )
    start_ranks = purchased_ranks.union(customers.selectExpr("customer_number", "0L"))
    return start_ranks.selectExpr(
        "customer_number", f"explode(sequence(place + 1, place + {offers})) AS place"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    trained_before: date = date(2024, 2, 1),
    offers: int = 10,
    min_rule_orders: int = RuleSettings.min_orders,
    min_confidence: float = RuleSettings.min_confidence,
) -> DataFrame:
    """Recommend unpurchased products to each customer, using orders before ``trained_before``.

    A rule needs a support of at least ``min_rule_orders`` baskets and must meet ``min_confidence``.
    Set them to 1 and 0 respectively to use all rules.
    """
    lines = read_input(spark, data_dir, "sales_order")
    training = lines.filter(col("order_date") < timestamp_literal(trained_before))
    valid_lines = training.dropna(subset=["customer_number", "product_code"])
    return recommend(valid_lines, offers, RuleSettings(min_rule_orders, min_confidence))
