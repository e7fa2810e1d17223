"""Connected components and PageRank on the product co-purchase graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from starload.baskets.cooccurrence import Baskets, symmetrize_pairs
from starload.baskets.giants import OversizedBaskets
from starload.operators.components import connected_components
from starload.operators.lookup import fixed_width_bytes, lookup_join, repeated_lookup
from starload.runtime import materialize, materialize_as_table

_ITERATIONS_PER_CHECKPOINT = 5


def find_product_bundles(baskets: Baskets, min_orders: int, one_in: int) -> DataFrame:
    """Assign each product to its connected component in the graph of strong co-purchase edges.

    An edge requires at least ``min_orders`` shared baskets and a Jaccard similarity of at least
    ``1 / one_in`` between the two products' basket sets.
    """
    edges = baskets.frequent_pairs(min_orders).filter(
        f"{one_in} * pair_orders >= orders1 + orders2 - pair_orders"
    )
    components = connected_components(
        baskets.items.select("product_code").distinct(),
        edges.select("product_code1", "product_code2"),
    )
    return components.toDF("product_code", "group_id", "group_size")


def compute_page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Compute each non-isolated product's PageRank ``score``, weighting edges by shared baskets."""
    oversized = baskets.giants()
    edges = symmetrize_pairs(
        materialize(baskets.pairs_beside(oversized)), "product_code"
    )
    edges = edges.withColumnsRenamed(
        {"product_code1": "product_code", "product_code2": "partner"}
    )
    degrees = materialize(_compute_degrees(edges, oversized))
    memberships = (
        materialize(oversized.members().join(degrees, "product_code"))
        if oversized
        else None
    )
    product_count = degrees.count()
    size_bytes = fixed_width_bytes(product_count, len(degrees.columns))

    transitions = lookup_join(
        edges, degrees, ["product_code"], table_bytes=size_bytes
    ).selectExpr(
        "product_code", "partner", "(pair_orders - giant_orders) / weight AS share"
    )
    uniform_score = 1 / max(product_count, 1)
    new_score = ((1 - damping) * uniform_score + damping * F.sum("received")).alias(
        "score"
    )
    scores = degrees.select("product_code", lit(uniform_score).alias("score"))
    lookup_context = repeated_lookup(
        transitions, ["product_code"], size_bytes, "partner", times=iterations
    )
    with lookup_context as join_transitions:
        for remaining in reversed(range(iterations)):
            contributions = join_transitions(scores).selectExpr(
                "partner AS product_code", "score * share AS received"
            )
            if oversized:
                contributions = contributions.unionByName(
                    _compute_oversized_contributions(memberships, scores)
                )
            scores = contributions.groupBy("product_code").agg(new_score)
            # With oversized baskets, the scores are referenced several times per iteration, so
            # checkpoint every iteration to prevent exponential growth of the query plan.
            if oversized or remaining % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = materialize_as_table(scores)
    return degrees.join(scores, "product_code").drop("weight")


def _compute_degrees(edges: DataFrame, oversized: OversizedBaskets | None) -> DataFrame:
    """Compute each non-isolated product's degree (``partner_count``) and total edge ``weight``."""
    partial_degrees = edges.selectExpr(
        "product_code",
        "if(giant_orders = 0, 1L, 0L) AS partner_count",
        "pair_orders - giant_orders AS weight",
    )
    if oversized:
        partial_degrees = partial_degrees.unionByName(oversized.connections())
    return partial_degrees.groupBy("product_code").agg(
        F.sum("partner_count").alias("partner_count"), F.sum("weight").alias("weight")
    )


def _compute_oversized_contributions(
    memberships: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute each product's incoming PageRank contribution from each oversized basket.

    This is the sum of all members' outgoing contributions minus the product's own.
    """
    contributions = memberships.join(scores, "product_code").withColumn(
        "offer", expr("score / weight")
    )
    basket_totals = broadcast(
        contributions.groupBy("giant").agg(F.sum("offer").alias("pot"))
    )
    with_totals = contributions.join(basket_totals, "giant")
    return with_totals.selectExpr("product_code", "pot - offer AS received")


def product_bundle_groups(
    spark: SparkSession, data_dir: str, *, min_orders: int = 3, one_in: int = 5
) -> DataFrame:
    """Group products into bundles using connected components over strong co-purchase edges."""
    return find_product_bundles(Baskets.read(spark, data_dir), min_orders, one_in)


def product_copurchase_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products with PageRank to identify the most central ones in the co-purchase graph."""
    return compute_page_rank(Baskets.read(spark, data_dir), iterations, damping)
