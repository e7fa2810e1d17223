"""Association rules, frequent itemsets and top co-purchased products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, explode

from starload import limits
from starload.baskets.cooccurrence import Baskets, symmetrize_pairs
from starload.operators.lookup import lookup_join
from starload.operators.ordering import top_n_per_group
from starload.operators.pairs import generate_pairs
from starload.runtime import materialize


def mine_pair_rules(baskets: Baskets, min_orders: int) -> DataFrame:
    """Generate association rules in both directions for each frequent product pair."""
    pairs = symmetrize_pairs(
        baskets.frequent_pairs(min_orders), "product_code", "orders"
    )
    return pairs.selectExpr(
        "product_code1 AS antecedent",
        "product_code2 AS consequent",
        "pair_orders",
        f"pair_orders / {baskets.count} AS support",
        "pair_orders / orders1 AS confidence",
        f"pair_orders / orders1 / (orders2 / {baskets.count}) AS lift",
    )


def get_top_copurchased_products(baskets: Baskets, top: int) -> DataFrame:
    """Return each product's ``top`` co-purchased products, breaking ties by ascending code."""
    oversized = baskets.giants()
    partners = symmetrize_pairs(
        baskets.pairs_beside(oversized), "product_code"
    ).selectExpr(
        "product_code1 AS product_code", "product_code2 AS partner_code", "pair_orders"
    )
    if oversized:
        partners = (
            partners.unionByName(oversized.best_partners(top))
            .groupBy("product_code", "partner_code")
            .agg(F.max("pair_orders").alias("pair_orders"))
        )
    order_by = [desc("pair_orders"), "partner_code"]
    ranked = top_n_per_group(partners, ["product_code"], order_by, top, "partner_rank")
    return ranked.select("product_code", "partner_rank", "partner_code", "pair_orders")


def mine_frequent_itemsets(
    baskets: Baskets, min_orders: int, max_size: int
) -> DataFrame:
    """Mine itemsets of 2 to ``max_size`` products that occur in at least ``min_orders`` baskets.

    Candidates are generated level by level from itemset occurrences: two frequent itemsets in the
    same basket that differ only in their last product form a candidate for the next level. Each
    itemset starts with its least frequent product, so a best seller never becomes a hot prefix
    that is extended with every other product.

    The result has the columns ``products`` and ``order_count``.
    """
    pairs = baskets.frequent_pairs(min_orders).selectExpr(
        "product_code1",
        "product_code2",
        "array(if(orders1 <= orders2, product_code1, product_code2)) AS stem",
        "if(orders1 <= orders2, product_code2, product_code1) AS last",
        "pair_orders AS order_count",
    )
    pairs = materialize(pairs)
    itemsets = pairs.select("stem", "last", "order_count")
    occurrences = _find_pair_occurrences(baskets, pairs.drop("order_count"))
    # The basket size is an upper bound on the number of extensions of a prefix.
    max_group_size = baskets.largest if baskets.are_all_small else None
    for size in range(3, max_size + 1):
        same_prefix_pairs = generate_pairs(
            materialize(occurrences), ["order_number", "stem"], "last", max_group_size
        )
        candidates = same_prefix_pairs.selectExpr(
            "order_number", "array_append(stem, last1) AS stem", "last2 AS last"
        )
        if size < max_size:
            candidates = materialize(candidates)
        support_counts = candidates.groupBy("stem", "last").agg(
            count("*").alias("order_count")
        )
        frequent = materialize(support_counts.filter(col("order_count") >= min_orders))
        itemsets = itemsets.unionByName(frequent)
        if size < max_size:
            occurrences = lookup_join(
                candidates, frequent, ["stem", "last"], "left_semi"
            )
    return itemsets.selectExpr(
        "sort_array(array_append(stem, last)) AS products", "order_count"
    )


def _find_pair_occurrences(baskets: Baskets, pairs: DataFrame) -> DataFrame:
    """Return ``order_number``, ``stem`` and ``last`` for each occurrence of one of ``pairs``.

    Baskets are pruned to the products in ``pairs`` before pair generation. Baskets that are still
    oversized are joined against ``pairs`` instead of being expanded.
    """
    pair_keys = ["product_code1", "product_code2"]
    products = pairs.select(explode(array(*pair_keys)).alias("product_code")).distinct()
    items = materialize(
        lookup_join(baskets.items, products, ["product_code"], "left_semi")
    )
    max_pair_rows = limits.get_max_pair_rows(items.sparkSession)
    output_columns = ["order_number", "stem", "last"]

    def generate_matching_pairs(small_baskets: DataFrame) -> DataFrame:
        basket_pairs = generate_pairs(
            small_baskets, ["order_number"], "product_code", max_pair_rows
        )
        return lookup_join(basket_pairs, pairs, pair_keys).select(output_columns)

    if baskets.are_all_small:
        return generate_matching_pairs(items)
    oversized = materialize(
        items.groupBy("order_number").count().filter(col("count") > max_pair_rows)
    )
    small_baskets, large_baskets = (
        lookup_join(items, oversized, ["order_number"], how)
        for how in ("left_anti", "left_semi")
    )
    left_items, right_items = (
        large_baskets.toDF("order_number", key) for key in pair_keys
    )
    partial_matches = lookup_join(left_items, pairs, ["product_code1"])
    full_matches = lookup_join(
        partial_matches, right_items, ["order_number", "product_code2"], "left_semi"
    )
    return generate_matching_pairs(small_baskets).union(
        full_matches.select(output_columns)
    )


def product_pair_rules(
    spark: SparkSession, data_dir: str, *, min_orders: int = 5
) -> DataFrame:
    """Derive association rules for product pairs, with support, confidence and lift."""
    return mine_pair_rules(Baskets.read(spark, data_dir), min_orders)


def bought_together_partners(
    spark: SparkSession, data_dir: str, *, top: int = 5
) -> DataFrame:
    """List the most frequently co-purchased products for each product."""
    return get_top_copurchased_products(Baskets.read(spark, data_dir), top)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, *, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two or more products, one column per product in ascending order."""
    itemsets = mine_frequent_itemsets(
        Baskets.read(spark, data_dir), min_orders, max_size
    )
    return itemsets.selectExpr(
        *(f"get(products, {index}) AS product{index + 1}" for index in range(max_size)),
        "size(products) AS set_size",
        "order_count",
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, *, one_in: int = 10_000
) -> DataFrame:
    """Find heavy hitters: pairs that account for at least ``1 / one_in`` of all pair occurrences.

    The total is computed from basket sizes alone. A pair cannot be more frequent than either of
    its products, so only pairs of frequent products are counted. The threshold scales with data
    volume, which keeps the candidate set small. ``estimated_orders`` is an exact count.
    """
    baskets = Baskets.read(spark, data_dir)
    total_pairs = baskets.pair_total()
    min_orders = max((total_pairs + one_in - 1) // one_in, 1)
    return baskets.frequent_pairs(min_orders).selectExpr(
        "product_code1",
        "product_code2",
        "pair_orders AS estimated_orders",
        f"{total_pairs}L AS total_pairs",
    )
