"""Basket construction and exact product co-occurrence counts.

A basket is the set of distinct products in one order.
"""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starload import limits
from starload.baskets.giants import MAX_OVERSIZED_BASKETS, OversizedBaskets
from starload.operators.lookup import lookup_join, measure_bytes
from starload.operators.pairs import generate_pairs
from starload.runtime import repartition_by_row_count, materialize
from starload.sources.inputs import read_input


@dataclass(frozen=True)
class Baskets:
    """Basket ``items``, one row per order and product, with size statistics.

    ``count`` is the number of baskets and ``largest`` is an upper bound on basket size.
    ``work_rows`` estimates item rows plus pair rows and is used only for partition sizing.
    """

    items: DataFrame
    count: int
    largest: int
    work_rows: int = 0

    @classmethod
    def of(cls, lines: DataFrame) -> Self:
        """Build baskets from order lines, dropping duplicates and rows with null keys."""
        valid_lines = lines.select("order_number", "product_code").dropna()
        # An order's lines are co-located in staging, so counting there shuffles far fewer rows.
        sizes = valid_lines.groupBy("order_number").agg(F.count("*").alias("n"))
        partner_count_sql = (
            f"least(n - 1, {limits.get_max_pair_rows(lines.sparkSession)})"
        )
        agg_exprs = (
            "count(*)",
            "max(n)",
            "sum(n)",
            f"sum(n * {partner_count_sql} div 2)",
        )
        basket_count, max_basket_size, line_count, pair_count = sizes.selectExpr(
            *(f"zeroifnull({expr})" for expr in agg_exprs)
        ).first()
        items = materialize(
            repartition_by_row_count(
                valid_lines, line_count, *valid_lines.columns
            ).distinct()
        )
        return cls(items, basket_count, max_basket_size, line_count + pair_count)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build baskets from all staged orders."""
        return cls.of(read_input(spark, data_dir, "sales_order"))

    @property
    def are_all_small(self) -> bool:
        """Whether every basket is small enough to generate its pairs in a single task."""
        return self.largest <= limits.get_max_pair_rows(self.items.sparkSession)

    def pair_total(self) -> int:
        """Count the product pairs across all baskets using only the basket sizes."""
        sizes = self.items.groupBy("order_number").agg(F.count("*").alias("n"))
        return sizes.selectExpr("sum(n * (n - 1) div 2)").first()[0] or 0

    def giants(self, at_most: int = MAX_OVERSIZED_BASKETS) -> OversizedBaskets | None:
        """Return the oversized baskets to exclude from pair generation, if any."""
        return (
            None if self.are_all_small else OversizedBaskets.among(self.items, at_most)
        )

    def pairs_beside(self, oversized: OversizedBaskets | None) -> DataFrame:
        """Count co-occurrences for pairs found in at least one basket outside ``oversized``.

        ``product_code1`` is the smaller code. ``pair_orders`` counts all baskets containing both
        products, and ``giant_orders`` counts how many of those are in ``oversized``.
        """
        items = self.items
        if oversized:
            items = items.filter(~col("order_number").isin(*oversized.orders))
        max_basket_size = None if oversized else self.largest
        basket_pairs = generate_pairs(
            items,
            ["order_number"],
            "product_code",
            max_basket_size,
            work_rows=self.work_rows,
        )
        pair_counts = (
            repartition_by_row_count(
                basket_pairs, self.work_rows, "product_code1", "product_code2"
            )
            .groupBy("product_code1", "product_code2")
            .agg(F.count("*").alias("pair_orders"))
        )
        if not oversized:
            return pair_counts.withColumn("giant_orders", lit(0))
        pairs_with_masks = join_product_attributes(
            materialize(pair_counts), oversized.masks, "left"
        )
        oversized_count_sql = "coalesce(bit_count(mask1 & mask2), 0)"
        return pairs_with_masks.selectExpr(
            "product_code1",
            "product_code2",
            f"pair_orders + {oversized_count_sql} AS pair_orders",
            f"{oversized_count_sql} AS giant_orders",
        )

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return all pairs in at least ``min_orders`` baskets, with each product's basket count.

        Infrequent products are pruned before pair generation. Fewer than ``min_orders`` baskets
        are excluded as oversized, so every frequent pair still occurs in a remaining basket.
        """
        product_counts = self.items.groupBy("product_code").agg(
            F.count("*").alias("orders")
        )
        frequent_products = materialize(
            product_counts.filter(col("orders") >= min_orders)
        )
        items = lookup_join(
            self.items, frequent_products, ["product_code"], "left_semi"
        )
        pruned = replace(self, items=items)
        pairs = pruned.pairs_beside(pruned.giants(at_most=min_orders - 1)).drop(
            "giant_orders"
        )
        frequent_pairs = materialize(pairs.filter(col("pair_orders") >= min_orders))
        return join_product_attributes(frequent_pairs, frequent_products)


def join_product_attributes(
    pairs: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join product attributes to both sides of each pair, suffixing the columns with 1 and 2."""
    size_bytes = measure_bytes(products)
    joined = pairs
    for side in (1, 2):
        lookup_table = products.toDF(*(f"{name}{side}" for name in products.columns))
        joined = lookup_join(
            joined,
            lookup_table,
            [f"product_code{side}"],
            how,
            table_bytes=size_bytes,
            keys_like=pairs,
        )
    return joined


def symmetrize_pairs(pairs: DataFrame, *column_prefixes: str) -> DataFrame:
    """Emit each pair in both directions, swapping the columns suffixed 1 and 2 for each prefix."""
    pair_columns = [f"{name}{side}" for name in column_prefixes for side in (1, 2)]
    swapped_columns = [f"{name}{side}" for name in column_prefixes for side in (2, 1)]
    return pairs.selectExpr(
        *(name for name in pairs.columns if name not in pair_columns),
        f"stack(2, {', '.join(pair_columns + swapped_columns)}) AS ({', '.join(pair_columns)})",
    )
