"""Bitmask encoding for baskets that are too large to expand into pairs.

The pair count is quadratic in basket size. For the largest baskets, each product instead gets a
membership bitmask, and the bit count of two ANDed masks gives the number of these baskets a pair
shares. Products with equal masks are interchangeable, so all-pairs queries run on distinct masks.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, explode, expr, lit
from pyspark.sql.types import StructType

from starload import limits
from starload.operators.ordering import top_n_per_group
from starload.runtime import materialize
from starload.schemas import BIGINT, INT, columns
from starload.sources.literals import literal_dataframe

# Caps the number of distinct masks at 1,023. Any other large baskets use tiled pair generation.
MAX_OVERSIZED_BASKETS = 10


@dataclass(frozen=True)
class OversizedBaskets:
    """The order numbers of oversized baskets and a membership ``mask`` for each product in them."""

    orders: tuple[int, ...]
    masks: DataFrame

    @classmethod
    def among(cls, items: DataFrame, max_baskets: int) -> Self | None:
        """Select the largest baskets that exceed the per-task pair generation limit, if any."""
        sizes = items.groupBy("order_number").count()
        oversized = sizes.filter(
            col("count") > limits.get_max_pair_rows(items.sparkSession)
        )
        largest_baskets = oversized.orderBy(desc("count"), "order_number").take(
            min(max_baskets, MAX_OVERSIZED_BASKETS)
        )
        orders = tuple(basket.order_number for basket in largest_baskets)
        if not orders:
            return None
        map_entries = ", ".join(
            f"{order}L, {1 << index}" for index, order in enumerate(orders)
        )
        mask = expr(f"bit_or(map({map_entries})[order_number]) AS mask")
        oversized_items = items.filter(col("order_number").isin(*orders))
        return cls(
            orders, materialize(oversized_items.groupBy("product_code").agg(mask))
        )

    def members(self) -> DataFrame:
        """Return one row per basket and ``product_code``; ``giant`` is the 0-based basket index."""
        basket_index = explode(lit(list(range(len(self.orders)))))
        memberships = self.masks.withColumn("giant", basket_index).filter(
            "getbit(mask, giant) = 1"
        )
        return memberships.drop("mask")

    def connections(self) -> DataFrame:
        """Return each product's ``partner_count`` and total edge ``weight`` in these baskets."""
        mask_counts = dict(self.masks.groupBy("mask").count().collect())
        mask_rows = []
        for mask in mask_counts:
            other_counts = {**mask_counts, mask: mask_counts[mask] - 1}
            partner_count = sum(
                count for other, count in other_counts.items() if mask & other
            )
            weight = sum(
                count * (mask & other).bit_count()
                for other, count in other_counts.items()
            )
            mask_rows.append((mask, partner_count, weight))
        return self._for_products(
            mask_rows, columns(mask=INT, partner_count=BIGINT, weight=BIGINT)
        )

    def best_partners(self, top_n: int) -> DataFrame:
        """Return a superset of each product's ``top_n`` partners, counting only these baskets.

        Ties are broken by ascending product code. Products with the same mask always tie, so only
        the ``top_n`` smallest codes per mask are candidates, plus one to allow for a self-match.
        """
        top_per_mask = top_n_per_group(
            self.masks, ["mask"], ["product_code"], top_n + 1, "place"
        )
        candidates = top_per_mask.select("product_code", "mask").collect()
        mask_rows = []
        for mask in {mask for _, mask in candidates}:
            ranked = sorted(
                (-(mask & other).bit_count(), code) for code, other in candidates
            )
            mask_rows += [
                (mask, code, -neg_count)
                for neg_count, code in ranked[: top_n + 1]
                if neg_count
            ]
        schema = columns(mask=INT, partner_code=BIGINT, pair_orders=BIGINT)
        return self._for_products(mask_rows, schema).filter(
            "partner_code <> product_code"
        )

    def _for_products(self, mask_rows: list[tuple], schema: StructType) -> DataFrame:
        mask_lookup = literal_dataframe(self.masks.sparkSession, mask_rows, schema)
        return self.masks.join(broadcast(mask_lookup), "mask").drop("mask")
