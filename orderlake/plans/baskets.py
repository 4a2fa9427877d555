"""Market basket analysis. A basket is the set of distinct products in one order."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count_distinct, get, size

from orderlake.functions.money import ratio
from orderlake.operators.graph import pagerank
from orderlake.operators.itemsets import frequent_itemsets
from orderlake.operators.joins import lookup_join
from orderlake.workspace import materialize


@dataclass(frozen=True)
class Baskets:
    """Materialized basket contents shared by several reports."""

    contents: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Baskets":
        return cls(
            materialize(
                lines.select("order_id", "product_id")
                .distinct()
                .toDF("basket", "item"),
                "baskets",
            )
        )

    def pairs(self, min_orders: int = 3) -> DataFrame:
        """Return product pairs found in at least `min_orders` baskets, with confidence in both directions and lift."""
        order_counts = self.contents.groupBy("item").count()
        pairs = self._shared(min_orders).toDF("product_a", "product_b", "pair_orders")
        for side in "ab":
            pairs = lookup_join(
                pairs,
                order_counts.toDF(f"product_{side}", f"orders_{side}"),
                f"product_{side}",
            )
        orders_ab, orders_a, orders_b = (
            col(name).cast("double") for name in ("pair_orders", "orders_a", "orders_b")
        )
        return pairs.select(
            "product_a",
            "product_b",
            "pair_orders",
            "orders_a",
            "orders_b",
            ratio(orders_ab, orders_a).alias("confidence_a_to_b"),
            ratio(orders_ab, orders_b).alias("confidence_b_to_a"),
            ratio(orders_ab * self._count(), orders_a * orders_b).alias("lift"),
        )

    def bundles(self, min_orders: int = 10, max_size: int = 4) -> DataFrame:
        """Return itemsets of two to `max_size` products that appear in at least `min_orders` baskets."""
        return frequent_itemsets(self.contents, min_orders, max_size).select(
            array_join(col("items").cast("array<string>"), ",").alias("product_ids"),
            size("items").alias("set_size"),
            col("baskets").alias("order_count"),
            ratio(col("baskets"), self._count()).alias("support"),
        )

    def centrality(self, min_orders: int = 2, iterations: int = 20) -> DataFrame:
        """Compute the PageRank of every sold product, with edges weighted by basket co-occurrence count."""
        products = self.contents.select(col("item").alias("node")).distinct()
        return pagerank(products, self._shared(min_orders), iterations).toDF(
            "product_id", "neighbour_count", "score"
        )

    def _shared(self, min_orders: int) -> DataFrame:
        pairs = frequent_itemsets(self.contents, min_orders, max_size=2)
        return pairs.select(get("items", 0), get("items", 1), "baskets").toDF(
            "a", "b", "weight"
        )

    def _count(self) -> Column:
        return self.contents.select(count_distinct("basket")).scalar()
