"""Market basket analysis: find products that are frequently bought together."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, lit, size, try_divide

from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import skew_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class Baskets:
    """Distinct (order_id, product_id) rows for the selected orders, and the total basket count."""

    contents: DataFrame
    count: int

    @classmethod
    def of(cls, orders_df: DataFrame, items_df: DataFrame) -> Baskets:
        """Build baskets from the given orders' silver items, deduplicating line items and resent orders."""
        order_products_df = items_df.select("order_id", "product_id").dropna()
        matched_df = skew_join(
            order_products_df,
            orders_df.select("order_id").distinct(),
            ["order_id"],
            "left_semi",
        )
        contents_df = materialize(matched_df.distinct(), "baskets")
        return cls(contents_df, contents_df.select("order_id").distinct().count())

    def product_pairs(self, min_baskets: int = 3) -> DataFrame:
        """Return product pairs that appear in at least `min_baskets` baskets, with confidence and lift."""
        pairs_df = pair_counts_df = materialize(
            frequent_pairs(self.contents.toDF("group", "item"), min_baskets), "pairs"
        )
        product_counts_df = self.contents.groupBy("product_id").count()
        for side in ("a", "b"):
            pairs_df = skew_join(
                pairs_df,
                product_counts_df.toDF(side, f"count_{side}"),
                [side],
                like=pair_counts_df,
            )
        pair_count = col("pair_count").cast("double")
        count_a = col("count_a").cast("double")
        return pairs_df.select(
            col("a").alias("product_a"),
            col("b").alias("product_b"),
            "pair_count",
            "count_a",
            "count_b",
            (pair_count / count_a).alias("confidence"),
            (pair_count * self.count / (count_a * col("count_b"))).alias("lift"),
        )

    def frequent_sets(
        self, min_support: Fraction = Fraction(1, 1000), min_baskets: int = 5
    ) -> DataFrame:
        """Return frequent itemsets of any size that meet both `min_support` and `min_baskets`."""
        min_count = max(min_baskets, math.ceil(min_support * self.count))
        return frequent_itemsets(self.contents.toDF("group", "item"), min_count).select(
            array_join("items", ",").alias("product_set"),
            size("items").alias("set_size"),
            col("count").alias("basket_count"),
            try_divide("count", lit(self.count)).alias("support"),
        )
