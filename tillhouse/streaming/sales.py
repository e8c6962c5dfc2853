"""Streaming loads for the star schema: the sales fact, the product dimension and running revenue per category."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.money import from_cents, line_cents
from tillhouse.incremental.sales import GrowingSales
from tillhouse.incremental.upserts import ProductDimension
from tillhouse.plans.silver import ORDER_ITEMS
from tillhouse.schemas import BIGINT, TEXT, columns
from tillhouse.sources.versions import VersionedSnapshotTable
from tillhouse.streaming.runner import write_stream_to_table

CATEGORY_TOTAL_SCHEMA = columns(
    ingest_date=TEXT, category=TEXT, item_rows=BIGINT, units=BIGINT, cents=BIGINT
)


def stream_sales_fact(orders: DataFrame, items: DataFrame, sales: GrowingSales) -> None:
    """Join bronze order and item streams. Either side may arrive first, but batches must contain complete deliveries.

    Unmatched rows are buffered in the sales fact's own tables. Spark's stream-stream join would keep all rows of a
    hot order key in one task's state, and could not be chained after deduplicating orders to their earliest record.
    """

    def process_batch(batch_df: DataFrame, version: int) -> None:
        join_inputs = batch_df.filter("is_order").select(
            *orders.columns
        ), batch_df.filter("NOT is_order").select(*items.columns)
        sales.apply(*join_inputs, version)

    tagged_orders = orders.withColumn("is_order", lit(True))
    tagged_items = items.withColumn("is_order", lit(False))
    write_stream_to_table(
        sales.table,
        tagged_orders.unionByName(tagged_items, allowMissingColumns=True),
        process_batch,
    )


def stream_product_dimension(products: DataFrame, dimension: ProductDimension) -> None:
    """Upsert a stream of complete catalogue deliveries, which may arrive out of order."""
    write_stream_to_table(dimension.table, products, dimension.apply)


@dataclass(frozen=True)
class CategoryRevenue:
    """Running totals of order items by ingest date and product category, regardless of order status."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> VersionedSnapshotTable:
        """The table of running totals, with revenue in cents."""
        return VersionedSnapshotTable(self.spark, self.path, CATEGORY_TOTAL_SCHEMA)

    def follow(self, items: DataFrame, products: DataFrame) -> None:
        """Add a stream of bronze items to the totals. Products missing from the dimension get a null category.

        Items are pre-aggregated before the join, so a hot product key contributes only one row per ingest date.
        """
        sum_exprs = [
            F.sum(name).alias(name) for name in ("item_rows", "units", "cents")
        ]

        def update_totals(batch_df: DataFrame, version: int) -> None:
            product_totals = batch_df.groupBy("ingest_date", "product_id").agg(
                *sum_exprs
            )
            increments = product_totals.join(
                products.select("product_id", "category"), "product_id", "left"
            ).drop("product_id")
            totals = (
                self.table.read()
                .unionByName(increments)
                .groupBy("ingest_date", "category")
                .agg(*sum_exprs)
            )
            self.table.publish(totals, version)

        measures = {
            "item_rows": lit(1),
            "units": col("quantity"),
            "cents": line_cents(),
        }
        line_items = (
            ORDER_ITEMS.eligible(items)
            .withColumns(measures)
            .select("ingest_date", "product_id", *measures)
        )
        write_stream_to_table(self.table, line_items, update_totals)

    def read(self) -> DataFrame:
        """Return the current totals, with revenue converted from cents."""
        return (
            self.table.read().withColumn("revenue", from_cents("cents")).drop("cents")
        )
