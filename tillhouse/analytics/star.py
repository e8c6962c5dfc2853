"""Variants of the star schema tables that correct issues found by the data quality reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, last, lit, when

from tillhouse.functions.times import to_calendar_date, date_literal
from tillhouse.operators.dedupe import first_per_key, latest_per_key
from tillhouse.operators.joins import as_of_join, skew_join
from tillhouse.plans.rules import HAS_CATEGORY, POSITIVE_PRICE, Rule, passes_all_rules
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.schemas import SALE_SCHEMA


def build_net_sales(bronze_orders: DataFrame, bronze_items: DataFrame) -> DataFrame:
    """Build a deduplicated sales fact that excludes canceled orders.

    The gold fact duplicates line items of resent orders, retains orders that were later canceled and double-counts
    rows written twice by a retried load. This version uses each order's latest record and deduplicates line items.
    """
    valid_orders = ORDERS.repair(
        ORDERS.eligible(latest_per_key(bronze_orders, "order_id"))
    )
    items = ORDER_ITEMS.clean(bronze_items.distinct())
    return skew_join(
        items, valid_orders.drop("ingest_date"), ["order_id"], like=bronze_items
    ).select(*SALE_SCHEMA.names)


def join_products_as_of_order_date(
    sales: DataFrame, bronze_products: DataFrame
) -> DataFrame:
    """Enrich sales with the product category and list price as of the order date, or a reason code if missing.

    The dimension only holds current values, so joining to it restates history when a price or category changes.
    `listed_on` is the product's latest ingest date on or before the order date. Price and category are forward-filled
    independently from their last valid values, so a product record missing one still supplies the other.
    """
    product_window = Window.partitionBy("product_id").orderBy("ingest_date")

    def forward_fill_valid(column: str, rule: Rule) -> Column:
        return last(when(passes_all_rules([rule]), col(column)), ignorenulls=True).over(
            product_window
        )

    versions = first_per_key(
        bronze_products, ["product_id", "ingest_date"], ["line_no"]
    ).select(
        "product_id",
        to_calendar_date("ingest_date").alias("order_date"),
        to_calendar_date("ingest_date").alias("listed_on"),
        forward_fill_valid("category", HAS_CATEGORY).alias("category"),
        forward_fill_valid("price", POSITIVE_PRICE).alias("list_price"),
    )
    # Add a sentinel version at the minimum date to distinguish products not yet listed from those never listed.
    sentinels = bronze_products.select(
        "product_id", date_literal("0001-01-01").alias("order_date")
    ).distinct()
    versions = versions.unionByName(sentinels, allowMissingColumns=True).withColumn(
        "is_known", lit(True)
    )
    unmatched_reason = (
        when(isnull("product_id"), "no_product_id")
        .when(isnull("order_date"), "no_order_date")
        .when(isnull("is_known"), "never_listed")
        .when(isnull("listed_on"), "not_yet_listed")
    )
    return as_of_join(sales, versions, "product_id", "order_date").select(
        *SALE_SCHEMA.names,
        "category",
        "list_price",
        "listed_on",
        unmatched_reason.when(isnull("category"), "listed_without_category").alias(
            "no_category_reason"
        ),
        unmatched_reason.when(isnull("list_price"), "listed_without_price").alias(
            "no_price_reason"
        ),
    )


def with_inferred_members(
    dimension: DataFrame, fact: DataFrame, join_key: str
) -> DataFrame:
    """Add an inferred member with null attributes for each fact key not in the dimension, so joins retain its rows."""
    members = dimension.withColumn("is_inferred", lit(False))
    fact_keys = fact.select(join_key).dropna().distinct()
    return members.join(fact_keys, join_key, "full").fillna({"is_inferred": True})
