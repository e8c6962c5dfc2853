"""Data quality checks on the sales fact: orphan items, join fan-out, missing dimension keys and price mismatches."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from tillhouse.functions.money import from_cents, line_cents, to_cents
from tillhouse.operators.joins import as_of_join, skew_join, union_all
from tillhouse.plans.rules import passes_all_rules
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS
from tillhouse.sources.scratch import materialize


def find_orphan_items(items_df: DataFrame, bronze_orders_df: DataFrame) -> DataFrame:
    """Return the silver items dropped by the fact's inner join because their order was filtered out or is missing."""
    orders_df = bronze_orders_df.groupBy("order_id").agg(
        count_if(passes_all_rules(ORDERS.before)).alias("kept_rows")
    )
    cause = when(isnull("kept_rows"), "order_missing").when(
        col("kept_rows") == 0, "order_filtered"
    )
    return (
        skew_join(items_df, orders_df, ["order_id"], "left")
        .select(
            "order_id",
            "product_id",
            "quantity",
            "total_price",
            "ingest_date",
            cause.alias("cause"),
        )
        .filter(isnotnull("cause"))
    )


def detect_fact_fanout(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return the silver orders present on multiple ingest dates, with the excess fact rows and revenue they cause."""
    duplicate_orders_df = (
        orders_df.groupBy("order_id")
        .agg(
            count("*").alias("delivery_count"),
            min_by("status", "ingest_date").alias("first_status"),
            max_by("status", "ingest_date").alias("last_status"),
        )
        .filter("delivery_count > 1")
    )
    totals_df = items_df.groupBy("order_id").agg(
        count("*").alias("items"), F.sum(line_cents()).alias("cents")
    )
    duplicate_count = col("delivery_count") - 1
    item_rows = zeroifnull("items")
    return duplicate_orders_df.join(totals_df, "order_id", "left").select(
        *duplicate_orders_df.columns,
        item_rows.alias("item_rows"),
        (duplicate_count * item_rows).alias("excess_rows"),
        from_cents(duplicate_count * col("cents")).alias("excess_revenue"),
    )


class ForeignKey(NamedTuple):
    """A fact table column, the dimension it references, and that dimension's bronze source rows."""

    key: str
    dimension: DataFrame
    delivered: DataFrame


def find_missing_dimension_keys(
    sales_df: DataFrame, foreign_keys: Mapping[str, ForeignKey]
) -> DataFrame:
    """Find all foreign keys with no dimension row in one pass, classified as null, rejected or never delivered."""
    join_keys = ["dimension", "missing_id"]
    fk_cols = [col(fk.key).alias(name) for name, fk in foreign_keys.items()]
    totals_df = (
        sales_df.select(line_cents().alias("cents"), *fk_cols)
        .unpivot("cents", list(foreign_keys), *join_keys)
        .groupBy(*join_keys)
        .agg(count("*").alias("fact_rows"), from_cents(F.sum("cents")).alias("revenue"))
    )
    all_keys_df = union_all(
        df.select(
            lit(name).alias("dimension"),
            col(key).alias("missing_id"),
            lit(in_dimension).alias("kept"),
        )
        for name, (key, dimension_df, bronze_df) in foreign_keys.items()
        for df, in_dimension in ((dimension_df, True), (bronze_df, False))
    )
    known_keys_df = all_keys_df.groupBy(*join_keys).agg(bool_or("kept").alias("kept"))
    cause = (
        when(isnull("missing_id"), "null_id")
        .when(isnull("kept"), "never_delivered")
        .otherwise("rejected")
    )
    return (
        totals_df.join(known_keys_df, join_keys, "left")
        .filter("kept IS NOT TRUE")
        .select(*join_keys, cause.alias("cause"), "fact_rows", "revenue")
    )


def reconcile_revenue(bronze_items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Reconcile revenue per delivery of order items: delivered - rejected + recompute - orphan + fanout = fact."""
    is_valid = passes_all_rules(ORDER_ITEMS.before)
    source_cents = zeroifnull(to_cents("total_price"))
    order_totals_df = bronze_items_df.groupBy("order_id", "ingest_date").agg(
        F.sum(source_cents).alias("stated"),
        F.sum(when(is_valid, source_cents).otherwise(0)).alias("stated_valid"),
        F.sum(when(is_valid, line_cents()).otherwise(0)).alias("value"),
    )
    match_count = zeroifnull("count")
    recomputed_cents = col("value")
    amounts = {
        "delivered_amount": col("stated"),
        "rejected_amount": col("stated") - col("stated_valid"),
        "recompute_amount": recomputed_cents - col("stated_valid"),
        "orphan_amount": when(match_count == 0, recomputed_cents),
        "fanout_amount": when(match_count > 1, recomputed_cents * (match_count - 1)),
        "fact_amount": recomputed_cents * match_count,
    }
    return (
        order_totals_df.join(orders_df.groupBy("order_id").count(), "order_id", "left")
        .groupBy("ingest_date")
        .agg(*(from_cents(F.sum(cents)).alias(name) for name, cents in amounts.items()))
    )


def compare_prices_to_catalog(items_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compare silver order item prices with the list price as of their ingest date, aggregated per product."""
    prices_paid_df = items_df.groupBy(
        "product_id", "ingest_date", to_cents("unit_price").alias("paid")
    ).agg(count("*").alias("lines"), F.sum("quantity").alias("units"))
    list_prices_df = products_df.select(
        "product_id", "ingest_date", to_cents("price").alias("listed")
    )
    price_diff = col("paid") - col("listed")
    conditions = {
        "unlisted_rows": price_diff.isNull(),
        "below_rows": price_diff < 0,
        "above_rows": price_diff > 0,
    }
    return (
        as_of_join(
            materialize(prices_paid_df, "prices-paid"),
            list_prices_df,
            "product_id",
            "ingest_date",
        )
        .groupBy("product_id")
        .agg(
            F.sum("lines").alias("item_rows"),
            *(
                F.sum(when(condition, col("lines")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            from_cents(F.sum(col("units") * price_diff)).alias("price_gap"),
        )
    )
