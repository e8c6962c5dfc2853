"""Predefined data quality reports over a lake or an archive."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.joins import union_with_label
from tillhouse.plans.shop import Source, open_shop
from tillhouse.quality import deliveries, profile, sales
from tillhouse.schemas import (
    BRONZE_SCHEMAS,
    GOLD_SCHEMAS,
    RAW_SCHEMAS,
    SILVER_SCHEMAS,
    id_column,
)


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of every table in each layer."""
    shop = open_shop(spark, source)

    def count_rows(tables: Iterable[str]) -> DataFrame:
        return union_with_label(
            {table: shop[table].selectExpr("count(*) AS row_count") for table in tables}
        )

    return union_with_label(
        {
            "bronze": count_rows(BRONZE_SCHEMAS),
            "silver": count_rows(SILVER_SCHEMAS),
            "gold": count_rows(GOLD_SCHEMAS),
        },
        label="layer",
    )


def dq_rule_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each quality rule per table and delivery."""
    shop = open_shop(spark, source)
    return union_with_label(
        {
            table: deliveries.count_rule_violations(shop[table], rules)
            for table, rules in deliveries.RULES.items()
        }
    )


def dq_rule_anomalies(spark: SparkSession, source: Source) -> DataFrame:
    """Flag deliveries whose violation rate for a quality rule is far above that of prior deliveries."""
    shop = open_shop(spark, source)
    counts_by_table = {
        table: deliveries.count_rule_violations(shop[table], rules)
        for table, rules in deliveries.RULES.items()
    }
    return union_with_label(
        {
            table: deliveries.detect_rule_anomalies(counts_df)
            for table, counts_df in counts_by_table.items()
        }
    )


def dq_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Report keys that were delivered more than once, and whether their rows conflict."""
    shop = open_shop(spark, source)
    keyed_tables = ("customers", "products", "orders", "inventory_updates")
    return union_with_label(
        {
            table: deliveries.find_duplicate_keys(shop[table], id_column(table))
            for table in keyed_tables
        }
    )


def dq_arrival_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Report arrival lag for orders and inventory updates, including late and future-dated rows."""
    shop = open_shop(spark, source)
    event_time_cols = {"orders": "order_date", "inventory_updates": "timestamp"}
    return union_with_label(
        {
            table: deliveries.compute_arrival_lag(shop[table], time_col)
            for table, time_col in event_time_cols.items()
        }
    )


def dq_delivery_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Report missing deliveries and staleness per table and day."""
    shop = open_shop(spark, source)
    return deliveries.build_delivery_calendar(
        {table: shop[table] for table in RAW_SCHEMAS}
    )


def dq_orphan_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cleaned order items that are missing from the fact table, with the cause."""
    shop = open_shop(spark, source)
    return sales.find_orphan_items(shop["order_items_cleaned"], shop["orders"])


def dq_fact_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the orders that join fan-out duplicates in the fact table."""
    shop = open_shop(spark, source)
    return sales.detect_fact_fanout(shop["orders_cleaned"], shop["order_items_cleaned"])


def dq_missing_dimensions(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer and product keys in the fact table that have no dimension row, with the affected revenue."""
    shop = open_shop(spark, source)
    foreign_keys = {
        "customer": sales.ForeignKey(
            "customer_id", shop["dim_customers"], shop["customers"]
        ),
        "product": sales.ForeignKey(
            "product_id", shop["dim_products"], shop["products"]
        ),
    }
    return sales.find_missing_dimension_keys(shop["fact_sales"], foreign_keys)


def dq_revenue_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each delivery's line totals with the revenue in the fact table."""
    shop = open_shop(spark, source)
    return sales.reconcile_revenue(shop["order_items"], shop["orders_cleaned"])


def dq_price_against_catalog(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order items sold below, above or without a list price, per product."""
    shop = open_shop(spark, source)
    return sales.compare_prices_to_catalog(
        shop["order_items_cleaned"], shop["products_cleaned"]
    )


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count, max string length and approximate distinct count of every source column."""
    shop = open_shop(spark, source)
    return union_with_label(
        {
            table: profile.profile_columns(shop[table].select(*schema.names))
            for table, schema in RAW_SCHEMAS.items()
        }
    )


def approx_hot_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product and customer keys that account for at least 1% of a table's rows."""
    shop = open_shop(spark, source)
    join_keys = {
        "order_items": "product_id",
        "orders": "customer_id",
        "inventory_updates": "product_id",
    }
    return union_with_label(
        {
            table: profile.find_hot_keys(shop[table], key)
            for table, key in join_keys.items()
        }
    )
