"""Predefined business reports that run against a data lake or an archive."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers, orders, sales, star, stock
from tillhouse.analytics.baskets import Baskets
from tillhouse.analytics.identity import build_identity_clusters
from tillhouse.plans.gold import register_gold
from tillhouse.plans.shop import Shop, Source, open_shop
from tillhouse.plans.silver import ORDERS
from tillhouse.sources.scratch import materialize


def star_revenue_by_category_month(spark: SparkSession, source: Source) -> DataFrame:
    """Register the stored star schema tables and query revenue and order counts by category and month."""
    tables = ("fact_sales", "dim_customers", "dim_products")
    lake = open_shop(spark, source).stored(tables)
    register_gold(spark, lake.gold, tables=tables, table_format=lake.table_format)
    return sales.compute_revenue_by_category_month(spark)


def fact_sales_net(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales fact with orders and line items deduplicated and subsequently canceled orders removed."""
    shop = open_shop(spark, source)
    return star.build_net_sales(shop["orders"], shop["order_items"])


def fact_sales_as_listed(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales with the product category and list price as of the order date, or a reason code if missing."""
    shop = open_shop(spark, source)
    fact_table = shop.stored(["fact_sales"]).table(spark, "fact_sales")
    return star.join_products_as_of_order_date(fact_table.read(), shop["products"])


def dim_customers_with_inferred(spark: SparkSession, source: Source) -> DataFrame:
    """Return the customer dimension with inferred members for buyers whose records are rejected or late-arriving."""
    shop = open_shop(spark, source)
    return star.with_inferred_members(
        shop["dim_customers"], shop["fact_sales"], "customer_id"
    )


def sales_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return dashboard totals for every combination of category, month and order status."""
    shop = open_shop(spark, source)
    return sales.cube(
        shop["fact_sales"], shop["dim_products"], shop["order_items_cleaned"]
    )


def daily_sales_trend(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Return gap-filled daily revenue with trailing 7-day and month-to-date totals."""
    shop = open_shop(spark, source, run_date)
    return sales.compute_daily_trend(shop["fact_sales"], shop.run_date)


def top_products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten products by revenue for each category and month."""
    shop = open_shop(spark, source)
    return sales.get_top_products(shop["fact_sales"], shop["dim_products"])


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return sales.assign_abc_classes(open_shop(spark, source)["fact_sales"])


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the approximate median and upper percentiles of order value per month."""
    return sales.compute_order_value_quantiles(open_shop(spark, source)["fact_sales"])


def order_status_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly order counts by latest status, with the cancellation rate."""
    return orders.compute_status_mix(open_shop(spark, source)["orders"])


def order_lifecycle(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Return each order's status transition dates and days in its current status, to identify stalled orders."""
    shop = open_shop(spark, source, run_date)
    return orders.compute_order_lifecycle(shop["orders"], shop.run_date)


def customer_value_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return lifetime orders, revenue and top product per customer."""
    shop = open_shop(spark, source)
    return customers.summarize_customer_value(shop["fact_sales"], shop["dim_customers"])


def customer_rfm_scores(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value."""
    shop = open_shop(spark, source, run_date)
    return customers.compute_rfm_scores(shop["fact_sales"], shop.run_date)


def cohort_retention(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Return monthly retention for cohorts defined by first purchase month."""
    shop = open_shop(spark, source, run_date)
    return customers.compute_cohort_retention(shop["fact_sales"], shop.run_date)


def approx_distinct_buyers(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Materialize daily HLL sketches and merge them to estimate distinct buyers over longer periods."""
    shop = open_shop(spark, source, run_date)
    sketches = customers.build_daily_buyer_sketches(shop["fact_sales"], shop.run_date)
    return customers.estimate_distinct_buyers(materialize(sketches, "daily-buyers"))


def customer_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster customer IDs that belong to the same person."""
    return build_identity_clusters(open_shop(spark, source)["dim_customers"])


def basket_product_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of products that are bought together, with confidence and lift."""
    return _build_baskets(open_shop(spark, source)).product_pairs()


def frequent_product_sets(spark: SparkSession, source: Source) -> DataFrame:
    """Return frequent itemsets of any size for products ordered together."""
    return _build_baskets(open_shop(spark, source)).frequent_sets()


def inventory_running_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stock ledger: each product's running balance after each movement timestamp."""
    return stock.compute_running_balance(open_shop(spark, source)["inventory_cleaned"])


def inventory_weekly_position(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Return stock per product and week, carrying balances forward through weeks with no movements."""
    shop = open_shop(spark, source, run_date)
    return stock.compute_weekly_position(shop["inventory_cleaned"], shop.run_date)


def stockout_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods in which a product's recorded stock balance was zero or negative."""
    return stock.find_stockout_periods(open_shop(spark, source)["inventory_cleaned"])


def stock_cover(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Return stock value and days of cover per product."""
    shop = open_shop(spark, source, run_date)
    return stock.stock_cover(
        shop["dim_products"],
        shop["current_inventory"],
        shop["fact_sales"],
        shop.run_date,
    )


def stock_sales_reconciliation(
    spark: SparkSession, source: Source, run_date: str | None = None
) -> DataFrame:
    """Reconcile stock outflows with net units sold per product and week, including the cumulative difference."""
    shop = open_shop(spark, source, run_date)
    net_sales = star.build_net_sales(shop["orders"], shop["order_items"])
    return stock.reconcile_outflows_with_sales(
        shop["inventory_updates"], net_sales, shop.run_date
    )


def _build_baskets(shop: Shop) -> Baskets:
    return Baskets.of(ORDERS.eligible(shop["orders"]), shop["order_items_cleaned"])
