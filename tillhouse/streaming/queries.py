"""Queries that replay a shop's archive through the streaming jobs, resuming from a checkpoint after each period."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tillhouse.incremental.sales import GrowingSales
from tillhouse.incremental.upserts import ProductDimension
from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import open_bronze
from tillhouse.plans.shop import MONTH_END, QUARTER_END, Archive, create_scratch_lake
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources import archive
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.streaming.ingest import ingest_new_files
from tillhouse.streaming.orders import DeduplicatedOrders, HourlyOrders
from tillhouse.streaming.runner import Inbox
from tillhouse.streaming.sales import (
    CategoryRevenue,
    stream_product_dimension,
    stream_sales_fact,
)
from tillhouse.streaming.stock import CurrentStock, StockAlerts

MAX_DAYS_BETWEEN_ORDER_AND_ITEM = 31
# Micro-batch size limit for running totals processing a backlog. Other streams require complete deliveries.
MAX_BATCH_BYTES = 64 << 30


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest earlier dates, then the latest, then rerun with no new files; count loaded and quarantined rows per file."""
    lake = create_scratch_lake(spark)
    lines = archive.read_landing_lines(spark, data_dir)
    is_latest = col("ingest_date") == lines.agg(F.max("ingest_date")).first()[0]
    for new_lines in (lines.filter(~is_latest), lines.filter(is_latest)):
        archive.unpack_lines(new_lines, lake.raw)
        ingest_new_files(spark, lake.raw, lake.bronze)
    ingest_new_files(spark, lake.raw, lake.bronze)

    def count_rows_per_file(table_name: str) -> DataFrame:
        bronze = open_bronze(spark, lake.bronze, table_name)
        ingested_rows = union_all(
            table.read(table.dates()).select(
                "ingest_date", lit(table is bronze.rows).alias("loaded")
            )
            for table in (bronze.rows, bronze.quarantine)
        )
        return ingested_rows.groupBy(
            "ingest_date", lit(table_name).alias("table_name")
        ).agg(
            count_if("loaded").alias("rows_loaded"),
            count_if(~col("loaded")).alias("rows_quarantined"),
        )

    return union_all(map(count_rows_per_file, RAW_SCHEMAS))


def stream_silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned orders, keeping the first occurrence of each order ID."""
    orders = DeduplicatedOrders(spark, new_scratch_path(spark, "orders"))
    for landing_zone in _replay_archive(spark, data_dir, "orders"):
        orders.follow(landing_zone.stream("orders"))
    return orders.table.read()


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time order rows by event-time hour and status."""
    hourly_orders = HourlyOrders(spark, new_scratch_path(spark, "hourly_orders"))
    for landing_zone in _replay_archive(spark, data_dir, "orders"):
        hourly_orders.follow(landing_zone.stream("orders"))
    return hourly_orders.counts.read()


def stream_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose order and line item were ingested at most 31 days apart."""
    sales = GrowingSales(
        spark,
        new_scratch_path(spark, "sales"),
        max_days_apart=MAX_DAYS_BETWEEN_ORDER_AND_ITEM,
    )
    for landing_zone in _replay_archive(spark, data_dir, "orders", "order_items"):
        stream_sales_fact(
            landing_zone.stream("orders"), landing_zone.stream("order_items"), sales
        )
    return sales.read()


def stream_current_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock per product, aggregated from the stream of stock movements."""
    stock = CurrentStock(spark, new_scratch_path(spark, "current_inventory"))
    for landing_zone in _replay_archive(spark, data_dir, "inventory_updates"):
        stock.follow(landing_zone.stream("inventory_updates", MAX_BATCH_BYTES))
    return stock.table.read()


def stream_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension, upserted from the stream of catalogue deliveries."""
    dimension = ProductDimension(spark, new_scratch_path(spark, "dim_products"))
    for landing_zone in _replay_archive(spark, data_dir, "products"):
        stream_product_dimension(landing_zone.stream("products"), dimension)
    return dimension.read()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order item stream into row counts, units and revenue by ingest date and category."""
    products = materialize(Archive(spark, data_dir)["dim_products"], "dim_products")
    revenue = CategoryRevenue(spark, new_scratch_path(spark, "category_revenue"))
    for landing_zone in _replay_archive(spark, data_dir, "order_items"):
        revenue.follow(landing_zone.stream("order_items", MAX_BATCH_BYTES), products)
    return revenue.read()


def stream_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements that take a product into or out of stock, evaluated in arrival order."""
    stock_alerts = StockAlerts(spark, new_scratch_path(spark, "stock_alerts"))
    for landing_zone in _replay_archive(spark, data_dir, "inventory_updates"):
        stock_alerts.follow(landing_zone.stream("inventory_updates"))
    return stock_alerts.alerts.read()


def _replay_archive(
    spark: SparkSession, data_dir: str, *tables: str
) -> Iterator[Inbox]:
    """Write each archive period to the same landing zone, yielding the landing zone after each period."""
    landing_zone = Inbox(spark, new_scratch_path(spark, "inbox"))
    for period in Archive(spark, data_dir).periods(QUARTER_END, MONTH_END):
        run_concurrently(
            spark,
            lambda args: landing_zone.deliver(*args),
            [(table, period[table]) for table in tables],
        )
        yield landing_zone
