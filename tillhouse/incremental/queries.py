"""Predefined incremental loads of a shop's archive, with one batch per period and a retry of the last batch."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.history import ProductHistory, diff_snapshots
from tillhouse.incremental.sales import GrowingSales
from tillhouse.incremental.stock import StockTotals
from tillhouse.incremental.upserts import CurrentOrders, CustomerDimension
from tillhouse.plans.shop import MONTH_END, QUARTER_END, Archive
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.versions import VersionedSnapshotTable


def dim_customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension by upserting out-of-order batches."""
    dimension = CustomerDimension(spark, new_scratch_path(spark, "dim_customers"))
    for batch in _split_with_late_batch(Archive(spark, data_dir)):
        dimension.apply(batch["customers"])
    return dimension.read()


def orders_latest_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active orders after merging out-of-order inserts, completions and cancellations."""
    orders = CurrentOrders(spark, new_scratch_path(spark, "current_orders"))
    for batch in _split_with_late_batch(Archive(spark, data_dir)):
        orders.apply(batch["orders"])
    return orders.read()


def fact_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table incrementally from out-of-order batches."""
    sales = GrowingSales(spark, new_scratch_path(spark, "sales"))
    for batch in _split_with_late_batch(Archive(spark, data_dir)):
        sales.apply(batch["orders"], batch["order_items"])
    return sales.read()


def current_inventory_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock per product incrementally, counting each update exactly once."""
    stock = StockTotals(spark, new_scratch_path(spark, "current_inventory"))
    batches = Archive(spark, data_dir).periods(QUARTER_END, MONTH_END)
    for batch in (*batches, batches[-1]):
        stock.apply(batch["inventory_updates"])
    return stock.read()


def dim_products_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product history from the closed months, then merge in the open month."""
    history = ProductHistory(spark, new_scratch_path(spark, "product_history"))
    closed_months, open_month = Archive(spark, data_dir).periods(MONTH_END)
    for batch in (closed_months, open_month, open_month):
        history.apply(batch["products"])
    return history.read()


def gold_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish month-end and current snapshots of the customer dimension, and return their diff."""
    dimension = VersionedSnapshotTable(
        spark, new_scratch_path(spark, "dim_customers"), RAW_SCHEMAS["customers"]
    )
    month_end_version = dimension.publish(
        Archive(spark, data_dir, through=MONTH_END)["dim_customers"]
    )
    dimension.publish(Archive(spark, data_dir)["dim_customers"])
    key, *compare_columns = dimension.schema.names
    return diff_snapshots(
        dimension.read_version(month_end_version),
        dimension.read(),
        key,
        compare_columns,
    ).selectExpr(
        key,
        "change_type",
        "changed_columns",
        "old.email AS old_email",
        "new.email AS new_email",
        "old.address AS old_address",
        "new.address AS new_address",
    )


def _split_with_late_batch(archive: Archive) -> list[Archive]:
    first_quarter, late_batch, open_month = archive.periods(QUARTER_END, MONTH_END)
    return [first_quarter, open_month, late_batch, late_batch]
