"""Load the incremental tables from a lake's bronze layer."""

from pyspark.sql import SparkSession

from tillhouse.dates import Dates, normalize_dates
from tillhouse.incremental.batches import IncrementalTable
from tillhouse.incremental.history import ProductHistory
from tillhouse.incremental.sales import GrowingSales
from tillhouse.incremental.stock import StockTotals
from tillhouse.incremental.upserts import (
    CurrentOrders,
    CustomerDimension,
    ProductDimension,
)
from tillhouse.plans.daily import Lake

# Maps each table name to its class and its bronze source tables.
INCREMENTAL_TABLES = {
    "dim_customers": (CustomerDimension, ["customers"]),
    "dim_products": (ProductDimension, ["products"]),
    "product_history": (ProductHistory, ["products"]),
    "current_orders": (CurrentOrders, ["orders"]),
    "fact_sales": (GrowingSales, ["orders", "order_items"]),
    "current_inventory": (StockTotals, ["inventory_updates"]),
}


def open_incremental(spark: SparkSession, lake: Lake, name: str) -> IncrementalTable:
    """Open the named incremental table using the lake's table format."""
    table_cls, _ = INCREMENTAL_TABLES[name]
    return table_cls(spark, f"{lake.incremental}/{name}", lake.table_format)


def merge_deliveries(
    spark: SparkSession, lake: Lake, name: str, dates: Dates
) -> IncrementalTable:
    """Merge the bronze partitions for `dates` into the named table as one batch, and return the table."""
    _, sources = INCREMENTAL_TABLES[name]
    table, dates = open_incremental(spark, lake, name), normalize_dates(dates)
    table.apply(*(lake.table(spark, source).read(dates) for source in sources))
    return table
