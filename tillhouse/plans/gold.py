"""Silver to gold: rebuild the star schema from all ingest dates as a snapshot for the run date."""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.dates import checked_date
from tillhouse.functions.ids import pack_ids, unpack_ids
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.joins import skew_join
from tillhouse.plans.stage import StepCounts, RunReport, Step, run_stage
from tillhouse.schemas import PRODUCT_SCHEMA, RAW_SCHEMAS, SALE_SCHEMA
from tillhouse.sources.catalog import register_external, register_view
from tillhouse.sources.tables import OVERWRITE, Table, open_table


def fact_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Join silver order items to their orders, regardless of ingest date.

    An order present on two ingest dates duplicates its items; `quality.sales.detect_fact_fanout` reports these cases.
    """
    return skew_join(
        items.drop("ingest_date"), orders.drop("ingest_date"), ["order_id"]
    ).select(*SALE_SCHEMA.names)


def dim_customers(customers: DataFrame) -> DataFrame:
    """Return the latest valid record for each customer."""
    return latest_per_key(customers, "customer_id").select(
        *RAW_SCHEMAS["customers"].names
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Return the latest valid record for each product."""
    return latest_per_key(products, "product_id").select(*PRODUCT_SCHEMA.names)


def current_inventory(movements: DataFrame) -> DataFrame:
    """Sum inventory movements per product. The opening balance is zero, not the product catalogue's stock level."""
    return movements.groupBy("product_id").agg(
        F.sum("change").alias("stock_quantity"),
        F.max("timestamp").alias("last_updated"),
    )


class Model(NamedTuple):
    """A gold table's build function and its silver source tables. The function must also support packed IDs."""

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


MODELS = {
    "fact_sales": Model(fact_sales, ("orders_cleaned", "order_items_cleaned")),
    "dim_customers": Model(dim_customers, ("customers_cleaned",)),
    "dim_products": Model(dim_products, ("products_cleaned",)),
    "current_inventory": Model(current_inventory, ("inventory_cleaned",)),
}


def write_snapshot(table: Table, df: DataFrame, run_date: str) -> int:
    """Overwrite the table with `df`, setting `ingest_date` to the run date, and return the row count."""
    return table.write(
        df.withColumn("ingest_date", lit(run_date)), run_date, OVERWRITE
    )[run_date]


def run_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    run_date: str,
    *,
    delivered_by: str | None = None,
    tables: Iterable[str] = tuple(MODELS),
    table_format: str = "parquet",
) -> RunReport:
    """Rebuild gold from all of silver, or only from data ingested on or before `delivered_by`."""
    cutoff_filter = (
        col("ingest_date") <= checked_date(delivered_by) if delivered_by else lit(True)
    )

    def build_table(name: str) -> dict[str, StepCounts]:
        build, sources = MODELS[name]
        silver_dfs = [
            open_table(spark, silver_path, source, table_format)
            .read()
            .filter(cutoff_filter)
            for source in sources
        ]
        gold_df = unpack_ids(build(*map(pack_ids, silver_dfs)))
        row_count = write_snapshot(
            open_table(spark, gold_path, name, table_format), gold_df, run_date
        )
        return {run_date: StepCounts(row_count, row_count)}

    steps = [
        Step(",".join(MODELS[name].sources), name, partial(build_table, name))
        for name in tables
    ]
    return run_stage(spark, "gold", [checked_date(run_date)], steps)


def register_gold(
    spark: SparkSession,
    gold_path: str,
    *,
    database: str | None = None,
    tables: Iterable[str] = tuple(MODELS),
    table_format: str = "parquet",
) -> list[str]:
    """Register the gold tables as external tables in `database`, or as temporary views if no database is given."""
    gold_tables = [open_table(spark, gold_path, name, table_format) for name in tables]
    return [
        register_external(table, database) if database else register_view(table)
        for table in gold_tables
    ]
