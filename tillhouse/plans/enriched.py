"""Derived silver tables: denormalized order details, and orders partitioned by business date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    sort_array,
    transform,
)
from pyspark.sql.types import ArrayType

from tillhouse.dates import Dates, checked_date, normalize_dates
from tillhouse.functions.ids import pack_ids, unpack_ids, unpacked
from tillhouse.functions.money import from_cents, line_cents
from tillhouse.operators.checksums import require_same_contents
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans.gold import dim_customers
from tillhouse.plans.stage import StepCounts, RunReport, Step, run_stage
from tillhouse.schemas import BIGINT, DATE, DOUBLE, SILVER_SCHEMAS, TEXT, columns
from tillhouse.sources import files
from tillhouse.sources.tables import Table, delivery_dates, grouped_by_date, open_table

ORDER_DETAILS_SCHEMA = columns(
    order_id=TEXT,
    ingest_date=TEXT,
    order_date=DATE,
    status=TEXT,
    customer_id=TEXT,
    customer_name=TEXT,
    customer_email=TEXT,
    item_count=BIGINT,
    units=BIGINT,
    order_total=DOUBLE,
    product_ids=ArrayType(TEXT),
)


def order_details(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join each silver order to the customer dimension and to its items, aggregated across all ingest dates.

    The right side of each left join is unique on the join key, so no order is dropped or duplicated.
    """
    item_summary_df = items.groupBy("order_id").agg(
        count("*").alias("item_count"),
        F.sum("quantity").alias("units"),
        F.sum(line_cents()).alias("cents"),
        sort_array(collect_set("product_id")).alias("product_ids"),
    )
    contacts_df = customers.selectExpr(
        "customer_id", "name AS customer_name", "email AS customer_email"
    )
    return (
        skew_join(
            orders.join(item_summary_df, "order_id", "left"),
            contacts_df,
            ["customer_id"],
            "left",
        )
        .fillna(0, ["item_count", "units"])
        .withColumns(
            {
                "order_total": from_cents("cents"),
                "product_ids": coalesce("product_ids", array()),
            }
        )
        .select(*ORDER_DETAILS_SCHEMA.names)
    )


@dataclass(frozen=True)
class OrdersByBusinessDate:
    """Silver orders partitioned by order_date, for queries that filter on when an order was placed."""

    spark: SparkSession
    path: str
    table_format: str = "parquet"

    def read(self) -> DataFrame:
        """Read all orders. Those with a null order_date are stored in a separate partition."""
        schema = SILVER_SCHEMAS["orders_cleaned"]
        read_schema = None if self.table_format == "delta" else schema
        return self.spark.read.load(self.path, self.table_format, read_schema).select(
            *schema.names
        )

    def load(self, orders: DataFrame) -> None:
        """Append only new orders, so late-arriving rows need no partition rewrite and reruns are idempotent."""
        if files.exists(self.spark, self.path):
            orders = orders.alias("new").join(
                self._stored_like(orders).alias("old"),
                expr(
                    "new.order_id <=> old.order_id AND new.ingest_date = old.ingest_date"
                ),
                "anti",
            )
        self._write(orders, "append")

    def replace_days(self, orders: DataFrame) -> None:
        """Overwrite only the order_date partitions present in `orders`."""
        self._write(orders, "overwrite", partitionOverwriteMode="dynamic")

    def copy_to(self, target_table: OrdersByBusinessDate) -> None:
        """Copy all orders to a new table of any format and verify that the contents match."""
        target_table.load(self.read())
        require_same_contents(self.read(), target_table.read(), target_table.path)

    def _write(self, orders: DataFrame, mode: str, **options: str) -> None:
        options |= files.compression(self.spark)
        # Rebalance to write one file per date instead of one per task, while still splitting oversized partitions.
        orders.hint("rebalance", "order_date").write.save(
            self.path, self.table_format, mode, "order_date", **options
        )

    def _stored_like(self, orders: DataFrame) -> DataFrame:
        """Read existing rows with matching order and ingest dates, using partition pruning and footer statistics."""
        order_dates, ingest_dates = orders.agg(
            collect_set("order_date"), collect_set("ingest_date")
        ).first()
        partition_filter = (
            col("order_date").isin(order_dates) | col("order_date").isNull()
        )
        return self.read().filter(
            partition_filter & col("ingest_date").isin(ingest_dates)
        )


def open_order_details(
    spark: SparkSession, silver_path: str, table_format: str = "parquet"
) -> Table:
    """Open the silver `order_details` table."""
    return open_table(
        spark, silver_path, "order_details", table_format, ORDER_DETAILS_SCHEMA
    )


def open_orders_by_date(
    spark: SparkSession, silver_path: str, table_format: str = "parquet"
) -> OrdersByBusinessDate:
    """Open the silver `orders_by_date` table."""
    return OrdersByBusinessDate(spark, f"{silver_path}/orders_by_date", table_format)


def refresh_order_details(
    spark: SparkSession,
    silver_path: str,
    table_format: str = "parquet",
    arrived: Dates | None = None,
) -> int:
    """Recompute `order_details` and return the number of rows written.

    Runs a full refresh by default. If `arrived` lists the new ingest dates, refreshes only those partitions and the
    partitions containing orders whose items or customer were ingested on those dates.
    """
    orders_table, items_table, customers_table = _open_detail_sources(
        spark, silver_path, table_format
    )
    refresh_dates = orders_table.dates()
    if arrived is not None:
        arrived = normalize_dates(arrived)
        key_filters = KeyFilter.of(items_table.read(arrived), "order_id"), KeyFilter.of(
            customers_table.read(arrived), "customer_id"
        )
        affected_dates = delivery_dates(
            union_all(
                key_filter.touched(orders_table.read()) for key_filter in key_filters
            )
        )
        refresh_dates = sorted(set(refresh_dates) & {*arrived, *affected_dates})
    target_table = open_order_details(spark, silver_path, table_format)
    orders_df = orders_table.read(refresh_dates)
    target_table.create()
    items_df = KeyFilter.of(orders_df, "order_id").touched(items_table.read())
    customers_df = KeyFilter.of(orders_df, "customer_id").touched(
        customers_table.read()
    )
    details_df = order_details(
        pack_ids(orders_df), pack_ids(items_df), dim_customers(pack_ids(customers_df))
    )
    product_ids = sort_array(transform("product_ids", unpacked))
    details_df = unpack_ids(grouped_by_date(details_df)).withColumn(
        "product_ids", product_ids
    )
    return sum(target_table.write(details_df, refresh_dates).values())


def run_enrichment(
    spark: SparkSession,
    silver_path: str,
    ingest_date: str,
    *,
    table_format: str = "parquet",
) -> RunReport:
    """Append an ingest date's cleaned orders to `orders_by_date` and refresh `order_details`.

    The refresh is incremental, covering only partitions affected by new data. Rerunning a date triggers a full
    refresh, because there is no record of which order items were removed from a corrected delivery.
    """

    def write_order_details() -> dict[str, StepCounts]:
        state_path = f"{open_order_details(spark, silver_path).path}/_ENRICHED"
        enriched_dates = set(
            (
                files.exists(spark, state_path)
                and files.read_first_line(spark, state_path)
                or ""
            ).split()
        )
        source_dates = {
            date
            for table in _open_detail_sources(spark, silver_path, table_format)
            for date in table.dates()
        }
        new_dates = (
            None if ingest_date in enriched_dates else source_dates - enriched_dates
        )
        row_count = refresh_order_details(spark, silver_path, table_format, new_dates)
        files.write_text(spark, state_path, " ".join(sorted(source_dates)))
        return {ingest_date: StepCounts(row_count, row_count)}

    def write_orders_by_date() -> dict[str, StepCounts]:
        orders_table = open_table(spark, silver_path, "orders_cleaned", table_format)
        open_orders_by_date(spark, silver_path, table_format).load(
            orders_table.read(ingest_date)
        )
        return {
            date: StepCounts(row_count, row_count)
            for date, row_count in orders_table.row_counts(ingest_date).items()
        }

    steps = [
        Step("orders_cleaned", "order_details", write_order_details),
        Step("orders_cleaned", "orders_by_date", write_orders_by_date),
    ]
    return run_stage(spark, "enrich", [checked_date(ingest_date)], steps)


def _open_detail_sources(
    spark: SparkSession, silver_path: str, table_format: str
) -> list[Table]:
    table_names = ("orders_cleaned", "order_items_cleaned", "customers_cleaned")
    return [open_table(spark, silver_path, name, table_format) for name in table_names]
