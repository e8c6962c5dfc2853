"""Streaming stock levels and in-stock/out-of-stock alerts, computed from stock movements."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.operators.series import RangePartitionedRows
from tillhouse.plans.silver import INVENTORY
from tillhouse.schemas import BIGINT, TEXT, TIME, columns
from tillhouse.sources.versions import VersionedAppendTable, VersionedUpsertTable
from tillhouse.streaming.runner import write_stream_to_table

ARRIVAL_SCHEMA = columns(ingest_date=TEXT, line_no=BIGINT)
STOCK_SCHEMA = columns(
    product_id=TEXT, stock_quantity=BIGINT, movement_count=BIGINT, last_updated=TIME
)
BALANCE_SCHEMA = columns(product_id=TEXT, stock=BIGINT, last_arrival=ARRIVAL_SCHEMA)
ALERT_SCHEMA = columns(
    product_id=TEXT,
    ingest_date=TEXT,
    line_no=BIGINT,
    timestamp=TIME,
    alert=TEXT,
    balance=BIGINT,
)


@dataclass(frozen=True)
class CurrentStock:
    """Current stock per product."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> VersionedUpsertTable:
        """The table of stock levels. Each micro-batch writes only the products it updated."""
        return VersionedUpsertTable(
            self.spark,
            self.path,
            STOCK_SCHEMA,
            key="product_id",
            merge=partial(_get_latest_states, "movement_count"),
        )

    def follow(self, updates: DataFrame) -> None:
        """Aggregate a stream of bronze movements in any order. There is no watermark, so late data is never dropped."""
        movements_by_product = INVENTORY.clean(updates).groupBy("product_id")
        stock = movements_by_product.agg(
            F.sum("change").alias("stock_quantity"),
            count("*").alias("movement_count"),
            F.max("timestamp").alias("last_updated"),
        )
        write_stream_to_table(self.table, stock, output_mode="update")


@dataclass(frozen=True)
class StockAlerts:
    """Alerts for incoming movements that take a product into or out of stock."""

    spark: SparkSession
    path: str

    @property
    def alerts(self) -> VersionedAppendTable:
        """The table of alerts emitted so far."""
        return VersionedAppendTable(self.spark, f"{self.path}/alerts", ALERT_SCHEMA)

    @property
    def balances(self) -> VersionedUpsertTable:
        """The table of each product's balance and last processed position. Publishing it commits the micro-batch."""
        keep_latest = partial(_get_latest_states, "last_arrival")
        return VersionedUpsertTable(
            self.spark,
            f"{self.path}/balances",
            BALANCE_SCHEMA,
            key="product_id",
            merge=keep_latest,
        )

    def follow(self, updates: DataFrame) -> None:
        """Consume a stream of bronze movements, which must arrive in order of ingest date and line number.

        Balances are computed as running totals over each micro-batch. A per-key stateful function would process
        all movements of a hot product key in a single Python task.
        """
        movements = (
            INVENTORY.eligible(updates)
            .filter(isnotnull("product_id"))
            .drop("update_id")
        )
        write_stream_to_table(self.balances, movements, self._apply)

    def _apply(self, batch_df: DataFrame, version: int) -> None:
        opening_balances = self.balances.read(near=KeyFilter.of(batch_df, "product_id"))
        arrival_key = struct(*ARRIVAL_SCHEMA.names)
        is_new = isnull("last_arrival") | (arrival_key > col("last_arrival"))
        movements = (
            skew_join(batch_df.distinct(), opening_balances, ["product_id"], "left")
            .filter(is_new)
            .drop("last_arrival")
        )
        ordered_movements = RangePartitionedRows.of(
            movements, ["product_id"], ARRIVAL_SCHEMA.names
        )
        if version >= self.alerts.next_version():
            self.alerts.publish(_detect_stock_transitions(ordered_movements), version)
        closing_stock = zeroifnull(F.max("stock")) + F.sum("change")
        closing_balances = ordered_movements.rows.groupBy("product_id").agg(
            closing_stock.alias("stock"), F.max(arrival_key).alias("last_arrival")
        )
        self.balances.publish(closing_balances, version)


def _get_latest_states(progress: str, states: DataFrame) -> DataFrame:
    return first_per_key(states, ["product_id"], [desc(progress)])


def _detect_stock_transitions(movements: RangePartitionedRows) -> DataFrame:
    balance = col("balance")
    previous_balance = col("balance") - col("change")
    return (
        movements.with_running_total("moved", col("change"))
        .rows.withColumn("balance", zeroifnull("stock") + col("moved"))
        .filter((previous_balance > 0) != (balance > 0))
        .withColumn("alert", when(balance > 0, "in_stock").otherwise("out_of_stock"))
    )
