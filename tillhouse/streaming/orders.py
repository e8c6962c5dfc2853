"""Streaming order deduplication and hourly order counts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    struct,
    when,
    window,
)

from tillhouse.functions.times import (
    ntz_to_timestamp,
    timestamp_to_ntz,
    days_until_ingest,
)
from tillhouse.plans.silver import ORDERS
from tillhouse.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    SILVER_SCHEMAS,
    TEXT,
    TIME,
    columns,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.versions import VersionedAppendTable, VersionedSnapshotTable
from tillhouse.streaming.runner import write_stream_to_table


@dataclass(frozen=True)
class DeduplicatedOrders:
    """Silver orders deduplicated by order ID, regardless of how late a duplicate arrives."""

    spark: SparkSession
    path: str

    @property
    def table(self) -> VersionedAppendTable:
        """The table of deduplicated orders."""
        return VersionedAppendTable(
            self.spark, self.path, SILVER_SCHEMAS["orders_cleaned"]
        )

    def follow(self, orders: DataFrame) -> None:
        """Consume a stream of bronze orders and append the earliest valid record for each new order ID.

        dropDuplicates would keep an arbitrary row from a batch and send all rows of a hot key to one task.
        Aggregating selects the earliest row and allows partial aggregation before the shuffle. Update mode emits
        every ID in the batch, so new IDs are identified by having equal minimum and maximum batch times.
        """
        record = struct("ingest_date", "line_no", "customer_id", "order_date", "status")
        earliest_records = (
            ORDERS.repair(ORDERS.eligible(orders))
            .withColumn("batch_time", current_timestamp())
            .groupBy("order_id")
            .agg(
                F.min(record).alias("first"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )
        write_stream_to_table(
            self.table,
            earliest_records.filter("is_new").select("order_id", "first.*"),
            output_mode="update",
        )


@dataclass(frozen=True)
class HourlyOrders:
    """Order row counts by event-time hour and status, with rejected rows stored separately."""

    spark: SparkSession
    path: str
    max_delay_days: int = 30

    @property
    def counts(self) -> VersionedSnapshotTable:
        """The table of hourly counts, including windows that are still open."""
        return VersionedSnapshotTable(
            self.spark,
            f"{self.path}/counts",
            columns(hour_start=TIME, status=TEXT, order_rows=BIGINT),
        )

    @property
    def set_aside(self) -> VersionedAppendTable:
        """The table of undated, future-dated and late rows, with the rejection reason for each."""
        return VersionedAppendTable(
            self.spark,
            f"{self.path}/set_aside",
            columns(*BRONZE_SCHEMAS["orders"], reason=TEXT),
        )

    def follow(self, orders: DataFrame) -> None:
        """Consume a stream of bronze orders, which must arrive in ingest date order."""
        tagged_orders = orders.withColumn("reason", self._untimely())
        run_concurrently(
            self.spark,
            lambda run_query: run_query(tagged_orders),
            [self._count, self._put_aside],
        )

    def _count(self, tagged_orders: DataFrame) -> None:
        # Future-dated rows are filtered out before they can advance the watermark, and its delay exceeds the
        # maximum accepted lateness by over a day. It therefore evicts old window state without dropping rows.
        updated_counts = (
            tagged_orders.filter(isnull("reason"))
            .withColumn("placed_at", ntz_to_timestamp(col("order_date")))
            .withWatermark("placed_at", f"{self.max_delay_days + 2} days")
            .groupBy(window("placed_at", "1 hour"), "status")
            .agg(count("*").alias("order_rows"))
            .select(
                timestamp_to_ntz(col("window.start")).alias("hour_start"),
                "status",
                "order_rows",
            )
        )
        write_stream_to_table(self.counts, updated_counts, self._upsert, "update")

    def _upsert(self, updated_counts: DataFrame, version: int) -> None:
        grouped_counts = (
            self.counts.read()
            .unionByName(updated_counts)
            .groupBy("hour_start", "status")
        )
        self.counts.publish(
            grouped_counts.agg(F.max("order_rows").alias("order_rows")), version
        )

    def _put_aside(self, tagged_orders: DataFrame) -> None:
        write_stream_to_table(self.set_aside, tagged_orders.filter(isnotnull("reason")))

    def _untimely(self) -> Column:
        delay = days_until_ingest("order_date")
        return (
            when(delay.isNull(), "undated")
            .when(delay < 0, "future")
            .when(delay > self.max_delay_days, "too_late")
        )
