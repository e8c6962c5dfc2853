"""An append-only sales fact table, built by incrementally joining orders and order items."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, greatest

from tillhouse.dates import add_days
from tillhouse.functions.ids import pack_ids, unpack_ids
from tillhouse.incremental.batches import (
    PendingDeliveries,
    IncrementalTable,
    find_new_deliveries,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans.silver import ORDER_ITEMS, ORDERS, Cleaning
from tillhouse.schemas import GOLD_SCHEMAS, SALE_SCHEMA
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, open_table
from tillhouse.sources.versions import VersionedAppendTable, VersionedTable


@dataclass(frozen=True)
class _JoinInput:
    """One side of the join: its silver table, previously buffered dates and the batch's new deliveries."""

    table: Table
    waiting: Sequence[str]
    arrival: PendingDeliveries

    @property
    def dates(self) -> list[str]:
        return sorted([*self.waiting, *self.arrival.dates])

    @property
    def fresh(self) -> DataFrame:
        return self.table.read(self.arrival.dates)

    def waiting_for(self, other_df: DataFrame) -> DataFrame:
        """Return buffered rows that may match `other_df` on the join key. The rest are filtered out at the scan."""
        return KeyFilter.of(other_df, "order_id").touched(self.table.read(self.waiting))


@dataclass(frozen=True)
class GrowingSales(IncrementalTable):
    """The sales fact table and its join state: cleaned orders and items buffered to match later batches.

    By default, state never expires and batches may arrive in any order. If `max_days_apart` is set, only rows
    delivered within that many days of each other are joined, each input must arrive in delivery order, and a
    buffered delivery expires and is no longer read once the other input advances past its join window.
    """

    max_days_apart: int | None = field(default=None, kw_only=True)

    @property
    def table(self) -> VersionedAppendTable:
        """The fact table. `ingest_date` is the later of the order and item ingest dates."""
        return VersionedAppendTable(
            self.spark,
            f"{self.path}/fact_sales",
            GOLD_SCHEMAS["fact_sales"],
            self.table_format,
        )

    @property
    def stores(self) -> list[Table | VersionedTable]:
        """The fact table and the join state tables for orders and items."""
        return [self.table, *map(self._cleaned, (ORDERS, ORDER_ITEMS))]

    def apply(
        self, orders_df: DataFrame, items_df: DataFrame, version: int | None = None
    ) -> None:
        """Append newly matched order-item pairs, skipping deliveries that were already applied.

        The sales and the lists of applied and buffered dates are committed atomically, so a batch that fails
        before the commit can safely be retried.
        """
        previous_state = self.table.deliveries()

        def stage_input(source_batch: tuple[Cleaning, DataFrame]) -> _JoinInput:
            cleaning, batch_df = source_batch
            table = self._cleaned(cleaning)
            pending = find_new_deliveries(batch_df, cleaning.source, self.table)
            table.write(cleaning.clean(pending.rows), pending.dates)
            return _JoinInput(
                table, previous_state.get(f"waiting_{cleaning.source}", []), pending
            )

        order_side, item_side = run_concurrently(
            self.spark, stage_input, [(ORDERS, orders_df), (ORDER_ITEMS, items_df)]
        )
        if not order_side.arrival.dates and not item_side.arrival.dates:
            return
        new_orders_df = order_side.fresh
        new_items_df = item_side.fresh
        new_item_sales_df = self._pair(
            new_orders_df.unionByName(order_side.waiting_for(new_items_df)),
            new_items_df,
        )
        buffered_item_sales_df = self._pair(
            new_orders_df,
            materialize(item_side.waiting_for(new_orders_df), "waiting-items"),
        )
        next_state = {}
        for name, side, other_side in (
            (ORDERS.source, order_side, item_side),
            (ORDER_ITEMS.source, item_side, order_side),
        ):
            next_state[name] = side.arrival.checksums
            next_state[f"waiting_{name}"] = self._within_reach(side, other_side)
        self.table.publish(
            new_item_sales_df.unionByName(buffered_item_sales_df), version, next_state
        )

    def _cleaned(self, cleaning: Cleaning) -> Table:
        return open_table(self.spark, self.path, cleaning.target, self.table_format)

    def _pair(self, orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
        orders_df = orders_df.withColumnRenamed("ingest_date", "order_delivery")
        joined_df = unpack_ids(
            skew_join(pack_ids(items_df), pack_ids(orders_df), ["order_id"])
        )
        if self.max_days_apart is not None:
            joined_df = joined_df.filter(
                F.abs(datediff("ingest_date", "order_delivery")) <= self.max_days_apart
            )
        return joined_df.select(
            *SALE_SCHEMA.names,
            greatest("ingest_date", "order_delivery").alias("ingest_date"),
        )

    def _within_reach(self, side: _JoinInput, other_side: _JoinInput) -> list[str]:
        if self.max_days_apart is None or not other_side.dates:
            return side.dates
        return [
            date
            for date in side.dates
            if add_days(date, self.max_days_apart) > other_side.dates[-1]
        ]
