"""Stock totals aggregated incrementally from inventory movements, with resent updates deduplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tillhouse.incremental.batches import IncrementalTable, find_new_deliveries
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans import silver
from tillhouse.schemas import BIGINT, SILVER_SCHEMAS, TEXT, TIME, columns
from tillhouse.sources.versions import (
    VersionedAppendTable,
    VersionedUpsertTable,
    VersionedTable,
)

STOCK_TOTAL_SCHEMA = columns(
    product_id=TEXT, stock_quantity=BIGINT, update_count=BIGINT, last_updated=TIME
)


class StockTotals(IncrementalTable):
    """Stock totals per product, backed by a ledger of processed updates."""

    @property
    def table(self) -> VersionedUpsertTable:
        """The totals table, stored as per-batch increments."""
        return VersionedUpsertTable(
            self.spark,
            f"{self.path}/totals",
            STOCK_TOTAL_SCHEMA,
            self.table_format,
            key="product_id",
            merge=_add,
        )

    @property
    def ledger(self) -> VersionedAppendTable:
        """The processed updates. Version numbers match those of the totals table."""
        return VersionedAppendTable(
            self.spark,
            f"{self.path}/ledger",
            SILVER_SCHEMAS["inventory_cleaned"],
            self.table_format,
        )

    @property
    def stores(self) -> list[VersionedTable]:
        """The totals and ledger tables."""
        return [self.table, self.ledger]

    def apply(self, batch_df: DataFrame) -> None:
        """Apply the first valid row of each update not yet in the ledger. Batches must arrive in delivery order."""
        pending = find_new_deliveries(batch_df, "inventory_updates", self.ledger)
        if pending.dates:
            updates_df = first_per_key(
                silver.INVENTORY.eligible(pending.rows),
                ["update_id"],
                ["ingest_date", "line_no"],
            )
            processed_ids_df = KeyFilter.of(pending.rows, "update_id").touched(
                self.ledger.read().select("update_id")
            )
            new_updates_df = updates_df.join(
                processed_ids_df.toDF("counted_id"),
                expr("update_id <=> counted_id"),
                "anti",
            )
            self.ledger.publish(
                new_updates_df, deliveries={"inventory_updates": pending.checksums}
            )
        self._post_ledger()

    def _post_ledger(self) -> None:
        """Add unapplied ledger versions to the totals, including any left by an earlier batch that crashed."""
        for version in range(self.table.next_version(), self.ledger.next_version()):
            entries_df = self.ledger.read_version(version).selectExpr(
                "product_id",
                "`change` AS stock_quantity",
                "1 AS update_count",
                "`timestamp` AS last_updated",
            )
            self.table.publish(_add(entries_df), version)


def _add(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("stock_quantity"),
        F.sum("update_count").alias("update_count"),
        F.max("last_updated").alias("last_updated"),
    )
