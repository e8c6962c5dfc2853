"""Upsert tables that keep the latest record per key by ingest date, regardless of batch order.

Each batch is deduplicated to one row per key and appended without reading the existing rows.
"""

from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.incremental.batches import IncrementalTable, find_new_deliveries
from tillhouse.operators.dedupe import latest_per_key
from tillhouse.plans import silver
from tillhouse.schemas import (
    BRONZE_SCHEMAS,
    PRODUCT_SCHEMA,
    RAW_SCHEMAS,
    TEXT,
    columns,
    id_column,
)
from tillhouse.sources.versions import VersionedUpsertTable


class UpsertTable(IncrementalTable):
    """A table with one row per ID in the bronze table `source`."""

    source: ClassVar[str]
    schema: ClassVar[StructType]

    @property
    def table(self) -> VersionedUpsertTable:
        """The target table."""
        return VersionedUpsertTable(
            self.spark,
            self.path,
            self.schema,
            self.table_format,
            key=self._key,
            merge=self._merge,
        )

    def apply(self, batch_df: DataFrame, version: int | None = None) -> None:
        """Upsert a batch. An existing row is replaced in full, and only by a row from a later delivery."""
        pending = find_new_deliveries(batch_df, self.source, self.table)
        if pending.dates:
            self.table.publish(
                self._merge(self._candidates(pending.rows)),
                version,
                {self.source: pending.checksums},
            )

    def read(self) -> DataFrame:
        """Return the latest record for each ID, with its ingest date as `last_ingest_date`."""
        return self.table.read().withColumnRenamed("ingest_date", "last_ingest_date")

    @property
    def _key(self) -> str:
        return id_column(self.source)

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key)


class CustomerDimension(UpsertTable):
    """The customer dimension, with each customer's first and last ingest dates."""

    source = "customers"
    schema = columns(
        *RAW_SCHEMAS["customers"], first_ingest_date=TEXT, ingest_date=TEXT
    )

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return silver.CUSTOMERS.clean(batch_df).withColumn(
            "first_ingest_date", col("ingest_date")
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        # Silver has one row per customer per delivery, so window partitions are bounded by the number of ingest dates.
        first_ingest_date = F.min("first_ingest_date").over(
            Window.partitionBy(self._key)
        )
        return super()._merge(df.withColumn("first_ingest_date", first_ingest_date))


class ProductDimension(UpsertTable):
    """The product dimension. A rejected row does not delete the existing record."""

    source = "products"
    schema = columns(*PRODUCT_SCHEMA, ingest_date=TEXT)

    def _candidates(self, batch_df: DataFrame) -> DataFrame:
        return silver.PRODUCTS.clean(batch_df)


class CurrentOrders(UpsertTable):
    """One row per active order: a completion updates it and a cancellation deletes it.

    Deleted orders are retained as tombstones so that a late-arriving older delivery cannot restore them.
    """

    source = "orders"
    schema = BRONZE_SCHEMAS["orders"]

    def read(self) -> DataFrame:
        """Return the orders whose latest status passes the silver filter."""
        return silver.ORDERS.repair(silver.ORDERS.eligible(super().read())).drop(
            "line_no"
        )
