"""Base class for incremental tables, and detection of new, duplicate and modified deliveries."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.checksums import ContentsDiffer, compute_checksums_by_date
from tillhouse.sources.tables import Table
from tillhouse.sources.versions import VersionedUpsertTable, VersionedTable


class PendingDeliveries(NamedTuple):
    """A batch's unmerged deliveries, with checksums for both these and the previously merged ones."""

    rows: DataFrame
    dates: list[str]
    checksums: Mapping[str, str]


def find_new_deliveries(
    batch_df: DataFrame, source: str, table: VersionedTable
) -> PendingDeliveries:
    """Return the deliveries not yet merged. Raise `ContentsDiffer` if a merged delivery has changed.

    Checksums exclude line numbers, since re-ingesting the same file may assign different ones.
    """
    stored_checksums = table.deliveries().get(source, {})
    batch_checksums = compute_checksums_by_date(batch_df.drop("line_no"))
    if changed_dates := sorted(
        date
        for date in batch_checksums
        if stored_checksums.get(date, batch_checksums[date]) != batch_checksums[date]
    ):
        raise ContentsDiffer(
            f"{source} of {', '.join(changed_dates)} changed after {table.path} merged it; build it anew"
        )
    new_dates = sorted(batch_checksums.keys() - stored_checksums.keys())
    return PendingDeliveries(
        batch_df.filter(col("ingest_date").isin(new_dates)),
        new_dates,
        dict(sorted({**stored_checksums, **batch_checksums}.items())),
    )


@dataclass(frozen=True)
class IncrementalTable:
    """An incremental table in its own directory. Subclasses implement `apply` to merge a batch into `table`."""

    spark: SparkSession
    path: str
    table_format: str = "parquet"

    @property
    def table(self) -> VersionedTable:
        """The target table. Publishing to it commits a batch."""
        raise NotImplementedError

    @property
    def stores(self) -> list[Table | VersionedTable]:
        """All tables that persist state between batches."""
        return [self.table]

    def read(self) -> DataFrame:
        """Return the result of all applied batches."""
        return self.table.read()

    def compact(self) -> None:
        """Compact an upsert table's batches into one snapshot to keep reads fast. Run this on a schedule."""
        if isinstance(self.table, VersionedUpsertTable):
            self.table.compact()
