"""Look up shop tables by name, read from a lake or derived from an archive. Used by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.dates import checked_date
from tillhouse.operators.joins import union_all
from tillhouse.plans.daily import Lake
from tillhouse.plans.gold import MODELS, write_snapshot
from tillhouse.plans.silver import CLEANINGS
from tillhouse.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS, SILVER_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources import archive
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import SnapshotNotFoundError, delivery_dates

# Reporting calendar for an archive: the last two run dates, and the last closed month and quarter.
RUN_DATE = "2025-06-11"
PREVIOUS_RUN_DATE = "2025-06-09"
MONTH_END = "2025-05-31"
QUARTER_END = "2025-03-31"

LATEST = "latest"

# Data source for a report: an archive directory or a lake.
Source = str | Lake

_CLEANING_BY_TARGET = {cleaning.target: cleaning for cleaning in CLEANINGS}


class Shop(Protocol):
    """Source-independent interface to the bronze, silver and gold tables."""

    @property
    def run_date(self) -> str:
        """The latest run date, which reports use as their as-of date."""

    def __getitem__(self, table: str) -> DataFrame:
        """Return a bronze, silver or gold table by name. Gold tables omit the run date column."""

    def stored(self, tables: Iterable[str]) -> Lake:
        """Return a lake in which the given tables are materialized."""


@dataclass(frozen=True)
class StoredShop:
    """Shop tables written to a lake by the daily runs."""

    spark: SparkSession
    lake: Lake
    today: str | None = None

    @property
    def run_date(self) -> str:
        """The date of the latest completed sales fact snapshot, unless overridden by `today`."""
        if not (
            snapshot_dates := self.lake.table(self.spark, "fact_sales").finished_dates()
        ):
            raise SnapshotNotFoundError(
                f"no run has finished the sales fact in {self.lake.gold}"
            )
        return self.today or snapshot_dates[-1]

    def __getitem__(self, table: str) -> DataFrame:
        df = self.lake.table(self.spark, table).read()
        return df.drop("ingest_date") if table in GOLD_SCHEMAS else df

    def stored(self, tables: Iterable[str]) -> Lake:
        """Return the underlying lake."""
        return self.lake


@dataclass(frozen=True)
class Archive:
    """An archive directory, optionally filtered to `after < ingest_date <= through`.

    Only bronze rows are stored, so silver and gold are recomputed on every read.
    """

    spark: SparkSession
    data_dir: str
    after: str | None = None
    through: str | None = None
    today: str | None = None

    @property
    def run_date(self) -> str:
        """The end of this archive's date range, unless overridden by `today`."""
        return self.today or self.through or RUN_DATE

    def delivery_dates(self) -> list[str]:
        """Return the distinct ingest dates across all bronze tables."""
        return delivery_dates(
            union_all(self[table].select("ingest_date") for table in BRONZE_SCHEMAS)
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table in BRONZE_SCHEMAS:
            df = archive.read_history(self.spark, self.data_dir, table)
            df = df.filter(col("ingest_date") > self.after) if self.after else df
            return df.filter(col("ingest_date") <= self.through) if self.through else df
        if table in SILVER_SCHEMAS:
            return _CLEANING_BY_TARGET[table].clean(
                self[_CLEANING_BY_TARGET[table].source]
            )
        return MODELS[table].build(*(self[source] for source in MODELS[table].sources))

    def periods(self, *end_dates: str) -> list[Archive]:
        """Split the archive into consecutive periods, with a boundary after each given date."""
        bounds = [self.after, *end_dates, self.through]
        return [
            Archive(self.spark, self.data_dir, *period) for period in pairwise(bounds)
        ]

    def stored(self, tables: Iterable[str]) -> Lake:
        """Create a scratch lake seeded with the given tables."""
        lake = create_scratch_lake(self.spark)
        self.import_into(lake, tables)
        return lake

    def import_into(self, lake: Lake, tables: Iterable[str]) -> None:
        """Seed the given lake tables from the archive. The tables must not already exist."""

        def import_table(name: str) -> None:
            table = lake.table(self.spark, name)
            if table.exists():
                raise FileExistsError(table.path)
            if name in GOLD_SCHEMAS:
                write_snapshot(table, self[name], self.run_date)
            elif cleaning := _CLEANING_BY_TARGET.get(name):
                table.create_from(cleaning.clean_stored(self[cleaning.source]))
            else:
                table.create_from(self[name])

        run_concurrently(self.spark, import_table, tables)

    def unpack_into(self, lake: Lake) -> list[str]:
        """Restore the archived CSV files to the lake's raw zone and return their ingest dates."""
        return archive.unpack_lines(
            archive.read_landing_lines(self.spark, self.data_dir), lake.raw
        )


def open_shop(spark: SparkSession, source: Source, run_date: str | None = None) -> Shop:
    """Open the shop tables in a lake or an archive directory.

    `run_date` is the as-of date for reports: a date, or `LATEST` for the latest run or ingest date. It defaults to
    the latest run for a lake and to `RUN_DATE` for an archive.
    """
    as_of_date = None if run_date in (None, LATEST) else checked_date(run_date)
    if isinstance(source, Lake):
        return StoredShop(spark, source, as_of_date)
    if run_date == LATEST:
        as_of_date = max(Archive(spark, source).delivery_dates(), default=None)
    return Archive(spark, source, today=as_of_date)


def create_scratch_lake(spark: SparkSession, **options) -> Lake:
    """Create an empty lake in a new scratch directory."""
    return Lake.under(new_scratch_path(spark, "lake"), **options)
