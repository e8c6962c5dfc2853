"""Export targets for the gold layer. A warehouse stores one snapshot of each table per run date."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.dates import Dates, normalize_dates
from tillhouse.operators.checksums import (
    EMPTY_CHECKSUM,
    ContentsDiffer,
    checksum,
    compute_checksum,
)
from tillhouse.sources import files
from tillhouse.sources.tables import REPLACE, Table, open_table


class Warehouse(Protocol):
    """Interface for export targets that store table snapshots by date."""

    def load(self, table: str, df: DataFrame, date: str) -> int:
        """Load the snapshot without affecting other dates and return its row count."""

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        dates: Dates | None = None,
    ) -> DataFrame:
        """Read a table's snapshots, optionally filtered by date, using the schema they were loaded with."""


@dataclass(frozen=True)
class FolderWarehouse:
    """A warehouse with one partitioned table per directory. Reloading a date replaces it, except in append mode."""

    path: str
    table_format: str = "parquet"
    mode: str = REPLACE

    def load(self, table: str, df: DataFrame, date: str) -> int:
        """Write the snapshot to its date partition."""
        return self.table(df.sparkSession, table, df.schema).write(df, date, self.mode)[
            date
        ]

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        dates: Dates | None = None,
    ) -> DataFrame:
        """Read the table's partitions, optionally filtered by date."""
        return self.table(spark, table, schema).read(dates)

    def table(self, spark: SparkSession, name: str, schema: StructType) -> Table:
        """Open the underlying table by name."""
        return open_table(spark, self.path, name, self.table_format, schema)


@dataclass(frozen=True)
class ConnectorWarehouse:
    """A warehouse backed by any Spark connector that supports append, such as "bigquery" or "jdbc".

    "{table}" in an option value is replaced with the target table name. Appends cannot be rolled back, so a
    snapshot is only written if the target has no rows for its date. A receipt file under `receipts_path` records the
    exported row count and checksum, so retries can skip reading the target.
    """

    connector: str
    options: Mapping[str, str] = field(repr=False)
    receipts_path: str | None = None

    def load(self, table: str, df: DataFrame, date: str) -> int:
        """Append the snapshot unless the target already contains it.

        Raises `ContentsDiffer` if the target's rows for the date differ, as after a partial append or a correction.
        """
        spark = df.sparkSession
        receipt_path = f"{self.receipts_path}/{table}/{date}"
        exported_checksum = (
            self.receipts_path
            and files.exists(spark, receipt_path)
            and files.read_first_line(spark, receipt_path)
        )
        if not exported_checksum or exported_checksum != compute_checksum(df):
            exported_checksum = self._send_unless_held(table, df, date)
            if self.receipts_path:
                files.write_text(spark, receipt_path, exported_checksum)
        return _parse_row_count(exported_checksum)

    def read(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        dates: Dates | None = None,
    ) -> DataFrame:
        """Read the snapshots, casting the warehouse's column types back to `schema`."""
        reader = spark.read.format(self.connector).options(**self._options_for(table))
        # File sources may have too few files for schema inference, while databases reject a user-specified schema.
        stored_df = reader.load(
            schema=(
                schema if "path" in self.options and self.connector != "delta" else None
            )
        )
        df = stored_df.select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )
        return (
            df
            if dates is None
            else df.filter(col("ingest_date").isin(normalize_dates(dates)))
        )

    def _send_unless_held(self, table: str, df: DataFrame, date: str) -> str:
        # Append an empty DataFrame to create the target if it is missing, so the read below succeeds.
        self._append(table, df.limit(0))
        target_checksum = compute_checksum(
            self.read(df.sparkSession, table, df.schema, date)
        )
        if target_checksum == EMPTY_CHECKSUM:
            observation = Observation()
            self._append(
                table, df.observe(observation, checksum(df.columns).alias("checksum"))
            )
            return observation.get["checksum"]
        if target_checksum != (source_checksum := compute_checksum(df)):
            raise ContentsDiffer(
                f"{table} in the warehouse has {_parse_row_count(target_checksum)} rows of {date} that are not the "
                f"{_parse_row_count(source_checksum)} of the snapshot; delete them there and export again"
            )
        return target_checksum

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.format(self.connector).options(**self._options_for(table)).mode(
            "append"
        ).save()

    def _options_for(self, table: str) -> dict[str, str]:
        return {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }


def _parse_row_count(checksum_value: str) -> int:
    return int(checksum_value.partition(":")[0])
