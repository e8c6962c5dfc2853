"""Table storage for a layer: one directory per table, partitioned by ingest date, in a configurable format."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tillhouse.dates import Dates, normalize_dates, is_ingest_date
from tillhouse.operators.checksums import require_same_contents
from tillhouse.schemas import GOLD_SCHEMAS, TABLE_SCHEMAS
from tillhouse.sources import files
from tillhouse.sources.frames import create_local_dataframe

REPLACE = "replace"
APPEND = "append"
OVERWRITE = "overwrite"


class SchemaConflictError(ValueError):
    """Raised when incoming columns are missing from the table schema or have a different type."""

    def __init__(self, path: str, columns: Sequence[str]):
        super().__init__(f"{path} cannot take the columns {', '.join(columns)}")
        self.columns = list(columns)


class SnapshotNotFoundError(LookupError):
    """Raised when a gold table has no committed snapshot or lacks the requested one."""


def find_conflicting_columns(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Return the source columns, in order, that are duplicated, missing from the target or of a different type."""
    unmatched_types = {
        field.name: field.dataType.simpleString() for field in target_schema
    }
    return [
        field.name
        for field in source_schema
        if unmatched_types.pop(field.name, None) != field.dataType.simpleString()
    ]


@dataclass(frozen=True)
class Table:
    """A single-writer table in a self-describing file format, such as Parquet or ORC.

    Reads use the declared schema, which keeps ingest_date a string and allows reading an empty table.
    """

    spark: SparkSession
    path: str
    schema: StructType
    format: str = "parquet"

    def exists(self) -> bool:
        """Return whether the table exists, even if it is empty."""
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._writer(create_local_dataframe(self.spark, self.schema)).mode(
                "ignore"
            ).save(self.path)

    def dates(self) -> list[str]:
        """List the dates that were written and not withdrawn, including empty partitions."""
        committed_dates = set(self._marked_dates())
        return [
            date
            for date in self._dates_matching("")
            if date in committed_dates or self._has_data(date)
        ]

    def finished_dates(self) -> list[str]:
        """List the dates for which `write` completed."""
        return self._marked_dates()

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing the other partitions."""
        reader = (
            self.spark.read.format(self.format)
            .schema(self.schema)
            .option("basePath", self.path)
        )
        if dates is None:
            return reader.load(self.path).to(self.schema)
        partition_paths = [
            path
            for path in map(self._folder, normalize_dates(dates))
            if files.exists(self.spark, path)
        ]
        return (
            reader.load(partition_paths).to(self.schema)
            if partition_paths
            else create_local_dataframe(self.spark, self.schema)
        )

    def row_counts(self, dates: Dates) -> dict[str, int]:
        """Return the row count for each date. Columnar formats provide this without scanning any columns."""
        dates = normalize_dates(dates)
        return dict.fromkeys(dates, 0) | dict(
            self.read(dates).groupBy("ingest_date").count().collect()
        )

    def stored_schema(self) -> StructType:
        """Return the schema of the latest partition with data files, falling back to the declared schema."""
        for date in filter(self._has_data, reversed(self._dates_matching(""))):
            file_schema = (
                self.spark.read.format(self.format).load(self._folder(date)).schema
            )
            return StructType([*file_schema, self.schema["ingest_date"]])
        return self.schema

    def with_all_columns(self) -> Table:
        """Return the table with the merged schema of all its files, so a rewrite loses no columns."""
        if not (
            partition_paths := [
                self._folder(date) for date in self.dates() if self._has_data(date)
            ]
        ):
            return self
        merged_schema = (
            self.spark.read.format(self.format)
            .load(partition_paths, mergeSchema=True, recursiveFileLookup=True)
            .schema
        )
        return replace(
            self, schema=StructType([*merged_schema, self.schema["ingest_date"]])
        )

    def file_sizes(self, date: str) -> list[int]:
        """Return the size in bytes of each data file in a date partition."""
        return list(files.get_data_file_sizes(self.spark, self._folder(date)).values())

    def write(
        self, df: DataFrame, dates: Dates, mode: str = REPLACE, widen: bool = False
    ) -> dict[str, int]:
        """Write the given date partitions and return the number of rows written to each.

        `REPLACE` idempotently overwrites only those partitions, even with empty input. `APPEND` adds to them.
        `OVERWRITE` replaces the whole table. In every mode, existing rows remain until all new rows are
        written. Missing columns are filled with nulls. A schema conflict or a row outside `dates` fails the
        write; `widen` allows declared columns that the stored files do not have yet.
        """
        if mode not in (REPLACE, APPEND, OVERWRITE):
            raise ValueError(f"unknown write mode {mode!r}")
        if not (dates := normalize_dates(dates)):
            return {}
        is_new = not self.exists()
        target_schema = (
            self.schema if is_new or mode == OVERWRITE else self.stored_schema()
        )
        if widen and not find_conflicting_columns(target_schema, self.schema):
            target_schema = self.schema
        df, observation = _observe_and_validate_dates(
            self._conform(df, target_schema), dates
        )
        previous_counts = (
            self.row_counts(dates)
            if mode == APPEND and len(dates) > 1 and not is_new
            else {}
        )
        if is_new or mode == APPEND:
            self._writer(df).mode(APPEND).save(self.path)
        else:
            self._replace(df, dates, mode)
            self._empty(sorted(set(dates) - set(observation.get["dates"])))
        self._mark_finished(dates, mode)
        if mode == OVERWRITE and not is_new:
            self._empty(sorted(set(self._dates_matching("")) - set(dates)))
        if len(dates) == 1:
            return {dates[0]: observation.get["rows"]}
        return {
            date: count - previous_counts.get(date, 0)
            for date, count in self.row_counts(dates).items()
        }

    def write_nothing(self, dates: Dates, mode: str = REPLACE) -> dict[str, int]:
        """Commit an empty replace or append. Unlike `write`, this only runs a Spark job to clear existing data."""
        dates = normalize_dates(dates)
        if mode == REPLACE:
            self._empty(dates)
        self._mark_finished(dates, mode)
        return dict.fromkeys(dates, 0)

    def create_from(self, df: DataFrame) -> None:
        """Create the table from a DataFrame with any ingest dates. Fail if the table already exists."""
        self._writer(self._conform(df, self.schema)).mode("errorifexists").save(
            self.path
        )

    def withdraw(self, dates: Dates) -> None:
        """Remove the data and commit markers of the given date partitions."""
        self._empty(normalize_dates(dates))

    def copy_to(self, target: Table) -> None:
        """Copy all columns, rows and committed dates to a new table of any format, then verify its contents."""
        source = self.with_all_columns()
        target = replace(target, schema=source.schema)
        dates = source.dates()
        target.create_from(source.read(dates))
        target._mark_finished(source.finished_dates(), APPEND)
        require_same_contents(
            source.read(dates), target.with_all_columns().read(dates), target.path
        )

    def _replace(self, df: DataFrame, dates: list[str], mode: str) -> None:
        # Dynamic overwrite keeps the old files until the job commits, but does not clear partitions with no new rows.
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).save(self.path)

    def _empty(self, dates: list[str]) -> None:
        for date in dates:
            if self._has_data(date) or files.exists(self.spark, self._marker(date)):
                self._writer(create_local_dataframe(self.spark, self.schema)).mode(
                    "overwrite"
                ).save(self._folder(date))

    def _mark_finished(self, dates: list[str], mode: str) -> None:
        for date in dates:
            files.write_text(self.spark, self._marker(date))

    def _conform(self, df: DataFrame, target_schema: StructType) -> DataFrame:
        if conflicts := find_conflicting_columns(df.schema, target_schema):
            raise SchemaConflictError(self.path, conflicts)
        if df.columns == target_schema.names:
            return df
        missing_columns = {
            field.name: lit(None).cast(field.dataType)
            for field in target_schema
            if field.name not in df.columns
        }
        return df.withColumns(missing_columns).select(*target_schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.format).partitionBy("ingest_date")
        return writer.options(
            partitionOverwriteMode="static",
            **files.NO_SUCCESS_FILE,
            **files.compression(self.spark),
        )

    def _folder(self, date: str) -> str:
        return f"{self.path}/ingest_date={date}"

    def _marker(self, date: str) -> str:
        return f"{self._folder(date)}/{files.FINISHED_MARKER}"

    def _has_data(self, date: str) -> bool:
        return files.has_data(self.spark, self._folder(date))

    def _marked_dates(self) -> list[str]:
        return self._dates_matching(f"/{files.FINISHED_MARKER}")

    def _dates_matching(self, suffix: str) -> list[str]:
        matches = files.glob(self.spark, self._folder("*") + suffix)
        return list(
            filter(
                is_ingest_date,
                (match.removesuffix(suffix).rpartition("=")[2] for match in matches),
            )
        )


class SnapshotTable(Table):
    """A table that holds the snapshot of a single run date, as used by the gold layer.

    A rebuild is written alongside the current snapshot, then a marker with the next sequence number switches readers
    to it. The old snapshot is cleared only after that, so a failed rebuild leaves the last good snapshot current.
    """

    def dates(self) -> list[str]:
        """Return the date of the current snapshot, if any."""
        return [date for _, date in self._snapshots()[-1:]]

    def finished_dates(self) -> list[str]:
        """Return the same result as `dates`, since uncommitted snapshots are not part of the table."""
        return self.dates()

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current snapshot, or no rows if `dates` excludes it. A full read fails if none is committed."""
        current_dates = self.dates()
        if dates is None and not current_dates:
            raise SnapshotNotFoundError(f"{self.path} has no finished snapshot")
        return super().read(
            current_dates
            if dates is None
            else set(current_dates) & set(normalize_dates(dates))
        )

    def _snapshots(self) -> list[tuple[int, str]]:
        sequence_by_date = {
            date: files.read_first_line(self.spark, self._marker(date))
            for date in self._marked_dates()
        }
        return sorted(
            (int(sequence or 0), date) for date, sequence in sequence_by_date.items()
        )

    def _mark_finished(self, dates: list[str], mode: str) -> None:
        for date in dates:
            latest_sequence, _ = max(self._snapshots(), default=(0, None))
            files.write_text(self.spark, self._marker(date), str(latest_sequence + 1))


class DeltaLakeTable(Table):
    """A table backed by the Delta Lake connector, which must be on the classpath.

    Partition directories remain after their rows are overwritten, so dates cannot be inferred by listing them.
    """

    def dates(self) -> list[str]:
        """List the dates that have rows, plus those written empty since the last overwrite."""
        return (
            sorted({*delivery_dates(self.read()), *self._written_dates()})
            if self.exists()
            else []
        )

    def finished_dates(self) -> list[str]:
        """List all dates, since Delta commits are atomic."""
        return self.dates()

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only the given dates."""
        df = self._load().to(self.schema)
        return (
            df
            if dates is None
            else df.filter(col("ingest_date").isin(normalize_dates(dates)))
        )

    def stored_schema(self) -> StructType:
        """Return the schema from the transaction log, or the declared schema for a new table."""
        return self._load().schema if self.exists() else self.schema

    def write_nothing(self, dates: Dates, mode: str = REPLACE) -> dict[str, int]:
        """Commit an empty replace or append. A real write is needed: the table exists only through its Delta log."""
        return self.write(create_local_dataframe(self.spark, self.schema), dates, mode)

    def with_all_columns(self) -> Table:
        """Return the table with the schema from its transaction log."""
        return replace(self, schema=self.stored_schema())

    def file_sizes(self, date: str) -> list[int]:
        """Not supported, since only the transaction log tracks which files are active."""
        raise NotImplementedError(
            "the files of a Delta table are managed by its own OPTIMIZE and VACUUM"
        )

    def withdraw(self, dates: Dates) -> None:
        """Delete the rows of the given dates and remove those dates from the commit marker."""
        if self.exists():
            self.write_nothing(dates)
            self._mark_finished(
                sorted(set(self._written_dates()) - set(normalize_dates(dates))),
                OVERWRITE,
            )

    def _load(self) -> DataFrame:
        return self.spark.read.format(self.format).load(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # mergeSchema is safe here because any new columns have already been validated.
        return super()._writer(df).option("mergeSchema", True)

    def _replace(self, df: DataFrame, dates: list[str], mode: str) -> None:
        overwrite_options = (
            {} if mode == OVERWRITE else {"replaceWhere": _build_date_predicate(dates)}
        )
        self._writer(df).mode("overwrite").options(**overwrite_options).save(self.path)

    def _empty(self, dates: list[str]) -> None:
        """No-op: replaceWhere has already cleared the partitions that received no new rows."""

    def _mark_finished(self, dates: list[str], mode: str) -> None:
        existing_dates = [] if mode == OVERWRITE else self._written_dates()
        files.write_text(
            self.spark,
            f"{self.path}/{files.FINISHED_MARKER}",
            " ".join(sorted({*existing_dates, *dates})),
        )

    def _written_dates(self) -> list[str]:
        marker_path = f"{self.path}/{files.FINISHED_MARKER}"
        return (
            (files.read_first_line(self.spark, marker_path) or "").split()
            if files.exists(self.spark, marker_path)
            else []
        )


def open_table(
    spark: SparkSession,
    layer_path: str,
    name: str,
    table_format: str = "parquet",
    schema: StructType | None = None,
) -> Table:
    """Open a layer's table by name. Bronze, silver and gold tables default to their declared schema."""
    is_gold = schema is None and name in GOLD_SCHEMAS
    table_class = (
        DeltaLakeTable
        if table_format == "delta"
        else SnapshotTable if is_gold else Table
    )
    return table_class(
        spark,
        f"{layer_path.rstrip('/')}/{name}",
        schema or TABLE_SCHEMAS[name],
        table_format,
    )


def delivery_dates(df: DataFrame) -> list[str]:
    """Return the distinct ingest dates. This collects at most one row per calendar day."""
    return normalize_dates(
        row.ingest_date for row in df.select("ingest_date").distinct().collect()
    )


def grouped_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by ingest date to avoid writing one file per task per date. Skewed partitions are split."""
    return df.hint("rebalance", "ingest_date")


def _observe_and_validate_dates(
    df: DataFrame, dates: list[str]
) -> tuple[DataFrame, Observation]:
    """Observe the row count and ingest dates during the write, and fail it on any row outside `dates`."""
    observation = Observation()
    raise_error_sql = "raise_error(format_string('a row of %s is not of the dates being written', ingest_date))"
    df = df.withColumn(
        "ingest_date",
        expr(f"if({_build_date_predicate(dates)}, ingest_date, {raise_error_sql})"),
    )
    df = df.observe(
        observation, expr("count(*) AS rows"), expr("collect_set(ingest_date) AS dates")
    )
    # Use a literal for a single date: Spark sorts a write by its partition column unless it is known to be constant.
    return (
        df.withColumn("ingest_date", lit(dates[0])) if len(dates) == 1 else df
    ), observation


def _build_date_predicate(dates: list[str]) -> str:
    date_literals = ", ".join(f"'{date}'" for date in dates)
    return f"ingest_date IN ({date_literals})"
