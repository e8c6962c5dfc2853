"""Raw to bronze: parse raw files into typed columns, add the ingest date, and quarantine malformed records."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit, make_valid_utf8

from tillhouse.dates import Dates, normalize_dates
from tillhouse.plans.stage import StepCounts, RunReport, Step, run_stage
from tillhouse.schemas import LINEAGE_SCHEMA, RAW_SCHEMAS, TEXT, columns
from tillhouse.sources import files, raw
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.tables import (
    REPLACE,
    SchemaConflictError,
    Table,
    find_conflicting_columns,
    open_table,
)

QUARANTINE_SCHEMA = columns(*columns(line_text=TEXT, reason=TEXT), *LINEAGE_SCHEMA)


@dataclass(frozen=True)
class BronzeTable:
    """A bronze table and the quarantine table for its malformed records."""

    name: str
    rows: Table
    quarantine: Table

    def store(
        self, parsed_df: DataFrame, dates: Dates, mode: str = REPLACE
    ) -> dict[str, StepCounts]:
        """Write valid records to the table and quarantine the rest. Cache `parsed_df` first, as it is read twice."""
        if not (dates := normalize_dates(dates)):
            return {}
        observation = Observation()
        valid_df = parsed_df.observe(
            observation, count("reason").alias("faults")
        ).filter("reason IS NULL")
        valid_counts = self.rows.write(
            valid_df.drop("line_text", "reason"), dates, mode
        )
        if observation.get["faults"]:
            rejected_counts = self.quarantine.write(
                parsed_df.filter("reason IS NOT NULL").to(QUARANTINE_SCHEMA),
                dates,
                mode,
            )
        else:
            rejected_counts = self.quarantine.write_nothing(dates, mode)
        return {
            date: StepCounts(
                valid_counts[date] + rejected_counts[date], valid_counts[date]
            )
            for date in valid_counts
        }

    def ingest(
        self,
        raw_path: str,
        dates: Dates,
        raw_format: str = "csv",
        mode: str = REPLACE,
        by_header: bool = False,
    ) -> dict[str, StepCounts]:
        """Load the table's raw files for the given dates, skipping dates that have no file."""
        spark = self.rows.spark
        schema = RAW_SCHEMAS[self.name]
        expected_paths = {
            date: raw.delivery_path(raw_path, date, self.name, raw_format)
            for date in normalize_dates(dates)
        }
        paths = {
            date: path
            for date, path in expected_paths.items()
            if files.exists(spark, path)
        }
        if not paths:
            return {}
        if raw_format == "csv" and by_header:
            return {
                date: self._ingest_by_header(date, path, mode)
                for date, path in paths.items()
            }
        if raw_format == "csv":
            with raw.records_of(
                raw.parse_lines(raw.read_lines(spark, list(paths.values())), schema)
            ) as records_df:
                return self.store(records_df, paths, mode)
        source_schema = spark.read.parquet(*paths.values(), mergeSchema=True).schema
        if conflicts := find_conflicting_columns(source_schema, schema):
            raise SchemaConflictError(self.rows.path, conflicts)
        row_counts = self.rows.write(
            raw.read_parquet(spark, list(paths.values()), schema), paths, mode
        )
        return {
            date: StepCounts(row_count, row_count)
            for date, row_count in row_counts.items()
        }

    def _ingest_by_header(self, date: str, path: str, mode: str) -> StepCounts:
        """Parse each part file using its own header, quarantining all of its lines if the header is invalid."""
        spark = self.rows.spark
        declared_schema = RAW_SCHEMAS[self.name]
        parsed_df = create_local_dataframe(
            spark, columns(*declared_schema, *QUARANTINE_SCHEMA)
        )
        changed_header = None
        rejection_reason = None
        for header, part_files in raw.group_parts_by_header(spark, path).items():
            column_names, lines_df = [
                name.lower() for name in raw.parse_header(header)
            ], raw.read_lines(spark, [path], part_files)
            if unexpected_columns := list(
                Counter(column_names) - Counter(declared_schema.names)
            ):
                rejection_reason = f"the header has undeclared or repeated names: {', '.join(map(repr, unexpected_columns))}"
                lines_df = lines_df.select(
                    make_valid_utf8("line_text").alias("line_text"),
                    *LINEAGE_SCHEMA.names,
                )
                lines_df = lines_df.withColumn("reason", lit(rejection_reason))
            else:
                lines_df = raw.parse_lines(
                    lines_df, columns(*(declared_schema[name] for name in column_names))
                )
            parsed_df = parsed_df.unionByName(lines_df, allowMissingColumns=True)
            changed_header = (
                changed_header if column_names == declared_schema.names else header
            )
        with raw.records_of(parsed_df) as records_df:
            return self.store(records_df, date, mode)[date]._replace(
                changed_header=changed_header, refusal=rejection_reason
            )


def open_bronze(
    spark: SparkSession,
    bronze_path: str,
    table_name: str,
    table_format: str = "parquet",
) -> BronzeTable:
    """Open a bronze table and its quarantine table, which is stored under `{bronze_path}/_quarantine`."""
    quarantine_table = open_table(
        spark, f"{bronze_path}/_quarantine", table_name, table_format, QUARANTINE_SCHEMA
    )
    return BronzeTable(
        table_name,
        open_table(spark, bronze_path, table_name, table_format),
        quarantine_table,
    )


def run_bronze(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    ingest_date: Dates,
    *,
    tables: Iterable[str] = tuple(RAW_SCHEMAS),
    raw_format: str = "csv",
    table_format: str = "parquet",
    mode: str = REPLACE,
    by_header: bool = False,
    allow_missing: bool = False,
) -> RunReport:
    """Ingest `{raw_path}/{date}/{table}.{raw_format}` for one or more dates, in one job per table.

    Business rules are not applied at this stage, so negative prices and future dates are loaded. CSV fields map to
    columns by position, or by case-insensitive name with `by_header`. When mapping by name, missing columns are null,
    header drift is reported, and a file with an undeclared or duplicate column name is rejected.
    """
    if raw_format not in raw.RAW_FORMATS:
        raise ValueError(
            f"raw files must be {' or '.join(raw.RAW_FORMATS)}, not {raw_format!r}"
        )
    dates = normalize_dates(ingest_date)
    bronze_tables = [
        open_bronze(spark, bronze_path, name, table_format) for name in tables
    ]
    ingest_args = (raw_path, dates, raw_format, mode, by_header)
    steps = [
        Step(table.name, table.name, partial(table.ingest, *ingest_args))
        for table in bronze_tables
    ]
    return run_stage(spark, "bronze", dates, steps, allow_missing)
