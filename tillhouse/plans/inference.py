"""Ingest with schema inference: infer each file's types, report schema drift, and reject incompatible files.

Spark's inferSchema produces a single schema for all files in a read, and a repeated header row makes every column
a string. This module infers a separate schema for each file in a single aggregation.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    posexplode,
    when,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from tillhouse.dates import Dates, normalize_dates
from tillhouse.functions.csv_text import (
    FIELD_TYPES,
    field_at,
    get_field_type,
    split_fields,
)
from tillhouse.plans.bronze import BronzeTable, open_bronze
from tillhouse.schemas import BIGINT, INT, LINEAGE_SCHEMA, RAW_SCHEMAS, TEXT, columns
from tillhouse.session import run_concurrently
from tillhouse.sources import files, raw
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import APPEND, find_conflicting_columns

_FILE_KEY_SCHEMA = columns(ingest_date=TEXT, table_name=TEXT)
_HEADER_FIELD_SCHEMA = columns(
    *_FILE_KEY_SCHEMA, column_position=INT, column_name=TEXT, declared_type=TEXT
)
_APPEND_RESULT_SCHEMA = columns(
    *_FILE_KEY_SCHEMA,
    accepted=BooleanType(),
    conflicts=TEXT,
    rows_added=BIGINT,
    table_rows=BIGINT,
)


@dataclass(frozen=True)
class CsvFile:
    """A raw CSV file and its header line."""

    ingest_date: str
    table: str
    path: str
    header: str

    @property
    def column_names(self) -> list[str]:
        """The column names parsed from the header."""
        return raw.parse_header(self.header)

    def declared_type(self, column_name: str) -> str | None:
        """Return the column's type in the table's declared schema, or None if the column is not declared."""
        declared_schema = RAW_SCHEMAS[self.table]
        return (
            get_field_type(declared_schema[column_name].dataType).name
            if column_name in declared_schema.names
            else None
        )


class AppendResult(NamedTuple):
    """The result of an attempt to append a file to bronze."""

    ingest_date: str
    table_name: str
    accepted: bool
    conflicts: str
    rows_added: int
    table_rows: int


def find_files(spark: SparkSession, raw_path: str, dates: Dates) -> list[CsvFile]:
    """List the non-empty CSV files for the given ingest dates, oldest first."""
    paths = {
        (date, table_name): raw.delivery_path(raw_path, date, table_name)
        for date in normalize_dates(dates)
        for table_name in RAW_SCHEMAS
    }
    return [
        CsvFile(date, table_name, path, header)
        for (date, table_name), path in paths.items()
        if files.exists(spark, path)
        for header in list(raw.group_parts_by_header(spark, path))[:1]
    ]


def infer_types(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Infer the narrowest type for each column of each file, and flag drift from the declared type.

    Lines with too few or too many fields are included, so a single malformed value widens its column's type.
    """
    header_fields = [
        (file.ingest_date, file.table, position, name, file.declared_type(name))
        for file in csv_files
        for position, name in enumerate(file.column_names, start=1)
    ]
    max_columns = max([1, *(len(file.column_names) for file in csv_files)])
    candidate_types = [field_type for field_type in FIELD_TYPES if field_type.pattern]
    type_match_exprs = [
        when(expr(f"every({field_type.parse('text')} IS NOT NULL)"), field_type.name)
        for field_type in candidate_types
    ]
    inferred_types_df = (
        _read_data_lines(spark, csv_files)
        .select(*_FILE_KEY_SCHEMA.names, split_fields(col("line_text"), max_columns))
        .select(
            *_FILE_KEY_SCHEMA.names,
            posexplode(array(*map(field_at, range(max_columns)))).alias(
                "index", "text"
            ),
        )
        .filter(col("text").isNotNull())
        .groupBy(*_FILE_KEY_SCHEMA.names, (col("index") + 1).alias("column_position"))
        .agg(coalesce(*type_match_exprs).alias("inferred_type"))
    )
    return (
        create_local_dataframe(spark, _HEADER_FIELD_SCHEMA, header_fields)
        .join(inferred_types_df, [*_FILE_KEY_SCHEMA.names, "column_position"], "left")
        .fillna({"inferred_type": "string"})
        .select(
            *_FILE_KEY_SCHEMA.names,
            "column_position",
            "column_name",
            "inferred_type",
            "declared_type",
            _has_type_drift(),
        )
    )


def append_inferred(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    dates: Dates,
    table_format: str = "parquet",
) -> DataFrame:
    """Append each file whose inferred schema is compatible with its bronze table, and return one result per file.

    Columns are matched by header name, in any order, and missing columns are null. An unknown column or a type
    mismatch rejects the whole file before any of it is written. The remaining files are still processed.
    """
    csv_files = find_files(spark, raw_path, dates)
    schemas = _infer_schemas(spark, csv_files)

    def append_table_files(table_name: str) -> list[AppendResult]:
        target_table = open_bronze(spark, bronze_path, table_name, table_format)
        return [
            _append_if_compatible(
                target_table, file, schemas[file.ingest_date, table_name]
            )
            for file in csv_files
            if file.table == table_name
        ]

    return create_local_dataframe(
        spark,
        _APPEND_RESULT_SCHEMA,
        (
            result
            for table_results in run_concurrently(
                spark, append_table_files, RAW_SCHEMAS
            )
            for result in table_results
        ),
    )


def _append_if_compatible(
    target_table: BronzeTable, file: CsvFile, inferred_schema: StructType
) -> AppendResult:
    target_table.rows.create()
    target_schema = StructType(
        [
            field
            for field in target_table.rows.stored_schema()
            if field.name not in LINEAGE_SCHEMA.names
        ]
    )
    conflicts = find_conflicting_columns(inferred_schema, target_schema)
    rows_added = 0
    if not conflicts:
        with cached(
            raw.parse_lines(
                _read_data_lines(target_table.rows.spark, [file]), inferred_schema
            )
        ) as records_df:
            rows_added = target_table.store(records_df, file.ingest_date, APPEND)[
                file.ingest_date
            ].rows_kept
    return AppendResult(
        file.ingest_date,
        file.table,
        not conflicts,
        ",".join(conflicts),
        rows_added,
        target_table.rows.read().count(),
    )


def _infer_schemas(
    spark: SparkSession, csv_files: Sequence[CsvFile]
) -> dict[tuple[str, str], StructType]:
    data_types = {field_type.name: field_type.data_type for field_type in FIELD_TYPES}
    schemas = defaultdict(StructType)
    for row in sorted(
        infer_types(spark, csv_files).collect(), key=lambda row: row.column_position
    ):
        schemas[row.ingest_date, row.table_name].add(
            StructField(row.column_name, data_types[row.inferred_type])
        )
    return schemas


def _read_data_lines(spark: SparkSession, csv_files: Sequence[CsvFile]) -> DataFrame:
    """Read the files' lines with their table name, excluding blank lines and lines that match their file's header."""
    header_rows = [(file.ingest_date, file.table, file.header) for file in csv_files]
    headers_df = create_local_dataframe(
        spark, columns(*_FILE_KEY_SCHEMA, line_text=TEXT), header_rows
    )
    lines_df = raw.drop_blank_lines(
        raw.read_lines(spark, [file.path for file in csv_files])
    )
    return lines_df.join(broadcast(headers_df), headers_df.columns, "anti")


def _has_type_drift() -> Column:
    return (~col("inferred_type").eqNullSafe(col("declared_type"))).alias("drifted")
