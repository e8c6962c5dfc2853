"""Readers for the raw zone: `{raw}/{yyyy-MM-dd}/{table}.csv` or `.parquet`.

A delivery too large for one file is a directory of the same name containing part files, each CSV part with its own
header. Parts are ordered by a natural sort of their names. Each row gets a `line_no` that increases monotonically
within and across parts. It is derived from the offset of the input split, so it is not consecutive, but it requires
no shuffle or extra scan.
"""

import csv
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, shiftleft, shiftright, zeroifnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillhouse.dates import is_ingest_date
from tillhouse.functions.csv_text import (
    CORRUPT_RECORD_COLUMN,
    field_at,
    get_field_type,
    split_fields,
)
from tillhouse.schemas import BIGINT, LINEAGE_SCHEMA, TEXT, columns
from tillhouse.sources import files
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import cached

RAW_FORMATS = ("csv", "parquet")
DATE_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

_PART_FILE_SCHEMA = columns(ingest_date=TEXT, _folder=TEXT, _file=TEXT, _part=BIGINT)
# The last three components of the input file path. These are extracted for every row, so a regular
# expression would cost more than parsing the row itself.
_FILE, _FOLDER, _OUTER_FOLDER = (
    f"substring_index(substring_index(_metadata.file_path, '/', -{depth}), '/', 1)"
    for depth in (1, 2, 3)
)
_IS_PART_FILE_SQL = f"contains({_FOLDER}, '.')"
# Number of low bits in line_no that hold the position within a part. The high bits hold the part index.
_POSITION_BITS = 43
# The low 33 bits of monotonically_increasing_id hold the row index within the partition.
_PARTITION_ROW_MASK = (1 << 33) - 1


def delivery_path(raw_path: str, date: str, table: str, raw_format: str = "csv") -> str:
    """Return the path of a table's delivery for the given date."""
    return f"{raw_path.rstrip('/')}/{date}/{table}.{raw_format}"


def list_delivery_dates(
    spark: SparkSession, raw_path: str, table: str = "*", raw_format: str = "csv"
) -> list[str]:
    """List the dates that have a delivery for the given table, or for any table by default."""
    paths = files.glob(spark, delivery_path(raw_path, DATE_GLOB, table, raw_format))
    return sorted(
        filter(is_ingest_date, {files.get_path_name(path, 1) for path in paths})
    )


def list_part_files(spark: SparkSession, path: str) -> list[str]:
    """List a delivery's files in natural sort order. Order matters: deduplication depends on each ID's first line."""

    def natural_sort_key(part: str) -> list[str | int]:
        tokens = re.split("([0-9]+)", files.get_path_name(part))
        return [
            int(token) if index % 2 else token for index, token in enumerate(tokens)
        ]

    return sorted(files.list_data_files(spark, path), key=natural_sort_key)


def group_parts_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group a CSV delivery's part files by header line, preserving order and skipping empty files."""
    parts_by_header = defaultdict(list)
    for part in list_part_files(spark, path):
        parts_by_header[files.read_first_line(spark, part)].append(part)
    return {
        header: parts for header, parts in parts_by_header.items() if header is not None
    }


def parse_header(header: str) -> list[str]:
    """Split a header into untrimmed field names. An empty header yields a single empty name."""
    return next(csv.reader([header])) or [""]


def read_lines(
    spark: SparkSession, paths: Sequence[str], parts: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV deliveries, or only the given `parts`, as numbered lines, including headers and blank lines."""
    return add_line_numbers(scan_lines(spark.read, list(parts or paths)), paths)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read files as text lines, with the file metadata that `add_line_numbers` requires."""
    return (
        reader.format("text").load(paths).selectExpr("value AS line_text", "_metadata")
    )


def add_line_numbers(lines: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add table_name, line_no and ingest_date to lines from the deliveries at `paths`. Call before any shuffle."""
    position_sql = f"_metadata.file_block_start + (monotonically_increasing_id() & {_PARTITION_ROW_MASK})"
    table_name_sql = f"substring_index(if({_IS_PART_FILE_SQL}, {_FOLDER}, {_FILE}), '.', 1) AS table_name"
    return _add_source_metadata(
        lines, ["line_text", table_name_sql], position_sql, paths
    )


def parse_lines(
    lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines into the schema's typed columns. Only malformed lines retain `line_text` and get a `reason`.

    Fields map to columns by position. Every field is validated regardless of column pruning, unlike with the
    CSV reader's built-in corrupt-record column, which only covers the columns a query references.
    """
    value_exprs = []
    error_cases = [
        f"WHEN {CORRUPT_RECORD_COLUMN} IS NOT NULL OR trim(line_text) = '' THEN 'the line does not have {len(schema)} fields'"
    ]
    for position, column in enumerate(schema):
        name = column.name
        field_type = get_field_type(column.dataType)
        field_sql = field_at(position)
        value_exprs.append(f"{field_type.parse(field_sql)} AS {name}")
        error_cases.append(
            f"WHEN {field_sql} IS NOT NULL AND {name} IS NULL THEN '{name} is not a valid {field_type.name}'"
        )
    malformed_text_sql = "nvl2(reason, make_valid_utf8(line_text), NULL) AS line_text"
    return (
        lines.select("*", split_fields(col("line_text"), len(schema)))
        .selectExpr("*", *value_exprs)
        .selectExpr("*", f"CASE {' '.join(error_cases)} END AS reason")
        .selectExpr(
            *schema.names, malformed_text_sql, "line_no", "ingest_date", "reason", *keep
        )
    )


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop raw or parsed lines that are empty or contain only spaces."""
    return lines.filter("trim(line_text) IS DISTINCT FROM ''")


@contextmanager
def records_of(parsed_lines: DataFrame) -> Iterator[DataFrame]:
    """Yield parsed lines without headers or blanks. The input must cover whole files and is cached until exit."""
    with cached(parsed_lines) as cached_df:
        grouped_by_file = cached_df.groupBy(
            "ingest_date", shiftright("line_no", _POSITION_BITS)
        )
        first_lines = grouped_by_file.agg(F.min("line_no").alias("line_no")).select(
            *LINEAGE_SCHEMA.names
        )
        # Collect one row per file so the aggregation is not recomputed for every action.
        headers_df = create_local_dataframe(
            cached_df.sparkSession, LINEAGE_SCHEMA, first_lines.collect()
        )
        yield drop_blank_lines(cached_df).join(
            broadcast(headers_df), LINEAGE_SCHEMA.names, "left_anti"
        ).select(*cached_df.columns)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet deliveries with an explicit schema, adding line_no and ingest_date."""
    return _add_source_metadata(
        spark.read.schema(schema).parquet(*paths), ["*"], "_metadata.row_index", paths
    )


def _add_source_metadata(
    df: DataFrame, select_exprs: Sequence[str], position_sql: str, paths: Sequence[str]
) -> DataFrame:
    """Select `select_exprs` plus line_no and ingest_date. `position_sql` gives a row's position within its file."""
    lineage_exprs = [
        f"{position_sql} AS line_no",
        f"if({_IS_PART_FILE_SQL}, {_OUTER_FOLDER}, {_FOLDER}) AS ingest_date",
    ]
    spark, part_index_rows = df.sparkSession, []
    for path in paths:
        parts = list_part_files(spark, path)
        if len(parts) << _POSITION_BITS > 1 << 63:
            raise ValueError(f"{path} has too many parts to number their lines")
        part_index_rows += [
            (*part.split("/")[-3:], index) for index, part in enumerate(parts) if index
        ]
    if not part_index_rows:
        return df.selectExpr(*select_exprs, *lineage_exprs)
    file_key_exprs = [
        f"{_FOLDER} AS _folder",
        f"url_decode(replace({_FILE}, '+', '%2B')) AS _file",
    ]
    # Safe to broadcast: this is no larger than the file listing Spark already holds in memory to plan the scan.
    part_index_df = broadcast(
        create_local_dataframe(spark, _PART_FILE_SCHEMA, part_index_rows)
    )
    joined_df = df.selectExpr(*select_exprs, *lineage_exprs, *file_key_exprs).join(
        part_index_df, _PART_FILE_SCHEMA.names[:-1], "left"
    )
    line_no = shiftleft(zeroifnull("_part"), _POSITION_BITS) + col("line_no")
    return joined_df.withColumn("line_no", line_no).drop(*_PART_FILE_SCHEMA.names[1:])
