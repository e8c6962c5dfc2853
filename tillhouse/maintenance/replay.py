"""Replay quarantined lines into bronze once their schema or delimiter issues are resolved."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.types import StructType

from tillhouse.operators.joins import union_all
from tillhouse.plans.bronze import BronzeTable
from tillhouse.schemas import LINEAGE_SCHEMA, RAW_SCHEMAS, columns
from tillhouse.sources import files, raw
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import APPEND, Table, delivery_dates


@dataclass(frozen=True)
class ReplayOptions:
    """Options for reparsing quarantined lines.

    `added_columns` maps table names to extra fields, which are expected only in files whose header lists them after
    the declared columns. `other_separator` is the fallback delimiter for lines that contain no commas.
    """

    added_columns: Mapping[str, StructType] = field(default_factory=dict)
    other_separator: str | None = None

    def widen(self, name: str, table: Table) -> Table:
        """Return the bronze table with the added columns in its schema. They are null for previously loaded rows."""
        current_schema = table.with_all_columns().schema
        new_fields = [
            column
            for column in self.added_columns.get(name, [])
            if column.name not in current_schema.names
        ]
        return replace(
            table,
            schema=columns(
                *current_schema[:-1], *new_fields, current_schema["ingest_date"]
            ),
        )

    def expects_added_columns(self, name: str, header: str) -> bool:
        """Return whether a file with this header contains the table's added columns."""
        if self.other_separator and "," not in header:
            header = header.replace(self.other_separator, ",")
        added = self.added_columns.get(name, StructType()).names
        return (
            bool(added)
            and raw.parse_header(header)[len(RAW_SCHEMAS[name]) :][: len(added)]
            == added
        )


def replay_quarantine(
    bronze: BronzeTable, raw_path: str, options: ReplayOptions
) -> dict[str, int]:
    """Reparse all of a table's quarantined lines and return the number moved to bronze per date.

    Lines keep their ingest date and source file position. Only headers are read from the raw zone. Rows are appended
    idempotently before their lines are removed from quarantine, so a failed replay can safely be rerun. Silver must
    be rerun for the returned dates.
    """
    spark = bronze.rows.spark
    dates_by_schema = defaultdict(list)
    for date in bronze.quarantine.dates():
        path = raw.delivery_path(raw_path, date, bronze.name)
        headers = (
            raw.group_parts_by_header(spark, path) if files.exists(spark, path) else {}
        )
        dates_by_schema[
            options.expects_added_columns(bronze.name, next(iter(headers), ""))
        ].append(date)
    if not dates_by_schema:
        return {}
    target = options.widen(bronze.name, bronze.rows)
    reparsed = (
        _reparse_quarantined_lines(bronze, dates, has_added_columns, options, target)
        for has_added_columns, dates in dates_by_schema.items()
    )
    reparsed = materialize(union_all(reparsed), "replayed-lines")

    valid_df = reparsed.filter("is_mended").select("record.*")
    dates = delivery_dates(valid_df)
    row_counts = target.write(
        valid_df.join(target.read(dates), LINEAGE_SCHEMA.names, "left_anti"),
        dates,
        APPEND,
        widen=True,
    )
    invalid_df = (
        reparsed.filter("NOT is_mended")
        .select("line.*")
        .filter(col("ingest_date").isin(dates))
    )
    bronze.quarantine.write(invalid_df, dates)
    return row_counts


def _reparse_quarantined_lines(
    bronze: BronzeTable,
    dates: list[str],
    has_added_columns: bool,
    options: ReplayOptions,
    target: Table,
) -> DataFrame:
    """Return each original quarantined `line`, whether it now parses (`is_mended`), and the parsed `record`."""
    schema = columns(
        *RAW_SCHEMAS[bronze.name],
        *(options.added_columns[bronze.name] if has_added_columns else []),
    )
    text = col("line_text")
    if separator := options.other_separator:
        text = when(text.contains(","), text).otherwise(
            F.replace(text, lit(separator), lit(","))
        )
    lines = bronze.quarantine.read(dates).select(
        text.alias("line_text"), *LINEAGE_SCHEMA.names, struct("*").alias("line")
    )
    parsed_df = raw.parse_lines(lines, schema, keep=["line"])
    values = (
        col(column.name) if column.name in parsed_df.columns else lit(None)
        for column in target.schema
    )
    record = struct(*values).cast(target.schema)
    return parsed_df.select(
        "line", isnull("reason").alias("is_mended"), record.alias("record")
    )
