"""Incrementally ingest dated CSV directories, discovering new files automatically."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.plans.bronze import open_bronze
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import run_concurrently
from tillhouse.sources import files, raw
from tillhouse.sources.tables import delivery_dates
from tillhouse.streaming.runner import create_file_stream_reader, run_available_now


def ingest_new_files(
    spark: SparkSession,
    raw_path: str,
    bronze_path: str,
    *,
    tables: Iterable[str] = tuple(RAW_SCHEMAS),
    table_format: str = "parquet",
    max_batch_bytes: int | None = None,
) -> None:
    """Ingest CSV files that arrived since the last run into bronze and its quarantine, using one stream per table.

    If a file's date is already in bronze, due to a replayed batch or a late-arriving part, that partition is
    reloaded from the full delivery, so no line is stored twice. Directories not named for a valid date are
    ignored. `max_batch_bytes` limits how much of a backlog is cached at once; keep it well above the size of a
    delivery, since a delivery that spans two micro-batches is read twice.
    """

    def ingest_table(table_name: str) -> None:
        delivery_glob = raw.delivery_path(raw_path, raw.DATE_GLOB, table_name)

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            target = open_bronze(
                batch_df.sparkSession, bronze_path, table_name, table_format
            )
            numbered_lines = raw.add_line_numbers(
                batch_df, files.glob(spark, delivery_glob)
            )
            lines = numbered_lines.filter(
                "try_cast(ingest_date AS DATE) >= DATE '0001-01-01'"
            )
            with raw.records_of(
                raw.parse_lines(lines, RAW_SCHEMAS[table_name])
            ) as records_df:
                batch_dates = set(delivery_dates(records_df))
                existing_dates = set(target.rows.dates())
                new_dates = sorted(batch_dates - existing_dates)
                target.store(
                    records_df.filter(col("ingest_date").isin(new_dates)), new_dates
                )
            target.ingest(raw_path, batch_dates & existing_dates)

        stream_df = raw.scan_lines(
            create_file_stream_reader(spark, max_batch_bytes), delivery_glob
        )
        run_available_now(
            stream_df.writeStream.foreachBatch(process_batch),
            f"{bronze_path}/_checkpoints/{table_name}",
        )

    run_concurrently(spark, ingest_table, tables)
