"""Backfill missed silver runs."""

from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import date_range
from tillhouse.plans.silver import CLEANINGS, Cleaning, run_silver
from tillhouse.schemas import BIGINT, TEXT, columns
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.tables import open_table

# Dates are processed in batches of this size, so a long backfill saves its progress after each batch.
DATES_PER_JOB = 31

_BACKFILL_REPORT_SCHEMA = columns(
    table_name=TEXT, ingest_date=TEXT, outcome=TEXT, silver_rows=BIGINT
)


def backfill_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    start_date: str,
    end_date: str,
    *,
    cleanings: Iterable[Cleaning] = CLEANINGS,
    table_format: str = "parquet",
) -> DataFrame:
    """Process the dates in a range that exist in bronze but are not complete in silver, skipping completed dates.

    Returns one row per table and calendar day with its outcome (no_delivery, already_done or processed) and the
    silver row count after the backfill.
    """
    dates = date_range(start_date, end_date)

    def backfill_table(cleaning: Cleaning) -> list[tuple]:
        silver_table = open_table(spark, silver_path, cleaning.target, table_format)
        bronze_dates = set(dates) & set(
            open_table(spark, bronze_path, cleaning.source, table_format).dates()
        )
        pending_dates = sorted(bronze_dates - set(silver_table.finished_dates()))
        for offset in range(0, len(pending_dates), DATES_PER_JOB):
            batch_dates = pending_dates[offset : offset + DATES_PER_JOB]
            run_silver(
                spark,
                bronze_path,
                silver_path,
                batch_dates,
                cleanings=[cleaning],
                table_format=table_format,
            )
        outcomes = dict.fromkeys(bronze_dates, "already_done") | dict.fromkeys(
            pending_dates, "processed"
        )
        row_counts = silver_table.row_counts(set(dates) & set(silver_table.dates()))
        return [
            (
                cleaning.target,
                date,
                outcomes.get(date, "no_delivery"),
                row_counts.get(date, 0),
            )
            for date in dates
        ]

    return create_local_dataframe(
        spark,
        _BACKFILL_REPORT_SCHEMA,
        chain.from_iterable(run_concurrently(spark, backfill_table, cleanings)),
    )
