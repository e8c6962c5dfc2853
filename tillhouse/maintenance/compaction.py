"""Compact the small files left by repeated appends without changing the table's contents."""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.checksums import require_same_contents
from tillhouse.operators.joins import union_all
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import Table, grouped_by_date

TARGET_FILE_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    """File statistics for one date partition before and after compaction."""

    ingest_date: str
    files_before: int
    files_after: int
    bytes_after: int


class _FileCounts(NamedTuple):
    present: int
    wanted: int


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Rewrite date partitions whose files average under half the target size, and return results for all partitions.

    A staging copy is validated against the original rows and used to measure the compacted size. It then replaces
    those partitions in a single job, which leaves the old files in place on failure. Not safe with concurrent writers.
    """
    before = {date: table.file_sizes(date) for date in table.dates()}
    if dates_to_compact := [
        date
        for date, sizes in before.items()
        if len(sizes) > 1 + 2 * sum(sizes) / target_bytes
    ]:
        table = table.with_all_columns()
        staging = Table(
            table.spark,
            new_scratch_path(table.spark, "compacted"),
            table.schema,
            table.format,
        )
        staging.write(grouped_by_date(table.read(dates_to_compact)), dates_to_compact)
        require_same_contents(
            table.read(dates_to_compact),
            staging.read(dates_to_compact),
            f"the compacted copy of {table.path}",
        )
        file_counts = {
            date: _FileCounts(len(sizes), max(1, math.ceil(sum(sizes) / target_bytes)))
            for date, sizes in zip(
                dates_to_compact, map(staging.file_sizes, dates_to_compact)
            )
        }
        table.write(
            _in_files(staging.read(dates_to_compact), file_counts),
            dates_to_compact,
            widen=True,
        )
    after = {date: table.file_sizes(date) for date in dates_to_compact}
    return [
        CompactionResult(
            date, len(sizes), len(after.get(date, sizes)), sum(after.get(date, sizes))
        )
        for date, sizes in before.items()
    ]


def _in_files(df: DataFrame, file_counts: dict[str, _FileCounts]) -> DataFrame:
    """Repartition each date to its target file count. Only dates whose files must be split are shuffled."""

    def repartition_date(date: str, n_current: int, n_target: int) -> DataFrame:
        date_df = df.filter(col("ingest_date") == date)
        can_coalesce = n_target == 1 or n_target <= min(
            n_current, date_df.rdd.getNumPartitions()
        )
        return (
            date_df.coalesce(n_target)
            if can_coalesce
            else date_df.repartition(n_target)
        )

    # Needed even when empty: otherwise Spark would run a union of single-partition inputs as a single task.
    other_dates_df = df.filter(~col("ingest_date").isin(list(file_counts)))
    return union_all(
        [
            other_dates_df,
            *(repartition_date(date, *counts) for date, counts in file_counts.items()),
        ]
    )
