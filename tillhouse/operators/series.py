"""Operators on ordered rows: distributed running totals and time series gap filling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.dedupe import SortOrder
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class RangePartitionedRows:
    """Rows split into range partitions of roughly equal size, for computing distributed running totals.

    A window over a key sends all of its rows to one task. Here a hot key, or the whole table if there are no
    keys, spans many partitions. Each is summed independently and then offset by the preceding partitions' totals.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order_by: SortOrder

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: SortOrder
    ) -> RangePartitionedRows:
        """Range-partition rows that are unique on `keys` and `order_by`. Materialise them, as bounds vary by run."""
        partitioned = df.repartitionByRange(*keys, *order_by)
        return cls(
            materialize(
                partitioned.withColumn("_slice", spark_partition_id()), "slices"
            ),
            keys,
            order_by,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including any running total columns added so far."""
        return self.sliced.drop("_slice")

    def with_running_total(
        self, output_col: str, value: Column
    ) -> RangePartitionedRows:
        """Add the cumulative sum of `value` per key, including the current row. `value` must be a non-null number."""
        slice_key = struct(*self.keys, "_slice")
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        # Only one key can span each partition boundary, so this has fewer rows than there are partitions.
        offsets = (
            self.sliced.groupBy(*self.keys, "_slice")
            .agg(F.sum(value).alias("_total"))
            .select(
                slice_key.alias("_stretch"),
                F.sum("_total").over(preceding_window).alias("_carry"),
            )
            .filter(col("_carry").isNotNull())
        )
        local_window = Window.partitionBy(*self.keys, "_slice").orderBy(*self.order_by)
        with_totals = (
            self.sliced.withColumn(
                output_col,
                F.sum(value).over(
                    local_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .join(broadcast(offsets), slice_key == col("_stretch"), "left")
            .withColumn(output_col, col(output_col) + coalesce("_carry", lit(0)))
            .drop("_stretch", "_carry")
        )
        return replace(self, sliced=with_totals)


def fill_calendar(
    totals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    interval: str,
    end_date: Column,
) -> DataFrame:
    """Zero-fill each key's missing periods, from its first period through `end_date`.

    `totals` must have one row per key and period, none later than `end_date`, so window size is bounded by the
    date range. `interval` is the period length, such as "7 days".
    """
    measures = [name for name in totals.columns if name not in (*keys, date_col)]
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    periods = sequence(date_col, "_until", expr(f"INTERVAL {interval}"))
    return (
        totals.withColumn("_until", coalesce(date_sub(next_date, 1), end_date))
        .select(*keys, posexplode(periods).alias("_gap", date_col), *measures)
        .withColumns(
            {name: when(col("_gap") == 0, col(name)).otherwise(0) for name in measures}
        )
        .drop("_gap")
    )
