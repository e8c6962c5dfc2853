"""Deduplicate and select top rows per key, using an explicit sort order for deterministic results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when

SortOrder = Sequence[Column | str]

_FINAL_ROUND = -1


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, top_n: int, rank_col: str
) -> DataFrame:
    """Return the first `top_n` rows per key, numbered from 1 in `rank_col`. Null is treated as a regular key.

    Spark applies the limit on both sides of the shuffle, so a hot key shuffles at most `top_n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row per key. Rows that tie on `order_by` are assumed to be duplicates."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the row with the latest `ingest_date` per key, breaking ties by lowest `line_no` if that column exists."""
    tiebreakers = ["line_no"] if "line_no" in df.columns else []
    return first_per_key(df, [key], [desc("ingest_date"), *tiebreakers])


def mark_first(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, flag_col: str
) -> DataFrame:
    """Return all rows, with `flag_col` true on the row that `first_per_key` would keep for each key.

    A single window would send all of a key's rows to one task. Instead, rows are ranked within each input
    partition, and only the first row per key from each partition is ranked globally.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat", when(is_first, _FINAL_ROUND).otherwise(col("_heat")))
        .withColumn(flag_col, is_first & (col("_heat") == _FINAL_ROUND))
        .drop("_heat")
    )
