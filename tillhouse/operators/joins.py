"""Skew-aware joins and union helpers."""

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

# Hot keys are detected by sampling. The sample affects only partitioning, never the join result.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
# Salt at most this many of the most frequent keys. Any other key holds under 0.2% of the rows.
_MAX_HOT_KEYS = 500


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), tables)


def union_with_label(
    tables: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union all tables, prepending a `label` column with each row's source table name."""
    return union_all(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)`, where `left` may have hot keys and `right` has few rows per key.

    If either side is within the session's broadcast threshold, a plain join is used. Otherwise, each hot key is
    salted across all shuffle partitions and its rows in `right` are replicated once per salt. Adaptive execution
    alone is not enough: it cannot split a join whose other side comes directly from an aggregate or window.

    The salt is a hash of the file path and row index. This distributes duplicate rows, is stable across task
    retries and preserves predicate pushdown. Rows without file metadata are salted by their values.
    Detecting hot keys takes an extra pass over `left`. If that is expensive to compute, pass as `like` a
    materialised DataFrame with a similar row count and the same hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated rows of a hot key")
    like = left if like is None else like
    sql_conf = left.sparkSession._jsparkSession.sessionState().conf()
    broadcast_threshold = sql_conf.autoBroadcastJoinThreshold()
    n_partitions = sql_conf.numShufflePartitions()
    right_bytes = _estimate_size_bytes(right)
    if (
        right_bytes <= broadcast_threshold
        or _estimate_size_bytes(like) <= broadcast_threshold
    ):
        return left.join(right, list(keys), how)
    if right_bytes <= broadcast_threshold * n_partitions:
        # `right` is evenly distributed, so each partition is small enough for a hash join, which avoids sorting `left`.
        right = right.hint("shuffle_hash")
    if not (hot_key_hashes := _find_hot_key_hashes(like, keys)):
        return left.join(right, list(keys), how)
    is_hot = xxhash64(*keys).isin(hot_key_hashes)
    salt = pmod(xxhash64(*_row_identity(left)), n_partitions).cast("int")
    salted = left.withColumn("_salt", when(is_hot, salt).otherwise(0))
    cast_keys = [col(key).try_cast(left.schema[key].dataType) for key in keys]
    max_salt = when(
        xxhash64(*cast_keys).isin(hot_key_hashes), n_partitions - 1
    ).otherwise(0)
    replicated = right.withColumn("_salt", explode(sequence(lit(0), max_salt)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Left join each row to the latest version of its key dated on or before the row's date.

    `versions` must have one row per key and date. The lookup runs over each key's distinct dates, so window size
    is bounded by the date range regardless of key skew. `df` is read more than once.
    """
    value_cols = [name for name in versions.columns if name not in (key, date_col)]
    lookup_keys = df.select(key, date_col).distinct().withColumn("_asked", lit(True))
    history = versions.select(
        key, date_col, lit(False).alias("_asked"), struct(*value_cols).alias("_version")
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    resolved_versions = (
        history.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_version", last("_version", ignorenulls=True).over(fill_window))
        .filter("_asked")
        .select(key, date_col, "_version.*")
    )
    return skew_join(df, resolved_versions, [key, date_col], "left")


def _row_identity(df: DataFrame) -> list[Column]:
    """Return columns that distinguish rows with the same key and are stable across task retries."""
    plan = df._jdf.queryExecution().analyzed()
    metadata = plan.metadataOutput()
    if (
        plan.collectLeaves().size() == 1
        and metadata.nonEmpty()
        and "row_index" in metadata.head().dataType().sql()
    ):
        return [
            df.metadataColumn("_metadata")[field]
            for field in ("file_path", "row_index")
        ]
    hashable_cols = [
        df[index]
        for index, (_, dtype) in enumerate(df.dtypes)
        if not re.search(r"map<|variant", dtype)
    ]
    # The partition id blocks predicate pushdown, which only matters for file sources.
    return hashable_cols if df.inputFiles() else [*hashable_cols, spark_partition_id()]


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    sampled = df.select(xxhash64(*keys).alias("key_hash")).sample(
        _SAMPLE_FRACTION, seed=0
    )
    frequent = (
        sampled.groupBy("key_hash").count().filter(col("count") >= _MIN_SAMPLED_ROWS)
    )
    return [row.key_hash for row in frequent.orderBy(desc("count")).take(_MAX_HOT_KEYS)]
