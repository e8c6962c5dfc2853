"""Cube aggregations with exact distinct counts."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    when,
)

LEVEL = "grouping_level"

# Approximate limit on expanded rows per task. Each takes an entry in the task's aggregation hash table.
COPIES_PER_TASK = 1_000_000
# Number of salt buckets: a hot id's rows in one cube cell are aggregated across up to this many tasks.
_SHARES = 32


def distinct_cube(
    df: DataFrame,
    dimensions: Sequence[str],
    sum_cols: Sequence[str],
    ids: Mapping[str, str],
    n_rows: int | None = None,
) -> DataFrame:
    """Sum `sum_cols` and count distinct non-null values of each column in `ids` for every subset of the dimensions.

    `ids` maps each output count name to its input column; those columns must share a type. `LEVEL` is the grouping id.

    Spark's built-in cube shuffles a copy of every row per grouping set and distinct count. This pre-aggregates by id
    and cube cell, so even a hot id has few rows. It then shuffles once by id, and expands and aggregates the grouping
    sets within each task. The partition count scales with the input to bound per-task memory. If counting the input
    is expensive, pass an estimate as `n_rows`.
    """
    n_expanded = (
        (df.count() if n_rows is None else n_rows) * len(ids) * 2 ** len(dimensions)
    )
    n_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(n_expanded / COPIES_PER_TASK),
    )
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    id_keys = ["_id", "_count"]
    salt = pmod(F.hash(*ids.values(), *sum_cols), _SHARES).alias("_share")
    cells = (
        df.select(
            *dimensions,
            *sum_cols,
            salt,
            posexplode(array(*ids.values())).alias("_count", "_id"),
        )
        .repartition(n_partitions, *id_keys, *dimensions, "_share")
        .groupBy(*id_keys, *dimensions, "_share")
        .agg(*sum_exprs)
        .repartition(n_partitions, *id_keys)
    )
    masked_dimensions = {
        name: when(bit_get(LEVEL, lit(bit)) == 0, col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        cells.withColumn(LEVEL, explode(lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy(*id_keys, LEVEL, *dimensions)
        .agg(*sum_exprs)
        .groupBy(LEVEL, *dimensions)
        .agg(
            *(
                F.sum(when(col("_count") == 0, col(name))).alias(name)
                for name in sum_cols
            ),
            *(
                count(when(col("_count") == index, col("_id"))).alias(name)
                for index, name in enumerate(ids)
            ),
        )
    )
