"""Table profiling with fixed-size sketches, which avoids shuffling the input rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    inline,
    isnotnull,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StringType, StructField

from tillhouse.functions.sketches import distinct_sketch


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile every column in one pass: exact row count, null count and max length, plus approximate distinct count."""
    return df.agg(array(*map(_profile_column, df.schema)).alias("profiles")).select(
        inline("profiles")
    )


def find_hot_keys(df: DataFrame, key: str, min_fraction: float = 0.01) -> DataFrame:
    """Return the values that account for at least `min_fraction` of a column's non-null rows.

    The first pass builds a frequent-items sketch, which can have false positives but no false negatives. The
    second pass counts only those candidates and puts all other values in a single group.
    """
    values_df = df.select(col(key).alias("value")).dropna()
    freq_items_df = values_df.freqItems(["value"], min_fraction / 2)
    # There are at most 2 / min_fraction candidates, and the aggregation below adds only one more group.
    candidates_df = freq_items_df.select(explode("value_freqItems").alias("key_value"))
    return (
        values_df.join(
            broadcast(candidates_df), col("value") == col("key_value"), "left"
        )
        .groupBy("key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn("total_rows", F.sum("approx_rows").over(Window.partitionBy()))
        .filter(
            isnotnull("key_value")
            & (col("approx_rows") / col("total_rows") >= min_fraction)
        )
    )


def _profile_column(field: StructField) -> Column:
    column = col(field.name)
    max_length = (
        F.max(length(column))
        if isinstance(field.dataType, StringType)
        else lit(None).cast("int")
    )
    return struct(
        lit(field.name).alias("column_name"),
        count("*").alias("row_count"),
        count_if(column.isNull()).alias("null_count"),
        max_length.alias("max_length"),
        hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
    )
