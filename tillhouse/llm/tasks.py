"""Helpers for applying Python functions to Arrow batches in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Keep slices small: Python objects and intermediate arrays use many times the memory of their source text.
SLICE_BYTES = 2 << 20
_ROWS_PER_BATCH = 256


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Split batches into slices of about `SLICE_BYTES`, each with at least one row."""
    for batch in batches:
        rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def to_values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values. Numeric lists become NumPy views to avoid per-element overhead."""
    if pa.types.is_list(column.type) and pa.types.is_primitive(column.type.value_type):
        return list(column.to_numpy(zero_copy_only=False))
    return column.to_pylist()


def make_batch_udf(
    func: Callable[[list], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which takes a list of values and returns one `return_type` value for each."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in slice_batches(batches):
            yield pa.array(func(to_values(values)), arrow_type)

    # The UDF is deterministic, but marking it otherwise stops Spark from re-evaluating it for each use of its result.
    return arrow_udf(apply, spark_type).asNondeterministic()


def make_scalar_udf(
    func: Callable, return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to one value at a time. See `make_batch_udf`."""
    return make_batch_udf(lambda values: [func(value) for value in values], return_type)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, streaming both input and output rows as tuples."""
    spark_schema = DataType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_batch(rows: Sequence[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), arrow_schema, strict=True)
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*map(to_values, batch.columns))
        )
        yield from map(to_batch, batched(func(input_rows), _ROWS_PER_BATCH))

    return df.mapInArrow(apply, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, passing each row's values as positional arguments."""
    return map_partitions(
        df,
        lambda rows: (output_row for row in rows for output_row in func(*row)),
        schema,
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    func: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over groups, passing the key and an iterator of non-key values sorted by `order_by`.

    Unlike `applyInArrow`, this guarantees row order within a group and has low overhead for millions of small groups.
    """
    n_keys = len(keys)

    def apply_to_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from func(key, (row[n_keys:] for row in group))

    keys_first = df.select(*keys, *(name for name in df.columns if name not in keys))
    return map_partitions(
        keys_first.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        apply_to_groups,
        schema,
    )
