"""Binary encoding of IDs to reduce shuffle size, since shuffle compression does not shrink hex strings."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    lower,
    octet_length,
    replace,
    substring,
    unhex,
    when,
)

ID_COLUMNS = ("order_id", "customer_id", "product_id")

_UUID = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
_UUID_BYTES = 16
# One-based start position and length, in bytes, of each UUID group.
_UUID_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def packed(text: Column) -> Column:
    """Encode a lowercase UUID as 16 bytes and cast any other string to binary.

    Non-UUID strings of 16 bytes or more get a trailing zero byte to distinguish them from UUIDs.
    The encoding is one-to-one, so it preserves equality, but it may change sort order.
    """
    as_bytes = text.cast("binary")
    return (
        when(octet_length(text) < _UUID_BYTES, as_bytes)
        .when(text.rlike(_UUID), unhex(replace(text, lit("-"))))
        .otherwise(concat(as_bytes, lit(b"\0")))
    )


def unpacked(data: Column) -> Column:
    """Decode the output of `packed` back to the original string."""
    num_bytes = octet_length(data)
    hex_groups = (F.hex(substring(data, *group)) for group in _UUID_GROUPS)
    return (
        when(num_bytes < _UUID_BYTES, data.cast("string"))
        .when(num_bytes == _UUID_BYTES, lower(concat_ws("-", *hex_groups)))
        .otherwise(substring(data, 1, num_bytes - 1).cast("string"))
    )


def pack_ids(rows: DataFrame) -> DataFrame:
    """Encode any `ID_COLUMNS` in the DataFrame as binary for joins and aggregations."""
    return _transform_id_columns(rows, packed)


def unpack_ids(rows: DataFrame) -> DataFrame:
    """Decode the ID columns encoded by `pack_ids`."""
    return _transform_id_columns(rows, unpacked)


def _transform_id_columns(
    rows: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    return rows.withColumns(
        {name: transform(col(name)) for name in ID_COLUMNS if name in rows.columns}
    )
