"""Compare tables without a join, using sums of row hashes that are independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, isnull, lit, xxhash64

EMPTY_CHECKSUM = "0:0"


class ContentsDiffer(RuntimeError):
    """Raised when a table's schema or rows differ from those expected."""


def checksum(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum expression over `columns`, formatted as `<row count>:<sum of row hashes>`."""
    return concat_ws(":", count("*"), coalesce(F.sum(_row_hash(columns)), lit(0)))


def compute_checksum(df: DataFrame) -> str:
    """Compute the `checksum` over all rows and columns."""
    return df.agg(checksum(df.columns)).first()[0]


def compute_checksums_by_date(df: DataFrame) -> dict[str, str]:
    """Compute the `checksum` per ingest date, collecting at most one row per calendar day."""
    return dict(df.groupBy("ingest_date").agg(checksum(df.columns)).collect())


def compare_contents(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Compare two tables, including duplicates. Return one row of expected_rows, actual_rows and contents_match."""
    row_hash = _row_hash(expected.columns)
    signed_hashes = (
        expected.select(lit(1), row_hash)
        .union(actual.select(lit(-1), row_hash))
        .toDF("sign", "hash")
    )
    return signed_hashes.selectExpr(
        "count_if(sign > 0) AS expected_rows",
        "count_if(sign < 0) AS actual_rows",
        "coalesce(sum(sign) = 0 AND sum(sign * hash) = 0, true) AS contents_match",
    )


def require_same_contents(
    expected: DataFrame, actual: DataFrame, table_name: str
) -> None:
    """Raise `ContentsDiffer` with the table name if the columns, types or rows differ."""
    if expected.dtypes != actual.dtypes:
        raise ContentsDiffer(
            f"{table_name} has the columns {actual.dtypes} instead of {expected.dtypes}"
        )
    result = compare_contents(expected, actual).first()
    if not result.contents_match:
        raise ContentsDiffer(
            f"the {result.actual_rows} rows of {table_name} are not the {result.expected_rows} of its source"
        )


def _row_hash(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include null flags to detect a value that moved to a previously null column.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
