"""Compare Spark and DuckDB results as multisets of rows."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column types and rows."""
    with duckdb.connect() as conn:
        for table in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(table / "*.parquet" if table.is_dir() else table)
            ).create_view(table.stem)
        result = conn.sql(sql)
        dtypes = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype)))
            for name, dtype in zip(result.columns, result.types)
        ]
        return dtypes, result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir)[1]


def sort_rows(rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, allowing for floating-point rounding."""
    dtypes, rows = run_sql(sql, data_dir)
    assert df.dtypes == dtypes
    actual_rows = collect_sorted(df)
    expected_rows = sort_rows(rows)
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        if actual != expected:
            assert actual == tuple(
                pytest.approx(x, rel=1e-14) if isinstance(x, float) else x
                for x in expected
            )
