"""Builders for small test inputs. All names, addresses and e-mails are synthetic."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.schemas import RAW_SCHEMAS, TABLE_SCHEMAS
from tillhouse.sources.frames import create_local_dataframe

MONDAY = "2025-06-02"
TUESDAY = "2025-06-03"
WEDNESDAY = "2025-06-04"
DEFAULT_TIMESTAMP = datetime(2025, 6, 1, 12)

SAMPLE_CSV_LINES = {
    "customers": ['c1,Ana,ana@shop.test," Rua 1, 10 ",2025-01-02'],
    "products": ["p1,Lamp,Home,2.5,4"],
    "orders": ["o1,c1,2025-06-01 12:00:00,completed"],
    "order_items": ["o1,p1,2,2.5,5.0"],
    "inventory_updates": ["u1,p1,2025-06-01 12:00:00,10"],
}


def create_df(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from rows. `schema` is a declared table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = TABLE_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return create_local_dataframe(spark, schema, rows)


def deliver(raw_path: str, date: str, **tables: list[str]) -> None:
    """Write one CSV file per keyword argument, with a header from the table's raw schema."""
    for table, lines in tables.items():
        write_lines(
            Path(raw_path, date, f"{table}.csv"),
            [",".join(RAW_SCHEMAS[table].names), *lines],
        )


def write_lines(path: Path, lines: list[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def get_parquet_mtimes(path: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a directory."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
