"""Make stored tables queryable by name in SQL, without copying their files."""

from pyspark.sql import SparkSession

from tillhouse.dates import normalize_dates
from tillhouse.sources import files
from tillhouse.sources.tables import Table


def register_view(table: Table) -> str:
    """Register a temp view over the table's current files. Register it again after the table is rewritten."""
    name = files.get_path_name(table.path)
    table.read().createOrReplaceTempView(name)
    return name


def register_external(table: Table, database: str) -> str:
    """Register the table in the catalog as an external table, or update its location and partitions."""
    spark = table.spark
    name = f"{_quote_identifier(database)}.{_quote_identifier(files.get_path_name(table.path))}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    _drop_if_location_differs(table, name)
    if table.format == "delta":
        _create_external_table(spark, f"{name} USING delta", table.path)
    else:
        _create_external_table(
            spark,
            f"{name} ({table.schema.toDDL()}) USING {table.format} PARTITIONED BY (ingest_date)",
            table.path,
        )
        _sync_partitions(table, name)
    return name


def outlives_session(spark: SparkSession) -> bool:
    """Return whether the current catalog persists across sessions."""
    in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
    return not in_memory or spark.catalog.currentCatalog() != "spark_catalog"


def _drop_if_location_differs(table: Table, name: str) -> None:
    """Drop the catalog table if its location or format differs. It must be external, so no data files are deleted."""
    spark = table.spark
    if not spark.catalog.tableExists(name):
        return
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if metadata["Type"] != "EXTERNAL":
        raise ValueError(f"{name} exists and is not an external table")
    same_location = files.glob(spark, metadata["Location"]) == files.glob(
        spark, table.path
    )
    if not same_location or metadata["Provider"].lower() != table.format:
        spark.sql(f"DROP TABLE {name}")


def _sync_partitions(table: Table, name: str) -> None:
    spark = table.spark
    storage_dates = set(table.dates())
    catalog_dates = {
        row.partition.partition("=")[2]
        for row in spark.sql(f"SHOW PARTITIONS {name}").collect()
    }
    for action, dates in (
        ("ADD", storage_dates - catalog_dates),
        ("DROP", catalog_dates - storage_dates),
    ):
        for date in normalize_dates(dates):
            spark.sql(f"ALTER TABLE {name} {action} PARTITION (ingest_date = '{date}')")
    spark.catalog.refreshTable(name)


def _create_external_table(spark: SparkSession, definition: str, path: str) -> None:
    (location,) = files.glob(spark, path)
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {definition} LOCATION '{escaped_location}'")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
