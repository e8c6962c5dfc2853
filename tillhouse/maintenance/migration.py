"""Migrate an existing lake to another table format."""

from dataclasses import replace

from pyspark.sql import SparkSession

from tillhouse.incremental.loads import INCREMENTAL_TABLES, open_incremental
from tillhouse.maintenance.inventory import (
    get_date_partitioned_tables,
    get_existing_tables,
)
from tillhouse.plans.daily import Lake
from tillhouse.plans.enriched import open_orders_by_date
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.warehouse import FolderWarehouse


def migrate_lake(spark: SparkSession, lake: Lake, root: str, table_format: str) -> Lake:
    """Convert every existing table and its load state into a new lake under `root`, and return the new lake.

    Nothing is recomputed, and the source lake is not modified. Each table's columns and rows are validated against its
    source, and a mismatch raises `ContentsDiffer` with the table's path. Later runs and merges resume where the
    source lake stopped. The raw zone and connector-backed warehouses are not moved. `root` must be a fresh location,
    even when retrying a failed migration.
    """
    if files.has_data(spark, root):
        raise FileExistsError(f"{root} is not empty")
    warehouse = lake.warehouse
    if isinstance(warehouse, FolderWarehouse):
        warehouse = replace(
            warehouse, path=f"{root}/warehouse", table_format=table_format
        )
    new_lake = Lake.under(
        root,
        raw=lake.raw,
        raw_format=lake.raw_format,
        warehouse=warehouse,
        table_format=table_format,
    )

    targets = get_date_partitioned_tables(spark, new_lake)
    pairs = [
        (table, targets[name])
        for name, table in get_existing_tables(spark, lake).items()
    ]
    pairs.append(
        tuple(
            open_orders_by_date(spark, config.silver, config.table_format)
            for config in (lake, new_lake)
        )
    )
    for name in INCREMENTAL_TABLES:
        pairs += zip(
            open_incremental(spark, lake, name).stores,
            open_incremental(spark, new_lake, name).stores,
        )
    existing_pairs = [
        (source, target) for source, target in pairs if files.exists(spark, source.path)
    ]
    run_concurrently(spark, lambda pair: pair[0].copy_to(pair[1]), existing_pairs)
    return new_lake
