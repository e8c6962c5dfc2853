"""List the date-partitioned tables in a lake."""

from pyspark.sql import SparkSession

from tillhouse.plans.audit import open_audit
from tillhouse.plans.bronze import open_bronze
from tillhouse.plans.daily import Lake
from tillhouse.plans.enriched import open_order_details
from tillhouse.plans.export import EXPORTS
from tillhouse.plans.silver import open_rejects
from tillhouse.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS, TABLE_SCHEMAS
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import FolderWarehouse


def get_date_partitioned_tables(spark: SparkSession, lake: Lake) -> dict[str, Table]:
    """Return all lake tables partitioned by ingest date, including those that do not exist yet.

    In addition to the layer tables, this includes `{table}_quarantine`, `{table}_rejected`, `order_details`, `runs`
    and, for a `FolderWarehouse`, `warehouse_{table}`.
    """
    tables = {name: lake.table(spark, name) for name in TABLE_SCHEMAS}
    for name in BRONZE_SCHEMAS:
        tables[f"{name}_quarantine"] = open_bronze(
            spark, lake.bronze, name, lake.table_format
        ).quarantine
        tables[f"{name}_rejected"] = open_rejects(
            spark, lake.silver, name, lake.table_format
        )
    tables["order_details"] = open_order_details(spark, lake.silver, lake.table_format)
    tables["runs"] = open_audit(spark, lake.audit, lake.table_format)
    if isinstance(lake.warehouse, FolderWarehouse):
        for name, schema in GOLD_SCHEMAS.items():
            tables[f"warehouse_{name}"] = lake.warehouse.table(
                spark, EXPORTS.get(name, name), schema
            )
    return tables


def get_existing_tables(spark: SparkSession, lake: Lake) -> dict[str, Table]:
    """Return the tables from `get_date_partitioned_tables` that exist."""
    return {
        name: table
        for name, table in get_date_partitioned_tables(spark, lake).items()
        if table.exists()
    }
