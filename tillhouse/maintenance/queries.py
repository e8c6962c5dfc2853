"""Predefined maintenance queries on a lake built from a shop's archive. Each reports the resulting lake state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from tillhouse.incremental.loads import merge_deliveries, open_incremental
from tillhouse.maintenance.erasure import erase_customers
from tillhouse.maintenance.inventory import get_date_partitioned_tables
from tillhouse.maintenance.migration import migrate_lake
from tillhouse.maintenance.replay import ReplayOptions, replay_quarantine
from tillhouse.operators.joins import union_with_label
from tillhouse.plans import silver
from tillhouse.plans.bronze import open_bronze, run_bronze
from tillhouse.plans.daily import Lake
from tillhouse.plans.enriched import (
    open_order_details,
    open_orders_by_date,
    refresh_order_details,
)
from tillhouse.plans.export import run_export
from tillhouse.plans.gold import run_gold
from tillhouse.plans.shop import MONTH_END, RUN_DATE, Archive, create_scratch_lake
from tillhouse.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    INT,
    LINEAGE_SCHEMA,
    RAW_SCHEMAS,
    TABLE_SCHEMAS,
    TEXT,
    columns,
    id_column,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialize, new_scratch_path
from tillhouse.sources.tables import delivery_dates

INACTIVE_SINCE = "2025-02-28"
REPLAY_OPTIONS = ReplayOptions(
    added_columns={"products": columns(weight_g=INT)}, other_separator=";"
)

_TABLES_WITH_CUSTOMERS = (
    *(
        f"{source}{layer}"
        for source in ("customers", "orders")
        for layer in ("", "_cleaned", "_rejected")
    ),
    "dim_customers",
    "fact_sales",
    "warehouse_fact_sales",
)
# Maps each query name to the incremental table it returns.
_MERGED_TABLES = {
    "dim_customers_upsert": "dim_customers",
    "dim_products_history": "product_history",
    "orders_latest_state_merge": "current_orders",
    "current_inventory_incremental": "current_inventory",
    "fact_sales_incremental": "fact_sales",
}
_MIGRATION_REPORT_SCHEMA = columns(
    table_name=TEXT, stored_format=TEXT, rows_converted=BIGINT, rows_final=BIGINT
)


def bronze_quarantine_replay(
    spark: SparkSession, data_dir: str, options: ReplayOptions = REPLAY_OPTIONS
) -> DataFrame:
    """Ingest all CSV deliveries, replay each quarantine twice, and label each line loaded, replayed or quarantined."""
    lake = create_scratch_lake(spark)
    run_bronze(
        spark,
        lake.raw,
        lake.bronze,
        Archive(spark, data_dir).unpack_into(lake),
        allow_missing=True,
    )

    def replay_table(name: str) -> DataFrame:
        bronze = open_bronze(spark, lake.bronze, name)
        dates = bronze.rows.dates()
        malformed_df = bronze.quarantine.read(dates).select(
            *LINEAGE_SCHEMA.names, lit("replayed").alias("outcome")
        )
        malformed_df = materialize(malformed_df, "faulty-lines")
        for _ in range(2):
            replay_quarantine(bronze, lake.raw, options)
        loaded_df = (
            options.widen(name, bronze.rows)
            .read(dates)
            .join(malformed_df, LINEAGE_SCHEMA.names, "left")
        )
        quarantined_df = bronze.quarantine.read(dates).withColumn(
            "outcome", lit("quarantined")
        )
        return loaded_df.fillna({"outcome": "loaded"}).unionByName(
            quarantined_df, allowMissingColumns=True
        )

    column_types = {id_column(name): TEXT for name in RAW_SCHEMAS} | {
        field.name: field.dataType
        for name in RAW_SCHEMAS
        for field in (*RAW_SCHEMAS[name], *options.added_columns.get(name, []))
    }
    schema = columns(
        table_name=TEXT, ingest_date=TEXT, outcome=TEXT, line_text=TEXT, **column_types
    )
    lines = create_local_dataframe(spark, schema)
    for name, df in zip(
        RAW_SCHEMAS, run_concurrently(spark, replay_table, RAW_SCHEMAS)
    ):
        lines = lines.unionByName(
            df.withColumn("table_name", lit(name)), allowMissingColumns=True
        )
    return lines.select(*schema.names)


def customer_erasure(
    spark: SparkSession, data_dir: str, inactive_since: str = INACTIVE_SINCE
) -> DataFrame:
    """Erase customers with no activity after a cutoff date, and count erased and remaining rows per table and date."""
    archive = Archive(spark, data_dir)
    cleanings = (silver.CUSTOMERS, silver.ORDERS)
    lake = archive.stored(["customers", "orders", "order_items", "order_items_cleaned"])
    options = {"cleanings": cleanings, "keep_rejects": True, "allow_missing": True}
    silver.run_silver(
        spark, lake.bronze, lake.silver, archive.delivery_dates(), **options
    )
    run_gold(
        spark, lake.silver, lake.gold, RUN_DATE, tables=["dim_customers", "fact_sales"]
    )
    run_export(
        spark, lake.gold, lake.warehouse, RUN_DATE, exports={"fact_sales": "fact_sales"}
    )
    tables = get_date_partitioned_tables(spark, lake)

    def read_customer_ids(*names: str) -> DataFrame:
        return union_with_label(
            {
                name: tables[name].read(tables[name].dates())[
                    "customer_id", "ingest_date"
                ]
                for name in names
            }
        )

    last_seen = (
        read_customer_ids("customers", "orders")
        .groupBy("customer_id")
        .agg(F.max("ingest_date").alias("last_heard"))
    )
    group_keys = ["table_name", "ingest_date"]
    before_df = materialize(
        read_customer_ids(*_TABLES_WITH_CUSTOMERS).select(group_keys).distinct(),
        "dates-before",
    )
    erased_counts = erase_customers(
        spark, lake, last_seen.filter(col("last_heard") <= inactive_since)
    )
    after_df = read_customer_ids(*_TABLES_WITH_CUSTOMERS).groupBy(group_keys)
    after_df = after_df.agg(
        count("*").alias("rows_after"),
        count_if(isnull("customer_id")).alias("anonymous_rows"),
        count_distinct("customer_id").alias("customers_after"),
    )
    return (
        before_df.join(erased_counts, group_keys, "left")
        .join(after_df, group_keys, "left")
        .fillna(0)
    )


def lake_format_migration(
    spark: SparkSession, data_dir: str, table_format: str = "orc"
) -> DataFrame:
    """Migrate a Parquet lake of the closed months, then load the open month, and report row counts after each step."""
    closed_months, open_month = Archive(spark, data_dir).periods(MONTH_END)
    old_lake = create_scratch_lake(spark)
    _load_period(closed_months, old_lake)
    new_lake = migrate_lake(
        spark, old_lake, new_scratch_path(spark, "migrated-lake"), table_format
    )
    migrated_counts = run_concurrently(
        spark, lambda df: df.count(), _read_lake_tables(spark, new_lake).values()
    )
    _load_period(open_month, new_lake)
    tables = _read_lake_tables(spark, new_lake)

    def detect_format(df: DataFrame) -> str:
        return (
            ",".join(sorted({path.rpartition(".")[2] for path in df.inputFiles()}))
            or table_format
        )

    final_counts = run_concurrently(spark, lambda df: df.count(), tables.values())
    return create_local_dataframe(
        spark,
        _MIGRATION_REPORT_SCHEMA,
        zip(tables, map(detect_format, tables.values()), migrated_counts, final_counts),
    )


def _load_period(period: Archive, lake: Lake) -> None:
    """Load a period's deliveries into bronze as one batch, then refresh all downstream tables."""
    spark = period.spark
    dates = period.delivery_dates()
    table_format = lake.table_format

    def ingest(name: str) -> None:
        lake.table(spark, name).write(period[name], delivery_dates(period[name]))
        lake.table(spark, name).create()

    run_concurrently(spark, ingest, BRONZE_SCHEMAS)
    silver.run_silver(
        spark,
        lake.bronze,
        lake.silver,
        dates,
        table_format=table_format,
        allow_missing=True,
    )
    orders = lake.table(spark, "orders_cleaned").read(dates)
    updates = [
        partial(
            run_gold,
            spark,
            lake.silver,
            lake.gold,
            period.run_date,
            table_format=table_format,
        ),
        partial(refresh_order_details, spark, lake.silver, table_format, arrived=dates),
        partial(open_orders_by_date(spark, lake.silver, table_format).load, orders),
        *(
            partial(merge_deliveries, spark, lake, name, dates)
            for name in _MERGED_TABLES.values()
        ),
    ]
    run_concurrently(spark, lambda update: update(), updates)


def _read_lake_tables(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    return {
        **{name: lake.table(spark, name).read() for name in TABLE_SCHEMAS},
        "silver_order_details": open_order_details(
            spark, lake.silver, lake.table_format
        ).read(),
        "silver_orders_by_business_date": open_orders_by_date(
            spark, lake.silver, lake.table_format
        ).read(),
        **{
            query_name: open_incremental(spark, lake, name).read()
            for query_name, name in _MERGED_TABLES.items()
        },
    }
