"""Predefined pipeline runs over a shop archive. Each runs in a scratch lake and returns the data it wrote."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    split,
    when,
)

from tillhouse.dates import add_days
from tillhouse.functions.money import from_cents, line_cents, to_cents
from tillhouse.operators.joins import union_with_label, union_all
from tillhouse.plans import inference, silver
from tillhouse.plans.audit import open_audit
from tillhouse.plans.backfill import backfill_silver
from tillhouse.plans.bronze import (
    QUARANTINE_SCHEMA,
    BronzeTable,
    open_bronze,
    run_bronze,
)
from tillhouse.plans.daily import DEFAULT_STAGES, Lake, run_daily
from tillhouse.plans.enriched import (
    open_order_details,
    open_orders_by_date,
    order_details,
)
from tillhouse.plans.export import EXPORTS, reconcile_export, run_export
from tillhouse.plans.gold import MODELS, run_gold, write_snapshot
from tillhouse.plans.shop import (
    MONTH_END,
    PREVIOUS_RUN_DATE,
    QUARTER_END,
    RUN_DATE,
    Archive,
    create_scratch_lake,
)
from tillhouse.plans.stage import MISSING, RunReport
from tillhouse.schemas import (
    BRONZE_SCHEMAS,
    GOLD_SCHEMAS,
    RAW_SCHEMAS,
    SILVER_SCHEMAS,
    TEXT,
    columns,
    id_column,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import delivery_dates, grouped_by_date
from tillhouse.sources.warehouse import ConnectorWarehouse


def bronze_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV batches and report what was loaded, quarantined or missing per date and table."""
    _, report = _ingest_landing(spark, data_dir)
    return report.to_frame(spark).selectExpr(
        "ingest_date",
        "target AS table_name",
        "status",
        "rows_kept AS rows_loaded",
        "rows_rejected AS rows_quarantined",
    )


def bronze_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV batches and union the five bronze tables, filling missing columns with null."""
    tables, _ = _ingest_landing(spark, data_dir)
    id_types = {id_column(table): TEXT for table in RAW_SCHEMAS}
    column_types = {
        field.name: field.dataType
        for schema in RAW_SCHEMAS.values()
        for field in schema
    }
    records_df = create_local_dataframe(
        spark, columns(table_name=TEXT, ingest_date=TEXT, **(id_types | column_types))
    )
    for table in tables:
        table_df = (
            table.rows.read().drop("line_no").withColumn("table_name", lit(table.name))
        )
        records_df = records_df.unionByName(table_df, allowMissingColumns=True)
    return records_df


def bronze_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all CSV batches and return the quarantined lines with their rejection reasons."""
    tables, _ = _ingest_landing(spark, data_dir)
    quarantine_dfs = [
        table.quarantine.read().withColumn("table_name", lit(table.name))
        for table in tables
    ]
    lines_df = union_all(
        [
            create_local_dataframe(spark, columns(*QUARANTINE_SCHEMA, table_name=TEXT)),
            *quarantine_dfs,
        ]
    )
    return lines_df.select("ingest_date", "table_name", "line_text", "reason")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV batch and compare them with the declared schema."""
    lake = create_scratch_lake(spark)
    dates = Archive(spark, data_dir).unpack_into(lake)
    return inference.infer_types(spark, inference.find_files(spark, lake.raw, dates))


def schema_enforced_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append each CSV batch, using its inferred schema, to a bronze layer seeded with historical data."""
    shop = Archive(spark, data_dir)
    lake = create_scratch_lake(spark)
    shop.import_into(lake, BRONZE_SCHEMAS)
    return inference.append_inferred(
        spark, lake.raw, lake.bronze, shop.unpack_into(lake)
    )


def silver_customers(
    spark: SparkSession, data_dir: str, ingest_date: str | None = None
) -> DataFrame:
    """Deduplicate customers per batch (first row per ID), then require an email and no future sign-up date."""
    return _write_cleaned_table(spark, data_dir, silver.CUSTOMERS, ingest_date)


def silver_products(
    spark: SparkSession, data_dir: str, ingest_date: str | None = None
) -> DataFrame:
    """Deduplicate products per batch (first row per ID), then require a positive price and a category."""
    return _write_cleaned_table(spark, data_dir, silver.PRODUCTS, ingest_date)


def silver_orders(
    spark: SparkSession, data_dir: str, ingest_date: str | None = None
) -> DataFrame:
    """Keep the first completed or processing row per order ID in each batch, and cast its timestamp to a date."""
    return _write_cleaned_table(spark, data_dir, silver.ORDERS, ingest_date)


def silver_order_items(
    spark: SparkSession, data_dir: str, ingest_date: str | None = None
) -> DataFrame:
    """Keep order items with a positive quantity and unit price, and recompute their totals."""
    return _write_cleaned_table(spark, data_dir, silver.ORDER_ITEMS, ingest_date)


def silver_inventory(
    spark: SparkSession,
    data_dir: str,
    ingest_date: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Keep nonzero stock movements dated no later than the cutoff."""
    return _write_cleaned_table(
        spark, data_dir, silver.inventory_cleaning(as_of), ingest_date
    )


def silver_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every ingest date of a materialized bronze layer and report row counts per table and date."""
    lake = Archive(spark, data_dir).stored(BRONZE_SCHEMAS)
    dates = {
        date for table in BRONZE_SCHEMAS for date in lake.table(spark, table).dates()
    }
    outcomes_df = silver.run_silver(
        spark, lake.bronze, lake.silver, dates, allow_missing=True
    ).to_frame(spark)
    return outcomes_df.filter("NOT failed").selectExpr(
        "target AS table_name",
        "ingest_date",
        "rows_in",
        "rows_kept",
        "rows_rejected AS rows_dropped",
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected during cleaning of all five tables and return them with their reasons."""
    shop = Archive(spark, data_dir)
    lake = create_scratch_lake(spark)

    def write_rejects(cleaning: silver.Cleaning) -> DataFrame:
        quarantine = silver.open_rejects(spark, lake.silver, cleaning.source)
        quarantine.create_from(cleaning.rejects(shop[cleaning.source]))
        table_name = lit(cleaning.source)
        record_id = col(id_column(cleaning.source))
        return quarantine.read().select(
            table_name.alias("table_name"),
            "ingest_date",
            "line_no",
            record_id.alias("record_id"),
            "reasons",
        )

    return union_all(run_concurrently(spark, write_rejects, silver.CLEANINGS))


def silver_order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned orders enriched with customer attributes and item aggregates."""
    shop = Archive(spark, data_dir)
    details_table = open_order_details(spark, create_scratch_lake(spark).silver)
    enriched_df = order_details(
        shop["orders_cleaned"], shop["order_items_cleaned"], shop["dim_customers"]
    )
    details_table.create_from(grouped_by_date(enriched_df))
    return details_table.read()


def silver_orders_by_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders partitioned by order date, retry the open month's load, and summarize each partition."""
    closed_months, open_month = Archive(spark, data_dir).periods(MONTH_END)
    table = open_orders_by_date(spark, create_scratch_lake(spark).silver)
    for period in (closed_months, open_month, open_month):
        table.load(period["orders_cleaned"])
    orders_by_date = table.read().groupBy("order_date")
    return orders_by_date.agg(
        count("*").alias("row_count"),
        count_distinct("order_id").alias("order_count"),
        F.min("ingest_date").alias("first_ingest_date"),
        F.max("ingest_date").alias("last_ingest_date"),
    )


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2025-03-01",
    last_date: str = RUN_DATE,
) -> DataFrame:
    """Backfill orders in a lake whose silver layer is only loaded through the end of the quarter."""
    shop = Archive(spark, data_dir)
    lake = create_scratch_lake(spark)
    shop.import_into(lake, ["orders"])
    processed_dates = delivery_dates(shop.periods(QUARTER_END)[0]["orders"])
    silver.run_silver(
        spark, lake.bronze, lake.silver, processed_dates, cleanings=[silver.ORDERS]
    )
    outcomes_df = backfill_silver(
        spark,
        lake.bronze,
        lake.silver,
        first_date,
        last_date,
        cleanings=[silver.ORDERS],
    )
    return outcomes_df.drop("table_name")


def gold_fact_sales(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Write the sales fact table: cleaned order items joined to cleaned orders."""
    return _write_gold_snapshot(spark, data_dir, "fact_sales", run_date)


def gold_dim_customers(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Write the customer dimension: one row per customer across all batches."""
    return _write_gold_snapshot(spark, data_dir, "dim_customers", run_date)


def gold_dim_products(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Write the product dimension: one row per product across all batches."""
    return _write_gold_snapshot(spark, data_dir, "dim_products", run_date)


def gold_current_inventory(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE
) -> DataFrame:
    """Write each product's stock level as the sum of its cleaned stock movements."""
    return _write_gold_snapshot(spark, data_dir, "current_inventory", run_date)


def gold_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from materialized silver for the last two run dates and count the rows left after both runs."""
    lake = Archive(spark, data_dir).stored(SILVER_SCHEMAS)
    for run_date in (PREVIOUS_RUN_DATE, RUN_DATE):
        run_gold(spark, lake.silver, lake.gold, run_date)
    gold_df = union_with_label(
        {
            name: lake.table(spark, name).read().select("ingest_date")
            for name in GOLD_SCHEMAS
        }
    )
    return gold_df.groupBy("table_name", "ingest_date").agg(
        count("*").alias("row_count")
    )


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export the last two run dates, try the no-run date between, and return warehouse control totals."""
    lake = Archive(spark, data_dir).stored(
        [source for table in EXPORTS for source in MODELS[table].sources]
    )
    for run_date in (PREVIOUS_RUN_DATE, RUN_DATE):
        run_gold(
            spark,
            lake.silver,
            lake.gold,
            run_date,
            delivered_by=run_date,
            tables=EXPORTS,
        )
        run_export(spark, lake.gold, lake.warehouse, run_date)
    run_export(spark, lake.gold, lake.warehouse, add_days(RUN_DATE, -1))
    control_totals = {
        "fact_sales": from_cents(F.sum(line_cents())),
        "dim_products": from_cents(F.sum(to_cents("price"))),
        "current_inventory": F.sum("stock_quantity").cast("double"),
    }
    return union_all(
        lake.exported(spark, table)
        .groupBy(lit(EXPORTS[table]).alias("target_table"), "ingest_date")
        .agg(count("*").alias("row_count"), total.alias("control_total"))
        for table, total in control_totals.items()
    )


def export_fact_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run date's sales through an append-only connector, retry the export, and return the target rows."""
    lake = Archive(spark, data_dir).stored(["fact_sales"])
    target_dir = new_scratch_path(spark, "warehouse")
    warehouse = ConnectorWarehouse(
        "orc",
        {"path": f"{target_dir}/{{table}}"},
        receipts_path=f"{target_dir}/_receipts",
    )
    for _ in range(2):
        run_export(
            spark, lake.gold, warehouse, RUN_DATE, exports={"fact_sales": "fact_sales"}
        )
    return warehouse.read(spark, "fact_sales", GOLD_SCHEMAS["fact_sales"])


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the run date and reconcile the warehouse against gold using row counts and checksums."""
    lake = Archive(spark, data_dir).stored(EXPORTS)
    run_export(spark, lake.gold, lake.warehouse, RUN_DATE)
    return reconcile_export(spark, lake.gold, lake.warehouse, RUN_DATE)


def daily_run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each CSV batch end to end, starting from an empty lake, and return all exported sales snapshots."""
    lake = create_scratch_lake(spark)
    return lake.exported(
        spark,
        "fact_sales",
        _run_landing_pipeline(spark, data_dir, lake, DEFAULT_STAGES),
    )


def daily_run_on_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each CSV batch in a lake seeded with historical data and return the customer dimension."""
    lake = Archive(spark, data_dir).stored(BRONZE_SCHEMAS | SILVER_SCHEMAS)
    return lake.table(spark, "dim_customers").read(
        _run_landing_pipeline(spark, data_dir, lake, ("bronze", "silver", "gold"))
    )


def daily_run_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each CSV batch with columns mapped by name and summarize each file's progress from the audit table."""
    lake = create_scratch_lake(spark)
    audit_df = open_audit(spark, lake.audit).read(
        _run_landing_pipeline(spark, data_dir, lake, DEFAULT_STAGES, by_header=True)
    )
    source_by_target = create_map(
        *(lit(name) for spec in silver.CLEANINGS for name in (spec.target, spec.source))
    )
    steps_df = audit_df.filter("stage <> 'export'").withColumn(
        "input", explode(split("source", ","))
    )

    def max_for_stage(stage: str, column: str) -> Column:
        return F.max(when(col("stage") == stage, col(column)))

    status = max_for_stage("bronze", "status")
    return steps_df.groupBy(
        "ingest_date",
        coalesce(source_by_target[col("input")], "input").alias("table_name"),
    ).agg(
        status.alias("status"),
        when(status != MISSING, count("changed_header") > 0).alias("header_changed"),
        max_for_stage("bronze", "rows_kept").alias("rows_loaded"),
        max_for_stage("bronze", "rows_rejected").alias("rows_quarantined"),
        max_for_stage("silver", "rows_kept").alias("silver_rows"),
        max_for_stage("gold", "rows_kept").alias("gold_rows"),
    )


def run_metrics_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze and silver for each CSV batch and return the audit table."""
    lake = create_scratch_lake(spark)
    audit_df = open_audit(spark, lake.audit).read(
        _run_landing_pipeline(spark, data_dir, lake, ("bronze", "silver"))
    )
    return audit_df.selectExpr(
        "ingest_date",
        "stage",
        "source AS table_name",
        "rows_in",
        "rows_kept",
        "rows_rejected",
        "failed",
        "error",
    )


def _run_landing_pipeline(
    spark: SparkSession, data_dir: str, lake: Lake, stages: Collection[str], **options
) -> list[str]:
    dates = Archive(spark, data_dir).unpack_into(lake)
    for date in dates:
        run_daily(spark, lake, date, stages=stages, **options)
    return dates


def _ingest_landing(
    spark: SparkSession, data_dir: str
) -> tuple[list[BronzeTable], RunReport]:
    lake = create_scratch_lake(spark)
    report = run_bronze(
        spark,
        lake.raw,
        lake.bronze,
        Archive(spark, data_dir).unpack_into(lake),
        allow_missing=True,
    )
    loaded_tables = {
        outcome.target for outcome in report.outcomes if not outcome.failed
    }
    return [
        open_bronze(spark, lake.bronze, name) for name in sorted(loaded_tables)
    ], report


def _write_cleaned_table(
    spark: SparkSession, data_dir: str, cleaning: silver.Cleaning, date: str | None
) -> DataFrame:
    bronze_df = Archive(spark, data_dir)[cleaning.source]
    target = create_scratch_lake(spark).table(spark, cleaning.target)
    if date:
        target.write(cleaning.clean(bronze_df.filter(col("ingest_date") == date)), date)
    else:
        target.create_from(cleaning.clean(bronze_df))
    return target.read()


def _write_gold_snapshot(
    spark: SparkSession, data_dir: str, table_name: str, run_date: str
) -> DataFrame:
    target = create_scratch_lake(spark).table(spark, table_name)
    write_snapshot(target, Archive(spark, data_dir)[table_name], run_date)
    return target.read()
