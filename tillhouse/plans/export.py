"""Gold to warehouse: export one run date's snapshot. The warehouse retains the snapshots of all run dates."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import checked_date
from tillhouse.operators.checksums import compare_contents
from tillhouse.operators.joins import union_with_label
from tillhouse.plans.stage import StepCounts, RunReport, Step, run_stage
from tillhouse.sources.tables import SnapshotNotFoundError, open_table
from tillhouse.sources.warehouse import Warehouse

# Maps gold table names to warehouse table names. Customer data is PII and is exported only on request.
EXPORTS = {
    "fact_sales": "fact_sales",
    "dim_products": "dim_product",
    "current_inventory": "current_inventory",
}


def run_export(
    spark: SparkSession,
    gold_path: str,
    warehouse: Warehouse,
    ingest_date: str,
    *,
    exports: Mapping[str, str] = EXPORTS,
    table_format: str = "parquet",
) -> RunReport:
    """Export all columns of each gold table's `ingest_date` partition.

    The run fails if a gold table has no completed snapshot. A table whose snapshot is for another date is reported as
    missing and skipped, leaving any earlier export for `ingest_date` unchanged.
    """

    def export_table(source: str, target: str) -> dict[str, StepCounts]:
        gold_table = open_table(spark, gold_path, source, table_format)
        if not (finished_dates := gold_table.finished_dates()):
            raise FileNotFoundError(
                f"there is no gold table at {gold_table.path}, or it is unfinished"
            )
        if ingest_date not in finished_dates:
            return {}
        row_count = warehouse.load(target, gold_table.read(ingest_date), ingest_date)
        return {ingest_date: StepCounts(row_count, row_count)}

    steps = [
        Step(source, target, partial(export_table, source, target))
        for source, target in exports.items()
    ]
    return run_stage(
        spark, "export", [checked_date(ingest_date)], steps, allow_missing=True
    )


def reconcile_export(
    spark: SparkSession,
    gold_path: str,
    warehouse: Warehouse,
    ingest_date: str,
    *,
    exports: Mapping[str, str] = EXPORTS,
    table_format: str = "parquet",
) -> DataFrame:
    """Report, for each exported table, whether the warehouse rows exactly match gold for `ingest_date`."""

    def reconcile_table(source: str, target: str) -> DataFrame:
        gold_table = open_table(spark, gold_path, source, table_format)
        if ingest_date not in gold_table.finished_dates():
            raise SnapshotNotFoundError(
                f"{gold_table.path} has no snapshot of {ingest_date} to compare with"
            )
        return compare_contents(
            gold_table.read(ingest_date),
            warehouse.read(spark, target, gold_table.schema, ingest_date),
        )

    return union_with_label(
        {target: reconcile_table(source, target) for source, target in exports.items()},
        label="target_table",
    )
