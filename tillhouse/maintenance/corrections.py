"""Propagate corrected or withdrawn historical deliveries through every layer to the warehouse."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import Dates, normalize_dates
from tillhouse.maintenance.inventory import get_date_partitioned_tables
from tillhouse.plans.audit import record_run
from tillhouse.plans.daily import Lake, run_daily
from tillhouse.plans.enriched import refresh_order_details
from tillhouse.plans.silver import CLEANINGS, Cleaning, run_silver
from tillhouse.plans.stage import RunReport
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import delivery_dates


def correct_deliveries(
    spark: SparkSession,
    lake: Lake,
    run_date: str,
    *,
    replaced: Mapping[str, DataFrame] | None = None,
    withdrawn: Dates = (),
    cleanings: Sequence[Cleaning] = CLEANINGS,
) -> RunReport:
    """Replace or withdraw deliveries in bronze and silver, then restate the run date in gold and the warehouse.

    `replaced` maps bronze table names to the complete corrected deliveries. `withdrawn` dates are removed from all
    five tables. Other partitions are untouched. Every step is idempotent, and gold keeps its previous snapshot until
    the new one is complete, so a failed correction can be rerun. Snapshots for earlier run dates stay as published,
    and `orders_by_date` and incremental tables must be rebuilt.
    """
    replaced, withdrawn, tables = (
        replaced or {},
        normalize_dates(withdrawn),
        get_date_partitioned_tables(spark, lake),
    )
    if unknown_tables := replaced.keys() - {cleaning.source for cleaning in cleanings}:
        raise ValueError(f"not bronze tables: {', '.join(sorted(unknown_tables))}")

    def correct_table(cleaning: Cleaning) -> RunReport:
        name, report = cleaning.source, RunReport()
        quarantine = tables[f"{name}_quarantine"]
        rejects = tables[f"{name}_rejected"]
        if name in replaced:
            dates = delivery_dates(replaced[name])
            tables[name].write(replaced[name], dates)
            quarantine.withdraw(dates)
            options = {
                "cleanings": [cleaning],
                "keep_rejects": rejects.exists(),
                "table_format": lake.table_format,
            }
            report = run_silver(spark, lake.bronze, lake.silver, dates, **options)
        for table in (tables[name], quarantine, tables[cleaning.target], rejects):
            table.withdraw(withdrawn)
        return report

    silver_report = sum(run_concurrently(spark, correct_table, cleanings), RunReport())
    record_run(tables["runs"], silver_report)
    if tables["order_details"].exists():
        tables["order_details"].withdraw(withdrawn)
        refresh_order_details(spark, lake.silver, lake.table_format)
    return silver_report + run_daily(spark, lake, run_date, stages=("gold", "export"))
