"""The audit table, recording each run's row counts and failures per stage and table."""

from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.types import TimestampType

from tillhouse.plans.stage import OUTCOME_SCHEMA, RunReport
from tillhouse.schemas import TEXT, columns
from tillhouse.sources.tables import APPEND, Table, open_table

AUDIT_SCHEMA = columns(*OUTCOME_SCHEMA, run_id=TEXT, recorded_at=TimestampType())


def open_audit(
    spark: SparkSession, audit_path: str, table_format: str = "parquet"
) -> Table:
    """Open the `runs` audit table under `audit_path`."""
    return open_table(spark, audit_path, "runs", table_format, AUDIT_SCHEMA)


def record_run(audit_table: Table, report: RunReport) -> None:
    """Append a run's outcomes under a new run id. Retries append new rows, preserving the failure history."""
    run_metadata = {"run_id": lit(uuid4().hex), "recorded_at": current_timestamp()}
    outcomes = report.to_frame(audit_table.spark).withColumns(run_metadata)
    ingest_dates = [outcome.ingest_date for outcome in report.outcomes]
    audit_table.write(
        outcomes.repartition("ingest_date"), ingest_dates, APPEND, widen=True
    )
