"""Daily pipeline: run the stages in order for one ingest date, passing data through persisted tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import Dates
from tillhouse.plans.audit import open_audit, record_run
from tillhouse.plans.bronze import run_bronze
from tillhouse.plans.enriched import run_enrichment
from tillhouse.plans.export import EXPORTS, run_export
from tillhouse.plans.gold import run_gold
from tillhouse.plans.silver import CLEANINGS, Cleaning, run_silver
from tillhouse.plans.stage import RunFailed, RunReport
from tillhouse.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS, SILVER_SCHEMAS
from tillhouse.sources.tables import REPLACE, Table, open_table
from tillhouse.sources.warehouse import FolderWarehouse, Warehouse

LAYERS = ("raw", "bronze", "silver", "gold", "incremental", "audit")
STAGES = ("bronze", "silver", "enrich", "gold", "export")
DEFAULT_STAGES = ("bronze", "silver", "gold", "export")


@dataclass(frozen=True)
class Lake:
    """Data lake configuration: layer paths, storage formats and the target warehouse for gold exports."""

    raw: str
    bronze: str
    silver: str
    gold: str
    incremental: str
    audit: str
    warehouse: Warehouse
    raw_format: str = "csv"
    table_format: str = "parquet"

    @classmethod
    def under(cls, root: str, **choices) -> Lake:
        """Configure a lake with one directory per layer under `root`. Keyword arguments override individual fields."""
        layer_paths = {layer: f"{root}/{layer}" for layer in LAYERS}
        return cls(
            **(
                layer_paths
                | {"warehouse": FolderWarehouse(f"{root}/warehouse")}
                | choices
            )
        )

    def table(self, spark: SparkSession, name: str) -> Table:
        """Open a bronze, silver or gold table by name."""
        layer_path = (
            self.bronze
            if name in BRONZE_SCHEMAS
            else self.silver if name in SILVER_SCHEMAS else self.gold
        )
        return open_table(spark, layer_path, name, self.table_format)

    def exported(
        self, spark: SparkSession, name: str, dates: Dates | None = None
    ) -> DataFrame:
        """Read a gold table's snapshots from the warehouse, optionally filtered by run date."""
        return self.warehouse.read(spark, EXPORTS[name], GOLD_SCHEMAS[name], dates)


def run_daily(
    spark: SparkSession,
    lake: Lake,
    ingest_date: str,
    *,
    stages: Collection[str] = DEFAULT_STAGES,
    cleanings: Sequence[Cleaning] = CLEANINGS,
    by_header: bool = False,
    keep_rejects: bool = False,
    max_rejected: Mapping[str, float] | None = None,
    ignore_later: bool = False,
    mode: str = REPLACE,
) -> RunReport:
    """Run the pipeline stages for one ingest date and record the outcomes in the audit table.

    A missing file is reported but does not fail the run. If a table fails, its stage raises `RunFailed` and
    downstream stages are skipped. Writes are idempotent, except with `mode="append"`, so a failed run can be
    recovered by rerunning it.

    With `by_header`, CSV fields map to columns by name instead of by position. Header drift is recorded in the
    audit table, and a file rejected for its header is reported in the same way as a missing file.

    `max_rejected` maps bronze and silver tables to their maximum rejection rate. A table that exceeds its threshold
    is still written for inspection, but fails the run, so gold keeps its previous snapshot.

    Gold is built from all of silver. Set `ignore_later` to rebuild a past snapshot without data ingested after it.
    """
    max_rejected = max_rejected or {}
    for table_name, threshold in max_rejected.items():
        if table_name not in BRONZE_SCHEMAS | SILVER_SCHEMAS or not 0 <= threshold <= 1:
            raise ValueError(
                f"{table_name}={threshold} is not a bronze or silver table with a share from 0 to 1"
            )
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
    format_options = {"table_format": lake.table_format}
    load_options = {"mode": mode, "allow_missing": True, **format_options}
    stage_runners = {
        "bronze": lambda: run_bronze(
            spark,
            lake.raw,
            lake.bronze,
            ingest_date,
            raw_format=lake.raw_format,
            by_header=by_header,
            **load_options,
        ),
        "silver": lambda: run_silver(
            spark,
            lake.bronze,
            lake.silver,
            ingest_date,
            cleanings=cleanings,
            keep_rejects=keep_rejects,
            **load_options,
        ),
        "enrich": lambda: run_enrichment(
            spark, lake.silver, ingest_date, **format_options
        ),
        "gold": lambda: run_gold(
            spark,
            lake.silver,
            lake.gold,
            ingest_date,
            delivered_by=ingest_date if ignore_later else None,
            **format_options,
        ),
        "export": lambda: run_export(
            spark, lake.gold, lake.warehouse, ingest_date, **format_options
        ),
    }
    report = RunReport()
    try:
        for stage in STAGES:
            if stage in stages:
                report += stage_runners[stage]().held_to(max_rejected)
    except RunFailed as failure:
        report += failure.report
        raise RunFailed(report) from None
    finally:
        record_run(open_audit(spark, lake.audit, lake.table_format), report)
    return report
