"""A PySpark retail lakehouse that loads daily deliveries through bronze, silver and gold layers into a warehouse."""

from tillhouse.plans.backfill import backfill_silver
from tillhouse.plans.bronze import run_bronze
from tillhouse.plans.daily import Lake, run_daily
from tillhouse.plans.export import reconcile_export, run_export
from tillhouse.plans.gold import register_gold, run_gold
from tillhouse.plans.silver import run_silver
from tillhouse.plans.stage import RunFailed, RunReport
from tillhouse.sources.tables import open_table
from tillhouse.sources.warehouse import ConnectorWarehouse, FolderWarehouse

__all__ = [
    "ConnectorWarehouse",
    "FolderWarehouse",
    "Lake",
    "RunFailed",
    "RunReport",
    "backfill_silver",
    "open_table",
    "reconcile_export",
    "register_gold",
    "run_bronze",
    "run_daily",
    "run_export",
    "run_gold",
    "run_silver",
]
