"""Run, backfill, check and query a retail lake."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.dates import checked_date
from tillhouse.incremental.loads import INCREMENTAL_TABLES, merge_deliveries
from tillhouse.maintenance.compaction import TARGET_FILE_BYTES, compact
from tillhouse.maintenance.corrections import correct_deliveries
from tillhouse.maintenance.erasure import erase_customers
from tillhouse.maintenance.inventory import get_existing_tables
from tillhouse.maintenance.migration import migrate_lake
from tillhouse.maintenance.replay import ReplayOptions, replay_quarantine
from tillhouse.operators.checksums import ContentsDiffer
from tillhouse.plans import inference
from tillhouse.plans.backfill import backfill_silver
from tillhouse.plans.bronze import open_bronze
from tillhouse.plans.daily import DEFAULT_STAGES, LAYERS, STAGES, Lake, run_daily
from tillhouse.plans.export import reconcile_export
from tillhouse.plans.gold import register_gold
from tillhouse.plans.shop import open_shop
from tillhouse.plans.silver import standard_cleanings
from tillhouse.plans.stage import RunFailed
from tillhouse.reports import REPORTS
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import build_session
from tillhouse.sources import catalog
from tillhouse.sources.raw import RAW_FORMATS
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import APPEND, REPLACE, SnapshotNotFoundError
from tillhouse.sources.warehouse import ConnectorWarehouse, FolderWarehouse, Warehouse
from tillhouse.streaming.ingest import ingest_new_files

log = logging.getLogger(__name__)

EXIT_FAILED = 1
EXIT_INCOMPLETE = 3

_MAX_DISPLAY_ROWS = 100
_TABLE_FORMATS = ("parquet", "orc", "delta")

# Session configuration required by the Delta Lake connector.
_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 0 on success, 1 if a table failed, or 3 if the run finished with missing input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark_conf = (_DELTA_SETTINGS if args.table_format == "delta" else {}) | dict(
        args.conf
    )
    spark = spark or build_session(f"tillhouse {args.command}", spark_conf)
    try:
        return args.handler(spark, _lake_from_args(args), args) or 0
    except (RunFailed, ContentsDiffer, SnapshotNotFoundError) as exc:
        log.error("%s failed: %s", args.command, exc)
        return EXIT_FAILED


def _run(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> int:
    """Run the pipeline stages for one ingest date."""
    report = run_daily(
        spark,
        lake,
        args.ingest_date,
        stages=args.stages,
        cleanings=standard_cleanings(args.as_of),
        by_header=args.by_header,
        keep_rejects=args.keep_rejects,
        max_rejected=dict(args.max_rejected),
        ignore_later=args.ignore_later,
        mode=args.mode,
    )
    return EXIT_INCOMPLETE if report.problems else 0


def _backfill(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Backfill the ingest dates missing from silver."""
    backfill_silver(
        spark,
        lake.bronze,
        lake.silver,
        args.first_date,
        args.last_date,
        table_format=lake.table_format,
    )


def _ingest_new(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Ingest new CSV files into bronze."""
    ingest_new_files(
        spark,
        lake.raw,
        lake.bronze,
        table_format=lake.table_format,
        max_batch_bytes=args.max_batch_bytes,
    )


def _merge(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Merge the given bronze partitions into a table under LAKE/incremental without a full rebuild."""
    table = merge_deliveries(spark, lake, args.table, args.dates)
    if args.compact:
        table.compact()


def _replay(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Reload a table's quarantined lines that parse with added columns or an alternative separator."""
    added_columns = (
        {args.table: StructType.fromDDL(args.add_columns)} if args.add_columns else {}
    )
    bronze = open_bronze(spark, lake.bronze, args.table, lake.table_format)
    for date, count in replay_quarantine(
        bronze, lake.raw, ReplayOptions(added_columns, args.separator)
    ).items():
        log.info(
            "%s gained %d rows on %s; run silver for that date again",
            args.table,
            count,
            date,
        )


def _withdraw(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Remove entire deliveries from bronze and silver, and restate the latest snapshot without them."""
    correct_deliveries(
        spark, lake, open_shop(spark, lake).run_date, withdrawn=args.dates
    )


def _erase(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Erase the customers whose IDs are listed in text files, one per line."""
    erasure_counts_df = erase_customers(
        spark, lake, spark.read.text(args.ids).toDF("customer_id")
    )
    erasure_counts_df.groupBy("table_name").sum("rows_erased").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _compact(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Compact small files in every date-partitioned table."""
    for name, table in get_existing_tables(spark, lake).items():
        results = compact(table, args.file_bytes)
        log.info(
            "%s has %d files fewer",
            name,
            sum(result.files_before - result.files_after for result in results),
        )


def _migrate(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Convert the whole lake to another table format in a new folder."""
    migrate_lake(spark, lake, args.target, args.target_format)


def _infer(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> int:
    """Show the inferred column types of one date's CSV files, and fail on drift from the declared schema."""
    if args.append:
        results_df = inference.append_inferred(
            spark, lake.raw, lake.bronze, args.ingest_date, lake.table_format
        )
        return _report_check_result(results_df, "accepted")
    if not (files := inference.find_files(spark, lake.raw, args.ingest_date)):
        return EXIT_INCOMPLETE
    return _report_check_result(inference.infer_types(spark, files), "NOT drifted")


def _reconcile(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> int:
    """Reconcile the warehouse against gold for one ingest date."""
    results_df = reconcile_export(
        spark,
        lake.gold,
        lake.warehouse,
        args.ingest_date,
        table_format=lake.table_format,
    )
    return _report_check_result(results_df, "contents_match")


def _register(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> int:
    """Register the gold tables in a persistent catalog, or refresh them after a run."""
    if not catalog.outlives_session(spark):
        log.error(
            "the catalog ends with this command; set spark.sql.catalogImplementation or spark.sql.defaultCatalog"
        )
        return EXIT_FAILED
    register_gold(
        spark, lake.gold, database=args.database, table_format=lake.table_format
    )
    return 0


def _report(spark: SparkSession, lake: Lake, args: argparse.Namespace) -> None:
    """Run a quality report, a business report or a model over the lake."""
    report = REPORTS[args.name]
    accepts_run_date = "run_date" in inspect.signature(report).parameters
    report_df = (
        report(spark, lake, run_date=args.run_date)
        if accepts_run_date
        else report(spark, lake)
    )
    if args.output:
        report_df.write.format(lake.table_format).save(args.output)
    else:
        report_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _report_check_result(results_df: DataFrame, pass_condition: str) -> int:
    """Show the results of a check and return the corresponding exit code."""
    with cached(results_df):
        results_df.show(_MAX_DISPLAY_ROWS, truncate=False)
        if results_df.isEmpty():
            return EXIT_INCOMPLETE
        return (
            0 if results_df.filter(f"NOT ({pass_condition})").isEmpty() else EXIT_FAILED
        )


def _lake_from_args(args: argparse.Namespace) -> Lake:
    path_overrides = {
        layer: path for layer in LAYERS if (path := getattr(args, f"{layer}_path"))
    }
    formats = {"raw_format": args.raw_format, "table_format": args.table_format}
    return Lake.under(
        args.lake, warehouse=_warehouse_from_args(args), **formats, **path_overrides
    )


def _warehouse_from_args(args: argparse.Namespace) -> Warehouse:
    path = args.warehouse_path or f"{args.lake}/warehouse"
    if args.connector:
        return ConnectorWarehouse(
            args.connector, dict(args.connector_option), f"{path}/_receipts"
        )
    return FolderWarehouse(path, args.table_format, getattr(args, "mode", REPLACE))


def _parse_option(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_table_fraction(text: str) -> tuple[str, float]:
    table, fraction = _parse_option(text)
    return table, float(fraction)


def _build_lake_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the layers"
    )
    for layer in (*LAYERS, "warehouse"):
        parser.add_argument(
            f"--{layer}-path", metavar="PATH", help=f"instead of LAKE/{layer}"
        )
    parser.add_argument("--raw-format", choices=RAW_FORMATS, default="csv")
    parser.add_argument("--table-format", choices=_TABLE_FORMATS, default="parquet")
    parser.add_argument(
        "--connector",
        help="reach the warehouse through this Spark connector instead of as folders",
    )
    parser.add_argument(
        "--connector-option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--conf",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *date_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[_build_lake_parser()],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(handler=handler)
        for date_arg in date_args:
            subparser.add_argument(date_arg, type=checked_date, help="yyyy-MM-dd")
        return subparser

    run = add_command("run", _run, "ingest_date")
    run.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=DEFAULT_STAGES,
        help="default: all but enrich",
    )
    run.add_argument(
        "--mode",
        choices=(REPLACE, APPEND),
        default=REPLACE,
        help="append doubles a date run twice",
    )
    run.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="cut-off for movements; default: end of the date",
    )
    run.add_argument(
        "--by-header",
        action="store_true",
        help="map CSV fields by name instead of by position",
    )
    run.add_argument(
        "--keep-rejects", action="store_true", help="store the rows that cleaning drops"
    )
    run.add_argument(
        "--ignore-later",
        action="store_true",
        help="build gold without the deliveries of later dates",
    )
    run.add_argument(
        "--max-rejected",
        type=_parse_table_fraction,
        action="append",
        default=[],
        metavar="TABLE=SHARE",
        help="stop the run if the table rejects more of its rows, as in products=0.05",
    )

    add_command("backfill", _backfill, "first_date", "last_date")
    add_command("ingest-new", _ingest_new).add_argument(
        "--max-batch-bytes", type=int, help="default: all at once"
    )
    add_command("reconcile", _reconcile, "ingest_date")
    add_command("register", _register).add_argument("database")

    merge = add_command("merge", _merge)
    merge.add_argument("table", choices=INCREMENTAL_TABLES)
    merge.add_argument("dates", nargs="+", type=checked_date, help="yyyy-MM-dd")
    merge.add_argument(
        "--compact",
        action="store_true",
        help="then fold all batches into one copy, for faster reads",
    )

    replay = add_command("replay", _replay)
    replay.add_argument("table", choices=RAW_SCHEMAS)
    replay.add_argument(
        "--add-columns",
        metavar="DDL",
        help="fields after the declared ones, as in 'weight_g int'",
    )
    replay.add_argument(
        "--separator", help="read this as a comma in lines that have none"
    )

    add_command("withdraw", _withdraw).add_argument(
        "dates", nargs="+", type=checked_date, help="yyyy-MM-dd"
    )
    add_command("erase", _erase).add_argument(
        "ids", help="a text file or a folder of them"
    )
    add_command("compact", _compact).add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES
    )

    migrate = add_command("migrate", _migrate)
    migrate.add_argument("target", help="the folder of the new lake")
    migrate.add_argument("target_format", choices=_TABLE_FORMATS)

    infer = add_command("infer", _infer, "ingest_date")
    infer.add_argument(
        "--append",
        action="store_true",
        help="add the files that fit to bronze, by column name",
    )

    report = add_command("report", _report)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--run-date",
        type=checked_date,
        help="today, for reports that need it; default: the last run",
    )
    report.add_argument(
        "--output",
        metavar="PATH",
        help="store all rows in this new folder instead of showing some",
    )
    return parser
