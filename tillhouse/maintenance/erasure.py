"""Erase customers from the lake and the warehouse, retaining their sales in anonymized form."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.maintenance.inventory import get_existing_tables
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans.daily import Lake
from tillhouse.plans.enriched import OrdersByBusinessDate, open_orders_by_date
from tillhouse.schemas import BIGINT, TEXT, columns
from tillhouse.session import run_concurrently
from tillhouse.sources import files
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import FolderWarehouse

log = logging.getLogger(__name__)

ERASURE_REPORT_SCHEMA = columns(table_name=TEXT, ingest_date=TEXT, rows_erased=BIGINT)

# Order columns that identify the customer.
_CUSTOMER_PII_COLUMNS = ("customer_id", "customer_name", "customer_email")


def erase_customers(spark: SparkSession, lake: Lake, customers: DataFrame) -> DataFrame:
    """Erase every `customer_id` in `customers` (of any size) and return affected row counts per table and date.

    Customer records are deleted. Orders and sales are kept with their PII columns set to null. Only partitions that
    contain a matching id are rewritten, which removes their old files, and each table is verified afterwards. Erasure
    is idempotent, so a failed run can be completed by rerunning it.

    Raw files, unparsed lines, incremental tables and connector-backed warehouses are not covered and are listed in a
    warning. Expire or rebuild them separately. Delta tables retain the old files until vacuumed.
    """
    ids = materialize(
        customers.select(col("customer_id").cast(TEXT)).dropna().distinct(),
        "erased-ids",
    )
    tables = get_existing_tables(spark, lake)
    customer_tables = [
        (name, table)
        for name, table in tables.items()
        if "customer_id" in table.schema.names
    ]
    erased_counts = run_concurrently(
        spark, lambda entry: _erase_from_table(*entry, ids), customer_tables
    )
    if files.exists(
        spark,
        (
            orders_by_date := open_orders_by_date(spark, lake.silver, lake.table_format)
        ).path,
    ):
        erased_counts.append(
            _erase_by_order_date("orders_by_date", orders_by_date, ids)
        )

    quarantine_paths = [
        tables[name].path
        for name in ("customers_quarantine", "orders_quarantine")
        if name in tables
    ]
    skipped_locations = [
        path
        for path in (lake.raw, *quarantine_paths, lake.incremental)
        if files.exists(spark, path)
    ]
    if not isinstance(lake.warehouse, FolderWarehouse):
        skipped_locations.append("the warehouse")
    if skipped_locations:
        log.warning(
            "erased customers may still appear in %s", ", ".join(skipped_locations)
        )
    return create_local_dataframe(
        spark, ERASURE_REPORT_SCHEMA, chain.from_iterable(erased_counts)
    )


def _erase_from_table(name: str, table: Table, ids: DataFrame) -> list[tuple]:
    if match_counts := _count_matches_by_date(name, table.read(table.dates()), ids):
        table = table.with_all_columns()
        dates = [date for _, date, _ in match_counts]
        table.write(_apply_erasure(table.read(dates), ids), dates, widen=True)
        _verify_erased(name, table.read(), ids)
    return match_counts


def _erase_by_order_date(
    name: str, table: OrdersByBusinessDate, ids: DataFrame
) -> list[tuple]:
    if match_counts := _count_matches_by_date(name, table.read(), ids):
        order_dates = list(_count_matching_rows(table.read(), ids, "order_date"))
        is_affected_date = col("order_date").isin(order_dates) | (
            isnull("order_date") & lit(None in order_dates)
        )
        table.replace_days(_apply_erasure(table.read().filter(is_affected_date), ids))
        _verify_erased(name, table.read(), ids)
    return match_counts


def _apply_erasure(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Delete or anonymize the rows matching `ids`. Only candidate matches are shuffled for the join."""
    key_filter = KeyFilter.of(ids, "customer_id")
    flagged_df = skew_join(
        key_filter.touched(df),
        ids.withColumn("_erased", lit(True)),
        ["customer_id"],
        "left",
    )
    is_unmatched = isnull("_erased")
    masked_columns = {
        name: when(is_unmatched, col(name))
        for name in _CUSTOMER_PII_COLUMNS
        if name in df.columns
    }
    scrubbed_df = (
        flagged_df.withColumns(masked_columns)
        if "order_id" in df.columns
        else flagged_df.filter(is_unmatched)
    )
    return key_filter.untouched(df).unionByName(scrubbed_df.select(*df.columns))


def _verify_erased(name: str, df: DataFrame, ids: DataFrame) -> None:
    if remaining := _count_matches_by_date(name, df, ids):
        raise RuntimeError(
            f"{name} still has erased customers on {', '.join(date for _, date, _ in remaining)}"
        )


def _count_matches_by_date(name: str, df: DataFrame, ids: DataFrame) -> list[tuple]:
    return sorted(
        (name, *date_count)
        for date_count in _count_matching_rows(df, ids, "ingest_date").items()
    )


def _count_matching_rows(df: DataFrame, ids: DataFrame, group_col: str) -> dict:
    candidate_counts = (
        KeyFilter.of(ids, "customer_id")
        .touched(df)
        .groupBy("customer_id", group_col)
        .count()
    )
    return dict(
        candidate_counts.join(ids, "customer_id", "left_semi")
        .groupBy(group_col)
        .agg(F.sum("count"))
        .collect()
    )
