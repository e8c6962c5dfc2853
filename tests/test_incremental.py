from datetime import date
from itertools import permutations
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    DEFAULT_TIMESTAMP,
    SAMPLE_CSV_LINES,
    TUESDAY,
    WEDNESDAY,
    deliver,
    create_df,
    get_parquet_mtimes,
)
from tests.compare import assert_matches_sql, collect_sorted
from tests.crashes import Crash, crash_on_publish
from tillhouse import Lake, run_bronze
from tillhouse.incremental import queries, sql
from tillhouse.incremental.history import ProductHistory, diff_snapshots
from tillhouse.incremental.loads import INCREMENTAL_TABLES, merge_deliveries
from tillhouse.incremental.sales import GrowingSales
from tillhouse.incremental.stock import StockTotals
from tillhouse.incremental.upserts import CurrentOrders
from tillhouse.operators.checksums import ContentsDiffer

CASES = [
    (queries.dim_customers_upsert, sql.DIM_CUSTOMERS_UPSERT),
    (queries.orders_latest_state_merge, sql.ORDERS_LATEST_STATE_MERGE),
    (queries.fact_sales_incremental, sql.FACT_SALES_INCREMENTAL),
    (queries.current_inventory_incremental, sql.CURRENT_INVENTORY_INCREMENTAL),
    (queries.dim_products_history, sql.DIM_PRODUCTS_HISTORY),
    (queries.gold_version_diff, sql.GOLD_VERSION_DIFF),
]


@pytest.mark.parametrize(
    "query, expected", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_full_rebuild(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


@pytest.mark.parametrize("days", list(permutations([MONDAY, TUESDAY])))
def test_only_newer_record_restores_canceled_order(spark, tmp_path, days):
    statuses = {
        MONDAY: {"gone": "completed", "back": "canceled"},
        TUESDAY: {"gone": None, "back": "processing"},
    }
    orders = CurrentOrders(spark, str(tmp_path))
    for day in days:
        batch_rows = [
            (order_id, "c", DEFAULT_TIMESTAMP, status, 1, day)
            for order_id, status in statuses[day].items()
        ]
        orders.apply(create_df(spark, "orders", batch_rows))
    assert collect_sorted(orders.read()) == [
        ("back", "c", DEFAULT_TIMESTAMP.date(), "processing", TUESDAY)
    ]


def test_history_adds_version_per_change_and_rejects_out_of_order_batches(
    spark, tmp_path
):
    def create_batch(ingest_date, price, stock=1):
        return create_df(
            spark, "products", [("p", None, "Home", price, stock, 1, ingest_date)]
        )

    history = ProductHistory(spark, str(tmp_path))
    history.apply(create_batch("2025-06-01", 5.0).union(create_batch(MONDAY, 6.0)))
    history.apply(
        create_batch(TUESDAY, 6.0, stock=9).union(create_batch(WEDNESDAY, 5.0))
    )
    mtimes_before = get_parquet_mtimes(history.path)
    history.apply(create_batch(MONDAY, 6.0))
    with pytest.raises(ValueError, match="2025-05-01"):
        history.apply(create_batch("2025-05-01", 1.0))
    assert get_parquet_mtimes(history.path) == mtimes_before
    assert collect_sorted(
        history.read(), "version", "price", "valid_from", "valid_to"
    ) == [
        (1, 5.0, date(2025, 6, 1), date(2025, 6, 2)),
        (2, 6.0, date(2025, 6, 2), date(2025, 6, 4)),
        (3, 5.0, date(2025, 6, 4), None),
    ]


def test_snapshot_diff_distinguishes_all_null_row_from_missing_row(spark):
    old_df = create_df(
        spark,
        "id int, a string, b string",
        [(1, None, None), (2, None, "x"), (3, None, None)],
    )
    new_df = create_df(
        spark,
        "id int, a string, b string",
        [(1, None, None), (2, "", "x"), (4, None, None)],
    )
    changes = collect_sorted(
        diff_snapshots(old_df, new_df, "id", ["a", "b"]),
        "id",
        "change_type",
        "changed_columns",
    )
    assert changes == [(2, "update", "a"), (3, "delete", None), (4, "insert", None)]


def test_stock_recovers_from_crash_between_ledger_and_totals_writes(spark, tmp_path):
    stock = StockTotals(spark, str(tmp_path))
    batch_df = create_df(
        spark,
        "inventory_updates",
        [
            ("u1", "p", DEFAULT_TIMESTAMP, 10, 1, MONDAY),
            (None, "p", DEFAULT_TIMESTAMP, 5, 2, MONDAY),
        ],
    )
    with crash_on_publish(stock.table), pytest.raises(Crash):
        stock.apply(batch_df)
    stock.apply(batch_df)
    assert collect_sorted(stock.read()) == [("p", 15, 2, DEFAULT_TIMESTAMP)]


def test_sales_fact_recovers_from_crash_after_inputs_are_stored(spark, tmp_path):
    def create_batch(ingest_date):
        order = ("o", "c", DEFAULT_TIMESTAMP, "completed", 1, ingest_date)
        item = ("o", "p", 1, 2.0, None, 1, ingest_date)
        return create_df(spark, "orders", [order]), create_df(
            spark, "order_items", [item]
        )

    sales = GrowingSales(spark, str(tmp_path))
    with crash_on_publish(sales.table), pytest.raises(Crash):
        sales.apply(*create_batch(MONDAY))
    sales.apply(*create_batch(TUESDAY))
    mtimes_before = get_parquet_mtimes(sales.table.path)
    sales.apply(*create_batch(MONDAY))
    assert collect_sorted(sales.read(), "ingest_date") == [
        (MONDAY,),
        (TUESDAY,),
        (TUESDAY,),
        (TUESDAY,),
    ]
    assert mtimes_before.items() < get_parquet_mtimes(sales.table.path).items()


def test_all_incremental_tables_load_from_lake_despite_missing_date(
    spark, lake, tmp_path
):
    deliver(lake.raw, MONDAY, **SAMPLE_CSV_LINES)
    run_bronze(spark, lake.raw, lake.bronze, MONDAY)
    for name in INCREMENTAL_TABLES:
        assert (
            merge_deliveries(spark, lake, name, [MONDAY, TUESDAY]).read().count() == 1
        )


@pytest.mark.parametrize("name", INCREMENTAL_TABLES)
def test_orc_merge_skips_repeated_batch_and_rejects_modified_batch(
    spark, tmp_path, name
):
    lake = Lake.under(str(tmp_path), table_format="orc")

    def ingest(ingest_date: str, copies: int = 1) -> None:
        deliver(
            lake.raw,
            ingest_date,
            **{
                table: SAMPLE_CSV_LINES[table] * copies
                for table in INCREMENTAL_TABLES[name][1]
            }
        )
        run_bronze(
            spark,
            lake.raw,
            lake.bronze,
            ingest_date,
            table_format="orc",
            allow_missing=True,
        )

    for ingest_date in (MONDAY, TUESDAY):
        ingest(ingest_date)
        table = merge_deliveries(spark, lake, name, ingest_date)
    rows = collect_sorted(table.read())
    files_before = sorted(Path(table.path).rglob("*.orc"))
    merge_deliveries(spark, lake, name, [MONDAY, TUESDAY])
    assert (
        rows
        and files_before == sorted(Path(table.path).rglob("*.orc"))
        and not get_parquet_mtimes(table.path)
    )
    ingest(MONDAY, copies=2)
    with pytest.raises(ContentsDiffer, match=MONDAY):
        merge_deliveries(spark, lake, name, MONDAY)
    table.compact()
    assert collect_sorted(table.read()) == rows
