import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    MONDAY,
    DEFAULT_TIMESTAMP,
    TUESDAY,
    deliver,
    create_df,
    get_parquet_mtimes,
    write_lines,
)
from tests.compare import assert_matches_sql, collect_sorted
from tests.crashes import crash_on_publish
from tillhouse import open_table
from tillhouse.incremental.sales import GrowingSales
from tillhouse.incremental.upserts import ProductDimension
from tillhouse.schemas import PRODUCT_SCHEMA
from tillhouse.streaming import queries, sql
from tillhouse.streaming.ingest import ingest_new_files
from tillhouse.streaming.orders import DeduplicatedOrders, HourlyOrders
from tillhouse.streaming.runner import Inbox
from tillhouse.streaming.sales import (
    CategoryRevenue,
    stream_product_dimension,
    stream_sales_fact,
)
from tillhouse.streaming.stock import StockAlerts

CASES = [
    (queries.stream_bronze_ingest, sql.STREAM_BRONZE_INGEST),
    (queries.stream_silver_orders, sql.STREAM_SILVER_ORDERS),
    (queries.stream_hourly_orders, sql.STREAM_HOURLY_ORDERS),
    (queries.stream_fact_sales, sql.STREAM_FACT_SALES),
    (queries.stream_current_inventory, sql.STREAM_CURRENT_INVENTORY),
    (queries.stream_dim_products, sql.STREAM_DIM_PRODUCTS),
    (queries.stream_category_revenue, sql.STREAM_CATEGORY_REVENUE),
    (queries.stream_stock_alerts, sql.STREAM_STOCK_ALERTS),
]


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, str(tmp_path / "inbox"))


def deliver_rows(landing_zone: Inbox, table: str, *rows: tuple) -> None:
    landing_zone.deliver(table, create_df(landing_zone.spark, table, rows))


@pytest.mark.parametrize(
    "query, expected", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_batch_result(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_ingest_loads_old_files_and_late_part_files_exactly_once(spark, lake):
    parts_dir = Path(lake.raw, TUESDAY, "products.csv")
    write_lines(parts_dir / "part-1.csv", ["header", "p1,n,c,1,1"])
    ingest_new_files(spark, lake.raw, lake.bronze, tables=["products"])
    write_lines(parts_dir / "part-2.csv", ["header", "p2,n,c,1,1"])
    deliver(lake.raw, MONDAY, products=["p0,n,c,1,1"])
    deliver(lake.raw, "2025-02-30", products=["p9,n,c,1,1"])
    os.utime(Path(lake.raw, MONDAY, "products.csv"), (10**9, 10**9))
    ingest_new_files(spark, lake.raw, lake.bronze, tables=["products"])
    mtimes_before = get_parquet_mtimes(lake.bronze)
    ingest_new_files(spark, lake.raw, lake.bronze, tables=["products"])
    assert get_parquet_mtimes(lake.bronze) == mtimes_before
    bronze_df = open_table(spark, lake.bronze, "products").read()
    assert collect_sorted(bronze_df, "product_id", "ingest_date") == [
        ("p0", MONDAY),
        ("p1", TUESDAY),
        ("p2", TUESDAY),
    ]


@pytest.mark.parametrize("once_visible", [False, True])
def test_order_is_emitted_exactly_once_across_crash(
    spark, tmp_path, inbox, once_visible
):
    orders = DeduplicatedOrders(spark, str(tmp_path / "orders"))
    deliver_rows(
        inbox,
        "orders",
        ("o1", "c", DEFAULT_TIMESTAMP, "completed", 7, MONDAY),
        ("o1", "c", DEFAULT_TIMESTAMP, "processing", 3, MONDAY),
    )
    with crash_on_publish(orders.table, once_visible), pytest.raises(
        StreamingQueryException
    ):
        orders.follow(inbox.stream("orders"))
    deliver_rows(
        inbox,
        "orders",
        ("o1", "c", DEFAULT_TIMESTAMP, "completed", 1, TUESDAY),
        ("o2", "c", None, "completed", 2, TUESDAY),
    )
    orders.follow(inbox.stream("orders"))
    assert collect_sorted(orders.table.read(), "order_id", "status") == [
        ("o1", "processing"),
        ("o2", "completed"),
    ]


def test_replayed_batch_is_not_double_counted(spark, tmp_path, inbox):
    revenue = CategoryRevenue(spark, str(tmp_path / "revenue"))
    products_df = create_df(spark, PRODUCT_SCHEMA, [])
    deliver_rows(inbox, "order_items", ("o", "p", 3, 0.1, None, 1, MONDAY))
    with crash_on_publish(revenue.table, once_visible=True), pytest.raises(
        StreamingQueryException
    ):
        revenue.follow(inbox.stream("order_items"), products_df)
    revenue.follow(inbox.stream("order_items"), products_df)
    assert collect_sorted(revenue.read()) == [(MONDAY, None, 1, 3, 0.3)]


def test_stock_alerts_recover_from_crash_and_deduplicate_across_batches(
    spark, tmp_path, inbox
):
    stock_alerts = StockAlerts(spark, str(tmp_path / "watch"))
    first_update = ("u1", "p", DEFAULT_TIMESTAMP, 10, 1, MONDAY)
    second_update = ("u2", "p", DEFAULT_TIMESTAMP, -10, 2, MONDAY)
    deliver_rows(inbox, "inventory_updates", first_update)
    with crash_on_publish(stock_alerts.balances), pytest.raises(
        StreamingQueryException
    ):
        stock_alerts.follow(inbox.stream("inventory_updates"))
    deliver_rows(inbox, "inventory_updates", first_update, second_update)
    stock_alerts.follow(inbox.stream("inventory_updates"))
    assert collect_sorted(
        stock_alerts.alerts.read(), "line_no", "alert", "balance"
    ) == [(1, "in_stock", 10), (2, "out_of_stock", 0)]


def test_quarantined_rows_do_not_cause_on_time_rows_to_be_dropped(
    spark, tmp_path, inbox
):
    hourly_orders = HourlyOrders(spark, str(tmp_path / "hourly"))
    end_of_day = datetime(2025, 6, 2, 23, 59, 59)
    earliest_on_time = datetime(2025, 5, 4)
    event_times_by_date = {
        MONDAY: [end_of_day, datetime(2030, 1, 1), None],
        TUESDAY: [earliest_on_time, datetime(2025, 5, 3, 23)],
    }
    for ingest_date, event_times in event_times_by_date.items():
        deliver_rows(
            inbox,
            "orders",
            *(
                ("o", "c", event_time, None, line_no, ingest_date)
                for line_no, event_time in enumerate(event_times)
            )
        )
        hourly_orders.follow(inbox.stream("orders"))
    assert collect_sorted(hourly_orders.counts.read()) == [
        (earliest_on_time, None, 1),
        (datetime(2025, 6, 2, 23), None, 1),
    ]
    assert collect_sorted(hourly_orders.set_aside.read(), "reason") == [
        ("future",),
        ("too_late",),
        ("undated",),
    ]


def test_order_stays_in_join_state_until_items_pass_join_window(spark, tmp_path, inbox):
    sales = GrowingSales(spark, str(tmp_path / "sales"), max_days_apart=31)
    deliver_rows(
        inbox,
        "orders",
        *(
            ("o", "c", DEFAULT_TIMESTAMP, "completed", 1, ingest_date)
            for ingest_date in ("2025-01-01", MONDAY)
        )
    )
    stream_sales_fact(inbox.stream("orders"), inbox.stream("order_items"), sales)
    deliver_rows(
        inbox,
        "order_items",
        *(
            ("o", "p", 1, 2.0, None, 1, ingest_date)
            for ingest_date in ("2025-02-01", "2025-02-02")
        )
    )
    stream_sales_fact(inbox.stream("orders"), inbox.stream("order_items"), sales)
    assert collect_sorted(sales.read(), "ingest_date") == [("2025-02-01",)]
    state = sales.table.deliveries()
    assert (state["waiting_orders"], state["waiting_order_items"]) == ([MONDAY], [])


def test_stream_rejects_table_with_versions_it_did_not_write(spark, tmp_path, inbox):
    dimension = ProductDimension(spark, str(tmp_path / "products"))
    dimension.apply(
        create_df(spark, "products", [("p", "Lamp", "Home", 2.5, 1, 1, "2025-06-02")])
    )
    with pytest.raises(ValueError, match="no stream wrote"):
        stream_product_dimension(inbox.stream("products"), dimension)
