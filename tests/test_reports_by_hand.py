"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date, datetime

from tests.builders import create_df
from tests.compare import collect_sorted
from tests.odd_shop import write_shop_dataset
from tillhouse.analytics import customers, orders, queries, star, stock
from tillhouse.plans.shop import LATEST
from tillhouse.schemas import SALE_SCHEMA


def june_date(day: int) -> date:
    return date(2025, 6, day)


def june_timestamp(day: int, hour: int = 12) -> datetime:
    return datetime(2025, 6, day, hour)


def create_sales_df(spark, *rows):
    """Create single-unit sales from (order, customer, product, date, price) tuples."""
    return create_df(
        spark,
        SALE_SCHEMA,
        [
            (*ids, order_date, 1, price, price, "completed")
            for *ids, order_date, price in rows
        ],
    )


def create_bronze_orders_df(spark, *rows):
    """Create bronze orders from (order, status, ingest day, line number) tuples."""
    return create_df(
        spark,
        "orders",
        [
            (order_id, "c", june_timestamp(1), status, line_no, str(june_date(day)))
            for order_id, status, day, line_no in rows
        ],
    )


def test_net_sales_count_each_valid_line_item_once(spark):
    orders_df = create_bronze_orders_df(
        spark,
        ("resent", "processing", 2, 1),
        ("resent", "completed", 3, 1),
        ("dropped", "completed", 2, 2),
        ("dropped", "canceled", 3, 2),
    )
    line_items = [
        ("resent", 2, 1),
        ("resent", 2, 1),
        ("resent", 2, 2),
        ("resent", 0, 3),
        ("dropped", 1, 4),
    ]
    items_df = create_df(
        spark,
        "order_items",
        [
            (order_id, "p", quantity, 1.5, None, line_no, "2025-06-02")
            for order_id, quantity, line_no in line_items
        ],
    )
    assert (
        collect_sorted(star.build_net_sales(orders_df, items_df))
        == [("resent", "c", "p", june_date(1), 2, 1.5, 3.0, "completed")] * 2
    )


def test_order_lifecycle_tracks_status_changes(spark):
    orders_df = create_bronze_orders_df(
        spark,
        ("a", "processing", 2, 1),
        ("a", "canceled", 2, 2),
        ("a", "processing", 3, 1),
        ("a", "completed", 5, 1),
        ("a", "completed", 8, 1),
        ("b", None, 4, 1),
    )
    date_columns = ("first_seen_on", "processing_on", "completed_on", "canceled_on")
    output_columns = (*date_columns, "status", "status_changes", "days_in_status")
    assert collect_sorted(
        orders.compute_order_lifecycle(orders_df, "2025-06-11"), *output_columns
    ) == [
        (june_date(2), june_date(2), june_date(5), None, "completed", 1, 6),
        (june_date(4), None, None, None, None, 0, 7),
    ]


def test_infers_members_only_for_customers_missing_from_dimension(spark):
    dimension_df = create_df(
        spark, "customer_id string, name string", [("idle", "Ana"), ("known", "Bo")]
    )
    fact_df = create_df(
        spark, "customer_id string", [("known",), ("late",), ("late",), (None,)]
    )
    members_df = star.with_inferred_members(dimension_df, fact_df, "customer_id")
    assert collect_sorted(members_df) == [
        ("idle", "Ana", False),
        ("known", "Bo", False),
        ("late", None, True),
    ]


def test_stockout_lasts_until_balance_is_positive(spark):
    changes = [(1, 5), (2, -5), (3, -2), (4, 10), (5, -20), (5, 20), (6, -9)]
    movements_df = create_df(
        spark,
        "inventory_cleaned",
        [
            ("u", "p", june_timestamp(1, hour), change, "2025-06-02")
            for hour, change in changes
        ],
    )
    assert collect_sorted(stock.find_stockout_periods(movements_df)) == [
        ("p", june_timestamp(1, 2), june_timestamp(1, 4), -2, 7200),
        ("p", june_timestamp(1, 6), None, -1, None),
    ]


def test_rfm_scores_use_fraction_of_strictly_lower_ranked_customers(spark):
    sales_df = create_sales_df(
        spark,
        ("1", "a", "p", june_date(1), 10.0),
        ("2", "b", "p", june_date(1), 20.0),
        ("3", "c", "p", june_date(5), 30.0),
        ("4", "d", "p", june_date(9), 1.0),
        ("5", "d", "p", june_date(10), 1.0),
        ("6", "d", "p", june_date(12), 99.0),
    )
    assert collect_sorted(customers.compute_rfm_scores(sales_df, "2025-06-11")) == [
        ("a", 10, 1, 10.0, 1, 1, 2),
        ("b", 10, 1, 20.0, 1, 1, 3),
        ("c", 6, 1, 30.0, 3, 1, 4),
        ("d", 1, 2, 2.0, 4, 4, 1),
    ]


def test_cohort_retention_includes_inactive_months(spark):
    april, may = date(2025, 4, 1), date(2025, 5, 1)
    sales_df = create_sales_df(
        spark,
        ("1", "a", "p", date(2025, 4, 30), 1.0),
        ("2", "b", "p", april, 2.0),
        ("3", "a", "p", june_date(3), 4.0),
        ("4", "c", "p", may, 8.0),
        ("5", None, "p", may, 16.0),
    )
    assert collect_sorted(
        customers.compute_cohort_retention(sales_df, "2025-06-11")
    ) == [
        (april, 0, 2, 2, 1.0, 3.0),
        (april, 1, 2, 0, 0.0, 0.0),
        (april, 2, 2, 1, 0.5, 4.0),
        (may, 0, 1, 1, 1.0, 8.0),
        (may, 1, 1, 0, 0.0, 0.0),
    ]


def test_as_of_join_reports_reason_for_missing_list_price_and_category(spark):
    listings = [("p", None, 5.0, 2), ("p", "Home", -1.0, 4), ("q", "Books", 0.0, 2)]
    products_df = create_df(
        spark,
        "products",
        [
            (product_id, "x", *values, 1, 1, str(june_date(day)))
            for product_id, *values, day in listings
        ],
    )
    lookups = [
        ("p", june_date(1)),
        ("p", june_date(2)),
        *((product_id, june_date(9)) for product_id in "pqr"),
        ("p", None),
        (None, june_date(9)),
    ]
    joined_df = star.join_products_as_of_order_date(
        create_sales_df(
            spark, *((str(i), "c", *lookup, 1.0) for i, lookup in enumerate(lookups))
        ),
        products_df,
    )
    assert [row[len(SALE_SCHEMA) :] for row in collect_sorted(joined_df)] == [
        (None, None, None, "not_yet_listed", "not_yet_listed"),
        (None, 5.0, june_date(2), "listed_without_category", None),
        ("Home", 5.0, june_date(4), None, None),
        ("Books", None, june_date(2), None, "listed_without_price"),
        (None, None, None, "never_listed", "never_listed"),
        (None, None, None, "no_order_date", "no_order_date"),
        (None, None, None, "no_product_id", "no_product_id"),
    ]


def test_late_inventory_update_reconciles_outflows_with_sales(spark):
    updates = [
        ("u1", 3, -1),
        ("u1", 4, -1),
        ("u2", 3, 50),
        ("u3", 9, -1),
        ("u4", 16, -2),
    ]
    movements_df = create_df(
        spark,
        "inventory_updates",
        [
            (update_id, "p", june_timestamp(day), change, 1, str(june_date(day)))
            for update_id, day, change in updates
        ],
    )
    sales_df = create_sales_df(
        spark,
        ("1", "c", "p", june_date(2), 1.0),
        ("2", "c", "p", june_date(8), 1.0),
        ("3", "c", "p", june_date(17), 1.0),
    )
    assert collect_sorted(
        stock.reconcile_outflows_with_sales(movements_df, sales_df, "2025-06-16")
    ) == [
        ("p", june_date(2), 2, 1, -1, -1, "unbooked_sales"),
        ("p", june_date(9), 0, 1, 1, 0, "balanced"),
        ("p", june_date(16), 0, 2, 2, 2, "unexplained_outflow"),
    ]


def test_report_on_newer_archive_includes_recent_sales(spark, tmp_path):
    archive = write_shop_dataset(
        tmp_path,
        orders=[("o", "c", june_timestamp(20), "completed", 1, "2025-06-21")],
        order_items=[("o", "p", 2, 1.5, 3.0, 1, "2025-06-21")],
    )
    assert collect_sorted(
        queries.customer_rfm_scores(spark, archive, "2025-06-30"),
        "recency_days",
        "revenue",
    ) == [(10, 3.0)]
    assert collect_sorted(
        queries.customer_rfm_scores(spark, archive, LATEST), "recency_days", "revenue"
    ) == [(1, 3.0)]
