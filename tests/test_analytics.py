import math

import pytest

from tests.builders import create_df
from tests.compare import assert_matches_sql, sort_rows, collect_sorted, fetch_sql_rows
from tillhouse.analytics import queries, sales, sql
from tillhouse.analytics.identity import (
    MAX_CUSTOMERS_PER_EMAIL,
    build_identity_clusters,
)

CASES = [
    (queries.star_revenue_by_category_month, sql.STAR_REVENUE_BY_CATEGORY_MONTH),
    (queries.fact_sales_net, sql.FACT_SALES_NET),
    (queries.fact_sales_as_listed, sql.FACT_SALES_AS_LISTED),
    (queries.dim_customers_with_inferred, sql.DIM_CUSTOMERS_WITH_INFERRED),
    (queries.order_lifecycle, sql.ORDER_LIFECYCLE),
    (queries.sales_cube, sql.SALES_CUBE),
    (queries.daily_sales_trend, sql.DAILY_SALES_TREND),
    (queries.top_products_by_category, sql.TOP_PRODUCTS_BY_CATEGORY),
    (queries.product_abc_classes, sql.PRODUCT_ABC_CLASSES),
    (queries.order_status_mix, sql.ORDER_STATUS_MIX),
    (queries.customer_value_summary, sql.CUSTOMER_VALUE_SUMMARY),
    (queries.customer_rfm_scores, sql.CUSTOMER_RFM_SCORES),
    (queries.cohort_retention, sql.COHORT_RETENTION),
    (queries.customer_identity_clusters, sql.CUSTOMER_IDENTITY_CLUSTERS),
    (queries.basket_product_pairs, sql.BASKET_PRODUCT_PAIRS),
    (queries.frequent_product_sets, sql.FREQUENT_PRODUCT_SETS),
    (queries.inventory_running_balance, sql.INVENTORY_RUNNING_BALANCE),
    (queries.inventory_weekly_position, sql.INVENTORY_WEEKLY_POSITION),
    (queries.stockout_periods, sql.STOCKOUT_PERIODS),
    (queries.stock_cover, sql.STOCK_COVER),
    (queries.stock_sales_reconciliation, sql.STOCK_SALES_RECONCILIATION),
]


@pytest.mark.parametrize(
    "query, expected", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_approx_distinct_buyers_are_close_to_exact_counts(spark, data_dir):
    exact = sort_rows(fetch_sql_rows(sql.EXACT_DISTINCT_BUYERS, data_dir))
    expected = [
        (*row[:2], *(pytest.approx(count, rel=0.05, abs=2) for count in row[2:]))
        for row in exact
    ]
    assert collect_sorted(queries.approx_distinct_buyers(spark, data_dir)) == expected


def test_order_value_quantiles_are_within_rank_error(spark, data_dir):
    values_by_month = dict(fetch_sql_rows(sql.SORTED_ORDER_VALUES, data_dir))
    result = collect_sorted(queries.approx_order_value_quantiles(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (month, len(values), values[-1]) for month, values in values_by_month.items()
    )
    for month, count, _, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert (
                values_by_month[month][min_rank - 1]
                <= estimate
                <= values_by_month[month][max_rank - 1]
            )


def test_abc_class_ends_exactly_at_cumulative_revenue_threshold(spark):
    sales_rows = [
        ("a", 1, 0.8),
        ("b", 1, 0.14),
        ("c", 1, 0.01),
        ("d", 1, 0.01),
        ("e", 4, 0.01),
        (None, 1, 9.0),
    ]
    classes = sales.assign_abc_classes(
        create_df(
            spark, "product_id string, quantity int, unit_price double", sales_rows
        )
    )
    assert collect_sorted(classes, "sales_rank", "product_id", "abc_class") == [
        (1, "a", "A"),
        (2, "b", "B"),
        (3, "e", "B"),
        (4, "c", "C"),
        (5, "d", "C"),
    ]


def test_identity_clusters_cap_email_matches_but_not_name_and_address_matches(spark):
    # All customer data here is synthetic.
    email_at_limit = [
        (f"f{n:02}", None, "family@shop.test", None)
        for n in range(MAX_CUSTOMERS_PER_EMAIL)
    ]
    email_over_limit = [
        (f"s{n:02}", "", "none@shop.test", "")
        for n in range(MAX_CUSTOMERS_PER_EMAIL + 1)
    ]
    same_address = [(f"h{n:04}", " ANA", "no at sign", "Rua 1") for n in range(5000)]
    transitive_matches = [
        ("z", "ana", "z@shop.test", "rua 1 "),
        ("a", "Anã", " Z@shop.test", "Rua 1"),
    ]
    customers = create_df(
        spark,
        "customer_id string, name string, email string, address string",
        email_at_limit + email_over_limit + same_address + transitive_matches,
    )
    clusters = collect_sorted(
        build_identity_clusters(customers).drop("customer_id").distinct()
    )
    assert clusters == [
        ("a", 5002),
        ("f00", 20),
        *((customer[0], 1) for customer in email_over_limit),
    ]
