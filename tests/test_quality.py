import pytest

from tests.builders import MONDAY, TUESDAY, WEDNESDAY, create_df
from tests.compare import assert_matches_sql, sort_rows, collect_sorted, fetch_sql_rows
from tillhouse.quality import deliveries, queries, sql

CASES = [
    (queries.dq_rule_counts, sql.DQ_RULE_COUNTS),
    (queries.dq_rule_anomalies, sql.DQ_RULE_ANOMALIES),
    (queries.table_row_counts, sql.TABLE_ROW_COUNTS),
    (queries.dq_duplicate_keys, sql.DQ_DUPLICATE_KEYS),
    (queries.dq_arrival_lag, sql.DQ_ARRIVAL_LAG),
    (queries.dq_delivery_calendar, sql.DQ_DELIVERY_CALENDAR),
    (queries.dq_orphan_items, sql.DQ_ORPHAN_ITEMS),
    (queries.dq_fact_fanout, sql.DQ_FACT_FANOUT),
    (queries.dq_missing_dimensions, sql.DQ_MISSING_DIMENSIONS),
    (queries.dq_revenue_reconciliation, sql.DQ_REVENUE_RECONCILIATION),
    (queries.dq_price_against_catalog, sql.DQ_PRICE_AGAINST_CATALOG),
]


@pytest.mark.parametrize(
    "query, expected", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_column_profile_is_exact_except_for_approximate_distinct_counts(
    spark, data_dir
):
    exact_rows = sort_rows(fetch_sql_rows(sql.EXACT_COLUMN_PROFILE, data_dir))
    expected = [
        (*row[:-1], pytest.approx(row[-1], rel=0.05, abs=2)) for row in exact_rows
    ]
    assert collect_sorted(queries.approx_column_profile(spark, data_dir)) == expected


def test_hot_keys_have_at_least_one_percent_of_rows(spark, data_dir):
    expected = sort_rows(
        row
        for row in fetch_sql_rows(sql.EXACT_KEY_COUNTS, data_dir)
        if 100 * row[2] >= row[3]
    )
    assert collect_sorted(queries.approx_hot_keys(spark, data_dir)) == expected


def test_doubled_violation_rate_is_anomalous_only_in_large_delivery(spark):
    counts = [
        (MONDAY, "r", 500, 10_000),
        (TUESDAY, "r", 2, 20),
        (WEDNESDAY, "r", 200, 2000),
    ]
    schema = "ingest_date string, rule string, violations long, row_count long"
    result_df = deliveries.detect_rule_anomalies(create_df(spark, schema, counts))
    assert collect_sorted(result_df, "ingest_date", "is_anomaly") == [
        (MONDAY, False),
        (TUESDAY, False),
        (WEDNESDAY, True),
    ]
