import pytest

from tests.compare import assert_matches_sql
from tests.odd_shop import write_shop_dataset
from tillhouse.plans import queries, sql

CASES = [
    (queries.bronze_stage, sql.BRONZE_STAGE),
    (queries.bronze_csv_records, sql.BRONZE_CSV_RECORDS),
    (queries.csv_schema_inference, sql.CSV_SCHEMA_INFERENCE),
    (queries.schema_enforced_append, sql.SCHEMA_ENFORCED_APPEND),
    (queries.silver_customers, sql.SILVER_CUSTOMERS),
    (queries.silver_products, sql.SILVER_PRODUCTS),
    (queries.silver_orders, sql.SILVER_ORDERS),
    (queries.silver_order_items, sql.SILVER_ORDER_ITEMS),
    (queries.silver_inventory, sql.SILVER_INVENTORY),
    (queries.silver_stage, sql.SILVER_STAGE),
    (queries.quarantine_rejected_rows, sql.QUARANTINE_REJECTED_ROWS),
    (queries.silver_order_details, sql.SILVER_ORDER_DETAILS),
    (queries.silver_orders_by_business_date, sql.SILVER_ORDERS_BY_BUSINESS_DATE),
    (queries.backfill_date_range, sql.BACKFILL_DATE_RANGE),
    (queries.gold_fact_sales, sql.GOLD_FACT_SALES),
    (queries.gold_dim_customers, sql.GOLD_DIM_CUSTOMERS),
    (queries.gold_dim_products, sql.GOLD_DIM_PRODUCTS),
    (queries.gold_current_inventory, sql.GOLD_CURRENT_INVENTORY),
    (queries.gold_stage, sql.GOLD_STAGE),
    (queries.warehouse_export, sql.WAREHOUSE_EXPORT),
    (queries.export_fact_slice, sql.GOLD_FACT_SALES),
    (queries.warehouse_reconciliation, sql.WAREHOUSE_RECONCILIATION),
    (queries.daily_run_end_to_end, sql.DAILY_RUN_END_TO_END),
    (queries.daily_run_on_history, sql.DAILY_RUN_ON_HISTORY),
]


@pytest.mark.parametrize(
    "query, expected", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_bad_records_are_quarantined_with_reason(spark, data_dir):
    quarantine_df = queries.bronze_bad_records(spark, data_dir)
    assert_matches_sql(
        quarantine_df.filter("reason <> ''").drop("reason"),
        sql.BRONZE_BAD_LINES,
        data_dir,
    )


def test_audit_logs_row_counts_and_sets_error_only_for_failures(spark, data_dir):
    audit_df = queries.run_metrics_log(spark, data_dir)
    assert_matches_sql(
        audit_df.filter("failed = isnotnull(error)").drop("error"),
        sql.RUN_METRICS,
        data_dir,
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.daily_run_end_to_end,
        queries.daily_run_on_history,
        queries.run_metrics_log,
    ],
)
def test_empty_archive_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_shop_dataset(tmp_path)).isEmpty()


def test_cleaning_can_run_for_one_date(spark, shop_dir):
    expected_sql = (
        f"SELECT * FROM ({sql.SILVER_ORDERS}) WHERE ingest_date = '2025-06-09'"
    )
    assert_matches_sql(
        queries.silver_orders(spark, shop_dir, "2025-06-09"), expected_sql, shop_dir
    )
