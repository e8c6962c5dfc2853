from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

import pytest

from tests.builders import (
    MONDAY,
    DEFAULT_TIMESTAMP,
    TUESDAY,
    WEDNESDAY,
    create_df,
    get_parquet_mtimes,
)
from tests.compare import collect_sorted
from tests.shuffles import measure_shuffle_bytes
from tillhouse import RunFailed, backfill_silver, open_table, run_silver
from tillhouse.plans import silver
from tillhouse.plans.enriched import OrdersByBusinessDate
from tillhouse.plans.rules import Rule
from tillhouse.plans.shop import Archive
from tillhouse.schemas import BRONZE_SCHEMAS

SIGNUP_DATE = date(2025, 1, 2)


def write_bronze_orders(spark, lake, *dates):
    rows = [
        ("o1", "c1", DEFAULT_TIMESTAMP, "completed", 1, ingest_date)
        for ingest_date in dates
    ]
    open_table(spark, lake.bronze, "orders").write(
        create_df(spark, "orders", rows), dates
    )


def test_customer_with_invalid_first_record_is_dropped_for_that_date(spark):
    rows = [
        ("c1", "Ana", "ana@shop.test", "a", SIGNUP_DATE, 9, MONDAY),
        ("c1", "Ana", None, "a", SIGNUP_DATE, 2, MONDAY),
        ("c1", "Ana", "", " a\t ", SIGNUP_DATE, 5, TUESDAY),
    ]
    bronze_df = create_df(spark, "customers", rows)
    assert collect_sorted(silver.CUSTOMERS.clean(bronze_df)) == [
        ("c1", "Ana", "", "a\t", SIGNUP_DATE, TUESDAY)
    ]
    rejects_df = silver.CUSTOMERS.rejects(bronze_df)
    assert collect_sorted(rejects_df, "line_no", "reasons") == [
        (2, "email_missing"),
        (9, "duplicate_key"),
    ]


def test_canceled_orders_are_filtered_before_deduplication(spark):
    statuses = ["canceled", "processing", "completed"]
    rows = [
        ("o1", None, None, status, line_no, MONDAY)
        for line_no, status in enumerate(statuses)
    ]
    assert collect_sorted(silver.ORDERS.clean(create_df(spark, "orders", rows))) == [
        ("o1", None, None, "processing", MONDAY)
    ]


def test_inventory_cutoff_is_end_of_ingest_date_or_as_of_time(spark):
    timestamps = [
        DEFAULT_TIMESTAMP,
        datetime(2025, 6, 2, 23, 59, 59, 999_999),
        datetime(2025, 6, 3),
        None,
    ]
    bronze_df = create_df(
        spark,
        "inventory_updates",
        [("u", "p", timestamp, 5, 1, MONDAY) for timestamp in timestamps],
    )
    assert collect_sorted(silver.INVENTORY.clean(bronze_df), "timestamp") == [
        (timestamps[0],),
        (timestamps[1],),
    ]
    assert collect_sorted(
        silver.inventory_cleaning(as_of=DEFAULT_TIMESTAMP).clean(bronze_df), "timestamp"
    ) == [(DEFAULT_TIMESTAMP,)]
    with pytest.raises(ValueError, match="time zone"):
        silver.inventory_cleaning(as_of=datetime.now(UTC))


def test_valid_and_rejected_row_counts_sum_to_bronze_count(
    spark, lake, odd_dir, as_if_large
):
    Archive(spark, odd_dir).import_into(lake, BRONZE_SCHEMAS)
    dates = ["2025-03-31", "2025-04-30"]
    report = run_silver(spark, lake.bronze, lake.silver, dates, keep_rejects=True)
    for cleaning in silver.CLEANINGS:
        rejected_counts = {
            outcome.ingest_date: outcome.rows_rejected
            for outcome in report.outcomes
            if outcome.source == cleaning.source
        }
        assert (
            silver.open_rejects(spark, lake.silver, cleaning.source).row_counts(dates)
            == rejected_counts
        )


def test_run_reads_only_requested_bronze_partition(spark, lake):
    write_bronze_orders(spark, lake, MONDAY, TUESDAY)
    for file in get_parquet_mtimes(f"{lake.bronze}/orders/ingest_date={MONDAY}"):
        file.write_bytes(b"not parquet")
    (outcome,) = run_silver(
        spark, lake.bronze, lake.silver, TUESDAY, cleanings=[silver.ORDERS]
    ).outcomes
    assert (outcome.rows_in, outcome.rows_kept) == (1, 1)


def test_failed_table_is_reported_without_blocking_other_tables(spark, lake):
    write_bronze_orders(spark, lake, MONDAY)
    open_table(spark, lake.bronze, "products").write(
        create_df(spark, "products", []), MONDAY
    )
    invalid_cleaning = replace(
        silver.PRODUCTS, after=(Rule("too_heavy", "weight_g < 1000"),)
    )
    with pytest.raises(RunFailed, match="products_cleaned .* failed: .*weight_g"):
        run_silver(
            spark,
            lake.bronze,
            lake.silver,
            MONDAY,
            cleanings=[invalid_cleaning, silver.ORDERS],
            allow_missing=True,
        )
    assert open_table(spark, lake.silver, "orders_cleaned").read().count() == 1


def test_backfill_reprocesses_incomplete_partitions_and_skips_completed_ones(
    spark, lake
):
    write_bronze_orders(spark, lake, MONDAY, WEDNESDAY)
    run_silver(spark, lake.bronze, lake.silver, MONDAY, cleanings=[silver.ORDERS])
    mtimes_before = get_parquet_mtimes(lake.silver)
    Path(lake.silver, "orders_cleaned", f"ingest_date={WEDNESDAY}").mkdir()
    result_df = backfill_silver(
        spark, lake.bronze, lake.silver, MONDAY, WEDNESDAY, cleanings=[silver.ORDERS]
    )
    assert collect_sorted(result_df.drop("table_name")) == [
        (MONDAY, "already_done", 1),
        (TUESDAY, "no_delivery", 0),
        (WEDNESDAY, "processed", 1),
    ]
    assert mtimes_before.items() < get_parquet_mtimes(lake.silver).items()


def test_partial_load_by_business_date_resumes_without_duplicates(spark, tmp_path):
    resent_rows = [
        ("o", "c", SIGNUP_DATE, "completed", ingest_date)
        for ingest_date in (MONDAY, TUESDAY)
    ]
    rows = [(None, "c", None, "completed", MONDAY), *resent_rows]
    table = OrdersByBusinessDate(spark, str(tmp_path / "orders"))
    table.load(create_df(spark, "orders_cleaned", rows[:2]))
    table.load(create_df(spark, "orders_cleaned", rows))
    assert collect_sorted(table.read()) == rows


def test_run_shuffles_full_rows_only_for_duplicate_keys(spark, lake, as_if_large):
    # Synthetic customers: every 100th row duplicates the previous ID, and every 7th has a null email.
    customers_df = spark.range(5000).selectExpr(
        "string(if(id % 100 = 1, id - 1, id)) AS customer_id",
        "sha2(string(id), 512) AS name",
        "if(id % 7 = 0, NULL, 'ana@shop.test') AS email",
        f"DATE '{SIGNUP_DATE}' AS created_at",
        "id AS line_no",
        f"'{MONDAY}' AS ingest_date",
    )
    bronze_table = lake.table(spark, "customers")
    options = {"cleanings": [silver.CUSTOMERS], "keep_rejects": True}
    bronze_table.write(customers_df, MONDAY)
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: run_silver(spark, lake.bronze, lake.silver, MONDAY, **options),
        )
        < 5000 * 100
    )
    assert collect_sorted(
        lake.table(spark, "customers_cleaned").read()
    ) == collect_sorted(silver.CUSTOMERS.clean(bronze_table.read()))
    rejects_table = silver.open_rejects(spark, lake.silver, "customers")
    assert collect_sorted(rejects_table.read()) == collect_sorted(
        silver.CUSTOMERS.rejects(bronze_table.read())
    )
