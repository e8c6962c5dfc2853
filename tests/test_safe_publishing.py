"""Test read consistency of gold, the warehouse and the catalog after run failures or file header changes."""

from pathlib import Path
from unittest.mock import patch

import pytest

from tests.builders import (
    MONDAY,
    SAMPLE_CSV_LINES,
    TUESDAY,
    WEDNESDAY,
    deliver,
    create_df,
    get_parquet_mtimes,
    write_lines,
)
from tests.compare import collect_sorted, fetch_sql_rows
from tests.crashes import Crash
from tillhouse import (
    ConnectorWarehouse,
    Lake,
    RunFailed,
    register_gold,
    run_daily,
    run_gold,
)
from tillhouse.cli import main
from tillhouse.operators.checksums import ContentsDiffer
from tillhouse.plans import queries, sql
from tillhouse.plans.audit import open_audit
from tillhouse.plans.gold import write_snapshot
from tillhouse.sources import files
from tillhouse.sources.tables import SnapshotNotFoundError, SnapshotTable

SNAPSHOT_SCHEMA = "n int, ingest_date string"


def publish_products(spark, lake: Lake, ingest_date: str, *product_ids: str) -> None:
    write_snapshot(
        lake.table(spark, "dim_products"),
        create_df(spark, "product_id string", zip(product_ids)),
        ingest_date,
    )


@pytest.mark.parametrize("run_date", [MONDAY, TUESDAY])
def test_task_failure_during_rebuild_preserves_previous_snapshot(spark, lake, run_date):
    deliver(lake.raw, MONDAY, **SAMPLE_CSV_LINES)
    run_daily(spark, lake, MONDAY, stages=["bronze", "silver", "gold"])
    # Add a corrupt Parquet file to make the rebuild fail.
    Path(
        lake.silver, "order_items_cleaned", f"ingest_date={MONDAY}", "broken.parquet"
    ).write_text("not Parquet at all")
    with pytest.raises(RunFailed, match="fact_sales"):
        run_gold(spark, lake.silver, lake.gold, run_date)
    assert collect_sorted(
        lake.table(spark, "fact_sales").read(), "order_id", "ingest_date"
    ) == [("o1", MONDAY)]
    assert {
        path.parent.name for path in get_parquet_mtimes(f"{lake.gold}/dim_products")
    } == {f"ingest_date={run_date}"}


def test_snapshot_swap_is_atomic_for_readers(spark, lake):
    table = lake.table(spark, "dim_products")
    original_empty = SnapshotTable._empty

    def crash_on_cleanup(self, dates) -> None:
        if dates:
            raise Crash
        original_empty(self, dates)

    publish_products(spark, lake, WEDNESDAY, "old")
    with patch.object(
        SnapshotTable, "_mark_finished", side_effect=Crash
    ), pytest.raises(Crash):
        publish_products(spark, lake, TUESDAY, "unfinished")
    assert collect_sorted(table.read(), "product_id") == [("old",)]
    with patch.object(SnapshotTable, "_empty", crash_on_cleanup), pytest.raises(Crash):
        publish_products(spark, lake, MONDAY, "new")
    assert collect_sorted(table.read(), "product_id", "ingest_date") == [
        ("new", MONDAY)
    ]


def test_report_fails_without_committed_snapshot(spark, lake, tmp_path):
    publish_products(spark, lake, MONDAY, "p")
    lake.table(spark, "fact_sales").create_from(
        create_df(spark, "order_id string, ingest_date string", [("o", MONDAY)])
    )
    with pytest.raises(SnapshotNotFoundError):
        lake.table(spark, "fact_sales").read()
    assert (
        main(["report", "top_products_by_category", "--lake", str(tmp_path)], spark)
        == 1
    )


@pytest.fixture(params=["json", "orc"])
def warehouse(request, tmp_path) -> ConnectorWarehouse:
    return ConnectorWarehouse(
        request.param, {"path": f"{tmp_path}/{{table}}"}, f"{tmp_path}/receipts"
    )


def test_load_is_idempotent_after_crash_before_receipt_write(spark, warehouse):
    df = create_df(spark, SNAPSHOT_SCHEMA, [(1, MONDAY), (None, MONDAY)])
    with patch.object(files, "write_text", side_effect=Crash), pytest.raises(Crash):
        warehouse.load("sales", df, MONDAY)
    assert [warehouse.load("sales", df, MONDAY) for _ in range(2)] == [2, 2]
    assert collect_sorted(warehouse.read(spark, "sales", df.schema)) == collect_sorted(
        df
    )


def test_partial_append_or_changed_data_raises_error_with_table_and_date(
    spark, warehouse, tmp_path
):
    warehouse.load("sales", create_df(spark, SNAPSHOT_SCHEMA, [(1, MONDAY)]), MONDAY)
    create_df(spark, SNAPSHOT_SCHEMA, [(1, TUESDAY)]).write.save(
        f"{tmp_path}/sales", warehouse.connector, "append"
    )
    for ingest_date, values in ((MONDAY, [2]), (TUESDAY, [1, 2])):
        df = create_df(spark, SNAPSHOT_SCHEMA, [(n, ingest_date) for n in values])
        with pytest.raises(ContentsDiffer, match=f"sales .* {ingest_date}"):
            warehouse.load("sales", df, ingest_date)
    assert collect_sorted(warehouse.read(spark, "sales", df.schema)) == [
        (1, MONDAY),
        (1, TUESDAY),
    ]


def test_registering_another_lake_updates_table_location(spark, tmp_path):
    for name in ("first lake", "second lake"):
        lake = Lake.under(str(tmp_path / name))
        publish_products(spark, lake, MONDAY, name)
        register_gold(spark, lake.gold, database="moving", tables=["dim_products"])
        assert collect_sorted(spark.table("moving.dim_products"), "product_id") == [
            (name,)
        ]
    assert get_parquet_mtimes(tmp_path / "first lake")
    assert (
        main(["register", "fleeting", "--lake", str(tmp_path / "first lake")], spark)
        == 1
    )
    assert not spark.catalog.databaseExists("fleeting")


def test_run_by_header_loads_reordered_columns_and_audits_header_changes(spark, lake):
    deliver(lake.raw, MONDAY, **SAMPLE_CSV_LINES)
    csv_lines = {
        "orders": ["Customer_ID,order_id,status", "c1,o1,completed", "c1,o2"],
        "products": ["product_id,name,colour", "p1,Lamp,red", "", "p2"],
        "customers": ["customer_id,name,NAME", "c1,Ana,Ana"],
    }
    for table, lines in csv_lines.items():
        write_lines(Path(lake.raw, MONDAY, f"{table}.csv"), lines)
    report = run_daily(spark, lake, MONDAY, by_header=True)
    assert {problem.target for problem in report.problems} == {"products", "customers"}
    assert collect_sorted(
        lake.exported(spark, "fact_sales"), "order_id", "customer_id", "order_date"
    ) == [("o1", "c1", None)]
    audit_df = open_audit(spark, lake.audit).read().filter("changed_header IS NOT NULL")
    assert collect_sorted(
        audit_df, "target", "status", "changed_header", "rows_kept", "rows_rejected"
    ) == [
        ("customers", "refused", csv_lines["customers"][0], 0, 1),
        ("orders", "loaded", csv_lines["orders"][0], 1, 1),
        ("products", "refused", csv_lines["products"][0], 0, 2),
    ]


def test_load_by_name_matches_load_by_position_for_unchanged_headers(spark, data_dir):
    result_df = queries.daily_run_by_header(spark, data_dir)
    output_columns = (
        "ingest_date",
        "table_name",
        "status",
        "rows_loaded",
        "rows_quarantined",
    )
    positional_results = {
        row[:2]: row for row in fetch_sql_rows(sql.BRONZE_STAGE, data_dir)
    }
    assert set(collect_sorted(result_df, "ingest_date", "table_name")) == set(
        positional_results
    )
    assert set(
        collect_sorted(result_df.filter("header_changed IS NOT TRUE"), *output_columns)
    ) <= set(positional_results.values())
    for *file_key, _, rows_loaded, rows_quarantined in collect_sorted(
        result_df.filter("status = 'refused'"), *output_columns
    ):
        assert (rows_loaded, rows_quarantined) == (
            0,
            sum(positional_results[tuple(file_key)][3:]),
        )
    assert result_df.filter(
        "silver_rows > rows_loaded OR silver_rows IS NULL OR gold_rows IS NULL"
    ).isEmpty()


def test_enrichment_reprocesses_only_affected_partitions(spark, lake):
    def deliver_and_run(ingest_date: str, **tables) -> None:
        deliver(lake.raw, ingest_date, **tables)
        run_daily(spark, lake, ingest_date, stages=["bronze", "silver", "enrich"])

    deliver_and_run(MONDAY, **SAMPLE_CSV_LINES)
    deliver_and_run(TUESDAY, orders=["o2,c2,2025-06-02 12:00:00,completed"])
    monday_mtimes = get_parquet_mtimes(
        f"{lake.silver}/order_details/ingest_date={MONDAY}"
    )
    deliver_and_run(
        WEDNESDAY,
        customers=["c2,Bo,bo@shop.test,Rua 2,2025-01-02"],
        order_items=["o2,p1,7,1.0,7.0"],
    )
    details_df = spark.read.parquet(f"{lake.silver}/order_details")
    assert collect_sorted(details_df, "order_id", "customer_name", "units") == [
        ("o1", "Ana", 2),
        ("o2", "Bo", 7),
    ]
    assert (
        get_parquet_mtimes(f"{lake.silver}/order_details/ingest_date={MONDAY}")
        == monday_mtimes
    )
