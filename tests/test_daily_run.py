import json
from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import MONDAY, SAMPLE_CSV_LINES, TUESDAY, deliver, create_df
from tests.compare import collect_sorted
from tests.shuffles import measure_shuffle_bytes
from tillhouse import (
    ConnectorWarehouse,
    RunFailed,
    open_table,
    register_gold,
    run_daily,
    run_export,
    run_gold,
)
from tillhouse.plans import silver
from tillhouse.plans.audit import open_audit
from tillhouse.plans.bronze import open_bronze
from tillhouse.plans.enriched import ORDER_DETAILS_SCHEMA, OrdersByBusinessDate
from tillhouse.plans.export import EXPORTS, reconcile_export
from tillhouse.plans.gold import fact_sales, write_snapshot
from tillhouse.plans.rules import Rule
from tillhouse.schemas import (
    BRONZE_SCHEMAS,
    GOLD_SCHEMAS,
    PRODUCT_SCHEMA,
    SILVER_SCHEMAS,
)

PRODUCTS_TABLE_MAPPING = {"dim_products": "dim_product"}


def row_counts(spark, lake) -> dict[str, int]:
    layers = {
        lake.bronze: BRONZE_SCHEMAS,
        lake.silver: SILVER_SCHEMAS,
        lake.gold: GOLD_SCHEMAS,
    }
    stored = {
        name: open_table(spark, path, name).read()
        for path, names in layers.items()
        for name in names
    }
    exported = {f"exported {name}": lake.exported(spark, name) for name in EXPORTS}
    quarantine = {
        "quarantine": open_bronze(spark, lake.bronze, "orders").quarantine.read()
    }
    return {name: df.count() for name, df in (stored | exported | quarantine).items()}


def publish_products(spark, lake, run_date, *product_ids):
    products_df = create_df(
        spark,
        PRODUCT_SCHEMA,
        [(product_id, "Lamp", "Home", 2.5) for product_id in product_ids],
    )
    write_snapshot(open_table(spark, lake.gold, "dim_products"), products_df, run_date)


def test_silver_failure_stops_run_and_rerun_is_idempotent(spark, lake):
    deliver(
        lake.raw,
        MONDAY,
        **{**SAMPLE_CSV_LINES, "orders": [*SAMPLE_CSV_LINES["orders"], "cut off"]},
    )
    failing_spec = replace(
        silver.ORDERS,
        after=(Rule("dies", "raise_error(concat('disk full at ', order_id)) IS NULL"),),
    )
    with pytest.raises(RunFailed, match="disk full") as exc_info:
        run_daily(spark, lake, MONDAY, cleanings=[silver.INVENTORY, failing_spec])
    assert {outcome.stage for outcome in exc_info.value.report.outcomes} == {
        "bronze",
        "silver",
    }
    assert not Path(lake.gold).exists()

    for _ in range(2):
        assert run_daily(spark, lake, MONDAY).problems == []
    assert set(row_counts(spark, lake).values()) == {1}
    audit_df = open_audit(spark, lake.audit).read()
    assert audit_df.select("run_id").distinct().count() == 3
    assert collect_sorted(audit_df.filter("failed"), "stage", "target") == [
        ("silver", "orders_cleaned")
    ]


def test_append_mode_duplicates_rows_on_rerun(spark, lake):
    deliver(lake.raw, MONDAY, **SAMPLE_CSV_LINES)
    for _ in range(2):
        run_daily(spark, lake, MONDAY, mode="append")
    expected = {
        "orders": 2,
        "orders_cleaned": 2,
        "order_items_cleaned": 3,
        "fact_sales": 6,
        "dim_customers": 1,
    }
    assert expected.items() <= row_counts(spark, lake).items()


def test_enrichment_includes_late_arriving_items_and_customers(spark, lake):
    deliver(lake.raw, MONDAY, orders=SAMPLE_CSV_LINES["orders"])
    deliver(
        lake.raw,
        TUESDAY,
        customers=SAMPLE_CSV_LINES["customers"],
        order_items=SAMPLE_CSV_LINES["order_items"],
    )
    order_details = open_table(
        spark, lake.silver, "order_details", schema=ORDER_DETAILS_SCHEMA
    )
    for run_date, expected in (
        (MONDAY, (MONDAY, None, 0.0)),
        (TUESDAY, (MONDAY, "Ana", 5.0)),
    ):
        run_daily(spark, lake, run_date, stages=["bronze", "silver", "enrich"])
        assert collect_sorted(
            order_details.read(), "ingest_date", "customer_name", "order_total"
        ) == [expected]
    assert collect_sorted(
        OrdersByBusinessDate(spark, f"{lake.silver}/orders_by_date").read(), "order_id"
    ) == [("o1",)]


def test_past_snapshot_rebuild_can_exclude_later_partitions(spark, lake):
    product_versions = [
        ("p1", "Lamp", "Home", price, 4, day)
        for price, day in ((2.5, MONDAY), (9.0, TUESDAY))
    ]
    for name in SILVER_SCHEMAS:
        df = create_df(
            spark, name, product_versions if name == "products_cleaned" else []
        )
        lake.table(spark, name).write(df, [MONDAY, TUESDAY])
    run_daily(spark, lake, MONDAY, stages=["gold"], ignore_later=True)
    assert collect_sorted(
        lake.table(spark, "dim_products").read(), "price", "ingest_date"
    ) == [(2.5, MONDAY)]


def test_gold_fails_without_silver_and_keeps_last_snapshot(spark, lake):
    publish_products(spark, lake, MONDAY, "p1")
    open_table(spark, lake.silver, "inventory_cleaned").create()
    with pytest.raises(RunFailed, match="dim_products") as exc_info:
        run_gold(
            spark,
            lake.silver,
            lake.gold,
            TUESDAY,
            tables=["dim_products", "current_inventory"],
        )
    assert [outcome.status for outcome in exc_info.value.report.outcomes] == [
        "failed",
        "loaded",
    ]
    assert collect_sorted(
        open_table(spark, lake.gold, "dim_products").read(), "ingest_date"
    ) == [(MONDAY,)]


def test_export_of_date_missing_from_gold_preserves_warehouse_snapshot(spark, lake):
    for run_date in (MONDAY, TUESDAY):
        publish_products(spark, lake, run_date, "p1")
        run_export(
            spark, lake.gold, lake.warehouse, run_date, exports=PRODUCTS_TABLE_MAPPING
        )
    (outcome,) = run_export(
        spark, lake.gold, lake.warehouse, MONDAY, exports=PRODUCTS_TABLE_MAPPING
    ).outcomes
    assert outcome.status == "missing"
    assert collect_sorted(lake.exported(spark, "dim_products"), "ingest_date") == [
        (MONDAY,),
        (TUESDAY,),
    ]


def test_export_fails_on_missing_gold_table(spark, lake):
    publish_products(spark, lake, MONDAY, "p1")
    with pytest.raises(RunFailed, match="no gold table at .*fact_sales"):
        run_export(spark, lake.gold, lake.warehouse, MONDAY)


def test_connector_export_is_idempotent(spark, lake, tmp_path):
    warehouse = ConnectorWarehouse(
        "json", {"path": f"{tmp_path}/sent/{{table}}"}, f"{tmp_path}/receipts"
    )
    publish_products(spark, lake, MONDAY, "p1")
    for _ in range(2):
        assert (
            run_export(
                spark, lake.gold, warehouse, MONDAY, exports=PRODUCTS_TABLE_MAPPING
            )
            .outcomes[0]
            .rows_kept
            == 1
        )
    exported_lines = [
        line
        for file in tmp_path.glob("sent/dim_product/*.json")
        for line in file.read_text().splitlines()
    ]
    assert list(map(json.loads, exported_lines)) == [
        {
            "product_id": "p1",
            "name": "Lamp",
            "category": "Home",
            "price": 2.5,
            "ingest_date": MONDAY,
        }
    ]


def test_external_tables_track_latest_snapshot_and_keep_files_on_drop(spark, lake):
    for run_date, product_id in ((MONDAY, "p1"), (TUESDAY, "p2")):
        publish_products(spark, lake, run_date, product_id)
        register_gold(spark, lake.gold, database="shop", tables=["dim_products"])
        assert collect_sorted(
            spark.sql("SELECT product_id, ingest_date FROM shop.dim_products")
        ) == [(product_id, run_date)]
    spark.sql("DROP TABLE shop.dim_products")
    assert open_table(spark, lake.gold, "dim_products").read().count() == 1


def test_exceeding_rejection_threshold_stops_run_and_is_audited(spark, lake):
    deliver(
        lake.raw,
        MONDAY,
        products=["p1,Lamp,Home,2.5,4", "p2,Lamp,Home,2.5,4,one too many"],
    )
    with pytest.raises(
        RunFailed, match="rejected 1 of 2 rows, over the limit of 40.0%"
    ):
        run_daily(spark, lake, MONDAY, max_rejected={"products": 0.4})
    assert not Path(lake.silver).exists()
    assert collect_sorted(
        open_audit(spark, lake.audit).read().filter("target = 'products'"), "status"
    ) == [("over_limit",)]
    run_daily(
        spark,
        lake,
        MONDAY,
        stages=["bronze"],
        max_rejected={"products": 0.5, "orders": 0},
    )


@pytest.mark.parametrize("limits", [{"prodcts": 0.1}, {"products": 5}])
def test_invalid_rejection_threshold_raises(spark, lake, limits):
    with pytest.raises(ValueError, match="share from 0 to 1"):
        run_daily(spark, lake, MONDAY, max_rejected=limits)


def test_partially_written_snapshot_is_not_exported(spark, lake):
    create_df(spark, PRODUCT_SCHEMA, [("p1", "Lamp", "Home", 2.5)]).write.parquet(
        f"{lake.gold}/dim_products/ingest_date={MONDAY}"
    )
    with pytest.raises(RunFailed, match="unfinished"):
        run_export(
            spark, lake.gold, lake.warehouse, MONDAY, exports=PRODUCTS_TABLE_MAPPING
        )


def test_export_is_idempotent_without_receipts_and_reconciliation_detects_duplicates(
    spark, lake, tmp_path
):
    warehouse = ConnectorWarehouse("json", {"path": f"{tmp_path}/sent/{{table}}"})

    def collect_reconciliation() -> list[tuple]:
        return collect_sorted(
            reconcile_export(
                spark, lake.gold, warehouse, MONDAY, exports=PRODUCTS_TABLE_MAPPING
            )
        )

    publish_products(spark, lake, MONDAY, "p1")
    for _ in range(2):
        run_export(spark, lake.gold, warehouse, MONDAY, exports=PRODUCTS_TABLE_MAPPING)
    assert collect_reconciliation() == [("dim_product", 1, 1, True)]
    lake.table(spark, "dim_products").read().write.json(
        f"{tmp_path}/sent/dim_product", "append"
    )
    assert collect_reconciliation() == [("dim_product", 1, 2, False)]


def test_gold_packs_uuids_for_shuffle_and_stores_them_unchanged(
    spark, lake, as_if_large
):
    def build_uuid_expr(name: str) -> str:
        return f"regexp_replace(md5(concat('{name}', id)), '(.{{8}})(....)(....)(....)(.+)', '$1-$2-$3-$4-$5') {name}"

    orders = lake.table(spark, "orders_cleaned")
    items = lake.table(spark, "order_items_cleaned")
    for table, foreign_key in ((orders, "customer_id"), (items, "product_id")):
        exprs = (
            build_uuid_expr("order_id"),
            build_uuid_expr(foreign_key),
            f"'{MONDAY}' AS ingest_date",
        )
        table.write(spark.range(0, 5000, 1, 1).selectExpr(*exprs), MONDAY)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: run_gold(spark, lake.silver, lake.gold, MONDAY, tables=["fact_sales"]),
    )
    assert shuffle_bytes < 0.8 * 5000 * 4 * 36
    stored_df = lake.table(spark, "fact_sales").read().drop("ingest_date")
    assert collect_sorted(stored_df) == collect_sorted(
        fact_sales(orders.read(), items.read())
    )
