from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import count, expr, lit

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
from tests.compare import assert_matches_sql, collect_sorted, fetch_sql_rows
from tests.crashes import Crash
from tests.shuffles import measure_shuffle_rows, collect_stage_metrics
from tillhouse import run_bronze, run_daily
from tillhouse.cli import main
from tillhouse.incremental.loads import merge_deliveries
from tillhouse.maintenance import compaction, queries, sql
from tillhouse.maintenance.corrections import correct_deliveries
from tillhouse.maintenance.erasure import erase_customers
from tillhouse.maintenance.migration import migrate_lake
from tillhouse.maintenance.replay import replay_quarantine
from tillhouse.operators.checksums import ContentsDiffer
from tillhouse.plans.bronze import open_bronze
from tillhouse.plans.daily import STAGES
from tillhouse.plans.sql import BRONZE_STAGE
from tillhouse.schemas import BRONZE_SCHEMAS, INT, columns
from tillhouse.sources.tables import APPEND, Table

SECOND_DAY_CSV_LINES = {
    "customers": ["c2,Bo,bo@shop.test,Rua 2,2025-01-02"],
    "products": ["p1,Lamp,Home,9.0,4"],
    "orders": ["o2,c2,2025-06-02 12:00:00,completed"],
    "order_items": ["o2,p1,1,9.0,9.0"],
    "inventory_updates": ["u2,p1,2025-06-02 12:00:00,-3"],
}


@pytest.fixture
def two_days(spark, lake):
    for run_date, lines_by_table in (
        (MONDAY, SAMPLE_CSV_LINES),
        (TUESDAY, SECOND_DAY_CSV_LINES),
    ):
        deliver(lake.raw, run_date, **lines_by_table)
        run_daily(spark, lake, run_date, stages=STAGES)
    return lake


@pytest.fixture
def fragmented(spark, lake) -> Table:
    """Create a products table with an undeclared column, one large partition (40 files) and two small (3 and 1)."""
    table = replace(
        lake.table(spark, "products"),
        schema=columns(*columns(weight_g=INT), *BRONZE_SCHEMAS["products"]),
    )
    for ingest_date, n_rows, n_files in (
        (MONDAY, 20_000, 40),
        (TUESDAY, 30, 3),
        (WEDNESDAY, 30, 1),
    ):
        df = spark.range(0, n_rows, 1, n_files).selectExpr(
            "md5(string(id)) AS name", "int(id) AS weight_g"
        )
        table.write(df.withColumn("ingest_date", lit(ingest_date)), ingest_date, APPEND)
    return table


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.customer_erasure, sql.CUSTOMER_ERASURE),
        (queries.lake_format_migration, sql.LAKE_FORMAT_MIGRATION),
    ],
    ids=["customer_erasure", "lake_format_migration"],
)
def test_matches_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_replay_counts_reconcile_with_initial_load(spark, data_dir):
    grouped_by_file = queries.bronze_quarantine_replay(spark, data_dir).groupBy(
        "ingest_date", "table_name"
    )
    counts_df = grouped_by_file.agg(
        expr("count_if(outcome = 'loaded')"), expr("count_if(outcome <> 'loaded')")
    )
    initial_counts_sql = f"SELECT * EXCLUDE status FROM ({BRONZE_STAGE}) WHERE rows_loaded + rows_quarantined > 0 ORDER BY ALL"
    assert collect_sorted(counts_df) == fetch_sql_rows(initial_counts_sql, data_dir)


def test_replay_loads_recoverable_records_exactly_once_after_crash(
    spark, lake, tmp_path
):
    deliver(
        lake.raw,
        MONDAY,
        products=[
            "a;x;Home;1.5;1",
            "b,x,Home,1.5,1",
            "c,x,Home,1.5,1,70",
            "d;x,y;Home;1.5;1",
        ],
    )
    evolved_lines = [
        "product_id,name,category,price,stock,weight_g",
        "e,x,,1,1,70",
        "f,x,,1,1",
        "g;x;;1;1;80",
        "h;x;;1;1",
    ]
    write_lines(tmp_path / "raw" / TUESDAY / "products.csv", evolved_lines)
    run_bronze(spark, lake.raw, lake.bronze, [MONDAY, TUESDAY], tables=["products"])
    bronze = open_bronze(spark, lake.bronze, "products")
    with patch.object(Table, "_replace", side_effect=Crash), pytest.raises(Crash):
        replay_quarantine(bronze, lake.raw, queries.REPLAY_OPTIONS)
    replay_args = ["--add-columns", "weight_g int", "--separator", ";"]
    assert (
        main(["replay", "products", *replay_args, "--lake", str(tmp_path)], spark) == 0
    )

    sorted_rows = (
        bronze.rows.with_all_columns()
        .read()
        .orderBy("ingest_date", "line_no")
        .collect()
    )
    assert [(row.product_id, row.weight_g) for row in sorted_rows] == list(
        zip("abefg", [None, None, 70, None, 80])
    )
    assert [
        line[0] for (line,) in collect_sorted(bronze.quarantine.read(), "line_text")
    ] == ["c", "d", "h"]
    mtimes_before = get_parquet_mtimes(lake.bronze)
    assert (
        replay_quarantine(bronze, lake.raw, queries.REPLAY_OPTIONS) == {}
        and get_parquet_mtimes(lake.bronze) == mtimes_before
    )
    deliver(lake.raw, WEDNESDAY, products=SAMPLE_CSV_LINES["products"])
    assert not run_bronze(
        spark, lake.raw, lake.bronze, WEDNESDAY, tables=["products"]
    ).problems


def test_compaction_rewrites_only_fragmented_partitions_and_keeps_all_columns(
    spark, lake, fragmented
):
    rows = collect_sorted(fragmented.read())
    unaffected_mtimes = get_parquet_mtimes(f"{fragmented.path}/ingest_date={WEDNESDAY}")
    large_stats, small_stats, single_file_stats = compaction.compact(
        lake.table(spark, "products"), target_bytes=200_000
    )
    assert (
        1
        < large_stats.files_after
        <= 1 + 2 * large_stats.bytes_after / 200_000
        < large_stats.files_before
    )
    assert (small_stats[1:3], single_file_stats[1:3]) == ((3, 1), (1, 1))
    file_mtimes = get_parquet_mtimes(fragmented.path)
    assert (
        collect_sorted(fragmented.read()) == rows
        and unaffected_mtimes.items() <= file_mtimes.items()
    )
    assert len(file_mtimes) == large_stats.files_after + 2
    compaction.compact(fragmented, target_bytes=200_000)
    assert get_parquet_mtimes(fragmented.path) == file_mtimes


@pytest.mark.parametrize(
    "step, fault",
    [
        ("grouped_by_date", lambda df: df.filter("weight_g <> 7")),
        (
            "_in_files",
            lambda df, _: df.filter(
                "weight_g <> 7 OR raise_error('compacted copy lost') IS NULL"
            ),
        ),
    ],
)
def test_failed_compaction_leaves_existing_files_unchanged(fragmented, step, fault):
    mtimes_before = get_parquet_mtimes(fragmented.path)
    with patch.object(compaction, step, fault), pytest.raises(
        Exception, match="compacted copy"
    ):
        compaction.compact(fragmented)
    assert (
        mtimes_before.items() <= get_parquet_mtimes(fragmented.path).items()
        and fragmented.read().count() == 20_060
    )


def test_erasure_removes_customer_from_all_files_and_preserves_revenue(
    spark, two_days, tmp_path
):
    lake = two_days
    ids_df = create_df(
        spark, "customer_id string", [("c1",), ("c1",), (None,), ("C2",)]
    )
    unaffected_mtimes = get_parquet_mtimes(
        f"{lake.bronze}/orders/ingest_date={TUESDAY}"
    )
    report_df = erase_customers(spark, lake, ids_df)
    assert collect_sorted(
        report_df.filter("table_name = 'warehouse_fact_sales'"), "ingest_date"
    ) == [(MONDAY,), (TUESDAY,)]
    file_mtimes = get_parquet_mtimes(tmp_path)
    stored_df = spark.read.schema("customer_id string, customer_name string").parquet(
        *map(str, file_mtimes)
    )
    assert set(collect_sorted(stored_df)) == {(None, None), ("c2", None), ("c2", "Bo")}
    assert unaffected_mtimes.items() <= file_mtimes.items()
    assert (
        erase_customers(spark, lake, ids_df).isEmpty()
        and get_parquet_mtimes(tmp_path) == file_mtimes
    )
    run_daily(spark, lake, MONDAY, stages=["silver", "gold"])
    assert collect_sorted(
        lake.table(spark, "fact_sales").read(), "customer_id", "total_price"
    ) == [(None, 5.0), ("c2", 9.0)]


def test_correction_propagates_to_all_layers_and_skips_unaffected_partitions(
    spark, two_days
):
    lake = two_days
    unaffected_mtimes = get_parquet_mtimes(
        f"{two_days.silver}/orders_cleaned/ingest_date={MONDAY}"
    )
    items_df = create_df(spark, "order_items", [("o1", "p1", 4, 2.5, 10.0, 1, MONDAY)])
    assert not correct_deliveries(
        spark, lake, TUESDAY, replaced={"order_items": items_df}, withdrawn=TUESDAY
    ).problems
    assert collect_sorted(
        lake.exported(spark, "fact_sales", TUESDAY), "order_id", "total_price"
    ) == [("o1", 10.0)]
    assert collect_sorted(lake.exported(spark, "dim_products", TUESDAY), "price") == [
        (2.5,)
    ]
    assert collect_sorted(
        spark.read.parquet(f"{lake.silver}/order_details"), "order_id", "units"
    ) == [("o1", 4)]
    assert (
        lake.table(spark, "orders").dates()
        == lake.table(spark, "orders_cleaned").dates()
        == [MONDAY]
    )
    assert get_parquet_mtimes(f"{lake.silver}/orders_cleaned") == unaffected_mtimes


def test_loads_resume_on_migrated_lake(spark, two_days, tmp_path, tmp_path_factory):
    merge_deliveries(spark, two_days, "fact_sales", MONDAY)
    source_mtimes = get_parquet_mtimes(tmp_path)
    target_root = tmp_path_factory.mktemp("new")
    target_lake = migrate_lake(spark, two_days, str(target_root), "orc")
    deliver(
        target_lake.raw,
        WEDNESDAY,
        orders=["o3,c1,2025-06-03 12:00:00,completed"],
        order_items=["o1,p1,1,1.0,1.0"],
    )
    run_daily(spark, target_lake, WEDNESDAY, stages=STAGES)
    merged_df = merge_deliveries(
        spark, target_lake, "fact_sales", [MONDAY, TUESDAY, WEDNESDAY]
    ).read()
    assert collect_sorted(merged_df, "order_id") == collect_sorted(
        target_lake.exported(spark, "fact_sales", WEDNESDAY), "order_id"
    )
    assert spark.read.orc(f"{target_lake.silver}/orders_by_date").count() == 3
    details_df = spark.read.orc(f"{target_lake.silver}/order_details")
    assert collect_sorted(details_df, "order_id", "units") == [
        ("o1", 3),
        ("o2", 1),
        ("o3", 0),
    ]
    assert get_parquet_mtimes(tmp_path) == source_mtimes and not get_parquet_mtimes(
        target_root
    )


def test_migration_row_loss_raises_error_with_table_path(
    spark, lake, fragmented, tmp_path
):
    original_create_from = Table.create_from
    with patch.object(
        Table,
        "create_from",
        lambda table, df: original_create_from(table, df.filter("weight_g <> 7")),
    ):
        with pytest.raises(ContentsDiffer, match="new/bronze/products"):
            migrate_lake(spark, lake, str(tmp_path / "new"), "orc")


def test_compaction_shuffles_once_and_uses_one_task_per_date(spark, fragmented):
    stages = collect_stage_metrics(spark, lambda: compaction.compact(fragmented))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 21_000
    assert [stage.numTasks() for stage in stages if stage.outputRecords()][-1] == 2


def test_erasure_does_not_shuffle_unaffected_rows(spark, lake, as_if_large):
    orders = lake.table(spark, "orders")
    orders_df = spark.range(20_000).selectExpr(
        "string(id) AS order_id", "string(id % 10000) AS customer_id"
    )
    orders.write(orders_df.withColumn("ingest_date", lit(MONDAY)), MONDAY)
    ids_df = spark.range(10).selectExpr("string(id) AS customer_id")
    assert (
        measure_shuffle_rows(spark, lambda: erase_customers(spark, lake, ids_df)) < 500
    )
    assert collect_sorted(orders.read().agg(count("*"), count("customer_id"))) == [
        (20_000, 19_980)
    ]
