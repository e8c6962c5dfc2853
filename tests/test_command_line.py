import pytest

from tests.builders import MONDAY, SAMPLE_CSV_LINES, TUESDAY, WEDNESDAY, deliver
from tests.compare import assert_matches_sql, collect_sorted
from tillhouse import Lake, open_table
from tillhouse.analytics import sql as analytics_sql
from tillhouse.cli import EXIT_FAILED, EXIT_INCOMPLETE, main
from tillhouse.plans import sql as layers_sql
from tillhouse.plans.shop import Archive
from tillhouse.quality import sql as quality_sql
from tillhouse.schemas import TABLE_SCHEMAS
from tillhouse.sources import catalog


@pytest.fixture(scope="module")
def stored_shop(spark, odd_dir, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    Archive(spark, odd_dir).import_into(Lake.under(root), TABLE_SCHEMAS)
    return root


def test_exit_codes_distinguish_success_missing_input_and_failure(
    spark, lake, tmp_path
):
    lake_args = ["--lake", str(tmp_path), "--table-format", "orc"]
    assert main(["run", MONDAY, "--stages", "export", *lake_args], spark) == EXIT_FAILED
    deliver(lake.raw, MONDAY, orders=SAMPLE_CSV_LINES["orders"])
    assert main(["run", MONDAY, *lake_args], spark) == EXIT_INCOMPLETE
    deliver(lake.raw, TUESDAY, **SAMPLE_CSV_LINES)
    assert main(["ingest-new", *lake_args], spark) == 0
    assert main(["backfill", MONDAY, TUESDAY, *lake_args], spark) == 0
    assert main(["run", TUESDAY, "--stages", "gold", "export", *lake_args], spark) == 0
    exported = open_table(spark, lake.warehouse.path, "fact_sales", "orc")
    assert exported.row_counts([MONDAY, TUESDAY]) == {MONDAY: 0, TUESDAY: 2}
    assert main(["reconcile", TUESDAY, *lake_args], spark) == 0
    assert main(["reconcile", MONDAY, *lake_args], spark) == EXIT_FAILED


def test_infer_fails_on_schema_drift_and_appends_only_compatible_files(
    spark, lake, tmp_path, capsys
):
    deliver(lake.raw, MONDAY, products=["p1,Lamp,Home,2.5,4"])
    deliver(lake.raw, TUESDAY, products=["p2,Lamp,Home,cheap,4"])
    for extra_args in ([], ["--append"]):
        exit_codes = [
            main(["infer", day, "--lake", str(tmp_path), *extra_args], spark)
            for day in (MONDAY, TUESDAY, WEDNESDAY)
        ]
        assert exit_codes == [0, EXIT_FAILED, EXIT_INCOMPLETE]
        assert "price" in capsys.readouterr().out
    assert collect_sorted(lake.table(spark, "products").read(), "product_id") == [
        ("p1",)
    ]


@pytest.mark.parametrize(
    "name, expected",
    [
        (
            "star_revenue_by_category_month",
            analytics_sql.STAR_REVENUE_BY_CATEGORY_MONTH,
        ),
        ("stock_cover", analytics_sql.STOCK_COVER),
        ("dq_missing_dimensions", quality_sql.DQ_MISSING_DIMENSIONS),
        ("table_row_counts", quality_sql.TABLE_ROW_COUNTS),
    ],
    ids=["by SQL", "as of the run date", "across layers", "of every table"],
)
def test_report_reads_stored_tables(
    spark, odd_dir, stored_shop, tmp_path, name, expected
):
    output = str(tmp_path / "report")
    assert main(["report", name, "--lake", stored_shop, "--output", output], spark) == 0
    assert_matches_sql(spark.read.parquet(output), expected, odd_dir)


def test_report_requires_completed_run_to_resolve_run_date(
    spark, lake, tmp_path, caplog
):
    lake.table(spark, "orders").create()
    assert (
        main(["report", "order_lifecycle", "--lake", str(tmp_path)], spark)
        == EXIT_FAILED
    )
    assert "no run has finished" in caplog.text


def test_registered_tables_are_queryable_with_sql(
    spark, odd_dir, stored_shop, monkeypatch
):
    monkeypatch.setattr(catalog, "outlives_session", lambda _: True)
    assert main(["register", "star", "--lake", stored_shop], spark) == 0
    assert_matches_sql(
        spark.sql("SELECT * FROM star.current_inventory"),
        layers_sql.GOLD_CURRENT_INVENTORY,
        odd_dir,
    )


def test_ingests_backlog_in_batches_then_runs_maintenance_commands(spark, tmp_path):
    def run_cli(*args: str) -> int:
        return main([*args, "--lake", str(tmp_path / "old")], spark)

    lake = Lake.under(str(tmp_path / "old"))
    for date in (MONDAY, TUESDAY):
        deliver(lake.raw, date, **SAMPLE_CSV_LINES)
    (tmp_path / "ids.txt").write_text("c1\n")
    assert run_cli("ingest-new", "--max-batch-bytes", "1") == 0
    assert (
        len(list(tmp_path.glob("old/bronze/_checkpoints/orders/commits/[0-9]*"))) == 2
    )
    assert (
        run_cli("backfill", MONDAY, MONDAY)
        == run_cli("run", TUESDAY, "--by-header")
        == 0
    )
    assert lake.table(spark, "fact_sales").read().count() == 4
    assert (
        run_cli("withdraw", MONDAY)
        == run_cli("erase", str(tmp_path / "ids.txt"))
        == run_cli("compact")
        == 0
    )
    assert run_cli("migrate", str(tmp_path / "new"), "orc") == 0
    sales = (
        Lake.under(str(tmp_path / "new"), table_format="orc")
        .table(spark, "fact_sales")
        .read()
    )
    assert collect_sorted(sales, "order_id", "customer_id", "ingest_date") == [
        ("o1", None, TUESDAY)
    ]
