"""Tests for the physical plan properties that determine how jobs scale to large data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.builders import MONDAY, TUESDAY, create_df, settings
from tests.shuffles import measure_shuffle_rows, collect_stage_metrics
from tillhouse import open_table
from tillhouse.analytics import queries as analytics
from tillhouse.incremental.loads import INCREMENTAL_TABLES
from tillhouse.operators import cubes
from tillhouse.operators.joins import skew_join
from tillhouse.plans import queries as layers
from tillhouse.plans import silver
from tillhouse.plans.gold import write_snapshot
from tillhouse.plans.shop import Archive
from tillhouse.quality import queries as quality
from tillhouse.schemas import BRONZE_SCHEMAS, GOLD_SCHEMAS, RAW_SCHEMAS
from tillhouse.sources import raw

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_row_level_rules_are_pushed_down_without_shuffle(spark, shop_dir, explain):
    plan = explain(Archive(spark, shop_dir)["order_items_cleaned"])
    assert "GreaterThan(quantity,0)" in plan and "GreaterThan(unit_price,0.0)" in plan
    assert "total_price" not in re.search("ReadSchema: .*", plan)[0]
    assert count_shuffles(plan) == 0


def test_deduplication_applies_partial_limit_before_single_shuffle(
    spark, shop_dir, explain
):
    plan = explain(Archive(spark, shop_dir)["orders_cleaned"])
    assert "In(status, [completed,processing])" in plan
    assert "row_number(), 1, Partial" in plan and "SortAggregate" not in plan
    assert count_shuffles(plan) == 1


def test_date_filter_prunes_partitions(spark, lake, explain):
    table = open_table(spark, lake.bronze, "orders")
    table.write(
        create_df(spark, "orders", [("o", None, None, None, 1, MONDAY)]), MONDAY
    )
    assert re.search(
        f"PartitionFilters: .*<= {MONDAY}",
        explain(table.read().where(f"ingest_date <= '{MONDAY}'")),
    )


def test_csv_lines_are_parsed_once_when_filtered(spark, lake, shop_dir, explain):
    path = raw.delivery_path(
        lake.raw, Archive(spark, shop_dir).unpack_into(lake)[0], "orders"
    )
    plan = explain(
        raw.parse_lines(raw.read_lines(spark, [path]), RAW_SCHEMAS["orders"]).where(
            "reason IS NULL"
        )
    )
    assert plan.count("from_csv") == 1
    assert count_shuffles(plan) == 0


@pytest.mark.parametrize(
    "size, join", [(100, "BroadcastHash"), (900, "ShuffledHash"), (5000, "SortMerge")]
)
def test_skew_join_selects_strategy_by_size(spark, explain, size, join):
    skewed_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = skew_join(skewed_df, spark.range(size), ["id"])
        assert f"{join}Join" in explain(joined_df)
        assert joined_df.count() == 10_000 + sum(key % 3 != 0 for key in range(size))


def test_aqe_splits_both_skewed_joins_in_star_query(spark, lake, explain):
    skewed_key_expr = "CAST(if(id % 3 = 0, 0, id % 2000) AS STRING)"
    key_exprs = {
        "order_id": "md5(CAST(id AS STRING))",
        "customer_id": skewed_key_expr,
        "product_id": skewed_key_expr,
    }
    for name, size in (
        ("fact_sales", 60_000),
        ("dim_customers", 2000),
        ("dim_products", 2000),
    ):
        select_exprs = [
            f"{expr} AS {column}"
            for column, expr in key_exprs.items()
            if column in GOLD_SCHEMAS[name].names
        ]
        write_snapshot(
            lake.table(spark, name),
            spark.range(size).selectExpr(*select_exprs).distinct(),
            MONDAY,
        )
    scaled_down_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, scaled_down_conf):
        revenue_df = analytics.star_revenue_by_category_month(spark, lake)
        revenue_df.collect()
        assert (
            len(
                re.findall(
                    r"^\(\d+\) \w+Join\(skew=true\)", explain(revenue_df), re.MULTILINE
                )
            )
            == 2
        )


@pytest.mark.parametrize(
    "query",
    [
        analytics.sales_cube,
        analytics.customer_value_summary,
        analytics.cohort_retention,
        analytics.inventory_weekly_position,
        analytics.stock_cover,
        quality.dq_duplicate_keys,
        quality.dq_orphan_items,
        quality.dq_missing_dimensions,
        quality.dq_price_against_catalog,
    ],
)
def test_queries_on_growing_tables_avoid_unscalable_operators(
    spark, shop_dir, explain, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas",
        explain(query(spark, shop_dir)),
    )


def test_keyed_silver_write_shuffles_each_row_at_most_once(spark, shop_dir):
    eligible_count = silver.ORDERS.eligible(Archive(spark, shop_dir)["orders"]).count()
    assert (
        0
        < measure_shuffle_rows(spark, lambda: layers.silver_orders(spark, shop_dir))
        <= eligible_count
    )


def test_sales_cube_does_not_eagerly_compute_fact_table(spark, shop_dir):
    item_count = Archive(spark, shop_dir)["order_items"].count()
    assert (
        measure_shuffle_rows(spark, lambda: analytics.sales_cube(spark, shop_dir))
        < item_count / 20
    )


def test_salted_join_distributes_duplicates_from_one_file_and_allows_filter_pushdown(
    spark, tmp_path, explain
):
    skewed_df = spark.range(0, 30_000, 1, 1).selectExpr(
        "if(id % 3 = 0, 0, id) AS id", "5 AS quantity"
    )
    skewed_df.write.parquet(str(tmp_path / "many"))
    joined_df = skew_join(
        spark.read.parquet(str(tmp_path / "many")), spark.range(100), ["id"]
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(quantity,3\)",
        explain(joined_df.where("quantity > 3")),
    )
    partition_counts_df = (
        joined_df.select("id", spark_partition_id().alias("task"))
        .where("id = 0")
        .groupBy("task")
        .count()
    )
    counts = [count for _, count in partition_counts_df.collect()]
    assert sum(counts) == 10_000 and max(counts) < 5_000


@pytest.mark.parametrize("name", INCREMENTAL_TABLES)
def test_small_batch_does_not_shuffle_unaffected_rows(spark, tmp_path, name):
    def create_batch(source: str, ids: range, ingest_date: str):
        type_defaults = {
            "string": "string(id)",
            "int": "1",
            "double": f"{len(ids)}D",
            "bigint": "id",
        }
        overrides = {
            "status": "'completed'",
            "created_at": "DATE '2025-01-01'",
            "ingest_date": f"'{ingest_date}'",
        }
        column_exprs = {
            field.name: overrides.get(field.name)
            or type_defaults.get(
                field.dataType.simpleString(), "TIMESTAMP_NTZ '2025-01-01'"
            )
            for field in BRONZE_SCHEMAS[source]
        }
        return spark.range(ids.start, ids.stop).select(
            *(F.expr(expr).alias(column) for column, expr in column_exprs.items())
        )

    def apply_and_read(ids: range, ingest_date: str) -> None:
        table.apply(*(create_batch(source, ids, ingest_date) for source in sources))
        table.read().write.format("noop").mode("append").save()

    table_cls, sources = INCREMENTAL_TABLES[name]
    table = table_cls(spark, str(tmp_path))
    apply_and_read(range(20_000), MONDAY)
    assert (
        measure_shuffle_rows(
            spark, lambda: apply_and_read(range(19_990, 20_010), TUESDAY)
        )
        < 500
    )


def test_cube_task_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(cubes, "COPIES_PER_TASK", 1000)

    def get_max_task_count(n_rows: int) -> int:
        df = spark.range(0, n_rows, 1, 2).selectExpr(
            "id", "id % 3 AS a", "id % 5 AS b", "1 AS n"
        )
        cube_df = cubes.distinct_cube(df, ["a", "b"], ["n"], {"ids": "id"})
        return max(
            stage.numTasks() for stage in collect_stage_metrics(spark, cube_df.collect)
        )

    assert (get_max_task_count(3000), get_max_task_count(9000)) == (12, 36)
