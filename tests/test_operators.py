"""Test the generic operators against brute-force results, using the query plans chosen for large inputs."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    expr,
    grouping_id,
    lit,
    raise_error,
    sort_array,
    spark_partition_id,
)

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted
from tillhouse.operators.checksums import compare_contents
from tillhouse.operators.components import connected_components
from tillhouse.operators.cubes import distinct_cube
from tillhouse.operators.dedupe import first_per_key, mark_first
from tillhouse.operators.itemsets import frequent_itemsets
from tillhouse.operators.joins import as_of_join, skew_join
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.series import RangePartitionedRows, fill_calendar

pytestmark = pytest.mark.usefixtures("as_if_large")

ROW_COUNT = 48_000


def skewed(spark):
    """Build a skewed DataFrame: one third duplicates with key 0, one third with a null key, and the rest unique."""
    key = expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    return spark.range(0, ROW_COUNT, 1, 64).select(
        key.alias("key"), coalesce(key, lit(0)).alias("line")
    )


def create_membership_df(spark, groups):
    return create_df(
        spark,
        "group int, item int",
        [(group, item) for group, items in enumerate(groups) for item in items],
    )


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / sum(partition_sizes.values())


def test_first_per_key_matches_mark_first_regardless_of_partitioning(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot", "hot", None, str(rng.randrange(40))]), rng.randrange(30))
        for _ in range(400)
    ]
    expected = sort_rows(
        (key, min(line for row_key, line in rows if row_key == key))
        for key in {key for key, _ in rows}
    )
    for n_partitions in (1, 7):
        df = create_df(spark, "key string, line int", rows).repartition(n_partitions)
        assert collect_sorted(first_per_key(df, ["key"], ["line"])) == expected
        marked_rows = collect_sorted(mark_first(df, ["key"], ["line"], "first"))
        assert [row[:2] for row in marked_rows] == sort_rows(rows)
        assert [row[:2] for row in marked_rows if row[2]] == expected


def test_mark_first_spreads_hot_keys_across_partitions(spark):
    assert (
        max_partition_fraction(mark_first(skewed(spark), ["key"], ["line"], "first"))
        < 0.25
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    lookup_df = create_df(
        spark,
        "key int, label string",
        [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (2, "e")],
    )
    assert collect_sorted(
        skew_join(skewed(spark), lookup_df, ["key"], how)
    ) == collect_sorted(skewed(spark).join(lookup_df, "key", how))


def test_salted_join_spreads_hot_keys_with_duplicate_rows(spark):
    lookup_df = spark.range(100).select(col("id").alias("key")).groupBy("key").count()
    assert max_partition_fraction(skewed(spark).join(lookup_df, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(skew_join(skewed(spark), lookup_df, ["key"], "left"))
        < 0.3
    )


def test_chained_salted_join_detects_hot_keys_without_evaluating_upstream_plan(spark):
    lookup_df = spark.range(100).select(col("id").alias("key")).groupBy("key").count()
    failing_df = skewed(spark).filter(raise_error(col("line").cast("string")).isNull())
    assert skew_join(failing_df, lookup_df, ["key"], like=skewed(spark)).columns == [
        "key",
        "line",
        "count",
    ]


def test_distinct_cube_matches_builtin_with_null_dimensions_and_null_or_hot_ids(spark):
    rng = random.Random(9)

    def generate_id():
        return rng.choice(["hot", None, str(rng.randrange(50))])

    rows = [
        (rng.choice("xy"), rng.choice([1, 2, None]), generate_id(), generate_id(), n)
        for n in range(500)
    ]
    df = create_df(
        spark, "letter string, digit int, one string, other string, n int", rows
    )
    measures = grouping_id(), F.sum("n"), count_distinct("one"), count_distinct("other")
    cube_df = distinct_cube(
        df, ["letter", "digit"], ["n"], {"ones": "one", "others": "other"}
    )
    expected = collect_sorted(df.cube("letter", "digit").agg(*measures))
    assert (
        collect_sorted(
            cube_df, "letter", "digit", "grouping_level", "n", "ones", "others"
        )
        == expected
    )


def test_checksums_ignore_row_order_but_detect_null_position_and_duplicates(spark):
    def contents_match(expected, actual) -> bool:
        dfs = [
            create_df(spark, "a string, b string", rows) for rows in (expected, actual)
        ]
        return compare_contents(*dfs).first().contents_match

    row_a, row_b = ("x", None), (None, "x")
    assert contents_match([row_a, row_b], [row_b, row_a]) and contents_match([], [])
    assert not contents_match([row_a], [row_b])
    assert not contents_match([row_a, row_a, row_b], [row_a, row_b, row_b])


def test_as_of_join_preserves_nulls_in_matched_version(spark):
    versions_df = create_df(
        spark,
        "key string, day int, price int",
        [("a", 2, 20), ("a", 4, None), ("b", 1, 10)],
    )
    events_df = create_df(
        spark,
        "key string, day int",
        [("a", 1), ("a", 2), ("a", 3), ("a", 3), ("a", 5), ("c", 9), (None, 9)],
    )
    assert [
        row[2]
        for row in collect_sorted(as_of_join(events_df, versions_df, "key", "day"))
    ] == [None, None, 20, 20, 20, None, None]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_carry_across_range_partitions(spark, keys):
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", None, str(rng.randrange(9))]), step, rng.randint(-9, 9))
        for step in range(900)
    ]
    partitioned = RangePartitionedRows.of(
        create_df(spark, "key string, step int, value int", rows), keys, [desc("step")]
    )
    assert (
        partitioned.sliced.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < len(rows) / 4
    )
    expected = []
    for group_key in {row[: len(keys)] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[: len(keys)] == group_key]
        expected += [
            (*row, total)
            for row, total in zip(group_rows, accumulate(row[2] for row in group_rows))
        ]
    assert collect_sorted(
        partitioned.with_running_total("total", col("value")).rows
    ) == sort_rows(expected)


def test_fill_calendar_starts_at_first_period_per_key(spark):
    january, february, march, april = (date(2024, month, 1) for month in (1, 2, 3, 4))
    totals_df = create_df(
        spark,
        "key string, month date, n long",
        [("a", january, 5), ("a", march, 7), ("b", april, 1)],
    )
    assert collect_sorted(
        fill_calendar(totals_df, ["key"], "month", "1 month", lit(april))
    ) == [
        ("a", january, 5),
        ("a", february, 0),
        ("a", march, 7),
        ("a", april, 0),
        ("b", april, 1),
    ]


@pytest.mark.parametrize(
    "min_count, block_size", [(1, 3), (2, 4), (3, 1), (3, 5), (3, 99)]
)
def test_pair_counts_are_exact_for_any_block_size(spark, min_count, block_size):
    rng = random.Random(min_count)
    groups = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 3, 4, 6, 12, 12, 35])))
        for _ in range(30)
    ]
    pair_counts = Counter(pair for items in groups for pair in combinations(items, 2))
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_count
    )
    assert (
        collect_sorted(
            frequent_pairs(create_membership_df(spark, groups), min_count, block_size)
        )
        == expected
    )


def test_frequent_pairs_handles_large_groups_without_enumerating_all_pairs(spark):
    large_groups_df = spark.range(400_000).selectExpr(
        "id div 100000 AS group", "id % 100000 + id div 200000 * 100000 AS item"
    )
    small_group_df = create_df(
        spark, "group long, item long", [(9, 1), (9, 2), (9, 100_001), (9, 100_002)]
    )
    assert collect_sorted(frequent_pairs(large_groups_df.union(small_group_df), 3)) == [
        (1, 2, 3),
        (100_001, 100_002, 3),
    ]


def test_itemsets_of_every_size_are_counted_exactly(spark):
    rng = random.Random(4)
    groups = [sorted(rng.sample(range(9), rng.randint(1, 5))) for _ in range(40)] + [
        [1, 3, 5, 7, 8]
    ] * 3
    itemset_counts = Counter(
        itemset
        for items in groups
        for size in range(1, 6)
        for itemset in combinations(items, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= 3
    )
    assert (
        collect_sorted(frequent_itemsets(create_membership_df(spark, groups), 3))
        == expected
    )


def test_frequent_itemsets_handles_group_with_many_frequent_items(spark):
    all_items = list(range(1000))
    groups = [all_items, [0, 999], *([item] for item in all_items)]
    itemsets = collect_sorted(
        frequent_itemsets(create_membership_df(spark, groups), 2), "items"
    )
    assert itemsets == sorted([([0, 999],), *(([item],) for item in all_items)])


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(60)]
    star = [(leaf, 100) for leaf in range(101, 400)]
    cycle = [(500, 501), (501, 502), (502, 500), (501, 500)]
    labels_df = connected_components(
        create_df(spark, "a int, b int", chain + star + cycle)
    )
    members = collect_sorted(
        labels_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert members == [(list(range(61)),), (list(range(100, 400)),), ([500, 501, 502],)]
    assert connected_components(create_df(spark, "a int, b int", [])).count() == 0
