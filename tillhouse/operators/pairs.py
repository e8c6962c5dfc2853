"""Compute exact item co-occurrence counts without enumerating every pair in very large groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    every,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from tillhouse.operators.dedupe import top_per_key
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_and_count

BLOCK_SIZE = 64


def frequent_pairs(
    group_items: DataFrame, min_count: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return pairs (a < b, pair_count) that co-occur in at least `min_count` groups, given distinct (group, item) rows.

    A group of up to `block_size` items forms one block and generates a bounded number of pairs per row. Larger
    groups use prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each item skips its `min_count - 1` largest
    groups, so the largest groups overall generate no pairs. A frequent pair is still generated by the smallest
    group containing both items, and the skipped groups are then counted by lookup.
    """
    large_sizes = (
        group_items.groupBy("group")
        .agg(count("*").alias("size"))
        .filter(col("size") > block_size)
    )
    large_sizes, n_large_groups = materialize_and_count(large_sizes, "large-groups")
    if not n_large_groups:
        return _count_cooccurrences(group_items.withColumn("blocks", lit(1))).filter(
            col("pair_count") >= min_count
        )

    small_group_items = skew_join(
        group_items, large_sizes, ["group"], "left_anti"
    ).withColumn("blocks", lit(1))
    large_group_items = materialize(
        skew_join(group_items, large_sizes, ["group"]), "in-large-groups"
    )
    largest_groups = top_per_key(
        large_group_items, ["item"], [desc("size"), "group"], min_count - 1, "place"
    )
    skipped = largest_groups.select("group", "item")
    active = materialize(
        large_group_items.select("group", "item").join(
            skipped, ["group", "item"], "anti"
        ),
        "active",
    )
    block_counts = active.groupBy("group").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )
    pairs = materialize(
        _count_cooccurrences(
            small_group_items.unionByName(skew_join(active, block_counts, ["group"]))
        ),
        "meetings",
    )
    return _add_skipped_group_counts(pairs, skipped, active, min_count)


def _count_cooccurrences(group_items: DataFrame) -> DataFrame:
    """Count item pairs using one tile per pair of blocks in a group, to distribute large groups across tasks."""
    block = pmod(F.hash("item"), col("blocks"))
    other_block = col("partner")
    tiles = (
        group_items.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .groupBy("group", least(block, other_block), greatest(block, other_block))
        .agg(
            collect_list(when(block <= other_block, col("item"))).alias("lower"),
            collect_list(when(block > other_block, col("item"))).alias("upper"),
            every(block == other_block).alias("diagonal"),
        )
    )
    block_suffix = F.slice("lower", col("position") + 2, size("lower"))
    return (
        tiles.select("*", posexplode("lower").alias("position", "x"))
        .select(
            "x",
            explode(when(col("diagonal"), block_suffix).otherwise(col("upper"))).alias(
                "y"
            ),
        )
        .groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        .agg(count("*").alias("pair_count"))
    )


def _add_skipped_group_counts(
    pairs: DataFrame, skipped: DataFrame, active: DataFrame, min_count: int
) -> DataFrame:
    """Add co-occurrences from groups skipped by one or both items, and keep the pairs that reach `min_count`."""
    # The collected arrays are bounded: each item skips fewer than min_count groups.
    skipped_by_item = skipped.groupBy("item").agg(collect_list("group").alias("groups"))
    with_skipped = pairs
    for side in ("a", "b"):
        with_skipped = skew_join(
            with_skipped,
            skipped_by_item.toDF(side, f"out_{side}"),
            [side],
            "left",
            like=pairs,
        )

    def build_lookups(item_col: str, other_col: str) -> Column:
        exclusive_groups = array_except(f"out_{item_col}", f"out_{other_col}")
        return transform(
            exclusive_groups,
            lambda group: struct(group.alias("group"), col(other_col).alias("item")),
        )

    candidates = with_skipped.select(
        "a",
        "b",
        (
            col("pair_count")
            + zeroifnull(array_size(array_intersect("out_a", "out_b")))
        ).alias("pair_count"),
        concat(build_lookups("a", "b"), build_lookups("b", "a")).alias("lookups"),
    )
    can_reach_min_count = (
        col("pair_count") + zeroifnull(array_size("lookups")) >= min_count
    )
    candidates = materialize(candidates.filter(can_reach_min_count), "candidate-pairs")
    matches = skew_join(
        candidates.select("a", "b", inline("lookups")),
        active,
        ["group", "item"],
        "left_semi",
    )
    return (
        candidates.drop("lookups")
        .unionByName(matches.select("a", "b", lit(1).alias("pair_count")))
        .groupBy("a", "b")
        .agg(F.sum("pair_count").alias("pair_count"))
        .filter(col("pair_count") >= min_count)
    )
