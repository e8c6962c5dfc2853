"""Mine frequent itemsets, adding one item per iteration within prefix equivalence classes (Zaki, 2000).

MLlib's FP-growth serialises its trees recursively, so one group with a few hundred frequent items overflows an
executor's stack.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
)
from pyspark.sql.types import ArrayType

from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.pairs import BLOCK_SIZE
from tillhouse.sources.scratch import materialize, materialize_and_count


def frequent_itemsets(group_items: DataFrame, min_count: int) -> DataFrame:
    """Return every itemset found in at least `min_count` groups, as a sorted `items` array with its exact `count`.

    `group_items` must have distinct (group, item) rows. Only items that form a frequent itemset with the prefix are
    collected or combined, so a group of any size sends at most (row count / min_count) items to one task.
    """
    empty_prefix = array().cast(ArrayType(group_items.schema["item"].dataType))
    candidates = group_items.withColumns({"prefix": empty_prefix, "weight": lit(1)})
    itemsets_by_size = []
    while True:
        counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("count")
        )
        frequent, n_frequent = materialize_and_count(
            counts.filter(col("count") >= min_count), "itemsets"
        )
        itemsets_by_size.append(frequent)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if n_frequent <= len(itemsets_by_size):
            return union_all(itemsets_by_size).select(
                array_append("prefix", col("item")).alias("items"), "count"
            )
        candidates = _extend_prefixes(
            skew_join(candidates, frequent, ["item", "prefix"], "left_semi")
        )


def _extend_prefixes(frequent_items: DataFrame) -> DataFrame:
    """Extend the prefix with each item in a group, using the suffix as a new group. Identical groups are merged.

    Large groups are first split into blocks and repartitioned to distribute their items across tasks.
    """
    grouped = frequent_items.groupBy("group", "prefix", "weight").agg(
        sort_array(collect_list("item")).alias("all")
    )
    size, start = F.size("all"), col("start")
    large_groups = grouped.filter(size > BLOCK_SIZE).withColumn(
        "start", explode(sequence(lit(1), size, lit(BLOCK_SIZE)))
    )
    blocks = (
        grouped.filter(size <= BLOCK_SIZE)
        .withColumn("start", lit(1))
        .union(large_groups.repartition("group", "start"))
    )
    suffix = F.slice("all", start + col("offset") + 1, size)
    groups = (
        blocks.select(
            "*", posexplode(F.slice("all", start, BLOCK_SIZE)).alias("offset", "item")
        )
        .filter(start + col("offset") < size)
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"), suffix.alias("later")
        )
        .agg(F.sum("weight").alias("weight"))
    )
    with_ids = materialize(
        groups.withColumn("group", monotonically_increasing_id()), "itemset-groups"
    )
    return with_ids.select("group", "prefix", "weight", explode("later").alias("item"))
