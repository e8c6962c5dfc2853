"""Partition the candidate pairs of MinHash buckets into bounded-size tiles and verify them per tile.

A tile is a set of rows (tile, node, component, is_left, is_right, band) representing the cross product of its left
and right nodes. The pairs are only materialized inside the task that checks them.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.minhash import HASH_BYTES, MinHash
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

_CACHED_TEXT_BYTES = 4 << 20


def build_pivot_tiles(followers: DataFrame, tile_weight: int) -> DataFrame:
    """Build tiles with a pivot on the left and a hash shard of its followers on the right."""
    n_shards = ceil(col("pivot.centrality") / (2 * tile_weight))
    tile_id = xxhash64("pivot.node", pmod(xxhash64("node"), n_shards))
    sides = followers.select(
        tile_id.alias("tile"),
        posexplode(array("pivot.node", "node")).alias("side", "node"),
    )
    return sides.distinct().selectExpr(
        "tile",
        "node",
        "node AS component",
        "side = 0 AS is_left",
        "side = 1 AS is_right",
        "0 AS band",
    )


def find_unresolved_buckets(members: DataFrame, tile_weight: int) -> DataFrame:
    """Return the buckets that still contain more than one component.

    The largest component, `inner_component`, is split into `n_inner` blocks, and all other members into `n_outer`.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("total"),
    )
    return buckets.filter("total > largest.weight").select(
        "bucket",
        col("largest.component").alias("inner_component"),
        ceil((col("total") - col("largest.weight")) / tile_weight).alias("n_outer"),
        ceil(col("largest.weight") / tile_weight).alias("n_inner"),
    )


def open_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Build tiles for the unresolved buckets, one per pair of blocks that includes an outer block.

    Pairs within an outer block are checked in its tile with the first inner block, where it appears on both sides.
    A small bucket therefore needs only one tile, and its members are not replicated in the shuffle.
    """
    unresolved_buckets = materialize(
        find_unresolved_buckets(members, tile_weight), "open-buckets"
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = xxhash64("node")
    is_inner = col("component") == col("inner_component")
    block_assignments = skew_join(members, unresolved_buckets, ["bucket"]).select(
        "*",
        when(is_inner, n_outer + pmod(node_hash, n_inner))
        .otherwise(pmod(node_hash, n_outer))
        .alias("block"),
        explode(
            sequence(lit(0), when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1)
        ).alias("other"),
    )
    return block_assignments.filter("block <> other").selectExpr(
        "xxhash64(bucket, least(block, other), greatest(block, other)) AS tile",
        "node",
        "component",
        "block < other AS is_left",
        "block > other OR other = n_outer AS is_right",
        "band",
    )


def verify_candidate_pairs(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges (a, b) between components. Text is joined only for nodes in an unpruned pair."""
    with_signature = skew_join(
        materialize(tiles, "tiles"), candidates.select("node", "signature"), ["node"]
    )
    pruned_schema = "tile bigint, node bigint, component bigint, partners array<bigint>"
    paired_nodes = map_groups(
        with_signature, ["tile"], ["node"], partial(_prune_tile, minhash), pruned_schema
    )
    with_text = skew_join(
        materialize(paired_nodes, "survivors"),
        candidates.select("node", "text"),
        ["node"],
    )
    return map_groups(
        with_text,
        ["tile"],
        ["node"],
        partial(_verify_tile, minhash),
        "a bigint, b bigint",
    )


def _prune_tile(
    minhash: MinHash, key: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the members of pairs that pass the signature filter, listing each pair under its left member."""
    *columns, signatures = zip(*members)
    node, component, is_left, is_right, band = map(np.array, columns)
    signatures = np.frombuffer(b"".join(signatures), np.uint32).reshape(len(node), -1)
    left = np.flatnonzero(is_left)[:, None]
    right = np.flatnonzero(is_right)[None, :]
    left_idx, right_idx = np.nonzero(
        (component[left] != component[right]) & ((left < right) | ~is_left[right])
    )
    pairs = np.column_stack([left[left_idx, 0], right[0, right_idx]])
    # A pair that matches in several bands is checked only in the bucket of its first matching band.
    bands = signatures.view(f"V{HASH_BYTES * minhash.band_hashes}")
    pairs = minhash.survivors(signatures, pairs)
    for earlier_band in bands.T[: band.min() if len(pairs) else 0]:
        pairs = pairs[earlier_band[pairs[:, 0]] != earlier_band[pairs[:, 1]]]
    offsets = np.searchsorted(pairs[:, 0], np.arange(len(node) + 1))
    for idx in np.unique(pairs):
        yield *key, node[idx], component[idx], node[
            pairs[offsets[idx] : offsets[idx + 1], 1]
        ]


def _verify_tile(
    minhash: MinHash, _key: tuple, members: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield a spanning forest of the verified edges, using union-find to skip pairs that are already connected."""
    nodes, components, partners, texts = zip(*members)
    component_by_node = dict(zip(nodes, components))
    text_by_node = dict(zip(nodes, texts))
    parents = {}

    @lru_cache(max(2, _CACHED_TEXT_BYTES // max(map(len, texts))))
    def get_shingles(node: int) -> frozenset:
        return minhash.shingles(text_by_node[node])

    def find_root(node: int) -> int:
        while component_by_node[node] in parents:
            component_by_node[node] = parents[component_by_node[node]]
        return component_by_node[node]

    for node, node_partners in zip(nodes, partners):
        for partner in node_partners:
            if find_root(node) != find_root(partner) and minhash.are_similar(
                get_shingles(node), get_shingles(partner)
            ):
                yield find_root(node), find_root(partner)
                parents[find_root(partner)] = find_root(node)
