"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize, materialize_and_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the edges (a, b) with its `component`, identified by a member node. Self-loops are ignored.

    Each iteration merges every node into its lowest-hash neighbour. The hash is reseeded each time, so the graph
    shrinks by a constant fraction regardless of topology, and even a long chain converges in O(log n) iterations.
    Each iteration is materialised to truncate lineage and tolerate executor loss.
    """
    leader_mappings = []
    edges, n_edges = materialize_and_count(edges.filter("a <> b"), "edges")
    while n_edges or not leader_mappings:
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)), "leaders")
        )
        edges, n_edges = materialize_and_count(
            _contract_edges(edges, leader_mappings[-1]), "edges"
        )
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = skew_join(
            mapping, labels.toDF("leader", "final"), ["leader"], "left"
        )
        labels = materialize(
            resolved.select("node", coalesce("final", "leader").alias("leader")),
            "labels",
        )
    return labels.toDF("node", "component")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = least(
        *(
            struct(xxhash64(lit(seed), end).alias("draw"), col(end).alias("id"))
            for end in "ab"
        )
    )
    endpoints = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return endpoints.groupBy("node").agg(F.min("lower")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    with_src_leader = skew_join(edges, leaders.toDF("a", "x"), ["a"])
    leader_edges = skew_join(
        with_src_leader, leaders.toDF("b", "y"), ["b"], like=edges
    ).filter("x <> y")
    return leader_edges.select(
        least("x", "y").alias("a"), greatest("x", "y").alias("b")
    ).distinct()
