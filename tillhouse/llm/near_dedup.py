"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning, and exact verification of remaining pairs.

Exact duplicates collapse into one node. Nodes that share a band go into the same bucket and are compared in two passes:

1. Compare each bucket member with the bucket's pivot, the member with the most LSH collisions. This is linear in the
   bucket size and connects large clusters of near-duplicates.
2. Compare the members of a bucket that are still in different components with each other, so every candidate pair
   that could change the result is checked. Buckets that are oversized because unrelated texts share boilerplate are
   first pruned of members with too many unique shingles to match anything.

Both passes work in tiles of bounded size, and a bucket's pairs are never materialized as a table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.minhash import HASH_BYTES, MinHash
from tillhouse.llm.near_tiles import (
    find_unresolved_buckets,
    open_tiles,
    build_pivot_tiles,
    verify_candidate_pairs,
)
from tillhouse.llm.tasks import make_scalar_udf
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.sources.scratch import (
    materialize,
    materialize_and_count,
    release_shuffles,
)

# A node's weight is 1, plus 1 per this many shingles, so a tile's weight bounds both its pair count and its byte size.
_SHINGLES_PER_WEIGHT = 2_000


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_weight: int = 256
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest `doc_id` in the row's connected component, and `kept` marks the row with that id.
    Every edge is verified on the full shingle sets of the whole texts. `tile_weight` only sizes the units of work.

    A text that is null or has no words matches nothing. Edges connect texts, so rows that share an id are evaluated
    independently, and duplicate rows get the same result. `component_id` is null only if the component has no
    non-null id. Other columns are ignored.
    """
    return _build_duplicate_groups(docs, minhash, tile_weight).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_weight: int = 256
) -> DataFrame:
    """Return the rows of `docs` that `near_duplicate_groups` marks as kept, unchanged and deduplicated on id and text."""
    key_counts = (
        _build_duplicate_groups(docs, minhash, tile_weight)
        .groupBy(_row_key(col("digest")), "kept")
        .count()
    )
    duplicates = materialize(key_counts.filter("NOT kept OR count > 1"), "near-copies")
    repeated_keys = materialize(
        duplicates.filter("kept").select("key"), "repeated-rows"
    )
    rows = docs.select(_row_key(_text_digest()), struct("*").alias("row"))
    unique_rows = rows.join(duplicates.hint("shuffle_hash"), "key", "left_anti")
    return unique_rows.unionByName(
        rows.join(repeated_keys, "key", "left_semi").dropDuplicates(["key"])
    ).select("row.*")


def _build_duplicate_groups(
    docs: DataFrame, minhash: MinHash, tile_weight: int
) -> DataFrame:
    nodes = materialize(_distinct_texts(docs, minhash), "signatures")
    candidates = materialize(
        _with_text(_find_lsh_candidates(nodes, minhash), docs), "candidates"
    )
    pivot_pairs = materialize(_pair_with_pivots(candidates), "bucket-members")
    release_shuffles(docs.sparkSession)

    first_pass = connected_components(
        verify_candidate_pairs(
            build_pivot_tiles(pivot_pairs, tile_weight), candidates, minhash
        )
    )
    members = _relabel_components(
        pivot_pairs.select(
            "bucket", "band", "node", "weight", col("node").alias("component")
        ),
        first_pass,
    )
    members = _prune_bucket_members(members, candidates, minhash, tile_weight)
    release_shuffles(docs.sparkSession)

    second_pass = connected_components(
        verify_candidate_pairs(open_tiles(members, tile_weight), candidates, minhash)
    )
    labelled = nodes.select(
        "digest", "doc_id", "n_shingles", col("node").alias("component")
    )
    labelled = _relabel_components(
        _relabel_components(labelled, first_pass), second_pass
    )
    component_ids = materialize(
        labelled.groupBy("component").agg(F.min("doc_id").alias("name")),
        "component-names",
    )
    text_components = materialize(
        skew_join(labelled.drop("doc_id"), component_ids, ["component"]), "named-texts"
    )
    release_shuffles(docs.sparkSession)

    component_id = when(col("n_shingles") > 0, col("name")).otherwise(col("doc_id"))
    return skew_join(
        docs.select("doc_id", _text_digest().alias("digest")),
        text_components,
        ["digest"],
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _row_key(digest: Column) -> Column:
    """Build a row's join key. Including `doc_id` avoids skew when a text has many exact duplicates."""
    return struct(digest.alias("digest"), "doc_id").alias("key")


def _distinct_texts(docs: DataFrame, minhash: MinHash) -> DataFrame:
    sketch = make_scalar_udf(minhash.sketch, "n_shingles bigint, signature binary")(
        text_or_empty().cast("binary")
    )
    sketches = docs.select(
        "doc_id", _text_digest().alias("digest"), sketch.alias("sketch")
    )
    texts = sketches.groupBy("digest", "sketch.n_shingles", "sketch.signature").agg(
        F.min("doc_id").alias("doc_id")
    )
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT)
    return texts.withColumns({"node": monotonically_increasing_id(), "weight": weight})


def _find_lsh_candidates(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return nodes that share a band with another, with the shared `buckets` and their total weight as `centrality`."""
    band_bytes = HASH_BYTES * minhash.band_hashes
    banded = nodes.filter("n_shingles > 0").withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    )
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    banded = banded.select(bucket.alias("bucket"), "band", "node", "weight")
    bucket_sizes = banded.groupBy("bucket").agg(
        count("*").alias("members"), F.sum("weight").alias("bucket_weight")
    )
    shared_buckets = materialize(
        bucket_sizes.filter("members > 1").drop("members"), "buckets"
    )
    memberships = (
        skew_join(banded.drop("weight"), shared_buckets, ["bucket"])
        .groupBy("node")
        .agg(
            collect_list(struct("bucket", "band")).alias("buckets"),
            F.sum("bucket_weight").alias("centrality"),
        )
    )
    return nodes.join(memberships, "node")


def _with_text(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(
        _row_key(_text_digest()), col("text").cast("binary").alias("text")
    )
    keyed = nodes.select(
        _row_key(col("digest")), "node", "weight", "buckets", "centrality", "signature"
    )
    keyed = materialize(keyed, "bucketed-nodes")
    filtered_texts = KeyFilter.of(keyed, "key").touched(texts)
    return (
        filtered_texts.join(keyed.hint("shuffle_hash"), "key")
        .dropDuplicates(["key"])
        .drop("key")
    )


def _pair_with_pivots(candidates: DataFrame) -> DataFrame:
    """Return one row per bucket and non-pivot member, paired with the bucket's pivot."""
    members = candidates.select("node", "weight", "centrality", inline("buckets"))
    pivots = materialize(
        members.groupBy("bucket").agg(
            F.max(struct("centrality", "node")).alias("pivot")
        ),
        "pivots",
    )
    return skew_join(members.drop("centrality"), pivots, ["bucket"]).filter(
        "node <> pivot.node"
    )


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each `component` with the component it was merged into, if any."""
    joined = skew_join(df, labels.toDF("component", "merged"), ["component"], "left")
    return materialize(
        joined.withColumn("component", coalesce("merged", "component")).drop("merged"),
        "labelled",
    )


def _prune_bucket_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, tile_weight: int
) -> DataFrame:
    """Drop members of oversized buckets that cannot match another component in the same bucket.

    Sets of n and m shingles reach Jaccard similarity t only if their overlap is at least t * n and at least
    t * (n + m) / (1 + t), so this pruning loses no edges.
    """
    large_buckets = (
        find_unresolved_buckets(members, tile_weight)
        .filter("n_outer > 1")
        .select("bucket")
    )
    large_buckets, n_large_buckets = materialize_and_count(
        large_buckets, "crowded-buckets"
    )
    if not n_large_buckets:
        return members
    large_bucket_members = materialize(
        skew_join(members, large_buckets, ["bucket"], "left_semi"), "crowd"
    )
    t = minhash.min_percent
    max_overlap = col("n_shareable")
    size = col("n_shingles")
    eligible = _count_cross_component_shingles(
        large_bucket_members.select("node", "component").distinct(), candidates, minhash
    )
    eligible = materialize(
        large_bucket_members.join(
            eligible.filter(100 * max_overlap >= t * size), "node"
        ),
        "hopeful",
    )
    min_sizes = materialize(
        eligible.groupBy("bucket").agg(F.min(size).alias("smallest")), "smallest-sets"
    )
    retained = skew_join(eligible, min_sizes, ["bucket"]).filter(
        (100 + t) * max_overlap >= t * (size + col("smallest"))
    )
    other_members = skew_join(members, large_buckets, ["bucket"], "left_anti")
    return materialize(
        other_members.unionByName(retained.select(*members.columns)), "open-members"
    )


def _count_cross_component_shingles(
    nodes: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Count each node's shingles that also occur in another component. Nodes with none are omitted."""
    hashes = make_scalar_udf(minhash.shingle_hashes, "array<bigint>")("text").alias(
        "hashes"
    )
    shingle_sets = materialize(
        nodes.join(candidates, "node").select("node", "component", hashes),
        "shingle-sets",
    )
    with_counts = shingle_sets.withColumn("n_shingles", F.size("hashes").cast("long"))
    shingles = with_counts.select(
        "node", "component", "n_shingles", explode("hashes").alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    shared_shingles = materialize(
        shingle_flags.filter("is_shared").select("shingle"), "shared-shingles"
    )
    matches = skew_join(
        shingles.drop("component"), shared_shingles, ["shingle"], "left_semi"
    )
    return matches.groupBy("node", "n_shingles").agg(count("*").alias("n_shareable"))
