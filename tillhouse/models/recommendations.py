"""Recommend products with cluster-based collaborative filtering.

Customers are clustered by purchase history, and products are ranked once per cluster. Each customer gets the
top-ranked products they have not bought. This avoids customer-product cross joins and pairwise product comparisons,
so cost scales with the number of purchases while still returning the exact top N under the model.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    pmod,
    sequence,
    struct,
    zeroifnull,
)

from tillhouse.analytics.customers import filter_attributed_sales
from tillhouse.functions.ids import pack_ids, unpack_ids
from tillhouse.models.training import TRAINING_PARTITIONS, repartition_deterministically
from tillhouse.operators.dedupe import top_per_key
from tillhouse.operators.joins import skew_join
from tillhouse.operators.series import RangePartitionedRows
from tillhouse.schemas import DOUBLE, INT, TEXT, columns
from tillhouse.sources.frames import create_local_dataframe
from tillhouse.sources.scratch import materialize, materialize_and_count

RECOMMENDATION_SCHEMA = columns(
    customer_id=TEXT, rec_rank=INT, product_id=TEXT, score=DOUBLE
)

# Larger accounts are split into shards of about this many products for factorisation, to bound per-task input.
SHARE_PRODUCTS = 100_000
# Products with more than this multiple of the average buyer count are downweighted by inverse popularity.
FULL_WEIGHT_POPULARITY = 3
# Smoothing prior: add this many average customers to each cluster, so small clusters fall back on global popularity.
PRIOR_CUSTOMERS = 10
# Page size for scanning a ranking for a customer's unpurchased products.
_PAGE_SIZE = 1024


def recommend(
    sales: DataFrame,
    train_end_date: str,
    top_n: int = 10,
    tastes: int = 32,
    seed: int = 1,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Return the `top_n` unpurchased products per customer, training on sales up to `train_end_date`.

    `tastes` sets the cluster count and ALS rank. The score is the product's estimated purchase rate in the cluster.
    """
    customer_products = (
        filter_attributed_sales(sales, train_end_date)
        .select("customer_id", "product_id")
        .dropna()
    )
    purchases, n_purchases = materialize_and_count(
        pack_ids(customer_products).distinct(), "purchases"
    )
    if not n_purchases:
        return create_local_dataframe(sales.sparkSession, RECOMMENDATION_SCHEMA)
    accounts, products, ratings = _index_purchases(purchases)
    clustered = _cluster_users(
        ratings.drop("account"), tastes, seed, partitions
    ).withColumnRenamed("user", "account")
    customers = materialize(accounts.join(clustered, "account"), "tastes")
    purchased = skew_join(
        ratings.select("account", "item"), customers.drop("customer_id"), ["account"]
    )
    purchased = materialize(purchased, "purchases-by-taste")
    rankings = materialize(
        _rank_products(purchased, customers, top_n).join(
            products.drop("buyers"), "item"
        ),
        "rankings",
    )
    top_ranks = _top_unpurchased_ranks(
        customers, skew_join(purchased, rankings, ["item", "taste"]), top_n
    )
    return skew_join(
        materialize(top_ranks, "free-places"), rankings, ["place", "taste"]
    ).select(*RECOMMENDATION_SCHEMA.names)


def _index_purchases(purchases: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Index customers and products in id order, and return both with implicit ratings keyed by those indices.

    Best sellers are downweighted. Otherwise their buyers would form separate clusters, and the remaining clusters
    would appear to have no interest in them.
    """

    def count_purchases_by(key: str, count_col: str) -> DataFrame:
        return unpack_ids(purchases.groupBy(key).agg(count("*").alias(count_col)))

    n_shards = ceil(col("owned") / SHARE_PRODUCTS)
    accounts = _assign_dense_ids(
        count_purchases_by("customer_id", "owned"), "account", n_shards
    )
    products = _assign_dense_ids(
        count_purchases_by("product_id", "buyers"), "item", lit(1)
    )
    popularity_threshold = (
        FULL_WEIGHT_POPULARITY * products.agg(avg("buyers")).first()[0]
    )
    with_accounts = skew_join(purchases, pack_ids(accounts), ["customer_id"])
    ratings = skew_join(
        with_accounts, pack_ids(products), ["product_id"], like=purchases
    ).select(
        "account",
        (col("account") - pmod("item", n_shards)).cast("int").alias("user"),
        col("item").cast("int"),
        least(lit(1.0), popularity_threshold / col("buyers")).alias("rating"),
    )
    return accounts, products, materialize(ratings, "likes")


def _assign_dense_ids(df: DataFrame, id_col: str, step: Column) -> DataFrame:
    """Assign dense ids ordered by the first column. Each row reserves `step` ids and is assigned the last one."""
    return materialize(
        RangePartitionedRows.of(df, [], df.columns[:1])
        .with_running_total(id_col, step)
        .rows,
        f"{id_col}-ids",
    )


def _cluster_users(
    ratings: DataFrame, tastes: int, seed: int, partitions: int
) -> DataFrame:
    """Cluster users with k-means on their L2-normalised ALS factors.

    In a large catalogue, similar customers rarely share a product, so raw purchase vectors are too sparse to
    cluster. Their latent factors are still close.
    """
    als = ALS(
        rank=tastes, maxIter=6, regParam=0.1, implicitPrefs=True, alpha=10.0, seed=seed
    ).setNumBlocks(partitions)
    factors = als.fit(
        repartition_deterministically(ratings, partitions, "user", "item")
    ).userFactors
    factors = materialize(factors.toDF("user", "factors"), "factors")
    # The block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=tastes, maxIter=10, solver="row", seed=seed, predictionCol="taste"
    )
    model = k_means.fit(
        _normalize_factors(repartition_deterministically(factors, partitions, "user"))
    )
    return model.transform(_normalize_factors(factors)).select("user", "taste")


def _normalize_factors(factors: DataFrame) -> DataFrame:
    vectors = factors.withColumn("factors", array_to_vector("factors"))
    return Normalizer(inputCol="factors", outputCol="features").transform(vectors)


def _rank_products(purchases: DataFrame, customers: DataFrame, top_n: int) -> DataFrame:
    """Score and rank products per cluster, deep enough to cover every member's `top_n` recommendations."""
    stats = customers.groupBy("taste").agg(count("*"), F.max("owned") + top_n).collect()
    sizes = {cluster: n for cluster, n, _ in stats}
    max_ranks = {cluster: max_rank for cluster, _, max_rank in stats}
    buyers_by_cluster = map_from_entries(collect_list(struct("taste", "count")))
    products = (
        purchases.groupBy("item", "taste")
        .count()
        .groupBy("item")
        .agg(
            buyers_by_cluster.alias("buyers"),
            (F.sum("count") / sum(sizes.values())).alias("popularity"),
        )
    )
    clusters = explode(_build_cluster_map(sizes)).alias("taste", "members")
    n_buyers = zeroifnull(col("buyers")[col("taste")])
    score = (n_buyers + PRIOR_CUSTOMERS * col("popularity")) / (
        col("members") + PRIOR_CUSTOMERS
    )
    scores = (
        materialize(products, "buyers")
        .select("*", clusters)
        .select("taste", "item", score.alias("score"))
    )
    ordered = RangePartitionedRows.of(
        _within_reach(scores, max_ranks), ["taste"], [desc("score"), "item"]
    )
    return ordered.with_running_total("place", lit(1)).rows


def _within_reach(scores: DataFrame, max_ranks: dict[int, int]) -> DataFrame:
    """Keep each cluster's top scores up to its maximum rank, including ties at the cutoff.

    A score depends on just two buyer counts, so there are far fewer distinct scores than products.
    """
    n_higher_scores = F.sum("count").over(
        Window.partitionBy("taste").orderBy(desc("score"))
    ) - col("count")
    cutoffs = (
        scores.groupBy("taste", "score")
        .count()
        .withColumn("ahead", n_higher_scores)
        .filter(col("ahead") < _build_cluster_map(max_ranks)[col("taste")])
        .groupBy("taste")
        .agg(F.min("score").alias("lowest"))
    )
    return (
        scores.join(broadcast(cutoffs), "taste")
        .filter(col("score") >= col("lowest"))
        .drop("lowest")
    )


def _build_cluster_map(values: dict[int, int]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))


def _top_unpurchased_ranks(
    customers: DataFrame, purchased: DataFrame, top_n: int
) -> DataFrame:
    """Return each customer's first `top_n` unpurchased ranks. With n purchased products, none exceeds n + top_n."""
    max_rank = col("owned") + top_n
    purchased_ranks = (
        purchased.filter(col("place") <= max_rank)
        .groupBy("account", floor((col("place") - 1) / _PAGE_SIZE).alias("page"))
        .agg(collect_list("place").alias("taken"))
    )
    page_ranks = sequence(
        col("page") * _PAGE_SIZE + 1, least((col("page") + 1) * _PAGE_SIZE, max_rank)
    )
    unpurchased_ranks = F.slice(
        array_except(page_ranks, coalesce("taken", array())), 1, top_n
    )
    candidates = (
        customers.withColumn(
            "page", explode(sequence(lit(0), floor((max_rank - 1) / _PAGE_SIZE)))
        )
        .join(purchased_ranks, ["account", "page"], "left")
        .select("customer_id", "taste", explode(unpurchased_ranks).alias("place"))
    )
    return top_per_key(candidates, ["customer_id"], ["place"], top_n, "rec_rank")
