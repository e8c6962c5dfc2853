"""Identity resolution: cluster customer IDs that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, nullif, trim

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Emails shared by more than this many customers are treated as placeholders and excluded from matching.
MAX_CUSTOMERS_PER_EMAIL = 20


def build_identity_clusters(customers: DataFrame) -> DataFrame:
    """Return each customer's master (lowest) ID and cluster size, linking transitively by email or name and address."""
    customers = materialize(
        customers.select(
            "customer_id", *map(_normalize_column, ("email", "name", "address"))
        ),
        "people",
    )
    components = connected_components(_build_identity_edges(customers))
    clusters = components.groupBy("component").agg(
        F.min("node").alias("master"), count("*").alias("size")
    )
    members = skew_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        coalesce("master", "customer_id").alias("master_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def _build_identity_edges(customers: DataFrame) -> DataFrame:
    """Build an edge from each customer to the lowest ID with the same match key, avoiding all-pairs edges."""

    def link_to_min_id(
        candidates: DataFrame, match_keys: list[str], group_filter: Column
    ) -> DataFrame:
        groups = candidates.groupBy(*match_keys).agg(
            F.min("customer_id").alias("b"), count("*").alias("sharers")
        )
        duplicate_groups = groups.filter((col("sharers") > 1) & group_filter)
        return skew_join(candidates, duplicate_groups, match_keys).select(
            col("customer_id").alias("a"), "b"
        )

    with_email = customers.filter(col("email").contains("@"))
    with_name_and_address = customers.dropna(subset=["name", "address"])
    email_edges = link_to_min_id(
        with_email, ["email"], col("sharers") <= MAX_CUSTOMERS_PER_EMAIL
    )
    return email_edges.unionByName(
        link_to_min_id(with_name_and_address, ["name", "address"], lit(True))
    )


def _normalize_column(column: str) -> Column:
    return nullif(lower(trim(column)), lit("")).alias(column)
