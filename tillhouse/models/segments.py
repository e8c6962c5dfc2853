"""Segment customers with k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, greatest, lit, log

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.functions.money import from_cents
from tillhouse.models.training import TRAINING_PARTITIONS, repartition_deterministically
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize_and_count

# Try both modes and keep the model with the lower training cost. k-means|| favours distant points, so it may give
# one outlier account its own segment; random does not, but may sample the same point twice.
INIT_MODES = ("k-means||", "random")


def segment_customers(
    sales: DataFrame,
    run_date: str,
    n_segments: int = 5,
    seed: int = 1,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Return each buyer's RFM metrics and segment. Segments are numbered from 0 in ascending order of spending.

    Order count and spending are log-transformed so that a few very large accounts do not get their own segments.
    """
    buyers, n_buyers = materialize_and_count(
        compute_rfm_metrics(sales, run_date), "buyers"
    )
    output_cols = [
        "customer_id",
        "recency_days",
        "order_count",
        from_cents("cents").alias("revenue"),
    ]
    if not n_buyers:
        return buyers.select(*output_cols, lit(0).alias("segment"))
    features = buyers.withColumns(
        {"frequency": log("order_count"), "spending": log(greatest("cents", lit(1)))}
    )
    scaling_stages = [
        VectorAssembler(
            inputCols=["recency_days", "frequency", "spending"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
    ]
    features = Pipeline(stages=scaling_stages).fit(features).transform(features)
    training_df = repartition_deterministically(features, partitions, "customer_id")
    estimators = [
        KMeans(k=n_segments, initMode=mode, seed=seed, maxIter=50, tol=0.005)
        for mode in INIT_MODES
    ]
    models = run_concurrently(
        sales.sparkSession, lambda estimator: estimator.fit(training_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_spending = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = array_position(lit(clusters_by_spending), col("prediction")) - 1
    return best_model.transform(features).select(
        *output_cols, segment.cast("int").alias("segment")
    )
