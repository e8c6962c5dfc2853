"""Entry points for running the models on a lake or an archive.

The last `holdout_days` up to the run date are excluded from training so that predictions can be evaluated against
them. Set it to 0 to train on all sales and predict beyond the run date.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dates import add_days
from tillhouse.models.categories import impute_categories
from tillhouse.models.demand import forecast_demand
from tillhouse.models.propensity import predict_repeat_propensity
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.models.training import TRAINING_PARTITIONS
from tillhouse.plans.shop import Source, open_shop


def customer_segments(
    spark: SparkSession,
    source: Source,
    run_date: str | None = None,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    shop = open_shop(spark, source, run_date)
    return segment_customers(shop["fact_sales"], shop.run_date, partitions=partitions)


def product_recommendations(
    spark: SparkSession,
    source: Source,
    holdout_days: int = 42,
    run_date: str | None = None,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Recommend the top ten unpurchased products for each customer."""
    shop = open_shop(spark, source, run_date)
    return recommend(
        shop["fact_sales"],
        add_days(shop.run_date, -holdout_days),
        partitions=partitions,
    )


def demand_forecast(
    spark: SparkSession,
    source: Source,
    holdout_days: int = 28,
    run_date: str | None = None,
) -> DataFrame:
    """Forecast daily units per category two weeks ahead, alongside actual units sold."""
    shop = open_shop(spark, source, run_date)
    return forecast_demand(
        shop["fact_sales"], shop["dim_products"], add_days(shop.run_date, -holdout_days)
    )


def repeat_purchase_propensity(
    spark: SparkSession,
    source: Source,
    holdout_days: int = 30,
    run_date: str | None = None,
) -> DataFrame:
    """Predict each buyer's probability of a repeat purchase within 30 days, alongside the actual outcome."""
    shop = open_shop(spark, source, run_date)
    return predict_repeat_propensity(
        shop["fact_sales"], add_days(shop.run_date, -holdout_days)
    )


def product_category_imputation(spark: SparkSession, source: Source) -> DataFrame:
    """Assign a category to every product, including those dropped during cleaning for a missing category."""
    return impute_categories(open_shop(spark, source)["products"])
