"""Predict repeat-purchase propensity with logistic regression on recency and frequency features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    expr,
    lit,
    log1p,
    when,
)

from tillhouse.analytics.customers import filter_attributed_sales
from tillhouse.dates import add_days
from tillhouse.functions.times import date_literal
from tillhouse.sources.scratch import materialize

FEATURES = ["silence", "pace", "recent_activity", "overdue"]


def predict_repeat_propensity(
    sales: DataFrame, as_of: str, horizon_days: int = 30
) -> DataFrame:
    """Return the probability of a purchase within the horizon, and the actual outcome, for each buyer up to `as_of`.

    The model is trained on a snapshot from one horizon earlier, so no data after `as_of` leaks into training.
    """
    attributed_sales = filter_attributed_sales(sales, add_days(as_of, horizon_days))
    visits = materialize(
        attributed_sales.select("customer_id", "order_date").distinct(), "visits"
    )
    training_df = materialize(
        _build_buyer_features(visits, add_days(as_of, -horizon_days), horizon_days),
        "examples",
    )
    scoring_df = _build_buyer_features(visits, as_of, horizon_days)
    return scoring_df.select(
        "customer_id",
        _fit_propensity_model(training_df).alias("probability"),
        "bought_again",
    )


def _fit_propensity_model(training_df: DataFrame) -> Column:
    """Fit the model and return its scoring expression, or the smoothed base rate if either class is missing."""
    n_examples, n_positives = training_df.agg(
        count("*"), count_if("bought_again")
    ).first()
    if not 0 < n_positives < n_examples:
        return lit((n_positives + 1) / (n_examples + 2))
    labelled = training_df.withColumn("label", col("bought_again").cast("double"))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        labelled
    )
    model = LogisticRegression(regParam=1 / n_examples).fit(assembled)
    terms = [
        col(name) * float(weight)
        for name, weight in zip(FEATURES, model.coefficients.toArray())
    ]
    return 1 / (1 + exp(-(sum(terms) + model.intercept)))


def _build_buyer_features(
    visits: DataFrame, as_of: str, horizon_days: int
) -> DataFrame:
    """Build each buyer's point-in-time features and label for the next horizon. Time is in units of `horizon_days`."""
    age = datediff(date_literal(as_of), "order_date") / horizon_days
    past_visit_age = when(age >= 0, age)
    buyers = visits.groupBy("customer_id").agg(
        count(past_visit_age).alias("visits"),
        F.min(past_visit_age).alias("silence"),
        F.max(past_visit_age).alias("tenure"),
        log1p(F.sum(exp(-past_visit_age))).alias("recent_activity"),
        bool_or((age < 0) & (age >= -1)).alias("bought_again"),
    )
    return buyers.filter("visits > 0").withColumns(
        {
            "pace": expr("ln(visits / (tenure + 1))"),
            "overdue": expr("log1p(silence * visits / (tenure - silence + 1))"),
        }
    )
