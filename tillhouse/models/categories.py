"""Impute missing product categories from names and prices using naive Bayes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    floor,
    lit,
    log,
    log2,
    regexp_extract_all,
    substring,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tillhouse.operators.dedupe import latest_per_key
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Valid categories in the product catalogue.
CATEGORIES = ["Electronics", "Books", "Clothing", "Home", "Beauty"]

# Labelled products with these id prefixes are scored but held out from training.
HOLDOUT_PREFIXES = ["0", "1", "2"]

SMOOTHING = 0.5
# Log-probabilities are summed as integer multiples of this unit, so results do not depend on row order.
_LOG_UNIT = 1e-9
_LABEL_COLUMNS = ("product_id", "known_category", "split")


def impute_categories(bronze_products: DataFrame) -> DataFrame:
    """Return the predicted category, known category and dataset split for the latest record of each product."""
    is_holdout = substring("product_id", 1, 1).isin(HOLDOUT_PREFIXES)
    is_labelled = col("category").isin(CATEGORIES)
    features_df = latest_per_key(bronze_products, "product_id").select(
        "product_id",
        when(is_labelled, col("category")).alias("known_category"),
        when(is_labelled & is_holdout, "holdout")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
        .alias("split"),
        _extract_word_features().alias("words"),
    )
    products = materialize(features_df, "catalogue")
    train_df = products.filter("split = 'train'")
    predictions = products.withColumn("predicted_category", lit(CATEGORIES[0]))
    if class_counts := dict(
        sorted(train_df.groupBy("known_category").count().collect())
    ):
        predictions = _classify(
            products, _count_words(train_df, list(class_counts)), class_counts
        )
    return predictions.select(*_LABEL_COLUMNS, "predicted_category")


def _count_words(train_df: DataFrame, categories: list[str]) -> DataFrame:
    """Count the products containing each word, with one row per word and one column per category."""
    words = train_df.select("known_category", explode("words").alias("word")).groupBy(
        "word"
    )
    counts = (
        count_if(col("known_category") == category).alias(category)
        for category in categories
    )
    return materialize(words.agg(*counts), "word-counts")


def _classify(
    products: DataFrame, word_counts: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Predict the most likely category, breaking ties alphabetically. Out-of-vocabulary words are ignored."""
    vocab_size, *totals = word_counts.agg(
        count("*"), *(zeroifnull(F.sum(name)) for name in class_counts)
    ).first()

    def log_posterior(category: str, total: int) -> Column:
        likelihood = try_divide(
            col(category) + SMOOTHING, lit(total + SMOOTHING * vocab_size)
        )
        log_likelihood = zeroifnull(F.sum((log(likelihood) / _LOG_UNIT).cast("long")))
        return log_likelihood + round(math.log(class_counts[category]) / _LOG_UNIT)

    words = skew_join(
        products.select(*_LABEL_COLUMNS, explode_outer("words").alias("word")),
        word_counts,
        ["word"],
        "left",
    )
    scored_df = words.groupBy(*_LABEL_COLUMNS).agg(
        array(*map(log_posterior, class_counts, totals)).alias("scores")
    )
    best_index = array_position("scores", array_max("scores")).cast("int")
    return scored_df.withColumn(
        "predicted_category", element_at(lit(list(class_counts)), best_index)
    )


def _extract_word_features() -> Column:
    """Return the distinct uppercased words in the product name, plus a token for its log2 price bucket."""
    name_tokens = regexp_extract_all(
        upper(coalesce("name", lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    price_bucket = concat(lit("price "), floor(log2("price")).cast("string"))
    return array_distinct(array_compact(array_append(name_tokens, price_bucket)))
