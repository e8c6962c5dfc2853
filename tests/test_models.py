from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, upper, when

from tests.builders import create_df, settings
from tests.compare import assert_matches_sql, sort_rows, collect_sorted, fetch_sql_rows
from tillhouse.analytics.sql import BUYER_MEASURES
from tillhouse.models import queries, sql
from tillhouse.models.categories import CATEGORIES, impute_categories
from tillhouse.models.demand import forecast_demand
from tillhouse.models.propensity import predict_repeat_propensity
from tillhouse.models.recommendations import recommend
from tillhouse.models.segments import segment_customers
from tillhouse.operators.series import RangePartitionedRows
from tillhouse.plans.shop import RUN_DATE, Archive
from tillhouse.schemas import PRODUCT_SCHEMA, SALE_SCHEMA

APRIL = date(2025, 4, 1)


@pytest.fixture(scope="module")
def large_shop_dir(test_data) -> str:
    return str(test_data / "sf0.1")


def create_sales_df(spark, purchases):
    rows = [
        ("o", customer, product, day, units, 1.0, 1.0, "completed")
        for customer, product, day, units in purchases
    ]
    return create_df(spark, SALE_SCHEMA, rows)


def split_purchases_by_period(data_dir):
    train_purchases = defaultdict(set)
    holdout_purchases = set()
    for customer, product, in_training in fetch_sql_rows(
        sql.PURCHASES_BY_PERIOD, data_dir
    ):
        if in_training:
            train_purchases[customer].add(product)
        else:
            holdout_purchases.add((customer, product))
    return train_purchases, holdout_purchases


def validate_and_collect_recommendations(
    recommendations_df, purchases
) -> set[tuple[str, str]]:
    """Check that each list is complete, ranked and excludes past purchases, then return (customer, product) pairs."""
    recs_by_customer = defaultdict(list)
    catalogue = set().union(*purchases.values())
    for customer, *rec in collect_sorted(recommendations_df):
        recs_by_customer[customer].append(rec)
    assert set(recs_by_customer) <= set(purchases)
    for customer, purchased in purchases.items():
        ranks, products, scores = (
            zip(*recs_by_customer[customer])
            if recs_by_customer[customer]
            else ((), (), ())
        )
        assert list(ranks) == list(range(1, min(10, len(catalogue - purchased)) + 1))
        assert len(set(products) & (catalogue - purchased)) == len(products)
        assert (
            list(scores) == sorted(scores, reverse=True) and np.isfinite(scores).all()
        )
    return {
        (customer, product)
        for customer, recs in recs_by_customer.items()
        for _, product, _ in recs
    }


def recommend_best_sellers(purchases) -> set[tuple[str, str]]:
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    return {
        (customer, product)
        for customer, purchased in purchases.items()
        for product in islice((p for p in best_sellers if p not in purchased), 10)
    }


def test_segments_have_low_inertia_and_are_ordered_by_spend(spark, shop_dir):
    result_df = queries.customer_segments(spark, shop_dir)
    assert_matches_sql(result_df.drop("segment"), BUYER_MEASURES, shop_dir)
    matrix = np.array([row[1:] for row in result_df.collect()])
    features, segments = np.column_stack(
        [matrix[:, 0], np.log(matrix[:, 1:3])]
    ), matrix[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (features**2).sum()
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (np.diff(centroids[:, 2]) > 0).all()


def test_outlier_customer_does_not_form_singleton_segment(spark, shop_dir):
    skewed_id = expr("if(pmod(hash(order_id), 3) = 0, 'wholesaler', customer_id)")
    segments_df = segment_customers(
        Archive(spark, shop_dir)["fact_sales"].withColumn("customer_id", skewed_id),
        RUN_DATE,
    )
    segment_sizes = Counter(collect_sorted(segments_df, "segment"))
    assert len(segment_sizes) == 5 and min(segment_sizes.values()) > 1


def test_identical_customers_share_one_segment(spark):
    sales_df = create_sales_df(spark, [(customer, "p", APRIL, 1) for customer in "abc"])
    assert (
        collect_sorted(segment_customers(sales_df, RUN_DATE), "segment") == [(0,)] * 3
    )


def test_recommendations_beat_best_seller_baseline_without_data_leakage(
    spark, shop_dir
):
    train_purchases, holdout_purchases = split_purchases_by_period(shop_dir)
    recs = validate_and_collect_recommendations(
        queries.product_recommendations(spark, shop_dir), train_purchases
    )
    assert (
        len(recs & holdout_purchases)
        > 1.3 * len(recommend_best_sellers(train_purchases) & holdout_purchases)
        >= 130
    )

    train_df = (
        Archive(spark, shop_dir)["fact_sales"]
        .filter("order_date <= '2025-04-30'")
        .repartition(3)
    )
    assert (
        validate_and_collect_recommendations(
            recommend(train_df, "2025-04-30"), train_purchases
        )
        == recs
    )


def test_recommends_remaining_products_to_customer_who_bought_nearly_all(
    spark, as_if_large
):
    purchases = {
        "wholesaler": {f"p{n}" for n in range(3, 2500)},
        "retail": {"p0", "p1", "p2", "p3"},
        "once": {"p3"},
    }
    sales_df = create_sales_df(
        spark,
        [
            (customer, product, APRIL, 1)
            for customer, purchased in purchases.items()
            for product in purchased
        ],
    )
    assert (
        len(
            validate_and_collect_recommendations(
                recommend(sales_df, "2025-04-30"), purchases
            )
        )
        == 3 + 10 + 10
    )


def test_forecast_beats_four_week_mean_baseline(spark, large_shop_dir):
    baseline = sort_rows(fetch_sql_rows(sql.DEMAND_AND_FOUR_WEEK_MEAN, large_shop_dir))
    forecast = collect_sorted(queries.demand_forecast(spark, large_shop_dir))
    assert [row[:3] for row in forecast] == [row[:3] for row in baseline]
    assert sum(abs(row[2] - row[3]) for row in forecast) < 0.9 * sum(
        abs(row[2] - row[3]) for row in baseline
    )


def test_forecast_follows_weekly_seasonality_despite_outlier_and_future_sales(spark):
    days = [date(2025, 2, 3) + timedelta(days=offset) for offset in range(120)]
    units_by_day = {
        day: 10 * (1 + day.weekday()) if day <= date(2025, 5, 14) else 9999
        for day in days
    } | {APRIL: 5000}
    new_product_sale = ("c", "new", date(2025, 5, 14), 3)
    sales_df = create_sales_df(
        spark,
        [("c", "p", day, units) for day, units in units_by_day.items()]
        + [new_product_sale],
    )
    products_df = create_df(
        spark, PRODUCT_SCHEMA, [("p", None, "Home", 1.0), ("new", None, "Toys", 1.0)]
    )
    for category, day, _, forecast in collect_sorted(
        forecast_demand(sales_df, products_df, "2025-05-14")
    ):
        assert forecast == pytest.approx(
            10 * (1 + day.weekday()) if category == "Home" else 3, rel=0.05
        )


def test_propensity_meets_auc_and_calibration_targets_without_data_leakage(
    spark, shop_dir
):
    result_df = queries.repeat_purchase_propensity(spark, shop_dir)
    assert_matches_sql(result_df.drop("probability"), sql.REPEAT_BUYERS, shop_dir)
    _, probabilities, repurchased = map(np.array, zip(*collect_sorted(result_df)))
    assert (
        np.sign(
            probabilities[repurchased][:, None] - probabilities[~repurchased]
        ).mean()
        + 1
    ) / 2 >= 0.75
    assert probabilities.mean() == pytest.approx(repurchased.mean(), abs=0.1)

    train_df = Archive(spark, shop_dir)["fact_sales"].filter(
        "order_date <= '2025-05-12'"
    )
    assert [
        row[1]
        for row in collect_sorted(predict_repeat_propensity(train_df, "2025-05-12"))
    ] == pytest.approx(probabilities)


def test_propensity_defaults_to_half_without_training_history(spark):
    sales_df = create_sales_df(spark, [("c", "p", date(2025, 5, 12), 1)])
    assert collect_sorted(predict_repeat_propensity(sales_df, "2025-05-12")) == [
        ("c", 0.5, False)
    ]


def test_category_imputation_is_accurate_and_ignores_holdout_labels_and_name_case(
    spark, large_shop_dir
):
    result_df = queries.product_category_imputation(spark, large_shop_dir)
    assert_matches_sql(
        result_df.drop("predicted_category"), sql.KNOWN_CATEGORIES, large_shop_dir
    )
    holdout_rows = collect_sorted(
        result_df.filter("split = 'holdout'"), "known_category", "predicted_category"
    )
    assert (
        len(holdout_rows) >= 200
        and np.mean([known == predicted for known, predicted in holdout_rows]) >= 0.8
    )

    relabelled = when(col("product_id").rlike("^[012]"), "Books").otherwise(
        col("category")
    )
    altered_df = Archive(spark, large_shop_dir)["products"].withColumns(
        {"category": relabelled, "name": upper("name")}
    )
    prediction_cols = ("product_id", "predicted_category")
    assert collect_sorted(
        impute_categories(altered_df), *prediction_cols
    ) == collect_sorted(result_df, *prediction_cols)


def test_edge_case_rows_get_valid_predictions(spark, odd_dir, as_if_large):
    categories_df = queries.product_category_imputation(spark, odd_dir).filter(
        col("predicted_category").isin(CATEGORIES)
    )
    assert_matches_sql(
        categories_df.drop("predicted_category"), sql.KNOWN_CATEGORIES, odd_dir
    )
    segments_df = queries.customer_segments(spark, odd_dir).filter(
        "segment BETWEEN 0 AND 4"
    )
    assert_matches_sql(segments_df.drop("segment"), BUYER_MEASURES, odd_dir)
    propensity_df = queries.repeat_purchase_propensity(spark, odd_dir).filter(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(propensity_df.drop("probability"), sql.REPEAT_BUYERS, odd_dir)
    forecast_df = (
        queries.demand_forecast(spark, odd_dir)
        .filter("forecast_units BETWEEN 0 AND 1e12")
        .drop("forecast_units")
    )
    assert collect_sorted(forecast_df) == sort_rows(
        row[:3] for row in fetch_sql_rows(sql.DEMAND_AND_FOUR_WEEK_MEAN, odd_dir)
    )
    validate_and_collect_recommendations(
        queries.product_recommendations(spark, odd_dir),
        split_purchases_by_period(odd_dir)[0],
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.product_recommendations,
        queries.customer_segments,
        queries.product_category_imputation,
    ],
)
def test_model_output_is_independent_of_shuffle_partitions(spark, shop_dir, query):
    results = []
    for n_partitions in ("1", "5"):
        conf = {
            "spark.sql.shuffle.partitions": n_partitions,
            "spark.sql.adaptive.enabled": "false",
        }
        with settings(spark, conf):
            results.append(collect_sorted(query(spark, shop_dir)))
    assert results[0] == results[1]


def test_low_scoring_candidates_are_pruned_before_ranking(spark):
    purchases = {f"c{n}": {f"popular{n % 20}", f"rare{n}"} for n in range(400)}
    sales_df = create_sales_df(
        spark,
        [
            (customer, product, APRIL, 1)
            for customer, purchased in purchases.items()
            for product in purchased
        ],
    )
    with patch.object(
        RangePartitionedRows, "of", wraps=RangePartitionedRows.of
    ) as partition_spy:
        assert validate_and_collect_recommendations(
            recommend(sales_df, "2025-04-30", tastes=2), purchases
        )
    (ranked_df,) = [
        call.args[0]
        for call in partition_spy.call_args_list
        if "score" in call.args[0].columns
    ]
    assert ranked_df.count() < 0.6 * 2 * 420
