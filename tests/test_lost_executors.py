import pytest

from tests.crashes import assert_consistent_on_stage_retry
from tillhouse.analytics.queries import inventory_running_balance, product_abc_classes
from tillhouse.incremental.queries import dim_customers_upsert
from tillhouse.plans.queries import gold_stage, silver_stage


@pytest.mark.parametrize(
    "query",
    [
        silver_stage,
        gold_stage,
        dim_customers_upsert,
        product_abc_classes,
        inventory_running_balance,
    ],
)
def test_rows_and_counts_are_consistent_after_shuffle_output_loss(
    spark, test_data, query
):
    assert_consistent_on_stage_retry(
        spark, lambda: query(spark, str(test_data / "sf0.001"))
    )
