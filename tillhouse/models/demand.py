"""Forecast daily demand per category as weekly seasonality times a trend, fitting all categories in one aggregation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    median,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.dates import add_days
from tillhouse.functions.times import date_literal
from tillhouse.operators.series import fill_calendar
from tillhouse.sources.scratch import materialize

# Half-life of the exponential decay weights used to fit the trend.
HALF_LIFE_DAYS = 56
# Daily units are capped at this multiple of the weekday median to limit the effect of spikes on the trend.
PEAK_RATIO = 2.0
# Regularization term added to the time variance (in days squared) so that a short history gives a nearly flat trend.
TREND_DAMPING = 100.0


def forecast_demand(
    sales: DataFrame, products: DataFrame, train_end: str, horizon_days: int = 14
) -> DataFrame:
    """Return forecast and actual units per category for the `horizon_days` days after `train_end`."""
    by_product = (
        sales.filter(
            col("order_date") <= date_literal(add_days(train_end, horizon_days))
        )
        .groupBy("product_id", "order_date")
        .agg(F.sum("quantity").alias("units"))
        .join(products.select("product_id", "category"), "product_id")
    )
    daily = materialize(
        by_product.groupBy("category", "order_date").agg(F.sum("units").alias("units")),
        "daily-units",
    )
    models = _fit_demand_model(
        daily.filter(col("order_date") <= date_literal(train_end)),
        date_literal(train_end),
    )
    baseline = coalesce(col("weekdays")[F.weekday("forecast_date")], "any_day")
    forecast = baseline * greatest(col("level") + col("slope") * col("ahead"), lit(0.0))
    return (
        models.withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("forecast_date", date_add(date_literal(train_end), "ahead"))
        .join(
            daily.withColumnRenamed("order_date", "forecast_date"),
            ["category", "forecast_date"],
            "left",
        )
        .withColumns({"actual_units": zeroifnull("units"), "forecast_units": forecast})
        .select("category", "forecast_date", "actual_units", "forecast_units")
    )


def _fit_demand_model(history: DataFrame, train_end: Column) -> DataFrame:
    """Compute weekday medians per category and fit a weighted least-squares trend to the ratio of units to median."""
    baseline = median("units").over(
        Window.partitionBy("category", F.weekday("order_date"))
    )
    daily = fill_calendar(
        history, ["category"], "order_date", "1 day", train_end
    ).withColumn("usual", baseline)
    time = datediff("order_date", train_end).cast("double")
    ratio = least(try_divide("units", "usual"), lit(PEAK_RATIO))
    weight = when(col("usual") > 0, F.pow(2.0, time / HALF_LIFE_DAYS))

    def mean(value: Column) -> Column:
        return try_divide(F.sum(weight * value), F.sum(weight))

    slope = (mean(time * ratio) - mean(time) * mean(ratio)) / (
        mean(time * time) - mean(time) ** 2 + TREND_DAMPING
    )
    weekday_medians = [
        F.max(when(F.weekday("order_date") == weekday, col("usual")))
        for weekday in range(7)
    ]
    return daily.groupBy("category").agg(
        array(*weekday_medians).alias("weekdays"),
        avg("usual").alias("any_day"),
        slope.alias("slope"),
        (mean(ratio) - slope * mean(time)).alias("level"),
    )
