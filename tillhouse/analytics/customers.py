"""Customer analytics: lifetime value, RFM scores, cohort retention and distinct buyer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    first,
    grouping,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    months_between,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillhouse.functions.money import from_cents, line_cents
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import date_literal, month_start
from tillhouse.operators.series import RangePartitionedRows, fill_calendar
from tillhouse.sources.scratch import materialize_and_count

SCORE_LEVELS = 5
TRAILING_DAYS = 30


def filter_attributed_sales(sales: DataFrame, end_date: str) -> DataFrame:
    """Return sales with a non-null customer ID and an order date on or before `end_date`."""
    return sales.filter(
        isnotnull("customer_id") & (col("order_date") <= date_literal(end_date))
    )


def compute_rfm_metrics(sales: DataFrame, run_date: str) -> DataFrame:
    """Per buyer: days since the latest order, distinct orders and cents spent, as of the run date."""
    sales_by_customer = filter_attributed_sales(sales, run_date).groupBy("customer_id")
    return sales_by_customer.agg(
        datediff(date_literal(run_date), F.max("order_date")).alias("recency_days"),
        count_distinct("order_id").alias("order_count"),
        F.sum(line_cents()).alias("cents"),
    )


def summarize_customer_value(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lifetime orders, revenue and top product for every customer in the dimension, including non-buyers.

    Grouping sets aggregate by order and by product in a single pass, which also reduces skew from large accounts.
    """
    totals = sales.groupingSets(
        [["customer_id", "order_id"], ["customer_id", "product_id"]],
        "customer_id",
        "order_id",
        "product_id",
    ).agg(
        (grouping("order_id") == 0).alias("is_order"),
        F.sum("quantity").alias("units"),
        F.sum(line_cents()).alias("cents"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )
    top_product = F.min(
        when(isnotnull("product_id"), struct(-col("units"), "product_id"))
    )["product_id"]
    buyer_metrics = totals.groupBy("customer_id").agg(
        count("order_id").alias("order_count"),
        count("product_id").alias("product_count"),
        F.sum(when(col("is_order"), col("cents"))).alias("cents"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
        top_product.alias("top_product_id"),
    )
    summary = customers.select("customer_id").join(buyer_metrics, "customer_id", "left")
    return summary.fillna(0, ["order_count", "product_count"]).select(
        "customer_id",
        "order_count",
        "product_count",
        from_cents("cents").alias("revenue"),
        try_divide(from_cents("cents"), "order_count").alias("average_order_value"),
        "first_order_date",
        "last_order_date",
        "top_product_id",
    )


def compute_rfm_scores(sales: DataFrame, run_date: str) -> DataFrame:
    """Score each buyer from 1 to 5 on each RFM metric, based on the exact fraction of buyers ranked strictly lower.

    Scoring only needs the minimum value per metric and score, so at most 15 thresholds are collected to the driver.
    """
    buyers, buyer_count = materialize_and_count(
        compute_rfm_metrics(sales, run_date), "buyers"
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("cents"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "merit"
    )
    histogram = RangePartitionedRows.of(
        unpivoted.groupBy("measure", "merit").count(), ["measure"], ["merit"]
    )
    thresholds = (
        histogram.with_running_total("at_most", col("count"))
        .rows.groupBy(
            "measure",
            expr(
                f"{SCORE_LEVELS} * (at_most - count) div {max(buyer_count, 1)} + 1"
            ).alias("score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score_column(metric: str):
        candidates = [
            when(metrics[metric] >= row.lowest, row.score)
            for row in thresholds
            if row.measure == metric
        ]
        return array_max(array(lit(1), *candidates)).alias(metric)

    revenue = from_cents("cents").alias("revenue")
    return buyers.select(
        "customer_id",
        "recency_days",
        "order_count",
        revenue,
        *map(build_score_column, metrics),
    )


def compute_cohort_retention(sales: DataFrame, run_date: str) -> DataFrame:
    """Compute monthly retention and revenue through the run date, with cohorts defined by first purchase month."""
    activity = (
        filter_attributed_sales(sales, run_date)
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum(line_cents()).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active_customers"), F.sum("cents").alias("cents"))
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return fill_calendar(
        activity, ["cohort_month"], "month", "1 month", date_literal(run_date)
    ).select(
        "cohort_month",
        months_between("month", "cohort_month").cast("int").alias("month_offset"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        from_cents("cents").alias("revenue"),
    )


def build_daily_buyer_sketches(sales: DataFrame, run_date: str) -> DataFrame:
    """Return one row per day with the sales row count and a mergeable HLL sketch of customer IDs."""
    sales_by_day = filter_attributed_sales(sales, run_date).groupBy("order_date")
    return sales_by_day.agg(
        count("*").alias("sale_rows"),
        distinct_sketch(col("customer_id")).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing 30-day and cumulative distinct buyers using only the daily sketches."""
    date_window = Window.orderBy(unix_date("order_date"))
    windows = {
        "buyers_30d": date_window.rangeBetween(1 - TRAILING_DAYS, 0),
        "buyers_to_date": date_window.rowsBetween(Window.unboundedPreceding, 0),
    }
    return sketches.select(
        "order_date",
        "sale_rows",
        hll_sketch_estimate("buyers").alias("buyers_day"),
        *(
            hll_sketch_estimate(hll_union_agg("buyers").over(spec)).alias(name)
            for name, spec in windows.items()
        ),
    )
