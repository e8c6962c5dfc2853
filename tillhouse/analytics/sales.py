"""Revenue by category, month, day and product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lag,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tillhouse.functions.money import from_cents, line_cents
from tillhouse.functions.times import date_literal, month_start
from tillhouse.operators.cubes import LEVEL, distinct_cube
from tillhouse.operators.dedupe import top_per_key
from tillhouse.operators.joins import skew_join
from tillhouse.operators.series import RangePartitionedRows, fill_calendar
from tillhouse.sources.scratch import materialize

# Cumulative revenue cutoffs in percent. A product gets the first class whose cutoff higher-ranked products fall below.
ABC_THRESHOLDS = {"A": 80, "B": 95}

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_REVENUE_BY_CATEGORY_MONTH = """
    SELECT category, year(order_date) AS order_year, month(order_date) AS order_month,
           sum(quantity * CAST(rint(unit_price * 100) AS BIGINT)) / 100D AS revenue,
           count(DISTINCT order_id) AS order_count
    FROM fact_sales
    JOIN dim_products USING (product_id)
    LEFT SEMI JOIN dim_customers USING (customer_id)
    GROUP BY ALL
"""


def compute_revenue_by_category_month(spark: SparkSession) -> DataFrame:
    """Query the registered gold tables for revenue and order counts, limited to known customers and products.

    Both joins are between stored tables, a plan shape that lets AQE handle join skew automatically.
    """
    return spark.sql(_REVENUE_BY_CATEGORY_MONTH)


def cube(
    sales: DataFrame, products: DataFrame, items: DataFrame | None = None
) -> DataFrame:
    """Build a sales cube over category, month and status; `grouping_level` is a bitmask of the rolled-up dimensions.

    If `sales` is an unmaterialized join, pass its order `items` to estimate its row count and skewed product keys.
    """
    dimensions = ("category", "month_start", "status")
    with_category = skew_join(
        sales,
        products.select("product_id", "category"),
        ["product_id"],
        "left",
        like=items,
    )
    with_measures = with_category.withColumns(
        {
            "month_start": month_start("order_date"),
            "cents": line_cents(),
            "units": col("quantity"),
        }
    )
    distinct_counts = {"order_count": "order_id", "customer_count": "customer_id"}
    totals = distinct_cube(
        with_measures,
        dimensions,
        ["cents", "units"],
        distinct_counts,
        (sales if items is None else items).count(),
    )
    return totals.select(
        LEVEL,
        *dimensions,
        from_cents("cents").alias("revenue"),
        "units",
        *distinct_counts,
    )


def compute_daily_trend(sales: DataFrame, run_date: str) -> DataFrame:
    """Compute daily, trailing 7-day and month-to-date revenue for every day from the first sale to the run date.

    Sales are aggregated to one row per day before the window functions run.
    """
    daily_totals = (
        sales.filter(col("order_date") <= date_literal(run_date))
        .groupBy("order_date")
        .agg(
            F.sum(line_cents()).alias("cents"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    date_window = Window.orderBy("order_date")
    month_window = Window.partitionBy(month_start("order_date")).orderBy("order_date")
    return fill_calendar(
        daily_totals, [], "order_date", "1 day", date_literal(run_date)
    ).select(
        "order_date",
        from_cents("cents").alias("revenue"),
        "order_count",
        from_cents(F.sum("cents").over(date_window.rowsBetween(-6, 0))).alias(
            "revenue_7d"
        ),
        from_cents(F.sum("cents").over(month_window)).alias("revenue_mtd"),
        try_divide("cents", lag("cents", 7).over(date_window)).alias("week_ratio"),
    )


def get_top_products(
    sales: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue per category and month, with their share of the group's revenue."""
    group_keys = ["category", "month_start"]
    monthly_sales = (
        sales.filter(isnotnull("order_date"))
        .groupBy("product_id", month_start("order_date").alias("month_start"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_cents()).alias("cents"))
        .join(products.select("product_id", "name", "category"), "product_id")
    )
    monthly_sales = materialize(monthly_sales, "monthly-products")
    totals = monthly_sales.groupBy(*group_keys).agg(F.sum("cents").alias("total"))
    top_products = top_per_key(
        monthly_sales, group_keys, [desc("cents"), "product_id"], top_n, "sales_rank"
    )
    return top_products.join(totals, group_keys).select(
        *group_keys,
        "sales_rank",
        "product_id",
        "name",
        "units",
        from_cents("cents").alias("revenue"),
        try_divide("cents", "total").alias("revenue_share"),
    )


def assign_abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and assign ABC classes based on cumulative revenue share."""
    product_totals = (
        sales.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(F.sum(line_cents()).alias("cents"))
    )
    ordered = RangePartitionedRows.of(product_totals, [], [desc("cents"), "product_id"])
    ranked = ordered.with_running_total("sales_rank", lit(1)).with_running_total(
        "cumulative", col("cents")
    )
    total_cents = ordered.rows.agg(F.sum("cents")).first()[0] or 0
    preceding_cents = col("cumulative") - col("cents")
    classes = [
        when(preceding_cents <= (total_cents * pct - 1) // 100, name)
        for name, pct in ABC_THRESHOLDS.items()
    ]
    return ranked.rows.select(
        "product_id",
        from_cents("cents").alias("revenue"),
        "sales_rank",
        try_divide("cumulative", lit(total_cents)).alias("cumulative_share"),
        coalesce(*classes, lit("C")).alias("abc_class"),
    )


def compute_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute each month's exact order count, maximum order value and approximate quantiles (0.01% rank error)."""
    order_totals = (
        sales.filter(isnotnull("order_date"))
        .groupBy(month_start("order_date").alias("month_start"), "order_id")
        .agg(from_cents(F.sum(line_cents())).alias("value"))
    )
    quantiles = percentile_approx("value", list(ORDER_VALUE_QUANTILES.values()), 10_000)
    return order_totals.groupBy("month_start").agg(
        count("*").alias("order_count"),
        F.max("value").alias("max_value"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )
