"""Order status and lifecycle reports. These read bronze because silver excludes canceled orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    row_number,
    when,
)

from tillhouse.functions.times import to_calendar_date, date_literal, week_start
from tillhouse.operators.dedupe import first_per_key, latest_per_key

ORDER_STATUSES = ("completed", "processing", "canceled")


def compute_status_mix(bronze_orders: DataFrame) -> DataFrame:
    """Count orders per week by their latest status."""
    status_counts = [
        count_if(col("status") == status).alias(status) for status in ORDER_STATUSES
    ]
    return (
        latest_per_key(bronze_orders, "order_id")
        .groupBy(week_start("order_date").alias("week_start"))
        .agg(count("*").alias("order_count"), *status_counts)
        .withColumn("other_status", col("order_count") - sum(map(col, ORDER_STATUSES)))
        .withColumn("cancel_rate", col("canceled") / col("order_count"))
    )


def compute_order_lifecycle(bronze_orders: DataFrame, run_date: str) -> DataFrame:
    """Return each order's first ingest date per status, its current status and the days spent in that status.

    Only the first row per order and ingest date is kept, so each window partition has at most one row per day.
    """
    order_window = Window.partitionBy("order_id").orderBy("ingest_date")
    status = col("status")
    ingest_date = to_calendar_date("ingest_date")
    is_first = row_number().over(order_window) == 1
    status_changes = (
        first_per_key(bronze_orders, ["order_id", "ingest_date"], ["line_no"])
        .withColumn(
            "changed", is_first | ~status.eqNullSafe(lag(status).over(order_window))
        )
        .filter("changed")
    )
    return status_changes.groupBy("order_id").agg(
        F.min(ingest_date).alias("first_seen_on"),
        *(
            F.min(when(status == name, ingest_date)).alias(f"{name}_on")
            for name in ORDER_STATUSES
        ),
        max_by(status, ingest_date).alias("status"),
        (count("*") - 1).alias("status_changes"),
        datediff(date_literal(run_date), F.max(ingest_date)).alias("days_in_status"),
    )
