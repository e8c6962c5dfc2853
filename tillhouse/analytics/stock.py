"""Inventory analytics: stock history from silver movements, days of cover and sales reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.dates import add_days
from tillhouse.functions.money import from_cents, to_cents
from tillhouse.functions.times import (
    to_calendar_date,
    date_literal,
    seconds_between,
    week_start,
)
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.series import RangePartitionedRows, fill_calendar
from tillhouse.plans.silver import INVENTORY

DEMAND_DAYS = 30


def compute_running_balance(movements: DataFrame) -> DataFrame:
    """Compute each product's balance after each movement timestamp. Late-arriving rows are ordered by event time."""
    return _build_ledger(movements).rows


def find_stockout_periods(movements: DataFrame) -> DataFrame:
    """Find the start and end of each period in which a product's balance was zero or negative.

    Uses gaps-and-islands grouping: a stockout's rows and the row that ends it share a count of preceding in-stock rows.
    """
    in_stock = col("balance") > 0
    ledger = (
        _build_ledger(movements)
        .with_running_total("stocked_moments", in_stock.cast("int"))
        .rows
    )
    return (
        ledger.groupBy(
            "product_id", (col("stocked_moments") - in_stock.cast("int")).alias("run")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max(when(in_stock, col("timestamp"))).alias("ended_at"),
            F.min("balance").alias("lowest_balance"),
        )
        .filter("lowest_balance <= 0")
        .withColumn(
            "duration_seconds", seconds_between(col("started_at"), col("ended_at"))
        )
        .drop("run")
    )


def compute_weekly_position(movements: DataFrame, run_date: str) -> DataFrame:
    """Compute opening stock, inflow, outflow and closing stock per product and week, through the run date."""
    change = col("change").cast("bigint")
    weekly_totals = (
        movements.filter(
            isnotnull("product_id")
            & (to_calendar_date("timestamp") <= date_literal(run_date))
        )
        .groupBy("product_id", week_start("timestamp").alias("week_start"))
        .agg(
            F.sum(greatest(change, lit(0))).alias("units_in"),
            F.sum(greatest(-change, lit(0))).alias("units_out"),
        )
    )
    net_change = col("units_in") - col("units_out")
    closing_stock = F.sum(net_change).over(
        Window.partitionBy("product_id").orderBy("week_start")
    )
    return fill_calendar(
        weekly_totals, ["product_id"], "week_start", "7 days", date_literal(run_date)
    ).select(
        "product_id",
        "week_start",
        (closing_stock - net_change).alias("opening_stock"),
        "units_in",
        "units_out",
        closing_stock.alias("closing_stock"),
    )


def stock_cover(
    products: DataFrame, inventory: DataFrame, sales: DataFrame, run_date: str
) -> DataFrame:
    """Compute stock value and days of cover at recent demand for each product in the dimension."""
    recent_sales = sales.filter(
        col("order_date").between(
            date_literal(add_days(run_date, 1 - DEMAND_DAYS)), date_literal(run_date)
        )
    )
    demand = recent_sales.groupBy("product_id").agg(
        F.sum("quantity").alias("units_30d")
    )
    on_hand = greatest("stock_quantity", lit(0))
    joined = products.join(inventory, "product_id", "left").join(
        demand, "product_id", "left"
    )
    return joined.fillna(0, ["stock_quantity", "units_30d"]).select(
        "product_id",
        "category",
        "stock_quantity",
        "units_30d",
        from_cents(on_hand * to_cents("price")).alias("stock_value"),
        try_divide(on_hand * DEMAND_DAYS, "units_30d").alias("days_of_cover"),
    )


def reconcile_outflows_with_sales(
    bronze_updates: DataFrame, sales: DataFrame, run_date: str
) -> DataFrame:
    """Reconcile units sold with stock outflows per product and week. Timing differences net out in the cumulative gap.

    Updates are deduplicated by ID. Both sides are aggregated first, so a window partition has at most one row per week.
    """
    movements = first_per_key(
        INVENTORY.eligible(bronze_updates), ["update_id"], ["ingest_date", "line_no"]
    )
    outflows = movements.filter("`change` < 0").select(
        "product_id",
        to_calendar_date("timestamp").alias("day"),
        (-col("change").cast("long")).alias("units_out"),
    )
    units_sold = sales.selectExpr(
        "product_id", "order_date AS day", "quantity AS units_sold"
    )
    product_window = Window.partitionBy("product_id").orderBy("week_start")
    gap = col("cumulative_gap")
    finding = (
        when(gap == 0, "balanced")
        .when(gap < 0, "unbooked_sales")
        .otherwise("unexplained_outflow")
    )
    return (
        units_sold.unionByName(outflows, allowMissingColumns=True)
        .filter(isnotnull("product_id") & (col("day") <= date_literal(run_date)))
        .groupBy("product_id", week_start("day").alias("week_start"))
        .agg(
            *(
                zeroifnull(F.sum(column)).alias(column)
                for column in ("units_sold", "units_out")
            )
        )
        .withColumn("gap", col("units_out") - col("units_sold"))
        .withColumn("cumulative_gap", F.sum("gap").over(product_window))
        .withColumn("finding", finding)
    )


def _build_ledger(movements: DataFrame) -> RangePartitionedRows:
    net_changes = (
        movements.dropna(subset="product_id")
        .groupBy("product_id", "timestamp")
        .agg(count("*").alias("movement_count"), F.sum("change").alias("net_change"))
    )
    return RangePartitionedRows.of(
        net_changes, ["product_id"], ["timestamp"]
    ).with_running_total("balance", col("net_change"))
