"""Data quality checks on bronze: rule violations, duplicate keys, late-arriving rows and missing deliveries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    percentile,
    sequence,
    sqrt,
    unix_date,
    when,
    zeroifnull,
)

from tillhouse.functions.times import to_calendar_date, days_until_ingest
from tillhouse.operators.joins import union_with_label
from tillhouse.plans import rules
from tillhouse.plans.silver import CLEANINGS
from tillhouse.schemas import LINEAGE_SCHEMA
from tillhouse.sources.scratch import materialize

_MONITOR_ONLY_RULES = {
    "customers": (rules.TRIMMED_ADDRESS,),
    "orders": (rules.ORDER_NOT_IN_FUTURE,),
    "order_items": (rules.CONSISTENT_TOTAL,),
}

# Rules per bronze table: those enforced during cleaning, plus the monitor-only ones.
RULES = {
    spec.source: spec.before + spec.after + _MONITOR_ONLY_RULES.get(spec.source, ())
    for spec in CLEANINGS
}


def count_rule_violations(
    bronze_df: DataFrame, quality_rules: Sequence[rules.Rule]
) -> DataFrame:
    """Count violations per delivery and rule, evaluating all rules in a single pass."""
    counts_df = bronze_df.groupBy("ingest_date").agg(
        count("*").alias("row_count"),
        *(count_if(rule.broken).alias(rule.name) for rule in quality_rules),
    )
    unpivoted_df = counts_df.unpivot(
        ["ingest_date", "row_count"],
        [rule.name for rule in quality_rules],
        "rule",
        "violations",
    )
    return unpivoted_df.select("ingest_date", "rule", "violations", "row_count")


def detect_rule_anomalies(counts_df: DataFrame, max_z_score: float = 4.0) -> DataFrame:
    """Compare each row from `count_rule_violations` with that rule's violation rate over all prior deliveries.

    `deviations` is the binomial z-score of the violation count against that baseline rate, so a small delivery
    needs a larger rate increase to be flagged. The baseline uses Laplace smoothing (one extra failing row and one
    extra passing row), so it is nonzero even for a rule with no prior violations. The first delivery is not scored.
    """
    prior_window = (
        Window.partitionBy("rule")
        .orderBy("ingest_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_count = col("row_count")
    baseline_rate = col("usual_rate")
    return (
        counts_df.withColumn(
            "usual_rate",
            (F.sum("violations").over(prior_window) + 1)
            / (F.sum(row_count).over(prior_window) + 2),
        )
        .withColumn(
            "deviations",
            (col("violations") - row_count * baseline_rate)
            / sqrt(row_count * baseline_rate * (1 - baseline_rate)),
        )
        .withColumn("is_anomaly", coalesce(col("deviations") > max_z_score, lit(False)))
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys with more than one row. A `version_count` of 1 means the rows are harmless exact duplicates."""
    version_cols = [name for name in df.columns if name not in LINEAGE_SCHEMA.names]
    delivery_cols = [key, "ingest_date"]
    counts_df = df.groupingSets(
        [version_cols, delivery_cols], *version_cols, "ingest_date"
    ).count()
    key_stats_df = counts_df.groupBy(col(key).alias("record_id")).agg(
        F.sum(when(isnotnull("ingest_date"), col("count"))).alias("row_count"),
        count("ingest_date").alias("delivery_count"),
        count_if(isnull("ingest_date")).alias("version_count"),
        F.min(to_calendar_date("ingest_date"))
        .cast("string")
        .alias("first_ingest_date"),
        F.max(to_calendar_date("ingest_date")).cast("string").alias("last_ingest_date"),
    )
    return key_stats_df.filter("row_count > 1")


def compute_arrival_lag(bronze_df: DataFrame, event_time_col: str) -> DataFrame:
    """Compute arrival lag statistics and counts of undated, future-dated and late rows per delivery.

    A row is late if it was already due in the previous delivery. The median is exact: it is computed
    from a histogram of row counts per day of lag.
    """
    lag, row_count = col("lag"), col("count")
    histogram_df = bronze_df.groupBy(
        "ingest_date", days_until_ingest(event_time_col).alias("lag")
    ).count()
    ingest_day = unix_date(to_calendar_date("ingest_date"))
    prior_window = Window.orderBy(ingest_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    days_since_previous = ingest_day - F.max(ingest_day).over(prior_window)
    conditions = {
        "undated_rows": lag.isNull(),
        "future_rows": lag < 0,
        "late_rows": lag >= col("since_previous"),
    }
    non_negative_lag = when(lag >= 0, lag)
    return (
        histogram_df.withColumn("since_previous", days_since_previous)
        .groupBy("ingest_date")
        .agg(
            F.sum(row_count).alias("row_count"),
            *(
                F.sum(when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            percentile(non_negative_lag, 0.5, row_count).alias("median_lag_days"),
            F.max(non_negative_lag).alias("max_lag_days"),
        )
    )


def build_delivery_calendar(bronze_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and staleness per table and day, from the first to the last delivery of any table."""
    dates_df = union_with_label(
        {
            name: df.select(to_calendar_date("ingest_date").alias("calendar_date"))
            for name, df in bronze_dfs.items()
        }
    )
    counts_df = materialize(
        dates_df.groupBy("table_name", "calendar_date").count(), "delivery-counts"
    )
    calendar_df = (
        counts_df.agg(
            sequence(F.min("calendar_date"), F.max("calendar_date")).alias("days")
        )
        .withColumn("table_name", explode(lit(list(bronze_dfs))))
        .select("table_name", explode("days").alias("calendar_date"))
    )
    date_window = Window.partitionBy("table_name").orderBy("calendar_date")
    delivery_date = when(isnotnull("count"), col("calendar_date"))
    previous_count = last("count", ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return calendar_df.join(counts_df, ["table_name", "calendar_date"], "left").select(
        "table_name",
        "calendar_date",
        zeroifnull("count").alias("row_count"),
        isnull("count").alias("missing"),
        datediff("calendar_date", F.max(delivery_date).over(date_window)).alias(
            "days_stale"
        ),
        previous_count.alias("previous_row_count"),
    )
