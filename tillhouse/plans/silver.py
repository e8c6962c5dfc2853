"""Bronze to silver: clean each batch independently and optionally quarantine rejected rows."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tillhouse.dates import Dates, normalize_dates
from tillhouse.operators.dedupe import first_per_key, mark_first
from tillhouse.operators.key_filter import split_by_key_uniqueness
from tillhouse.plans import rules
from tillhouse.plans.rules import Rule, passes_all_rules, violated_rule_names
from tillhouse.plans.stage import StepCounts, RunReport, Step, run_stage
from tillhouse.schemas import BRONZE_SCHEMAS, TEXT, columns
from tillhouse.sources.tables import REPLACE, Table, open_table

DUPLICATE_KEY = "duplicate_key"


@dataclass(frozen=True)
class Cleaning:
    """Bronze-to-silver cleaning spec: filter, deduplicate (first row per key), filter again, then apply repairs.

    Rule placement matters. If a key's first row fails a `before` rule, a later valid row can replace it. If it fails
    an `after` rule, the key is dropped from that batch.
    """

    source: str
    target: str
    before: tuple[Rule, ...] = ()
    key: str | None = None
    after: tuple[Rule, ...] = ()
    repairs: Mapping[str, str] = field(default_factory=dict)

    def clean(self, bronze_df: DataFrame) -> DataFrame:
        """Transform any number of bronze batches into silver rows."""
        df = self.eligible(bronze_df)
        if self.key:
            df = first_per_key(df, self._record, ["line_no"])
        return self.repair(df.filter(passes_all_rules(self.after))).drop("line_no")

    def eligible(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows that pass the `before` rules. Supports streaming DataFrames."""
        return bronze_df.filter(passes_all_rules(self.before))

    def repair(self, df: DataFrame) -> DataFrame:
        """Apply the column expressions in `repairs`. Supports streaming DataFrames."""
        return df.withColumns(
            {column: expr(expression) for column, expression in self.repairs.items()}
        )

    def rejects(self, bronze_df: DataFrame) -> DataFrame:
        """Return the bronze rows that `clean` drops, unchanged except for an added `reasons` column."""
        prechecked_df = bronze_df.withColumn(
            "reasons", violated_rule_names(self.before)
        )
        df = self.eligible(bronze_df)
        reasons = violated_rule_names(self.after)
        if self.key:
            df = mark_first(df, self._record, ["line_no"], "is_first")
            reasons = when(col("is_first"), reasons).otherwise(DUPLICATE_KEY)
        return prechecked_df.unionByName(
            df.withColumn("reasons", reasons).drop("is_first")
        ).filter("reasons <> ''")

    def clean_stored(self, bronze_df: DataFrame) -> DataFrame:
        """Run `clean` without shuffling rows that have unique keys. Use when the input is cheap to rescan."""
        return self._by_repeats(bronze_df, lambda cleaning, df: cleaning.clean(df))

    def rejects_of_stored(self, bronze_df: DataFrame) -> DataFrame:
        """Run `rejects` without shuffling rows that have unique keys. Use when the input is cheap to rescan."""
        return self._by_repeats(bronze_df, lambda cleaning, df: cleaning.rejects(df))

    def _by_repeats(
        self,
        bronze_df: DataFrame,
        transform: Callable[["Cleaning", DataFrame], DataFrame],
    ) -> DataFrame:
        if not self.key:
            return transform(self, bronze_df)
        unique_df, duplicates_df = split_by_key_uniqueness(bronze_df, self._record)
        return transform(replace(self, key=None), unique_df).unionByName(
            transform(self, duplicates_df)
        )

    @property
    def _record(self) -> list[str]:
        # Put the ID first: Spark sorts on an 8-byte prefix, which is identical for all dates in a month.
        return [self.key, "ingest_date"]


CUSTOMERS = Cleaning(
    "customers",
    "customers_cleaned",
    key="customer_id",
    after=(rules.HAS_EMAIL, rules.CREATED_NOT_IN_FUTURE),
    repairs={"address": "trim(address)"},
)
PRODUCTS = Cleaning(
    "products",
    "products_cleaned",
    key="product_id",
    after=(rules.POSITIVE_PRICE, rules.HAS_CATEGORY),
)
ORDERS = Cleaning(
    "orders",
    "orders_cleaned",
    before=(rules.ALLOWED_STATUS,),
    key="order_id",
    repairs={"order_date": "try_cast(order_date AS DATE)"},
)
ORDER_ITEMS = Cleaning(
    "order_items",
    "order_items_cleaned",
    before=(rules.POSITIVE_QUANTITY, rules.POSITIVE_UNIT_PRICE),
    repairs={"total_price": "quantity * unit_price"},
)


def inventory_cleaning(as_of: datetime | None = None) -> Cleaning:
    """Build the cleaning spec for stock movements up to `as_of`. If omitted, reruns on any day give the same rows."""
    return Cleaning(
        "inventory_updates",
        "inventory_cleaned",
        before=(rules.NONZERO_STOCK_CHANGE, rules.movement_cutoff_rule(as_of)),
    )


def standard_cleanings(as_of: datetime | None = None) -> tuple[Cleaning, ...]:
    """Return the cleaning specs for all five tables."""
    return CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, inventory_cleaning(as_of)


INVENTORY = inventory_cleaning()
CLEANINGS = standard_cleanings()


def open_rejects(
    spark: SparkSession, silver_path: str, source: str, table_format: str = "parquet"
) -> Table:
    """Open the quarantine table for a bronze table's rejected rows, under `{silver_path}/_quarantine`."""
    return open_table(
        spark,
        f"{silver_path}/_quarantine",
        source,
        table_format,
        columns(*BRONZE_SCHEMAS[source], reasons=TEXT),
    )


def run_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    ingest_date: Dates,
    *,
    cleanings: Iterable[Cleaning] = CLEANINGS,
    keep_rejects: bool = False,
    table_format: str = "parquet",
    mode: str = REPLACE,
    allow_missing: bool = False,
) -> RunReport:
    """Clean the given bronze date partitions into silver, one job per table. No other dates are read or modified."""
    dates = normalize_dates(ingest_date)

    def clean_table(cleaning: Cleaning) -> dict[str, StepCounts]:
        source = open_table(spark, bronze_path, cleaning.source, table_format)
        target = open_table(spark, silver_path, cleaning.target, table_format)
        available_dates = sorted(set(dates) & set(source.dates()))
        if not available_dates:
            target.create()
            return {}
        bronze_df = source.read(available_dates)
        input_counts = source.row_counts(available_dates)
        if keep_rejects:
            quarantine = open_rejects(spark, silver_path, cleaning.source, table_format)
            quarantine.write(
                cleaning.rejects_of_stored(bronze_df), available_dates, mode
            )
        output_counts = target.write(
            cleaning.clean_stored(bronze_df), available_dates, mode
        )
        return {
            date: StepCounts(input_counts[date], output_counts[date])
            for date in available_dates
        }

    steps = [
        Step(cleaning.source, cleaning.target, partial(clean_table, cleaning))
        for cleaning in cleanings
    ]
    return run_stage(spark, "silver", dates, steps, allow_missing)
