"""Dimension change tracking: SCD Type 2 history and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BooleanType

from tillhouse.functions.times import to_calendar_date, date_literal
from tillhouse.incremental.batches import IncrementalTable, find_new_deliveries
from tillhouse.operators.dedupe import first_per_key
from tillhouse.operators.key_filter import KeyFilter
from tillhouse.plans import silver
from tillhouse.schemas import DATE, DOUBLE, INT, TEXT, columns
from tillhouse.sources.versions import VersionedUpsertTable

TRACKED_COLUMNS = ("name", "category", "price")

PRODUCT_VERSION_SCHEMA = columns(
    product_id=TEXT,
    version=INT,
    name=TEXT,
    category=TEXT,
    price=DOUBLE,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BooleanType(),
)


class ProductHistory(IncrementalTable):
    """SCD Type 2 product dimension. A change to a tracked column closes the current version and opens a new one."""

    @property
    def table(self) -> VersionedUpsertTable:
        """The history table. `valid_to` is exclusive, and null for the current version."""
        return VersionedUpsertTable(
            self.spark,
            self.path,
            PRODUCT_VERSION_SCHEMA,
            self.table_format,
            key="product_id",
            merge=_deduplicate_versions,
        )

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert the versions that new deliveries open or close. Other products are neither shuffled nor written.

        Out-of-order deliveries are rejected: unchanged rows are not stored, so validity ranges cannot be recomputed.
        """
        pending = find_new_deliveries(batch_df, "products", self.table)
        if not pending.dates:
            return
        last_merged_date = max(pending.checksums.keys() - pending.dates, default="")
        if pending.dates[0] < last_merged_date:
            raise ValueError(
                f"the history reaches {last_merged_date}; build a new one to include {pending.dates[0]}"
            )
        current_df = self.table.read(
            near=KeyFilter.of(pending.rows, "product_id")
        ).filter("is_current")
        versions_df = _build_scd2_versions(
            current_df, silver.PRODUCTS.clean(pending.rows)
        )
        changed_df = versions_df.filter(
            ~col("is_current") | (col("valid_from") >= date_literal(pending.dates[0]))
        )
        self.table.publish(changed_df, deliveries={"products": pending.checksums})


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, key: str, compare_columns: Sequence[str]
) -> DataFrame:
    """Return inserted, updated and deleted keys, with their changed columns and `old` and `new` row structs."""
    before_df = old_df.select(key, struct(*compare_columns).alias("old"))
    after_df = new_df.select(key, struct(*compare_columns).alias("new"))
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    changed_columns = [
        when(~col("old")[name].eqNullSafe(col("new")[name]), name)
        for name in compare_columns
    ]
    return (
        before_df.join(after_df, key, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .withColumn("change_type", change_type)
        .withColumn(
            "changed_columns",
            when(col("change_type") == "update", concat_ws(",", *changed_columns)),
        )
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["product_id", "version"], ["is_current"])


def _build_scd2_versions(current_df: DataFrame, arrived: DataFrame) -> DataFrame:
    """Return the current versions and their successors. Assumes at most one row per product per delivery."""
    product_window = Window.partitionBy("product_id").orderBy("valid_from")
    tracked_values = struct(*TRACKED_COLUMNS)
    base_version = coalesce(first("version").over(product_window), lit(1))
    candidates_df = arrived.select(
        "product_id",
        *TRACKED_COLUMNS,
        to_calendar_date("ingest_date").alias("valid_from"),
    )
    return (
        current_df.unionByName(candidates_df, allowMissingColumns=True)
        .withColumn(
            "changed",
            ~tracked_values.eqNullSafe(lag(tracked_values).over(product_window)),
        )
        .filter("changed")
        .withColumn("version", base_version + row_number().over(product_window) - 1)
        .withColumn("valid_to", lead("valid_from").over(product_window))
        .withColumn("is_current", isnull("valid_to"))
        .drop("changed")
    )
