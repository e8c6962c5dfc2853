"""Money is stored as doubles but summed in integer cents, so totals do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint


def to_cents(column: str) -> Column:
    """Convert a monetary column to integer cents."""
    return rint(col(column) * 100).cast("bigint")


def from_cents(cents: Column | str) -> Column:
    """Convert cents to a monetary amount, treating null as zero."""
    return coalesce(cents, lit(0)) / 100.0


def line_cents() -> Column:
    """Return the order line total in cents."""
    return col("quantity") * to_cents("unit_price")
