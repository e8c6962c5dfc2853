"""Data quality rules, defined once and shared by cleaning, quarantine and reporting."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, expr, when


@dataclass(frozen=True)
class Rule:
    """A SQL predicate that valid rows must satisfy. Its name describes the violation."""

    name: str
    requires: str
    null_passes: bool = False

    @property
    def holds(self) -> str:
        """SQL predicate that is true for valid rows. Left unwrapped where possible to allow predicate pushdown."""
        return (
            f"(({self.requires}) IS NOT FALSE)"
            if self.null_passes
            else f"({self.requires})"
        )

    @property
    def broken(self) -> Column:
        """Boolean column that is true for invalid rows and false for valid rows, never null."""
        return expr(f"{self.holds} IS NOT TRUE")


HAS_EMAIL = Rule("email_missing", "email IS NOT NULL")
CREATED_NOT_IN_FUTURE = Rule(
    "created_in_future", "created_at <= CAST(ingest_date AS DATE)"
)
POSITIVE_PRICE = Rule("price_not_positive", "price > 0")
HAS_CATEGORY = Rule("category_empty", "category <> ''")
ALLOWED_STATUS = Rule("status_not_kept", "status IN ('completed', 'processing')")
POSITIVE_QUANTITY = Rule("quantity_not_positive", "quantity > 0")
POSITIVE_UNIT_PRICE = Rule("unit_price_not_positive", "unit_price > 0")
NONZERO_STOCK_CHANGE = Rule("change_zero", "`change` <> 0")
MOVEMENT_NOT_IN_FUTURE = Rule(
    "ts_after_cutoff", "CAST(`timestamp` AS DATE) <= CAST(ingest_date AS DATE)"
)

# Violations of these rules are only counted; the rows are repaired or passed through.
TRIMMED_ADDRESS = Rule("address_untrimmed", "address = trim(address)", null_passes=True)
ORDER_NOT_IN_FUTURE = Rule(
    "order_in_future",
    "CAST(order_date AS DATE) <= CAST(ingest_date AS DATE)",
    null_passes=True,
)
CONSISTENT_TOTAL = Rule(
    "total_mismatch",
    "abs(total_price - quantity * unit_price) <= 0.005",
    null_passes=True,
)


def movement_cutoff_rule(as_of: datetime | None) -> Rule:
    """Build the stock movement cutoff rule from a naive datetime, defaulting to the end of each row's ingest date."""
    if as_of is None:
        return MOVEMENT_NOT_IN_FUTURE
    if as_of.tzinfo is not None:
        raise ValueError(
            "movements carry wall-clock times, so the cut-off must have no time zone"
        )
    return Rule(
        MOVEMENT_NOT_IN_FUTURE.name,
        f"`timestamp` <= TIMESTAMP_NTZ '{as_of.isoformat(' ')}'",
    )


def passes_all_rules(rules: Iterable[Rule]) -> Column:
    """Return a predicate that is true for rows satisfying every rule."""
    return expr(" AND ".join(rule.holds for rule in rules) or "true")


def violated_rule_names(rules: Iterable[Rule]) -> Column:
    """Return the sorted, comma-separated names of the rules a row violates, or "" if there are none."""
    return concat_ws(
        ",",
        *(
            when(rule.broken, rule.name)
            for rule in sorted(rules, key=lambda rule: rule.name)
        ),
    )
