"""Shared stage runner: process tables concurrently, record an outcome for each, and report every failure."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from tillhouse.schemas import BIGINT, TEXT, columns
from tillhouse.session import run_concurrently
from tillhouse.sources.frames import create_local_dataframe

log = logging.getLogger(__name__)

LOADED = "loaded"
MISSING = "missing"
REFUSED = "refused"
FAILED = "failed"
OVER_LIMIT = "over_limit"

OUTCOME_SCHEMA = columns(
    stage=TEXT,
    source=TEXT,
    target=TEXT,
    status=TEXT,
    rows_in=BIGINT,
    rows_kept=BIGINT,
    rows_rejected=BIGINT,
    failed=BooleanType(),
    error=TEXT,
    changed_header=TEXT,
    ingest_date=TEXT,
)


class StepCounts(NamedTuple):
    """Input and output row counts for a step, plus any file header validation issues."""

    rows_in: int
    rows_kept: int
    refusal: str | None = None
    changed_header: str | None = None


@dataclass(frozen=True)
class Step:
    """The unit of work for one table in a stage. `run` returns the counts for each date that had input."""

    source: str
    target: str
    run: Callable[[], Mapping[str, StepCounts]]


@dataclass(frozen=True)
class StepOutcome:
    """The result of processing one table for one ingest date."""

    stage: str
    source: str
    target: str
    ingest_date: str
    status: str
    rows_in: int = 0
    rows_kept: int = 0
    error: str | None = None
    changed_header: str | None = None

    @property
    def rows_rejected(self) -> int:
        """The number of rows read but not written."""
        return self.rows_in - self.rows_kept

    @property
    def failed(self) -> bool:
        """Whether the input was missing or refused, the step raised an error, or too many rows were rejected."""
        return self.status != LOADED

    def held_to(self, max_reject_rate: float) -> StepOutcome:
        """Return this outcome, or a copy marked `OVER_LIMIT` if its reject rate exceeds `max_reject_rate`."""
        if not self.rows_in or self.rows_rejected / self.rows_in <= max_reject_rate:
            return self
        error = f"rejected {self.rows_rejected} of {self.rows_in} rows, over the limit of {max_reject_rate:.1%}"
        return replace(self, status=OVER_LIMIT, error=error)

    def __str__(self) -> str:
        detail = self.error or f"kept {self.rows_kept} of {self.rows_in} rows"
        return f"{self.stage} {self.target} {self.ingest_date} {self.status}: {detail}"


@dataclass(frozen=True)
class RunReport:
    """The outcomes of one or more stages."""

    outcomes: tuple[StepOutcome, ...] = ()

    def __add__(self, other: RunReport) -> RunReport:
        return RunReport(self.outcomes + other.outcomes)

    @property
    def problems(self) -> list[StepOutcome]:
        """The failed outcomes. The run succeeds only if there are none."""
        return [outcome for outcome in self.outcomes if outcome.failed]

    def held_to(self, max_reject_rates: Mapping[str, float]) -> RunReport:
        """Return this report, or raise `RunFailed` if any table exceeds its maximum reject rate."""
        checked_report = RunReport(
            tuple(
                outcome.held_to(max_reject_rates.get(outcome.target, 1))
                for outcome in self.outcomes
            )
        )
        if checked_report != self:
            raise RunFailed(checked_report)
        return self

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per outcome."""
        return create_local_dataframe(
            spark,
            OUTCOME_SCHEMA,
            (
                [getattr(outcome, name) for name in OUTCOME_SCHEMA.names]
                for outcome in self.outcomes
            ),
        )


class RunFailed(RuntimeError):
    """Raised when any table fails. The other tables are still written, and `report` holds every outcome."""

    def __init__(self, report: RunReport):
        super().__init__("; ".join(map(str, report.problems)))
        self.report = report


def run_stage(
    spark: SparkSession,
    stage: str,
    dates: Sequence[str],
    steps: Iterable[Step],
    allow_missing: bool = False,
) -> RunReport:
    """Run all steps, then raise `RunFailed` if any raised an error or, unless `allow_missing`, had no usable input."""
    outcomes = run_concurrently(
        spark, lambda step: _run_step(stage, dates, step), steps
    )
    report = RunReport(
        tuple(outcome for step_outcomes in outcomes for outcome in step_outcomes)
    )
    for outcome in report.outcomes:
        log.log(logging.WARNING if outcome.failed else logging.INFO, "%s", outcome)
    if any(
        failure.status == FAILED or not allow_missing for failure in report.problems
    ):
        raise RunFailed(report)
    return report


def _run_step(stage: str, dates: Sequence[str], step: Step) -> list[StepOutcome]:
    step_key = (stage, step.source, step.target)
    try:
        counts = step.run()
    except Exception as error:
        log.exception("%s could not write %s", stage, step.target)
        summary = " ".join(str(error).splitlines()[:2])
        return [
            StepOutcome(
                *step_key, date, FAILED, error=f"{type(error).__name__}: {summary}"
            )
            for date in dates
        ]
    return [
        (
            StepOutcome(
                *step_key,
                date,
                REFUSED if counts[date].refusal else LOADED,
                *counts[date],
            )
            if date in counts
            else StepOutcome(
                *step_key, date, MISSING, error=f"there is no {step.source} for {date}"
            )
        )
        for date in dates
    ]
