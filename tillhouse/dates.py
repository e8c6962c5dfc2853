"""Ingest date helpers. Dates are used as directory names, so they are validated before building a path."""

from collections.abc import Iterable
from datetime import date, timedelta

Dates = str | Iterable[str]


def is_ingest_date(text: str) -> bool:
    """Return whether the string is a valid date in yyyy-MM-dd format."""
    try:
        return date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def checked_date(text: str) -> str:
    """Validate an ingest date and return it unchanged. Raise `ValueError` if it is invalid."""
    if not is_ingest_date(text):
        raise ValueError(f"{text!r} is not a date written yyyy-MM-dd")
    return text


def normalize_dates(dates: Dates) -> list[str]:
    """Validate one or more dates and return them as a sorted, deduplicated list."""
    return sorted(
        {checked_date(text) for text in ([dates] if isinstance(dates, str) else dates)}
    )


def add_days(start_date: str, days: int) -> str:
    """Return the date offset by `days`, which may be negative."""
    return (date.fromisoformat(start_date) + timedelta(days=days)).isoformat()


def date_range(start_date: str, end_date: str) -> list[str]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    span_days = (
        date.fromisoformat(checked_date(end_date))
        - date.fromisoformat(checked_date(start_date))
    ).days
    if span_days < 0:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return [add_days(start_date, offset) for offset in range(span_days + 1)]
