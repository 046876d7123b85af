"""Date arithmetic for run parameters. These functions never read the system clock."""

from __future__ import annotations

from datetime import date, timedelta

# Default as-of date and billing start date for the named queries.
DEFAULT_AS_OF = date(2020, 11, 18)
DEFAULT_BILLING_START = date(2020, 4, 1)


def as_day(value: date | str) -> date:
    """Parse a ``yyyy-MM-dd`` or ``yyyyMMdd`` string. Dates are returned unchanged."""
    return value if isinstance(value, date) else date.fromisoformat(value)


def add_days(day: date, days: int) -> date:
    return day + timedelta(days=days)


def week_start(day: date, offset: int = 0) -> date:
    """Return the Monday of the week containing ``day``, shifted by ``offset`` weeks."""
    return add_days(day, 7 * offset - day.weekday())


def get_month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + offset, 12)
    return date(year, month + 1, 1)


def list_days(start: date, end: date) -> list[date]:
    """Return the dates in ``[start, end)``."""
    if end < start:
        raise ValueError(f"the range {start} to {end} ends before it starts")
    return [add_days(start, offset) for offset in range((end - start).days)]


def list_months(start: date, end: date) -> list[date]:
    """First days of the months of ``[start, end)``, which must be one or more whole calendar months."""
    if start.day != 1 or end.day != 1 or end <= start:
        raise ValueError(f"{start} to {end} is not a run of whole calendar months")
    return [day for day in list_days(start, end) if day.day == 1]
