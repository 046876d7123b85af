"""UTC calendar buckets. Weeks are identified by their Monday and months by their first day."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, to_date, trunc


def utc_midnight(day: date) -> Column:
    return lit(datetime(day.year, day.month, day.day, tzinfo=UTC))


def truncate_to_day(column: str = "ts") -> Column:
    return to_date(column)


def truncate_to_week(column: str = "ts") -> Column:
    return trunc(column, "week")


def truncate_to_month(column: str = "ts") -> Column:
    return trunc(column, "month")


def count_distinct_days(column: str = "ts") -> Column:
    """Return an aggregate that counts distinct days. Each group must fall within a single month.

    Days are tracked in an integer bitmask to avoid the extra shuffle of a distinct count.
    """
    return expr(f"bit_count(bit_or(shiftleft(1L, dayofmonth({column}))))")


def arrival(wait_days: int = 0) -> Column:
    """Classify a handshake's ``processed_date`` against the load window of its event month.

    The window runs from the first day of the month through the first day of the next month plus
    ``wait_days``. Dates are compared as strings. The status is 'timely', 'early', 'late' or 'undated', or
    null if the event time is null.
    """
    # Date formatting is slow, so check the common case first: a well-formed date in the event month.
    return expr(f"""CASE WHEN ts IS NULL THEN NULL
                WHEN processed_date IS NULL THEN 'undated'
                WHEN substr(processed_date, 5, 1) = '-' AND substr(processed_date, 8, 1) = '-'
                     AND trunc(try_cast(processed_date AS date), 'month') = trunc(ts, 'month') THEN 'timely'
                WHEN processed_date < string(trunc(ts, 'month')) THEN 'early'
                WHEN processed_date > string(add_months(trunc(ts, 'month'), 1) + {wait_days}) THEN 'late'
                ELSE 'timely' END""")


def valid_processed_date() -> Column:
    """Return ``processed_date`` if it matches yyyy-MM-dd, otherwise null, so it is safe in a partition path."""
    return expr(
        r"if(processed_date RLIKE r'\A\d{4}-\d\d-\d\d\z', processed_date, NULL)"
    )
