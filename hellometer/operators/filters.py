"""Filter handshakes by time, driver and application. None of these transformations trigger a shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, when

from hellometer.functions.calendar import arrival, utc_midnight
from hellometer.functions.clients import match_fingerprint
from hellometer.periods import add_days, get_month_start, list_months, week_start
from hellometer.sources.catalog import (
    CONNECTORS,
    DAILY_VENDOR,
    DEV_TOOLS,
    MONTHLY_VENDOR,
    Catalog,
    Profile,
)


def filter_event_range(
    df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep rows with ``start <= ts < end``. Both bounds are optional; null timestamps are always dropped."""
    df = df.filter("ts IS NOT NULL")
    if start is not None:
        df = df.filter(col("ts") >= utc_midnight(start))
    if end is not None:
        df = df.filter(col("ts") < utc_midnight(end))
    return df


def filter_arrival_range(
    df: DataFrame, start: date, end: date | None = None
) -> DataFrame:
    """Keep rows processed from ``start`` to ``end`` inclusive, enabling partition pruning by arrival date."""
    df = df.filter(f"processed_date >= '{start}'")
    return df if end is None else df.filter(f"processed_date <= '{end}'")


def filter_monthly_load_windows(
    df: DataFrame, start: date, end: date, grace_days: int = 0
) -> DataFrame:
    """Select, in a single scan, the rows that separate loads of each month in ``[start, end)`` would include."""
    if grace_days < 0:
        raise ValueError("a monthly load cannot close before its month is over")
    bounded_df = filter_arrival_range(
        filter_event_range(df, start, end), start, add_days(end, grace_days)
    )
    return (
        bounded_df
        if len(list_months(start, end)) == 1
        else bounded_df.filter(arrival(grace_days) == "timely")
    )


def filter_last_full_months(df: DataFrame, as_of: date, months: int = 1) -> DataFrame:
    """Rows of the calendar months before the current one."""
    return filter_event_range(
        df, get_month_start(as_of, -months), get_month_start(as_of)
    )


def filter_recent_weeks(
    df: DataFrame, as_of: date, weeks: int = 8, column: str = "ts"
) -> DataFrame:
    """Keep rows from the last ``weeks`` full weeks, the current week and any later date."""
    return df.filter(col(column) >= week_start(as_of, -weeks))


def filter_trend_lookback(
    history_df: DataFrame, month: date, months: int = 6
) -> DataFrame:
    """Keep monthly rows starting ``months`` months before ``month``, with no upper bound."""
    return history_df.filter(col("month") >= get_month_start(month, -months))


def filter_known_drivers(
    df: DataFrame, catalog: Catalog, profile: Profile = "monthly"
) -> DataFrame:
    """Keep rows whose driver ``d`` exactly matches an entry in the profile's allowlist."""
    return df.filter(col("d").isin(catalog.driver_names(profile)))


def flag_internal_apps(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add an ``internal`` flag for applications that the daily job classifies as vendor tools."""
    return df.withColumn("internal", catalog.matches(DAILY_VENDOR))


def exclude_internal_apps(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop vendor tools as classified by the daily job. Unnamed applications are kept."""
    return df.filter(~catalog.matches(DAILY_VENDOR))


def exclude_vendor_tools(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Drop vendor tools as classified by the monthly job. Unnamed applications are kept."""
    return df.filter(~catalog.matches(MONTHLY_VENDOR))


def exclude_fingerprint(df: DataFrame, mode: str = "all") -> DataFrame:
    """Drop rows that match the excluded client's fingerprint."""
    return df.filter(~match_fingerprint(mode))


def filter_customer_handshakes(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep handshakes from customer applications that have a timestamp and an allowlisted driver."""
    return exclude_vendor_tools(
        filter_known_drivers(filter_event_range(df), catalog), catalog
    )


def filter_attributable(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null timestamp and project ID."""
    return df.filter("ts IS NOT NULL AND gid IS NOT NULL")


def filter_customer_activity(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep customer handshakes with a project ID. All adoption metrics are based on these rows."""
    return filter_attributable(filter_customer_handshakes(df, catalog))


def get_connector_events(
    df: DataFrame, catalog: Catalog, connectors: Iterable[str] = CONNECTORS
) -> DataFrame:
    """Return one row per handshake and ``connector`` it uses."""
    return explode_labels(
        df, "connector", {name: catalog.uses_connector(name) for name in connectors}
    )


def tool_events(
    df: DataFrame, catalog: Catalog, tools: Iterable[str] = DEV_TOOLS
) -> DataFrame:
    """Return one row per handshake and developer ``tool`` its application matches."""
    return explode_labels(df, "tool", {name: catalog.matches(name) for name in tools})


def explode_labels(
    df: DataFrame, column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name in ``column``."""
    labels = array(*(when(condition, name) for name, condition in conditions.items()))
    matched_df = df.filter(reduce(or_, conditions.values()))
    return matched_df.withColumn(column, explode(labels)).filter(
        f"{column} IS NOT NULL"
    )
