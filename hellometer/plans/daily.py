"""Daily job: load nested handshake batches into internal (vendor tool) and external (customer application) tables."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from hellometer.functions.calendar import truncate_to_day
from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators.aggregates import get_high_water_mark
from hellometer.operators.entries import explode_entries
from hellometer.operators.filters import filter_event_range
from hellometer.periods import add_days, as_day, list_days
from hellometer.reports import usage
from hellometer.session import cached
from hellometer.sources.catalog import Catalog
from hellometer.sources.files import StorageFolder
from hellometer.sources.tables import (
    TableSpec,
    overwrite_table_partitions,
    string_columns_ddl,
)
from hellometer.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_SHARED_COLUMNS = f"{string_columns_ddl(usage.CONFIG_COLUMNS)}, day int, month int, year int, ts timestamp, usage_date date"

INTERNAL_DAILY = TableSpec(
    "stats_internal_daily", f"{_SHARED_COLUMNS}, a string", "usage_date"
)
EXTERNAL_DAILY = TableSpec(
    "stats_external_daily",
    f"{_SHARED_COLUMNS}, {string_columns_ddl(PARSED_COLUMNS)}",
    "usage_date",
)

_LOAD_LOG_DIR = "_daily_loads"


def run_daily(
    warehouse: Warehouse, output: str, as_of: date, overlap_days: int = 0
) -> list[str]:
    """Incrementally load the pending days before ``as_of``, and return the days that had rows.

    The last ``overlap_days`` completed days are reloaded to pick up late-arriving batches.
    """
    return load_days(
        get_pending_rows(warehouse.batches, output, as_of, overlap_days),
        warehouse.catalog,
        output,
    )


def get_pending_rows(
    source_df: DataFrame, output: str, as_of: date, overlap_days: int = 0
) -> DataFrame:
    """Return rows before ``as_of`` that fall after the external table's last completed day or on an incomplete day."""
    if overlap_days < 0:
        raise ValueError("overlap_days cannot be negative")
    external_table = EXTERNAL_DAILY.open(source_df.sparkSession, output)
    completed_days = get_completed_days(source_df.sparkSession, output)
    high_water_mark = (
        get_high_water_mark(external_table.read(completed_days[-1:]))
        if completed_days
        else None
    )
    if high_water_mark is None:
        return filter_event_range(source_df, end=as_of)
    resume_date = add_days(high_water_mark.date(), 1 - overlap_days)
    incomplete_days = [
        day
        for day in map(as_day, set(external_table.partitions()) - set(completed_days))
        if day < resume_date
    ]
    pending_df = filter_event_range(
        source_df, min(incomplete_days, default=resume_date), as_of
    )
    return (
        pending_df.filter(
            (truncate_to_day() >= resume_date) | truncate_to_day().isin(incomplete_days)
        )
        if incomplete_days
        else pending_df
    )


def get_completed_days(spark: SparkSession, output: str) -> list[str]:
    """Return the stored days marked complete for both tables. Other jobs may write a day without completing it."""
    recorded_days = (
        StorageFolder(spark, f"{output}/{_LOAD_LOG_DIR}")
        .latest_record()
        .get("days", [])
    )
    return sorted(
        set(recorded_days) & set(EXTERNAL_DAILY.open(spark, output).partitions())
    )


def mark_days_completed(spark: SparkSession, output: str, days: Iterable[str]) -> None:
    load_log = StorageFolder(spark, f"{output}/{_LOAD_LOG_DIR}")
    record = load_log.latest_record()
    recorded_days = record.get("days", [])
    if new_days := set(days) - set(recorded_days):
        load_log.add_record({"days": sorted([*recorded_days, *new_days])}, after=record)


def backfill_daily(
    warehouse: Warehouse,
    output: str,
    start: date | str,
    end: date | str,
    resume: bool = False,
    days_per_load: int = 92,
) -> list[str]:
    """Backfill ``[start, end)`` and return the days that had rows. Other partitions are left unchanged.

    The range is published in chunks, oldest first, so a failure loses at most one chunk and leaves no gap before
    the latest stored day. With ``resume``, completed days are skipped instead of overwritten.
    """
    completed_days = (
        set(get_completed_days(warehouse.spark, output)) if resume else set()
    )
    pending_days = [
        day
        for day in list_days(as_day(start), as_day(end))
        if str(day) not in completed_days
    ]
    loaded_days = []
    for days in batched(pending_days, days_per_load):
        batches_df = filter_event_range(
            warehouse.batches, days[0], add_days(days[-1], 1)
        )
        if add_days(days[0], len(days) - 1) != days[-1]:
            batches_df = batches_df.filter(truncate_to_day().isin(*days))
        loaded_days += load_days(batches_df, warehouse.catalog, output)
    return loaded_days


def load_days(batches_df: DataFrame, catalog: Catalog, output: str) -> list[str]:
    """Overwrite both tables' partitions for the days that produce rows. The input must cover full days."""
    # Rebalance by date once for both tables, before the parsed columns increase the shuffle size.
    with cached(
        usage.daily_usage(explode_entries(batches_df), catalog).hint(
            "rebalance", "usage_date"
        )
    ) as rollup_df:
        table_dfs = {
            replace(INTERNAL_DAILY, rebalance=False): usage.daily_internal_tools(
                rollup_df
            ),
            replace(EXTERNAL_DAILY, rebalance=False): usage.daily_external_apps(
                rollup_df, catalog
            ),
        }
        days = overwrite_table_partitions(table_dfs, output)
    mark_days_completed(batches_df.sparkSession, output, days)
    log.info("loaded %d days into the daily tables", len(days))
    return days


def read_daily(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of both daily tables, with ``audience`` identifying the source table."""
    internal_table = INTERNAL_DAILY.open(spark, output)
    external_table = EXTERNAL_DAILY.open(spark, output)
    return usage.union_audiences(internal_table.read(), external_table.read())
