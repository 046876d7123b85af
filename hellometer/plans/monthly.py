"""Monthly job: build the customer client configuration history, latest-month snapshot and driver family trends."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators.enrich import validate_project_ids
from hellometer.operators.filters import filter_trend_lookback
from hellometer.periods import as_day, get_month_start, list_months
from hellometer.reports import usage
from hellometer.session import cached
from hellometer.sources.catalog import Catalog
from hellometer.sources.tables import (
    TableSpec,
    overwrite_independent_tables,
    string_columns_ddl,
)
from hellometer.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_USAGE_COLUMNS = f"{string_columns_ddl(usage.CONFIG_COLUMNS)}, m int, y int, ts timestamp, {string_columns_ddl(PARSED_COLUMNS)}"

HISTORY = TableSpec(
    "drivers_monthly", f"{_USAGE_COLUMNS}, month date", "month", sort_by=("d",)
)
# Sorting by driver enables file skipping. Adding the project ID spreads popular drivers across files to limit skew.
LATEST_MONTH = TableSpec("drivers_latest_month", _USAGE_COLUMNS, sort_by=("d", "gid"))
TRENDS = TableSpec(
    "drivers_monthly_trends_new",
    "y int, m int, d string, gid_count bigint, ts timestamp",
)


class MonthLoadResult(NamedTuple):
    """Result of loading one month: total and invalid row counts, and a sample malformed project ID."""

    month: date
    usage_rows: int = 0
    bad_rows: int = 0
    malformed_id: str | None = None

    @property
    def status(self) -> str:
        if not self.usage_rows:
            return "empty"
        return "refused" if self.bad_rows else "loaded"


class LoadRejectedError(ValueError):
    """Raised when one or more months were not written because they contain malformed project IDs."""

    def __init__(self, rejected_loads: Sequence[MonthLoadResult]) -> None:
        super().__init__("; ".join(map(_format_rejection, rejected_loads)))
        self.refused = rejected_loads


def run_monthly(
    warehouse: Warehouse, output: str, as_of: date
) -> list[MonthLoadResult]:
    """Load the calendar month before ``as_of``."""
    return backfill_monthly(
        warehouse, output, get_month_start(as_of, -1), get_month_start(as_of)
    )


def backfill_monthly(
    warehouse: Warehouse,
    output: str,
    start: date | str,
    end: date | str,
    fingerprint: str = "all",
    wait_days: int = 0,
) -> list[MonthLoadResult]:
    """Load the months in ``[start, end)``. Raises ``LoadRejectedError`` for invalid months after writing the rest."""
    date_range = (as_day(start), as_day(end))
    loads = load_months(
        warehouse.handshakes,
        warehouse.catalog,
        output,
        *date_range,
        fingerprint,
        wait_days,
    )
    rejected_loads = [load for load in loads if load.status == "refused"]
    if rejected_loads:
        raise LoadRejectedError(rejected_loads)
    return loads


def load_months(
    handshakes_df: DataFrame,
    catalog: Catalog,
    output: str,
    start: date,
    end: date,
    fingerprint: str = "all",
    wait_days: int = 0,
) -> list[MonthLoadResult]:
    """Load the months in ``[start, end)`` in one scan, as if run sequentially, and return a result per month.

    Each month is written atomically; a month that is empty or contains a malformed project ID is skipped.
    To restate months with late-arriving rows, extend the arrival window by ``wait_days``.
    """
    spark = handshakes_df.sparkSession
    with cached(
        usage.monthly_driver_usage(
            handshakes_df, catalog, start, end, fingerprint, wait_days
        )
    ) as usage_df:
        loads = validate_months(usage_df, list_months(start, end))
        valid_months = [load.month for load in loads if load.status == "loaded"]
        if valid_months:
            enriched_df = usage.monthly_usage_enriched(
                usage_df.filter(col("month").isin(valid_months)), catalog
            )
            HISTORY.open(spark, output).replace_partitions(enriched_df)
            _refresh_snapshot_and_trends(spark, output, valid_months[-1])
    for load in loads:
        if load.status == "refused":
            log.error(_format_rejection(load))
    return loads


def validate_months(
    usage_df: DataFrame, months: Sequence[date]
) -> list[MonthLoadResult]:
    """Count the total rows and the rows with a malformed project ID for each month."""
    counts_df = (
        validate_project_ids(usage_df)
        .groupBy("month")
        .agg(
            count("*"),
            count_if("malformed_id"),
            expr("max(gid) FILTER (WHERE malformed_id)"),
        )
    )
    results_by_month = {row.month: MonthLoadResult(*row) for row in counts_df.collect()}
    return [results_by_month.get(month, MonthLoadResult(month)) for month in months]


def _refresh_snapshot_and_trends(
    spark: SparkSession, output: str, last_loaded_month: date
) -> None:
    """Rebuild the snapshot and trends as of the last loaded month, even if the history contains later months."""
    history_table = HISTORY.open(spark, output)
    trends_df = usage.monthly_driver_trends(
        filter_trend_lookback(history_table.read(), last_loaded_month)
    )
    overwrite_independent_tables(
        {LATEST_MONTH: history_table.read([last_loaded_month]), TRENDS: trends_df},
        output,
    )


def _format_rejection(load: MonthLoadResult) -> str:
    return f"{load.month:%Y-%m} refused: {load.bad_rows} rows have a project id like {load.malformed_id!r}"
