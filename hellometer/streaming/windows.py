"""Sliding-window aggregations for connection storms and trailing revenue, updated by arbitrarily late data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr
from pyspark.sql.streaming import StreamingQuery

from hellometer.functions.calendar import truncate_to_day, truncate_to_month
from hellometer.operators import accounts
from hellometer.operators.filters import filter_attributable
from hellometer.operators.timeseries import with_rolling_sums, zero_fill
from hellometer.sources.tables import Batch, TableSpec
from hellometer.streaming.feeds import start_feed

_WINDOW_COLUMNS = (
    "gid string, window_start timestamp, handshakes bigint, batches bigint, day date"
)
CONNECTION_WINDOWS = TableSpec("live_connection_windows", _WINDOW_COLUMNS, "day")
STORM_ALERTS = TableSpec("live_storm_alerts", _WINDOW_COLUMNS, "day")


def _aggregate_revenue(windows: DataFrame) -> DataFrame:
    return windows.groupBy("org_id", "window_end", "month").agg(
        F.sum("trailing_30").alias("trailing_30"),
        F.sum("support_30").alias("support_30"),
    )


TRAILING_REVENUE = TableSpec(
    "live_trailing_revenue",
    f"org_id string, window_end date, trailing_30 {accounts.MONEY_TYPE}, support_30 {accounts.MONEY_TYPE}, month date",
    "month",
    combine=_aggregate_revenue,
)


def start_storm_alerts(
    batches: DataFrame, output: str, every: str | None = None, threshold: int = 50
) -> StreamingQuery:
    """Start a stream that maintains one alert per project and ten-minute window with at least ``threshold`` handshakes.

    Windows slide every five minutes. Those below the threshold are also stored, since late data may push them over it.
    """

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        windows = CONNECTION_WINDOWS.open(rows.sparkSession, output)
        affected_days = windows.upsert(
            _aggregate_connections(rows), _aggregate_connections, batch
        )
        alerts_df = windows.read(affected_days).filter(col("handshakes") >= threshold)
        STORM_ALERTS.open(rows.sparkSession, output).replace_partitions(alerts_df)

    # Count a single leaf field of the entries so that nested column pruning skips the others.
    windowed_df = filter_attributable(batches).selectExpr(
        "gid",
        "window(ts, '10 minutes', '5 minutes').start AS window_start",
        "coalesce(array_size(entries.raw.driver.name), 0) AS handshakes",
        "1 AS batches",
    )
    return start_feed(
        windowed_df.withColumn("day", truncate_to_day("window_start")),
        "storm_alerts",
        output,
        process_batch,
        every,
    )


def _aggregate_connections(windows: DataFrame) -> DataFrame:
    return windows.groupBy("gid", "window_start", "day").agg(
        F.sum("handshakes").alias("handshakes"), F.sum("batches").alias("batches")
    )


def start_trailing_revenue(
    billing: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains trailing 30-day total and support revenue per organisation and day.

    Each charge is added to all 30 windows that contain it, including those that end in the future, so a window is
    already up to date when its end date is reached.
    """

    def process_batch(charges_df: DataFrame, batch: Batch) -> None:
        TRAILING_REVENUE.open(charges_df.sparkSession, output).append(
            _compute_window_deltas(charges_df), batch
        )

    billable_df = accounts.filter_billable_charges(billing).drop("sku_name")
    return start_feed(
        billable_df,
        "trailing_revenue",
        output,
        process_batch,
        every,
        [TRAILING_REVENUE],
    )


def _compute_window_deltas(charges_df: DataFrame) -> DataFrame:
    """Compute each window's revenue delta, using rolling sums to avoid exploding every charge into 30 rows."""
    daily_df = charges_df.groupBy("org_id", col("usage_date").alias("window_end")).agg(
        F.sum("revenue").alias("revenue"),
        expr("sum(if(category = 'support', revenue, 0)) AS support"),
    )
    # No window ending after this date contains the charge, so longer gaps need no further zero-filling.
    last_window_end = date_add("window_end", accounts.TRAILING_DAYS - 1)
    filled_df = zero_fill(
        daily_df, ["org_id"], "window_end", ["revenue", "support"], last=last_window_end
    )
    sum_columns = {"trailing_30": "revenue", "support_30": "support"}
    windows = with_rolling_sums(
        filled_df, ["org_id"], "window_end", sum_columns, accounts.TRAILING_DAYS
    )
    return windows.select(
        "org_id",
        "window_end",
        *sum_columns,
        truncate_to_month("window_end").alias("month"),
    )


def read_trailing_revenue(spark: SparkSession, output: str, as_of: date) -> DataFrame:
    """Return the stored windows that ended before ``as_of``."""
    return (
        TRAILING_REVENUE.open(spark, output)
        .read()
        .filter(col("window_end") < as_of)
        .drop("month")
    )
