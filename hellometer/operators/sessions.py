"""Sessionization of events, with output that can be merged incrementally as new events arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from hellometer.operators.timeseries import assign_run_ids


def build_partial_sessions(
    events_df: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Pre-aggregate events into one partial session (first_ts, last_ts, handshakes) per key and time bucket.

    Buckets are ``gap_minutes`` wide, so a session cannot time out within one and no boundaries are lost. Even a
    hot key produces only one row per bucket for ``merge_sessions`` to sort.
    """
    return _aggregate_session_bounds(
        events_df.selectExpr(
            *keys, "ts AS first_ts", "ts AS last_ts", "1L AS handshakes"
        ).withColumn(
            "run", expr(f"floor(unix_seconds(first_ts) / {60 * gap_minutes})")
        ),
        keys,
    )


def merge_sessions(
    sessions_df: DataFrame, keys: Sequence[str], gap_minutes: int
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most ``gap_minutes`` apart."""
    order_by = ["first_ts", "last_ts"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeout_ts = F.max("last_ts").over(preceding_window) + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return _aggregate_session_bounds(
        assign_run_ids(sessions_df, keys, order_by, col("first_ts") > timeout_ts), keys
    )


def _aggregate_session_bounds(sessions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    bounds_df = sessions_df.groupBy(*keys, "run").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("handshakes").alias("handshakes"),
    )
    return bounds_df.drop("run")
