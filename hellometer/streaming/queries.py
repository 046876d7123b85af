"""Streaming jobs as named queries: each replays stored input in several micro-batches and returns the result.

A replay always starts from empty tables in scratch space. For a persistent feed, use ``launch_feed``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hellometer.periods import DEFAULT_AS_OF
from hellometer.reports.usage import CONFIG_COLUMNS
from hellometer.session import create_scratch_path
from hellometer.sources.inputs import (
    BILLING,
    CLUSTER_HISTORY,
    DUMP_LINES,
    FLAT_HANDSHAKES,
    NESTED_HANDSHAKES,
)
from hellometer.sources.warehouse import Warehouse
from hellometer.streaming import connectors, dev_tools, ingest, usage, windows
from hellometer.streaming.feeds import replay


def stream_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Build the two daily usage tables incrementally from a stream of nested batches."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    usage.start_daily_usage(
        replay(warehouse, NESTED_HANDSHAKES), warehouse.catalog, output
    ).awaitTermination()
    return usage.read_live_daily(spark, output).select(
        "audience", *CONFIG_COLUMNS, "a", "usage_date", "ts", "c"
    )


def stream_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the driver-family trend for all months incrementally from a stream of flat handshakes."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    usage.start_monthly_trends(
        replay(warehouse, FLAT_HANDSHAKES), warehouse.catalog, output
    ).awaitTermination()
    return usage.LIVE_TRENDS.open(spark, output).read().drop("month")


def stream_dump_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten a stream of raw JSON batches into handshakes, deduplicating redelivered batches."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    ingest.start_dump_ingest(replay(warehouse, DUMP_LINES), output).awaitTermination()
    return ingest.LIVE_HANDSHAKES.open(spark, output).read().drop("event_date")


def stream_connector_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact weekly project counts for the three connectors as handshakes arrive."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    handshakes = replay(warehouse, FLAT_HANDSHAKES, "ts", "gid", "d", "a")
    connectors.start_connector_weekly(
        handshakes, warehouse.catalog, output
    ).awaitTermination()
    return connectors.LIVE_WEEKLY.open(spark, output).read().drop("month")


def stream_new_adopters(spark: SparkSession, folder: str) -> DataFrame:
    """Track each project's first and last use of each connector, correcting for late-arriving handshakes."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    handshakes = replay(warehouse, FLAT_HANDSHAKES, "ts", "gid", "d", "dv", "a")
    connectors.start_new_adopters(
        handshakes, warehouse.catalog, output
    ).awaitTermination()
    return connectors.ADOPTERS.open(spark, output).read()


def stream_bic_use_with_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Join BI connector usage days with the stream of cluster snapshots that have the connector enabled."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    handshakes = replay(warehouse, FLAT_HANDSHAKES, "ts", "gid", "a")
    clusters = replay(warehouse, CLUSTER_HISTORY)
    connectors.start_bic_matches(
        handshakes, clusters, warehouse.catalog, output
    ).awaitTermination()
    return connectors.BIC_MATCHES.open(spark, output).read().drop("month")


def stream_dev_tool_orgs(spark: SparkSession, folder: str) -> DataFrame:
    """Count paid and free organisations per developer tool and month as handshakes arrive."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    handshakes = replay(warehouse, FLAT_HANDSHAKES, "ts", "gid", "a")
    query = dev_tools.start_tool_orgs(
        handshakes, warehouse.projects, warehouse.billing, warehouse.catalog, output
    )
    query.awaitTermination()
    return dev_tools.TOOL_COUNTS.open(spark, output).read()


def stream_dev_tool_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize developer-tool handshakes as they arrive."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    handshakes = replay(warehouse, FLAT_HANDSHAKES, "ts", "gid", "a")
    dev_tools.start_tool_sessions(
        handshakes, warehouse.catalog, output
    ).awaitTermination()
    return dev_tools.SESSIONS.open(spark, output).read().drop("end_month")


def stream_connection_storms(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for projects that open unusually many connections within ten minutes."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    windows.start_storm_alerts(
        replay(warehouse, NESTED_HANDSHAKES), output
    ).awaitTermination()
    return windows.STORM_ALERTS.open(spark, output).read().drop("day")


def stream_trailing_revenue(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each organisation's trailing 30-day revenue incrementally as billing rows arrive."""
    warehouse = Warehouse(spark, folder)
    output = create_scratch_path(spark, "replay")
    windows.start_trailing_revenue(
        replay(warehouse, BILLING), output
    ).awaitTermination()
    return windows.read_trailing_revenue(spark, output, as_of)
