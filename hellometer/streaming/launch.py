"""Registry of streaming feeds and their inputs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from hellometer.sources.inputs import (
    BILLING,
    CLUSTER_HISTORY,
    DUMP_LINES,
    FLAT_HANDSHAKES,
    NESTED_HANDSHAKES,
    Source,
)
from hellometer.sources.warehouse import Warehouse
from hellometer.streaming import connectors, dev_tools, ingest, usage, windows


class Feed(NamedTuple):
    """A start function and its inputs in argument order: streaming sources, then static ``Warehouse`` attributes."""

    start: Callable[..., StreamingQuery]
    streamed: tuple[Source, ...]
    static: tuple[str, ...] = ()


FEEDS = {
    "daily_usage": Feed(usage.start_daily_usage, (NESTED_HANDSHAKES,), ("catalog",)),
    "monthly_trends": Feed(
        usage.start_monthly_trends, (FLAT_HANDSHAKES,), ("catalog",)
    ),
    "dump_ingest": Feed(ingest.start_dump_ingest, (DUMP_LINES,)),
    "connector_weekly": Feed(
        connectors.start_connector_weekly, (FLAT_HANDSHAKES,), ("catalog",)
    ),
    "new_adopters": Feed(
        connectors.start_new_adopters, (FLAT_HANDSHAKES,), ("catalog",)
    ),
    "bic_matches": Feed(
        connectors.start_bic_matches, (FLAT_HANDSHAKES, CLUSTER_HISTORY), ("catalog",)
    ),
    "tool_orgs": Feed(
        dev_tools.start_tool_orgs,
        (FLAT_HANDSHAKES,),
        ("projects", "billing", "catalog"),
    ),
    "tool_sessions": Feed(
        dev_tools.start_tool_sessions, (FLAT_HANDSHAKES,), ("catalog",)
    ),
    "storm_alerts": Feed(windows.start_storm_alerts, (NESTED_HANDSHAKES,)),
    "trailing_revenue": Feed(windows.start_trailing_revenue, (BILLING,)),
}


def launch_feed(
    name: str, warehouse: Warehouse, output: str, every: str | None = None
) -> StreamingQuery:
    """Start the named feed on files arriving in the warehouse's table folders, resuming from its checkpoint."""
    feed = FEEDS[name]
    streams = [warehouse.stream(source) for source in feed.streamed]
    return feed.start(
        *streams, *(getattr(warehouse, attr) for attr in feed.static), output, every
    )
