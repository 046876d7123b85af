"""Streaming developer-tool usage: paid and free organisation counts, and sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from hellometer.functions.calendar import truncate_to_month
from hellometer.operators import accounts
from hellometer.operators.aggregates import get_distinct_keys
from hellometer.operators.filters import filter_attributable, tool_events
from hellometer.operators.sessions import merge_sessions, build_partial_sessions
from hellometer.periods import as_day, get_month_start
from hellometer.session import cached
from hellometer.sources.catalog import Catalog
from hellometer.sources.tables import Batch, TableSpec
from hellometer.streaming.feeds import start_feed

SESSION_GAP_MINUTES = 30

TOOL_ORGS = TableSpec(
    "live_tool_orgs",
    "tool string, month date, org_id string",
    "month",
    combine=lambda df: df.distinct(),
)
TOOL_COUNTS = TableSpec(
    "live_tool_free_paid",
    "tool string, month date, paid_orgs bigint, free_orgs bigint",
    "month",
)


def _apply_session_retractions(entries: DataFrame) -> DataFrame:
    """Sum handshakes per session and drop merged sessions, which a row with the negated count has retracted."""
    totals_df = entries.groupBy("tool", "gid", "first_ts", "last_ts").agg(
        F.sum("handshakes").alias("handshakes")
    )
    return totals_df.filter("handshakes != 0").withColumn(
        "end_month", truncate_to_month("last_ts")
    )


SESSIONS = TableSpec(
    "live_tool_sessions",
    "tool string, gid string, first_ts timestamp, last_ts timestamp, handshakes bigint, end_month date",
    "end_month",
    sort_by=("last_ts",),
    combine=_apply_session_retractions,
)


def start_tool_orgs(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    catalog: Catalog,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains monthly paid and free organisation counts per tool. Account tables are static."""

    def process_batch(events: DataFrame, batch: Batch) -> None:
        tool_projects_df = get_distinct_keys(
            events, ["tool", truncate_to_month().alias("month"), "gid"]
        )
        orgs_df = accounts.join_project_orgs(tool_projects_df, projects).drop("gid")
        state = TOOL_ORGS.open(events.sparkSession, output)
        with cached(orgs_df.distinct()) as incoming_df:
            state.append(incoming_df, batch)
            months = state.partitions_of(incoming_df)
        if not months:
            return
        charges_df = accounts.filter_billable_charges(
            billing, as_day(months[0]), get_month_start(as_day(months[-1]), 1)
        )
        counts_df = (
            accounts.with_paid_flag(state.read(months), charges_df)
            .groupBy("tool", "month")
            .agg(
                expr("count_if(paid) AS paid_orgs"),
                expr("count_if(NOT paid) AS free_orgs"),
            )
        )
        TOOL_COUNTS.open(events.sparkSession, output).replace_partitions(counts_df)

    return start_feed(
        _select_tool_events(handshakes, catalog),
        "tool_orgs",
        output,
        process_batch,
        every,
    )


def start_tool_sessions(
    handshakes: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains open and closed sessions per tool and project. A late event may merge two."""
    keys = ["tool", "gid"]

    def process_batch(events: DataFrame, batch: Batch) -> None:
        table = SESSIONS.open(events.sparkSession, output)
        if table.has_taken(batch):
            return
        with cached(
            build_partial_sessions(events, keys, SESSION_GAP_MINUTES)
        ) as partial_df:
            # Sessions that ended more than one session gap before the earliest new event cannot change.
            cutoff_date = partial_df.agg(
                expr(f"date(min(first_ts) - INTERVAL {SESSION_GAP_MINUTES} MINUTES)")
            ).first()[0]
            if cutoff_date is None:
                return
            months = [
                month
                for month in table.partitions()
                if as_day(month) >= get_month_start(cutoff_date)
            ]
            existing_df = (
                table.look_up(partial_df.select(*keys), months)
                .filter(col("last_ts") >= cutoff_date)
                .drop("end_month")
            )
            sessions_df = merge_sessions(
                existing_df.unionByName(partial_df), keys, SESSION_GAP_MINUTES
            )
            retractions_df = existing_df.withColumn("handshakes", -col("handshakes"))
            table.append(
                _apply_session_retractions(sessions_df.unionByName(retractions_df)),
                batch,
            )

    return start_feed(
        _select_tool_events(handshakes, catalog),
        "tool_sessions",
        output,
        process_batch,
        every,
        [SESSIONS],
    )


def _select_tool_events(handshakes: DataFrame, catalog: Catalog) -> DataFrame:
    return tool_events(filter_attributable(handshakes), catalog).select(
        "tool", "gid", "ts"
    )
