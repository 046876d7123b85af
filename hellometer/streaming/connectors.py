"""Streaming connector usage: weekly projects, new adopters, and BI usage joined with cluster snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr
from pyspark.sql.streaming import StreamingQuery

from hellometer.functions.calendar import truncate_to_month, truncate_to_week
from hellometer.operators.filters import (
    filter_attributable,
    get_connector_events,
    filter_event_range,
)
from hellometer.reports.connectors import count_weekly_projects
from hellometer.session import cached, run_in_parallel
from hellometer.sources.catalog import BI_CONNECTOR, Catalog
from hellometer.sources.tables import Batch, TableSpec
from hellometer.streaming.feeds import start_feed


def _get_weekly_first_and_last_events(events: DataFrame) -> DataFrame:
    """Return each project's first and last event per connector and week, which is all the report needs."""
    bounds_df = events.groupBy(
        "connector", "gid", truncate_to_week().alias("week")
    ).agg(expr("array_distinct(array(min(ts), max(ts))) AS ends"))
    return bounds_df.select(
        "connector",
        "gid",
        explode("ends").alias("ts"),
        truncate_to_month("week").alias("month"),
    )


# Each week is partitioned by the month of its Monday.
PROJECT_WEEKS = TableSpec(
    "live_connector_project_weeks",
    "connector string, gid string, ts timestamp, month date",
    "month",
    combine=_get_weekly_first_and_last_events,
)
LIVE_WEEKLY = TableSpec(
    "live_connector_weekly",
    "connector string, week timestamp, groups_count bigint, min_ts timestamp, max_ts timestamp, month date",
    "month",
)


def _aggregate_first_and_last_use(uses: DataFrame) -> DataFrame:
    bounds_df = uses.groupBy("connector", "gid").agg(
        expr("min(struct(first_ts, d, dv)) AS first_use"),
        F.max("last_ts").alias("last_ts"),
    )
    return bounds_df.select("connector", "gid", "first_use.*", "last_ts")


_FIRST_USE_COLUMNS = (
    "connector string, gid string, first_ts timestamp, d string, dv string"
)
ADOPTERS = TableSpec(
    "live_adopters",
    f"{_FIRST_USE_COLUMNS}, last_ts timestamp",
    combine=_aggregate_first_and_last_use,
)
ANNOUNCEMENTS = TableSpec(
    "live_adopter_announcements", f"{_FIRST_USE_COLUMNS}, kind string, batch bigint"
)

# A null cluster_id means the project used the connector; a non-null one means that cluster had it enabled.
BIC_DAYS = TableSpec(
    "live_bic_days",
    "gid string, usage_date date, cluster_id string, month date",
    "month",
)
BIC_MATCHES = TableSpec("live_bic_matches", BIC_DAYS.schema, "month")


def start_connector_weekly(
    handshakes: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains exact weekly project counts per connector."""

    def process_batch(events: DataFrame, batch: Batch) -> None:
        state = PROJECT_WEEKS.open(events.sparkSession, output)
        with cached(_get_weekly_first_and_last_events(events)) as boundary_events_df:
            state.append(boundary_events_df, batch)
            months = state.partitions_of(boundary_events_df)
        weekly_df = count_weekly_projects(state.read(months)).withColumn(
            "month", truncate_to_month("week")
        )
        LIVE_WEEKLY.open(events.sparkSession, output).replace_partitions(weekly_df)

    uses = get_connector_events(filter_event_range(handshakes), catalog).select(
        "connector", "gid", "ts"
    )
    return start_feed(uses, "connector_weekly", output, process_batch, every)


def start_new_adopters(
    handshakes: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each project's first and last use of each connector and announces first uses.

    An announcement is of kind 'adopted' when a (connector, project) pair first appears, and 'corrected' when a
    late-arriving handshake moves its first use earlier.
    """
    keys = ["connector", "gid"]

    def process_batch(uses: DataFrame, batch: Batch) -> None:
        adopters = ADOPTERS.open(uses.sparkSession, output)
        log = ANNOUNCEMENTS.open(uses.sparkSession, output)
        with cached(_aggregate_first_and_last_use(uses)) as bounds_df:
            announced_df = (
                log.look_up(bounds_df.select(*keys))
                .groupBy(*keys)
                .agg(F.min("first_ts").alias("announced_ts"))
            )
            changes_df = bounds_df.join(announced_df, keys, "left").filter(
                "announced_ts IS NULL OR first_ts < announced_ts"
            )
            kind_expr = "if(announced_ts IS NULL, 'adopted', 'corrected') AS kind"
            appends = {
                adopters: bounds_df,
                log: changes_df.selectExpr("*", kind_expr, f"{batch.number} AS batch"),
            }
            run_in_parallel(
                uses.sparkSession,
                lambda table: table.append(appends[table], batch),
                appends,
            )

    events = get_connector_events(filter_attributable(handshakes), catalog)
    uses = events.selectExpr(*keys, "ts AS first_ts", "d", "dv", "ts AS last_ts")
    return start_feed(
        uses, "new_adopters", output, process_batch, every, [ADOPTERS, ANNOUNCEMENTS]
    )


def start_bic_matches(
    handshakes: DataFrame,
    clusters: DataFrame,
    catalog: Catalog,
    output: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that joins BI connector usage days to clusters with it enabled that day or the day before.

    Each match is appended exactly once. Both streams write to one deduplicated state table, so either side of
    the join may arrive first, with any delay.
    """
    join_keys = ["gid", "usage_date"]

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        state = BIC_DAYS.open(batch_df.sparkSession, output)
        matches = BIC_MATCHES.open(batch_df.sparkSession, output)
        with cached(batch_df.distinct()) as incoming_df:
            months = state.partitions_of(incoming_df)
            keys_df = incoming_df.select(*join_keys)
            existing_df = state.look_up(keys_df, months).select(*incoming_df.columns)
            days_df = existing_df.union(incoming_df).distinct()
            matched_df = days_df.filter("cluster_id IS NOT NULL").join(
                days_df.filter("cluster_id IS NULL"), join_keys, "left_semi"
            )
            new_matches_df = matched_df.join(
                matches.look_up(keys_df, months),
                [*join_keys, "cluster_id"],
                "left_anti",
            )
            appends = {
                state: incoming_df.subtract(existing_df),
                matches: new_matches_df,
            }
            run_in_parallel(
                batch_df.sparkSession,
                lambda table: table.append(appends[table], batch),
                appends,
            )

    uses = filter_attributable(handshakes).filter(catalog.uses_connector(BI_CONNECTOR))
    enabled_clusters_df = clusters.filter("bi_connector").dropna(
        subset=["gid", "date", "cluster_id"]
    )
    combined_df = uses.selectExpr(
        "gid", "date(ts) AS usage_date", "string(NULL) AS cluster_id"
    ).union(
        enabled_clusters_df.selectExpr(
            "gid", "explode(array(date, date + 1))", "cluster_id"
        )
    )
    stream_df = combined_df.withColumn("month", truncate_to_month("usage_date"))
    return start_feed(
        stream_df, "bic_matches", output, process_batch, every, [BIC_DAYS, BIC_MATCHES]
    )
