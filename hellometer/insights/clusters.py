"""Dedicated cluster state history, and BI connector enablement compared with actual usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    count,
    count_distinct,
    expr,
    lag,
    last,
    lead,
    struct,
    unix_date,
)

from hellometer.functions.calendar import truncate_to_week
from hellometer.operators.filters import filter_attributable
from hellometer.operators.timeseries import assign_run_ids
from hellometer.sources.catalog import BI_CONNECTOR, Catalog


def build_state_history(clusters: DataFrame) -> DataFrame:
    """Collapse daily snapshots into an SCD Type 2 history of instance size and BI connector state.

    Each row is a run of days with the same state; missing days don't end a run. ``valid_to`` is the first day
    of the next run, or null for the latest run.
    """
    daily_states = (
        clusters.filter("cluster_id IS NOT NULL AND date IS NOT NULL")
        .groupBy("cluster_id", "date")
        .agg(
            expr("bool_or(bi_connector IS TRUE) AS bi_connector"),
            F.max("instance_size").alias("instance_size"),
        )
    )
    cluster_window = Window.partitionBy("cluster_id")
    state = struct("bi_connector", "instance_size")
    state_changed = ~state.eqNullSafe(lag(state).over(cluster_window.orderBy("date")))
    runs = (
        assign_run_ids(daily_states, ["cluster_id"], ["date"], state_changed)
        .groupBy("cluster_id", "run", "bi_connector", "instance_size")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("last_seen"),
            count("*").alias("days_seen"),
        )
    )
    valid_to = (
        lead("valid_from").over(cluster_window.orderBy("valid_from")).alias("valid_to")
    )
    return runs.select(
        "cluster_id",
        "valid_from",
        valid_to,
        "last_seen",
        "days_seen",
        "bi_connector",
        "instance_size",
    )


def compare_bi_enablement_and_usage(
    clusters: DataFrame, handshakes: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count projects that have the BI connector enabled, use it, or both, for each week with snapshots."""
    snapshots = clusters.filter("date IS NOT NULL").selectExpr(
        "gid", "date", "bi_connector IS TRUE AS enabled"
    )
    project_flags = (
        snapshots.unionByName(
            _get_bi_connector_usage(handshakes, catalog), allowMissingColumns=True
        )
        .groupBy(truncate_to_week("date").alias("week"), "gid")
        .agg(bool_or("enabled").alias("enabled"), expr("count(handshakes) > 0 AS used"))
    )
    weekly_counts = project_flags.groupBy("week").agg(
        expr("count(gid) FILTER (WHERE enabled AND used) AS enabled_and_using"),
        expr("count(gid) FILTER (WHERE enabled AND NOT used) AS enabled_only"),
        expr("count(gid) FILTER (WHERE enabled IS NOT TRUE AND used) AS using_only"),
        count("enabled").alias("with_snapshots"),
    )
    return weekly_counts.filter("with_snapshots > 0").drop("with_snapshots")


def aggregate_bi_usage_by_instance_size(
    clusters: DataFrame, handshakes: DataFrame, catalog: Catalog, max_age_days: int = 7
) -> DataFrame:
    """Count weekly BI connector handshakes and projects by the project's largest instance size at the time.

    Performs an as-of join to the latest snapshot within ``max_age_days``; ``size`` is null if there is none.
    Both sides are aggregated to one row per project and day and matched with a window to avoid a range join.
    """
    valid_snapshots = clusters.filter(
        r"gid IS NOT NULL AND date IS NOT NULL AND instance_size RLIKE r'\AM[0-9]{1,4}\z'"
    )
    project_days = (
        valid_snapshots.selectExpr(
            "gid", "date", "int(substr(instance_size, 2)) AS size"
        )
        .unionByName(
            _get_bi_connector_usage(handshakes, catalog), allowMissingColumns=True
        )
        .groupBy("gid", "date")
        .agg(F.max("size").alias("size"), F.sum("handshakes").alias("handshakes"))
    )
    lookback_window = (
        Window.partitionBy("gid")
        .orderBy(unix_date("date"))
        .rangeBetween(-max_age_days, 0)
    )
    return (
        project_days.withColumn(
            "size", last("size", ignorenulls=True).over(lookback_window)
        )
        .filter("handshakes IS NOT NULL")
        .groupBy(truncate_to_week("date").alias("week"), "size")
        .agg(
            F.sum("handshakes").alias("handshakes"),
            count_distinct("gid").alias("projects"),
        )
    )


def _get_bi_connector_usage(handshakes: DataFrame, catalog: Catalog) -> DataFrame:
    bi_handshakes = filter_attributable(handshakes).filter(
        catalog.uses_connector(BI_CONNECTOR)
    )
    return bi_handshakes.selectExpr("gid", "date(ts) AS date", "1 AS handshakes")
