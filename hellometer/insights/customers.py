"""Customer-level views: project profiles, a stratified project panel and groups of related organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    datediff,
    expr,
    lag,
    lit,
    when,
    xxhash64,
)

from hellometer.functions.calendar import truncate_to_day
from hellometer.operators.accounts import join_project_orgs, get_project_org_mapping
from hellometer.operators.aggregates import get_distinct_keys, top_by_weight
from hellometer.operators.filters import filter_attributable
from hellometer.operators.graph import connected_components
from hellometer.operators.joins import join_lookup
from hellometer.operators.ranking import with_running_totals
from hellometer.session import materialize
from hellometer.sources.catalog import DAILY_VENDOR, DEV_TOOLS, MONTHLY_VENDOR, Catalog
from hellometer.sources.inputs import HANDSHAKE_COLUMNS
from hellometer.sources.tables import TableSpec

PANEL_HANDSHAKES = TableSpec(
    "panel_handshakes", f"{HANDSHAKE_COLUMNS}, processed_date string, weight double"
)


def build_project_profiles(
    handshakes: DataFrame, projects: DataFrame, catalog: Catalog
) -> DataFrame:
    """Build one row per project with its owner, activity, longest daily streak, main driver, server and tools."""
    tools = sorted(DEV_TOOLS)
    # Pre-aggregate to a few rows per project and day in one scan, to keep the window partitions below small.
    daily_usage = (
        filter_attributable(handshakes)
        .groupBy("gid", truncate_to_day().alias("day"), "d", "sv")
        .agg(
            F.min("ts").alias("earliest"),
            F.max("ts").alias("latest"),
            count("*").alias("copies"),
            *(bool_or(catalog.matches(tool)).alias(tool) for tool in tools),
        )
    )
    project_window = Window.partitionBy("gid").orderBy("day")
    streaks = daily_usage.withColumn(
        "pause", datediff("day", lag("day").over(project_window))
    ).withColumns(
        {
            "streak_start": expr("max(if(pause <= 1, NULL, day))").over(project_window),
            "driver_copies": F.sum("copies").over(Window.partitionBy("gid", "d")),
        }
    )
    profiles = streaks.groupBy("gid").agg(
        F.min("earliest").alias("first_ts"),
        F.max("latest").alias("last_ts"),
        F.sum("copies").alias("handshakes"),
        expr("int(count_if(NOT pause <=> 0)) AS active_days"),
        expr("max(datediff(day, streak_start)) + 1 AS longest_streak"),
        top_by_weight("d", "driver_copies").alias("main_driver"),
        expr(
            "(max(struct(latest, sv)) FILTER (WHERE sv IS NOT NULL)).sv AS server_version"
        ),
        concat_ws(",", *(when(bool_or(tool), tool) for tool in tools)).alias("tools"),
    )
    owners = (
        get_project_org_mapping(projects)
        .groupBy("gid")
        .agg(F.min("org_id").alias("org_id"))
    )
    return owners.join(profiles, "gid", "right")


def sample_stratified_panel(
    activity: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Sample exactly one in ``sampling_interval`` projects per main driver, rounding the sample size up.

    ``weight`` is the number of projects that each sampled project represents. Projects are selected in order
    of a seeded hash of their id, so the sample is deterministic.
    """
    project_stats = (
        activity.groupBy("gid", "d")
        .agg(count("*").alias("copies"))
        .groupBy("gid")
        .agg(
            top_by_weight("d", "copies").alias("main_driver"),
            F.sum("copies").alias("handshakes"),
        )
        .withColumn("lot", xxhash64(lit(seed), "gid"))
    )
    ranked_projects = with_running_totals(
        project_stats, ["main_driver"], ["lot", "gid"], {"place": lit(1)}
    )
    return (
        ranked_projects.selectExpr(
            "*",
            f"(place_total + {sampling_interval - 1}) DIV {sampling_interval} AS seats",
        )
        .filter("place <= seats")
        .selectExpr("gid", "main_driver", "handshakes", "place_total / seats AS weight")
    )


def write_panel(
    activity: DataFrame, output: str, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Write the full history of the sampled projects, with their sampling weights, and return the panel."""
    panel = materialize(
        sample_stratified_panel(activity, sampling_interval, seed), "panel"
    )
    history = join_lookup(activity, panel.select("gid", "weight"), "gid")
    PANEL_HANDSHAKES.open(activity.sparkSession, output).replace(history)
    return panel


def group_related_organisations(
    handshakes: DataFrame,
    projects: DataFrame,
    catalog: Catalog,
    max_orgs_per_app: int = 5,
) -> DataFrame:
    """Group organisations that are linked, directly or transitively, by shared rare application names.

    A name is rare if at most ``max_orgs_per_app`` organisations use it; more common names don't indicate
    shared ownership. ``customer_id`` is the smallest organisation id in each group.
    """
    customer_apps = handshakes.filter("a != ''").filter(
        ~catalog.matches(DAILY_VENDOR, MONTHLY_VENDOR)
    )
    app_orgs = get_distinct_keys(
        join_project_orgs(get_distinct_keys(customer_apps, ["gid", "a"]), projects),
        ["a", "org_id"],
    )
    app_orgs = materialize(app_orgs, "applications-run")
    # Linking each organisation to the application's smallest org_id gives the same components as all-pairs edges.
    rare_apps = (
        app_orgs.groupBy("a")
        .agg(F.min("org_id").alias("dst"), count("*").alias("organisations"))
        .filter(col("organisations").between(2, max_orgs_per_app))
    )
    edges = join_lookup(
        app_orgs, materialize(rare_apps, "rare"), "a", spread_by="org_id"
    ).selectExpr("org_id AS src", "dst")
    nodes = get_project_org_mapping(projects).selectExpr("org_id AS node").distinct()
    components = materialize(connected_components(nodes, edges), "components")
    groups = components.groupBy("component").agg(
        F.min("node").alias("customer_id"), count("*").alias("group_size")
    )
    org_groups = join_lookup(
        components, materialize(groups, "groups"), "component", spread_by="node"
    )
    return org_groups.selectExpr("node AS org_id", "customer_id", "group_size")
