"""Driver version usage, adoption and upgrade analysis."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    lag,
    lead,
    row_number,
    zeroifnull,
)

from hellometer.functions.calendar import truncate_to_day, truncate_to_month
from hellometer.functions.clients import format_version
from hellometer.operators import accounts
from hellometer.operators.aggregates import (
    get_distinct_keys,
    get_first_seen,
    last_seen,
    compute_project_shares,
)
from hellometer.operators.enrich import with_version
from hellometer.operators.filters import filter_event_range
from hellometer.operators.graph import find_highest_reachable
from hellometer.operators.joins import join_lookup
from hellometer.periods import get_month_start
from hellometer.session import materialize


def get_top_versions(activity: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each driver's most used versions per month, with their share of its projects that report a version."""
    versioned_activity = activity.filter("dv IS NOT NULL").withColumn(
        "month", truncate_to_month()
    )
    rank_window = Window.partitionBy("month", "d").orderBy(desc("projects"), "dv")
    return (
        compute_project_shares(versioned_activity, ["month", "d"], "dv")
        .select(
            "month",
            "d",
            row_number().over(rank_window).alias("rank"),
            "dv",
            "projects",
            "share",
        )
        .filter(col("rank") <= top_n)
    )


def get_daily_versions(activity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the highest ``version`` per key and active ``day``, with ``previous_version`` and ``previous_day``."""
    daily_versions = with_version(
        get_distinct_keys(activity, [*keys, truncate_to_day().alias("day"), "dv"])
    )
    # The lead and lag steps share one window spec, so they need only one shuffle and one sort.
    window = Window.partitionBy(*keys).orderBy("day", "version")
    daily_max = daily_versions.withColumn("next_day", lead("day").over(window)).filter(
        "NOT next_day <=> day"
    )
    return daily_max.select(
        *keys,
        "day",
        "version",
        lag("day").over(window).alias("previous_day"),
        lag("version").over(window).alias("previous_version"),
    )


def detect_version_changes(activity: DataFrame) -> DataFrame:
    """Return the days on which a project's application upgraded or downgraded its driver."""
    keys = ["gid", "d", "a"]
    changes = get_daily_versions(activity, keys).filter("version != previous_version")
    return changes.select(
        *keys,
        col("day").alias("change_date"),
        format_version("previous_version").alias("from_version"),
        format_version("version").alias("to_version"),
        expr("if(version > previous_version, 'upgrade', 'downgrade') AS direction"),
        datediff("day", "previous_day").alias("gap_days"),
    )


def compute_adoption_lag(activity: DataFrame) -> DataFrame:
    """Compute the exact median and 90th percentile of days from a version's first appearance to its adoption.

    Percentiles are derived from daily project counts, so no single task has to hold all of a version's projects.
    """
    first_seen = get_first_seen(activity.filter("dv IS NOT NULL"), ["d", "dv", "gid"])
    daily_adopters = first_seen.groupBy(
        "d", "dv", truncate_to_day("first_ts").alias("day")
    ).agg(count("*").alias("adopters"))
    version_window = Window.partitionBy("d", "dv")
    cumulative = daily_adopters.withColumns(
        {
            "lag_days": datediff("day", F.min("day").over(version_window)),
            "so_far": F.sum("adopters").over(version_window.orderBy("day")),
            "in_all": F.sum("adopters").over(version_window),
        }
    )
    return cumulative.groupBy("d", "dv").agg(
        F.min("day").alias("first_date"),
        F.sum("adopters").alias("projects"),
        expr("min(lag_days) FILTER (WHERE 2 * so_far >= in_all) AS median_lag_days"),
        expr("min(lag_days) FILTER (WHERE 10 * so_far >= 9 * in_all) AS p90_lag_days"),
        expr("sum(adopters) FILTER (WHERE lag_days <= 30) AS within_30_days"),
    )


def find_outdated_projects(
    activity: DataFrame, active_since: date, min_lines_behind: int = 3
) -> DataFrame:
    """Find active (project, driver) pairs whose latest version is at least ``min_lines_behind`` release lines behind.

    A release line is a major.minor version that any project has ever used with that driver.
    """
    used_versions = materialize(
        with_version(last_seen(activity, ["gid", "d", "dv"])), "versions-used"
    )
    release_line = F.slice("version", 1, 2).alias("line")
    rank_window = Window.partitionBy("d").orderBy(desc("line"))
    outdated_lines = (
        get_distinct_keys(used_versions, ["d", release_line])
        .withColumn("lines_behind", row_number().over(rank_window) - 1)
        .filter(col("lines_behind") >= min_lines_behind)
    )
    latest_versions = (
        filter_event_range(used_versions, active_since)
        .groupBy("gid", "d")
        .agg(expr("max(struct(ts, version, dv)) AS latest"))
        .select("gid", "d", "latest.*")
    )
    outdated_lines = materialize(outdated_lines, "old-lines")
    outdated_projects = join_lookup(
        latest_versions.withColumn("line", release_line),
        outdated_lines,
        ["d", "line"],
        spread_by="gid",
    )
    return outdated_projects.selectExpr(
        "gid", "d", "dv", "ts AS last_ts", "lines_behind"
    )


def compute_end_of_support_impact(
    activity: DataFrame, projects: DataFrame, billing: DataFrame, month: date
) -> DataFrame:
    """Compute the impact of ending support for each driver release line and all older ones, based on one month.

    Each organisation is counted from the oldest line any of its projects ran, with its full revenue for that month.
    """
    end = get_month_start(month, 1)
    versions = with_version(
        get_distinct_keys(filter_event_range(activity, month, end), ["gid", "d", "dv"])
    )
    oldest_lines = (
        accounts.join_project_orgs(versions, projects)
        .groupBy("org_id", "d")
        .agg(F.slice(F.min("version"), 1, 2).alias("line"))
    )
    line_totals = (
        oldest_lines.join(
            accounts.compute_monthly_revenue(
                accounts.filter_billable_charges(billing, month, end)
            ),
            "org_id",
            "left",
        )
        .groupBy("d", "line")
        .agg(
            count("*").alias("orgs"),
            count("revenue").alias("billed"),
            F.sum("revenue").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("d").orderBy("line")
    return line_totals.select(
        "d",
        format_version("line").alias("release_line"),
        F.sum("orgs").over(cumulative_window).alias("organisations"),
        F.sum("billed").over(cumulative_window).alias("billed_orgs"),
        zeroifnull(F.sum("revenue").over(cumulative_window))
        .cast(accounts.MONEY_TYPE)
        .alias("revenue_at_stake"),
    )


def find_upgrade_paths(activity: DataFrame) -> DataFrame:
    """Find the newest version reachable from each driver version via observed upgrades, and the minimum hop count."""
    edges = get_daily_versions(activity, ["gid", "d"]).selectExpr(
        "d", "previous_version AS src", "version AS dst"
    )
    edges = materialize(edges.distinct(), "version-steps")
    nodes = edges.selectExpr("d", "dst AS node").distinct()
    paths = find_highest_reachable(nodes, edges.filter("src < dst"), ["d"])
    return paths.select(
        "d",
        format_version("node").alias("version"),
        format_version("target").alias("target"),
        "hops",
    )
