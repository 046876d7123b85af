"""Vendor and developer tool usage, and free-to-paid conversion after tool adoption."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, explode_outer, expr

from hellometer.functions.calendar import count_distinct_days, truncate_to_month
from hellometer.operators import accounts, filters
from hellometer.operators.aggregates import get_distinct_keys, compute_project_shares
from hellometer.operators.entries import explode_entries
from hellometer.reports.dev_tools import attach_tool_usage
from hellometer.sources.catalog import DAILY_VENDOR, DEV_TOOLS, Catalog


def compute_vendor_tool_reach(batches: DataFrame, catalog: Catalog) -> DataFrame:
    """Count each vendor tool's monthly projects, project days and projects with no customer application."""
    entries = explode_entries(filters.filter_attributable(batches), ["d", "a"])
    # Customer applications match no rule; explode_outer keeps them with a null tool.
    per_project = (
        filters.filter_known_drivers(entries, catalog, "daily")
        .withColumn("tool", explode_outer(catalog.rules_met(DAILY_VENDOR)))
        .groupBy(truncate_to_month().alias("month"), "gid", "tool")
        .agg(count_distinct_days().alias("days"))
    )
    tools_only = expr("bool_and(tool IS NOT NULL)").over(
        Window.partitionBy("month", "gid")
    )
    return (
        per_project.withColumn("tools_only", tools_only)
        .filter("tool IS NOT NULL")
        .groupBy("month", "tool")
        .agg(
            count("*").alias("projects"),
            F.sum("days").alias("project_days"),
            count_if("tools_only").alias("tool_only_projects"),
        )
    )


def count_tool_combinations(
    handshakes: DataFrame, projects: DataFrame, catalog: Catalog
) -> DataFrame:
    """Count active organisations per month by the exact set of developer tools used, including the empty set."""
    usage = attach_tool_usage(filters.filter_event_range(handshakes), projects, catalog)
    return (
        usage.filter("org_id IS NOT NULL")
        .groupBy("month", *DEV_TOOLS)
        .agg(count("*").alias("organisations"))
    )


def compute_tool_release_shares(tool_events: DataFrame) -> DataFrame:
    """Count projects per month, tool and ``release``, with their share within the tool.

    The release is the first major.minor number in the application name, or null if there is none.
    """
    app_names = get_distinct_keys(
        filters.filter_attributable(tool_events),
        [truncate_to_month().alias("month"), "tool", "a", "gid"],
    )
    releases = app_names.withColumn(
        "release", expr(r"regexp_substr(a, r'[0-9]+\.[0-9]+')")
    )
    return compute_project_shares(releases, ["month", "tool"], "release")


def compute_tool_conversion(
    tool_events: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    start: date,
    end: date,
    days: int = 60,
) -> DataFrame:
    """Compute the conversion rate within ``days`` for free organisations that adopted a tool in ``[start, end)``."""
    adoptions = accounts.get_first_adoptions(tool_events, projects, ["tool"])
    free_adopters = (
        adoptions.filter(
            f"adoption_date >= DATE '{start}' AND adoption_date < DATE '{end}'"
        )
        .join(
            accounts.get_first_payments(accounts.filter_billable_charges(billing)),
            "org_id",
            "left",
        )
        .filter("first_paid IS NULL OR first_paid > adoption_date")
    )
    counts = free_adopters.groupBy(
        "tool", truncate_to_month("adoption_date").alias("adoption_month")
    ).agg(
        count("*").alias("adopters"),
        expr(f"count_if(datediff(first_paid, adoption_date) <= {days}) AS converted"),
    )
    return counts.selectExpr("*", "converted / adopters AS conversion_rate")
