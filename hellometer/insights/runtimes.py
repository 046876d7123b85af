"""Driver usage by language, framework, operating system, architecture and server version."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, grouping_id, lit

from hellometer.functions.calendar import truncate_to_month
from hellometer.operators.aggregates import (
    get_distinct_keys,
    count_distinct_if,
    compute_project_shares,
)
from hellometer.operators.enrich import enrich_platform, with_non_null_column
from hellometer.sources.catalog import Catalog

SERVER_RELEASE_LINES = ("3.4", "3.6", "4.0", "4.2", "4.4")


def compute_language_release_shares(activity: DataFrame, catalog: Catalog) -> DataFrame:
    """Count projects per month, language and ``release`` (major.minor), with their share within the language."""
    platforms = _get_monthly_platforms(activity, catalog).withColumn(
        "language", catalog.style()
    )
    version_expr = "CASE language WHEN 'scala' THEN lver_scala WHEN 'csharp' THEN fr_version ELSE lver END"
    releases = with_non_null_column(
        platforms, "release", expr(rf"regexp_substr({version_expr}, r'[0-9]+\.[0-9]+')")
    )
    return compute_project_shares(releases, ["month", "language"], "release")


def compute_framework_adoption(activity: DataFrame, catalog: Catalog) -> DataFrame:
    """Count active, new and cumulative projects per month for each framework and JVM provider."""
    unpivoted = _get_monthly_platforms(activity, catalog).selectExpr(
        "month",
        "gid",
        "stack(2, 'framework', coalesce(fr, fr_name), 'provider', prov) AS (kind, name)",
    )
    first_month = F.min("month").over(Window.partitionBy("kind", "name", "gid"))
    usage = (
        unpivoted.filter("name != ''").distinct().withColumn("first_month", first_month)
    )
    monthly_counts = usage.groupBy("month", "kind", "name").agg(
        count("*").alias("projects"),
        expr("count_if(month = first_month) AS new_projects"),
    )
    cumulative_window = Window.partitionBy("kind", "name").orderBy("month")
    return monthly_counts.withColumn(
        "projects_to_date", F.sum("new_projects").over(cumulative_window)
    )


def _get_monthly_platforms(activity: DataFrame, catalog: Catalog) -> DataFrame:
    parseable = activity.filter(col("d").isin(list(catalog.styles())))
    return enrich_platform(
        get_distinct_keys(
            parseable, [truncate_to_month().alias("month"), "gid", "d", "p"]
        ),
        catalog,
    )


def build_driver_os_arch_cube(activity: DataFrame) -> DataFrame:
    """Count monthly projects and handshakes for every grouping set of driver, operating system and architecture.

    ``level`` is a bitmask of the rolled-up dimensions (4 for ``d``, 2 for ``os``, 1 for ``osa``), which
    distinguishes subtotals from null values.
    """
    dimensions = ["d", "os", "osa"]
    grouping_sets = [
        ["month", *subset]
        for size in range(4)
        for subset in combinations(dimensions, size)
    ]
    # Pre-aggregate by project, because the cube expands each input row into eight.
    per_project = activity.groupBy(
        truncate_to_month().alias("month"), *dimensions, "gid"
    ).count()
    cube = per_project.groupingSets(grouping_sets, "month", *dimensions).agg(
        grouping_id().cast("int").alias("level"),
        count_distinct("gid").alias("projects"),
        F.sum("count").alias("handshakes"),
    )
    return cube.select("month", "level", *dimensions, "projects", "handshakes")


def pivot_by_server_release(
    activity: DataFrame, release_lines: Sequence[str] = SERVER_RELEASE_LINES
) -> DataFrame:
    """Count projects per month and driver version, with a column per server release line and one for all others."""
    server_version = expr("coalesce(sv, '')")
    line_conditions = {
        f"server_{line.replace('.', '_')}": server_version.startswith(f"{line}.")
        for line in release_lines
    }
    conditions = {
        **line_conditions,
        "server_other": ~reduce(or_, line_conditions.values()),
        "projects": lit(True),
    }
    return count_distinct_if(
        activity, [truncate_to_month().alias("month"), "d", "dv"], "gid", conditions
    )
