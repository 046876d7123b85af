"""Catalog coverage checks: unlisted drivers, platform parse failures and vendor rule mismatches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    when,
)

from hellometer.functions.platform import matches_platform_style
from hellometer.operators.aggregates import top_by_weight
from hellometer.operators.enrich import with_non_null_column
from hellometer.session import materialize
from hellometer.sources.catalog import DAILY_VENDOR, MONTHLY_VENDOR, Catalog
from hellometer.sources.tables import TableSpec

PARSE_FAILURES = TableSpec("platform_failures", "d string, p string, handshakes bigint")


def find_unlisted_drivers(
    handshakes_df: DataFrame, catalog: Catalog, max_edits: int = 3
) -> DataFrame:
    """Return the driver names missing from the allowlist, with their usage statistics.

    ``wraps`` is the longest listed name that, followed by '|', is a prefix of the driver name. ``nearest`` is the
    closest listed name within a case-insensitive Levenshtein distance of ``max_edits``.
    """
    allowed_names = catalog.driver_names()
    driver_stats_df = (
        handshakes_df.filter(isnotnull("d") & ~col("d").isin(allowed_names))
        .groupBy("d")
        .agg(
            count("*").alias("handshakes"),
            count_distinct("gid").alias("projects"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    # The threshold bounds the cost for very long names; levenshtein returns -1 when it is exceeded.
    distances_expr = f"transform(listed, name -> struct(levenshtein(lower(d), lower(name), {max_edits}) AS edits, name))"
    return (
        driver_stats_df.withColumn("listed", lit(allowed_names).cast("array<string>"))
        .selectExpr(
            "*",
            "array_max(filter(listed, name -> startswith(d, name || '|'))) AS wraps",
            f"array_min(filter({distances_expr}, candidate -> candidate.edits >= 0)).name AS nearest",
        )
        .drop("listed")
    )


def count_platform_usage(handshakes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Count ``handshakes`` per driver, platform string and project, and flag parseable strings as ``parsed``."""
    counts_df = handshakes_df.groupBy("d", "p", "gid").agg(
        count("*").alias("handshakes")
    )
    return with_non_null_column(
        counts_df.withColumn("style", catalog.style()),
        "parsed",
        matches_platform_style("style"),
    )


def report_parse_failures(
    handshakes_df: DataFrame, catalog: Catalog, output: str
) -> DataFrame:
    """Write the platform strings that fail to parse with their driver's style and return a summary per driver."""
    with_style_df = handshakes_df.filter(col("d").isin(list(catalog.styles())))
    parse_results_df = count_platform_usage(with_style_df, catalog).selectExpr(
        "d",
        "handshakes",
        "p IS NULL AS missing",
        "if(parsed, NULL, p) AS p",
        "if(parsed OR p IS NULL, NULL, gid) AS gid",
    )
    # Only failures keep their platform string and project ID, so the materialized result reused below stays small.
    parse_results_df = parse_results_df.groupBy("d", "missing", "p", "gid").agg(
        F.sum("handshakes").alias("copies")
    )
    parse_results_df = materialize(parse_results_df, "parse-outcomes")

    table = PARSE_FAILURES.open(handshakes_df.sparkSession, output)
    failures_df = (
        parse_results_df.filter("p IS NOT NULL")
        .groupBy("d", "p")
        .agg(F.sum("copies").alias("handshakes"))
    )
    table.publish(table.stage(failures_df), drop=table.partitions())

    top_failures_df = (
        table.read()
        .groupBy("d")
        .agg(top_by_weight("p", "handshakes").alias("top_failure"))
    )
    totals_df = parse_results_df.groupBy("d").agg(
        F.sum("copies").alias("handshakes"),
        expr("sum(if(missing, copies, 0)) AS missing_rows"),
        expr("sum(if(p IS NOT NULL, copies, 0)) AS failed_rows"),
        count_distinct("gid").alias("failed_projects"),
    )
    return totals_df.join(top_failures_df, "d", "left")


def find_rule_mismatches(handshakes_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return applications that only one of the daily and monthly jobs treats as a vendor tool, with the matching rule."""
    is_daily_vendor = catalog.matches(DAILY_VENDOR)
    is_monthly_vendor = catalog.matches(MONTHLY_VENDOR)
    app_stats_df = (
        handshakes_df.filter(is_daily_vendor != is_monthly_vendor)
        .groupBy("a")
        .agg(count("*").alias("handshakes"), count_distinct("gid").alias("projects"))
    )
    matched_patterns = concat(
        catalog.rules_met(DAILY_VENDOR), catalog.rules_met(MONTHLY_VENDOR)
    )
    return app_stats_df.select(
        "a",
        when(is_daily_vendor, DAILY_VENDOR).otherwise(MONTHLY_VENDOR).alias("rule_set"),
        array_min(matched_patterns).alias("match_text"),
        "handshakes",
        "projects",
    )
