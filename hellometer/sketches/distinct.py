"""Approximate distinct project counts. ``activity_df`` comes from ``operators.filters.filter_customer_activity``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    theta_sketch_agg,
    xxhash64,
)

from hellometer.functions.calendar import truncate_to_day, truncate_to_month
from hellometer.operators.enrich import with_driver_family
from hellometer.sources.tables import TableSpec

# Sketches keep 2^13 registers or samples, for a standard error of about 1.1%.
SKETCH_BITS = 13

DAILY_SKETCHES = TableSpec(
    "daily_project_sketches",
    "d string, usage_date date, sketch binary, month date",
    "month",
)


def estimate_trends(activity_df: DataFrame) -> DataFrame:
    """Count handshakes and estimate distinct projects per month and family, by version and for ``all_versions``."""
    family_keys = ["month", "family"]
    per_version_df = (
        with_driver_family(activity_df)
        .groupBy(truncate_to_month().alias("month"), "family", "dv")
        .agg(
            count("*").alias("handshakes"),
            hll_sketch_agg(_hash_project_id(), SKETCH_BITS).alias("sketch"),
        )
    )
    rollup_df = per_version_df.groupingSets(
        [[*family_keys, "dv"], family_keys], *family_keys, "dv"
    ).agg(
        expr("grouping(dv) = 1 AS all_versions"),
        F.sum("handshakes").alias("handshakes"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_projects"),
    )
    return rollup_df.select(
        *family_keys, "all_versions", "dv", "handshakes", "approx_projects"
    )


def build_daily_sketches(activity_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of project IDs per driver and day. Each is at most a few kilobytes."""
    sketches_df = activity_df.groupBy("d", truncate_to_day().alias("usage_date")).agg(
        hll_sketch_agg(_hash_project_id(), SKETCH_BITS).alias("sketch")
    )
    return sketches_df.withColumn("month", truncate_to_month("usage_date"))


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Count active days and estimate distinct projects per driver by day, week, month, quarter and all time."""
    periods_df = sketches_df.selectExpr(
        "d",
        "sketch",
        """stack(5, 'day', usage_date, 'week', trunc(usage_date, 'week'), 'month', trunc(usage_date, 'month'),
                 'quarter', trunc(usage_date, 'quarter'), 'all', NULL) AS (grain, period_start)""",
    )
    return periods_df.groupBy("d", "grain", "period_start").agg(
        expr("int(count(*)) AS active_days"),
        expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_projects"),
    )


def estimate_overlap(activity_df: DataFrame) -> DataFrame:
    """Estimate the monthly union and intersection of projects for each pair of driver families.

    Pairs are generated from theta sketches rather than project-level rows. Each month has at most one sketch
    per catalog driver.
    """
    monthly_sketches_df = (
        with_driver_family(activity_df)
        .groupBy(truncate_to_month().alias("month"), "family")
        .agg(theta_sketch_agg(_hash_project_id(), SKETCH_BITS).alias("sketch"))
        .groupBy("month")
        .agg(expr("collect_list(struct(family, sketch)) AS families"))
    )
    pairs_df = monthly_sketches_df.selectExpr(
        "*", "explode(families) AS one"
    ).selectExpr(
        "month",
        "one",
        "explode(filter(families, later -> later.family > one.family)) AS other",
    )
    return pairs_df.selectExpr(
        "month",
        "one.family AS family_a",
        "other.family AS family_b",
        f"theta_sketch_estimate(theta_union(one.sketch, other.sketch, {SKETCH_BITS})) AS approx_either",
        "least(approx_either, theta_sketch_estimate(theta_intersection(one.sketch, other.sketch))) AS approx_both",
    )


def _hash_project_id() -> Column:
    """Hash the project ID, because sketches ignore empty strings and those are valid IDs."""
    return xxhash64("gid")
