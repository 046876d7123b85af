"""Reconciliation, duplicate and referential integrity checks on the input tables."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    count,
    count_distinct,
    expr,
    sha2,
    struct,
    to_json,
)

from hellometer.functions.calendar import truncate_to_day
from hellometer.operators.entries import explode_entries
from hellometer.operators.filters import filter_event_range, explode_labels
from hellometer.reports.usage import CONFIG_COLUMNS

COMPARED_ROWS_PER_TASK = 500_000


def reconcile_flat_with_nested(
    batches: DataFrame, handshakes: DataFrame, since: date
) -> DataFrame:
    """Count matched, missing and extra handshakes per day in the flat warehouse table versus the nested source.

    Identical handshakes are compared by occurrence count. Grouping the union of both sides, instead of joining
    them, makes the comparison null-safe and avoids fan-out on duplicates.

    Most handshakes on each side are unique, so map-side aggregation would hold a whole input split in memory for
    little benefit. The rows are repartitioned first instead, with the partition count based on the row count.
    """
    key_columns = ["ts", *CONFIG_COLUMNS, "a"]
    batches = filter_event_range(batches, since)
    handshakes = filter_event_range(handshakes, since)
    source_df = explode_entries(batches).selectExpr(*key_columns, "true AS in_source")
    warehouse_df = handshakes.selectExpr(*key_columns, "false AS in_source")
    row_count = (
        explode_entries(batches, ["d"])
        .select("ts")
        .union(handshakes.select("ts"))
        .count()
    )
    num_partitions = max(
        ceil(row_count / COMPARED_ROWS_PER_TASK),
        batches.sparkSession.sparkContext.defaultParallelism,
    )
    key_counts_df = (
        source_df.union(warehouse_df)
        .repartition(num_partitions, *key_columns)
        .groupBy(*key_columns)
        .agg(
            expr("count_if(in_source) AS sent"),
            expr("count_if(NOT in_source) AS stored"),
        )
    )
    return key_counts_df.groupBy(truncate_to_day().alias("usage_date")).agg(
        expr("sum(sent) AS source_rows"),
        expr("sum(stored) AS warehouse_rows"),
        expr("sum(least(sent, stored)) AS matched_rows"),
        expr("sum(greatest(sent - stored, 0)) AS missing_rows"),
        expr("sum(greatest(stored - sent, 0)) AS extra_rows"),
        expr("count(DISTINCT if(sent != stored, gid, NULL)) AS affected_projects"),
    )


def count_resent_batches(batches: DataFrame) -> DataFrame:
    """Count duplicate batches (same content, different ID) and the connections they add, per day.

    Batches are compared by SHA-256 digest to avoid shuffling their large entry arrays.
    """
    batch_counts_df = (
        filter_event_range(batches)
        .withColumn("size", expr("coalesce(array_size(entries), 0)"))
        .groupBy("ts", "gid", "size", sha2(to_json(struct("sv", "entries")), 256))
        .count()
    )
    return batch_counts_df.groupBy(truncate_to_day().alias("usage_date")).agg(
        expr("sum(count) AS batches"),
        expr("sum(count - 1) AS resent_batches"),
        expr("sum(count * size) AS handshakes"),
        expr("sum((count - 1) * size) AS resent_handshakes"),
        expr("count(DISTINCT if(count > 1, gid, NULL)) AS affected_projects"),
    )


def find_account_problems(
    handshakes: DataFrame, projects: DataFrame, billing: DataFrame
) -> DataFrame:
    """Find IDs that the free-versus-paid reports drop or double-count, with each ``problem`` and its row count."""
    return _find_project_problems(handshakes, projects).union(
        _find_billed_without_project(billing, projects)
    )


def _find_project_problems(handshakes: DataFrame, projects: DataFrame) -> DataFrame:
    active_df = (
        handshakes.filter("gid IS NOT NULL")
        .groupBy("gid")
        .agg(count("*").alias("affected_rows"))
    )
    project_summary_df = projects.groupBy("gid").agg(
        count_distinct("org_id").alias("owners"),
        bool_or("internal").alias("ever_internal"),
        bool_and("internal").alias("always_internal"),
    )
    problem_conditions = {
        "unknown_project": expr("owners IS NULL"),
        "no_organisation": expr("owners = 0"),
        "several_organisations": expr("owners > 1"),
        "no_flag": expr("owners IS NOT NULL AND ever_internal IS NULL"),
        "conflicting_flags": expr("ever_internal AND NOT always_internal"),
    }
    problems_df = explode_labels(
        active_df.join(project_summary_df, "gid", "left"), "problem", problem_conditions
    )
    return problems_df.selectExpr("problem", "gid AS id", "affected_rows")


def _find_billed_without_project(billing: DataFrame, projects: DataFrame) -> DataFrame:
    billed_orgs_df = (
        billing.filter("org_id IS NOT NULL")
        .groupBy("org_id")
        .agg(count("*").alias("affected_rows"))
    )
    unmatched_df = billed_orgs_df.join(
        projects.select("org_id").distinct(), "org_id", "left_anti"
    )
    return unmatched_df.selectExpr(
        "'billed_without_project' AS problem", "org_id AS id", "affected_rows"
    )
