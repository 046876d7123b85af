"""Project and cluster usage reports for the Spark, Kafka and BI connectors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, month, year

from hellometer.functions.calendar import (
    truncate_to_day,
    truncate_to_month,
    truncate_to_week,
)
from hellometer.operators import filters
from hellometer.operators.aggregates import count_distinct_if, count_distinct_projects
from hellometer.periods import get_month_start
from hellometer.sources.catalog import Catalog

# The month the Kafka connector started reporting its role (sink or source).
KAFKA_ROLES_SINCE = date(2020, 6, 1)


def compact_connector_events(handshakes: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep only the first and last connector event per project, driver, event date and arrival date.

    The reports below only count projects, take min/max timestamps and filter on day boundaries, so they give the
    same results on this much smaller input and can share a single scan of the handshakes.
    """
    group_keys = ["connector", "gid", "d", "processed_date"]
    events = filters.get_connector_events(
        filters.filter_event_range(handshakes), catalog
    )
    daily_bounds_df = events.groupBy(*group_keys, truncate_to_day()).agg(
        expr("array_distinct(array(min(ts), max(ts))) AS ends")
    )
    return daily_bounds_df.selectExpr(*group_keys, "explode(ends) AS ts")


def label_first_seen(events: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Return each project's first handshake ``ts`` and ``status`` per connector and recent full month.

    A handshake counts towards its month only if it arrived within the reporting period, but the first-ever use is
    computed over all handshakes.
    """
    start = get_month_start(as_of, -months)
    end = get_month_start(as_of)
    monthly_df = (
        filters.filter_attributable(events)
        .groupBy("connector", "gid", truncate_to_month().alias("month"))
        .agg(
            F.min("ts").alias("earliest"),
            expr(
                f"min(ts) FILTER (WHERE processed_date BETWEEN '{start}' AND '{end}') AS ts"
            ),
        )
    )
    first_use_df = monthly_df.withColumn(
        "first_use", F.min("earliest").over(Window.partitionBy("connector", "gid"))
    )
    labeled_df = with_status(
        filters.filter_last_full_months(first_use_df, as_of, months)
    )
    return labeled_df.select("connector", "gid", "month", "ts", "status")


def with_status(project_months: DataFrame) -> DataFrame:
    """Add a ``status`` column: 'existing' if the month's first ``ts`` is after ``first_use``, otherwise 'new'."""
    return project_months.withColumn(
        "status", expr("if(ts > first_use, 'existing', 'new')")
    )


def count_projects_by_status(labeled_df: DataFrame) -> DataFrame:
    """Count new, existing and total projects per connector and month, with the month's earliest ``ts``."""
    return labeled_df.groupBy(
        "connector", year("ts").alias("year"), month("ts").alias("month")
    ).agg(
        expr("count_if(status = 'new') AS new_projects"),
        expr("count_if(status = 'existing') AS existing_projects"),
        count("*").alias("count_projects"),
        F.min("ts").alias("ts"),
    )


def new_vs_existing(events: DataFrame, as_of: date, months: int = 6) -> DataFrame:
    """Count new and existing projects per connector in the last full months. Requires the full event history."""
    return count_projects_by_status(label_first_seen(events, as_of, months))


def count_weekly_projects(events: DataFrame) -> DataFrame:
    """Count distinct projects (``groups_count``) per connector and week, with the week's min and max ``ts``."""
    return count_distinct_projects(
        events,
        ["connector", truncate_to_week().cast("timestamp").alias("week")],
        "groups_count",
    )


def weekly_active_projects(events: DataFrame, as_of: date, weeks: int = 8) -> DataFrame:
    """Apply ``count_weekly_projects`` to the last ``weeks`` full weeks and the current week."""
    return count_weekly_projects(filters.filter_recent_weeks(events, as_of, weeks))


def kafka_sink_source_monthly(
    events: DataFrame, since: date = KAFKA_ROLES_SINCE
) -> DataFrame:
    """Count distinct projects per month and Kafka driver name, which ends with the connector's role if reported."""
    kafka_df = filters.filter_arrival_range(
        filters.filter_event_range(events.filter("connector = 'kafka'"), since), since
    )
    group_keys = [
        col("d").alias("driver_name"),
        year("ts").alias("year"),
        month("ts").alias("month"),
    ]
    return count_distinct_projects(kafka_df, group_keys, "count_groups")


def bic_active_clusters(clusters: DataFrame, as_of: date, weeks: int = 8) -> DataFrame:
    """Count clusters with the BI connector enabled per recent week and instance size, including zero counts.

    ``week`` is the source's week number and ``date`` is the Monday of the snapshot's week, even if they disagree.
    """
    return count_distinct_if(
        filters.filter_recent_weeks(clusters, as_of, weeks, "date"),
        [
            "week",
            truncate_to_week("date").cast("timestamp").alias("date"),
            "instance_size",
        ],
        "cluster_id",
        {"clusters_with_bi_connector": col("bi_connector")},
    )
