"""Connector adoption, retention and churn by project. ``events`` is the output of ``get_connector_events``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    product,
)

from hellometer.functions.calendar import truncate_to_month, truncate_to_week
from hellometer.operators.aggregates import get_distinct_keys
from hellometer.operators.filters import filter_attributable, filter_event_range
from hellometer.operators.joins import join_lookup
from hellometer.operators.timeseries import zero_fill
from hellometer.periods import add_days
from hellometer.session import materialize


def compute_growth_accounting(events: DataFrame) -> DataFrame:
    """Split each connector's weekly active projects into new, retained and returned, and count churned projects."""
    active_weeks = get_distinct_keys(
        filter_attributable(events),
        ["connector", "gid", truncate_to_week().alias("week")],
    )
    gap_days = datediff(
        "week", lag("week").over(Window.partitionBy("connector", "gid").orderBy("week"))
    )
    weekly_counts = (
        active_weeks.withColumn("pause", gap_days)
        .groupBy("connector", "week")
        .agg(
            count("*").alias("active_projects"),
            expr("count_if(pause IS NULL) AS new_projects"),
            expr("count_if(pause = 7) AS retained_projects"),
            expr("count_if(pause > 7) AS returned_projects"),
        )
    )
    series = zero_fill(
        weekly_counts, ["connector"], "week", weekly_counts.columns[2:], "week"
    )
    previous_active = lag("active_projects", 1, 0).over(
        Window.partitionBy("connector").orderBy("week")
    )
    return series.withColumn(
        "lost_projects", previous_active - col("retained_projects")
    )


def compute_survival_curves(
    events: DataFrame, as_of: date, inactivity_days: int = 30
) -> DataFrame:
    """Compute a Kaplan-Meier survival curve of project usage duration, in days, for each connector.

    A project has churned once it has been inactive for more than ``inactivity_days``; until then it is censored.
    """
    durations = (
        filter_attributable(filter_event_range(events, end=as_of))
        .groupBy("connector", "gid")
        .agg(
            expr("datediff(max(ts), min(ts)) AS duration_days"),
            expr(
                f"date(max(ts)) < DATE '{add_days(as_of, -inactivity_days)}' AS has_ended"
            ),
        )
    )
    counts = durations.groupBy("connector", "duration_days").agg(
        expr("count_if(has_ended) AS ended"),
        expr("count_if(NOT has_ended) AS censored"),
    )
    connector_window = Window.partitionBy("connector")
    at_risk = expr("sum(ended + censored)").over(
        connector_window.orderBy(desc("duration_days"))
    )
    survival = product(expr("1 - ended / at_risk")).over(
        connector_window.orderBy("duration_days")
    )
    return counts.withColumn("at_risk", at_risk).select(
        "connector",
        "duration_days",
        "at_risk",
        "ended",
        "censored",
        survival.alias("survival"),
    )


def compute_role_upgrade_funnel(events: DataFrame) -> DataFrame:
    """Compute the funnel from the generic Kafka connector (no role) to a sink or source role, by entry month.

    A project counts as upgraded once it reports a role after entering the funnel, and as completed if it has
    no events without a role after that.
    """
    kafka_events = filter_attributable(events.filter("connector = 'kafka'")).selectExpr(
        "gid",
        "ts",
        "CASE WHEN d LIKE '%|sink' THEN 'sink' WHEN d LIKE '%|source' THEN 'source' END AS role",
    )
    entries = (
        kafka_events.filter("role IS NULL")
        .groupBy("gid")
        .agg(F.min("ts").alias("entry"), F.max("ts").alias("last_generic"))
    )
    entries = materialize(entries, "kafka-entries")
    upgrades = (
        join_lookup(kafka_events.filter("role IS NOT NULL"), entries, "gid")
        .filter("ts > entry")
        .groupBy("gid")
        .agg(
            F.min("ts").alias("upgrade"),
            expr("bool_or(role = 'sink') AND bool_or(role = 'source') AS dual"),
        )
    )
    return (
        entries.join(upgrades, "gid", "left")
        .groupBy(truncate_to_month("entry").alias("entry_month"))
        .agg(
            count("*").alias("entered"),
            count("upgrade").alias("upgraded"),
            count_if("dual").alias("both_roles"),
            expr("count_if(last_generic <= upgrade) AS completed"),
            expr("avg(datediff(upgrade, entry)) AS mean_days"),
        )
    )
