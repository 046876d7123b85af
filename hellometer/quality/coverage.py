"""Measure the data lost to the monthly load's cutoffs and filters, and profile field completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, length

from hellometer.functions.calendar import arrival, truncate_to_month
from hellometer.functions.clients import FINGERPRINT_MODES, match_fingerprint
from hellometer.operators.aggregates import get_distinct_keys
from hellometer.operators.filters import filter_customer_handshakes, filter_event_range
from hellometer.reports.usage import CONFIG_COLUMNS
from hellometer.sources.catalog import Catalog

PROFILED_FIELDS = ("gid", "sv", "dv", "os", "osa", "osv", "a", "p")


def measure_late_arrival_loss(handshakes: DataFrame) -> DataFrame:
    """Count rows by arrival status, and projects with no on-time rows, per month and driver."""
    arrival_statuses = ("timely", "late", "early", "undated")
    labeled_df = filter_event_range(handshakes).withColumns(
        {"month": truncate_to_month(), "arrival": arrival()}
    )
    # Separate grouping sets for projects and arrival dates produce far fewer rows than grouping by both.
    project_keys = ["month", "d", "gid"]
    arrival_keys = ["month", "d", "processed_date", "arrival"]
    counts_df = labeled_df.groupingSets(
        [project_keys, arrival_keys], "gid", *arrival_keys
    ).agg(count("*").alias("handshakes"), expr("bool_or(arrival = 'timely') AS loaded"))
    return counts_df.groupBy("month", "d").agg(
        *(
            expr(f"sum(if(arrival = '{status}', handshakes, 0)) AS {status}_rows")
            for status in arrival_statuses
        ),
        count("gid").alias("projects"),
        expr("count(gid) FILTER (WHERE NOT loaded) AS lost_projects"),
        F.max("processed_date").alias("last_arrival"),
    )


def compute_coverage_by_wait_days(activity: DataFrame) -> DataFrame:
    """Count the handshakes and projects each monthly load would include if delayed by ``wait_days``.

    0 is the current cutoff, and each longer delay that adds data gets a row. Shares are relative to all data
    received so far. Rows with an invalid or too early ``processed_date`` are excluded, as no delay would load them.
    """
    dated_df = activity.filter(r"processed_date RLIKE r'\A\d{4}-\d\d-\d\d\z'")
    arrivals_df = dated_df.selectExpr(
        "gid",
        "trunc(ts, 'month') AS month",
        "try_cast(processed_date AS date) AS arrived",
    )
    wait_counts_df = (
        arrivals_df.filter("arrived >= month")
        .groupBy(
            "month",
            "gid",
            expr("greatest(datediff(arrived, add_months(month, 1)), 0) AS wait_days"),
        )
        .count()
    )
    increments_df = (
        wait_counts_df.withColumn(
            "first_wait", F.min("wait_days").over(Window.partitionBy("month", "gid"))
        )
        .groupBy("month", "wait_days")
        .agg(
            F.sum("count").alias("handshakes"),
            expr("count_if(wait_days = first_wait) AS projects"),
        )
    )
    month_window = Window.partitionBy("month")
    running_totals = {
        name: F.sum(name).over(month_window.orderBy("wait_days"))
        for name in ("handshakes", "projects")
    }
    shares = {
        f"share_of_{name}": col(name) / F.max(name).over(month_window)
        for name in running_totals
    }
    return increments_df.withColumns(running_totals).withColumns(shares)


def measure_fingerprint_impact(handshakes: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the distinct customer handshakes and projects that each fingerprint mode keeps and removes."""
    distinct_df = get_distinct_keys(
        filter_customer_handshakes(handshakes, catalog), ["ts", *CONFIG_COLUMNS]
    )
    project_counts_df = distinct_df.groupBy(
        truncate_to_month().alias("month"), "d", "gid"
    ).agg(
        count("*").alias("total"),
        *(count_if(match_fingerprint(mode)).alias(mode) for mode in FINGERPRINT_MODES),
    )
    unpivoted_df = project_counts_df.unpivot(
        ["month", "d", "gid", "total"], list(FINGERPRINT_MODES), "mode", "removed"
    )
    return unpivoted_df.groupBy("mode", "month", "d").agg(
        expr("sum(total - removed) AS kept_rows"),
        expr("sum(removed) AS removed_rows"),
        expr("count(gid) FILTER (WHERE removed < total) AS kept_projects"),
        expr("count(gid) FILTER (WHERE removed = total) AS lost_projects"),
    )


def profile_fields(handshakes: DataFrame) -> DataFrame:
    """Compute each field's null, blank and distinct counts and maximum length per month and driver."""
    # Duplicate rows are common, so pre-aggregate before the unpivot expands each row into eight.
    row_counts_df = handshakes.groupBy(
        truncate_to_month().alias("month"), "d", *PROFILED_FIELDS
    ).count()
    value_counts_df = (
        row_counts_df.unpivot(
            ["month", "d", "count"], list(PROFILED_FIELDS), "field", "value"
        )
        .groupBy("month", "d", "field", "value")
        .agg(F.sum("count").alias("copies"))
    )
    return value_counts_df.groupBy("month", "d", "field").agg(
        F.sum("copies").alias("handshakes"),
        expr("sum(if(value IS NULL, copies, 0)) AS null_rows"),
        expr("sum(if(trim(value) = '', copies, 0)) AS blank_rows"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
    )
