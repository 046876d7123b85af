"""Growth, retention and transitions across driver families, and volume anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    date_add,
    datediff,
    desc,
    expr,
    lag,
    lead,
    least,
    lit,
    rank,
    try_divide,
    when,
)

from hellometer.functions.calendar import (
    truncate_to_day,
    count_distinct_days,
    truncate_to_month,
)
from hellometer.operators.aggregates import (
    get_distinct_keys,
    top_by_weight,
    compute_project_shares,
)
from hellometer.operators.enrich import with_driver_family
from hellometer.operators.filters import filter_event_range, filter_known_drivers
from hellometer.operators.timeseries import global_window_aggregate, zero_fill
from hellometer.periods import add_days
from hellometer.sources.catalog import Catalog


def compute_share_and_growth(activity: DataFrame) -> DataFrame:
    """Compute each family's project count, share, month-over-month growth and rank for every month in the data."""
    monthly_shares = compute_project_shares(
        with_driver_family(activity).withColumn("month", truncate_to_month()),
        ["month"],
        "family",
    )
    first_month = global_window_aggregate(F.min("month"))
    last_month = global_window_aggregate(F.max("month"))
    series = zero_fill(
        monthly_shares,
        ["family"],
        "month",
        ["projects", "share"],
        "month",
        first_month,
        last_month,
    )
    month_window = Window.partitionBy("month")
    previous_projects = lag("projects").over(
        Window.partitionBy("family").orderBy("month")
    )
    return series.select(
        "month",
        "family",
        "projects",
        when(F.max("projects").over(month_window) > 0, col("share")).alias("share"),
        try_divide(col("projects") - previous_projects, previous_projects).alias(
            "growth"
        ),
        rank().over(month_window.orderBy(desc("projects"))).alias("rank"),
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute monthly retention per family, with projects grouped into cohorts by their first month of use."""
    active_months = get_distinct_keys(
        with_driver_family(activity),
        ["family", "gid", truncate_to_month().alias("month")],
    )
    cohort_keys = ["family", "cohort_month"]
    active_counts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("family", "gid"))
        )
        .groupBy(*cohort_keys, "month")
        .agg(count("*").alias("active_projects"))
    )
    series = zero_fill(
        active_counts,
        cohort_keys,
        "month",
        ["active_projects"],
        "month",
        last=global_window_aggregate(F.max("month")),
    )
    with_cohort_size = series.withColumn(
        "cohort_projects",
        F.max("active_projects").over(Window.partitionBy(*cohort_keys)),
    )
    return with_cohort_size.selectExpr(
        *cohort_keys,
        "int(months_between(month, cohort_month)) AS months_since",
        "cohort_projects",
        "active_projects",
        "active_projects / cohort_projects AS retention",
    )


def count_rolling_projects(
    activity: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact distinct project counts per family and day over trailing windows of ``window_sizes`` days.

    Each active day adds +1 for a project, followed by -1 when the window expires or the project is next active.
    Cumulative sums of these deltas give the counts without exploding each project into every window it is in.
    """
    active_days = get_distinct_keys(
        with_driver_family(activity), ["family", "gid", truncate_to_day().alias("day")]
    )
    gap_days = datediff(
        lead("day").over(Window.partitionBy("family", "gid").orderBy("day")), "day"
    )
    intervals = (
        active_days.withColumn("pause", least(gap_days, lit(max(window_sizes))))
        .groupBy("family", "day", "pause")
        .agg(count("*").alias("projects"))
    )

    exit_offsets = {
        f"projects_{size}d": f"least(pause, {size})" for size in window_sizes
    }
    boundaries = intervals.selectExpr(
        "*",
        f"explode(array_distinct(array(0, {', '.join(exit_offsets.values())}))) AS after",
    )
    deltas = boundaries.groupBy(
        "family", date_add("day", "after").alias("usage_date")
    ).agg(
        F.max("day").alias("day"),
        *(
            expr(
                f"sum(CASE after WHEN 0 THEN projects WHEN {exit_offset} THEN -projects ELSE 0 END) AS {name}"
            )
            for name, exit_offset in exit_offsets.items()
        ),
    )
    deltas_in_range = deltas.withColumn(
        "last_day", global_window_aggregate(F.max("day"))
    ).filter("usage_date <= last_day")
    series = zero_fill(
        deltas_in_range,
        ["family"],
        "usage_date",
        list(exit_offsets),
        last=col("last_day"),
    )
    cumulative_window = Window.partitionBy("family").orderBy("usage_date")
    return series.select(
        "family",
        "usage_date",
        *(F.sum(name).over(cumulative_window).alias(name) for name in exit_offsets),
    )


def compute_monthly_transitions(activity: DataFrame, column: str) -> DataFrame:
    """Return each project's ``main`` value of ``column`` per month, and the prior calendar month's as ``previous``.

    The main value is the one used on the most days. ``previous`` is null if the prior month had no activity.
    """
    days_used = activity.groupBy("gid", truncate_to_month().alias("month"), column).agg(
        count_distinct_days().alias("days")
    )
    # Each project now has at most (months x drivers) rows, so one shuffle on gid serves the aggregation and window.
    main_values = (
        days_used.repartition("gid")
        .groupBy("gid", "month")
        .agg(top_by_weight(column, "days").alias("main"))
    )
    project_window = Window.partitionBy("gid").orderBy("month")
    is_consecutive = lag("month").over(project_window) == add_months("month", -1)
    return main_values.withColumn(
        "previous", when(is_consecutive, lag("main").over(project_window))
    )


def count_family_transitions(activity: DataFrame) -> DataFrame:
    """Count projects per month by previous and current main family, with each pair's share of its ``from_family``."""
    transitions = compute_monthly_transitions(
        with_driver_family(activity), "family"
    ).filter("previous IS NOT NULL")
    family_pairs = transitions.selectExpr(
        "month", "previous AS from_family", "main AS to_family"
    )
    counts = family_pairs.groupBy(*family_pairs.columns).agg(
        count("*").alias("projects")
    )
    from_family_total = F.sum("projects").over(
        Window.partitionBy("month", "from_family")
    )
    return counts.withColumn("share", col("projects") / from_family_total)


def detect_volume_anomalies(
    handshakes: DataFrame, catalog: Catalog, as_of: date, baseline_days: int = 28
) -> DataFrame:
    """Count each known driver's handshakes per complete day and flag anomalies against a rolling baseline.

    The baseline is the mean of the preceding ``baseline_days``. A 'surge' is more than three standard deviations
    above the baseline. A 'drop' is below a quarter of a baseline of at least 10. All other days are 'normal'.
    """
    known_handshakes = filter_known_drivers(
        filter_event_range(handshakes, end=as_of), catalog
    )
    daily_counts = known_handshakes.groupBy(
        "d", truncate_to_day().alias("usage_date")
    ).agg(count("*").alias("handshakes"))
    series = zero_fill(
        daily_counts, ["d"], "usage_date", ["handshakes"], last=lit(add_days(as_of, -1))
    )
    baseline_window = (
        Window.partitionBy("d").orderBy("usage_date").rowsBetween(-baseline_days, -1)
    )
    decimal_count = col("handshakes").cast("decimal(18,0)")
    rolling_sums = series.withColumns(
        {
            "n": count("*").over(baseline_window),
            "total": F.sum(decimal_count).over(baseline_window),
            "squares": F.sum(decimal_count * decimal_count).over(baseline_window),
        }
    )
    # Use exact integer arithmetic for the flags so that rounding cannot misclassify a day right on a threshold.
    baseline_stats = rolling_sums.filter(col("n") == baseline_days).selectExpr(
        "*",
        "n * handshakes - total AS excess",
        "n * squares - total * total AS scatter",
    )
    return baseline_stats.selectExpr(
        "d",
        "usage_date",
        "handshakes",
        "double(total) / n AS baseline",
        "sqrt(double(scatter) / (n * (n - 1))) AS spread",
        """CASE WHEN excess > 0 AND (n - 1) * excess * excess > 9 * n * scatter THEN 'surge'
                WHEN total >= 10 * n AND 4 * n * handshakes < total THEN 'drop'
                ELSE 'normal' END AS flag""",
    )
