"""Forecasts of revenue per organisation and of weekly project counts per driver family."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from hellometer.functions.calendar import truncate_to_month, truncate_to_week
from hellometer.models import training
from hellometer.operators import accounts
from hellometer.operators.enrich import with_driver_family
from hellometer.operators.filters import filter_event_range
from hellometer.operators.timeseries import zero_fill
from hellometer.periods import add_days, get_month_start, week_start
from hellometer.session import collect_bounded, materialize

INACTIVITY_DAYS = 14

# Huber loss threshold for daily revenue residuals: the loss is quadratic up to this value and linear beyond it.
_HUBER_DELTA = 0.05
_IRLS_ITERATIONS = 10
_MONTHS_IN_CALENDAR = 12 * 10_000

# Aggregates over the billed days of the month before and the month after a cutoff; rates are per day.
_BILLING_AGGREGATES = {
    "last_month": f"CAST(sum(if(age > 0, revenue, 0)) AS {accounts.MONEY_TYPE})",
    "next_month": f"CAST(sum(if(age <= 0, revenue, 0)) AS {accounts.MONEY_TYPE})",
    **{f"day_{age}": f"sum(if(age = {age}, double(revenue), 0))" for age in (1, 2, 3)},
    "week_rate": "sum(if(age BETWEEN 1 AND 7, double(revenue), 0)) / 7",
    "month_rate": "sum(if(age BETWEEN 1 AND 28, double(revenue), 0)) / 28",
}
_CORRECTION_FEATURES = {
    "level": "run_rate",
    "level_if_quiet": "if(connected, 0, run_rate)",
    "last_day_gap": "day_1 - run_rate",
    "week_gap": "week_rate - run_rate",
    "month_gap": "month_rate - run_rate",
}


def forecast_revenue(
    billing: DataFrame, handshakes: DataFrame, projects: DataFrame, cutoff: date
) -> DataFrame:
    """Return ``last_month``, ``next_month`` and ``forecast`` per organisation that paid in the month before the cutoff.

    The baseline is the run rate, the median of the last three days, which responds quickly to a resize but is
    robust to a one-off charge. A Huber regression trained on all earlier months corrects it for growth,
    reversion to longer-term averages and projects that have stopped connecting.
    """
    billed_months = (
        accounts.filter_billable_charges(billing, end=cutoff)
        .select(truncate_to_month("usage_date"))
        .distinct()
    )
    months = collect_bounded(
        billed_months, _MONTHS_IN_CALENDAR, "the list of billed months"
    )
    cutoffs = sorted({cutoff, *(get_month_start(month, 1) for (month,) in months)})
    examples = materialize(
        _build_revenue_examples(billing, handshakes, projects, cutoffs),
        "revenue-examples",
    )
    train_df = examples.filter(col("cutoff") < cutoff).withColumn(
        "label", F.expr("double(next_month) / days - run_rate")
    )
    forecast = f"round(greatest(run_rate + {_fit_huber(train_df, list(_CORRECTION_FEATURES))}, 0) * days, 2) AS forecast"
    return examples.filter(col("cutoff") == cutoff).selectExpr(
        "org_id", "last_month", "next_month", forecast
    )


def _fit_huber(examples: DataFrame, features: list[str]) -> str:
    """Fit a Huber regression of ``label`` and return the prediction as a SQL expression.

    Uses iteratively reweighted least squares with one aggregation per iteration. A small ridge penalty shrinks
    the coefficients towards 0, which keeps the fit well defined with few or no examples.
    """
    formula = "0D"
    for _ in range(_IRLS_ITERATIONS):
        weighted = examples.withColumn(
            "weight", F.expr(f"1 / greatest(abs(label - {formula}), {_HUBER_DELTA})")
        )
        sums = [
            f"coalesce(sum(weight * {left} * {right}), 0)"
            for left in features
            for right in (*features, "label")
        ]
        moments = np.reshape(weighted.selectExpr(*sums).first(), (len(features), -1))
        coefficients = np.linalg.lstsq(
            moments[:, :-1] + np.eye(len(features)), moments[:, -1], rcond=None
        )[0]
        formula = f"({' + '.join(f'{value:.6e} * {name}' for value, name in zip(coefficients, features))})"
    return formula


def _build_revenue_examples(
    billing: DataFrame, handshakes: DataFrame, projects: DataFrame, cutoffs: list[date]
) -> DataFrame:
    charges = accounts.filter_billable_charges(
        billing, get_month_start(min(cutoffs), -1), get_month_start(max(cutoffs), 1)
    )
    billed_days = charges.groupBy("org_id", col("usage_date").alias("day")).agg(
        F.sum("revenue").alias("revenue")
    )
    in_adjacent_months = "day >= add_months(cutoff, -1) AND day < add_months(cutoff, 1)"
    billing_stats = training.aggregate_at_cutoffs(
        billed_days, "org_id", cutoffs, _BILLING_AGGREGATES, in_adjacent_months
    )

    recent_handshakes = filter_event_range(
        handshakes, add_days(min(cutoffs), -INACTIVITY_DAYS)
    )
    active_days = accounts.join_project_orgs(
        training.project_days(recent_handshakes, max(cutoffs)), projects
    )
    is_recent = f"age BETWEEN 1 AND {INACTIVITY_DAYS}"
    active_orgs = training.aggregate_at_cutoffs(
        active_days, "org_id", cutoffs, {"connected": "true"}, is_recent
    )
    return (
        billing_stats.filter("last_month > 0")
        .join(active_orgs, ["org_id", "cutoff"], "left")
        .selectExpr(
            "*",
            "sort_array(array(day_1, day_2, day_3))[1] AS run_rate",
            "day(last_day(cutoff)) AS days",
        )
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in _CORRECTION_FEATURES.items())
        )
    )


def forecast_adoption(
    activity: DataFrame,
    first_week: date,
    weeks: int = 4,
    history_weeks: int = 12,
    damping: float = 0.9,
) -> DataFrame:
    """Return each family's actual and predicted project counts for ``weeks`` weeks starting at ``first_week``.

    The forecast extrapolates a least-squares trend fitted only to the preceding ``history_weeks``. The slope
    decays by a factor of ``damping`` each week, since growth is rarely sustained.
    """
    weekly_counts = (
        with_driver_family(
            filter_event_range(activity, end=week_start(first_week, weeks))
        )
        .groupBy("family", truncate_to_week().alias("week"))
        .agg(count_distinct("gid").alias("projects"))
    )
    series = zero_fill(
        weekly_counts,
        ["family"],
        "week",
        ["projects"],
        "week",
        last=lit(week_start(first_week, weeks - 1)),
    )
    # Step 0 is the last week of the training window.
    indexed_series = series.selectExpr(
        "*", f"datediff(week, DATE '{week_start(first_week, -1)}') DIV 7 AS step"
    )
    regr_args = f"projects, if(step BETWEEN {1 - history_weeks} AND 0, step, NULL)"
    trends = indexed_series.selectExpr(
        "*",
        f"coalesce(regr_slope({regr_args}) OVER (PARTITION BY family), 0) AS slope",
        f"regr_avgx({regr_args}) OVER (PARTITION BY family) AS mean_step",
        f"regr_avgy({regr_args}) OVER (PARTITION BY family) AS mean_projects",
    )
    damped_steps = f"aggregate(sequence(1, step), 0D, (total, ahead) -> total + pow({damping}, ahead))"
    return trends.filter("step > 0 AND mean_projects IS NOT NULL").selectExpr(
        "family",
        "week",
        "projects AS actual_projects",
        f"round(greatest(mean_projects + slope * ({damped_steps} - mean_step), 0), 3) AS predicted_projects",
    )
