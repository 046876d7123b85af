"""Revenue attribution, retention and concentration, and how revenue relates to product usage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, nth_value, try_divide

from hellometer.functions.calendar import count_distinct_days, truncate_to_month
from hellometer.operators import accounts
from hellometer.operators.aggregates import get_distinct_keys
from hellometer.operators.enrich import with_driver_family
from hellometer.operators.filters import filter_event_range
from hellometer.operators.joins import join_lookup
from hellometer.operators.ranking import with_running_totals
from hellometer.operators.timeseries import zero_fill
from hellometer.periods import add_days, get_month_start, list_months
from hellometer.session import materialize
from hellometer.session import create_literal_df


def count_paid_and_free_orgs_by_family(
    activity: DataFrame, projects: DataFrame, billing: DataFrame, start: date, end: date
) -> DataFrame:
    """Count paying and free organisations per driver family for each month in ``[start, end)``."""
    family_activity = with_driver_family(filter_event_range(activity, start, end))
    active_projects = get_distinct_keys(
        family_activity, [truncate_to_month().alias("month"), "family", "gid"]
    )
    active_orgs = get_distinct_keys(
        accounts.join_project_orgs(active_projects, projects),
        ["month", "family", "org_id"],
    )
    return (
        accounts.with_paid_flag(
            active_orgs, accounts.filter_billable_charges(billing, start, end)
        )
        .groupBy("month", "family")
        .agg(
            expr("count_if(paid) AS paid_orgs"),
            expr("count_if(NOT paid) AS free_orgs"),
            expr("count_if(paid) / count(*) AS paid_share"),
        )
    )


def attribute_revenue_to_drivers(
    activity: DataFrame, projects: DataFrame, billing: DataFrame
) -> DataFrame:
    """Allocate each organisation's monthly revenue to drivers, weighted by active project days.

    Revenue from organisations with no activity that month is reported with a null ``d``.
    """
    project_days = activity.groupBy(truncate_to_month().alias("month"), "d", "gid").agg(
        count_distinct_days().alias("days")
    )
    weights = (
        accounts.join_project_orgs(project_days, projects)
        .groupBy("org_id", "month", "d")
        .agg(F.sum("days").alias("days"))
        .withColumn(
            "portion",
            col("days") / F.sum("days").over(Window.partitionBy("org_id", "month")),
        )
    )
    return (
        accounts.compute_monthly_revenue(accounts.filter_billable_charges(billing))
        .join(weights, ["org_id", "month"], "left")
        .groupBy("month", "d")
        .agg(
            count("*").alias("organisations"),
            expr("sum(revenue * coalesce(portion, 1)) AS attributed_revenue"),
            _sum_money_if("revenue").alias("touched_revenue"),
        )
    )


def compute_revenue_bridge(billing: DataFrame, start: date, end: date) -> DataFrame:
    """Break down the month-over-month revenue change for each month in ``[start, end)``.

    closing = opening + started + returned + expansion - contraction - churned.
    """
    monthly_revenue = accounts.compute_monthly_revenue(
        accounts.filter_billable_charges(billing, end=end)
    )
    # Emit each amount as this month's closing and next month's opening revenue, so the churn month also gets a row.
    stacked_revenue = monthly_revenue.withColumn(
        "first_month", F.min("month").over(Window.partitionBy("org_id"))
    ).selectExpr(
        "org_id",
        "first_month",
        "stack(2, month, NULL, revenue, add_months(month, 1), revenue, NULL) AS (month, before, now)",
    )
    changes = (
        stacked_revenue.filter(f"month >= DATE '{start}' AND month < DATE '{end}'")
        .groupBy("org_id", "first_month", "month")
        .agg(F.max("before").alias("before"), F.max("now").alias("now"))
    )
    month_spine = create_literal_df(
        billing.sparkSession,
        [[month] for month in list_months(start, end)],
        "month date",
    )
    return (
        changes.unionByName(month_spine, allowMissingColumns=True)
        .groupBy("month")
        .agg(
            _sum_money_if("before").alias("opening"),
            _sum_money_if("now", "month = first_month").alias("started"),
            _sum_money_if("now", "month > first_month AND before IS NULL").alias(
                "returned"
            ),
            _sum_money_if("now - before", "now > before").alias("expansion"),
            _sum_money_if("before - now", "now < before").alias("contraction"),
            _sum_money_if("before", "now IS NULL").alias("churned"),
            _sum_money_if("now").alias("closing"),
            expr("count(before) FILTER (WHERE now IS NULL) AS churned_orgs"),
        )
    )


def compute_cohort_revenue(billing: DataFrame, end: date) -> DataFrame:
    """Compute revenue per cohort (month of first payment) for each full month before ``end``.

    ``net_retention`` uses the cohort's second month as its baseline, because the first is only partially billed.
    """
    monthly_revenue = accounts.compute_monthly_revenue(
        accounts.filter_billable_charges(billing, end=end)
    )
    cohort_revenue = (
        monthly_revenue.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("org_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("paying_orgs"), _sum_money_if("revenue").alias("revenue"))
    )
    last_month = lit(get_month_start(end, -1))
    series = zero_fill(
        cohort_revenue,
        ["cohort_month"],
        "month",
        ["paying_orgs", "revenue"],
        "month",
        last=last_month,
    )
    baseline_revenue = nth_value("revenue", 2).over(
        Window.partitionBy("cohort_month").orderBy("month")
    )
    return series.withColumn(
        "net_retention", try_divide(col("revenue").cast("double"), baseline_revenue)
    )


def compute_revenue_concentration(
    billing: DataFrame, core_percent: int = 80
) -> DataFrame:
    """Rank all paying organisations by monthly revenue and compute their cumulative revenue share.

    ``core`` flags the top organisations needed to reach ``core_percent`` of the month's total.
    """
    ranked = with_running_totals(
        accounts.compute_monthly_revenue(accounts.filter_billable_charges(billing)),
        ["month"],
        [desc("revenue"), "org_id"],
        {"rank": lit(1), "carried": col("revenue")},
    )
    return ranked.selectExpr(
        "month",
        "org_id",
        "revenue",
        "rank",
        "double(carried) / double(carried_total) AS cumulative_share",
        f"100 * (carried - revenue) < {core_percent} * carried_total AS core",
    )


def compare_revenue_around_adoption(
    connector_events: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    start: date,
    end: date,
    days: int = 30,
) -> DataFrame:
    """Compare each organisation's revenue in the ``days`` before and after it first used a connector.

    The adoption date belongs to the "after" window. ``[start, end)`` is the period covered by the billing data;
    adoptions whose windows extend beyond it are excluded.
    """
    adoptions = accounts.get_first_adoptions(
        connector_events, projects, ["connector"]
    ).filter(col("adoption_date").between(add_days(start, days), add_days(end, -days)))
    day_offset = "datediff(usage_date, adoption_date)"
    adoptions = materialize(adoptions, "adoptions")
    charges = join_lookup(
        accounts.filter_billable_charges(billing, start, end),
        adoptions,
        "org_id",
        spread_by="usage_date",
    )
    window_totals = (
        charges.filter(f"{day_offset} BETWEEN {-days} AND {days - 1}")
        .unionByName(adoptions, allowMissingColumns=True)
        .groupBy("connector", "org_id", "adoption_date")
        .agg(
            _sum_money_if("revenue", f"{day_offset} BETWEEN {-days} AND -1").alias(
                "revenue_before"
            ),
            _sum_money_if("revenue", f"{day_offset} BETWEEN 0 AND {days - 1}").alias(
                "revenue_after"
            ),
        )
    )
    return window_totals.selectExpr(
        "*", "try_divide(double(revenue_after), double(revenue_before)) AS ratio"
    )


def _sum_money_if(amount: str, condition: str = "true") -> Column:
    return expr(
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS {accounts.MONEY_TYPE})"
    )
