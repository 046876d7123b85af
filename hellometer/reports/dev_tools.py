"""Developer tool usage by paid and free organisations, and the revenue metrics used to classify them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr

from hellometer.functions.calendar import truncate_to_month
from hellometer.operators import accounts
from hellometer.operators.aggregates import get_distinct_keys
from hellometer.operators.filters import filter_monthly_load_windows
from hellometer.operators.timeseries import (
    expand_date_range,
    fill_gaps,
    with_rolling_sums,
)
from hellometer.periods import get_month_start, list_months
from hellometer.session import create_literal_df
from hellometer.sources.catalog import DEV_TOOLS, Catalog


def trailing_revenue(billing: DataFrame, month: date) -> DataFrame:
    """Compute daily and trailing 30-day revenue per organisation and category from the start of ``month``.

    Every organisation and category charged since then gets one row per day through the first of the next month.
    Earlier charges count as 0. ``org_last_30_days`` is the organisation's total across categories.
    """
    series_keys = ["org_id", "category"]
    daily_df = accounts.daily_revenue(accounts.filter_billable_charges(billing, month))
    # The filter is always true, but it lets the date spine reuse the aggregation's shuffle instead of rescanning.
    charged_keys_df = get_distinct_keys(
        daily_df.filter("daily_revenue > 0"), series_keys
    )
    date_spine_df = expand_date_range(
        charged_keys_df, "usage_date", month, get_month_start(month, 1)
    )
    # Each organisation has at most 64 rows here, and partitioning by org_id lets both windows share one shuffle.
    filled_df = fill_gaps(
        date_spine_df, daily_df, [*series_keys, "usage_date"]
    ).repartition("org_id")
    trailing_df = with_rolling_sums(
        filled_df,
        series_keys,
        "usage_date",
        {"trailing_30": "daily_revenue"},
        accounts.TRAILING_DAYS,
    )
    org_day_window = Window.partitionBy("org_id", "usage_date")
    return trailing_df.select(
        *series_keys,
        "usage_date",
        "daily_revenue",
        col("trailing_30").cast(accounts.MONEY_TYPE),
        F.sum("trailing_30")
        .over(org_day_window)
        .cast(accounts.MONEY_TYPE)
        .alias("org_last_30_days"),
    )


def revenue_at_month_end(billing: DataFrame, month: date) -> DataFrame:
    """Compute each organisation's month-end ``last_30_days`` as in ``trailing_revenue``, without the daily series."""
    in_trailing_window = f"datediff(last_day(DATE '{month}'), usage_date) BETWEEN 0 AND {accounts.TRAILING_DAYS - 1}"
    trailing_total = (
        expr(f"sum(if({in_trailing_window}, revenue, 0))")
        .cast(accounts.MONEY_TYPE)
        .alias("last_30_days")
    )
    return (
        accounts.filter_billable_charges(billing, month)
        .groupBy("org_id")
        .agg(trailing_total)
    )


def attach_tool_usage(
    handshakes: DataFrame,
    projects: DataFrame,
    catalog: Catalog,
    tools: Sequence[str] = DEV_TOOLS,
) -> DataFrame:
    """Return a usage flag per tool for each ``month`` and ``org_id`` with an active customer project.

    Customer projects without an organisation are grouped under a null ``org_id``.
    """
    project_usage_df = handshakes.groupBy(
        truncate_to_month().alias("month"), "gid"
    ).agg(*(bool_or(catalog.matches(tool)).alias(tool) for tool in tools))
    customer_usage_df = project_usage_df.join(
        accounts.get_customer_projects(projects), "gid"
    )
    return customer_usage_df.groupBy("month", "org_id").agg(
        *(bool_or(tool).alias(tool) for tool in tools)
    )


def tool_free_vs_paid(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    catalog: Catalog,
    start: date,
    end: date,
    tools: Sequence[str] = DEV_TOOLS,
) -> DataFrame:
    """Count paid and free organisations among each tool's users and among all active organisations.

    Always returns one row per tool and ``report_month`` in ``[start, end)``, computed in a single scan.
    ``month`` equals the report month, or is null if no customer project used the tool.
    """
    active_orgs_df = attach_tool_usage(
        filter_monthly_load_windows(handshakes, start, end), projects, catalog, tools
    )
    flagged_orgs_df = accounts.with_paid_flag(
        active_orgs_df, accounts.filter_billable_charges(billing, start, end)
    )
    # A placeholder row per month keeps inactive months in the result. Its null org_id does not affect the counts.
    months_df = create_literal_df(
        handshakes.sparkSession,
        [[month] for month in list_months(start, end)],
        "month date",
    )
    tool_usage_df = (
        flagged_orgs_df.unionByName(months_df, allowMissingColumns=True)
        .withColumnRenamed("month", "report_month")
        .unpivot(["report_month", "org_id", "paid"], list(tools), "tool", "used")
    )
    return tool_usage_df.groupBy("tool", "report_month").agg(
        expr("if(bool_or(used), timestamp(report_month), NULL) AS month"),
        expr("count(org_id) FILTER (WHERE used AND paid) AS num_paid_orgs_tool_usage"),
        expr(
            "count(org_id) FILTER (WHERE used AND NOT paid) AS num_free_orgs_tool_usage"
        ),
        expr("count(org_id) FILTER (WHERE paid) AS num_paid_orgs_total"),
        expr("count(org_id) FILTER (WHERE NOT paid) AS num_free_orgs_total"),
    )
