"""Estimate the effect of adopting a developer tool on an organisation's revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, expr, lit

from hellometer.functions.calendar import count_distinct_days, truncate_to_month
from hellometer.operators import accounts
from hellometer.operators.filters import filter_attributable, filter_event_range
from hellometer.periods import get_month_start
from hellometer.sources.catalog import DEV_TOOLS, Catalog

Z_95 = 1.96

# Months whose revenue is compared, as offsets from the baseline month; adoption occurs at offset 1.
_MONTH_OFFSETS = {"earlier": -1, "before": 0, "after": 2}

# Bins for revenue, active project-days and growth. Growth uses steps of about 25%, clamped to [0.5x, 2x].
_MATCHING_STRATA = (
    "ceil(log(4, 1 + before))",
    "floor(log(3, days))",
    "if(prior_change IS NULL, NULL, greatest(-3, least(3, round(3 * log2((1 + before) / (1 + earlier))))))",
)


def estimate_tool_effects(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    catalog: Catalog,
    start: date,
    end: date,
) -> DataFrame:
    """Compute a matched difference-in-differences estimate per tool over the fully billed months ``[start, end)``.

    An adopter's change in monthly revenue, from the month before adoption to the month after, is compared with
    that of control organisations that had not yet adopted, matched on baseline month and on binned tenure,
    revenue, growth and activity. Adopters are by definition active in the adoption month, so controls must be
    too. ``effect`` is the mean difference over the ``matched_adopters``, with a 95% confidence interval that
    treats an organisation's months as independent.

    The data is observational, so two diagnostics are included. ``placebo_effect`` is the same comparison one
    month before adoption: the pre-trend difference left after matching, which should be near 0.
    ``naive_difference`` compares revenue without matching.
    """
    strata = (
        _build_treatment_and_control_rows(
            handshakes, projects, billing, catalog, start, end
        )
        .groupBy("tool", "month", "tenure", *map(expr, _MATCHING_STRATA))
        .agg(
            expr("count_if(adopted) AS treated"),
            expr("count_if(NOT adopted) AS controls"),
            expr(
                "avg(if(adopted, change, NULL)) - avg(if(adopted, NULL, change)) AS gap"
            ),
            expr(
                "avg(if(adopted, prior_change, NULL)) - avg(if(adopted, NULL, prior_change)) AS prior_gap"
            ),
            expr("var_pop(if(adopted, change, NULL)) AS treated_variance"),
            expr(
                "coalesce(var_samp(if(adopted, NULL, change)), 0) AS control_variance"
            ),
            expr("sum(if(adopted, before, 0)) AS treated_before"),
            expr("sum(if(adopted, after, 0)) AS treated_after"),
            expr("sum(if(adopted, 0, after)) AS control_after"),
        )
        .withColumn("matched", expr("if(gap IS NULL, 0, treated)"))
    )
    tool_stats = strata.groupBy("tool").agg(
        expr("sum(treated) AS adopters"),
        expr("sum(matched) AS n"),
        expr("sum(if(matched > 0, controls, 0)) AS control_months"),
        expr(
            "try_divide(sum(if(matched > 0, treated_before, 0)), sum(matched)) AS revenue_before"
        ),
        expr("try_divide(sum(matched * gap), sum(matched)) AS effect"),
        expr("sum(matched * (treated_variance + gap * gap)) AS squared_gaps"),
        expr(
            "sum(try_divide(control_variance * matched * matched, controls)) AS control_noise"
        ),
        expr(
            "try_divide(sum(matched * prior_gap), sum(if(prior_gap IS NULL, 0, matched))) AS placebo_effect"
        ),
        expr(
            "try_divide(sum(treated_after), sum(treated)) - try_divide(sum(control_after), sum(controls))"
        ).alias("naive_difference"),
    )
    variance = "try_divide(squared_gaps - n * effect * effect, n * (n - 1D)) + try_divide(control_noise, pow(n, 2))"
    return tool_stats.selectExpr(
        "tool",
        "adopters",
        "n AS matched_adopters",
        "control_months",
        "revenue_before",
        "effect",
        f"sqrt(abs({variance})) AS standard_error",
        f"effect - {Z_95} * standard_error AS effect_low",
        f"effect + {Z_95} * standard_error AS effect_high",
        "placebo_effect",
        "naive_difference",
    )


def _build_treatment_and_control_rows(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    catalog: Catalog,
    start: date,
    end: date,
) -> DataFrame:
    """Return one row per tool, organisation and baseline ``month``, with pre- and post-period revenue.

    The organisation must be active in the baseline month and the next. Treated rows ``adopted`` the tool in the
    next month; control rows had still not adopted it two months after the baseline.
    """
    project_months = (
        filter_attributable(filter_event_range(handshakes, end=end))
        .groupBy("gid", truncate_to_month().alias("month"))
        .agg(
            count_distinct_days().alias("days"),
            *(bool_or(catalog.matches(tool)).alias(tool) for tool in DEV_TOOLS),
        )
    )
    org_months = (
        accounts.join_project_orgs(project_months, projects)
        .groupBy("org_id", "month")
        .agg(
            F.sum("days").alias("days"),
            *(bool_or(tool).alias(tool) for tool in DEV_TOOLS),
        )
    )
    first_uses = {
        tool: expr(f"min(if({tool}, month, NULL)) OVER (PARTITION BY org_id)")
        for tool in DEV_TOOLS
    }
    # Organisations in their first or second month are still ramping up, so match them only on equal tenure.
    tenure = expr(
        "least(months_between(month, min(month) OVER (PARTITION BY org_id)), 2)"
    )
    is_retained = expr(
        "lead(month) OVER (PARTITION BY org_id ORDER BY month) = add_months(month, 1)"
    )
    baselines = org_months.withColumns(
        {**first_uses, "tenure": tenure, "stays": is_retained}
    ).filter("stays")
    baselines = baselines.filter(col("month").between(start, get_month_start(end, -3)))

    revenue = accounts.compute_monthly_revenue(
        accounts.filter_billable_charges(billing, start, end)
    )
    revenue_by_offset = (
        revenue.withColumn("shift", explode(lit(list(_MONTH_OFFSETS.values()))))
        .groupBy("org_id", expr("add_months(month, -shift) AS month"))
        .agg(
            *(
                expr(f"double(sum(if(shift = {offset}, revenue, 0))) AS {name}")
                for name, offset in _MONTH_OFFSETS.items()
            )
        )
    )
    return (
        baselines.join(revenue_by_offset, ["org_id", "month"], "left")
        .fillna(0, list(_MONTH_OFFSETS))
        .unpivot(
            ["month", "tenure", "days", *_MONTH_OFFSETS],
            list(DEV_TOOLS),
            "tool",
            "first_use",
        )
        .withColumn("adopted", expr("first_use <=> add_months(month, 1)"))
        .filter("adopted OR first_use IS NULL OR first_use > add_months(month, 2)")
        .withColumn("change", expr("after - before"))
        .withColumn(
            "prior_change", expr(f"if(month > DATE '{start}', before - earlier, NULL)")
        )
    )
