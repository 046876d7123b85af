"""Named queries that run the models on a folder of input tables.

The predictive queries are backtests: they use the latest cutoff whose outcome is known on the as-of date and
return the actual outcome alongside the prediction.
"""

from __future__ import annotations

from calendar import Month
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hellometer.models import (
    attribution,
    baskets,
    effects,
    forecasts,
    languages,
    markov,
    propensity,
    segments,
)
from hellometer.periods import (
    DEFAULT_AS_OF,
    DEFAULT_BILLING_START,
    get_month_start,
    week_start,
)
from hellometer.session import resolve_output_folder
from hellometer.sources.warehouse import Warehouse


def project_churn_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the probability that each active project sends no handshakes in the following month."""
    handshakes = Warehouse(spark, folder).handshakes
    return propensity.predict_churn(
        handshakes, get_month_start(as_of, -1), resolve_output_folder(spark, output)
    )


def paid_conversion_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Predict the probability that each active free organisation starts paying within two months."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    cutoff = get_month_start(as_of, -propensity.CONVERSION_MONTHS)
    return propensity.predict_conversion(
        warehouse.handshakes, warehouse.projects, warehouse.billing, cutoff, output
    )


def org_revenue_forecast(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Forecast each paying organisation's revenue, with actuals in columns named by month."""
    warehouse = Warehouse(spark, folder)
    cutoff = get_month_start(as_of, -1)
    forecast = forecasts.forecast_revenue(
        warehouse.billing, warehouse.handshakes, warehouse.projects, cutoff
    )
    actual_cols = (
        f"{Month(month.month).name.lower()}_revenue"
        for month in (get_month_start(cutoff, -1), cutoff)
    )
    return forecast.toDF("org_id", *actual_cols, "predicted_revenue")


def driver_adoption_forecast(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, weeks: int = 4
) -> DataFrame:
    """Forecast each driver family's weekly project count, with actuals for the held-out weeks."""
    return forecasts.forecast_adoption(
        Warehouse(spark, folder).activity, week_start(as_of, -weeks), weeks
    )


def project_segments(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Segment projects by their mix of driver families."""
    return segments.segment_projects(
        Warehouse(spark, folder).activity, resolve_output_folder(spark, output)
    )


def driver_recommendations(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Recommend the top three drivers or connectors for each project, using a cutoff two months earlier."""
    return baskets.recommend_drivers(
        Warehouse(spark, folder).activity, get_month_start(as_of, -2)
    )


def driver_bundle_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Mine association rules between the drivers that projects use together."""
    return baskets.mine_association_rules(Warehouse(spark, folder).activity)


def driver_share_steady_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the steady-state share of each main driver under the observed transition rates."""
    return markov.compute_steady_state(Warehouse(spark, folder).activity)


def platform_language_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the language of each platform string, so that unlisted drivers can be assigned a language."""
    warehouse = Warehouse(spark, folder)
    return languages.classify_platforms(
        warehouse.handshakes, warehouse.catalog, resolve_output_folder(spark, output)
    )


def conversion_attribution(
    spark: SparkSession, folder: str, billing_start: date = DEFAULT_BILLING_START
) -> DataFrame:
    """Attribute free-to-paid conversions to tools, connectors and driver families."""
    warehouse = Warehouse(spark, folder)
    return attribution.attribute_conversions(
        warehouse.handshakes,
        warehouse.projects,
        warehouse.billing,
        warehouse.catalog,
        get_month_start(billing_start, 1),
    )


def tool_effect_on_revenue(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    billing_start: date = DEFAULT_BILLING_START,
) -> DataFrame:
    """Estimate the monthly revenue uplift from adopting each developer tool, relative to matched controls."""
    warehouse = Warehouse(spark, folder)
    end = get_month_start(as_of)
    return effects.estimate_tool_effects(
        warehouse.handshakes,
        warehouse.projects,
        warehouse.billing,
        warehouse.catalog,
        billing_start,
        end,
    )
