"""Multi-touch attribution of free-to-paid conversions to the channels each organisation used before converting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from hellometer.functions.calendar import truncate_to_day
from hellometer.functions.clients import driver_family
from hellometer.operators import accounts
from hellometer.operators.aggregates import get_distinct_keys
from hellometer.operators.filters import filter_attributable, filter_event_range
from hellometer.periods import add_days
from hellometer.session import materialize
from hellometer.sources.catalog import (
    CONNECTORS,
    DEV_TOOLS,
    DRIVER_CONNECTORS,
    MONTHLY_VENDOR,
    Catalog,
)

# Prior strength, in organisations, for smoothing each channel's conversion rate towards the overall rate.
PRIOR_ORGS = 20

# SQL expression for each model's channel weight. Weights are normalised to sum to 1 per conversion.
_ATTRIBUTION_MODELS = {
    "first_touch": "int(first_day = min(first_day) OVER (PARTITION BY org_id))",
    "last_touch": "int(last_day = max(last_day) OVER (PARTITION BY org_id))",
    "linear": "1",
    "time_decay": "recent_use",
    "rate_weighted": "smoothed_rate",
}


def attribute_conversions(
    handshakes: DataFrame,
    projects: DataFrame,
    billing: DataFrame,
    catalog: Catalog,
    since: date,
    lookback_days: int = 90,
    half_life_days: int = 14,
) -> DataFrame:
    """Attribute conversions to developer tools, connectors and driver families under five attribution models.

    A conversion is a customer's first payment, if made on or after ``since``. Billing history must start well
    before that date, or existing paying customers will look new. Each conversion's credit of 1 is split across
    the channels used in the preceding ``lookback_days``, or assigned to channel 'none', so every model's column
    sums to the number of conversions. The first four models consider only converted organisations.
    ``rate_weighted`` also accounts for those that stayed free: it favours channels with a higher conversion rate
    among their ``exposed_orgs`` (all organisations that used the channel while free).
    """
    first_payments = accounts.get_first_payments(
        accounts.filter_billable_charges(billing)
    )
    channel_days = _get_channel_days(
        filter_event_range(handshakes, add_days(since, -lookback_days)),
        projects,
        catalog,
    )
    touches = (
        channel_days.join(first_payments, "org_id", "left")
        .filter(
            f"first_paid IS NULL OR (first_paid >= DATE '{since}' AND day < first_paid)"
        )
        .withColumn(
            "touch_day",
            expr(f"if(datediff(first_paid, day) <= {lookback_days}, day, NULL)"),
        )
        .groupBy("org_id", "kind", "channel")
        .agg(
            expr("count(touch_day) > 0 AS converted"),
            F.min("touch_day").alias("first_day"),
            F.max("touch_day").alias("last_day"),
            expr(
                f"sum(pow(0.5, datediff(first_paid, touch_day) / {half_life_days})) AS recent_use"
            ),
        )
    )
    touches = materialize(touches, "touches")
    rates = _compute_conversion_rates(touches)

    customers = accounts.get_project_org_mapping(projects).select("org_id").distinct()
    conversions = first_payments.filter(col("first_paid") >= since).join(
        customers, "org_id"
    )
    journeys = conversions.join(
        touches.filter("converted").join(rates, ["kind", "channel"]), "org_id", "left"
    )
    weights = journeys.fillna("none", ["kind", "channel"]).selectExpr(
        "org_id",
        "kind",
        "channel",
        *(
            f"coalesce({weight}, 1) AS {model}"
            for model, weight in _ATTRIBUTION_MODELS.items()
        ),
    )
    normalised_weights = {
        model: expr(f"{model} / sum({model}) OVER (PARTITION BY org_id)")
        for model in _ATTRIBUTION_MODELS
    }
    channel_credit = (
        weights.withColumns(normalised_weights)
        .groupBy("kind", "channel")
        .agg(
            count("*").alias("conversions"),
            *(F.sum(model).alias(model) for model in _ATTRIBUTION_MODELS),
        )
    )
    return (
        rates.drop("smoothed_rate")
        .join(channel_credit, ["kind", "channel"], "full")
        .fillna(0, ["conversions", *_ATTRIBUTION_MODELS])
    )


def _get_channel_days(
    handshakes: DataFrame, projects: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return the distinct days on which each organisation used each channel. Connectors are not also counted as drivers."""
    channel_conditions = {
        **{("tool", tool): catalog.matches(tool) for tool in DEV_TOOLS},
        **{
            ("connector", connector): catalog.uses_connector(connector)
            for connector in CONNECTORS
        },
    }
    non_connector_drivers = [
        driver.driver_name
        for driver in catalog.drivers
        if driver.connector not in DRIVER_CONNECTORS
    ]
    is_customer_app = col("d").isin(non_connector_drivers) & ~catalog.matches(
        MONTHLY_VENDOR, *DEV_TOOLS
    )
    channels = array(
        *(
            when(condition, f"{kind}:{name}")
            for (kind, name), condition in channel_conditions.items()
        ),
        when(is_customer_app, concat(lit("driver:"), driver_family())),
    )
    project_usage = filter_attributable(handshakes).select(
        "gid", truncate_to_day().alias("day"), explode(channels).alias("used")
    )
    org_usage = accounts.join_project_orgs(
        project_usage.filter("used IS NOT NULL").distinct(), projects
    )
    return get_distinct_keys(org_usage, ["org_id", "day", "used"]).selectExpr(
        "org_id",
        "day",
        "split(used, ':', 2)[0] AS kind",
        "split(used, ':', 2)[1] AS channel",
    )


def _compute_conversion_rates(touches: DataFrame) -> DataFrame:
    counts = touches.groupBy("kind", "channel").agg(
        count("*").alias("exposed_orgs"), count_if("converted").alias("won")
    )
    # An unpartitioned window is safe here because the catalogue bounds the number of channels.
    global_window = Window.partitionBy()
    overall_rate = F.sum("won").over(global_window) / F.sum("exposed_orgs").over(
        global_window
    )
    return counts.withColumn("overall", overall_rate).selectExpr(
        "kind",
        "channel",
        "exposed_orgs",
        "won / exposed_orgs AS conversion_rate",
        f"(won + {PRIOR_ORGS} * overall) / (exposed_orgs + {PRIOR_ORGS}) AS smoothed_rate",
    )
