"""Project-to-organisation mapping and revenue aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from hellometer.functions.calendar import truncate_to_month
from hellometer.operators.aggregates import get_first_seen
from hellometer.operators.filters import filter_attributable

# The SKU under which support is billed; every other charge is infrastructure.
SUPPORT_SKU = "NDS_ENTITLEMENTS"

TRAILING_DAYS = 30
MONEY_TYPE = "decimal(28,2)"


def get_customer_projects(projects: DataFrame) -> DataFrame:
    """Return the distinct (gid, org_id) pairs of projects known not to be internal. ``org_id`` may be null."""
    return (
        projects.filter("NOT internal AND gid IS NOT NULL")
        .select("gid", "org_id")
        .distinct()
    )


def get_project_org_mapping(projects: DataFrame) -> DataFrame:
    """Return customer projects with a non-null ``org_id``. A transferred project has one row per organisation."""
    return get_customer_projects(projects).filter("org_id IS NOT NULL")


def join_project_orgs(activity: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``org_id``, with one row per owner. Pre-aggregate handshakes by project to keep the join small."""
    return activity.join(get_project_org_mapping(projects), "gid")


def get_first_adoptions(
    events: DataFrame, projects: DataFrame, product_cols: Sequence[str]
) -> DataFrame:
    """Return the ``adoption_date`` on which any of an organisation's projects first used each product."""
    project_adoptions = get_first_seen(
        filter_attributable(events), [*product_cols, "gid"]
    )
    with_orgs = join_project_orgs(project_adoptions, projects)
    return with_orgs.groupBy(*product_cols, "org_id").agg(
        to_date(F.min("first_ts")).alias("adoption_date")
    )


def filter_billable_charges(
    billing: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Keep charges with a non-null ``org_id`` and a ``usage_date`` in ``[start, end)``, and add ``category``.

    Refunds and free usage are excluded, so they never offset a charge.
    """
    charges = billing.filter(
        "revenue > 0 AND org_id IS NOT NULL AND usage_date IS NOT NULL"
    )
    if start is not None:
        charges = charges.filter(col("usage_date") >= start)
    if end is not None:
        charges = charges.filter(col("usage_date") < end)
    return charges.selectExpr(
        "*", f"if(sku_name = '{SUPPORT_SKU}', 'support', 'infrastructure') AS category"
    )


def daily_revenue(charges: DataFrame) -> DataFrame:
    """Sum revenue per organisation, category and day."""
    return charges.groupBy("org_id", "category", "usage_date").agg(
        F.sum("revenue").alias("daily_revenue")
    )


def compute_monthly_revenue(charges: DataFrame) -> DataFrame:
    """Sum revenue per organisation and calendar month."""
    return charges.groupBy(
        "org_id", truncate_to_month("usage_date").alias("month")
    ).agg(F.sum("revenue").alias("revenue"))


def compute_month_end_revenue(
    charges: DataFrame, window_days: int = TRAILING_DAYS
) -> DataFrame:
    """Compute each organisation's trailing revenue at each month end, counting only charges within that month.

    This gives the last value of the daily trailing series without building the series. The default 30-day
    window excludes the first day of a 31-day month.
    """
    return compute_monthly_revenue(
        charges.filter(f"datediff(last_day(usage_date), usage_date) < {window_days}")
    )


def with_paid_flag(org_months: DataFrame, charges: DataFrame) -> DataFrame:
    """Add a ``paid`` flag that is true when the row's ``org_id`` had trailing revenue at the end of its ``month``."""
    paid_months = compute_month_end_revenue(charges).selectExpr(
        "org_id", "month", "true AS paid"
    )
    return org_months.join(paid_months, ["org_id", "month"], "left").fillna(
        False, ["paid"]
    )


def get_first_payments(charges: DataFrame) -> DataFrame:
    """Return the first payment date, ``first_paid``, of each organisation that has ever paid."""
    return charges.groupBy("org_id").agg(F.min("usage_date").alias("first_paid"))
