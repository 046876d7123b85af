"""Daily and monthly rollups of client configurations, and project counts per driver family."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, count_distinct, expr

from hellometer.functions.calendar import truncate_to_day, truncate_to_month
from hellometer.functions.clients import driver_family
from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators import filters
from hellometer.operators.aggregates import count_distinct_projects, last_seen
from hellometer.operators.enrich import enrich_platform, validate_project_ids
from hellometer.sources.catalog import Catalog

# The composite key that identifies a client configuration.
CONFIG_COLUMNS = ("d", "dv", "gid", "os", "osa", "osv", "p", "sv")


def daily_client_rollup(
    handshakes: DataFrame,
    catalog: Catalog,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute the connection count ``c`` and latest ``ts`` per configuration, application and ``usage_date``."""
    filtered_df = filters.filter_known_drivers(
        filters.filter_event_range(handshakes, start, end), catalog, "daily"
    )
    rollup_df = filtered_df.groupBy(
        *CONFIG_COLUMNS, "a", truncate_to_day().alias("usage_date")
    ).agg(count("*").alias("c"), F.max("ts").alias("ts"))
    return rollup_df.selectExpr(
        "*", "dayofmonth(ts) AS day", "month(ts) AS month", "year(ts) AS year"
    )


def mask_customer_apps(handshakes: DataFrame, catalog: Catalog) -> DataFrame:
    """Set customer application names to null, keeping the names of internal tools.

    Masking before the rollup lets a single shuffle produce the rows for both daily tables.
    """
    flagged_df = filters.flag_internal_apps(handshakes, catalog)
    return flagged_df.withColumn("a", expr("if(internal, a, NULL)")).drop("internal")


def daily_usage(
    handshakes: DataFrame,
    catalog: Catalog,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Build the daily rollup with customer application names masked."""
    return daily_client_rollup(
        mask_customer_apps(handshakes, catalog), catalog, start, end
    )


def daily_internal_tools(usage_df: DataFrame) -> DataFrame:
    """Return the internal tool rows of ``daily_usage``."""
    return usage_df.filter("a IS NOT NULL")


def daily_external_apps(usage_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the customer rows of ``daily_usage``, enriched with parsed platform fields."""
    return enrich_platform(usage_df.filter("a IS NULL").drop("a"), catalog, "daily")


def union_audiences(internal_df: DataFrame, external_df: DataFrame) -> DataFrame:
    """Union the two daily tables, adding an ``audience`` column and filling missing columns with null."""
    return internal_df.selectExpr("'internal' AS audience", "*").unionByName(
        external_df.selectExpr("'external' AS audience", "*"), allowMissingColumns=True
    )


def aggregate_enriched_rows(staged_df: DataFrame) -> DataFrame:
    """Aggregate enriched per-application rows to one per configuration and day, with a ``staged_rows`` count."""
    return staged_df.groupBy(
        *CONFIG_COLUMNS, "usage_date", "day", "month", "year", *PARSED_COLUMNS
    ).agg(F.max("ts").alias("ts"), count("*").alias("staged_rows"))


def monthly_last_seen(handshakes: DataFrame) -> DataFrame:
    """Return the latest ``ts`` per ``month`` and configuration. This transformation is idempotent."""
    return last_seen(
        handshakes.withColumn("month", truncate_to_month()), ["month", *CONFIG_COLUMNS]
    )


def monthly_driver_usage(
    handshakes: DataFrame,
    catalog: Catalog,
    start: date,
    end: date,
    fingerprint: str = "all",
    wait_days: int = 0,
) -> DataFrame:
    """Return customer configurations for each month in ``[start, end)``, using only rows that arrived on time."""
    customer_df = filters.filter_customer_handshakes(
        filters.filter_monthly_load_windows(handshakes, start, end, wait_days), catalog
    )
    usage_df = monthly_last_seen(filters.exclude_fingerprint(customer_df, fingerprint))
    return usage_df.selectExpr("*", "month(month) AS m", "year(month) AS y")


def monthly_usage_enriched(usage_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Prepare monthly usage for storage by validating and lowercasing project IDs and parsing platform strings."""
    return enrich_platform(validate_project_ids(usage_df), catalog, "monthly")


def monthly_driver_trends(history_df: DataFrame) -> DataFrame:
    """Count distinct projects (``gid_count``) per month and driver family ``d``, with the earliest ``ts``."""
    trends_df = count_distinct_projects(
        history_df, ["month", driver_family().alias("d")], "gid_count"
    )
    return trends_df.selectExpr(
        "year(month) AS y", "month(month) AS m", "d", "gid_count", "min_ts AS ts"
    )


def preview_trends(usage_df: DataFrame, lookback: int = 6) -> DataFrame:
    """Compute the driver trends that would result from loading the given monthly usage.

    Months with a malformed project ID are rejected. The trend starts ``lookback`` months before the latest valid month.
    """
    family_counts_df = (
        validate_project_ids(usage_df)
        .groupBy("month", driver_family().alias("d"))
        .agg(
            count_distinct("gid").alias("gid_count"),
            F.min("ts").alias("ts"),
            bool_or("malformed_id").alias("bad"),
        )
    )
    # Only one row per month and driver family remains, so unpartitioned windows are safe here.
    return (
        family_counts_df.selectExpr(
            "*", "collect_set(if(bad, month, NULL)) OVER () AS refused"
        )
        .filter("NOT array_contains(refused, month)")
        .selectExpr("*", "max(month) OVER () AS last_month")
        .filter(f"month >= add_months(last_month, {-lookback})")
        .selectExpr("year(month) AS y", "month(month) AS m", "d", "gid_count", "ts")
    )
