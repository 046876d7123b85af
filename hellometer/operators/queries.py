"""Named queries that expose intermediate datasets, for tracing a published metric back to its source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hellometer.functions.calendar import truncate_to_month
from hellometer.operators import accounts, aggregates, filters
from hellometer.operators.entries import explode_entries
from hellometer.periods import DEFAULT_AS_OF, get_month_start
from hellometer.sources.warehouse import Warehouse


def flag_internal_apps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the source entries that the daily job loads, with vendor tools flagged."""
    warehouse = Warehouse(spark, input_dir)
    entries_df = explode_entries(filters.filter_event_range(warehouse.batches))
    return filters.flag_internal_apps(
        filters.filter_known_drivers(entries_df, warehouse.catalog, "daily"),
        warehouse.catalog,
    )


def exclude_vendor_tools(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the handshakes in last month's load: on time, from an allowlisted driver and not from a vendor tool."""
    warehouse = Warehouse(spark, input_dir)
    loaded_df = filters.filter_monthly_load_windows(
        warehouse.handshakes, get_month_start(as_of, -1), get_month_start(as_of)
    )
    return filters.filter_customer_handshakes(loaded_df, warehouse.catalog)


def connector_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the input to the connector reports, one row per handshake and connector used."""
    warehouse = Warehouse(spark, input_dir)
    return filters.get_connector_events(warehouse.handshakes, warehouse.catalog)


def tool_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return developer tool handshakes, one row per handshake and matching tool."""
    warehouse = Warehouse(spark, input_dir)
    return filters.tool_events(warehouse.handshakes, warehouse.catalog)


def daily_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return daily support and infrastructure charges per organisation."""
    return accounts.daily_revenue(
        accounts.filter_billable_charges(Warehouse(spark, input_dir).billing)
    )


def month_end_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the month-end revenue used to classify organisations as paying, for every month."""
    return accounts.compute_month_end_revenue(
        accounts.filter_billable_charges(Warehouse(spark, input_dir).billing)
    )


def active_project_orgs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return monthly active customer projects with their owning organisation and its paid flag."""
    warehouse = Warehouse(spark, input_dir)
    active_df = aggregates.get_distinct_keys(
        filters.filter_attributable(warehouse.handshakes),
        [truncate_to_month().alias("month"), "gid"],
    )
    project_orgs_df = accounts.join_project_orgs(active_df, warehouse.projects)
    return accounts.with_paid_flag(
        project_orgs_df, accounts.filter_billable_charges(warehouse.billing)
    )
