"""Named queries that compute each published table directly from the inputs without writing it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators.entries import explode_entries
from hellometer.operators.filters import get_connector_events
from hellometer.periods import DEFAULT_AS_OF, get_month_start
from hellometer.reports import connectors, dev_tools, usage
from hellometer.sources.warehouse import Warehouse

_DATE_COLUMNS = ("day", "month", "year")


def daily_client_rollup(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the latest handshake time per client configuration and application for each full day."""
    warehouse = Warehouse(spark, folder)
    rollup_df = usage.daily_client_rollup(
        explode_entries(warehouse.batches), warehouse.catalog, end=as_of
    )
    return rollup_df.select(*usage.CONFIG_COLUMNS, "a", *_DATE_COLUMNS, "ts")


def daily_connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count connections (``c``) per day, client configuration and application, including the current day."""
    warehouse = Warehouse(spark, folder)
    rollup_df = usage.daily_client_rollup(
        explode_entries(warehouse.batches), warehouse.catalog
    )
    return rollup_df.select(*usage.CONFIG_COLUMNS, "a", *_DATE_COLUMNS, "c", "ts")


def daily_internal_tools(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the client configurations of the vendor's internal tools for each full day."""
    warehouse = Warehouse(spark, folder)
    rollup_df = usage.daily_usage(
        explode_entries(warehouse.batches), warehouse.catalog, end=as_of
    )
    return usage.daily_internal_tools(rollup_df).select(
        *usage.CONFIG_COLUMNS, "a", *_DATE_COLUMNS, "ts"
    )


def daily_external_apps(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return customer application configurations for each full day, with parsed platform fields."""
    warehouse = Warehouse(spark, folder)
    rollup_df = usage.daily_usage(
        explode_entries(warehouse.batches), warehouse.catalog, end=as_of
    )
    return usage.daily_external_apps(rollup_df, warehouse.catalog).select(
        *usage.CONFIG_COLUMNS, *_DATE_COLUMNS, "ts", *PARSED_COLUMNS
    )


def monthly_driver_usage(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    fingerprint: str = "all",
) -> DataFrame:
    """Return last month's customer application configurations, with raw project IDs."""
    usage_df = _monthly_usage(Warehouse(spark, folder), as_of, 1, fingerprint)
    return usage_df.select(*usage.CONFIG_COLUMNS, "m", "y", "ts")


def monthly_usage_enriched(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return last month's configurations with lowercased project IDs and parsed platform fields.

    This is a preview of the monthly load, so malformed project IDs are flagged instead of causing a failure.
    """
    warehouse = Warehouse(spark, folder)
    enriched_df = usage.monthly_usage_enriched(
        _monthly_usage(warehouse, as_of, 1), warehouse.catalog
    )
    return enriched_df.select(
        *usage.CONFIG_COLUMNS, "m", "y", "ts", *PARSED_COLUMNS, "malformed_id"
    )


def monthly_driver_trends(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF, months: int = 8
) -> DataFrame:
    """Count distinct projects per driver family for each recent full month that passes validation."""
    return usage.preview_trends(_monthly_usage(Warehouse(spark, folder), as_of, months))


def _monthly_usage(
    warehouse: Warehouse, as_of: date, months: int, fingerprint: str = "all"
) -> DataFrame:
    start = get_month_start(as_of, -months)
    end = get_month_start(as_of)
    return usage.monthly_driver_usage(
        warehouse.handshakes, warehouse.catalog, start, end, fingerprint
    )


def spark_monthly_new_vs_existing(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new and existing Spark connector projects for each of the last six full months."""
    return connectors.new_vs_existing(
        _read_connector_events("spark", spark, folder), as_of
    ).drop("connector")


def kafka_monthly_new_vs_existing(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count new and existing Kafka connector projects for each of the last six full months."""
    return connectors.new_vs_existing(
        _read_connector_events("kafka", spark, folder), as_of
    ).drop("connector")


def spark_weekly(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count projects using the Spark connector in each of the last eight weeks and the current week."""
    return _build_weekly_report(_read_connector_events("spark", spark, folder), as_of)


def kafka_weekly(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count projects using the Kafka connector in each of the last eight weeks and the current week."""
    return _build_weekly_report(_read_connector_events("kafka", spark, folder), as_of)


def bic_usage_weekly(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count projects using the BI connector in each of the last eight weeks and the current week."""
    return _build_weekly_report(_read_connector_events("bic", spark, folder), as_of)


def _read_connector_events(
    connector: str, spark: SparkSession, folder: str
) -> DataFrame:
    warehouse = Warehouse(spark, folder)
    return get_connector_events(warehouse.handshakes, warehouse.catalog, [connector])


def _build_weekly_report(events: DataFrame, as_of: date) -> DataFrame:
    return (
        connectors.weekly_active_projects(events, as_of)
        .drop("connector")
        .orderBy("week")
    )


def label_first_seen(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each project's new or existing status per connector and month, before aggregation into counts."""
    warehouse = Warehouse(spark, folder)
    return connectors.label_first_seen(
        get_connector_events(warehouse.handshakes, warehouse.catalog), as_of
    )


def trailing_revenue_daily(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return last month's gap-filled daily and trailing 30-day revenue per organisation and category."""
    return dev_tools.trailing_revenue(
        Warehouse(spark, folder).billing, get_month_start(as_of, -1)
    )


def trailing_revenue(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return trailing 30-day revenue at the end of last month for each organisation charged since that month began."""
    return dev_tools.revenue_at_month_end(
        Warehouse(spark, folder).billing, get_month_start(as_of, -1)
    )


def compass_monthly_free_paid(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count last month's paid and free organisations, overall and among users of the Compass GUI."""
    return _build_free_vs_paid_report("compass", Warehouse(spark, folder), as_of)


def vscode_monthly_free_paid(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count last month's paid and free organisations, overall and among users of the VS Code extension."""
    return _build_free_vs_paid_report("vscode", Warehouse(spark, folder), as_of)


def new_shell_monthly_free_paid(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count last month's paid and free organisations, overall and among users of the new shell."""
    return _build_free_vs_paid_report("new_shell", Warehouse(spark, folder), as_of)


def _build_free_vs_paid_report(
    tool: str, warehouse: Warehouse, as_of: date
) -> DataFrame:
    start = get_month_start(as_of, -1)
    end = get_month_start(as_of)
    report_df = dev_tools.tool_free_vs_paid(
        warehouse.handshakes,
        warehouse.projects,
        warehouse.billing,
        warehouse.catalog,
        start,
        end,
        [tool],
    )
    return report_df.drop("tool", "report_month")
