"""Named analytical queries over a folder of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hellometer.insights import (
    clusters,
    connectors,
    customers,
    families,
    revenue,
    runtimes,
    tools,
    versions,
)
from hellometer.operators.filters import get_connector_events, tool_events
from hellometer.periods import (
    DEFAULT_AS_OF,
    DEFAULT_BILLING_START,
    add_days,
    get_month_start,
)
from hellometer.session import resolve_output_folder
from hellometer.sources.warehouse import Warehouse


def language_version_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly share of each language release, to decide which ones must stay supported."""
    warehouse = Warehouse(spark, folder)
    return runtimes.compute_language_release_shares(
        warehouse.activity, warehouse.catalog
    )


def framework_and_provider_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Count active and new projects per month for each framework and JVM provider."""
    warehouse = Warehouse(spark, folder)
    return runtimes.compute_framework_adoption(warehouse.activity, warehouse.catalog)


def os_architecture_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact monthly project counts for every combination of driver, operating system and architecture."""
    return runtimes.build_driver_os_arch_cube(Warehouse(spark, folder).activity)


def driver_server_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate driver versions and server release lines, to assess the impact of dropping a combination."""
    return runtimes.pivot_by_server_release(Warehouse(spark, folder).activity)


def top_driver_versions(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the most used versions of each driver per month."""
    return versions.get_top_versions(Warehouse(spark, folder).activity, count)


def driver_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect driver upgrades and downgrades for each project and application."""
    return versions.detect_version_changes(Warehouse(spark, folder).activity)


def version_adoption_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how quickly projects adopt each driver version after it is first seen."""
    return versions.compute_adoption_lag(Warehouse(spark, folder).activity)


def outdated_driver_projects(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Find projects active since last month whose driver is three or more release lines behind."""
    return versions.find_outdated_projects(
        Warehouse(spark, folder).activity, get_month_start(as_of, -1)
    )


def support_cutoff_impact(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the organisations and revenue affected by ending support up to each driver release line."""
    warehouse = Warehouse(spark, folder)
    return versions.compute_end_of_support_impact(
        warehouse.activity,
        warehouse.projects,
        warehouse.billing,
        get_month_start(as_of, -1),
    )


def version_upgrade_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest path of observed upgrades from each driver version to the newest reachable one."""
    return versions.find_upgrade_paths(Warehouse(spark, folder).activity)


def family_share_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each driver family's monthly project count, share, growth and rank."""
    return families.compute_share_and_growth(Warehouse(spark, folder).activity)


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each driver family's monthly cohorts of new projects."""
    return families.compute_cohort_retention(Warehouse(spark, folder).activity)


def rolling_active_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 30-day active project counts per driver family."""
    return families.count_rolling_projects(Warehouse(spark, folder).activity)


def main_driver_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count projects that switch their primary driver family between months."""
    return families.count_family_transitions(Warehouse(spark, folder).activity)


def daily_volume_anomalies(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Detect spikes and drops in each driver's daily handshake volume, such as during a collector outage."""
    warehouse = Warehouse(spark, folder)
    return families.detect_volume_anomalies(
        warehouse.handshakes, warehouse.catalog, as_of
    )


def connector_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count each connector's new, retained, reactivated and churned projects per week."""
    warehouse = Warehouse(spark, folder)
    return connectors.compute_growth_accounting(
        get_connector_events(warehouse.handshakes, warehouse.catalog)
    )


def connector_survival(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute survival curves for each connector, treating still-active projects as right-censored."""
    warehouse = Warehouse(spark, folder)
    return connectors.compute_survival_curves(
        get_connector_events(warehouse.handshakes, warehouse.catalog), as_of
    )


def kafka_role_upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the upgrade funnel from Kafka connector versions without a role to those reporting sink or source."""
    warehouse = Warehouse(spark, folder)
    return connectors.compute_role_upgrade_funnel(
        get_connector_events(warehouse.handshakes, warehouse.catalog, ["kafka"])
    )


def cluster_state_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Build the change history of each cluster's instance size and BI connector state."""
    return clusters.build_state_history(Warehouse(spark, folder).clusters)


def bic_enabled_vs_used(spark: SparkSession, folder: str) -> DataFrame:
    """Compare weekly counts of projects that have the BI connector enabled and projects that use it."""
    warehouse = Warehouse(spark, folder)
    return clusters.compare_bi_enablement_and_usage(
        warehouse.clusters, warehouse.handshakes, warehouse.catalog
    )


def bic_usage_by_instance_size(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate BI connector handshakes by the project's instance size at event time."""
    warehouse = Warehouse(spark, folder)
    return clusters.aggregate_bi_usage_by_instance_size(
        warehouse.clusters, warehouse.handshakes, warehouse.catalog
    )


def vendor_tool_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each vendor tool's monthly reach and how many of its projects run no customer application."""
    warehouse = Warehouse(spark, folder)
    return tools.compute_vendor_tool_reach(warehouse.batches, warehouse.catalog)


def dev_tool_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count organisations per month by the exact combination of developer tools they use."""
    warehouse = Warehouse(spark, folder)
    return tools.count_tool_combinations(
        warehouse.handshakes, warehouse.projects, warehouse.catalog
    )


def dev_tool_release_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly share of each developer tool release, to track how quickly updates are adopted."""
    warehouse = Warehouse(spark, folder)
    return tools.compute_tool_release_shares(
        tool_events(warehouse.handshakes, warehouse.catalog)
    )


def tool_to_paid_conversion(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    billing_start: date = DEFAULT_BILLING_START,
    days: int = 60,
) -> DataFrame:
    """Compute free-to-paid conversion within ``days`` of an organisation first using each developer tool.

    Only covers months with a month of prior billing history and a complete conversion window.
    """
    warehouse = Warehouse(spark, folder)
    events = tool_events(warehouse.handshakes, warehouse.catalog)
    start = get_month_start(billing_start, 1)
    end = get_month_start(add_days(as_of, -days))
    return tools.compute_tool_conversion(
        events, warehouse.projects, warehouse.billing, start, end, days
    )


def family_free_vs_paid(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    billing_start: date = DEFAULT_BILLING_START,
) -> DataFrame:
    """Count paying and free organisations per driver family for every fully billed month."""
    warehouse = Warehouse(spark, folder)
    return revenue.count_paid_and_free_orgs_by_family(
        warehouse.activity,
        warehouse.projects,
        warehouse.billing,
        billing_start,
        get_month_start(as_of),
    )


def revenue_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute monthly revenue to the drivers used by each organisation's projects."""
    warehouse = Warehouse(spark, folder)
    return revenue.attribute_revenue_to_drivers(
        warehouse.activity, warehouse.projects, warehouse.billing
    )


def monthly_revenue_bridge(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    billing_start: date = DEFAULT_BILLING_START,
) -> DataFrame:
    """Break down monthly revenue change into new business, reactivation, expansion, contraction and churn."""
    return revenue.compute_revenue_bridge(
        Warehouse(spark, folder).billing,
        get_month_start(billing_start, 1),
        get_month_start(as_of),
    )


def revenue_retention_cohorts(
    spark: SparkSession, folder: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute revenue retention for each monthly cohort of newly paying organisations."""
    return revenue.compute_cohort_revenue(
        Warehouse(spark, folder).billing, get_month_start(as_of)
    )


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all paying organisations by monthly revenue and compute their cumulative revenue share."""
    return revenue.compute_revenue_concentration(Warehouse(spark, folder).billing)


def revenue_around_connector_adoption(
    spark: SparkSession,
    folder: str,
    as_of: date = DEFAULT_AS_OF,
    billing_start: date = DEFAULT_BILLING_START,
) -> DataFrame:
    """Compare each organisation's revenue in the 30 days before and after it first used a connector."""
    warehouse = Warehouse(spark, folder)
    events = get_connector_events(warehouse.handshakes, warehouse.catalog)
    return revenue.compare_revenue_around_adoption(
        events, warehouse.projects, warehouse.billing, billing_start, as_of
    )


def project_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build one wide row per project with its activity, stack, tools and owner, for account teams."""
    warehouse = Warehouse(spark, folder)
    return customers.build_project_profiles(
        warehouse.handshakes, warehouse.projects, warehouse.catalog
    )


def project_panel_sample(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Take a deterministic 10% sample of projects, stratified by primary driver, and write their full history."""
    return customers.write_panel(
        Warehouse(spark, folder).activity, resolve_output_folder(spark, output)
    )


def linked_organisations(spark: SparkSession, folder: str) -> DataFrame:
    """Group organisations that likely belong to one customer because they run the same rare applications."""
    warehouse = Warehouse(spark, folder)
    return customers.group_related_organisations(
        warehouse.handshakes, warehouse.projects, warehouse.catalog
    )
