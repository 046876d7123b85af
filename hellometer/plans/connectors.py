"""Connector job: fully refresh seven small report tables for the Spark, Kafka and BI connectors."""

from __future__ import annotations

from datetime import date

from hellometer.operators.filters import filter_event_range
from hellometer.periods import get_month_start
from hellometer.plans import registry
from hellometer.reports import connectors
from hellometer.session import cached
from hellometer.sources.tables import (
    TableSpec,
    overwrite_independent_tables,
    split_by_column,
)
from hellometer.sources.warehouse import Warehouse

_NEW_VS_EXISTING_COLUMNS = "year int, month int, new_projects bigint, existing_projects bigint, count_projects bigint, ts timestamp"
_WEEKLY_COLUMNS = (
    "week timestamp, groups_count bigint, min_ts timestamp, max_ts timestamp"
)

NEW_VS_EXISTING = {
    "spark": TableSpec("spark_monthly_new_vs_existing", _NEW_VS_EXISTING_COLUMNS),
    "kafka": TableSpec("kafka_monthly_new_vs_existing", _NEW_VS_EXISTING_COLUMNS),
}
WEEKLY = {
    "spark": TableSpec("spark_weekly", _WEEKLY_COLUMNS, sort_by=("week",)),
    "kafka": TableSpec("kafka_weekly", _WEEKLY_COLUMNS, sort_by=("week",)),
    "bic": TableSpec("bic_usage_weekly", _WEEKLY_COLUMNS, sort_by=("week",)),
}
KAFKA_ROLES = TableSpec(
    "kafka_sink_source_monthly",
    "driver_name string, year int, month int, count_groups bigint, min_ts timestamp, max_ts timestamp",
    sort_by=("year", "month"),
)
BIC_CLUSTERS = TableSpec(
    "bic_active_clusters",
    "week int, date timestamp, instance_size string, clusters_with_bi_connector bigint",
    sort_by=("week", "date", "instance_size"),
)
CONNECTOR_TABLES = (
    *NEW_VS_EXISTING.values(),
    *WEEKLY.values(),
    KAFKA_ROLES,
    BIC_CLUSTERS,
)


def run_connectors(
    warehouse: Warehouse, output: str, as_of: date, use_registry: bool = False
) -> None:
    """Refresh all seven tables from a single scan. All tables are staged before any is published.

    Computing first-seen dates requires a full history scan. With ``use_registry``, they are maintained in the
    registry instead, and the scan is limited to the reporting periods.
    """
    handshakes_df = warehouse.handshakes
    clusters_df = warehouse.clusters
    catalog = warehouse.catalog
    if use_registry:
        registry.register_arrivals(handshakes_df, output)
        handshakes_df = filter_event_range(
            handshakes_df, min(get_month_start(as_of, -6), connectors.KAFKA_ROLES_SINCE)
        )
    with cached(
        connectors.compact_connector_events(handshakes_df, catalog)
    ) as events_df:
        if use_registry:
            new_vs_existing_df = registry.new_vs_existing_by_registry(
                events_df, catalog, output, as_of
            )
        else:
            new_vs_existing_df = connectors.new_vs_existing(events_df, as_of)
        table_dfs = {
            **split_by_column(new_vs_existing_df, "connector", NEW_VS_EXISTING),
            **split_by_column(
                connectors.weekly_active_projects(events_df, as_of), "connector", WEEKLY
            ),
            KAFKA_ROLES: connectors.kafka_sink_source_monthly(events_df),
            BIC_CLUSTERS: connectors.bic_active_clusters(clusters_df, as_of),
        }
        overwrite_independent_tables(table_dfs, output)
