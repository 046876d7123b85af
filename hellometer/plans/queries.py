"""Batch jobs exposed as named queries. Each reads a folder of input tables and returns the data it wrote.

If ``output`` is omitted, tables are written to a new scratch directory.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, month, trunc, when, year

from hellometer.functions.clients import driver_family
from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators.filters import (
    get_connector_events,
    filter_customer_handshakes,
    filter_event_range,
    filter_monthly_load_windows,
)
from hellometer.periods import DEFAULT_AS_OF, add_days, as_day, get_month_start
from hellometer.plans import (
    arrivals,
    connectors,
    daily,
    dev_tools,
    export,
    ingest,
    maintenance,
    monthly,
    refresh,
    registry,
)
from hellometer.reports import connectors as connector_reports
from hellometer.reports.usage import CONFIG_COLUMNS
from hellometer.session import (
    cached,
    create_literal_df,
    resolve_output_folder,
    create_scratch_path,
)
from hellometer.sources import dump
from hellometer.sources.catalog import Profile
from hellometer.sources.tables import (
    read_split_tables,
    overwrite_independent_tables,
    split_by_column,
)
from hellometer.sources.warehouse import Warehouse


def daily_usage_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    start: date | str | None = None,
    end: date | str | None = None,
    overlap_days: int | None = None,
) -> DataFrame:
    """Load the complete days before ``as_of`` and return the vendor-tool and customer-application tables.

    A rerun overwrites its partitions, picking up late-arriving batches. ``start`` and ``end`` restrict the date
    range; ``overlap_days`` restricts it to the pending days plus that many preceding days.
    """
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    end = as_day(end or as_of)
    batches_df = filter_event_range(warehouse.batches, start and as_day(start), end)
    if overlap_days is not None:
        batches_df = daily.get_pending_rows(batches_df, output, end, overlap_days)
    daily.load_days(batches_df, warehouse.catalog, output)
    return daily.read_daily(spark, output).select(
        "audience", *CONFIG_COLUMNS, "a", "day", "month", "year", "ts", *PARSED_COLUMNS
    )


def daily_usage_catch_up(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    idle_days: int = 8,
) -> DataFrame:
    """Run the daily job before and after a gap of ``idle_days`` and report which run wrote each day."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    daily.run_daily(warehouse, output, add_days(as_of, -idle_days))
    last_initial_day = max(
        daily.EXTERNAL_DAILY.open(spark, output).partitions(), default=None
    )
    daily.run_daily(warehouse, output, as_of)
    # A scheduler may trigger the job twice; the second run is a no-op.
    daily.run_daily(warehouse, output, as_of)
    run_label = when(col("usage_date") <= last_initial_day, "initial").otherwise(
        "catch_up"
    )
    return (
        daily.read_daily(spark, output)
        .groupBy("audience", "usage_date", run_label.alias("run"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("gid").alias("projects"),
            F.max("ts").alias("last_ts"),
        )
    )


def monthly_usage_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load last month into the history, snapshot and trends tables, and return the snapshot."""
    output = resolve_output_folder(spark, output)
    _load_last_months(Warehouse(spark, folder), output, as_of, 1)
    return monthly.LATEST_MONTH.open(spark, output).read()


def monthly_trends_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 8,
) -> DataFrame:
    """Build the history for the last ``months`` months and return monthly project counts per driver family."""
    output = resolve_output_folder(spark, output)
    _load_last_months(Warehouse(spark, folder), output, as_of, months)
    return monthly.TRENDS.open(spark, output).read()


def monthly_load_gate(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 13,
) -> DataFrame:
    """Load the last ``months`` months and report whether each was loaded, empty or rejected for malformed IDs."""
    output = resolve_output_folder(spark, output)
    loads = _load_last_months(Warehouse(spark, folder), output, as_of, months)
    load_results_df = create_literal_df(
        spark,
        [(load.month, load.status, load.usage_rows, load.bad_rows) for load in loads],
        "month date, status string, usage_rows bigint, bad_rows bigint",
    )
    stored_counts_df = (
        monthly.HISTORY.open(spark, output)
        .read()
        .groupBy("month")
        .agg(count("*").alias("stored_rows"))
    )
    return load_results_df.join(stored_counts_df, "month", "left").fillna(
        0, ["stored_rows"]
    )


def _load_last_months(
    warehouse: Warehouse, output: str, as_of: date, months: int
) -> list[monthly.MonthLoadResult]:
    start = get_month_start(as_of, -months)
    end = get_month_start(as_of)
    return monthly.load_months(
        warehouse.handshakes, warehouse.catalog, output, start, end
    )


def connector_reports_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh the seven connector tables and return their row counts and metric totals per week or month."""
    output = resolve_output_folder(spark, output)
    connectors.run_connectors(Warehouse(spark, folder), output, as_of)
    month_expr = "make_date(year, month, 1)"
    period_and_metric_by_table = {
        **dict.fromkeys(
            connectors.NEW_VS_EXISTING.values(), (month_expr, "count_projects")
        ),
        **dict.fromkeys(connectors.WEEKLY.values(), ("date(week)", "groups_count")),
        connectors.KAFKA_ROLES: (month_expr, "count_groups"),
        connectors.BIC_CLUSTERS: ("date(date)", "clusters_with_bi_connector"),
    }
    metric_dfs = [
        spec.open(spark, output)
        .read()
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"{period_expr} AS period",
            f"{metric_column} AS figure",
        )
        for spec, (period_expr, metric_column) in period_and_metric_by_table.items()
    ]
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy("table_name", "period")
        .agg(count("*").alias("row_count"), F.sum("figure").alias("total"))
    )


def connector_new_vs_existing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish new and existing project counts for the Spark and Kafka connectors over the last six months."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    events_df = get_connector_events(
        warehouse.handshakes, warehouse.catalog, connectors.NEW_VS_EXISTING
    )
    with cached(connector_reports.new_vs_existing(events_df, as_of)) as report_df:
        overwrite_independent_tables(
            split_by_column(report_df, "connector", connectors.NEW_VS_EXISTING), output
        )
    return read_split_tables(spark, output, "connector", connectors.NEW_VS_EXISTING)


def connector_weekly_projects(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish weekly active project counts for the three connectors over the current and previous eight weeks."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    events_df = get_connector_events(warehouse.handshakes, warehouse.catalog)
    with cached(
        connector_reports.weekly_active_projects(events_df, as_of)
    ) as report_df:
        overwrite_independent_tables(
            split_by_column(report_df, "connector", connectors.WEEKLY), output
        )
    return read_split_tables(spark, output, "connector", connectors.WEEKLY)


def bic_active_clusters(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the number of clusters with the BI connector enabled, by week and instance size."""
    table = connectors.BIC_CLUSTERS.open(spark, resolve_output_folder(spark, output))
    table.replace(
        connector_reports.bic_active_clusters(Warehouse(spark, folder).clusters, as_of)
    )
    return table.read()


def kafka_sink_source_monthly(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish monthly project counts by Kafka connector role: sink, source or unspecified."""
    warehouse = Warehouse(spark, folder)
    events_df = get_connector_events(warehouse.handshakes, warehouse.catalog, ["kafka"])
    table = connectors.KAFKA_ROLES.open(spark, resolve_output_folder(spark, output))
    table.replace(connector_reports.kafka_sink_source_monthly(events_df))
    return table.read()


def dev_tool_reports_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Add last month's paying and free organisations to the three tool tables, and return those rows."""
    output = resolve_output_folder(spark, output)
    dev_tools.run_dev_tools(Warehouse(spark, folder), output, as_of)
    reports_df = read_split_tables(spark, output, "tool", dev_tools.TOOL_TABLES)
    return reports_df.filter(col("report_month") == get_month_start(as_of, -1)).drop(
        "report_month"
    )


def dev_tool_history_backfill(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 7,
) -> DataFrame:
    """Backfill the tool tables for the last ``months`` months, restate the month before last, and return all rows."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    dev_tools.backfill_dev_tools(
        warehouse, output, get_month_start(as_of, -months), get_month_start(as_of)
    )
    dev_tools.backfill_dev_tools(
        warehouse, output, get_month_start(as_of, -2), get_month_start(as_of, -1)
    )
    return read_split_tables(spark, output, "tool", dev_tools.TOOL_TABLES).drop("month")


def full_refresh_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run a partial refresh (usage jobs only) followed by a full refresh, and return each table's row count."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    refresh.run_refresh(warehouse, output, as_of, ["daily", "monthly"])
    for error in refresh.run_refresh(warehouse, output, as_of).values():
        if not isinstance(error, monthly.LoadRejectedError):
            raise error
    return refresh.count_table_rows(spark, output)


def dump_ingest(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Ingest the JSON export from text files and return each line's status: accepted, or the rejection reason."""
    export_path = create_scratch_path(spark, "export")
    output = resolve_output_folder(spark, output)
    dump.write_numbered_export(Warehouse(spark, folder).dump_lines, export_path)
    ingest.ingest_export(dump.read_numbered_export(spark, export_path), output)
    return ingest.read_ingest_status(spark, output)


def flatten_to_warehouse(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Flatten the nested source into a lake table with one row per handshake."""
    return ingest.load_flat_lake(
        Warehouse(spark, folder).batches, resolve_output_folder(spark, output)
    ).read()


def platform_enrichment(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    profile: Profile = "monthly",
) -> DataFrame:
    """Write the enriched handshakes and return the parsed fields and row count per driver and platform string."""
    warehouse = Warehouse(spark, folder)
    table = ingest.enrich_table(
        warehouse.handshakes,
        warehouse.catalog,
        resolve_output_folder(spark, output),
        profile,
    )
    counts_df = (
        table.read()
        .groupBy("d", "p", *PARSED_COLUMNS)
        .agg(count("*").alias("handshakes"))
    )
    return counts_df.select("d", "p", "handshakes", *PARSED_COLUMNS)


def regroup_enriched_staging(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Stage enriched per-application rows and aggregate them into the external daily table."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    maintenance.stage_external_apps(warehouse.batches, warehouse.catalog, output)
    aggregated_df = maintenance.aggregate_staging_to_daily(spark, output).read()
    return aggregated_df.select(
        *CONFIG_COLUMNS, "day", "month", "year", *PARSED_COLUMNS, "ts", "staged_rows"
    )


def purge_external_rows(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the daily rollup, purge last month's customer-application rows, and return the remaining rows."""
    warehouse = Warehouse(spark, folder)
    table = maintenance.store_daily_rollup(
        warehouse.batches, warehouse.catalog, resolve_output_folder(spark, output)
    )
    maintenance.purge_external_apps(
        table, warehouse.catalog, get_month_start(as_of, -1), get_month_start(as_of)
    )
    return table.read()


def late_rows_merge(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the monthly history, upsert late-arriving handshakes, and return the changes."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    maintenance.load_on_time_history(warehouse.handshakes, warehouse.catalog, output)
    return maintenance.merge_late_rows(warehouse.handshakes, warehouse.catalog, output)


def registry_new_vs_existing(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Update the first-seen registry with new handshakes and use it to count new and existing connector projects."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    registry.register_arrivals(warehouse.handshakes, output)
    events_df = get_connector_events(
        warehouse.handshakes, warehouse.catalog, connectors.NEW_VS_EXISTING
    )
    return registry.new_vs_existing_by_registry(
        events_df, warehouse.catalog, output, as_of
    )


def daily_arrival_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    weeks: int = 3,
) -> DataFrame:
    """Sync the daily tables by ingestion time at weekly intervals and return the changes per run and day."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    for weeks_ago in reversed(range(weeks)):
        arrivals.sync_daily(warehouse, output, add_days(as_of, -7 * weeks_ago))
    return arrivals.SYNC_CHANGES.open(spark, output).read()


def lake_migration_job(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    months: int = 3,
) -> DataFrame:
    """Migrate the source and export to one lake, load recent months from it, and return trends with row counts."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    # Simulate a trial migration followed by the real one; the second run overwrites the first.
    for _ in range(2):
        lake_table = ingest.migrate_to_lake(
            warehouse.batches, warehouse.dump_lines, output
        )
    migrated_warehouse = Warehouse(
        spark, folder, paths={lake_table.spec.name: lake_table.path}
    )
    _load_last_months(migrated_warehouse, output, as_of, months)

    def count_by_month_and_family(df: DataFrame, count_column: str) -> DataFrame:
        group_keys = (
            year("ts").alias("y"),
            month("ts").alias("m"),
            driver_family().alias("d"),
        )
        return df.groupBy(*group_keys).agg(count("*").alias(count_column))

    loaded_df = filter_monthly_load_windows(
        migrated_warehouse.handshakes,
        get_month_start(as_of, -months),
        get_month_start(as_of),
    )
    return (
        monthly.TRENDS.open(spark, output)
        .read()
        .join(
            count_by_month_and_family(
                monthly.HISTORY.open(spark, output).read(), "usage_rows"
            ),
            ["y", "m", "d"],
        )
        .join(
            count_by_month_and_family(
                filter_customer_handshakes(loaded_df, migrated_warehouse.catalog),
                "handshakes",
            ),
            ["y", "m", "d"],
            "left",
        )
    )


def result_documents_export(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all complete months, export the history as JSON documents, and return the parsed export."""
    warehouse = Warehouse(spark, folder)
    output = resolve_output_folder(spark, output)
    end = get_month_start(as_of)
    start = (
        filter_event_range(warehouse.handshakes, end=end)
        .agg(trunc(F.min("ts"), "month"))
        .first()[0]
    )
    if start is not None:
        monthly.load_months(warehouse.handshakes, warehouse.catalog, output, start, end)
    return export.parse_documents(export.export_history(spark, output).read())
