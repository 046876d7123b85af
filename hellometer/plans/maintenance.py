"""Table maintenance jobs: re-aggregate, purge and merge late-arriving data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from hellometer.functions.calendar import arrival
from hellometer.operators import filters
from hellometer.operators.enrich import enrich_platform
from hellometer.operators.entries import explode_entries
from hellometer.periods import list_days
from hellometer.plans.daily import EXTERNAL_DAILY
from hellometer.reports import usage
from hellometer.session import cached, materialize
from hellometer.sources.catalog import DAILY_VENDOR, Catalog
from hellometer.sources.tables import Table, TableSpec, string_columns_ddl

_CONFIG_COLUMNS = string_columns_ddl(usage.CONFIG_COLUMNS)

DAILY_ROLLUP = TableSpec(
    "stats_daily_rollup",
    f"{_CONFIG_COLUMNS}, a string, usage_date date, ts timestamp",
    "usage_date",
)
EXTERNAL_STAGING = TableSpec(
    "stats_external_staging", f"{EXTERNAL_DAILY.schema}, a string"
)
# The external daily table plus staged_rows, which is null in partitions written by the daily job.
REGROUPED_DAILY = replace(
    EXTERNAL_DAILY, schema=f"{EXTERNAL_DAILY.schema}, staged_rows bigint"
)
# Monthly history with raw project IDs, used to match late-arriving rows.
MONTHLY_LAST_SEEN = TableSpec(
    "monthly_last_seen", f"month date, {_CONFIG_COLUMNS}, ts timestamp", "month"
)


def store_daily_rollup(batches_df: DataFrame, catalog: Catalog, output: str) -> Table:
    """Write the daily rollup with all application names, overwriting the partitions present in the input."""
    table = DAILY_ROLLUP.open(batches_df.sparkSession, output)
    table.replace_partitions(
        usage.daily_client_rollup(explode_entries(batches_df), catalog)
    )
    return table


def purge_external_apps(table: Table, catalog: Catalog, start: date, end: date) -> None:
    """Delete customer-application rows in ``[start, end)`` from a table partitioned by day.

    Only those partitions are read. Retained rows are fully staged before an atomic commit replaces the old rows,
    so an interrupted run loses no data. The old files remain in storage until the retention policy removes them.
    """
    days = list_days(start, end)
    retained_df = table.read(days).filter(catalog.matches(DAILY_VENDOR))
    table.publish(table.stage(retained_df), drop=days)


def delete_days(table: Table, start: date, end: date) -> None:
    """Drop the daily partitions in ``[start, end)`` without reading any rows."""
    table.publish({}, drop=list_days(start, end))


def stage_external_apps(batches_df: DataFrame, catalog: Catalog, output: str) -> None:
    """Overwrite the staging table with enriched customer rows, keeping the application name."""
    rollup_df = usage.daily_client_rollup(
        filters.exclude_internal_apps(explode_entries(batches_df), catalog), catalog
    )
    EXTERNAL_STAGING.open(batches_df.sparkSession, output).replace(
        enrich_platform(rollup_df, catalog, "daily")
    )


def aggregate_staging_to_daily(spark: SparkSession, output: str) -> Table:
    """Aggregate the staging table into the external daily table, overwriting the partitions of the staged days.

    This does not mark any day as complete, so the daily job still loads the days it has not loaded itself.
    """
    target_table = REGROUPED_DAILY.open(spark, output)
    target_table.replace_partitions(
        usage.aggregate_enriched_rows(EXTERNAL_STAGING.open(spark, output).read())
    )
    return target_table


def load_on_time_history(
    handshakes_df: DataFrame, catalog: Catalog, output: str
) -> None:
    """Write each month's client configurations, using only handshakes that arrived in time for its regular load."""
    on_time_df = filters.filter_customer_handshakes(handshakes_df, catalog).filter(
        arrival() == "timely"
    )
    MONTHLY_LAST_SEEN.open(handshakes_df.sparkSession, output).replace_partitions(
        usage.monthly_last_seen(on_time_df)
    )


def merge_late_rows(
    handshakes_df: DataFrame, catalog: Catalog, output: str
) -> DataFrame:
    """Upsert late-arriving handshakes into the monthly history and return the merge action for each key.

    ``action`` is 'insert', 'update' or 'unchanged'; ``old_ts`` and ``ts`` are the stored timestamps before and
    after the merge. Only changed partitions are rewritten, so merging the same rows again is a no-op.
    """
    history_table = MONTHLY_LAST_SEEN.open(handshakes_df.sparkSession, output)
    key_columns = ["month", *usage.CONFIG_COLUMNS]
    # Wrap the key columns in a struct for a null-safe join, matching groupBy semantics.
    join_key = struct(*key_columns).alias("key")
    late_handshakes_df = filters.filter_customer_handshakes(
        handshakes_df, catalog
    ).filter(arrival() == "late")
    with cached(usage.monthly_last_seen(late_handshakes_df)) as late_df:
        existing_df = history_table.read(history_table.partitions_of(late_df)).select(
            join_key, col("ts").alias("old_ts")
        )
        joined_df = late_df.select(join_key, "ts").join(existing_df, "key", "left")
        changes_df = joined_df.selectExpr(
            "key.*",
            "CASE WHEN old_ts IS NULL THEN 'insert' WHEN ts > old_ts THEN 'update' ELSE 'unchanged' END AS action",
            "old_ts",
            "greatest(old_ts, ts) AS ts",
        )
        changes_df = materialize(changes_df, "late-changes")
    history_table.upsert(
        changes_df.filter("action != 'unchanged'").select(*key_columns, "ts"),
        usage.monthly_last_seen,
    )
    return changes_df
