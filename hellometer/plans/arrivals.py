"""Incrementally sync the daily tables by ingestion time rather than event time, to capture late-arriving data.

The daily job resumes after its latest loaded day, so it misses batches ingested after their day was loaded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from hellometer.functions.calendar import utc_midnight
from hellometer.operators.entries import explode_entries
from hellometer.operators.filters import filter_event_range
from hellometer.periods import as_day
from hellometer.plans.daily import EXTERNAL_DAILY, INTERNAL_DAILY, mark_days_completed
from hellometer.reports import usage
from hellometer.session import cached, collect_bounded
from hellometer.sources.files import StorageFolder
from hellometer.sources.inputs import STORED_AT_SQL
from hellometer.sources.tables import MAX_PARTITIONS, Batch, TableSpec, stage_tables
from hellometer.sources.warehouse import Warehouse

SYNC_CHANGES = TableSpec(
    "daily_sync_changes",
    """run_date date, audience string, usage_date date, rows_added bigint, rows_updated bigint, row_count bigint,
    projects_added bigint, behind_mark boolean""",
)

_MERGE_KEY = (*usage.CONFIG_COLUMNS, "a", "usage_date", "day", "month", "year")


def sync_daily(warehouse: Warehouse, output: str, as_of: date) -> None:
    """Upsert the batches that became eligible since the last run into both daily tables, and log the changes.

    A batch is eligible once it has been ingested and its event day has ended. If its ID has no ingestion time, the
    event time is used. The upsert keeps the latest timestamp per key, so batches can be safely reprocessed after a
    failure. The change log is written first and exactly once, and the checkpoint is advanced last.
    """
    spark = warehouse.spark
    catalog = warehouse.catalog
    checkpoint_store = StorageFolder(spark, f"{output}/_daily_sync")
    checkpoint = checkpoint_store.latest_record()
    eligible_ts = expr(f"greatest({STORED_AT_SQL}, ts)")
    batches_df = filter_event_range(warehouse.batches, end=as_of).filter(
        eligible_ts < utc_midnight(as_of)
    )
    if "read_until" in checkpoint:
        if as_day(checkpoint["read_until"]) >= as_of:
            return
        batches_df = batches_df.filter(
            eligible_ts >= utc_midnight(as_day(checkpoint["read_until"]))
        )

    internal_table = INTERNAL_DAILY.open(spark, output)
    external_table = EXTERNAL_DAILY.open(spark, output)
    with cached(
        usage.daily_usage(explode_entries(batches_df), catalog).select(
            *_MERGE_KEY, "ts"
        )
    ) as incoming_df:
        days = external_table.partitions_of(incoming_df)
        existing_df = usage.union_audiences(
            internal_table.read(days), external_table.read(days)
        ).selectExpr(*_MERGE_KEY, "ts", "ts AS old_ts")
        combined_df = existing_df.unionByName(incoming_df, allowMissingColumns=True)
        merged_df = combined_df.groupBy(*_MERGE_KEY).agg(
            F.max("ts").alias("ts"), F.max("old_ts").alias("old_ts")
        )
        with cached(merged_df), cached(
            _summarize_changes(
                merged_df, as_of, max(external_table.partitions(), default=None)
            )
        ) as changes_df:
            changed_partitions = collect_bounded(
                changes_df.select("audience", "usage_date"),
                2 * MAX_PARTITIONS,
                "the changes",
            )

            def filter_changed_partitions(audience: str) -> DataFrame:
                return merged_df.filter(
                    col("usage_date").isin(
                        [
                            day
                            for changed_audience, day in changed_partitions
                            if changed_audience == audience
                        ]
                    )
                )

            table_dfs = {
                INTERNAL_DAILY: usage.daily_internal_tools(
                    filter_changed_partitions("internal")
                ),
                EXTERNAL_DAILY: usage.daily_external_apps(
                    filter_changed_partitions("external"), catalog
                ),
            }
            SYNC_CHANGES.open(spark, output).append(
                changes_df, Batch("sync", as_of.toordinal())
            )
            for table, staged in stage_tables(table_dfs, output).items():
                table.publish(staged, drop=staged)
    mark_days_completed(spark, output, days)
    checkpoint_store.add_record({"read_until": str(as_of)}, after=checkpoint)


def _summarize_changes(
    merged_df: DataFrame, run_date: date, last_stored_day: str | None
) -> DataFrame:
    """Summarize changes per audience and day. ``behind_mark`` flags days that the daily job would have skipped."""
    audience = expr("if(a IS NULL, 'external', 'internal') AS audience")
    project_counts_df = merged_df.groupBy(audience, "usage_date", "gid").agg(
        expr("count_if(old_ts IS NULL) AS added"),
        expr("count_if(ts > old_ts) AS updated"),
        count("*").alias("n"),
    )
    daily_counts_df = project_counts_df.groupBy("audience", "usage_date").agg(
        F.sum("added").alias("rows_added"),
        F.sum("updated").alias("rows_updated"),
        F.sum("n").alias("row_count"),
        expr("count(gid) FILTER (WHERE added = n) AS projects_added"),
    )
    is_late = (col("usage_date") <= last_stored_day) if last_stored_day else lit(False)
    audit_cols = {"run_date": lit(run_date), "behind_mark": is_late}
    return daily_counts_df.filter("rows_added + rows_updated > 0").withColumns(
        audit_cols
    )
