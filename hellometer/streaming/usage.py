"""Streaming updates for the daily and monthly usage tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.streaming import StreamingQuery

from hellometer.functions.calendar import arrival, truncate_to_month
from hellometer.operators.enrich import with_driver_family
from hellometer.operators.entries import explode_entries
from hellometer.operators.filters import filter_customer_handshakes
from hellometer.plans.daily import EXTERNAL_DAILY, INTERNAL_DAILY
from hellometer.plans.maintenance import MONTHLY_LAST_SEEN
from hellometer.plans.monthly import TRENDS
from hellometer.reports import usage
from hellometer.session import cached, collect_bounded, run_in_parallel
from hellometer.sources.catalog import Catalog
from hellometer.sources.tables import MAX_PARTITIONS, Batch, TableSpec
from hellometer.streaming.feeds import start_feed

LIVE_INTERNAL = TableSpec(
    "live_internal_daily", f"{INTERNAL_DAILY.schema}, c bigint", "usage_date"
)
LIVE_EXTERNAL = TableSpec(
    "live_external_daily", f"{EXTERNAL_DAILY.schema}, c bigint", "usage_date"
)
LIVE_HISTORY = replace(
    MONTHLY_LAST_SEEN,
    name="live_monthly_history",
    sort_by=("d",),
    combine=usage.monthly_last_seen,
)
LIVE_TRENDS = TableSpec("live_monthly_trends", f"{TRENDS.schema}, month date", "month")


def start_daily_usage(
    batches: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts both daily tables, including the current day; ``c`` is each row's connection count."""

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        spark = rows.sparkSession
        with cached(usage.daily_usage(rows, catalog)) as rollup:
            updates = {
                LIVE_INTERNAL.open(spark, output): usage.daily_internal_tools(rollup),
                LIVE_EXTERNAL.open(spark, output): usage.daily_external_apps(
                    rollup, catalog
                ),
            }
            run_in_parallel(
                spark,
                lambda table: table.upsert(
                    updates[table], _aggregate_connections, batch
                ),
                updates,
            )

    return start_feed(
        explode_entries(batches).select(*usage.CONFIG_COLUMNS, "a", "ts"),
        "daily_usage",
        output,
        process_batch,
        every,
    )


def _aggregate_connections(rows: DataFrame) -> DataFrame:
    keys = [column for column in rows.columns if column not in ("ts", "c")]
    return rows.groupBy(*keys).agg(F.max("ts").alias("ts"), F.sum("c").alias("c"))


def read_live_daily(spark: SparkSession, output: str) -> DataFrame:
    """Return the union of both live daily tables, with an ``audience`` column identifying the source."""
    return usage.union_audiences(
        LIVE_INTERNAL.open(spark, output).read(),
        LIVE_EXTERNAL.open(spark, output).read(),
    )


def start_monthly_trends(
    handshakes: DataFrame, catalog: Catalog, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the monthly history and driver-family trends, including the current month.

    Each micro-batch appends its configurations, and only the (month, family) pairs it contains are recomputed.
    """
    month_family_key = concat_ws(" ", "month", "family")

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        history = LIVE_HISTORY.open(rows.sparkSession, output)
        trends = LIVE_TRENDS.open(rows.sparkSession, output)
        with cached(usage.monthly_last_seen(rows)) as incoming_df:
            history.append(incoming_df, batch)
            keys_df = (
                with_driver_family(incoming_df)
                .select("month", month_family_key)
                .distinct()
            )
            affected = collect_bounded(
                keys_df, MAX_PARTITIONS, "the list of months and families"
            )
        if not affected:
            return
        months, keys = zip(*affected)
        recomputed_df = usage.monthly_driver_trends(
            with_driver_family(history.read(months)).filter(
                month_family_key.isin(*keys)
            )
        )
        unchanged_df = (
            trends.read(months)
            .withColumn("family", col("d"))
            .filter(~month_family_key.isin(*keys))
            .drop("family")
        )
        trends.replace_partitions(
            unchanged_df.unionByName(
                recomputed_df.withColumn("month", truncate_to_month())
            )
        )

    on_time_df = filter_customer_handshakes(handshakes, catalog).filter(
        arrival() == "timely"
    )
    return start_feed(
        on_time_df.select(*usage.CONFIG_COLUMNS, "ts"),
        "monthly_trends",
        output,
        process_batch,
        every,
        [LIVE_HISTORY],
    )
