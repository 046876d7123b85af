"""Persistent registry of first-seen and last-seen timestamps per project and driver.

The registry allows classifying projects as new or existing without a full history scan. Each delivery appends
partial aggregates, which are merged on read or during compaction.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from hellometer.functions.calendar import valid_processed_date, truncate_to_month
from hellometer.operators import filters
from hellometer.operators.aggregates import get_first_seen
from hellometer.periods import get_month_start
from hellometer.reports.connectors import count_projects_by_status, with_status
from hellometer.session import collect_bounded
from hellometer.sources.catalog import DRIVER_CONNECTORS, Catalog
from hellometer.sources.files import StorageFolder
from hellometer.sources.tables import MAX_PARTITIONS, Batch, TableSpec


def _merge_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("gid", "d").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("handshakes").alias("handshakes"),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )


REGISTRY = TableSpec(
    "first_seen_registry",
    """gid string, d string, first_ts timestamp, last_ts timestamp, handshakes bigint,
    first_delivery int, last_delivery int""",
    combine=_merge_entries,
)


def register_delivery(handshakes_df: DataFrame, delivery_id: int, output: str) -> None:
    """Merge a delivery into the registry exactly once. Deliveries may arrive in any order.

    The delivery ID is committed atomically with the rows, so neither a redelivery nor a restart after an
    interruption double-counts handshakes.
    """
    REGISTRY.open(handshakes_df.sparkSession, output).append(
        _build_entries(handshakes_df, delivery_id), Batch(f"delivery {delivery_id}")
    )


def register_arrivals(handshakes_df: DataFrame, output: str) -> None:
    """Incrementally update the first-seen and last-seen timestamps from an append-only table.

    Only arrival days whose row count changed since the last checkpoint are read. The counts come from file footers
    if the table is partitioned by arrival day. Days may be reprocessed, so ``handshakes`` is not incremented.
    """
    checkpoint_folder = StorageFolder(
        handshakes_df.sparkSession, f"{output}/_registered"
    )
    arrival_day = coalesce(valid_processed_date(), lit("other"))
    checkpoint = checkpoint_folder.latest_record()
    counts_by_day = dict(
        collect_bounded(
            handshakes_df.groupBy(arrival_day).count(),
            MAX_PARTITIONS,
            "the list of arrival days",
        )
    )
    changed_days = [
        day
        for day, row_count in counts_by_day.items()
        if checkpoint.get("rows", {}).get(day) != row_count
    ]
    if changed_days:
        REGISTRY.open(handshakes_df.sparkSession, output).append(
            _build_entries(handshakes_df.filter(arrival_day.isin(changed_days)), None)
        )
        checkpoint_folder.add_record({"rows": counts_by_day}, after=checkpoint)


def new_vs_existing_by_registry(
    events_df: DataFrame, catalog: Catalog, output: str, as_of: date, months: int = 6
) -> DataFrame:
    """Build the Spark and Kafka new-versus-existing report, reading events only for the reporting period.

    Fails if an event is unregistered or predates its first-seen timestamp, rather than classifying the project as new.
    """
    join_keys = ["connector", "gid"]
    start = get_month_start(as_of, -months)
    end = get_month_start(as_of)
    period_events_df = filters.filter_attributable(
        filters.filter_arrival_range(
            filters.filter_event_range(events_df, start, end), start, end
        )
    )
    period_events_df = period_events_df.filter(
        col("connector").isin(*DRIVER_CONNECTORS)
    ).withColumn("month", truncate_to_month())
    registry_df = (
        REGISTRY.open(events_df.sparkSession, output)
        .read()
        .withColumnRenamed("first_ts", "ts")
    )
    first_seen_df = get_first_seen(
        filters.get_connector_events(registry_df, catalog, DRIVER_CONNECTORS),
        join_keys,
        "first_use",
    )
    validated_first_use = expr(
        "if(first_use <= ts, first_use, raise_error('the registry is older than the handshakes'))"
    )
    monthly_df = get_first_seen(period_events_df, [*join_keys, "month"], "ts").join(
        first_seen_df, join_keys, "left"
    )
    return count_projects_by_status(
        with_status(monthly_df.withColumn("first_use", validated_first_use))
    )


def _build_entries(handshakes_df: DataFrame, delivery_id: int | None) -> DataFrame:
    usage_df = filters.filter_attributable(handshakes_df).filter("d IS NOT NULL")
    delivery_col = lit(delivery_id).cast("int")
    count_increment = lit(int(delivery_id is not None))
    delivery_columns = {
        "handshakes": count_increment,
        "first_delivery": delivery_col,
        "last_delivery": delivery_col,
    }
    return _merge_entries(
        usage_df.selectExpr("gid", "d", "ts AS first_ts", "ts AS last_ts").withColumns(
            delivery_columns
        )
    )
