"""Ingest a stream of raw JSON batches as flat handshakes, storing each batch exactly once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from hellometer.functions.calendar import truncate_to_day
from hellometer.operators.joins import join_lookup
from hellometer.plans.ingest import FLAT_LAKE, QUARANTINED_LINES, flatten_batches
from hellometer.session import cached, materialize
from hellometer.sources import dump
from hellometer.sources.inputs import NESTED_HANDSHAKES
from hellometer.sources.tables import Batch, Table, TableSpec
from hellometer.streaming.feeds import start_feed

LIVE_HANDSHAKES = replace(FLAT_LAKE, name="live_handshakes")
LIVE_QUARANTINE = replace(QUARANTINED_LINES, name="live_dump_quarantine")
# A narrow index of every line ever accepted, so that detecting redeliveries never scans the handshakes table.
ACCEPTED_LINES = TableSpec(
    "live_accepted_lines",
    "batch_id string, line_no bigint, event_date date",
    sort_by=("batch_id",),
)


def start_dump_ingest(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that stores the handshakes of valid lines and quarantines invalid lines.

    Lines are deduplicated by batch id, keeping the lowest line number regardless of arrival order.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        index = ACCEPTED_LINES.open(spark, output)
        with cached(batch_df), cached(
            _select_earliest_lines(batch_df, index)
        ) as accepted_df:
            LIVE_QUARANTINE.open(spark, output).append(
                batch_df.filter("problem IS NOT NULL"), batch
            )
            _store_handshakes(LIVE_HANDSHAKES.open(spark, output), accepted_df, batch)
            # Deduplication depends on the index, so update it only after the handshakes are committed.
            index.append(accepted_df, batch)

    tables_to_compact = [ACCEPTED_LINES, LIVE_HANDSHAKES, LIVE_QUARANTINE]
    return start_feed(
        dump.parse_lines(lines),
        "dump_ingest",
        output,
        process_batch,
        every,
        tables_to_compact,
    )


def _select_earliest_lines(parsed_df: DataFrame, index: Table) -> DataFrame:
    """Return the new valid lines that are the earliest for their batch id, with any superseded in ``displaces``."""
    deduped_df = dump.flag_duplicates(parsed_df).filter("problem IS NULL")
    # Ids are prefixed with their storage time, so filtering on the micro-batch's id range skips most of the
    # sorted index.
    ids_df = parsed_df.filter("problem IS NULL").select("batch_id")
    existing_df = (
        index.look_up(ids_df)
        .filter(
            col("batch_id").between(
                *ids_df.agg(F.min("batch_id"), F.max("batch_id")).first()
            )
        )
        .groupBy("batch_id")
        .agg(expr("min(struct(line_no, event_date)) AS displaces"))
    )
    joined_df = join_lookup(
        deduped_df.drop("line"),
        materialize(existing_df, "holders"),
        "batch_id",
        "left",
        spread_by=None,
    )
    return joined_df.filter(
        "displaces IS NULL OR line_no < displaces.line_no"
    ).withColumn("event_date", truncate_to_day("rt"))


def _store_handshakes(table: Table, accepted_df: DataFrame, batch: Batch) -> None:
    """Append the accepted lines' handshakes, rewriting only the date partitions that contain superseded ones."""
    if table.has_taken(batch):
        return
    superseded_df = accepted_df.filter("displaces IS NOT NULL").select(
        "batch_id", "displaces.event_date"
    )
    affected_dates = table.partitions_of(superseded_df)
    retained_df = table.read(affected_dates).join(
        superseded_df, "batch_id", "left_anti"
    )
    incoming_df = flatten_batches(NESTED_HANDSHAKES.normalize(accepted_df))
    table.publish(
        table.stage(retained_df.unionByName(incoming_df)),
        drop=affected_dates,
        batch=batch,
    )
