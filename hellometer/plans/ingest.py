"""Ingest handshakes into the data lake: parse JSON exports into nested batches and flatten them into rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from hellometer.functions.calendar import truncate_to_day
from hellometer.functions.platform import PARSED_COLUMNS
from hellometer.operators.enrich import enrich_platform
from hellometer.operators.entries import explode_entries
from hellometer.session import cached
from hellometer.sources import dump
from hellometer.sources.catalog import Catalog, Profile
from hellometer.sources.inputs import (
    FLAT_HANDSHAKES,
    FLAT_COLUMN_NAMES,
    FLATTENED_BATCHES,
    HANDSHAKE_COLUMNS,
    NESTED_HANDSHAKES,
    STORED_AT_SQL,
)
from hellometer.sources.tables import (
    Table,
    TableSpec,
    is_clustered_by,
    overwrite_table_group,
    small_splits,
    string_columns_ddl,
)

ACCEPTED_BATCHES = TableSpec(
    "dump_batches", f"{NESTED_HANDSHAKES.schema}, line_no bigint"
)
QUARANTINED_LINES = TableSpec(
    "dump_quarantine", "line_no bigint, line string, problem string"
)
FLAT_LAKE = TableSpec(FLATTENED_BATCHES.name, FLATTENED_BATCHES.schema, "event_date")
WAREHOUSE_LAKE = TableSpec(
    FLAT_HANDSHAKES.name, FLAT_HANDSHAKES.schema, "processed_date"
)
ENRICHED_HANDSHAKES = TableSpec(
    "handshakes_enriched",
    f"{HANDSHAKE_COLUMNS}, processed_date string, {string_columns_ddl(PARSED_COLUMNS)}",
)


def ingest_export(lines_df: DataFrame, output: str) -> None:
    """Write an export's valid batches and quarantine invalid or duplicate lines with their raw text and reason.

    Both tables describe the same export, so each run overwrites both, even if there is nothing to quarantine.
    An empty export leaves both unchanged.
    """
    with cached(dump.parse_lines(lines_df)) as parsed_df:
        flagged_df = dump.flag_duplicates(parsed_df)
        dfs_by_table = {
            ACCEPTED_BATCHES: flagged_df.filter("problem IS NULL"),
            QUARANTINED_LINES: flagged_df.filter("problem IS NOT NULL"),
        }
        overwrite_table_group(dfs_by_table, output)


def read_ingest_status(spark: SparkSession, output: str) -> DataFrame:
    """Return the ``status`` of each ingested line, with a batch summary for accepted lines."""
    accepted_df = ACCEPTED_BATCHES.open(spark, output).read()
    quarantined_df = QUARANTINED_LINES.open(spark, output).read()
    return accepted_df.selectExpr(
        "line_no",
        "'ok' AS status",
        "batch_id",
        "rt",
        "gid",
        "mv",
        "coalesce(array_size(entries), 0) AS entry_count",
        "concat_ws(';', entries.raw.application.name) AS applications",
    ).unionByName(
        quarantined_df.selectExpr("line_no", "problem AS status"),
        allowMissingColumns=True,
    )


def flatten_batches(batches_df: DataFrame) -> DataFrame:
    """Flatten nested batches to the schema of the flat lake table."""
    return explode_entries(batches_df.withColumn("event_date", truncate_to_day()))


def load_flat_lake(batches_df: DataFrame, output: str) -> Table:
    """Write one row per handshake, partitioned by event date, overwriting the partitions present in the input."""
    spark = batches_df.sparkSession
    with small_splits(spark):
        lake_table = replace(
            FLAT_LAKE, rebalance=not is_clustered_by(batches_df, truncate_to_day())
        ).open(spark, output)
        lake_table.replace_partitions(flatten_batches(batches_df))
    return lake_table


def migrate_to_lake(batches_df: DataFrame, lines_df: DataFrame, output: str) -> Table:
    """Overwrite the lake with the union of the source and export handshakes, using the warehouse layout.

    A handshake's ``processed_date`` is the date its batch was stored. Invalid lines are quarantined.
    """
    spark = batches_df.sparkSession
    ingest_export(lines_df, output)
    combined_df = batches_df.unionByName(
        NESTED_HANDSHAKES.normalize(ACCEPTED_BATCHES.open(spark, output).read())
    )
    dated_df = combined_df.selectExpr(
        "*", f"string(date({STORED_AT_SQL})) AS processed_date"
    )
    with small_splits(spark):
        is_clustered = is_clustered_by(dated_df, dated_df["processed_date"])
        lake_table = replace(WAREHOUSE_LAKE, rebalance=not is_clustered).open(
            spark, output
        )
        lake_table.replace(
            explode_entries(dated_df).withColumnsRenamed(FLAT_COLUMN_NAMES)
        )
    return lake_table


def enrich_table(
    handshakes_df: DataFrame,
    catalog: Catalog,
    output: str,
    profile: Profile = "monthly",
) -> Table:
    """Write all handshakes with the fields parsed from their platform strings. Requires no shuffle."""
    table = ENRICHED_HANDSHAKES.open(handshakes_df.sparkSession, output)
    table.replace(enrich_platform(handshakes_df, catalog, profile))
    return table
