"""Validate warehouse handshakes against the monthly job's requirements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, isnull, lower, when

from hellometer.functions.calendar import arrival, valid_processed_date
from hellometer.functions.clients import is_project_id
from hellometer.sources.catalog import Catalog
from hellometer.sources.inputs import HANDSHAKE_COLUMNS
from hellometer.sources.tables import (
    TableSpec,
    is_clustered_by,
    overwrite_table_group,
    small_splits,
)

_COLUMNS = f"{HANDSHAKE_COLUMNS}, processed_date string"

# Partitioned by ``processed_date`` where it is a valid date. Other values go, unchanged, into one fallback partition.
VALID_HANDSHAKES = TableSpec(
    "handshakes_valid", f"{_COLUMNS}, id_lowered boolean, processed string", "processed"
)
QUARANTINED_HANDSHAKES = TableSpec(
    "handshakes_quarantine", f"{_COLUMNS}, verdict string"
)


def with_verdict(handshakes: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a ``verdict`` column with the first validation rule the row fails, or 'ok' if it passes them all."""
    verdict = (
        when(isnull("ts"), "no_time")
        .when(isnull("gid"), "no_project")
        .when(~is_project_id(), "bad_project_id")
        .when(isnull("d") | ~col("d").isin(catalog.driver_names()), "unlisted_driver")
        .when(arrival() != "timely", "outside_arrival")
        .otherwise("ok")
    )
    return handshakes.withColumn("verdict", verdict)


def validate_handshakes(handshakes: DataFrame, catalog: Catalog, output: str) -> None:
    """Write valid rows with lowercased project IDs, and quarantine invalid rows unchanged with their ``verdict``."""
    validated_df = with_verdict(handshakes, catalog)
    normalized_id_columns = {
        "id_lowered": expr("gid != lower(gid)"),
        "gid": lower("gid"),
    }
    with small_splits(handshakes.sparkSession):
        valid_spec = replace(
            VALID_HANDSHAKES,
            rebalance=not is_clustered_by(handshakes, valid_processed_date()),
        )
        dfs_by_table = {
            valid_spec: validated_df.filter("verdict = 'ok'").withColumns(
                {**normalized_id_columns, "processed": valid_processed_date()}
            ),
            QUARANTINED_HANDSHAKES: validated_df.filter("verdict != 'ok'"),
        }
        overwrite_table_group(dfs_by_table, output)


def summarize_validation(spark: SparkSession, output: str) -> DataFrame:
    """Count the stored rows and lowercased IDs per ``processed_date`` and ``verdict``."""
    valid_df = VALID_HANDSHAKES.open(spark, output).read()
    quarantined_df = QUARANTINED_HANDSHAKES.open(spark, output).read()
    return (
        valid_df.selectExpr("processed_date", "'ok' AS verdict", "id_lowered")
        .union(quarantined_df.selectExpr("processed_date", "verdict", "false"))
        .groupBy("processed_date", "verdict")
        .agg(
            count("*").alias("handshakes"), count_if("id_lowered").alias("ids_lowered")
        )
    )
