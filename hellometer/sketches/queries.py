"""Named queries that run the approximate aggregations on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hellometer.session import resolve_output_folder
from hellometer.sketches import distinct, frequencies
from hellometer.sources.warehouse import Warehouse


def approx_driver_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly distinct projects per driver family and version, over the full history."""
    return distinct.estimate_trends(Warehouse(spark, folder).activity)


def approx_project_rollups(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily project sketches per driver, then roll them up to longer periods without rereading the input."""
    table = distinct.DAILY_SKETCHES.open(spark, resolve_output_folder(spark, output))
    table.replace_partitions(
        distinct.build_daily_sketches(Warehouse(spark, folder).activity)
    )
    return distinct.roll_up_sketches(table.read())


def approx_family_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many projects use each pair of driver families in the same month."""
    return distinct.estimate_overlap(Warehouse(spark, folder).activity)


def approx_connection_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of daily connections per project for each driver, to detect poor connection pooling."""
    return frequencies.estimate_connection_percentiles(
        Warehouse(spark, folder).activity
    )


def approx_heavy_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent application names, as candidates for the vendor tool lists."""
    warehouse = Warehouse(spark, folder)
    return frequencies.find_frequent_applications(
        warehouse.handshakes, warehouse.catalog
    )
