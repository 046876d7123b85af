"""Approximate percentiles of connection counts, and the most frequent application names."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from hellometer.functions.calendar import truncate_to_day, truncate_to_month
from hellometer.session import materialize
from hellometer.sources.catalog import DAILY_VENDOR, MONTHLY_VENDOR, Catalog


def estimate_connection_percentiles(
    activity_df: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles of daily connections per project, by month and driver.

    The rank error is at most ``1 / accuracy`` of the number of project-days.
    """
    daily_df = activity_df.groupBy("d", "gid", truncate_to_day().alias("day")).agg(
        count("*").alias("connections")
    )
    summary_df = daily_df.groupBy(truncate_to_month("day").alias("month"), "d").agg(
        count("*").alias("project_days"),
        percentile_approx("connections", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("connections").alias("max_connections"),
    )
    percentile_exprs = ["q[0] AS p50", "q[1] AS p90", "q[2] AS p99"]
    return summary_df.selectExpr(
        "month", "d", "project_days", *percentile_exprs, "max_connections"
    )


def find_frequent_applications(
    handshakes_df: DataFrame, catalog: Catalog, min_share: float = 0.002
) -> DataFrame:
    """Find application names with at least ``min_share`` of the named handshakes, excluding known vendor tools.

    Names below half that share are never returned, and the count error is less than a quarter of it.
    Frequent-items sketches find the names in one pass without shuffling the long tail. Names are hashed into
    one shard per shuffle partition, so merging the sketches scales with the cluster.
    """
    threshold = 0.75 * min_share
    top_k = math.ceil(2 / min_share)
    # A sketch that tracks k items has a count error of at most 3.5 / k of its input rows.
    max_items_tracked = math.ceil(3.5 / (min_share / 4))
    num_shards = int(
        handshakes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    shards_df = (
        handshakes_df.filter("a IS NOT NULL")
        .filter(~catalog.matches(DAILY_VENDOR, MONTHLY_VENDOR))
        .groupBy(expr(f"pmod(hash(a), {num_shards}) AS shard"))
        .agg(
            count("*").alias("named"),
            expr(f"approx_top_k(a, {top_k}, {max_items_tracked}) AS top"),
        )
    )
    shards_df = materialize(shards_df, "name-sketches")
    min_count = threshold * shards_df.agg(F.sum("named")).scalar()
    return shards_df.selectExpr("inline(top) AS (a, approx_handshakes)").filter(
        col("approx_handshakes") >= min_count
    )
