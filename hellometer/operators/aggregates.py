"""Aggregations shared across reports. Each uses partial aggregation before the shuffle, so hot keys stay cheap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, expr, unix_micros


def last_seen(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest ``ts`` per key. Null and empty key values form separate groups."""
    return df.groupBy(*keys).agg(F.max("ts").alias("ts"))


def get_first_seen(
    df: DataFrame, keys: Sequence[str], output_col: str = "first_ts"
) -> DataFrame:
    """Return the earliest ``ts`` per key."""
    return df.groupBy(*keys).agg(F.min("ts").alias(output_col))


def get_distinct_keys(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Return the distinct combinations of the key columns."""
    return df.select(*keys).distinct()


def count_distinct_projects(
    df: DataFrame, keys: Sequence[str | Column], output_col: str = "projects"
) -> DataFrame:
    """Return the exact distinct project count per key, with ``min_ts`` and ``max_ts`` over all the key's rows."""
    return df.groupBy(*keys).agg(
        count_distinct("gid").alias(output_col),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def compute_project_shares(
    df: DataFrame, group_cols: Sequence[str], member_col: str
) -> DataFrame:
    """Count each member's distinct ``projects`` and compute their ``share`` of the group's distinct projects.

    A project can count towards several members, so the group total is a separate distinct count, computed in
    the same pass with grouping sets.
    """
    keys = [*group_cols, member_col]
    counts = (
        get_distinct_keys(df, [*keys, "gid"])
        .groupingSets([keys, list(group_cols)], *keys)
        .agg(
            count_distinct("gid").alias("projects"),
            expr(f"grouping({member_col}) = 1 AS whole_group"),
        )
    )
    share = col("projects") / F.max("projects").over(Window.partitionBy(*group_cols))
    return (
        counts.withColumn("share", share).filter("NOT whole_group").drop("whole_group")
    )


def count_distinct_if(
    df: DataFrame,
    keys: Sequence[str | Column],
    id_col: str,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Count the distinct non-null ids with a matching row, per key and named condition; 0 if none match.

    Flags are aggregated per id and then counted, because multiple distinct aggregates would expand every row
    once per aggregate.
    """
    flags = df.groupBy(*keys, id_col).agg(
        *(bool_or(cond).alias(name) for name, cond in conditions.items())
    )
    counts = [
        expr(f"count({id_col}) FILTER (WHERE {name}) AS {name}") for name in conditions
    ]
    return flags.groupBy(*flags.columns[: len(keys)]).agg(*counts)


def top_by_weight(value_col: str, weight_col: str) -> Column:
    """Return an aggregate that selects the non-null value with the highest weight. Ties go to the lowest in byte order."""
    return expr(
        f"(min(struct(-{weight_col}, {value_col})) FILTER (WHERE {value_col} IS NOT NULL)).{value_col}"
    )


def get_high_water_mark(df: DataFrame) -> datetime | None:
    """Return the latest ``ts`` as a UTC datetime, or None if there are no timestamps."""
    micros = df.agg(unix_micros(F.max("ts"))).first()[0]
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )
