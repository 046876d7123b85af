"""Derived columns computed from existing handshake fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, when

from hellometer.functions.clients import driver_family, is_project_id, parse_version
from hellometer.functions.platform import (
    PARSED_COLUMNS,
    parse_platform_field,
    matches_platform_style,
)
from hellometer.sources.catalog import Catalog, Profile


def enrich_platform(
    df: DataFrame, catalog: Catalog, profile: Profile = "monthly"
) -> DataFrame:
    """Parse language version, framework and JVM provider from ``p``, using the platform style of driver ``d``.

    No rows are dropped. All seven columns are null if ``p`` is missing or unparseable, or the driver has no style.
    Aggregate first where possible, so that the string is parsed only once per group.
    """
    styled_df = df.withColumn("_style", catalog.style(profile))
    validated_df = styled_df.withColumn(
        "_style", when(matches_platform_style("_style"), col("_style"))
    )
    return validated_df.withColumns(
        {name: parse_platform_field(name, "_style") for name in PARSED_COLUMNS}
    ).drop("_style")


def with_driver_family(df: DataFrame) -> DataFrame:
    return df.withColumn("family", driver_family())


def with_non_null_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column and drop the rows where it is null.

    A plain filter would be pushed down below any upstream aggregation, evaluating the expression for every raw
    row. Wrapping the expression in a generator blocks predicate pushdown.
    """
    return df.withColumn(name, explode(array(value))).filter(f"{name} IS NOT NULL")


def with_version(df: DataFrame) -> DataFrame:
    """Parse the numeric prefix of ``dv`` into ``version``, dropping rows without one."""
    return with_non_null_column(df, "version", parse_version())


def validate_project_ids(df: DataFrame) -> DataFrame:
    """Add a ``malformed_id`` flag and lowercase valid ``gid`` values. Null IDs are not flagged as malformed."""
    flagged_df = df.withColumn("malformed_id", isnotnull("gid") & ~is_project_id())
    return flagged_df.withColumn("gid", expr("if(malformed_id, gid, lower(gid))"))
