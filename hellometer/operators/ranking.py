"""Distributed ranks and running totals for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from hellometer.session import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an inclusive running total for each named value, and its group total as ``<name>_total``.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned, each
    partition is summed independently, and only the subtotals are combined. Summing a literal 1 gives a rank.
    The keys must be non-null, and the ordering must have no ties.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them consistent across both reads.
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumns(
        {**values, "_slice": spark_partition_id()}
    )
    partitioned_df = materialize(partitioned_df, "slices")

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets_df = subtotals_df.select(
        *keys,
        "_slice",
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(
                f"_before_{name}"
            )
            for name in values
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in values),
    )

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    cumulative_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: col(f"_before_{name}") + F.sum(name).over(cumulative_window)
        for name in values
    }
    temp_cols = ["_slice", *(f"_before_{name}" for name in values)]
    return (
        partitioned_df.join(offsets_df, [*keys, "_slice"])
        .withColumns(running_totals)
        .drop(*temp_cols)
    )
