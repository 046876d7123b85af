"""Gap filling and window aggregates for time series. Series length depends on the date range, not input volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

DateStep = Literal["day", "week", "month"]


def date_spine(first: date | str, last: date | str, step: DateStep = "day") -> Column:
    """Return a generator of dates from ``first`` to ``last`` inclusive. Each bound is a date or a column name."""
    start, stop = (
        lit(bound) if isinstance(bound, date) else col(bound) for bound in (first, last)
    )
    return explode(
        when(start <= stop, sequence(start, stop, expr(f"INTERVAL 1 {step}")))
    )


def expand_date_range(
    df: DataFrame,
    date_col: str,
    first: date | str,
    last: date | str,
    step: DateStep = "day",
) -> DataFrame:
    """Explode each row into one row per date in the range, without a join or shuffle."""
    return df.withColumn(date_col, date_spine(first, last, step))


def fill_gaps(
    spine_df: DataFrame, observed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the observed measures onto the spine, filling missing values with zero."""
    measures = [column for column in observed_df.columns if column not in keys]
    filled_measures = {measure: expr(f"coalesce({measure}, 0)") for measure in measures}
    return spine_df.join(observed_df, list(keys), "left").withColumns(filled_measures)


def zero_fill(
    series_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Sequence[str],
    step: DateStep = "day",
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add rows with zero measures for the dates missing from each key's series.

    Each row generates the dates up to the next row, so unlike a date spine join this reads the series only once.
    If ``first`` is given, each series is extended back to that date. If ``last`` is given, each series is
    extended or truncated to end at that date.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    row_date = col(date_col)
    gap_end = date_sub(lead(date_col).over(window), 1)
    ranges_df = series_df.withColumns(
        {
            "_observed": row_date,
            "_from": (
                row_date
                if first is None
                else when(row_number().over(window) == 1, first).otherwise(row_date)
            ),
            "_to": (
                coalesce(gap_end, row_date) if last is None else least(gap_end, last)
            ),
        }
    )
    filled_measures = {
        measure: expr(f"if({date_col} = _observed, {measure}, 0)")
        for measure in measures
    }
    return (
        expand_date_range(ranges_df, date_col, "_from", "_to", step)
        .withColumns(filled_measures)
        .drop("_observed", "_from", "_to")
    )


def global_window_aggregate(aggregate: Column) -> Column:
    """Aggregate over all rows. This runs in a single task, so use it only when the catalog bounds the key count."""
    return aggregate.over(Window.partitionBy())


def with_rolling_sums(
    series_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    sum_cols: Mapping[str, str],
    window_size: int = 30,
) -> DataFrame:
    """Add trailing sums over ``window_size`` rows, with ``sum_cols`` mapping output names to input columns.

    Each sum is a running total of the values entering and leaving the window, so the cost is independent of
    window size. Values must be non-null integers or decimals for the result to be exact.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    deltas = {
        name: col(input_col) - lag(input_col, window_size, 0).over(window)
        for name, input_col in sum_cols.items()
    }
    return series_df.withColumns(deltas).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in sum_cols}
    )


def assign_run_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_run_start: Column
) -> DataFrame:
    """Add a ``run`` ID that increments within each key whenever ``is_run_start`` is true (gaps and islands)."""
    cumulative_window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("run", is_run_start).withColumn(
        "run", count_if("run").over(cumulative_window)
    )
