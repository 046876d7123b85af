"""Markov chain model of the long-run share of each main driver, based on observed transitions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from hellometer.insights.families import compute_monthly_transitions
from hellometer.session import collect_bounded, create_literal_df
from hellometer.sources.catalog import MAX_CATALOG_ROWS

_STEADY_STATE_SCHEMA = "d string, transitions bigint, steady_share double"


def compute_steady_state(activity: DataFrame, damping: float = 0.95) -> DataFrame:
    """Compute the stationary distribution of month-to-month transitions between projects' main drivers.

    The chain follows the observed transitions with probability ``damping`` and otherwise jumps to a uniformly
    random driver, which guarantees a unique solution. Transitions are counted in Spark. The resulting linear
    system has one equation per catalogued driver regardless of data size, so it is solved directly rather than
    iteratively.
    """
    counts = (
        compute_monthly_transitions(activity, "d").groupBy("previous", "main").count()
    )
    transitions = collect_bounded(
        counts, MAX_CATALOG_ROWS * (MAX_CATALOG_ROWS + 1), "the table of moves"
    )
    states = sorted({row.main for row in transitions})
    if not states:
        return create_literal_df(activity.sparkSession, [], _STEADY_STATE_SCHEMA)

    n_states = len(states)
    count_matrix = np.zeros((n_states, n_states), dtype=np.int64)
    for previous, current, count in transitions:
        if previous is not None:
            count_matrix[states.index(previous), states.index(current)] = count
    row_totals = count_matrix.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_totals > 0, count_matrix / np.maximum(row_totals, 1), 1 / n_states
    )
    shares = np.linalg.solve(
        np.eye(n_states) - damping * transition_matrix.T,
        np.full(n_states, (1 - damping) / n_states),
    )
    return create_literal_df(
        activity.sparkSession,
        list(zip(states, row_totals.ravel().tolist(), shares.tolist())),
        _STEADY_STATE_SCHEMA,
    )
