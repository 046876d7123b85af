"""Test that source-to-warehouse reconciliation scales by increasing task count rather than task size."""

from __future__ import annotations

import pytest

from hellometer.quality import reconciliation
from tests.samples import batch, entry, handshake, on, values

SINCE = on("2020-09-01")


@pytest.fixture
def warehouse(warehouse_of):
    return warehouse_of(
        handshakes=[handshake("2020-10-05")],
        batches=[batch("2020-10-05", [entry(), entry(), None])],
    )


def get_first_shuffle_plan(df, capsys) -> str:
    """Return the physical plan from the first shuffle down to the scans."""
    df.explain()
    return capsys.readouterr().out.rpartition("Exchange hashpartitioning")[2]


def test_scan_stage_has_no_partial_aggregation(warehouse, capsys):
    daily_df = reconciliation.reconcile_flat_with_nested(
        warehouse.batches, warehouse.handshakes, SINCE
    )
    scan_plan = get_first_shuffle_plan(daily_df, capsys)
    assert scan_plan.count("FileScan") == 2 and "Aggregate" not in scan_plan
    assert values(daily_df) == [(on("2020-10-05"), 3, 1, 1, 2, 0, 1)]


def test_partition_count_scales_with_handshake_count(
    spark, warehouse, capsys, monkeypatch
):
    monkeypatch.setattr(reconciliation, "COMPARED_ROWS_PER_TASK", 4)
    num_projects = spark.sparkContext.defaultParallelism + 5
    gid_expr = f"explode(sequence(1, {num_projects})) AS gid"
    input_dfs = [
        df.drop("gid").selectExpr("*", gid_expr)
        for df in (warehouse.batches, warehouse.handshakes)
    ]
    daily_df = reconciliation.reconcile_flat_with_nested(*input_dfs, SINCE)
    assert f", {num_projects}), REPARTITION_BY_NUM" in get_first_shuffle_plan(
        daily_df, capsys
    )
    assert values(daily_df) == [
        (
            on("2020-10-05"),
            3 * num_projects,
            num_projects,
            num_projects,
            2 * num_projects,
            0,
            num_projects,
        )
    ]
