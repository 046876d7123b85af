"""Test edge cases in the business rules of the published reports."""

from __future__ import annotations

import pytest

from hellometer.operators.filters import get_connector_events
from hellometer.periods import get_month_start
from hellometer.reports import connectors, dev_tools, queries
from hellometer.sources.warehouse import Warehouse
from tests.comparing import assert_same_table
from tests.samples import (
    AS_OF,
    CATALOG,
    SPARK,
    at,
    charge,
    handshake,
    oid,
    on,
    project,
    snapshot,
    values,
)

COUNT_COLUMNS = (
    "num_paid_orgs_tool_usage",
    "num_free_orgs_tool_usage",
    "num_paid_orgs_total",
    "num_free_orgs_total",
)


def tool_report(warehouse, month):
    inputs = (warehouse.handshakes, warehouse.projects, warehouse.billing, CATALOG)
    return dev_tools.tool_free_vs_paid(
        *inputs, month, get_month_start(month, 1), ["vscode"]
    )


def test_project_is_new_only_if_first_handshake_is_counted(warehouse_of):
    warehouse = warehouse_of(
        handshakes=[
            *(handshake(ts, oid(1), SPARK) for ts in ("2020-02-10", "2020-06-10")),
            *(handshake(ts, oid(2), SPARK) for ts in ("2020-06-10", "2020-07-10")),
            handshake("2020-10-01", oid(3), SPARK, arrived="2020-11-02"),
            handshake("2020-10-31", oid(3), SPARK, arrived="2020-11-01"),
        ]
    )
    labels_df = connectors.label_first_seen(
        get_connector_events(warehouse.handshakes, CATALOG), AS_OF
    )
    assert values(labels_df, "gid", "month(month)", "status") == [
        (oid(1), 6, "existing"),
        (oid(2), 6, "new"),
        (oid(2), 7, "existing"),
        (oid(3), 10, "existing"),
    ]


def test_compacted_events_produce_same_reports_as_raw_events(spark, odd_folder):
    handshakes_df = Warehouse(spark, odd_folder).handshakes
    events_df = get_connector_events(handshakes_df, CATALOG)
    compacted_df = connectors.compact_connector_events(handshakes_df, CATALOG)
    for report in (connectors.new_vs_existing, connectors.weekly_active_projects):
        assert_same_table(report(compacted_df, AS_OF), report(events_df, AS_OF))
    assert_same_table(
        connectors.kafka_sink_source_monthly(compacted_df),
        connectors.kafka_sink_source_monthly(events_df),
    )


def test_instance_size_without_enabled_clusters_reports_zero(warehouse_of):
    rows = [snapshot("2020-10-05", "a", True), snapshot("2020-10-06", "a", True)]
    rows.append(snapshot("2020-10-05", "b", None, "M30"))
    report_df = connectors.bic_active_clusters(
        warehouse_of(clusters=rows).clusters, AS_OF
    )
    assert values(report_df, "instance_size", "clusters_with_bi_connector") == [
        ("M10", 1),
        ("M30", 0),
    ]


@pytest.mark.parametrize(
    ("month", "charges", "paid"),
    [
        ("2020-10-01", [("2020-10-01", 5)], False),
        ("2020-10-01", [("2020-10-02", 10), ("2020-10-02", -10)], True),
        ("2020-09-01", [("2020-09-01", 5)], True),
        (
            "2020-02-01",
            [("2020-01-31", 5), ("2020-02-10", 0), ("2020-03-01", 5)],
            False,
        ),
    ],
)
def test_paid_status_requires_charge_in_last_30_days_of_month(
    warehouse_of, month, charges, paid
):
    warehouse = warehouse_of(
        handshakes=[handshake(month, a="editor")],
        projects=[project(oid(1), oid(7))],
        billing=[charge(day, oid(7), amount) for day, amount in charges],
    )
    assert values(tool_report(warehouse, on(month)), *COUNT_COLUMNS) == [
        (paid, not paid, paid, not paid)
    ]


def test_only_known_customers_are_counted_but_project_without_org_populates_month(
    warehouse_of,
):
    handshakes = [
        handshake("2020-10-05"),
        *(handshake("2020-10-05", oid(i), a="editor") for i in (2, 3, 4)),
    ]
    projects = [
        project(oid(1), oid(7)),
        project(oid(2), oid(8), None),
        project(oid(3), oid(9), True),
    ]
    no_usage_warehouse = warehouse_of(handshakes=handshakes, projects=projects)
    assert values(
        tool_report(no_usage_warehouse, on("2020-10-01")), "month", *COUNT_COLUMNS
    ) == [(None, 0, 0, 0, 1)]
    null_org_warehouse = warehouse_of(
        handshakes=handshakes, projects=[*projects, project(oid(4), None)]
    )
    assert values(
        tool_report(null_org_warehouse, on("2020-10-01")), "month", *COUNT_COLUMNS
    ) == [(at("2020-10-01"), 0, 0, 0, 1)]


def test_results_use_utc_regardless_of_session_time_zone(spark, odd_folder):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    assert_same_table(
        queries.kafka_weekly(non_utc_session, odd_folder),
        queries.kafka_weekly(spark, odd_folder),
    )
