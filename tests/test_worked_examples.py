"""Test the exact (non-approximate) queries on small edge-case datasets with hand-computed expected results."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from hellometer.named_queries import discover_queries
from hellometer.operators.accounts import SUPPORT_SKU
from hellometer.periods import add_days
from tests.samples import (
    GO,
    JAVA,
    KAFKA,
    PERL,
    PYTHON,
    SCALA,
    SINK,
    SOURCE,
    SPARK,
    batch,
    charge,
    entry,
    handshake,
    on,
    project,
    snapshot,
    values,
    write_warehouse,
)

# Each project's organisation ID is its project ID in upper case.
PROJECT_ROWS = [project(gid, gid.upper()) for gid in "abcdefgh"]


class Example(NamedTuple):
    tables: dict
    # Semicolon-separated SQL expressions to select from the query result, and the expected rows in sorted order.
    columns: str
    expected: list
    where: str = "true"


def handshake_2020(
    day: str, gid: str | None = "a", driver: str | None = JAVA, **kwargs
) -> dict:
    return handshake(f"2020-{day}", gid, driver, **kwargs)


def charge_2020(day: str, org_id: str, amount: float, *sku: str | None) -> dict:
    return charge(f"2020-{day}", org_id, amount, *sku)


def make_inputs(*handshakes: dict, **tables: list) -> dict:
    return {"handshakes": handshakes, "projects": PROJECT_ROWS, **tables}


EXAMPLES = {
    "trailing_revenue_daily": Example(
        make_inputs(
            billing=[
                charge_2020("09-30", "A", 1000),
                charge_2020("10-01", "A", 1),
                charge_2020("10-02", "A", 10, None),
                charge_2020("10-02", "A", -10),
                charge_2020("10-31", "A", 100, SUPPORT_SKU),
            ]
        ),
        "day(usage_date); trailing_30; org_last_30_days",
        [(1, 0, 100), (30, 11, 11), (31, 10, 110)],
        "category = 'infrastructure' AND usage_date >= '2020-10-30'",
    ),
    "trailing_revenue": Example(
        make_inputs(
            billing=[
                charge_2020("10-01", "A", 1),
                *[charge_2020("10-02", "B", 2)] * 2,
                charge_2020("11-01", "C", 4),
                charge_2020("09-30", "D", 8),
            ]
        ),
        "org_id; last_30_days",
        [("A", 0), ("B", 4), ("C", 0)],
    ),
    "language_version_share": Example(
        make_inputs(
            handshake_2020("10-01", "a", GO, p="go1.14.2"),
            handshake_2020("10-02", "a", GO, p="go1.15"),
            handshake_2020("10-03", "b", GO, p="go1.15.1"),
            handshake_2020("10-03", "c", GO, p="devel"),
        ),
        "release; projects; share",
        [("1.14", 1, 0.5), ("1.15", 2, 1)],
    ),
    "framework_and_provider_adoption": Example(
        make_inputs(
            *(
                handshake_2020(day, gid, PYTHON, p="3.8|web")
                for day, gid in [("08-31", "a"), ("08-01", "b"), ("10-01", "b")]
            ),
            handshake_2020("10-02", "c", PYTHON, p="3.8|web"),
            handshake_2020("10-02", "d", PYTHON, p="3.8|"),
        ),
        "month(month); name; projects; new_projects; projects_to_date",
        [(8, "web", 2, 2, 2), (10, "web", 2, 1, 3)],
    ),
    "os_architecture_cube": Example(
        make_inputs(
            handshake_2020("10-01", os="Linux"),
            handshake_2020("10-01", os="linux"),
            handshake_2020("10-01", "b"),
        ),
        "level; os; projects; handshakes",
        [(5, None, 1, 1), (5, "Linux", 1, 1), (5, "linux", 1, 1), (7, None, 2, 3)],
        "level IN (5, 7)",
    ),
    "driver_server_matrix": Example(
        make_inputs(
            handshake_2020("10-01", sv="4.2.1"),
            handshake_2020("10-02", sv="4.4.0"),
            handshake_2020("10-01", "b", sv="4.4"),
            handshake_2020("10-01", "c"),
        ),
        "server_4_0; server_4_2; server_4_4; server_other; projects",
        [(0, 1, 1, 2, 3)],
    ),
    "top_driver_versions": Example(
        make_inputs(
            *(
                handshake_2020("10-01", dv=dv)
                for dv in ("", "10", "2", "3", "4", "9", None)
            ),
            handshake_2020("10-01", "b", dv="9"),
        ),
        "rank; dv; share",
        [(1, "9", 1), (2, "", 0.5), (3, "10", 0.5), (4, "2", 0.5), (5, "3", 0.5)],
    ),
    "driver_version_changes": Example(
        make_inputs(
            handshake_2020("10-01", dv="3.9.2"),
            handshake_2020("10-04", dv="v3.10.0-rc1"),
            handshake_2020("10-04", dv="3.9.2"),
            handshake_2020("10-05", dv="3.10.00"),
            handshake_2020("10-06", dv="3.9.2"),
        ),
        "day(change_date); to_version; direction; gap_days",
        [(4, "3.10.0", "upgrade", 3), (6, "3.9.2", "downgrade", 1)],
    ),
    "version_adoption_lag": Example(
        make_inputs(
            *(
                handshake_2020(day, gid, dv="1")
                for day, gid in zip(
                    ["09-01", "09-11", "10-01", "10-02", "11-01"], "abcda"
                )
            )
        ),
        "projects; median_lag_days; p90_lag_days; within_30_days",
        [(4, 10, 31, 3)],
    ),
    "outdated_driver_projects": Example(
        make_inputs(
            handshake_2020("10-01", "a", dv="1.8.5"),
            handshake_2020("09-30 23:59", "b", dv="1.8.0"),
            handshake_2020("10-01", "c", dv="1.9.0"),
            *(
                handshake_2020("01-01", "d", dv=dv)
                for dv in ("1.10.0", "1.10.1", "2.0.0")
            ),
        ),
        "gid; lines_behind",
        [("a", 3)],
    ),
    "support_cutoff_impact": Example(
        make_inputs(
            handshake_2020("10-01", "a", dv="1.9.0"),
            handshake_2020("10-02", "a", dv="2.0.0"),
            handshake_2020("10-31", "b", dv="1.10.0"),
            handshake_2020("11-01", "c", dv="1.0.0"),
            billing=[charge_2020("10-01", "A", 5), charge_2020("09-30", "B", 7)],
        ),
        "release_line; organisations; billed_orgs; revenue_at_stake",
        [("1.10", 2, 1, 5), ("1.9", 1, 1, 5)],
    ),
    "version_upgrade_paths": Example(
        make_inputs(
            *(
                handshake_2020("10-01", gid, dv=f"{major}.0.0")
                for gid, major in zip("abc", "124")
            ),
            *(
                handshake_2020("10-02", gid, dv=f"{major}.0.0")
                for gid, major in zip("abc", "233")
            ),
        ),
        "left(version, 1); left(target, 1); hops",
        [("1", "3", 2), ("2", "3", 1), ("3", "3", 0), ("4", "4", 0)],
    ),
    "family_share_growth": Example(
        make_inputs(
            handshake_2020("08-01", "a"),
            handshake_2020("10-01", "a"),
            handshake_2020("10-01", "b", SCALA),
        ),
        "month(month); family; share; growth; rank",
        [
            (8, "java", 1, None, 1),
            (8, "scala", 0, None, 2),
            (9, "java", None, -1, 1),
            (9, "scala", None, None, 1),
            (10, "java", 0.5, None, 1),
            (10, "scala", 0.5, None, 1),
        ],
    ),
    "retention_cohorts": Example(
        make_inputs(
            handshake_2020("08-01", "a"),
            handshake_2020("08-31", "b"),
            handshake_2020("10-01", "a"),
        ),
        "months_since; cohort_projects; retention",
        [(0, 2, 1), (1, 2, 0), (2, 2, 0.5)],
    ),
    "rolling_active_projects": Example(
        make_inputs(handshake_2020("10-01"), handshake_2020("10-31", "b", GO)),
        "day(usage_date); projects_1d; projects_7d; projects_30d",
        [(1, 1, 1, 1), (7, 0, 1, 1), (8, 0, 0, 1), (30, 0, 0, 1), (31, 0, 0, 0)],
        "family = 'java' AND day(usage_date) IN (1, 7, 8, 30, 31)",
    ),
    "main_driver_switches": Example(
        make_inputs(
            *[handshake_2020("09-01", "a", GO)] * 5,
            *(handshake_2020(day, "a") for day in ("09-02", "09-03", "10-01")),
            handshake_2020("10-01", "a", GO),
            *(
                handshake_2020(day, gid)
                for day, gid in [
                    ("09-01", "b"),
                    ("10-01", "b"),
                    ("08-01", "c"),
                    ("10-01", "c"),
                ]
            ),
        ),
        "from_family; to_family; projects; share",
        [("java", GO, 1, 0.5), ("java", "java", 1, 0.5)],
    ),
    "daily_volume_anomalies": Example(
        make_inputs(
            *(
                handshake(str(add_days(on("2020-11-17"), -days_ago)), d=driver)
                for driver, baseline_count, latest_count in [
                    (GO, 1, 2),
                    (JAVA, 12, 3),
                    (PERL, 12, 2),
                    (PYTHON, 9, 0),
                ]
                for days_ago in range(29)
                for _ in range(baseline_count if days_ago else latest_count)
            )
        ),
        "d; baseline; flag",
        [
            (PERL, 12, "drop"),
            (PYTHON, 9, "normal"),
            (GO, 1, "surge"),
            (JAVA, 12, "normal"),
        ],
    ),
    "connector_growth_accounting": Example(
        make_inputs(
            *(
                handshake_2020(day, "a", SPARK)
                for day in ("10-11 23:59", "10-12", "10-26")
            ),
            handshake_2020("10-26", "b", SPARK),
        ),
        "day(week); new_projects; retained_projects; returned_projects; lost_projects",
        [(5, 1, 0, 0, 0), (12, 0, 1, 0, 0), (19, 0, 0, 0, 1), (26, 1, 0, 1, 0)],
    ),
    "connector_survival": Example(
        make_inputs(
            *(
                handshake_2020(day, gid, SPARK)
                for day, gid in zip(
                    ["10-18", "11-18", "10-19", *["01-01", "01-03"] * 2], "aabccdd"
                )
            )
        ),
        "duration_days; at_risk; ended; censored; round(survival, 6)",
        [(0, 4, 1, 1, 0.75), (2, 2, 2, 0, 0)],
    ),
    "kafka_role_upgrade_funnel": Example(
        make_inputs(
            *(handshake_2020("10-01", gid, KAFKA) for gid in "abc"),
            handshake_2020("10-01", "a", SINK),
            handshake_2020("10-03", "b", SINK),
            handshake_2020("10-04", "b", SOURCE),
            handshake_2020("10-05", "c", SINK),
            handshake_2020("10-06", "c", KAFKA),
        ),
        "entered; upgraded; both_roles; completed; mean_days",
        [(3, 2, 1, 1, 3)],
    ),
    "cluster_state_intervals": Example(
        make_inputs(
            clusters=[
                snapshot(f"2020-10-0{day}", "c", enabled)
                for day, enabled in [
                    (1, None),
                    (4, False),
                    (5, False),
                    (5, True),
                    (7, False),
                ]
            ]
        ),
        "day(valid_from); day(valid_to); day(last_seen); days_seen; bi_connector",
        [(1, 5, 4, 2, False), (5, 7, 5, 1, True), (7, None, 7, 1, False)],
    ),
    "bic_enabled_vs_used": Example(
        make_inputs(
            *(
                handshake_2020(day, gid, a="acmesql")
                for day, gid in [("10-11", "a"), ("10-12", "b"), ("10-05", "c")]
            ),
            handshake_2020("10-05", "d", a="acmesql"),
            clusters=[
                snapshot("2020-10-05", gid, gid != "c", group_id=gid) for gid in "abc"
            ],
        ),
        "day(week); enabled_and_using; enabled_only; using_only",
        [(5, 1, 1, 2)],
    ),
    "bic_usage_by_instance_size": Example(
        make_inputs(
            *(
                handshake_2020(day, a="acmesql")
                for day in ("10-08", "10-08 23:59", "10-09")
            ),
            clusters=[
                snapshot(f"2020-10-{day}", "c", True, size, group_id="a")
                for day, size in [
                    ("01", "M30"),
                    ("01", "M200"),
                    ("08", "R40"),
                    ("10", "M10"),
                ]
            ],
        ),
        "size; handshakes",
        [(None, 1), (200, 2)],
    ),
    "vendor_tool_usage": Example(
        make_inputs(
            batches=[
                batch("2020-10-01", [entry(a="hosted|acmedump")], "a"),
                batch("2020-10-02", [entry(a="acmedump")] * 2, "a"),
                batch("2020-10-02", [entry(a="acmedump"), entry()], "b"),
            ]
        ),
        "tool; projects; project_days; tool_only_projects",
        [("acmedump", 2, 3, 1), ("hosted|", 1, 1, 1)],
    ),
    "dev_tool_overlap": Example(
        make_inputs(
            handshake_2020("10-01", a="editor"),
            handshake_2020("10-02", a="acmesh"),
            *(handshake_2020("10-01", gid) for gid in "bcz"),
        ),
        "compass; vscode; new_shell; organisations",
        [(False, False, False, 2), (False, True, True, 1)],
    ),
    "dev_tool_release_share": Example(
        make_inputs(
            handshake_2020("10-01", a="editor 1.2.3"),
            handshake_2020("10-01", a="editor"),
            handshake_2020("10-01", "b", a="editor 1.2.4"),
        ),
        "release; projects; share",
        [(None, 1, 0.5), ("1.2", 2, 1)],
    ),
    "tool_to_paid_conversion": Example(
        make_inputs(
            *(handshake_2020("08-31", gid, a="editor") for gid in "abcde"),
            handshake_2020("09-01", "f", a="editor"),
            billing=[
                charge_2020("08-31", "A", 1),
                charge_2020("09-01", "B", 1),
                charge_2020("10-30", "C", 1),
                charge_2020("10-31", "D", 1),
            ],
        ),
        "adopters; converted; conversion_rate",
        [(4, 2, 0.5)],
    ),
    "family_free_vs_paid": Example(
        make_inputs(
            *(handshake_2020("10-15", gid) for gid in "abcd"),
            billing=[
                charge_2020("10-01", "A", 1),
                charge_2020("10-02", "B", 1),
                charge_2020("10-02", "B", -5),
                charge_2020("10-02", "C", 0),
            ],
        ),
        "paid_orgs; free_orgs; paid_share",
        [(1, 3, 0.25)],
    ),
    "revenue_by_driver": Example(
        make_inputs(
            *(handshake_2020(f"10-0{day}") for day in (1, 1, 2, 3)),
            handshake_2020("10-01", "a", GO),
            billing=[charge_2020("10-09", "A", 100), charge_2020("10-09", "B", 7)],
        ),
        "d; attributed_revenue; touched_revenue",
        [(None, 7, 7), (GO, 25, 100), (JAVA, 75, 100)],
    ),
    "monthly_revenue_bridge": Example(
        make_inputs(
            billing=[
                charge_2020("08-31", "B", 9),
                *(
                    charge_2020("09-30", org, amount)
                    for org, amount in zip("CDE", (10, 20, 16))
                ),
                *(
                    charge_2020("10-01", org, amount)
                    for org, amount in zip("ABCD", (1, 2, 14, 12))
                ),
            ]
        ),
        "opening; started; returned; expansion; contraction; churned; closing; churned_orgs",
        [(46, 1, 2, 4, 8, 16, 29, 1)],
        "month = '2020-10-01'",
    ),
    "revenue_retention_cohorts": Example(
        make_inputs(
            billing=[
                charge_2020("08-31", "A", 1),
                charge_2020("08-01", "B", 4),
                charge_2020("09-01", "A", 40),
                charge_2020("10-01", "B", 10),
            ]
        ),
        "month(month); paying_orgs; revenue; net_retention",
        [(8, 2, 5, None), (9, 1, 40, 1), (10, 1, 10, 0.25)],
    ),
    "revenue_concentration": Example(
        make_inputs(
            billing=[
                charge_2020("10-01", "C", 20),
                charge_2020("10-01", "A", 60),
                charge_2020("10-01", "B", 20),
                charge_2020("10-02", "A", -60),
            ]
        ),
        "rank; org_id; cumulative_share; core",
        [(1, "A", 0.6, True), (2, "B", 0.8, True), (3, "C", 1, False)],
    ),
    "revenue_around_connector_adoption": Example(
        make_inputs(
            *(
                handshake_2020(day, gid, SPARK)
                for day, gid in [("10-01", "a"), ("10-19", "b"), ("10-20", "c")]
            ),
            billing=[
                charge_2020(day, "A", 2**i)
                for i, day in enumerate(["08-31", "09-01", "10-01", "10-30", "10-31"])
            ],
        ),
        "org_id; revenue_before; revenue_after; ratio",
        [("A", 2, 12, 6), ("B", 0, 0, None)],
    ),
    "project_profile": Example(
        make_inputs(
            handshake_2020("09-30", sv="9", a="editor"),
            handshake_2020("10-01", sv="4.10", a="Acme Viewer"),
            handshake_2020("10-01", "a", GO, sv="4.2"),
            handshake_2020("10-03", "a", GO),
        ),
        "org_id; handshakes; active_days; longest_streak; main_driver; server_version; tools",
        [("A", 4, 3, 2, GO, "4.2", "compass,vscode")],
    ),
    "linked_organisations": Example(
        make_inputs(
            *(
                handshake_2020("10-01", gid, a=app_name)
                for app_name, gids in {
                    "five": "abcde",
                    "two": "ef",
                    "six": "cdefgh",
                    "": "gh",
                    "acmedump": "gh",
                }.items()
                for gid in gids
            )
        ),
        "customer_id; group_size",
        [("A", 6)] * 6 + [("G", 1), ("H", 1)],
    ),
    "driver_bundle_rules": Example(
        make_inputs(
            *(
                handshake_2020("10-01", gid, driver)
                for driver, gids in {
                    JAVA: "abcdef",
                    GO: "abc",
                    PERL: "efghijkl",
                }.items()
                for gid in gids
            )
        ),
        "antecedent; consequent; projects; confidence; lift",
        [(GO, JAVA, 3, 1, 2), (JAVA, GO, 3, 0.5, 2)],
    ),
    "late_arrival_loss": Example(
        make_inputs(
            handshake_2020("10-01", arrived=None),
            *(
                handshake_2020("10-01", gid, arrived=f"2020-{day}")
                for gid, day in zip("abc", ["11-01", "11-02", "09-30"])
            ),
        ),
        "timely_rows; late_rows; early_rows; undated_rows; projects; lost_projects; last_arrival",
        [(1, 1, 1, 1, 3, 2, "2020-11-02")],
    ),
    "arrival_wait_curve": Example(
        make_inputs(
            handshake_2020("10-31"),
            *(
                handshake_2020("10-31", gid, arrived=f"2020-11-0{day}")
                for gid, day in zip("aab", (1, 2, 4))
            ),
        ),
        "wait_days; share_of_handshakes; share_of_projects",
        [(0, 0.5, 0.5), (1, 0.75, 0.5), (3, 1, 1)],
    ),
    "fingerprint_exclusion": Example(
        make_inputs(
            *[handshake_2020("10-01", "a", dv="018", osv="3T")] * 2,
            handshake_2020("10-01", "b", dv="019.1", osv="3T 1"),
            handshake_2020("10-01", "b", dv="019", osv="3t"),
        ),
        "mode; kept_rows; removed_rows; kept_projects; lost_projects",
        [("all", 3, 0, 2, 0), ("any", 1, 2, 1, 1)],
    ),
    "field_completeness": Example(
        make_inputs(
            *(
                handshake_2020("10-01", os=os)
                for os in (None, "", "  ", "\t", "ééé", "ééé")
            )
        ),
        "field; handshakes; null_rows; blank_rows; distinct_values; max_length",
        [("os", 6, 1, 2, 4, 3), ("p", 6, 6, 0, 0, None)],
        "field IN ('os', 'p')",
    ),
    "source_warehouse_reconciliation": Example(
        make_inputs(
            *(handshake_2020("09-01", gid) for gid in "abbc"),
            handshake_2020("08-31"),
            batches=[
                batch("2020-09-01", [entry()] * entry_count, gid)
                for gid, entry_count in zip("abc", (3, 1, 1))
            ],
        ),
        "source_rows; warehouse_rows; matched_rows; missing_rows; extra_rows; affected_projects",
        [(5, 4, 3, 2, 1, 2)],
    ),
    "resent_batches": Example(
        make_inputs(
            batches=[
                *(
                    batch("2020-10-01", [entry(), entry(GO)], "a", name)
                    for name in "xyz"
                ),
                batch("2020-10-01", [entry(GO), entry()], "a", "reordered"),
            ]
        ),
        "batches; resent_batches; handshakes; resent_handshakes; affected_projects",
        [(4, 2, 8, 4, 1)],
    ),
    "account_link_audit": Example(
        make_inputs(
            *(handshake_2020("10-01", gid) for gid in "aabA"),
            projects=[
                project("a", "A"),
                project("a", "B", True),
                project("b", None, None),
            ],
            billing=[charge_2020("10-01", "A", 1), charge_2020("10-01", "Z", 0)],
        ),
        "id; problem; affected_rows",
        [
            ("A", "unknown_project", 1),
            ("Z", "billed_without_project", 1),
            ("a", "conflicting_flags", 2),
            ("a", "several_organisations", 2),
            ("b", "no_flag", 1),
            ("b", "no_organisation", 1),
        ],
    ),
    "vendor_rule_disagreements": Example(
        make_inputs(
            *(
                handshake_2020("10-01", a=app_name)
                for app_name in (
                    "acmedump",
                    "hosted|acmedump",
                    "ACME x",
                    "ACME x",
                    "shop",
                    None,
                )
            )
        ),
        "a; rule_set; match_text; handshakes",
        [
            ("ACME x", "monthly_vendor", "acme ", 2),
            ("hosted|acmedump", "daily_vendor", "acmedump", 1),
        ],
    ),
    "regroup_enriched_staging": Example(
        make_inputs(
            batches=[
                batch(
                    "2020-10-01 08:00",
                    [entry(), entry(a=""), entry(a=""), entry(os="")],
                ),
                batch("2020-10-01 09:00", [entry(a="shop")]),
                batch("2020-10-01 10:00", [entry(a="acmedump")]),
            ]
        ),
        "os; hour(ts); staged_rows",
        [(None, 9, 3), ("", 8, 1)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example, keyed by query name. Run six concurrently, since one leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    base_dir = tmp_path_factory.mktemp("examples")
    pool = ThreadPoolExecutor(6)

    def run_example(name: str) -> list:
        tables, columns, _, predicate = EXAMPLES[name]
        result_df = discover_queries()[name](
            spark, write_warehouse(spark, base_dir / name, **tables).folder
        )
        return values(result_df.filter(predicate), *columns.split(";"))

    yield {name: pool.submit(run_example, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name].expected
