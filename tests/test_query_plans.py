"""Test the physical plan properties that determine whether the queries scale."""

from __future__ import annotations

import re

import pytest

from hellometer.named_queries import discover_queries
from hellometer.reports.usage import monthly_driver_usage
from hellometer.sketches.frequencies import find_frequent_applications
from hellometer.sources import dump
from hellometer.sources.inputs import FLAT_HANDSHAKES
from tests.samples import CATALOG, on

QUERIES = discover_queries()
READ_ONLY_QUERIES = [
    *discover_queries("reports", "operators"),
    "field_completeness",
    "fingerprint_exclusion",
    "language_version_share",
    "top_driver_versions",
    "family_share_growth",
    "retention_cohorts",
    "rolling_active_projects",
    "project_profile",
    "bic_usage_by_instance_size",
    "approx_family_overlap",
    "tool_effect_on_revenue",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_query_scans_handshakes_at_most_once_without_python_udfs_or_cross_joins(
    spark, odd_folder, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, odd_folder))
    assert len(re.findall(r"Location: .*handshakes_", plan)) <= 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)


def test_monthly_load_prunes_partitions_and_pushes_down_filters(
    spark, odd_folder, output, plan_of
):
    source_df = spark.read.parquet(f"{odd_folder}/{FLAT_HANDSHAKES.name}.parquet")
    source_df.write.partitionBy("processed_date").parquet(output)
    handshakes_df = FLAT_HANDSHAKES.read(spark, output)
    plan = plan_of(
        monthly_driver_usage(handshakes_df, CATALOG, on("2020-10-01"), on("2020-11-01"))
    )
    assert re.search(r"PartitionFilters: .*>= 2020-10-01.*<= 2020-11-01", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(rt.*In\(entries__raw__driver__name", plan
    )


def test_connector_report_prunes_columns_and_pushes_down_filters(
    spark, odd_folder, plan_of
):
    plan = plan_of(QUERIES["bic_usage_weekly"](spark, odd_folder))
    assert (
        "ReadSchema: struct<rt:timestamp,gid__oid:string,entries__raw__application__name:string>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*entries__raw__application__name,acmesql.*GreaterThanOrEqual\(rt",
        plan,
    )


def test_explode_prunes_unselected_nested_fields(spark, odd_folder, plan_of):
    [schema] = re.findall(
        "ReadSchema: .*", plan_of(QUERIES["vendor_tool_usage"](spark, odd_folder))
    )
    assert (
        "application" in schema and "platform" not in schema and "version" not in schema
    )


def test_month_end_revenue_uses_single_aggregation(spark, odd_folder, plan_of):
    plan = plan_of(QUERIES["trailing_revenue"](spark, odd_folder))
    assert len(re.findall(r"\) Exchange", plan)) == 1 and not re.search(
        "Window|Join", plan
    )


def test_export_line_numbering_and_duplicate_check_do_not_shuffle_raw_text(
    spark, tmp_path, plan_of
):
    (tmp_path / "export.jsonl").write_text('{"_id":{"$oid":"a"}}\n' * 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    flagged_df = dump.flag_duplicates(
        dump.parse_lines(dump.read_export(session, str(tmp_path)))
    )
    assert not re.search(r"\) Exchange", plan_of(flagged_df))


def test_frequency_sketch_shard_count_matches_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "40")
    heavy_hitters_df = find_frequent_applications(
        session.range(5_000).selectExpr("string(id) AS a"), CATALOG
    )
    assert session.read.parquet(*heavy_hitters_df.inputFiles()).count() == 40
