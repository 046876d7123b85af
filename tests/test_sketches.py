"""Compare sketch estimates with exact results, using enough synthetic projects to force approximation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col, when

from hellometer.sketches import distinct, frequencies, queries
from tests.comparing import run_reference_query
from tests.samples import CATALOG, collect_dicts, values


@pytest.fixture
def activity(spark):
    """Driver 'a' has projects 0 to 59,999 and 'b' 40,000 to 99,999; each connects on two of four days."""
    return spark.range(240_000).selectExpr(
        "if(id % 2 = 0, 'a', 'b') AS d",
        "string(id DIV 4 + id % 2 * 40000) AS gid",
        "if(id DIV 4 % 2 = 0, '1.0', NULL) AS dv",
        "timestampadd(DAY, id DIV 2 % 4, TIMESTAMP '2020-10-05') AS ts",
    )


def test_trends_estimate_projects_per_version_and_across_versions(activity):
    for row in collect_dicts(distinct.estimate_trends(activity)):
        expected_projects = 60_000 if row["all_versions"] else 30_000
        assert row["handshakes"] == 2 * expected_projects
        assert row["approx_projects"] == pytest.approx(expected_projects, rel=0.05)


def test_rollups_count_distinct_projects_with_bounded_sketch_size(activity):
    sketches_df = distinct.build_daily_sketches(activity)
    assert max(values(sketches_df, "length(sketch)")) < 10_000
    for row in collect_dicts(distinct.roll_up_sketches(sketches_df)):
        expected_days, expected_projects = (
            (1, 30_000) if row["grain"] == "day" else (4, 60_000)
        )
        assert (row["active_days"], row["approx_projects"]) == (
            expected_days,
            pytest.approx(expected_projects, rel=0.05),
        )
        assert (row["period_start"] is None) == (row["grain"] == "all")


def test_overlap_estimates_union_and_intersection(activity):
    [row] = collect_dicts(distinct.estimate_overlap(activity))
    assert (row["family_a"], row["family_b"]) == ("a", "b")
    assert row["approx_either"] == pytest.approx(100_000, abs=5000)
    assert row["approx_both"] == pytest.approx(20_000, abs=2000)


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    names_df = spark.range(500_000).selectExpr(
        """CASE WHEN id % 3 = 0 THEN '' WHEN id % 300 = 1 THEN 'frequent' WHEN id % 1200 = 2 THEN 'rare'
                ELSE string(id) END AS a"""
    )
    ignored_df = spark.range(100_000).select(when(col("id") < 50_000, "acmedump"))
    heavy_hitters = dict(
        values(
            frequencies.find_frequent_applications(names_df.union(ignored_df), CATALOG)
        )
    )
    assert heavy_hitters == pytest.approx({"": 166_667, "frequent": 1667}, abs=250)


def test_percentiles_are_within_rank_error_tolerance(spark, odd_folder):
    counts_pdf = run_reference_query(
        "SELECT month, d, count(*) AS n FROM activity GROUP BY month, d, gid, usage_date",
        odd_folder,
    )
    counts_by_group = {
        key: sorted(group.n) for key, group in counts_pdf.groupby(["month", "d"])
    }
    rows = collect_dicts(queries.approx_connection_percentiles(spark, odd_folder))
    assert len(rows) == len(counts_by_group)
    for row in rows:
        sorted_counts = counts_by_group[row["month"], row["d"]]
        assert (row["project_days"], row["max_connections"]) == (
            len(sorted_counts),
            sorted_counts[-1],
        )
        for percentile in (50, 90, 99):
            min_rank, max_rank = (
                (percentile / 100 + tolerance) * len(sorted_counts)
                for tolerance in (-0.005, 0.005)
            )
            assert (
                row[f"p{percentile}"]
                in sorted_counts[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
            )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (
            queries.approx_driver_trends,
            """SELECT month, family, grouping(dv) = 1, dv, count(*), count(DISTINCT gid)
               FROM activity GROUP BY month, family, ROLLUP (dv)""",
        ),
        (
            queries.approx_project_rollups,
            """SELECT d, coalesce(grain, 'all'), date_trunc(grain, ts)::DATE, count(DISTINCT usage_date),
                      count(DISTINCT gid)
               FROM (SELECT *, unnest(['day', 'week', 'month', 'quarter', NULL]) AS grain FROM activity)
               GROUP BY 1, 2, 3""",
        ),
        (
            queries.approx_family_overlap,
            """, sets AS (SELECT month, family, list(DISTINCT gid) AS gids FROM activity GROUP BY ALL)
               SELECT month, a.family, b.family, list_unique(a.gids || b.gids), len(list_intersect(a.gids, b.gids))
               FROM sets a JOIN sets b USING (month) WHERE a.family < b.family""",
        ),
    ],
    ids=["trends", "rollups", "overlap"],
)
def test_estimates_are_exact_on_small_edge_case_dataset(
    spark, odd_folder, query, statement
):
    expected = run_reference_query(statement, odd_folder).itertuples(
        index=False, name=None
    )
    assert sorted(values(query(spark, odd_folder)), key=repr) == sorted(
        expected, key=repr
    )
