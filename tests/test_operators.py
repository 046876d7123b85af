"""Test the general-purpose operators against brute-force reference results."""

from __future__ import annotations

from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    spark_partition_id,
)

from hellometer import periods
from hellometer.operators import filters
from hellometer.operators.aggregates import (
    count_distinct_if,
    get_high_water_mark,
    top_by_weight,
)
from hellometer.operators.entries import explode_entries
from hellometer.operators.graph import connected_components, find_highest_reachable
from hellometer.operators.joins import join_lookup, join_salted
from hellometer.operators.ranking import with_running_totals
from hellometer.operators.sessions import merge_sessions, build_partial_sessions
from hellometer.operators.timeseries import with_rolling_sums, zero_fill
from tests.samples import AS_OF, at, batch, entry, make_df, on, values


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so small inputs span many partitions like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_calendar_arithmetic():
    assert (
        periods.as_day("20200229") == periods.as_day("2020-02-29") == on("2020-02-29")
    )
    assert periods.get_month_start(on("2020-06-15"), -6) == on("2019-12-01")
    assert periods.week_start(AS_OF, -8) == on("2020-09-21")
    assert periods.list_months(on("2019-12-01"), on("2020-02-01")) == [
        on("2019-12-01"),
        on("2020-01-01"),
    ]
    with pytest.raises(ValueError, match="whole calendar months"):
        periods.list_months(on("2020-01-02"), on("2020-02-01"))
    with pytest.raises(ValueError, match="ends before"):
        periods.list_days(on("2020-01-02"), on("2020-01-01"))


def test_time_filters_use_midnight_boundaries(spark):
    timestamps = [
        None,
        "2020-09-20 23:59:59.999",
        "2020-09-21",
        "2020-10-01",
        "2020-11-01",
        "2021-01-01",
    ]
    df = make_df(spark, zip(map(at, timestamps)), "ts timestamp")
    assert values(filters.filter_last_full_months(df, AS_OF), "ts") == [
        at("2020-10-01")
    ]
    assert values(filters.filter_recent_weeks(df, AS_OF), "ts") == [
        at(ts) for ts in timestamps[2:]
    ]
    assert get_high_water_mark(df) == at("2021-01-01")
    assert get_high_water_mark(df.filter("ts IS NULL")) is None


@pytest.mark.parametrize("fields", [None, ["d", "a"]])
def test_explode_keeps_null_elements_and_drops_null_arrays(warehouse_of, fields):
    entry_arrays = [None, [], [entry("x", a=""), None, {"raw": None}]]
    batches_df = warehouse_of(
        batches=[batch("2020-10-01", entries) for entries in entry_arrays]
    ).batches
    entries_df = explode_entries(batches_df, fields)
    assert values(entries_df, "entry_no", "d", "a") == [
        (0, "x", ""),
        (1, None, None),
        (2, None, None),
    ]


def test_count_distinct_if_keeps_groups_without_matches(spark):
    rows = [("a", 1, True), ("a", 1, True), ("a", None, True), ("b", 2, None)]
    df = make_df(spark, rows, "k string, id int, on boolean")
    assert values(count_distinct_if(df, ["k"], "id", {"n": col("on")})) == [
        ("a", 1),
        ("b", 0),
    ]


def test_top_by_weight_ignores_nulls_and_breaks_ties_by_byte_order(spark):
    df = make_df(
        spark, [(None, 9), ("é", 2), ("z", 2), ("a", 1)], "name string, weight int"
    )
    assert df.agg(top_by_weight("name", "weight")).first()[0] == "z"


def test_zero_fill_and_rolling_sum(spark):
    series_df = make_df(
        spark,
        [("a", on("2020-02-01"), 1), ("a", on("2020-04-01"), 5)],
        "k string, month date, n int",
    )
    bounds = lit(on("2020-01-01")), lit(on("2020-06-01"))
    sums_df = with_rolling_sums(
        zero_fill(series_df, ["k"], "month", ["n"], "month", *bounds),
        ["k"],
        "month",
        {"last_3": "n"},
        3,
    )
    assert values(sums_df, "month(month)", "n") == [
        (1, 0),
        (2, 1),
        (3, 0),
        (4, 5),
        (5, 0),
        (6, 0),
    ]
    assert values(sums_df, "month(month)", "last_3") == [
        (1, 0),
        (2, 1),
        (3, 1),
        (4, 6),
        (5, 5),
        (6, 5),
    ]


def test_running_totals_accumulate_across_partitions_with_ties(uncoalesced):
    rng = Random(1)
    rows = [
        (rng.choice("aab"), rng.choice([5, 5, rng.randrange(100)]), row_id)
        for row_id in range(900)
    ]
    df = make_df(uncoalesced, rows, "k string, amount int, id int")
    totals_df = with_running_totals(
        df, ["k"], [desc("amount"), "id"], {"rank": lit(1), "sum": col("amount")}
    )
    expected = []
    for key in "ab":
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        sums = list(accumulate(row[1] for row in group))
        expected += [(row[2], i + 1, sums[i], sums[-1]) for i, row in enumerate(group)]
    assert len(totals_df.inputFiles()) > 1
    assert values(totals_df, "id", "rank", "sum", "sum_total") == sorted(expected)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 1 << 20], ids=["salted", "broadcast"]
)
def test_lookup_join_does_not_drop_or_duplicate_rows(spark, max_broadcast_bytes):
    df = spark.range(3000).selectExpr(
        "timestamp_seconds(id) AS ts", "if(id < 1000, 0, id % 50) AS gid"
    )
    lookup_df = spark.range(25).selectExpr("id AS gid", "id * 2 AS twice")
    expected = values(df.join(lookup_df, "gid"))
    assert (
        values(
            join_lookup(df, lookup_df, "gid", max_broadcast_bytes=max_broadcast_bytes)
        )
        == expected
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(uncoalesced):
    duplicates_df = uncoalesced.range(6400, numPartitions=64).selectExpr(
        "timestamp_seconds(0) AS ts", "id DIV 6400 AS gid"
    )
    joined_df = join_lookup(
        duplicates_df,
        uncoalesced.range(5).selectExpr("id AS gid"),
        "gid",
        max_broadcast_bytes=0,
    )
    rows_per_task = values(
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count(),
        "count",
    )
    assert sum(rows_per_task) == 6400 and max(rows_per_task) < 6400 / 3


def test_salted_join_replicates_large_lookup_only_for_hot_keys(uncoalesced):
    skewed_df = uncoalesced.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS gid")
    lookup_df = uncoalesced.range(6000).selectExpr("id AS gid", "-id AS negated")
    joined_df = join_salted(skewed_df.hint("merge"), lookup_df, "gid", spread_by="id")
    assert values(joined_df) == values(skewed_df.join(lookup_df, "gid"))
    assert (
        max(
            values(
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count(),
                "count",
            )
        )
        < 2000
    )


def test_connected_components_handles_chain_star_and_isolated_nodes(spark):
    names = [f"n{i}" for i in Random(2).sample(range(200), 200)]
    chain = names[:120]
    star = names[120:197]
    isolated = names[197:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
        (isolated[0], isolated[0]),
    ]
    nodes_df = make_df(spark, zip(names), "node string")
    labels_df = connected_components(
        nodes_df, make_df(spark, edges, "src string, dst string")
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("members")
    )
    assert values(components_df, "members") == sorted(
        map(sorted, [chain, star, *zip(isolated)])
    )


def test_highest_reachable_prefers_highest_target_over_shorter_path_per_graph(spark):
    edges = [
        ("a", 1, 2),
        ("a", 2, 3),
        ("a", 3, 9),
        ("a", 1, 8),
        ("a", 2, 4),
        ("a", 4, 5),
        ("a", 5, 9),
        ("b", 8, 20),
    ]
    nodes_df = make_df(
        spark,
        {(graph, node) for graph, *endpoints in edges for node in endpoints},
        "g string, node int",
    )
    paths_df = find_highest_reachable(
        nodes_df, make_df(spark, edges, "g string, src int, dst int"), ["g"]
    )
    expected = [("a", 1, 9, 3), ("a", 4, 9, 2), ("a", 8, 8, 0), ("b", 8, 20, 1)]
    assert values(paths_df.filter("node IN (1, 4, 8)")) == expected


def test_highest_reachable_finds_shortest_paths_on_long_chain_with_shortcuts(spark):
    edges = [*pairwise(range(300)), (10, 14), (12, 19), (250, 253)]
    hops = {299: 0}
    for node in reversed(range(299)):
        hops[node] = 1 + min(hops[dst] for src, dst in edges if src == node)
    paths_df = find_highest_reachable(
        make_df(spark, zip(hops), "node int"),
        make_df(spark, edges, "src int, dst int"),
        [],
    )
    assert values(paths_df) == [(node, 299, hops[node]) for node in range(300)]


def test_incremental_session_merge_matches_full_sessionization(spark):
    rng = Random(3)
    gap_minutes = rng.choices([0, 1, 29, 30, 30, 45], k=400)
    gaps = [
        timedelta(minutes=minutes, milliseconds=rng.choice([0, 1]))
        for minutes in gap_minutes
    ]
    timestamps = list(accumulate(gaps, initial=at("2020-01-31")))
    expected = [[timestamps[0], timestamps[0], 0]]
    for ts in timestamps:
        if ts - expected[-1][1] > timedelta(minutes=30):
            expected.append([ts, ts, 0])
        expected[-1][1:] = ts, expected[-1][2] + 1

    rng.shuffle(timestamps)
    halves = (timestamps[:200], timestamps[200:])
    first_df, second_df = (
        build_partial_sessions(make_df(spark, zip(half), "ts timestamp"), [], 30)
        for half in halves
    )
    assert values(
        merge_sessions(merge_sessions(first_df, [], 30).union(second_df), [], 30)
    ) == list(map(tuple, expected))
