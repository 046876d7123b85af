"""Test each stream with out-of-order input across separate runs, including recovery from a mid-batch crash."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hellometer.sources.inputs import BILLING, DUMP_LINES, FLAT_HANDSHAKES
from hellometer.sources.warehouse import Warehouse
from hellometer.statements import get_query_sql
from hellometer.streaming import (
    connectors,
    dev_tools,
    feeds,
    ingest,
    queries,
    usage,
    windows,
)
from hellometer.streaming.feeds import replay
from hellometer.streaming.launch import FEEDS, launch_feed
from tests.comparing import assert_same_table, run_sql
from tests.samples import (
    AS_OF,
    CATALOG,
    SPARK,
    at,
    charge,
    handshake,
    oid,
    values,
    write_rows,
)

# For each feed: the query whose SQL defines the expected result, and the last sink table published in a micro-batch.
QUERY_AND_SINK_BY_FEED = {
    "daily_usage": (queries.stream_daily_usage, usage.LIVE_EXTERNAL),
    "monthly_trends": (queries.stream_monthly_trends, usage.LIVE_TRENDS),
    "dump_ingest": (queries.stream_dump_ingest, ingest.ACCEPTED_LINES),
    "connector_weekly": (queries.stream_connector_weekly, connectors.LIVE_WEEKLY),
    "new_adopters": (queries.stream_new_adopters, connectors.ANNOUNCEMENTS),
    "bic_matches": (queries.stream_bic_use_with_snapshots, connectors.BIC_MATCHES),
    "tool_orgs": (queries.stream_dev_tool_orgs, dev_tools.TOOL_COUNTS),
    "tool_sessions": (queries.stream_dev_tool_sessions, dev_tools.SESSIONS),
    "storm_alerts": (queries.stream_connection_storms, windows.STORM_ALERTS),
    "trailing_revenue": (queries.stream_trailing_revenue, windows.TRAILING_REVENUE),
}
# Custom readers for feeds whose result is not a direct read of that sink table.
READERS = {
    "daily_usage": usage.read_live_daily,
    "dump_ingest": lambda spark, output: ingest.LIVE_HANDSHAKES.open(
        spark, output
    ).read(),
    "new_adopters": lambda spark, output: connectors.ADOPTERS.open(
        spark, output
    ).read(),
    "trailing_revenue": lambda spark, output: windows.read_trailing_revenue(
        spark, output, AS_OF
    ),
}


@pytest.mark.parametrize("name", FEEDS)
def test_stream_recovers_after_crash(
    spark, odd_folder, tmp_path, output, stop_before_publishing, name
):
    query, last_sink = QUERY_AND_SINK_BY_FEED[name]
    landing_dirs = {
        source.name: str(tmp_path / source.name) for source in FEEDS[name].streamed
    }
    warehouse = Warehouse(spark, odd_folder, paths=landing_dirs)

    def write_input_split(split_index: int) -> None:
        for table_name, landing_dir in landing_dirs.items():
            arrow_table = pq.read_table(f"{odd_folder}/{table_name}.parquet")
            Path(landing_dir).mkdir(exist_ok=True)
            pq.write_table(
                arrow_table[split_index::2], f"{landing_dir}/{split_index}.parquet"
            )

    write_input_split(0)
    launch_feed(name, warehouse, output).awaitTermination()
    write_input_split(1)
    with stop_before_publishing(last_sink.name):
        launch_feed(name, warehouse, output).awaitTermination()
    launch_feed(name, warehouse, output).awaitTermination()

    actual_df = (
        READERS[name](spark, output)
        if name in READERS
        else last_sink.open(spark, output).read()
    )
    expected = run_sql(get_query_sql(query), odd_folder)
    assert expected.num_rows > 0
    assert_same_table(actual_df.select(*expected.column_names), expected)


@pytest.fixture
def feed_one_by_one(spark, empty_folder, tmp_path, output):
    def run_feed_per_row(name, source, rows):
        warehouse = Warehouse(
            spark, empty_folder, paths={source.name: str(tmp_path / "landing")}
        )
        for i, row in enumerate(rows):
            write_rows(tmp_path / "landing" / f"{i}.parquet", source, [row])
            launch_feed(name, warehouse, output).awaitTermination()

    return run_feed_per_row


def test_new_adopters_emits_first_use_and_corrections_but_not_later_uses(
    spark, output, feed_one_by_one
):
    rows = [handshake(ts, d=SPARK) for ts in ("2020-10-10", "2020-10-20", "2020-10-01")]
    feed_one_by_one("new_adopters", FLAT_HANDSHAKES, rows)
    announcements = values(
        connectors.ANNOUNCEMENTS.open(spark, output).read(),
        "batch",
        "kind",
        "day(first_ts)",
    )
    assert announcements == [(0, "adopted", 10), (2, "corrected", 1)]


def test_late_event_merges_sessions_across_month_boundary(
    spark, output, feed_one_by_one
):
    timestamps = ("2020-10-31 23:40", "2020-11-01 00:40", "2020-11-01 00:10")
    feed_one_by_one(
        "tool_sessions",
        FLAT_HANDSHAKES,
        [handshake(ts, a="editor") for ts in timestamps],
    )
    sessions = values(
        dev_tools.SESSIONS.open(spark, output).read(),
        "first_ts",
        "last_ts",
        "handshakes",
    )
    assert sessions == [(at(timestamps[0]), at(timestamps[1]), 3)]


def test_earlier_duplicate_line_supersedes_stored_batch_even_without_entries(
    spark, output, feed_one_by_one
):
    full_line = (
        '{"_id":{"$oid":"a"},"rt":{"$date":"2020-08-03T09:15:00Z"},"entries":[{}]}'
    )
    # The truncated line is synthetic test data.
    lines = {9: full_line, 2: '{"_id":{"$oid":"a"}}', 5: full_line, 1: full_line[:20]}
    feed_one_by_one(
        "dump_ingest",
        DUMP_LINES,
        [{"line_no": line_no, "line": text} for line_no, text in lines.items()],
    )
    assert ingest.LIVE_HANDSHAKES.open(spark, output).read().isEmpty()
    assert values(ingest.ACCEPTED_LINES.open(spark, output).read(), "line_no") == [2, 9]
    assert values(ingest.LIVE_QUARANTINE.open(spark, output).read()) == [
        (1, full_line[:20], "not_json")
    ]


def test_stream_with_trigger_interval_keeps_processing_new_files(
    spark, empty_folder, tmp_path, output
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    warehouse = Warehouse(
        spark, empty_folder, paths={FLAT_HANDSHAKES.name: str(landing_dir)}
    )
    streaming_query = launch_feed(
        "connector_weekly", warehouse, output, every="1 second"
    )
    try:
        for i in (1, 2):
            write_rows(
                tmp_path / "draft",
                FLAT_HANDSHAKES,
                [handshake("2020-10-10", oid(i), SPARK)],
            )
            (tmp_path / "draft").rename(landing_dir / f"{i}.parquet")
            streaming_query.processAllAvailable()
    finally:
        streaming_query.processAllAvailable()
        streaming_query.stop()
    assert values(
        connectors.LIVE_WEEKLY.open(spark, output).read(), "groups_count"
    ) == [2]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_all_rows_in_multiple_micro_batches(
    spark, empty_folder, tmp_path, output, files
):
    rows = [handshake("2020-10-10", d=SPARK)] * (6 // files)
    for i in range(files):
        write_rows(tmp_path / "table" / f"{i}.parquet", FLAT_HANDSHAKES, rows)
    warehouse = Warehouse(
        spark, empty_folder, paths={FLAT_HANDSHAKES.name: str(tmp_path / "table")}
    )
    streaming_query = connectors.start_new_adopters(
        replay(warehouse, FLAT_HANDSHAKES), CATALOG, output
    )
    streaming_query.awaitTermination()
    assert [progress.numInputRows for progress in streaming_query.recentProgress] == [
        2,
        2,
        2,
    ]


def count_rows_on_disk(output: str) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in Path(output).rglob("part-*.parquet")
    )


@pytest.mark.parametrize(
    ("name", "row_of", "written"),
    [
        ("new_adopters", lambda i: handshake("2020-10-10", oid(i), SPARK), 2),
        (
            "tool_sessions",
            lambda i: handshake(f"2020-10-{i % 28 + 1:02d}", oid(i % 3), a="editor"),
            1,
        ),
        ("connector_weekly", lambda i: handshake("2020-10-10", oid(i), SPARK), 2),
        ("monthly_trends", lambda i: handshake("2020-10-10", oid(i)), 2),
        ("bic_matches", lambda i: handshake("2020-10-10", oid(i), a="acmesql"), 1),
        ("trailing_revenue", lambda i: charge("2020-10-10", oid(i), 1), 30),
        (
            "dump_ingest",
            lambda i: {
                "line_no": i,
                "line": '{"_id":{"$oid":"%d"},"entries":[{}]}' % i,
            },
            2,
        ),
    ],
)
def test_new_row_does_not_rewrite_existing_state(
    spark, empty_folder, tmp_path, output, name, row_of, written
):
    landing_dirs = {
        source.name: tmp_path / source.name for source in FEEDS[name].streamed
    }
    for landing_dir in landing_dirs.values():
        landing_dir.mkdir()
    warehouse = Warehouse(
        spark,
        empty_folder,
        paths={
            table_name: str(landing_dir)
            for table_name, landing_dir in landing_dirs.items()
        },
    )
    source, row_counts = FEEDS[name].streamed[0], []
    for row_ids in (range(1, 80), [0]):
        write_rows(
            landing_dirs[source.name] / f"{len(row_ids)}.parquet",
            source,
            map(row_of, row_ids),
        )
        launch_feed(name, warehouse, output).awaitTermination()
        row_counts.append(count_rows_on_disk(output))
    assert row_counts[1] - row_counts[0] == written


def test_log_compaction_preserves_results(spark, output, feed_one_by_one, monkeypatch):
    monkeypatch.setattr(feeds, "BATCHES_PER_COMPACTION", 2)
    feed_one_by_one(
        "trailing_revenue",
        BILLING,
        [charge("2020-10-01", oid(1), amount) for amount in (1, 2)],
    )
    table = windows.TRAILING_REVENUE.open(spark, output)
    assert len(table.paths()) == 1 and values(table.read(), "trailing_30") == [3] * 30


def test_sink_tables_reject_writes_from_different_checkpoint(output, feed_one_by_one):
    rows = [charge("2020-10-01", oid(1), 1)]
    feed_one_by_one("trailing_revenue", BILLING, rows)
    checkpoint_dir = Path(output, "_checkpoints", "trailing_revenue")
    checkpoint_dir.rename(checkpoint_dir.with_name("lost"))
    with pytest.raises(Exception, match="another checkpoint"):
        feed_one_by_one("trailing_revenue", BILLING, rows)
