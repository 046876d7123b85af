"""Tests for batch job reruns, failure recovery, backfills, and invalid or empty input."""

from __future__ import annotations

import pytest

from hellometer.plans import (
    arrivals,
    connectors,
    daily,
    dev_tools,
    ingest,
    maintenance,
    monthly,
    queries,
    refresh,
    registry,
)
from hellometer.quality import catalog_gaps, validation
from hellometer.reports.queries import monthly_driver_trends
from hellometer.sources.warehouse import Warehouse
from tests.comparing import assert_same_table
from tests.samples import (
    AS_OF,
    CATALOG,
    GO,
    JAVA,
    KAFKA,
    SPARK,
    at,
    batch,
    entry,
    handshake,
    oid,
    on,
    project,
    values,
)

BOTH_AUDIENCES = [entry(a="acmedump"), entry(a="shop"), entry(a="worker")]


def make_november_batches(*days: int, entries=BOTH_AUDIENCES) -> list[dict]:
    return [batch(f"2020-11-{day:02d} 09:00", entries) for day in days]


def read_stored_days(spark, output) -> list[tuple]:
    return values(daily.read_daily(spark, output), "day", "audience")


def expected_complete_days(*days: int) -> list[tuple]:
    return [(day, audience) for day in days for audience in ("external", "internal")]


def test_daily_job_loads_only_complete_days_after_watermark(
    spark, warehouse_of, output
):
    daily.run_daily(warehouse_of(batches=make_november_batches(15)), output, AS_OF)
    updated_warehouse = warehouse_of(batches=make_november_batches(14, 15, 17, 18))
    assert daily.run_daily(updated_warehouse, output, AS_OF) == ["2020-11-17"]
    assert daily.run_daily(updated_warehouse, output, AS_OF) == []
    assert read_stored_days(spark, output) == expected_complete_days(15, 17)


def test_overlap_window_loads_late_arriving_batches(spark, warehouse_of, output):
    daily.run_daily(warehouse_of(batches=make_november_batches(17)), output, AS_OF)
    daily.run_daily(
        warehouse_of(batches=make_november_batches(15, 16, 17)),
        output,
        AS_OF,
        overlap_days=2,
    )
    assert read_stored_days(spark, output) == expected_complete_days(16, 17)


def test_daily_retry_after_partial_write_has_no_gaps_or_duplicates(
    spark, warehouse_of, output, stop_before_publishing
):
    warehouse = warehouse_of(batches=make_november_batches(15, 16))
    with stop_before_publishing(daily.EXTERNAL_DAILY.name):
        daily.run_daily(warehouse, output, AS_OF)
    assert read_stored_days(spark, output) == [(15, "internal"), (16, "internal")]
    daily.run_daily(warehouse, output, AS_OF)
    assert read_stored_days(spark, output) == expected_complete_days(15, 16)


def test_resumed_backfill_loads_only_missing_days(
    spark, warehouse_of, output, stop_before_publishing
):
    warehouse = warehouse_of(batches=make_november_batches(1, 2, 3, 4, 5))
    with stop_before_publishing(daily.EXTERNAL_DAILY.name, nth=2):
        daily.backfill_daily(warehouse, output, "20201102", "20201105", days_per_load=1)
    loaded_days = daily.backfill_daily(
        warehouse, output, "20201101", "20201105", resume=True
    )
    assert loaded_days == ["2020-11-01", "2020-11-03", "2020-11-04"]
    assert read_stored_days(spark, output) == expected_complete_days(1, 2, 3, 4)


def test_backfill_removes_stale_rows_but_keeps_days_missing_from_source(
    spark, warehouse_of, output
):
    daily.run_daily(warehouse_of(batches=make_november_batches(1, 2)), output, AS_OF)
    daily.backfill_daily(
        warehouse_of(batches=make_november_batches(2, entries=[entry()])),
        output,
        "20201101",
        "20201103",
    )
    assert read_stored_days(spark, output) == [
        *expected_complete_days(1),
        (2, "external"),
    ]


def test_backfilling_older_month_overwrites_only_its_partition_and_becomes_snapshot(
    spark, warehouse_of, output
):
    rows = [handshake("2020-09-05"), handshake("2020-10-05")]
    monthly.backfill_monthly(
        warehouse_of(handshakes=rows), output, "2020-09-01", "2020-11-01"
    )
    history = monthly.HISTORY.open(spark, output)
    october_paths = history.paths(["2020-10-01"])

    updated_warehouse = warehouse_of(
        handshakes=[*rows, handshake("2020-09-25", oid(0xAB).upper())]
    )
    monthly.backfill_monthly(updated_warehouse, output, "2020-09-01", "2020-10-01")
    assert values(history.read(), "m", "gid") == [
        (9, oid(1)),
        (9, oid(0xAB)),
        (10, oid(1)),
    ]
    assert history.paths(["2020-10-01"]) == october_paths
    assert values(monthly.LATEST_MONTH.open(spark, output).read(), "m") == [9, 9]
    assert values(monthly.TRENDS.open(spark, output).read(), "m", "gid_count") == [
        (9, 2),
        (10, 1),
    ]


def test_monthly_backfill_restates_with_late_arrivals_and_no_fingerprint_filter(
    spark, warehouse_of, output
):
    rows = [
        handshake("2020-09-30", oid(1), arrived="2020-10-04"),
        handshake("2020-09-30", oid(2), arrived="2020-10-05"),
        handshake("2020-10-31", oid(3), arrived="2020-11-04"),
        handshake("2020-10-31", oid(4), dv="018.4.1", osv="3T 10"),
    ]
    backfill_args = (warehouse_of(handshakes=rows), output, "2020-09-01", "2020-11-01")
    history = monthly.HISTORY.open(spark, output)
    monthly.backfill_monthly(*backfill_args)
    assert values(history.read(), "gid") == [oid(4)]
    monthly.backfill_monthly(*backfill_args, fingerprint="any", wait_days=3)
    assert values(history.read(), "gid") == [oid(1), oid(3)]


def test_rejected_or_empty_month_leaves_all_monthly_tables_unchanged(
    spark, warehouse_of, output
):
    monthly.run_monthly(
        warehouse_of(handshakes=[handshake("2020-10-05", None)]), output, AS_OF
    )
    tables = [spec.open(spark, output) for spec in refresh.JOBS["monthly"].tables]
    paths_before = [table.paths() for table in tables]
    with pytest.raises(monthly.LoadRejectedError, match="2020-10 refused.*'xyz'"):
        monthly.run_monthly(
            warehouse_of(handshakes=[handshake("2020-10-05", "xyz")]), output, AS_OF
        )
    internal_only_warehouse = warehouse_of(
        handshakes=[handshake("2020-10-05", "xyz", a="acmedump")]
    )
    assert [
        load.status
        for load in monthly.run_monthly(internal_only_warehouse, output, AS_OF)
    ] == ["empty"]
    assert all(paths_before) and [table.paths() for table in tables] == paths_before


def test_empty_connector_report_keeps_existing_table_while_others_update(
    spark, warehouse_of, output
):
    rows = [handshake("2020-11-02", d=SPARK), handshake("2020-11-02", d=KAFKA)]
    connectors.run_connectors(warehouse_of(handshakes=rows), output, AS_OF)
    connectors.run_connectors(
        warehouse_of(handshakes=[handshake("2020-11-09", d=KAFKA)]), output, AS_OF
    )
    assert values(connectors.WEEKLY["spark"].open(spark, output).read(), "week") == [
        at("2020-11-02")
    ]
    assert values(connectors.WEEKLY["kafka"].open(spark, output).read(), "week") == [
        at("2020-11-09")
    ]


def test_tool_table_has_one_row_per_month_even_without_usage(
    spark, warehouse_of, output
):
    warehouse = warehouse_of(
        handshakes=[handshake("2020-09-05", a="editor")],
        projects=[project(oid(1), oid(7))],
    )
    for as_of in (on("2020-10-02"), AS_OF, AS_OF):
        dev_tools.run_dev_tools(warehouse, output, as_of)
    vscode_df = dev_tools.TOOL_TABLES["vscode"].open(spark, output).read()
    assert values(vscode_df, "report_month", "month") == [
        (on("2020-09-01"), at("2020-09-01")),
        (on("2020-10-01"), None),
    ]


def test_failed_job_is_reported_and_does_not_block_other_jobs(
    spark, warehouse_of, output
):
    warehouse = warehouse_of(
        batches=make_november_batches(1), handshakes=[handshake("2020-10-05", "xyz")]
    )
    failures = refresh.run_refresh(warehouse, output, AS_OF, ["monthly", "daily"])
    assert {job: type(failure) for job, failure in failures.items()} == {
        "monthly": monthly.LoadRejectedError
    }
    assert read_stored_days(spark, output) == expected_complete_days(1)


def test_purge_recovers_from_failure_and_drops_emptied_partitions(
    warehouse_of, output, stop_before_publishing
):
    batches_df = warehouse_of(
        batches=[
            *make_november_batches(1, 3),
            *make_november_batches(2, entries=[entry(), entry(a="")]),
        ]
    ).batches
    table = maintenance.store_daily_rollup(batches_df, CATALOG, output)
    with stop_before_publishing(table.spec.name):
        maintenance.purge_external_apps(
            table, CATALOG, on("2020-11-01"), on("2020-11-03")
        )
    assert table.read().count() == 8
    for _ in range(2):
        maintenance.purge_external_apps(
            table, CATALOG, on("2020-11-01"), on("2020-11-03")
        )
    assert table.partitions() == ["2020-11-01", "2020-11-03"]
    assert values(table.read(), "day(ts)", "a") == [
        (1, "acmedump"),
        (3, "acmedump"),
        (3, "shop"),
        (3, "worker"),
    ]


def test_merge_upserts_late_rows_and_is_idempotent(spark, warehouse_of, output):
    on_time_rows = [handshake("2020-09-10", oid(number)) for number in (1, 2, 3)]
    late_ts_by_gid = {oid(1): "2020-09-20", oid(2): "2020-09-01", None: "2020-09-05"}
    late_rows = [
        handshake(ts, gid, arrived="2020-10-02") for gid, ts in late_ts_by_gid.items()
    ]
    handshakes_df = warehouse_of(handshakes=on_time_rows + late_rows).handshakes
    maintenance.load_on_time_history(handshakes_df, CATALOG, output)
    changes_df = maintenance.merge_late_rows(handshakes_df, CATALOG, output)
    assert values(changes_df, "gid", "action") == [
        (None, "insert"),
        (oid(1), "update"),
        (oid(2), "unchanged"),
    ]

    history = maintenance.MONTHLY_LAST_SEEN.open(spark, output)
    paths_after_merge = history.paths()
    assert values(history.read(), "gid", "day(ts)") == [
        (None, 5),
        (oid(1), 20),
        (oid(2), 10),
        (oid(3), 10),
    ]
    assert (
        values(maintenance.merge_late_rows(handshakes_df, CATALOG, output), "action")
        == ["unchanged"] * 3
    )
    assert history.paths() == paths_after_merge


def test_deliveries_count_once_despite_reordering_and_retries(
    spark, warehouse_of, output, stop_before_publishing
):
    first_df = warehouse_of(handshakes=[handshake("2020-09-10")] * 2).handshakes
    invalid_rows = [handshake(None), handshake("2020-08-01", d=None)]
    second_df = warehouse_of(
        handshakes=[handshake("2020-08-01"), *invalid_rows]
    ).handshakes
    registry.register_delivery(second_df, 2, output)
    with stop_before_publishing(registry.REGISTRY.name):
        registry.register_delivery(first_df, 1, output)
    for delivery_id, delivery_df in [(1, first_df), (2, second_df), (1, first_df)]:
        registry.register_delivery(delivery_df, delivery_id, output)
    registry_df = registry.REGISTRY.open(spark, output).read()
    assert values(registry_df) == [
        (oid(1), JAVA, at("2020-08-01"), at("2020-09-10"), 3, 1, 2)
    ]


def test_flat_lake_overwrites_only_partitions_present_in_input(warehouse_of, output):
    initial_batches = [
        *make_november_batches(1, 2, entries=[entry()]),
        batch(None, [None]),
    ]
    ingest.load_flat_lake(warehouse_of(batches=initial_batches).batches, output)
    lake = ingest.load_flat_lake(
        warehouse_of(batches=make_november_batches(2, entries=[entry(GO)])).batches,
        output,
    )
    assert values(lake.read(), "day(event_date)", "d") == [
        (None, None),
        (1, JAVA),
        (2, GO),
    ]


def test_validation_lowercases_valid_ids_and_quarantines_invalid_rows_unchanged(
    spark, warehouse_of, output
):
    uppercase_gid = oid(0xAB).upper()
    rows = [
        handshake("2020-10-05", uppercase_gid),
        handshake("2020-10-05", uppercase_gid, "other"),
        handshake(None, "xyz"),
    ]
    validation.validate_handshakes(
        warehouse_of(handshakes=rows).handshakes, CATALOG, output
    )
    valid_table = validation.VALID_HANDSHAKES.open(spark, output)
    quarantine_table = validation.QUARANTINED_HANDSHAKES.open(spark, output)
    assert valid_table.partitions() == ["2020-10-05"]
    assert values(valid_table.read(), "gid") == [oid(0xAB)]
    assert values(quarantine_table.read(), "gid", "verdict") == [
        (uppercase_gid, "unlisted_driver"),
        ("xyz", "no_time"),
    ]


def test_platform_parse_failures_are_stored_until_they_no_longer_occur(
    spark, warehouse_of, output
):
    rows = [
        handshake("2020-10-05", p=platform)
        for platform in ("Java/x", "Java/x", "Java/x/1", None)
    ]
    table = catalog_gaps.PARSE_FAILURES.open(spark, output)
    catalog_gaps.report_parse_failures(
        warehouse_of(handshakes=rows).handshakes, CATALOG, output
    )
    assert values(table.read()) == [(JAVA, "Java/x", 2)]
    catalog_gaps.report_parse_failures(
        warehouse_of(handshakes=rows[2:]).handshakes, CATALOG, output
    )
    assert table.read().isEmpty()


def test_validation_preserves_arbitrary_processed_date_strings(
    spark, warehouse_of, output
):
    processed_dates = [
        "2020-10-05",
        "2020-10-05\n",
        "2020-10-05" + " " * 300,
        "2020-10-05/../é\0",
    ]
    rows = [handshake("2020-10-05", arrived=value) for value in processed_dates]
    validation.validate_handshakes(
        warehouse_of(handshakes=rows).handshakes, CATALOG, output
    )
    assert values(validation.summarize_validation(spark, output)) == [
        (value, "ok", 1, 0) for value in processed_dates
    ]
    assert len(validation.VALID_HANDSHAKES.open(spark, output).partitions()) == 2


@pytest.mark.parametrize("resumed_backfill", [False, True])
def test_days_written_only_by_staging_regroup_are_still_loaded(
    spark, warehouse_of, output, resumed_backfill
):
    warehouse = warehouse_of(batches=make_november_batches(2, 9, 10, 18))
    daily.backfill_daily(warehouse, output, "20201109", "20201110")
    queries.regroup_enriched_staging(spark, warehouse.folder, output)
    if resumed_backfill:
        loaded_days = daily.backfill_daily(
            warehouse, output, "20201101", "20201119", resume=True
        )
    else:
        loaded_days = daily.run_daily(warehouse, output, on("2020-11-19"))
    assert loaded_days == ["2020-11-02", "2020-11-10", "2020-11-18"]
    assert read_stored_days(spark, output) == expected_complete_days(2, 9, 10, 18)


def test_daily_query_rerun_loads_late_batches_within_its_date_range(
    spark, warehouse_of, output
):
    queries.daily_usage_job(
        spark,
        warehouse_of(batches=make_november_batches(1, 2, entries=[entry()])).folder,
        output,
    )
    updated_dir = warehouse_of(
        batches=make_november_batches(1, 2, entries=[entry(), entry(GO)])
    ).folder
    assert values(
        queries.daily_usage_job(spark, updated_dir, output, overlap_days=0), "day"
    ) == [1, 2]
    assert values(
        queries.daily_usage_job(
            spark, updated_dir, output, start="20201101", end="20201102"
        ),
        "day",
    ) == [1, 1, 2]
    assert values(queries.daily_usage_job(spark, updated_dir, output), "day") == [
        1,
        1,
        2,
        2,
    ]


def make_batch_id(day: str) -> str:
    """Return a batch ID that encodes the given day as its ingestion timestamp."""
    return f"{int(at(day).timestamp()):08X}{0:016x}"


def test_sync_loads_late_batch_exactly_once_after_failure(
    spark, warehouse_of, output, stop_before_publishing
):
    late_batch = batch(
        "2020-11-02 10:00", [entry(), entry(GO)], batch_id=make_batch_id("2020-11-04")
    )
    other_project_batch = batch(
        "2020-11-02 08:00", [entry()], oid(2), make_batch_id("2020-11-05")
    )
    warehouse = warehouse_of(
        batches=[*make_november_batches(1, 2, 4), late_batch, other_project_batch]
    )
    arrivals.sync_daily(warehouse, output, on("2020-11-04"))
    unaffected_paths = daily.EXTERNAL_DAILY.open(spark, output).paths(["2020-11-01"])
    with stop_before_publishing(daily.EXTERNAL_DAILY.name):
        arrivals.sync_daily(warehouse, output, AS_OF)
    for _ in range(2):
        arrivals.sync_daily(warehouse, output, AS_OF)

    changes_df = (
        arrivals.SYNC_CHANGES.open(spark, output).read().filter(f"run_date = '{AS_OF}'")
    )
    assert values(changes_df, "day(usage_date)", "* EXCEPT (run_date, usage_date)") == [
        (2, "external", 2, 1, 3, 1, True),
        (4, "external", 1, 0, 1, 1, False),
        (4, "internal", 1, 0, 1, 1, False),
    ]
    assert (
        daily.EXTERNAL_DAILY.open(spark, output).paths(["2020-11-01"])
        == unaffected_paths
    )
    daily.run_daily(warehouse, f"{output}-clean", AS_OF)
    assert_same_table(
        daily.read_daily(spark, output), daily.read_daily(spark, f"{output}-clean")
    )


def test_registry_ingests_new_and_late_rows_before_reporting(
    spark, warehouse_of, output
):
    rows = [handshake("2020-06-10", oid(1), SPARK)]
    queries.registry_new_vs_existing(
        spark, warehouse_of(handshakes=rows).folder, output
    ).collect()
    rows += [
        handshake(day, oid(number), SPARK)
        for day in ("2020-09-10", "2020-10-10")
        for number in (2, 3)
    ]
    rows += [
        handshake("2020-01-05", oid(number), SPARK, arrived=day)
        for number, day in [(1, "2020-06-10"), (3, None)]
    ]
    report_df = queries.registry_new_vs_existing(
        spark, warehouse_of(handshakes=rows).folder, output
    )
    assert values(report_df, "month", "new_projects", "existing_projects") == [
        (6, 0, 1),
        (9, 1, 1),
        (10, 0, 2),
    ]


def test_stale_registry_is_rejected(warehouse_of, output):
    events_df = warehouse_of(
        handshakes=[handshake("2020-10-10", d=SPARK)]
    ).handshakes.selectExpr("*", "'spark' connector")
    with pytest.raises(Exception, match="registry is older"):
        registry.new_vs_existing_by_registry(
            events_df, CATALOG, output, AS_OF
        ).collect()


def test_small_delivery_is_appended_as_delta_until_registry_compaction(
    spark, warehouse_of, output
):
    handshakes_df = warehouse_of(
        handshakes=[handshake("2020-09-10", oid(number)) for number in range(50)]
    ).handshakes
    registry.register_delivery(handshakes_df, 1, output)
    registry.register_delivery(handshakes_df.limit(1), 2, output)
    table = registry.REGISTRY.open(spark, output)
    assert [spark.read.parquet(path).count() for path in table.paths()] == [50, 1]
    table.compact()
    registry.register_delivery(handshakes_df, 1, output)
    assert len(table.paths()) == 1 and values(table.read(), "handshakes") == [
        1
    ] * 49 + [2]


def test_connector_job_output_matches_with_and_without_registry(
    spark, data_folder, output
):
    warehouse = Warehouse(spark, data_folder("sf0.01"))
    connectors.run_connectors(warehouse, output, AS_OF, use_registry=True)
    connectors.run_connectors(warehouse, f"{output}-plain", AS_OF)
    for spec in connectors.CONNECTOR_TABLES:
        assert_same_table(
            spec.open(spark, output).read(), spec.open(spark, f"{output}-plain").read()
        )


def test_trends_query_excludes_months_rejected_by_monthly_job(spark, data_folder):
    data_dir = data_folder("sf0.01")
    as_of = on("2020-03-18")
    trends_df = monthly_driver_trends(spark, data_dir, as_of)
    assert_same_table(
        trends_df, queries.monthly_trends_job(spark, data_dir, as_of=as_of)
    )
    assert set(values(trends_df, "m")) == {11, 1}
