"""Test the CLI and the Spark session helpers that jobs rely on."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from hellometer.cli import main
from hellometer.plans import daily
from hellometer.session import collect_bounded, materialize, create_scratch_path
from hellometer.sources.inputs import NESTED_HANDSHAKES
from hellometer.sources.warehouse import Warehouse
from tests.comparing import assert_same_table
from tests.samples import SPARK, batch, entry, handshake, values


def test_refresh_runs_selected_jobs_and_reports_failures(spark, warehouse_of, output):
    warehouse = warehouse_of(
        batches=[batch("2020-11-01", [entry()])],
        handshakes=[handshake("2020-10-05", "xyz")],
    )
    path_args = ["--input", warehouse.folder, "--output", output]
    assert "monthly job failed" in main(
        ["refresh", *path_args, "--as-of", "20201118", "--jobs", "daily", "monthly"]
    )
    assert daily.read_daily(spark, output).count() == 1
    assert "'xyz'" in main(
        [
            "backfill",
            "monthly",
            *path_args,
            "--start",
            "2020-10-01",
            "--end",
            "2020-11-01",
        ]
    )


def test_named_query_accepts_only_supported_options(spark, warehouse_of, output):
    input_dir = warehouse_of(handshakes=[handshake("2019-03-05", d=SPARK)]).folder
    assert (
        main(
            [
                "query",
                "spark_weekly",
                "--input",
                input_dir,
                "--as-of",
                "2019-03-20",
                "--save",
                output,
            ]
        )
        is None
    )
    assert values(spark.read.parquet(output), "groups_count") == [1]
    assert "takes no as_of" in main(
        ["query", "tool_events", "--input", input_dir, "--as-of", "2019-03-20"]
    )


def test_invalid_arguments_return_error_messages(empty_folder, output):
    path_args = ["--input", empty_folder, "--output", output]
    assert "from a folder" in main(["stream", "storm_alerts", *path_args])
    assert "calendar months" in main(
        [
            "backfill",
            "dev_tools",
            *path_args,
            "--start",
            "20200105",
            "--end",
            "20200201",
        ]
    )


def test_list_command_prints_queries(capsys):
    main(["list"])
    assert "retention_cohorts" in capsys.readouterr().out


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_warehouse_reads_non_parquet_formats(spark, odd_folder, output, file_format):
    source_df = spark.read.parquet(f"{odd_folder}/{NESTED_HANDSHAKES.name}.parquet")
    source_df.write.save(
        f"{output}/{NESTED_HANDSHAKES.name}.{file_format}", file_format
    )
    assert_same_table(
        Warehouse(spark, output, file_format).batches,
        Warehouse(spark, odd_folder).batches,
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [file] = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_path(stub_session, "test")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "the range")) == 3
    with pytest.raises(ValueError, match="the range has more than 2 rows"):
        collect_bounded(spark.range(3), 2, "the range")
