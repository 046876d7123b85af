from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error

from hellometer.sources.files import StorageFolder
from hellometer.sources.tables import (
    Batch,
    TableSpec,
    is_clustered_by,
    overwrite_table_group,
    overwrite_independent_tables,
    find_superseded_paths,
)
from tests.samples import make_df, values

COLUMNS = "part string, amount bigint"
UNPARTITIONED = TableSpec("whole", COLUMNS)
PARTITIONED = TableSpec("parts", COLUMNS, "part")


@pytest.fixture
def rows(spark):
    return lambda *tuples: make_df(spark, tuples, COLUMNS)


def add_up(rows):
    return rows.groupBy("part").agg(F.sum("amount").alias("amount"))


def test_unwritten_table_is_empty_with_declared_schema(spark, output):
    df = PARTITIONED.open(spark, output).read()
    assert df.dtypes == [("part", "string"), ("amount", "bigint")]
    assert df.isEmpty()


def test_replace_keeps_earlier_reads_valid_and_ignores_empty_input(spark, output, rows):
    table = UNPARTITIONED.open(spark, output)
    table.replace(rows(("a", 1)))
    snapshot_df = table.read()
    table.replace(rows(("b", 2)))
    table.replace(rows())
    assert values(table.read()) == [("b", 2)]
    assert values(snapshot_df) == [("a", 1)]


def test_uncommitted_version_is_not_read_and_is_listed_as_superseded(
    spark, output, rows
):
    table = UNPARTITIONED.open(spark, output)
    table.replace(rows(("a", 1)))
    table.stage(rows(("left over", 9)))
    assert values(table.read()) == [("a", 1)]
    table.replace(rows(("b", 2)))
    Path(output, "not_ours", "version=3").mkdir(parents=True)
    assert values(table.read()) == [("b", 2)]
    assert len(find_superseded_paths(spark, output)) == 2
    assert not set(find_superseded_paths(spark, output)) & set(table.paths())


def test_replace_rejects_input_missing_schema_column(spark, output, rows):
    with pytest.raises(AnalysisException, match="amount"):
        UNPARTITIONED.open(spark, output).replace(rows(("a", 1)).drop("amount"))


def test_failed_write_commits_no_tables(spark, output, rows):
    overwrite_independent_tables({UNPARTITIONED: rows(("a", 1))}, output)
    failing_df = rows(("b", 2)).withColumn("amount", raise_error("disk full"))
    with pytest.raises(Exception, match="disk full"):
        overwrite_independent_tables(
            {UNPARTITIONED: rows(("b", 2)), PARTITIONED: failing_df}, output
        )
    assert values(UNPARTITIONED.open(spark, output).read()) == [("a", 1)]


def test_group_overwrite_truncates_table_only_if_another_receives_rows(
    spark, output, rows
):
    overwrite_table_group(
        {UNPARTITIONED: rows(("a", 1)), PARTITIONED: rows(("b", 2))}, output
    )
    overwrite_table_group({UNPARTITIONED: rows(("c", 3)), PARTITIONED: rows()}, output)
    overwrite_table_group({UNPARTITIONED: rows(), PARTITIONED: rows()}, output)
    assert values(UNPARTITIONED.open(spark, output).read()) == [("c", 3)]
    assert PARTITIONED.open(spark, output).partitions() == []


def test_dynamic_partition_overwrite_handles_nulls_and_special_characters(
    spark, output, rows
):
    table = PARTITIONED.open(spark, output)
    table.replace_partitions(rows((None, 1), ("a/b=%20 [c]*", 2), ("007", 3)))
    table.replace_partitions(rows((None, 4), ("a/b=%20 [c]*", 5)))
    assert values(table.read()) == [(None, 4), ("007", 3), ("a/b=%20 [c]*", 5)]
    assert values(table.read([None, "absent"])) == [(None, 4)]


@pytest.mark.parametrize(
    "spec", [UNPARTITIONED, PARTITIONED], ids=lambda spec: spec.name
)
def test_writes_are_idempotent_per_batch_id(spark, output, rows, spec):
    table = spec.open(spark, output)
    for batch_id in (0, 0, 1, 1, 0):
        table.upsert(
            rows(("a", 1), (f"only {batch_id}", 10)), add_up, Batch("feed", batch_id)
        )
    table.append(rows(("late", 5)), Batch("feed", 1))
    assert values(table.read()) == [("a", 2), ("only 0", 10), ("only 1", 10)]


def test_upsert_rewrites_only_affected_partitions(spark, output, rows):
    table = PARTITIONED.open(spark, output)
    table.append(rows(("a", 1), ("b", 1)))
    affected_paths = table.paths(["a"])
    unaffected_paths = table.paths(["b"])
    assert table.upsert(rows(("a", 1)), add_up) == ["a"]
    assert table.paths(["b"]) == unaffected_paths
    assert find_superseded_paths(spark, output) == affected_paths


def test_only_clustered_input_is_written_without_shuffle(spark, output):
    num_partitions = max(spark.sparkContext.defaultParallelism, 16)
    df = spark.range(16_000, numPartitions=num_partitions)
    assert is_clustered_by(df, expr("id DIV 1000"))
    assert not is_clustered_by(df, expr("id % 16"))
    table = TableSpec("in_place", COLUMNS, "part", rebalance=False).open(spark, output)
    table.replace(df.selectExpr("id DIV 1000 AS part", "id AS amount"))
    assert len(table.partitions()) == 16 and table.read().count() == 16_000


def test_sorted_table_writes_plain_parquet_in_sort_order(spark, output, rows):
    table = TableSpec("sorted", COLUMNS, sort_by=("amount",)).open(spark, output)
    table.replace(
        rows(*(("a", amount * 37 % 100) for amount in range(100))).repartition(4)
    )
    files = sorted(Path(table.paths()[0]).glob("part-*"))
    assert [
        amount for file in files for amount in pq.read_table(file)["amount"].to_pylist()
    ] == list(range(100))


def test_commit_log_returns_latest_record_and_rejects_conflicting_writes(spark, output):
    folder = StorageFolder(spark, output)
    for record_number in range(1, 19):
        previous_record = folder.latest_record()
        folder.add_record({"text": "é"}, after=previous_record)
        assert folder.latest_record() == {"number": record_number, "text": "é"}
    with pytest.raises(OSError, match="another run"):
        folder.add_record({"text": "rival"}, after=previous_record)
    assert folder.latest_record()["text"] == "é"
