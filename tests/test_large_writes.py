"""Tests that the per-row cost of writing date-partitioned raw tables does not grow with table size."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from hellometer.plans import ingest
from hellometer.quality import validation
from hellometer.sources import inputs, tables
from hellometer.sources.warehouse import Warehouse
from tests.samples import CATALOG, batch, entry, make_df, handshake, write_rows

SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"


def test_shuffle_is_skipped_for_clustered_rows_regardless_of_tasks_per_day(spark):
    num_tasks = max(spark.sparkContext.defaultParallelism, 16)
    df = spark.range(num_tasks * 160_000, numPartitions=num_tasks)
    assert tables.is_clustered_by(df, expr("id DIV 10000 % 16"))
    assert not tables.is_clustered_by(df, expr("id % 365"))


@pytest.mark.parametrize("job", ["validate", "flatten", "migrate"])
def test_write_tasks_use_small_input_splits_regardless_of_table_size(
    spark, tmp_path, output, job
):
    # Spark adds openCostInBytes to each file's size when planning splits, so tiny files can simulate large ones.
    session = spark.newSession()
    num_files = 2 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.openCostInBytes", "16m")
    warehouse = Warehouse(session, str(tmp_path))
    row_by_source = {
        inputs.FLAT_HANDSHAKES: handshake("2020-10-05"),
        inputs.NESTED_HANDSHAKES: batch("2020-10-05", [entry()]),
    }
    for source, row in row_by_source.items():
        for file_index in range(num_files):
            write_rows(
                tmp_path / f"{source.name}.parquet" / f"{file_index}.parquet",
                source,
                [row],
            )
    if job == "validate":
        validation.validate_handshakes(warehouse.handshakes, CATALOG, output)
        table = validation.VALID_HANDSHAKES.open(session, output)
    elif job == "flatten":
        table = ingest.load_flat_lake(warehouse.batches, output)
    else:
        table = ingest.migrate_to_lake(
            warehouse.batches, make_df(session, [], inputs.DUMP_LINES.schema), output
        )
    assert len(table.read().inputFiles()) == table.read().count() == num_files


@pytest.mark.parametrize(
    "own, inside", [(None, "16777216"), ("1g", "16777216"), ("2m", "2m")]
)
def test_small_splits_restores_session_split_size_after_failure(spark, own, inside):
    session = spark.newSession()
    if own:
        session.conf.set(SPLIT_BYTES_CONF, own)
    with pytest.raises(RuntimeError, match="simulated stop"), tables.small_splits(
        session
    ):
        assert session.conf.get(SPLIT_BYTES_CONF) == inside
        raise RuntimeError("simulated stop")
    assert session.conf.get(SPLIT_BYTES_CONF, None) == own
