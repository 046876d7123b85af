"""Helpers for starting a stream that writes to an output folder and replaying a stored table as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hellometer.session import create_scratch_path
from hellometer.sources.files import StorageFolder
from hellometer.sources.inputs import FILES_PER_BATCH, Source
from hellometer.sources.tables import Batch, TableSpec
from hellometer.sources.warehouse import Warehouse

BATCHES_PER_COMPACTION = 200


def start_feed(
    stream: DataFrame,
    name: str,
    output: str,
    process_batch: Callable[[DataFrame, Batch], None],
    every: str | None,
    tables_to_compact: Sequence[TableSpec] = (),
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, at the trigger interval ``every`` or, if unset, until caught up.

    The checkpoint is stored in the output folder, next to the tables whose progress it tracks. After a restart
    Spark retries the unfinished micro-batch with the same batch number, so tables that already committed it can
    skip it. Spark cannot prune columns through ``process_batch``, so the stream should select only those needed.
    The ``tables_to_compact``, which gain a folder with every batch, are compacted periodically.
    """

    def run_batch(rows: DataFrame, batch_number: int) -> None:
        _check_checkpoint_ownership(rows.sparkSession, f"{output}/_feeds/{name}")
        process_batch(rows, Batch(name, batch_number))
        if (batch_number + 1) % BATCHES_PER_COMPACTION == 0:
            for spec in tables_to_compact:
                spec.open(rows.sparkSession, output).compact()

    writer = stream.writeStream.foreachBatch(run_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{output}/_checkpoints/{name}").start()


def _check_checkpoint_ownership(spark: SparkSession, path: str) -> None:
    """Refuse tables that another checkpoint has filled. Its batch numbers would make them skip new rows."""
    owner_folder = StorageFolder(spark, path)
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    owner_record = owner_folder.latest_record()
    if "stream" not in owner_record:
        owner_folder.add_record({"stream": query_id}, after=owner_record)
    elif owner_record["stream"] != query_id:
        raise ValueError(
            f"{path} belongs to another checkpoint; restore that one, or start in a new output folder"
        )


def replay(
    warehouse: Warehouse, source: Source, *columns: str, batches: int = 3
) -> DataFrame:
    """Stream all rows of a stored table in about ``batches`` micro-batches or more, to backfill a new feed's tables.

    A table with enough files is streamed in place. Otherwise it is first rewritten as more files in scratch space;
    passing only the ``columns`` that the feed needs keeps that copy small.
    """
    spark = warehouse.spark
    rows = warehouse.read(source)
    selected_columns = columns or rows.columns
    if len(rows.inputFiles()) >= batches:
        return warehouse.stream(source, _compute_files_per_batch(rows, batches)).select(
            *selected_columns
        )
    scratch_path = create_scratch_path(spark, source.name)
    rows = rows.select(*selected_columns)
    # A micro-batch has few files, so use small row groups to let several tasks read each file in parallel.
    write_options = {
        "maxRecordsPerFile": math.ceil(rows.count() / batches),
        "parquet.block.size": 2 << 20,
    }
    rows.write.options(**write_options).parquet(scratch_path)
    files_per_batch = _compute_files_per_batch(
        spark.read.schema(rows.schema).parquet(scratch_path), batches
    )
    return spark.readStream.load(
        scratch_path, "parquet", rows.schema, maxFilesPerTrigger=files_per_batch
    )


def _compute_files_per_batch(rows: DataFrame, batches: int) -> int:
    return min(max(1, math.ceil(len(rows.inputFiles()) / batches)), FILES_PER_BATCH)
