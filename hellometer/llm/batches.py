"""Helpers for processing text in evenly sized Arrow batches and adding the results as columns."""

from __future__ import annotations

import ctypes
import platform
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    substring,
    unhex,
)

from hellometer.session import ship_library

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 32

# glibc mallopt parameter IDs for M_TRIM_THRESHOLD and M_MMAP_THRESHOLD.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


def temp_column_name() -> str:
    """Generate a unique column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Return a digest of ``doc_id`` and ``text``. It is never null, so it is safe to use as a join key."""
    hash_input = concat_ws(
        ":", coalesce(col("doc_id").cast("string"), lit("")), text_or_empty()
    )
    return unhex(substring(sha2(hash_input, 256), 1, 32))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any existing column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def configure_python_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and set a small Arrow batch size limit, unless one is already configured."""
    ship_library(spark.sparkContext)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "2m")


@cache
def reuse_memory() -> None:
    """Tune glibc malloc to reuse freed memory across batches. Page faults can otherwise take 25% of worker time."""
    if platform.libc_ver()[0] == "glibc":
        libc = ctypes.CDLL(None)
        libc.mallopt(_TRIM_THRESHOLD, 192 << 20)
        libc.mallopt(_MMAP_THRESHOLD, 32 << 20)
        pa.set_memory_pool(pa.system_memory_pool())


def rebatch_by_bytes(
    batches: Iterable[Batch],
    target_bytes: int,
    get_texts: Callable[[Batch], pa.Array] = lambda texts: texts,
) -> Iterator[list[Batch]]:
    """Regroup batches into lists of slices of about ``target_bytes``, preserving row order.

    Each list ends with the row that reaches or exceeds the target; the last list may be smaller.
    """
    pending_slices, remaining_bytes = [], target_bytes
    for batch in batches:
        sizes = pc.binary_length(get_texts(batch)).fill_null(0).to_numpy()
        cumulative_bytes = np.cumsum(np.append(0, sizes + ROW_OVERHEAD_BYTES))
        start = 0
        while start < len(batch):
            end = min(
                int(
                    np.searchsorted(
                        cumulative_bytes, cumulative_bytes[start] + remaining_bytes
                    )
                ),
                len(batch),
            )
            pending_slices.append(batch.slice(start, end - start))
            remaining_bytes -= cumulative_bytes[end] - cumulative_bytes[start]
            start = end
            if remaining_bytes <= 0:
                yield pending_slices
                pending_slices, remaining_bytes = [], target_bytes
    if pending_slices:
        yield pending_slices


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.Array], dict | Iterator[dict]],
    result_schema: str,
    batch_bytes: int,
    column: str = "text",
) -> DataFrame:
    """Apply ``func`` to batches of ``column``, passed as binary arrays, and add the ``result_schema`` fields.

    Only that column is sent to Python, and no shuffle is needed. ``func`` may yield large results in chunks of rows.
    """
    configure_python_workers(df.sparkSession)

    @arrow_udf(f"struct<{result_schema}>")
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reuse_memory()
        for slices in rebatch_by_bytes(batches, batch_bytes):
            results = func(pa.concat_arrays(slices))
            slices.clear()
            for columns in [results] if isinstance(results, dict) else results:
                yield pa.record_batch(columns).to_struct_array()

    return with_struct_fields(
        df, process_batches(col(column).cast("string").cast("binary"))
    )
