"""Spark session configuration, shared scratch storage and helpers for Spark actions."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

Item = TypeVar("Item")
Result = TypeVar("Result")

# Defaults that the query plans rely on. Values already set on the session take precedence.
SQL_DEFAULTS = {
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow AQE to coalesce the partitions of small cached results too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Unlike legacy INT96, this encoding has the min/max statistics needed for data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Use the JVM's case mappings; loading the ICU ones stalls every new executor for seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Configs that can only be set at session startup. Capturing call sites makes building a plan several times slower.
STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If ``master`` is omitted, the launcher sets it."""
    builder = SparkSession.builder.appName("hellometer").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return prepare_session(
        (builder.master(master) if master else builder).getOrCreate()
    )


def prepare_session(spark: SparkSession) -> SparkSession:
    """Set the time zone to UTC, which all tables use for dates, and apply ``SQL_DEFAULTS``. Called by every reader."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@lru_cache(maxsize=1)
def ship_library(context: SparkContext) -> None:
    """Distribute this package so Python workers can import it. Skipped if it was already shipped via --py-files."""
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        archive_base = (
            f"{SparkFiles.getRootDirectory()}/{package_dir.name}-{uuid.uuid4().hex}"
        )
        context.addPyFile(
            shutil.make_archive(
                archive_base, "zip", package_dir.parent, package_dir.name
            )
        )


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh path inside the shared folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may fall back on a temporary folder, since executors elsewhere could
    not read it.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="hellometer-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/hellometer/{label}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path for a trial run."""
    return output or create_scratch_path(spark, "output")


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared storage, where it survives executor loss."""
    path = create_scratch_path(rows.sparkSession, label)
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently. A failure is raised only after all of them have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a DataFrame that is expected to be small, raising rather than truncating if it exceeds ``max_rows``."""
    collected = rows.take(max_rows + 1)
    if len(collected) > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return collected


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as job results, without using a Python worker."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(f"array<struct<{schema}>>"))
    )
