"""Result tables with a two-phase write: stage the data, then publish it.

Spark writes every change as plain Parquet to a new ``version=...`` folder of the table. A small JSON
manifest then lists the folders that make up the current snapshot. Readers therefore see either the old rows
or the new ones, an interrupted run leaves only an unreferenced folder, and no data is moved or deleted,
which object stores cannot do atomically. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, spark_partition_id
from pyspark.sql.types import StructType

from hellometer.operators.joins import join_lookup
from hellometer.session import (
    cached,
    collect_bounded,
    run_in_parallel,
    create_literal_df,
    prepare_session,
)
from hellometer.sources.files import StorageFolder
from hellometer.sources.views import NULL_PARTITION_VALUE, create_view

MAX_PARTITIONS = 100_000

# Sorting handshakes takes about 25 times their Parquet size, so a split this large uses about 400 MB per task.
MAX_SORTED_SPLIT_BYTES = 16 << 20

# Files that average at least this many rows are not worth a full shuffle to compact them.
MIN_ROWS_PER_FILE = 5_000

_VERSION_PATTERN = re.compile("version=v[0-9a-f]{32}")

# Maps each partition value, as a string, to its folders relative to the table path.
PartitionFolders = dict[str, list[str]]


class Batch(NamedTuple):
    """Idempotency key that lets a table commit a change only once. Numbers must increase within a feed."""

    feed: str
    number: int = 0


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and file layout.

    ``rebalance`` shuffles partitioned rows before writing, which gives a small partition one file and spreads a
    large one over many tasks. It can be disabled for data that is already clustered (see ``is_clustered_by``).

    A table with ``combine`` is a merge-on-read log: changes are only appended, so write cost depends only on the
    new rows, and ``combine`` reduces them to one row per key whenever the table is read or compacted.
    """

    name: str
    schema: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    combine: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"

    def open(self, spark: SparkSession, output: str) -> Table:
        return Table(spark, output, self)


class Table:
    """A result table in an output folder. It reads as empty until its first write."""

    def __init__(self, spark: SparkSession, output: str, spec: TableSpec) -> None:
        prepare_session(spark)
        self.spark = spark
        self.spec = spec
        self.path = f"{output}/{spec.name}"
        self._folder = StorageFolder(spark, self.path)
        self._schema = StructType.fromDDL(spec.schema)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot of all partitions or the given ones. Later writes don't affect the result."""
        return self._combined(self._scan(self.paths(partitions)))

    def look_up(
        self, keys_df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Return the published rows that match the keys. For a small key set, no other rows are shuffled."""
        paths = self.paths(partitions)
        df = self._scan(paths)
        return self._combined(
            join_lookup(df, keys_df, keys_df.columns, "semi", spread_by=None)
            if paths
            else df
        )

    def read_staged(self, staged: PartitionFolders) -> DataFrame:
        """Read staged rows so that they can be validated before publishing."""
        return self._scan(
            [
                f"{self.path}/{folder}"
                for folders in staged.values()
                for folder in folders
            ]
        )

    def paths(self, partitions: Iterable | None = None) -> list[str]:
        """Return the folder paths of the published rows, which external readers can also use."""
        folders = self._record()["folders"]
        keys = folders if partitions is None else sorted(_keys(partitions))
        return [
            f"{self.path}/{folder}" for key in keys for folder in folders.get(key, [])
        ]

    def partitions(self) -> list[str]:
        """Return the published partition values as sorted strings."""
        return sorted(self._record()["folders"])

    def has_taken(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self._record()["batches"].get(batch.feed, -1) >= batch.number
        )

    def stage(self, df: DataFrame) -> PartitionFolders:
        """Write the schema's columns to a new, unpublished version. Return its folders, or none for empty input."""
        version = f"version=v{uuid.uuid4().hex}"
        path = f"{self.path}/{version}"
        partition_col = self.spec.partition_by
        file_format = self.spec.file_format
        df = df.selectExpr(*self._schema.names).to(self._schema)
        if partition_col is None:
            (df.orderBy(*self.spec.sort_by) if self.spec.sort_by else df).write.save(
                path, file_format
            )
            return (
                {}
                if self._scan([path]).isEmpty()
                else {NULL_PARTITION_VALUE: [version]}
            )
        if self.spec.rebalance:
            df = df.hint("rebalance", partition_col)
        df.sortWithinPartitions(partition_col, *self.spec.sort_by).write.partitionBy(
            partition_col
        ).save(path, file_format)
        folder_names = self._folder.names_in(version)
        return {
            unquote(name.removeprefix(f"{partition_col}=")): [f"{version}/{name}"]
            for name in folder_names
        }

    def publish(
        self, staged: PartitionFolders, drop: Iterable = (), batch: Batch | None = None
    ) -> None:
        """Atomically drop the partitions in ``drop``, add the staged rows and mark the batch as committed."""
        manifest = self._record()
        dropped_keys = _keys(drop)
        folders = {
            key: names
            for key, names in manifest["folders"].items()
            if key not in dropped_keys
        }
        for key, names in staged.items():
            folders[key] = folders.get(key, []) + names
        batches = manifest["batches"] | ({batch.feed: batch.number} if batch else {})
        if (folders, batches) != (manifest["folders"], manifest["batches"]):
            self._folder.add_record(
                manifest | {"folders": folders, "batches": batches}, after=manifest
            )
        if "namespace" in manifest:
            self.expose(manifest["namespace"])

    def expose(self, namespace: str) -> None:
        """Register the published rows as the SQL view ``<namespace>.<name>``, refreshed on every later publish."""
        if self.spec.combine or self.spec.file_format != "parquet":
            raise ValueError(
                f"the files of {self.spec.name} don't hold its rows as plain Parquet"
            )
        manifest = self._record()
        if manifest.get("namespace") != namespace:
            self._folder.add_record(manifest | {"namespace": namespace}, after=manifest)
        create_view(
            self.spark,
            namespace,
            self.path,
            self._schema,
            self.spec.partition_by,
            manifest["folders"],
        )

    def publish_whole(self, staged: PartitionFolders) -> None:
        """Overwrite the table with the staged rows. Do nothing if no rows are staged."""
        if staged:
            self.publish(staged, drop=self.partitions())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, unless ``df`` is empty."""
        self.publish_whole(self.stage(df))

    def replace_partitions(
        self, df: DataFrame, batch: Batch | None = None
    ) -> list[str]:
        """Overwrite only the partitions present in ``df`` and return their values."""
        staged = self.stage(df)
        self.publish(staged, drop=staged, batch=batch)
        return sorted(staged)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        if not self.has_taken(batch):
            self.publish(self.stage(df), batch=batch)

    def compact(self) -> None:
        """Rewrite each partition that appends have fragmented across several folders into a single folder."""
        fragmented_partitions = [
            key
            for key, folders in self._record()["folders"].items()
            if len(folders) > 1
        ]
        if fragmented_partitions:
            self.publish(
                self.stage(self.read(fragmented_partitions)), drop=fragmented_partitions
            )

    def upsert(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> list[str]:
        """Merge changes into the table, rewriting only the affected partitions, and return those partitions.

        ``combine`` reduces existing and changed rows, which have the columns of ``changes_df``, to one per key.
        Pass ``batch`` when the merge is not idempotent, so that a retry does not double-count the changes.
        """
        if not self.partitions() and not self.has_taken(batch):
            return self.replace_partitions(combine(changes_df), batch)
        with cached(changes_df) if self.spec.partition_by else nullcontext():
            affected_partitions = self.partitions_of(changes_df)
            if affected_partitions and not self.has_taken(batch):
                existing_df = self.read(affected_partitions).selectExpr(
                    *changes_df.columns
                )
                self.replace_partitions(
                    combine(existing_df.unionByName(changes_df)), batch
                )
        return affected_partitions

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that ``df`` would be written to."""
        if self.spec.partition_by is None:
            return [NULL_PARTITION_VALUE]
        values_df = df.select(self.spec.partition_by).distinct()
        rows = collect_bounded(
            values_df, MAX_PARTITIONS, f"the list of partitions of {self.spec.name}"
        )
        return sorted(_keys(row[0] for row in rows))

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], self.spec.schema)
        reader = self.spark.read.schema(self.spec.schema).option("basePath", self.path)
        return reader.load(paths, self.spec.file_format).selectExpr(*self._schema.names)

    def _combined(self, df: DataFrame) -> DataFrame:
        return self.spec.combine(df).to(self._schema) if self.spec.combine else df

    def _record(self) -> dict:
        return {"folders": {}, "batches": {}} | self._folder.latest_record()


def find_superseded_paths(spark: SparkSession, output: str) -> list[str]:
    """List the folders that the output's tables no longer reference, for retention cleanup between runs."""
    superseded_paths = []
    for name in StorageFolder(spark, output).names_in():
        table = StorageFolder(spark, f"{output}/{name}")
        used = {
            folder
            for partition in table.latest_record().get("folders", {}).values()
            for folder in partition
        }
        partly_used = {folder.partition("/")[0] for folder in used} - used
        stored = {
            version
            for version in table.names_in()
            if _VERSION_PATTERN.fullmatch(version)
        } - partly_used
        stored |= {
            f"{version}/{subfolder}"
            for version in partly_used
            for subfolder in table.names_in(version)
        }
        superseded_paths += [
            f"{table.path}/{folder}" for folder in sorted(stored - used)
        ]
    return superseded_paths


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that a task can sort by output partition without spilling.

    Spark's default splits grow with the table, up to 128 MB. A smaller session setting is left unchanged.
    """
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(conf_key)
    )
    if split_bytes <= MAX_SORTED_SPLIT_BYTES:
        yield
        return
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, MAX_SORTED_SPLIT_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


def is_clustered_by(df: DataFrame, partition_expr: Column) -> bool:
    """Check whether a write partitioned by the expression would use most cores and give few files without a shuffle.

    Scanning one column to check is far cheaper than shuffling a whole raw table that arrived in date order. The
    file limit scales with the row count, so a table is not shuffled merely for being large.
    """
    assignments_df = df.select(
        partition_expr.alias("folder"), spark_partition_id().alias("task")
    )
    files_df = assignments_df.groupBy("folder", "task").agg(count("*").alias("size"))
    num_files, num_folders, num_tasks, num_rows = files_df.selectExpr(
        "count(*)", "count(DISTINCT folder)", "count(DISTINCT task)", "sum(size)"
    ).first()
    uses_most_cores = num_tasks > df.sparkSession.sparkContext.defaultParallelism / 2
    return uses_most_cores and num_files <= max(
        4 * (num_folders + num_tasks), num_rows / MIN_ROWS_PER_FILE
    )


def stage_tables(
    dfs_by_spec: Mapping[TableSpec, DataFrame], output: str
) -> dict[Table, PartitionFolders]:
    """Stage several tables in parallel, so that publishing can wait until all are written."""
    spark = next(iter(dfs_by_spec.values())).sparkSession
    tables = [spec.open(spark, output) for spec in dfs_by_spec]
    return dict(
        zip(
            tables,
            run_in_parallel(
                spark, lambda table: table.stage(dfs_by_spec[table.spec]), tables
            ),
        )
    )


def overwrite_independent_tables(
    dfs_by_spec: Mapping[TableSpec, DataFrame], output: str
) -> None:
    """Overwrite independent tables once all are staged. A table whose new data is empty is left unchanged."""
    for table, staged in stage_tables(dfs_by_spec, output).items():
        table.publish_whole(staged)


def overwrite_table_group(
    dfs_by_spec: Mapping[TableSpec, DataFrame], output: str
) -> None:
    """Overwrite tables split from one input, truncating any that get no rows. Do nothing if all get no rows."""
    staged = stage_tables(dfs_by_spec, output)
    if any(staged.values()):
        for table, folders in staged.items():
            table.publish(folders, drop=table.partitions())


def overwrite_table_partitions(
    dfs_by_spec: Mapping[TableSpec, DataFrame], output: str
) -> list[str]:
    """Overwrite in each table, in the given order, every partition for which any of the tables gets rows."""
    staged = stage_tables(dfs_by_spec, output)
    partitions = sorted(set().union(*staged.values()))
    for table, folders in staged.items():
        table.publish(folders, drop=partitions)
    return partitions


def split_by_column(
    df: DataFrame, column: str, specs: Mapping[str, TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Split a DataFrame across tables, one for each column value in ``specs``."""
    return {spec: df.filter(col(column) == value) for value, spec in specs.items()}


def read_split_tables(
    spark: SparkSession, output: str, column: str, specs: Mapping[str, TableSpec]
) -> DataFrame:
    """Union the stored tables and restore the split column. This is the inverse of ``split_by_column``."""
    dfs = [
        spec.open(spark, output).read().select(lit(key).alias(column), "*")
        for key, spec in specs.items()
    ]
    return reduce(DataFrame.unionByName, dfs)


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares the named columns as strings."""
    return ", ".join(f"{name} string" for name in names)


def _keys(values: Iterable) -> set[str]:
    return {
        NULL_PARTITION_VALUE if value is None or value == "" else str(value)
        for value in values
    }
