"""Spark catalog views that expose only the published rows of a result table to plain SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Spark's folder name for a null partition value. An unpartitioned table is treated as a single null partition.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def create_view(
    spark: SparkSession,
    namespace: str,
    path: str,
    schema: StructType,
    partition_by: str | None,
    partition_folders: Mapping[str, Sequence[str]],
) -> None:
    """Create or replace a view, named after the table's folder, over the given subfolders of each partition.

    The subfolders are registered as partitions of an external table ``<name>_files``, which the view filters.
    Replacing the view is atomic, so a reader sees either the old rows or the new ones.
    """
    output, _, name = path.rpartition("/")
    external_table = f"{namespace}.{name}_files"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_literal(f'{output}/_namespace')}"
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}, version string) USING parquet
        PARTITIONED BY (version{f', {partition_by}' if partition_by else ''}) LOCATION {_quote_literal(path)}"""
    )
    partition_clauses, active_keys = [], []
    for value, folders in partition_folders.items():
        for folder in folders:
            partition_spec = {
                "version": folder.partition("/")[0].removeprefix("version=")
            }
            if partition_by:
                partition_spec[partition_by] = value
            assignments = ", ".join(
                f"{column} = {_quote_literal(text)}"
                for column, text in partition_spec.items()
            )
            partition_clauses.append(
                f"PARTITION ({assignments}) LOCATION {_quote_literal(f'{path}/{folder}')}"
            )
            active_keys.append(_quote_literal("/".join(partition_spec.values())))
    if partition_clauses:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
        )
    key_expr = (
        f"concat(version, '/', coalesce(string({partition_by}), '{NULL_PARTITION_VALUE}'))"
        if partition_by
        else "version"
    )
    registered_columns = spark.table(external_table).columns
    spark.sql(
        f"""CREATE OR REPLACE VIEW {namespace}.{name} AS
        SELECT {', '.join(column for column in schema.names if column in registered_columns)} FROM {external_table}
        WHERE {f'{key_expr} IN ({", ".join(active_keys)})' if active_keys else 'false'}"""
    )


def _quote_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
