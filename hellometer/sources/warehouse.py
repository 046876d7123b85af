"""A single entry point to all input tables of a deployment."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hellometer.operators.filters import filter_customer_activity
from hellometer.sources import inputs
from hellometer.sources.catalog import Catalog


@dataclass
class Warehouse:
    """Input tables, read from ``<folder>/<table>.<file_format>`` unless overridden by a path in ``paths`` or a
    Spark catalog table name in ``tables``.

    Tables are loaded lazily, so a job requires only those that it reads.
    """

    spark: SparkSession
    folder: str | None = None
    file_format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, str] = field(default_factory=dict)

    def path_of(self, source: inputs.Source) -> str:
        if source.name not in self.paths and (
            self.folder is None or source.name in self.tables
        ):
            raise inputs.InvalidInputError(f"no folder is given for {source.name}")
        return self.paths.get(
            source.name, f"{self.folder}/{source.name}.{self.file_format}"
        )

    def read(self, source: inputs.Source) -> DataFrame:
        if source.name in self.tables:
            return source.read_table(self.spark, self.tables[source.name])
        return source.read(self.spark, self.path_of(source), self.file_format)

    def stream(
        self, source: inputs.Source, files_per_batch: int = inputs.FILES_PER_BATCH
    ) -> DataFrame:
        return source.stream(
            self.spark, self.path_of(source), self.file_format, files_per_batch
        )

    @cached_property
    def handshakes(self) -> DataFrame:
        """One row per handshake: ts, gid, sv, d, dv, os, osa, osv, a, p, processed_date."""
        return self.read(inputs.FLAT_HANDSHAKES)

    @cached_property
    def batches(self) -> DataFrame:
        """One row per batch of a project's handshakes: batch_id, ts, gid, sv, entries."""
        return self.read(inputs.NESTED_HANDSHAKES)

    @cached_property
    def dump_lines(self) -> DataFrame:
        """One row per line of a JSON export: line_no, line."""
        return self.read(inputs.DUMP_LINES)

    @cached_property
    def projects(self) -> DataFrame:
        """Projects and their owners: gid, org_id, internal."""
        return self.read(inputs.PROJECTS)

    @cached_property
    def billing(self) -> DataFrame:
        """Charges and refunds: usage_date, org_id, sku_name, revenue."""
        return self.read(inputs.BILLING)

    @cached_property
    def clusters(self) -> DataFrame:
        """Daily cluster snapshots: cluster_id, date, week, bi_connector, instance_size, gid."""
        return self.read(inputs.CLUSTER_HISTORY)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.from_tables(
            self.read(inputs.DRIVER_CATALOG), self.read(inputs.APP_RULES)
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Handshakes counted in adoption metrics: those with a customer application, project and listed driver."""
        return filter_customer_activity(self.handshakes, self.catalog)
