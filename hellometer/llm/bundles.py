"""Store a corpus as bundles of documents for operators that make several passes over it.

Shuffling one row per word would move many times the corpus size. Instead, each bundle pre-aggregates its
documents, sends the result as compressed blocks, and is later joined with the responses on its bundle id. Bundles
are split by size only, so no id, source or group of duplicates can cause skew. They are materialized to shared
storage, so a retried task sees the same documents in the same order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hellometer.llm.batches import (
    rebatch_by_bytes,
    configure_python_workers,
    reuse_memory,
    temp_column_name,
)
from hellometer.session import materialize

# Rows are large and already compressed. Small row groups limit how many of them a reader holds in memory.
_BLOCK_WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning settings. They bound per-task memory and never affect results."""

    # Bytes of text per bundle. A larger document is never split across bundles.
    bundle_bytes: int = 4 << 20
    # Bytes of text whose keys go to one reduce partition.
    part_bytes: int = 12 << 20
    # Maximum blocks per sender. A corpus with more partitions is routed in several hops to keep blocks large.
    fan_out: int = 256

    def __post_init__(self) -> None:
        if min(self.bundle_bytes, self.part_bytes) < 1 or self.fan_out < 2:
            raise ValueError("sizes must be positive and fan_out at least 2")


@dataclass(frozen=True)
class DocumentBundles:
    rows: DataFrame
    schema: StructType
    names: list[str]
    # Number of key partitions after each hop. Each count is a divisor of the next.
    hops: tuple[int, ...]

    @classmethod
    def of(cls, docs: DataFrame, layout: PartitionLayout) -> DocumentBundles:
        configure_python_workers(docs.sparkSession)
        docs = docs.withColumn("text", col("text").cast("string"))

        def serialize_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reuse_memory()
            for slices in rebatch_by_bytes(
                batches, layout.bundle_bytes, lambda batch: batch["text"]
            ):
                batch, stream = pa.concat_batches(slices), pa.BufferOutputStream()
                options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
                with pa.ipc.new_stream(stream, batch.schema, options=options) as writer:
                    writer.write(batch)
                size = pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()
                yield pa.record_batch(
                    {"size": [size], "documents": [stream.getvalue().to_pybytes()]}
                )

        # Spark cannot pass columns with dotted or duplicate names to Python, so give them temporary names.
        names = docs.columns
        docs = docs.toDF(
            *(
                (
                    name
                    if name.isidentifier() and names.count(name) == 1
                    else temp_column_name()
                )
                for name in names
            )
        )
        serialized_df = docs.mapInArrow(
            serialize_bundles, "size long, documents binary"
        )
        bundles_df = materialize_blocks(
            serialized_df.withColumn("bundle", monotonically_increasing_id()), "bundles"
        )
        num_partitions = max(
            math.ceil(
                (bundles_df.agg(F.sum("size")).first()[0] or 0) / layout.part_bytes
            ),
            1,
        )
        num_hops = max(math.ceil(math.log(num_partitions, layout.fan_out)), 1)
        fan_out = math.ceil(num_partitions ** (1 / num_hops))
        return cls(
            bundles_df.drop("size"),
            docs.schema,
            names,
            tuple(fan_out ** (hop + 1) for hop in range(num_hops)),
        )

    def visit(
        self,
        func: Callable[[int, pa.Table, pa.Table | None], pa.Table],
        schema,
        responses: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each bundle's id, documents and rows of ``responses``, and return the output rows."""

        def process_bundle(
            bundle: pa.Table | pa.RecordBatch, bundle_responses: pa.Table | None
        ) -> pa.Table:
            reuse_memory()
            options = pa.ipc.IpcReadOptions(use_threads=False)
            documents = pa.ipc.open_stream(
                bundle["documents"][0].as_py(), options=options
            ).read_all()
            return func(bundle["bundle"][0].as_py(), documents, bundle_responses)

        def process_without_responses(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from process_bundle(batch.slice(row, 1), None).to_batches()

        if responses is None:
            return self.rows.mapInArrow(process_without_responses, schema)
        return (
            self.rows.groupBy("bundle")
            .cogroup(responses.groupBy("bundle"))
            .applyInArrow(process_bundle, schema)
        )

    def with_results(
        self,
        func: Callable[[pa.Table, pa.Table], dict],
        fields: str,
        responses: DataFrame,
    ) -> DataFrame:
        """Return the documents with the ``fields`` that ``func`` computes from each bundle and its responses."""
        added_schema = StructType.fromDDL(fields)
        retained_indices = [
            i
            for i, name in enumerate(self.names)
            if name.lower() not in added_schema.names
        ]
        schema = StructType(
            [*(self.schema[i] for i in retained_indices), *added_schema]
        )
        # Timestamps arrive in the session time zone, but Spark expects them back in UTC.
        arrow_schema = to_arrow_schema(schema)

        def append_results(
            _: int, documents: pa.Table, bundle_responses: pa.Table
        ) -> pa.Table:
            table = documents.select(retained_indices)
            for name, values in func(documents, bundle_responses).items():
                table = table.append_column(name, [values])
            return table.cast(arrow_schema)

        return self.visit(append_results, schema, responses).toDF(
            *(self.names[i] for i in retained_indices), *added_schema.names
        )


def materialize_blocks(df: DataFrame, label: str) -> DataFrame:
    """Write rows of compressed blocks to shared storage and let Spark clean up the upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label, _BLOCK_WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
