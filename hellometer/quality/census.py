"""Profile the field paths and types found in schemaless JSON documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hellometer.session import ship_library
from hellometer.sources.strict_json import parse_object, replace_lone_surrogates

_FIELD_STATS_COLUMNS = "path string, json_type string, occurrences bigint, line_count bigint, first_line_no bigint"

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_json_fields(lines_df: DataFrame) -> DataFrame:
    """Return the occurrence count, line count and first line number for each field path and JSON type.

    Lines that are not a single JSON object are skipped. Keys and nesting depth are unknown in advance, so each task
    traverses its documents in Python and emits partial counts per Arrow batch, which Spark then aggregates.
    """
    ship_library(lines_df.sparkSession.sparkContext)
    non_null_df = lines_df.filter("line IS NOT NULL").select("line_no", "line")
    # JSON compresses well, so an export with few files would leave most cores idle unless it is rebalanced.
    parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    if 0 < len(lines_df.inputFiles()) < parallelism:
        non_null_df = non_null_df.hint("rebalance", "line_no")
    partial_counts_df = non_null_df.mapInArrow(_count_fields, _FIELD_STATS_COLUMNS)
    return partial_counts_df.groupBy("path", "json_type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("line_count").alias("line_count"),
        F.min("first_line_no").alias("first_line_no"),
    )


def _iter_fields(line: str) -> Iterator[tuple[str, type]]:
    stack = list((parse_object(line) or {}).items())
    while stack:
        path, value = stack.pop()
        yield path, type(value)
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", child) for key, child in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, line_count, first_line_no = Counter(), Counter(), {}
        for row in batch.sort_by([("line_no", "descending")]).to_pylist():
            fields = list(_iter_fields(row["line"]))
            line_no_by_field = dict.fromkeys(fields, row["line_no"])
            occurrences.update(fields)
            line_count.update(line_no_by_field.keys())
            first_line_no.update(line_no_by_field)
        if occurrences:
            yield pa.record_batch(
                {
                    "path": [replace_lone_surrogates(path) for path, _ in occurrences],
                    "json_type": [
                        _JSON_TYPES[value_type] for _, value_type in occurrences
                    ],
                    "occurrences": list(occurrences.values()),
                    "line_count": [line_count[field] for field in occurrences],
                    "first_line_no": [first_line_no[field] for field in occurrences],
                }
            )
