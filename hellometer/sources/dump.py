"""Read, parse and validate JSON Lines exports of handshake batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    from_json,
    inline_outer,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from hellometer.operators.joins import join_lookup
from hellometer.operators.ranking import with_running_totals
from hellometer.session import materialize, ship_library
from hellometer.sources.inputs import ENTRIES_TYPE
from hellometer.sources.strict_json import parse_object, replace_lone_surrogates

_DOCUMENT_FIELDS = f"""
    _id: struct<`$oid`: string>, rt: struct<`$date`: string>, gid: struct<`$oid`: string>,
    mv: string, entries: {ENTRIES_TYPE}"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# ISO 8601 timestamp: date and time to the minute, optional seconds, and a required UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files and assign a 1-based ``line_no`` that runs across the files in name order.

    Offsets are computed from the line count of each file split, so the text itself is not shuffled.
    """
    lines_df = spark.read.text(path).selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS position",
    )
    split_keys = ["file", "block"]
    counts_df = materialize(
        lines_df.groupBy(split_keys).agg(
            count("*").alias("own"), F.max("position").alias("last")
        ),
        "splits",
    )
    offsets_df = with_running_totals(
        counts_df, [], split_keys, {"so_far": col("own")}
    ).selectExpr(*split_keys, "so_far - last AS shift")
    joined_df = join_lookup(
        lines_df, materialize(offsets_df, "splits"), split_keys, spread_by=None
    )
    return joined_df.selectExpr("position + shift AS line_no", "line")


def read_numbered_export(spark: SparkSession, path: str) -> DataFrame:
    """Read text files whose lines start with a line number and a tab. A number alone gives a null ``line``."""
    parts_df = spark.read.text(path, lineSep="\n").selectExpr(
        r"split(value, '\t', 2) AS parts"
    )
    return parts_df.selectExpr("bigint(parts[0]) AS line_no", "get(parts, 1) AS line")


def write_numbered_export(lines_df: DataFrame, path: str) -> None:
    """Write lines as text prefixed with their line numbers, e.g. to fix quarantined lines in an editor.

    Embedded line feeds are replaced with carriage returns, which JSON treats the same way in every position.
    """
    lines_df.selectExpr(
        r"concat_ws('\t', line_no, replace(line, '\n', '\r'))"
    ).write.text(path, lineSep="\n")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into batch columns (batch_id, rt, gid, mv, entries) and add a ``problem`` column.

    ``problem`` is 'not_json', 'no_id' or 'bad_time', or null for a valid line. A document that has a string
    where the schema expects a struct or an array is classified as 'not_json'.

    Spark's JSON parser stops after the first value and ignores trailing content. Each line is therefore parsed
    as the first element of an array whose second element is a sentinel (``_seal``); the sentinel only stays in
    that position if the line is exactly one value. The parser also rejects deeply nested or very large values,
    so rejected lines are retried with a fallback parser that has no such limits.
    """
    ship_library(lines_df.sparkSession.sparkContext)
    wrapped_json = expr(
        """concat('{"items":[', line, ',{"_seal":"', xxhash64(line), '"}]}')"""
    )
    schema = (
        f"items array<struct<{_DOCUMENT_FIELDS}, _seal: string>>, unreadable string"
    )
    # Using a generator stops the optimizer from repeating the parse for every downstream field and filter.
    parsed_df = lines_df.select(
        "line_no",
        "line",
        inline_outer(array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS))),
    )
    documents_df = parsed_df.selectExpr(
        "line_no",
        "line",
        "if(unreadable IS NULL AND get(items, 1)._seal = string(xxhash64(line)), get(items, 0), NULL) AS doc",
    )
    fallback_document = _parse_with_fallback(
        expr("if(doc IS NULL, binary(line), NULL)")
    )
    document = coalesce(col("doc").dropFields("_seal"), fallback_document)
    documents_df = documents_df.withColumn("doc", explode(array(document)))
    raw_ts = "doc.rt.`$date`"
    ts_with_seconds = rf"regexp_replace({raw_ts}, r'(T\d\d:\d\d)(?!:)', '$1:00')"
    timestamped_df = documents_df.selectExpr(
        "*",
        f"if({raw_ts} RLIKE r'{_TIMESTAMP_PATTERN}', try_cast({ts_with_seconds} AS timestamp), NULL) AS rt",
    )
    return timestamped_df.selectExpr(
        "line_no",
        "line",
        "doc._id.`$oid` AS batch_id",
        "rt",
        "doc.gid.`$oid` AS gid",
        "doc.mv",
        "doc.entries",
        f"""CASE WHEN doc IS NULL THEN 'not_json'
                 WHEN doc._id.`$oid` IS NULL THEN 'no_id'
                 WHEN {raw_ts} IS NOT NULL AND rt IS NULL THEN 'bad_time' END AS problem""",
    )


def flag_duplicates(parsed_df: DataFrame) -> DataFrame:
    """Set ``problem`` to 'repeat' on each valid line whose ``batch_id`` appears on an earlier valid line.

    Only duplicate IDs are joined back. They are usually few enough to broadcast, which avoids shuffling the text.
    """
    duplicate_ids_df = (
        parsed_df.where("problem IS NULL")
        .groupBy("batch_id")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("lines"))
        .where("lines > 1")
        .drop("lines")
    )
    joined_df = join_lookup(
        parsed_df,
        materialize(duplicate_ids_df, "repeated-ids"),
        "batch_id",
        "left",
        spread_by="line_no",
    )
    problem = expr("coalesce(problem, if(line_no > first_line_no, 'repeat', NULL))")
    return joined_df.withColumn("problem", problem).select(*parsed_df.columns)


def _parse_with_fallback(line: Column) -> Column:
    schema = StructType.fromDDL(f"struct<{_DOCUMENT_FIELDS}>")
    arrow_type = to_arrow_type(schema)

    def parse_document(raw: bytes | None) -> dict | None:
        try:
            return (
                _prune_to_schema(parse_object(raw.decode(errors="replace")), arrow_type)
                if raw
                else None
            )
        except TypeError:
            return None

    @arrow_udf(schema)
    def parse_documents(lines: pa.Array) -> pa.Array:
        return pa.array([parse_document(raw) for raw in lines.to_pylist()], arrow_type)

    return parse_documents(line)


def _prune_to_schema(value: object, data_type: pa.DataType) -> object:
    """Recursively drop the keys of a JSON value that are not in the schema. Raise TypeError on a type mismatch."""
    if value is None:
        return None
    if isinstance(value, dict) and pa.types.is_struct(data_type):
        return {
            field.name: _prune_to_schema(value.get(field.name), field.type)
            for field in data_type
        }
    if isinstance(value, list) and pa.types.is_list(data_type):
        return [_prune_to_schema(element, data_type.value_type) for element in value]
    if isinstance(value, str) and pa.types.is_string(data_type):
        return replace_lone_surrogates(value)
    raise TypeError(f"a {type(value).__name__} is no {data_type}")
