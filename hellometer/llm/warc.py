"""Read and write WARC 1.1 web archives, and derive metadata and plain-text records from responses.

The binary ``record`` column holds a record's header and content block, without the two trailing CRLFs used in files.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    lit,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substring,
    to_json,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hellometer.llm.batches import (
    map_text_batches,
    configure_python_workers,
    temp_column_name,
    with_struct_fields,
)
from hellometer.llm.responses import (
    RESPONSE_FIELDS,
    headers_to_dict,
    content_length,
    parse_response,
    parse_headers,
)

_BATCH_BYTES = 1 << 20
_CRLF = "\r\n"


def build_derived_records(records: DataFrame) -> DataFrame:
    """Build a metadata record for each response ``record``, plus a conversion record if it is HTML or plain text.

    The metadata is JSON containing the source's WARC and HTTP headers in their original order, its digests, and the
    page's title and links. The conversion contains the page's text. Both reference the source's record ID, keep its
    target URI and date, and include their own block digest. The metadata also references the conversion. IDs are
    derived deterministically from the source, so reruns and duplicate rows produce identical records.

    Returns one row per derived record, with the other input columns plus ``warc_type``, ``record_id``, ``refers_to``,
    ``target_uri``, ``block_digest``, ``source_digest`` (the source's payload digest), ``record`` and ``problem``.
    Responses that are truncated, fail digest validation or cannot be decoded are converted on a best-effort basis,
    with the error reported in ``problem``. A null or malformed record produces one row with only ``problem`` set.
    Other record types are dropped.
    """
    response_col = temp_column_name()
    derived_col = temp_column_name()
    sha1_col = temp_column_name()
    response_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in RESPONSE_FIELDS.items()
    )
    response_type = pa.struct(to_arrow_schema(StructType.fromDDL(response_ddl)))

    def parse_batch(batch: pa.Array) -> dict:
        return {
            response_col: pa.array(
                [parse_response(record) for record in batch.to_pylist()], response_type
            )
        }

    df = map_text_batches(
        records,
        parse_batch,
        f"{response_col} struct<{response_ddl}>",
        _BATCH_BYTES,
        "record",
    ).drop("record")
    response = col(response_col)
    derived = col(derived_col)
    is_response = response["warc_type"] == "response"
    metadata = to_json(
        struct(
            *(response[name].alias(name) for name in RESPONSE_FIELDS if name != "text")
        )
    )
    derived_records = array(
        when(
            is_response, _build_derived_record("metadata", "application/json", metadata)
        ),
        when(
            response["text"].isNotNull(),
            _build_derived_record(
                "conversion", "text/plain; charset=utf-8", response["text"]
            ),
        ),
        when(is_response.isNull(), _build_derived_record(None, None, lit(None))),
    )
    df = df.withColumn(derived_col, explode(derived_records)).where(derived.isNotNull())
    df = df.withColumn(sha1_col, F.sha1(derived["block"]))

    digest = _base32_digest(col(sha1_col))
    record_id = _make_derived_record_id(response, derived["type"])
    headers = {
        "WARC-Type": derived["type"],
        "WARC-Record-ID": record_id,
        "WARC-Date": response["date"],
        "WARC-Target-URI": response["target_uri"],
        "WARC-Refers-To": response["record_id"],
        "WARC-Concurrent-To": when(
            (derived["type"] == "metadata") & response["text"].isNotNull(),
            _make_derived_record_id(response, lit("conversion")),
        ),
        "WARC-Block-Digest": digest,
        "Content-Type": derived["content_type"],
    }
    results = struct(
        derived["type"].alias("warc_type"),
        record_id.alias("record_id"),
        response["record_id"].alias("refers_to"),
        response["target_uri"].alias("target_uri"),
        digest.alias("block_digest"),
        response["payload_digest"].alias("source_digest"),
        format_record(headers, derived["block"]).alias("record"),
        response["problem"].alias("problem"),
    )
    return with_struct_fields(df, results).drop(response_col, derived_col, sha1_col)


def format_record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record from its block and non-null headers. Line breaks in header values become spaces."""
    header_lines = [
        concat(lit(f"{name}: "), _replace_line_breaks(value))
        for name, value in headers.items()
    ]
    length_header = concat(lit("Content-Length: "), octet_length(block), lit(2 * _CRLF))
    return concat(
        concat_ws(_CRLF, lit("WARC/1.1"), *header_lines, length_header).cast("binary"),
        block.cast("binary"),
    )


def make_record_id(name: Column) -> Column:
    """Return a deterministic record ID: a version 8 UUID built from the SHA-1 digest of ``name``."""
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(F.sha1(name), pattern, "<urn:uuid:$1-$2-8$3-a$4-$5>")


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each non-null ``record`` to a new directory, one WARC file per task. Pass "none" to disable compression."""
    lines = records.where(col("record").isNotNull()).select(
        col("record").cast("string")
    )
    lines.write.text(path, compression=compression, lineSep=2 * _CRLF)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per ``record``, with its ``file`` and its ``number`` in that file.

    Each task loads one stored file at a time (Spark limits this to 2 GB) and decompresses it as a stream. Bytes
    between records are returned as separate rows, and a corrupt gzip stream ends with a null record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                record_count = 0
                for records in _iter_record_batches(content.as_buffer()):
                    columns = (
                        [file_path] * len(records),
                        range(record_count, record_count + len(records)),
                        pa.array(records, pa.binary()),
                    )
                    yield pa.record_batch(list(columns), ["file", "number", "record"])
                    record_count += len(records)

    configure_python_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, number long, record binary")


def _build_derived_record(
    warc_type: str | None, content_type: str | None, block: Column
) -> Column:
    type_columns = lit(warc_type).cast("string").alias("type"), lit(content_type).cast(
        "string"
    ).alias("content_type")
    return struct(*type_columns, block.cast("string").alias("block"))


def _make_derived_record_id(response: Column, warc_type: Column) -> Column:
    return make_record_id(
        concat(warc_type, response["record_id"], response["block_digest"])
    )


def _base32_digest(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to WARC's conventional Base32 form. Every 10 hex digits map to 8 Base32 digits."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    digits = translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return concat(lit("sha1:"), digits)


def _replace_line_breaks(value: Column) -> Column:
    return replace(replace(value, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def _iter_record_batches(content: pa.Buffer) -> Iterator[list[bytes | None]]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    records, batch_bytes = [], 0
    try:
        while header := _read_header_block(stream):
            version, fields, _ = parse_headers(header)
            chunks, remaining = [header], content_length(
                version, headers_to_dict(fields)
            ) or 0
            while chunk := stream.read(min(remaining, _BATCH_BYTES)):
                chunks.append(chunk)
                remaining -= len(chunk)
            records.append(b"".join(chunks))
            batch_bytes += len(records[-1])
            if batch_bytes >= _BATCH_BYTES:
                yield records
                records, batch_bytes = [], 0
    except (EOFError, gzip.BadGzipFile, zlib.error):
        records.append(None)
    if records:
        yield records


def _read_header_block(stream: io.BufferedIOBase) -> bytes:
    """Skip leading blank lines, then read up to and including the next blank line."""
    lines = []
    for line in iter(stream.readline, b""):
        if line.strip(b"\r\n"):
            lines.append(line)
        elif lines:
            return b"".join([*lines, line])
    return b"".join(lines)
