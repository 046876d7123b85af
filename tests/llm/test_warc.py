"""Tests for WARC processing. All records, URLs and pages are synthetic; the corrupt ones are intentional."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from email.parser import BytesHeaderParser
from html.parser import HTMLParser

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hellometer.llm.responses import parse_response
from hellometer.llm.warc import build_derived_records, read_warc, write_warc
from tests.llm.corpora import sort_rows, collect_sorted

PAGE_HTML = """<!DOCTYPE html><html><head><title>Caf&eacute; &amp; tea</title><style>p {}</style>
<script>var end = "</p>";</script></head><body><!-- <p>hidden</p> --><h1>Über  <B>uns</B></h1>
<p title="a > b">1 < 2, see <a class=x href='/menu?a=1&amp;b=2'>the
menu</a>.<br>Bye<img src=cup.png></body></html>"""
EXPECTED_TEXT = "Café & tea\nÜber uns\n1 < 2, see the menu.\nBye"


def sha1(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def response(
    body: bytes = PAGE_HTML.encode(),
    http_header: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = (
        f"HTTP/1.1 200 OK\r\n{http_header}\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: https://example.org/\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(body)}\r\nX-Note: folded\r\n over\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block


def make_records_df(spark, records):
    return spark.createDataFrame(
        pa.table(
            {"number": range(len(records)), "record": pa.array(records, pa.binary())}
        )
    )


def test_derived_records_are_valid_and_reference_their_source(spark):
    records_by_type = {}
    for row in build_derived_records(make_records_df(spark, [response()])).collect():
        header_bytes, _, block = (
            bytes(row.record).removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
        )
        headers = BytesHeaderParser().parsebytes(header_bytes)
        assert (headers["WARC-Type"], headers["WARC-Record-ID"]) == (
            row.warc_type,
            row.record_id,
        )
        assert uuid.UUID(row.record_id.strip("<>")).version == 8
        assert headers["WARC-Refers-To"] == row.refers_to == "<urn:test:1>"
        assert headers["WARC-Target-URI"] == row.target_uri == "https://example.org/"
        assert headers["WARC-Date"] == "2020-01-02T03:04:05Z"
        assert headers["WARC-Block-Digest"] == row.block_digest == sha1(block)
        assert int(headers["Content-Length"]) == len(block)
        assert (row.source_digest, row.problem) == (sha1(PAGE_HTML.encode()), None)
        records_by_type[row.warc_type] = headers, block

    assert records_by_type["conversion"][1].decode() == EXPECTED_TEXT
    assert (
        records_by_type["metadata"][0]["WARC-Concurrent-To"]
        == records_by_type["conversion"][0]["WARC-Record-ID"]
    )
    metadata = json.loads(records_by_type["metadata"][1])
    assert (metadata["status"], metadata["title"]) == (200, "Café & tea")
    assert metadata["links"] == ["/menu?a=1&b=2", "cup.png"]
    assert [header["value"] for header in metadata["http_headers"]] == [
        "text/html",
        "a=1",
        "b=2",
    ]
    assert {"name": "X-Note", "value": "folded over"} in metadata["warc_headers"]
    assert metadata["block_digest"] == sha1(response().partition(b"\r\n\r\n")[2])


def test_valid_and_malformed_records_yield_expected_types_and_errors(spark):
    both_types = ["conversion", "metadata"]
    cases = [
        (None, [None], "not_a_record"),
        (b"", [None], "not_a_record"),
        (b"\xff junk", [None], "not_a_record"),
        (response(kind="request"), [], None),
        (response(b""), both_types, None),
        (response(b"<p>long</p>" * 200_000), both_types, None),
        (response(b"\x89PNG", "Content-Type: image/png"), ["metadata"], None),
        (
            response(b"plain", "Content-Encoding: gzip"),
            ["metadata"],
            "undecodable_body",
        ),
        (response()[:-20], both_types, "truncated"),
        (response().replace(b"Bye", b"Hi!"), both_types, "wrong_block_digest"),
        (
            b"WARC/1.0\nWARC-Type: response\nWARC-Record-ID: <a>\nContent-Length: 3\n\ndns",
            ["metadata"],
            "not_http",
        ),
    ]
    derived_df = build_derived_records(
        make_records_df(spark, [record for record, _, _ in cases])
    )
    assert collect_sorted(
        derived_df, "number", "warc_type", "problem", "record IS NULL"
    ) == sort_rows(
        (i, kind, error, kind is None)
        for i, (_, kinds, error) in enumerate(cases)
        for kind in kinds
    )


def test_duplicates_are_preserved_and_extra_columns_pass_through(spark):
    records_df = make_records_df(spark, [response()] * 2).withColumns(
        dict.fromkeys(["text", "date", "problem"], lit(7))
    )
    derived_df = build_derived_records(records_df)
    assert collect_sorted(derived_df, "text", "date", "problem") == [(7, 7, None)] * 4
    assert derived_df.select("record").distinct().count() == 2
    assert build_derived_records(records_df.limit(0)).isEmpty()


@pytest.mark.parametrize(
    ("body", "http"),
    [
        ("<p>né".encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"),
        ('<meta charset="cp1252">né'.encode("cp1252"), "Server: none"),
        ("né".encode("utf-8-sig"), "Content-Type: text/plain; charset=latin-1"),
        ("né".encode(), "Content-Type: text/plain; charset=unheard-of"),
        (gzip.compress("né".encode()), "Content-Encoding: gzip"),
        (b"2;x=y\r\nn\xc3\r\n1\r\n\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"),
        ("né".encode(), "Transfer-Encoding: chunked"),
    ],
)
def test_decodes_body_charset_compression_and_chunking(body, http):
    parsed = parse_response(response(body, http))
    assert (parsed["text"], parsed["problem"]) == ("né", None)


def test_extracted_text_matches_html_parser_ignoring_whitespace(data_folder):
    def extract_visible_text(page: str) -> str:
        parser, fragments = HTMLParser(), []
        parser.handle_data = lambda data: fragments.append(
            "" if parser.cdata_elem in ("script", "style") else data
        )
        parser.feed(page)
        parser.close()
        return "".join("".join(fragments).split())

    for page in pq.read_table(f"{data_folder('sf0.01')}/pages.parquet")[
        "html"
    ].to_pylist():
        assert "".join(
            parse_response(response(page.encode()))["text"].split()
        ) == extract_visible_text(page)


@pytest.mark.parametrize("opening", [b"<!--", b"<script>", b"<a b='", b"<a "])
def test_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_response(response(b"text" + opening * 200_000))["text"] == "text"


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_warc_write_read_round_trip(spark, output, compression):
    records = [
        response(),
        response(b""),
        response(bytes(range(256)) * 9_000),
        response(response() + b"\r\n\r\n"),
    ]
    write_warc(
        make_records_df(spark, [*records, None]).repartition(2), output, compression
    )
    assert collect_sorted(read_warc(spark, output), "record") == sort_rows(
        (record,) for record in records
    )


def test_reader_continues_after_invalid_record_and_flags_truncated_stream(
    spark, tmp_path
):
    gzip_members = [
        gzip.compress(record + b"\r\n\r\n")
        for record in (response(), b"junk", response(), response())
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(gzip_members)[:-200])
    assert collect_sorted(read_warc(spark, str(tmp_path)), "number", "record") == list(
        enumerate([response(), b"junk\r\n\r\n", response(), None])
    )
