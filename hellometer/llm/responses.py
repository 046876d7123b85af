"""Parse a WARC response record into its headers, digests, and the text and links of its page."""

from __future__ import annotations

import base64
import codecs
import hashlib
import html
import re
import zlib

HEADERS_TYPE = "array<struct<name: string, value: string>>"
RESPONSE_FIELDS = {
    "warc_type": "string",
    "record_id": "string",
    "target_uri": "string",
    "date": "string",
    "warc_headers": HEADERS_TYPE,
    "block_digest": "string",
    "payload_digest": "string",
    "status": "int",
    "http_headers": HEADERS_TYPE,
    "title": "string",
    "links": "array<string>",
    "text": "string",
    "problem": "string",
}

# A body that decompresses beyond this limit is reported as undecodable, so it cannot exhaust a worker's memory.
MAX_DECOMPRESSED_BYTES = 256 << 20

# Inline HTML elements. Any other element starts a new line in the extracted text.
INLINE_ELEMENTS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)

_BLANK_LINE_RE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE_RE = re.compile(r"HTTP/[\d.]+ +([0-9]{3})")
_CHUNK_SIZE_RE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET_RE = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
# Unclosed comments and tags match to the end of the page, which keeps matching in linear time.
_HIDDEN_CONTENT_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template|noscript)[\s>].*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG_RE = re.compile(
    r"""<(/?)([a-zA-Z!?][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
)
_LINK_RE = re.compile(
    r"""\s(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I
)


def parse_headers(
    message: bytes, start: int = 0
) -> tuple[str, list[tuple[str, str]], int]:
    """Return the start line, header fields and body offset of a WARC or HTTP message."""
    blank_line = _BLANK_LINE_RE.search(message, start)
    header_end, body_start = (
        blank_line.span() if blank_line else (len(message), len(message))
    )
    start_line, *lines = _HEADER_FOLD_RE.sub(
        " ", message[start:header_end].decode(errors="replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line.strip(),
        [(name.strip(), value.strip()) for name, colon, value in fields if colon],
        body_start,
    )


def headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str]:
    """Map each lowercased header name to its first value."""
    return {name.lower(): value for name, value in reversed(headers)}


def content_length(version: str, headers: dict[str, str]) -> int | None:
    """Return the size of a record's content block, or None if the WARC version line or Content-Length is invalid."""
    length = headers.get("content-length", "")
    return (
        int(length)
        if version.startswith("WARC/") and re.fullmatch("[0-9]{1,18}", length)
        else None
    )


def parse_response(record: bytes | None) -> dict:
    """Parse as many ``RESPONSE_FIELDS`` as possible from a record, reporting the first error in ``problem``."""
    version, warc_headers, block_start = parse_headers(record or b"")
    header_map = headers_to_dict(warc_headers)
    length = content_length(version, header_map)
    if (
        length is None
        or not header_map.get("warc-type")
        or not header_map.get("warc-record-id")
    ):
        return {"problem": "not_a_record"}
    parsed = {"warc_type": header_map["warc-type"].lower()}
    if parsed["warc_type"] != "response":
        return parsed

    block = record[block_start : block_start + length]
    status_line, http_headers, body_start = parse_headers(block)
    status_match = _STATUS_LINE_RE.match(status_line)
    body = block[body_start:] if status_match else block
    parsed |= {
        "record_id": header_map["warc-record-id"],
        "target_uri": header_map.get("warc-target-uri"),
        "date": header_map.get("warc-date"),
        "warc_headers": warc_headers,
    }
    errors = ["truncated"] if len(block) < length else []
    for name, content in (("block", block), ("payload", body)):
        expected_digest = header_map.get(f"warc-{name}-digest")
        parsed[f"{name}_digest"] = (
            expected_digest
            or "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
        )
        if (
            expected_digest
            and _is_digest_mismatch(expected_digest, content)
            and _is_digest_mismatch(expected_digest, _decode_chunked(content))
        ):
            errors.append(f"wrong_{name}_digest")
    if not status_match:
        errors.append("not_http")
    else:
        parsed |= {"status": int(status_match[1]), "http_headers": http_headers}
        try:
            parsed |= _extract_content(body, headers_to_dict(http_headers))
        except (zlib.error, ValueError):
            errors.append("undecodable_body")
    return parsed | {"problem": errors[0] if errors else None}


def _is_digest_mismatch(expected_digest: str, content: bytes) -> bool:
    """Return True if a hex or Base32 digest does not match the content. Unknown algorithms are not verified."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, content).digest()
    return value != digest.hex() and value.rstrip("=") != base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, returning the body unchanged if it is not validly chunked.

    Crawlers often keep the Transfer-Encoding header on a body they have already decoded.
    """
    chunks, position = [], 0
    while chunk_header := _CHUNK_SIZE_RE.match(body, position):
        size = int(chunk_header[1], 16)
        if not size:
            return b"".join(chunks)
        position = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : position])
    return body


def _extract_content(body: bytes, headers: dict[str, str]) -> dict:
    content_type = headers.get("content-type", "text/html").lower()
    is_html = content_type.startswith(("text/html", "application/xhtml"))
    if not is_html and not content_type.startswith("text/plain"):
        return {}
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    if headers.get("content-encoding", "").lower() not in ("", "identity"):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 32)
        body = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
        if not decompressor.eof:
            raise ValueError("the compressed body is cut off or too large")
    charset_match = _CHARSET_RE.search(content_type.encode()) or (
        _CHARSET_RE.search(body, 0, 1024) if is_html else None
    )
    charset = (
        charset_match[1].decode()
        if charset_match and not body.startswith(codecs.BOM_UTF8)
        else "utf-8-sig"
    )
    try:
        text = body.decode(charset, "replace").encode(errors="replace").decode()
    except LookupError:
        text = body.decode(errors="replace")
    return _parse_html(text) if is_html else {"text": text}


def _parse_html(page: str) -> dict:
    leading_text, *tokens = _TAG_RE.split(_HIDDEN_CONTENT_RE.sub("", page))
    title, links, lines = None, [], [[leading_text]]
    for closing_slash, tag, attributes, text in zip(*[iter(tokens)] * 4):
        tag = tag.lower()
        if attributes and (link_match := _LINK_RE.search(attributes)):
            links.append(html.unescape(link_match[link_match.lastindex]).strip())
        if tag == "title" and not closing_slash and title is None:
            title = _normalize_line([text])
        if tag in INLINE_ELEMENTS:
            lines[-1].append(text)
        else:
            lines.append([text])
    return {
        "title": title,
        "links": links,
        "text": "\n".join(filter(None, map(_normalize_line, filter(any, lines)))),
    }


def _normalize_line(pieces: list[str]) -> str:
    return " ".join(html.unescape("".join(pieces)).split())
