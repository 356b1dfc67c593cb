"""Deriving metadata and plain-text records from archived web responses.

A WARC record is a row: ``headers``, the named fields in their order, and
``block``, the bytes they describe. Every response yields a metadata record
about it and, if it holds text, a conversion to plain text. Both name the response they
refer to, so that text can be traced to its source, and both carry its headers
and digest along. Their ids follow from the response's id: a repeated task
writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

VERSION = "WARC/1.1"
SCHEMA = "headers array<struct<name: string, value: string>>, block binary"

#: A head needs no end tag, so what it holds is hidden by itself. A title that is not closed ends at the next tag.
_HIDDEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|$)"
                     r"|<title\b[^>]*>(?:(?:(?!<title\b).)*?</title\s*>|[^<]*)", re.S | re.I)
_BREAK = re.compile(r"<(?:/?(?:p|div|h[1-6]|ul|ol|li|tr|table|article|section|nav|header|footer|title)\b[^>]*|br\b[^>]*)>",
                    re.I)
_TAG = re.compile(r"<[^<>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)(?:</title\s*>|<|$)", re.S | re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
#: Types that are text although they are not filed under ``text/``, and those whose tags are left out.
_TEXT = re.compile(r"text/|application/(?:[\w.-]+\+)?(?:xml|json|javascript)\b", re.I)
_MARKUP = re.compile(r"(?:text|application)/(?:[\w.-]+\+)?(?:html|xml)\b", re.I)
_CHUNK = re.compile(rb"\s*([0-9a-f]+)[^\r\n]*\r?\n", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_text(page: str) -> str:
    """The visible text of a page, a line for each block of it."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub(" ", page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def _split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """The status line, lower-case header fields and body of an HTTP response; without a head, all is body."""
    head, gap, body = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", {}, block
    status, *fields = head.decode("latin-1").split("\r\n")
    parts = (field.partition(":") for field in fields)
    return status, {name.strip().lower(): value.strip() for name, _, value in parts}, body


def _join_chunks(body: bytes) -> bytes:
    """A body sent in chunks, without their sizes; one that was archived already joined stays as it is."""
    joined, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(joined)
        joined.append(body[size.end():size.end() + length])
        at = size.end() + length
    return b"".join(joined) if joined and at >= len(body) else body


def _inflate(body: bytes) -> bytes:
    """A compressed body unpacked, as far as it is whole; one that was archived already unpacked stays as it is."""
    for window in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):  # with a gzip or zlib header, or without one
        parts, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(window)
                part, rest = member.decompress(rest), member.unused_data
                if window > 0 or member.eof:  # without a header, only an end tells packed bytes from others
                    parts.append(part)
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def _content(body: bytes, fields: dict[str, str]) -> bytes | None:
    """The text that a body carries, still as bytes; None if it carries something else or its coding is unknown."""
    if "chunked" in fields.get("transfer-encoding", "").lower():
        body = _join_chunks(body)
    for coding in reversed(fields.get("content-encoding", "identity").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = _inflate(body)
        elif coding.strip() not in ("identity", ""):
            return None
    kind = fields.get("content-type")
    is_text = _TEXT.match(kind) if kind else b"\0" not in body[:1024]
    return body if is_text else None


def _decode(body: bytes, fields: dict[str, str]) -> str:
    named = _CHARSET.search(fields.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def _record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> dict:
    """A record that refers to ``source``, its own id made from that one's."""
    name = source.get("WARC-Record-ID", "")
    headers = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {name}')}>",
        "WARC-Date": source.get("WARC-Date"), "WARC-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Refers-To": name or None, "WARC-Refers-To-Target-URI": source.get("WARC-Target-URI"),
        "WARC-Refers-To-Date": source.get("WARC-Date"), "WARC-Warcinfo-ID": source.get("WARC-Warcinfo-ID"),
        "WARC-Block-Digest": digest(block), "Content-Type": content_type, "Content-Length": str(len(block))}
    return {"headers": [{"name": k, "value": v} for k, v in headers.items() if v is not None], "block": block}


def derive(headers: dict[str, str], block: bytes) -> list[dict]:
    """The metadata record of one response and, if it holds text, the conversion record."""
    status, fields, body = _split_response(block)
    content = _content(body, fields)
    text = _decode(content or b"", fields)
    page = text if _MARKUP.match(fields.get("content-type") or "text/html") else ""
    title = _TITLE.search(page)
    about = [("source-payload-digest", headers.get("WARC-Payload-Digest") or digest(body)),
             ("source-block-digest", headers.get("WARC-Block-Digest") or digest(block)), ("http-status", status)]
    about += [(f"http-{name}", value) for name, value in fields.items()]
    about += [("title", " ".join(html.unescape(title[1]).split()))] if title else []
    about += [("outlink", html.unescape(link)) for link in dict.fromkeys(_LINK.findall(page))]
    lines = "".join(f"{name}: {' '.join(value.split())}\r\n" for name, value in about if value)
    records = [_record("metadata", headers, "application/warc-fields", lines.encode())]
    if content is not None:
        plain = page_text(page) if page else text
        records.append(_record("conversion", headers, "text/plain; charset=utf-8", plain.encode()))
    return records


def derive_records(records: DataFrame) -> DataFrame:
    """The records derived from every response among ``records``; records of other types are left out.

    Pages become text without their tags, and other texts stay as they are.
    Images and other binary content, and bodies packed in ways other than gzip
    and deflate, have a metadata record only.

    ``records`` has ``headers`` and ``block``; further columns are left out. A
    null block is empty and gives an empty text; null headers make no response.
    Repeated responses give repeated records.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = pa.struct({"name": pa.string(), "value": pa.string()})
        schema = pa.schema({"headers": pa.list_(field), "block": pa.binary()})
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                out = []
                for row in batch.slice(start, 100).to_pylist():
                    headers = {x["name"]: x["value"] for x in row["headers"] or [] if x and x["value"] is not None}
                    if headers.get("WARC-Type") == "response":
                        out += derive(headers, row["block"] or b"")
                yield pa.RecordBatch.from_pylist(out, schema)

    return records.select("headers", "block").mapInArrow(build, SCHEMA)


def serialise(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
    return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """The records of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        _, *lines = data[at:end].decode().split("\r\n")
        headers = [(name, value.strip()) for name, _, value in (line.partition(":") for line in lines)]
        size = int(dict(headers)["Content-Length"])
        yield headers, data[end + 4:end + 4 + size]
        at = end + 4 + size + 4
