"""Metadata and plain-text records derived from the responses of a WARC archive.

Each response gives two records that refer to it: ``metadata`` with what is known about the
page, and ``conversion`` with its text. Both carry the digests of the response, the target
address and the headers of the source, so a text can be traced to the bytes it came from. Bodies
sent in chunks or compressed with gzip or deflate are decoded first; one compressed otherwise
gives an empty text.

A response without content, or with a null block, gives an empty text. Without a record id
there is nothing to refer to, and ``refers_to`` stays null. Every row gives its two records,
and repeated rows give equal ones.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tripwise.llm.html_text import visible_text

SCHEMA = ("refers_to string, record_type string, record_id string, target_uri string, warc_date string, "
          "content_type string, source_digest string, block_digest string, content string, record binary")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)

CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r\n")


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return status, [(name.strip(), value.strip()) for name, _, value in pairs], body


def unchunked(body: bytes) -> bytes:
    """The content of a body sent in chunks; one that isn't in chunks after all stays as it is."""
    parts, at = [], 0
    while found := CHUNK_SIZE.match(body, at):
        size = int(found[1], 16)
        parts.append(body[found.end():found.end() + size])
        at = found.end() + size + 2
        if not size:
            break
    return b"".join(parts) if parts else body


def inflated(body: bytes) -> bytes:
    """The content of a gzip or deflate body, as far as it is readable; plain bodies stay as they are."""
    for window in (47, -15):  # gzip or zlib by their first bytes, then deflate without any
        parts, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(window)
                parts.append(member.decompress(rest))
                rest = member.unused_data
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body


def without_encodings(body: bytes, headers: list[tuple[str, str]]) -> bytes:
    """The body before it was compressed and cut for transfer; empty if its compression isn't known."""
    def codings(name: str) -> list[str]:
        return [c.strip().lower() for k, v in headers if k.lower() == name for c in v.split(",") if c.strip()]

    if "chunked" in codings("transfer-encoding"):
        body = unchunked(body)
    for coding in reversed(codings("content-encoding")):
        if coding in ("gzip", "x-gzip", "deflate"):
            body = inflated(body)
        elif coding != "identity":
            return b""
    return body


def decoded(body: bytes, headers: list[tuple[str, str]]) -> str:
    """The body as text in the declared character set, or UTF-8."""
    body = without_encodings(body, headers)
    kind = next((v for k, v in headers if k.lower() == "content-type"), "")
    named = CHARSET.search(kind)
    try:
        return body.decode(named[1] if named else "utf-8", errors="replace")
    except LookupError:
        return body.decode(errors="replace")


def warc_record(headers: list[tuple[str, str | None]], content: bytes) -> bytes:
    """A record as it stands in a WARC 1.1 file."""
    clean = ((name, re.sub(r"[\r\n]+", " ", value)) for name, value in headers if value is not None)
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in clean), f"Content-Length: {len(content)}", "", ""]
    return "\r\n".join(lines).encode() + content + b"\r\n\r\n"


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response."""
    block = block or b""
    status, source, body = split_response(block)
    text = visible_text(decoded(body, source))
    payload = digest(body)
    facts = [("source-status", status), *((f"source-{name.lower()}", value) for name, value in source),
             ("source-payload-digest", payload), ("text-characters", str(len(text)))]
    out = []
    for kind, mime, content in (("metadata", "application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in facts)),
                                ("conversion", "text/plain; charset=utf-8", text)):
        data = content.encode(errors="replace")
        own_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {record_id} {uri} {date} {digest(block)}')}>"
        headers = [("WARC-Type", kind), ("WARC-Record-ID", own_id), ("WARC-Date", date), ("WARC-Refers-To", record_id),
                   ("WARC-Target-URI", uri), ("WARC-Block-Digest", digest(data)), ("Content-Type", mime)]
        out.append({"refers_to": record_id, "record_type": kind, "record_id": own_id, "target_uri": uri, "warc_date": date,
                    "content_type": mime, "source_digest": payload, "block_digest": digest(data), "content": content,
                    "record": warc_record(headers, data)})
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each row of ``record_id``, ``target_uri``, ``warc_date`` and ``block`` (HTTP bytes).

    ``record`` holds the bytes to put into a WARC file; the other columns repeat its parts.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                rows = zip(*(column.to_pylist() for column in batch.slice(at, 200).columns))
                yield pa.RecordBatch.from_pylist([record for row in rows for record in derive(*row)], arrow_schema)

    arrow_schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string())
                              for name, kind in (part.split() for part in SCHEMA.split(", "))])
    return responses.select("record_id", "target_uri", "warc_date", "block").mapInArrow(of_batches, SCHEMA)
