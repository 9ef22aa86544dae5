"""Derived records must point back to their response and be readable as WARC records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib

import pytest

from tripwise.llm import warc_derivatives

HTML = "<html><head><title>T</title></head><body><p>Mühle &amp; town</p><p>by the river</p></body></html>"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_linked_records(spark):
    body = HTML.encode("latin-1")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=ISO-8859-1\r\nServer: x:y\r\n\r\n" + body
    rows = [("<urn:uuid:1>", "http://a.example/", "2025-01-01T00:00:00Z", block, "x"), (None, None, None, None, "x"),
            ("<urn:uuid:2>", "http://b.example/\r\nX: y", None, b"junk", "x")]
    responses = spark.createDataFrame(
        [*rows, rows[0]], "record_id string, target_uri string, warc_date string, block binary, content string")
    got = warc_derivatives.derive_records(responses).collect()
    assert len(got) == 8 and len({r.record_id for r in got}) == 6
    first = {r.record_type: r for r in got if r.refers_to == "<urn:uuid:1>"}
    assert first["conversion"].content == "Mühle & town\nby the river"
    assert "source-server: x:y\r\n" in first["metadata"].content
    for r in got:
        head, _, rest = bytes(r.record).partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        content = rest[:int(headers["Content-Length"])]
        assert lines[0] == "WARC/1.1" and rest[len(content):] == b"\r\n\r\n"
        assert content == r.content.encode() and headers["WARC-Block-Digest"] == sha1(content) == r.block_digest
        assert headers.get("WARC-Refers-To") == r.refers_to and "X" not in headers
    assert first["conversion"].source_digest == sha1(body)
    assert warc_derivatives.derive_records(responses.limit(0)).count() == 0


def in_chunks(data, size=7):
    parts = [data[i:i + size] for i in range(0, len(data), size)]
    return b"".join(b"%x;part=1\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


PAGE = HTML.encode()
LONG = b"<p>" + b"mill and river " * 100_000 + b"</p>"


@pytest.mark.parametrize("headers, body, text", [
    ("Transfer-Encoding: chunked", in_chunks(PAGE), "Mühle & town\nby the river"),
    ("Transfer-Encoding: chunked", PAGE, "Mühle & town\nby the river"),
    ("Content-Encoding: gzip", gzip.compress(PAGE), "Mühle & town\nby the river"),
    ("Content-Encoding: gzip", gzip.compress(PAGE[:60]) + gzip.compress(PAGE[60:]), "Mühle & town\nby the river"),
    ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", in_chunks(gzip.compress(PAGE)), "Mühle & town\nby the river"),
    ("Content-Encoding: deflate", zlib.compress(PAGE), "Mühle & town\nby the river"),
    ("Content-Encoding: deflate", zlib.compress(PAGE, wbits=-15), "Mühle & town\nby the river"),
    ("Content-Encoding: gzip", PAGE, "Mühle & town\nby the river"),
    ("Content-Encoding: gzip", b"", ""),
    ("Content-Encoding: br", b"\x0b\x02\x80", ""),
    ("Content-Encoding: gzip", gzip.compress(LONG), "mill and river " * 99_999 + "mill and river"),
])
def test_encoded_bodies(headers, body, text):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    metadata, conversion = warc_derivatives.derive("<urn:uuid:1>", "http://a.example/", None, block)
    assert conversion["content"] == text and conversion["source_digest"] == sha1(body)
    assert f"text-characters: {len(text)}\r\n" in metadata["content"]
