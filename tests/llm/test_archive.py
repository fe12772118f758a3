"""Made-up responses as servers send them: in chunks, compressed, cut off, with markup left open."""

import gzip
import time
import zlib

import pytest
import zstandard

from riverbend.llm.warc import build_derivatives, derivatives, read_page

PAGE = "<title>A &amp; b</title><p>caf\u00e9 one</p><p>two</p>".encode()
TEXT = "caf\u00e9 one\ntwo"


def chunked(body: bytes, size: int = 9) -> bytes:
    parts = [body[i:i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x;note=1\r\n%s\r\n" % (len(part), part) for part in parts) + b"0\r\n\r\n"


@pytest.mark.parametrize("headers,body", [
    ("Content-Type: Text/HTML; Charset=UTF-8", PAGE),
    ("Transfer-Encoding: Chunked", chunked(PAGE)),
    ("Transfer-Encoding: chunked", PAGE),
    ("Content-Encoding: gzip", gzip.compress(PAGE)),
    ("Content-Encoding: gzip", PAGE),
    ("Content-Encoding: GZIP\r\nTransfer-Encoding: chunked", chunked(gzip.compress(PAGE))),
    ("Content-Encoding: gzip", gzip.compress(PAGE)[:-6]),
    ("Content-Encoding: deflate", zlib.compress(PAGE)),
    ("Content-Encoding: deflate", zlib.compress(PAGE, wbits=-15)),
    ("Content-Encoding: zstd", zstandard.compress(PAGE)),
    ("Content-Encoding: br", PAGE),
])
def test_bodies_are_unpacked(headers, body):
    block = f"HTTP/1.1 200 OK\r\n{headers}\r\n\r\n".encode() + body
    (_, _, about), (_, _, text) = derivatives({}, block)
    assert text.decode() == TEXT
    assert "title: A & b" in about.decode().split("\r\n")
    assert f"content-length: {len(body)}" in about.decode().split("\r\n")


@pytest.mark.parametrize("part", ["<svg>", "<title>", "<template>", "<!--", "<p ", "<script>", "x<br>"])
def test_a_megabyte_of_open_tags_takes_linear_time(part):
    start = time.monotonic()
    read_page(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_open_elements_hide_nothing():
    assert read_page("a<svg>b<p>c")[1] == "ab\nc"
    assert read_page("a<svg>b</svg>c<noscript>d</noscript>")[1] == "a c"


def test_no_records_and_a_very_long_page(spark):
    schema = "headers map<string,string>, block binary"
    long = b"HTTP/1.1 200 OK\r\n\r\n" + b"<p>word</p>" * 300_000
    rows = spark.createDataFrame([({"WARC-Type": "response", "WARC-Record-ID": "a"}, long)], schema)
    assert build_derivatives(rows.limit(0)).count() == 0
    text = build_derivatives(rows).filter("record_type = 'conversion'").first()["block"].decode()
    assert text == "\n".join(["word"] * 300_000)
