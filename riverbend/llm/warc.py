"""Derivatives of archived web responses: metadata and plain-text records.

From every WARC response record two further records are built, as web archives
publish them: a ``metadata`` record with the facts about the capture, and a
``conversion`` record with the page's plain text.  Both name the response in
``WARC-Refers-To``, keep its address and date, and carry digests of their own.
The metadata record also preserves the response's HTTP headers and digests.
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
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.markup import tokens
from riverbend.llm.packed import slices
from riverbend.session import ship_package

#: Elements whose text isn't shown.  One that is never closed hides nothing.
HIDDEN = set("noscript template svg".split())
BREAKS = set("""address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr
                li main nav ol p pre section table tbody td tfoot th thead title tr ul""".split())
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r"\s*\n\s*")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)


def digest(data: bytes) -> str:
    """A labelled digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(source_id: str, kind: str) -> str:
    """A record id that is the same whenever the same derivative is built."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"


def split_http(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeated ones joined by a comma) and body.

    A block that doesn't begin with a status line is all body.
    """
    if not block.startswith(b"HTTP/"):
        return "", {}, block
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return status, headers, body


def unchunk(body: bytes) -> bytes:
    """Undo chunked transfer.  Archives often store bodies that are whole again, and those stay as they are."""
    parts, at = [], 0
    while at < len(body):
        size = _CHUNK_SIZE.match(body, at)
        if size is None:
            return b"".join(parts) if parts else body
        length = int(size[1], 16)
        if not length:
            break
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts)


def unpack_body(body: bytes, http: dict[str, str]) -> bytes:
    """The body as the page's author sent it: not chunked and not compressed.

    A compressed body that is cut off gives what can be read of it.  One that
    isn't compressed after all stays as it is, and one packed by a method other
    than gzip, deflate and zstd reads as empty.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = unchunk(body)
    for method in reversed(http.get("content-encoding", "").lower().replace(" ", "").split(",")):
        if method in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
            body = _inflate(body, 31)
        elif method == "deflate":
            body = _inflate(body, 15) or _inflate(body, -15) or body
        elif method == "zstd" and body.startswith(b"\x28\xb5\x2f\xfd"):
            body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
        elif method == "br" and not body.lstrip().startswith(b"<"):
            body = b""
    return body


def _inflate(body: bytes, window: int) -> bytes:
    unpacker, parts = zlib.decompressobj(window), []
    try:
        for first in range(0, len(body), 1 << 16):
            parts.append(unpacker.decompress(body[first:first + (1 << 16)]))
    except zlib.error:
        pass
    return b"".join(parts)


def decode_body(body: bytes, content_type: str) -> str:
    """The body as text, by the charset of the header, else of the page, else UTF-8."""
    named = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def read_page(page: str) -> tuple[str, str]:
    """The title of a page and its visible text, one line per block of it."""
    parts: list[str] = []
    hidden, title, last = "", None, ""
    for kind, value, _ in tokens(page):
        if kind == "text":
            parts.append(value)
        elif kind == "raw":
            if last == "title" and title is None:
                title = value
        elif value in HIDDEN:
            if kind == "start" and not hidden:
                hidden, shown = value, len(parts)
            elif kind == "end" and value == hidden:
                parts[shown:] = [" "]
                hidden = ""
        elif value in BREAKS:
            parts.append("\n")
        last = value
    return " ".join(html.unescape(title or "").split()), _LINES.sub("\n", _BLANKS.sub(" ", "".join(parts))).strip()


def derivatives(headers: dict[str, str], block: bytes) -> list[tuple[str, dict[str, str], bytes]]:
    """The metadata and the conversion record of one response: type, headers, block."""
    source_id = headers.get("WARC-Record-ID", "")
    status, http, body = split_http(block)
    content_type = http.get("content-type", "text/html").lower()
    is_text = content_type.startswith(("text/", "application/xhtml"))
    title, text = read_page(decode_body(unpack_body(body, http), content_type)) if is_text else ("", "")
    facts = [("source-block-digest", headers.get("WARC-Block-Digest") or digest(block)),
             ("source-payload-digest", headers.get("WARC-Payload-Digest") or digest(body)),
             ("http-status", status), *[(f"http-header-{name}", value) for name, value in http.items()],
             ("title", title),
             ("content-length", str(len(body)))]
    about = "".join(f"{name}: {value}\r\n" for name, value in facts if value).encode()
    built = []
    for kind, kind_of_block, content in (("metadata", "application/warc-fields", about),
                                         ("conversion", "text/plain; charset=utf-8", text.encode())):
        own = {"WARC-Type": kind, "WARC-Record-ID": derived_id(source_id, kind), "WARC-Refers-To": source_id}
        own |= {name: headers[name] for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID")
                if headers.get(name)}
        own |= {"WARC-Block-Digest": digest(content), "Content-Type": kind_of_block,
                "Content-Length": str(len(content))}
        built.append((kind, own, content))
    return built


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build both derivatives of every response among ``records``.

    ``records`` has the columns ``headers`` (WARC header names and values) and
    ``block`` (HTTP head and body).  Records of other types are passed over, so
    are rows without headers; a null block is an empty one.  Returns
    ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``headers``
    and ``block``.  Equal responses give equal derivatives, one pair for each.
    """
    ship_package(records.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 128):
            built = [record for headers, block in zip(batch.column(0), batch.column(1))
                     for record in derivatives(dict(headers.as_py()), block.as_py() or b"")]
            headers = [own for _, own, _ in built]
            yield pa.RecordBatch.from_arrays([
                pa.array([kind for kind, _, _ in built], pa.string()),
                *[pa.array([own.get(name) for own in headers], pa.string())
                  for name in ("WARC-Record-ID", "WARC-Refers-To", "WARC-Target-URI")],
                pa.array([list(own.items()) for own in headers], pa.map_(pa.string(), pa.string())),
                pa.array([content for _, _, content in built], pa.binary()),
            ], names=["record_type", "record_id", "refers_to", "target_uri", "headers", "block"])

    responses = records.filter(F.col("headers")["WARC-Type"] == "response").select("headers", "block")
    return responses.mapInArrow(run, "record_type string, record_id string, refers_to string, target_uri string, "
                                     "headers map<string, string>, block binary")


def warc_bytes(records: DataFrame) -> DataFrame:
    """The records as they stand in a WARC file (column ``record``), headers in their order."""
    line = F.transform(F.map_entries("headers"), lambda h: F.concat(h["key"], F.lit(": "), h["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("", line), F.lit("\r\n"))
    return records.select(F.concat(F.encode(head, "UTF-8"), F.coalesce("block", F.lit(b"")),
                                   F.lit(b"\r\n\r\n")).alias("record"))
