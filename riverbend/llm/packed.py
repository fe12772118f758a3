"""Whole columns of text as packed UTF-8 bytes, worked on with numpy.

Arrow hands a Python task its strings as one byte buffer plus offsets.  The
functions here find and hash the words of thousands of texts with a few array
operations on that buffer instead of a Python loop over words.  Batches are cut
into small pieces that fit a processor's cache, so a task's memory follows its
longest single text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

PIECE_BYTES = 1 << 18
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xD6E8FEB86659FD93)
_TAIL_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [(1 << 64) - 1], dtype=np.uint64)

#: A-Z to a-z, every other byte unchanged.
FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32


def byte_class(inside) -> np.ndarray:
    """A lookup table telling for each byte whether ``inside(byte)`` holds."""
    return np.array([bool(inside(b)) for b in range(256)])


#: Everything but a space and the control characters from tab to carriage return.
NOT_BLANK = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
#: ASCII digits and small letters, and every byte of a non-ASCII character.
LETTER_OR_DIGIT = byte_class(lambda b: 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let this session hand rows to Python in batches of ``rows``.

    Both sides hold a whole batch in memory, and texts of several kilobytes
    make Spark's default of 10,000 rows a heavy one.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, so that what is made of one stays small."""
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)


@dataclass
class Piece:
    """Consecutive texts of a batch: rows ``first`` .. ``first + n - 1``.

    ``data`` holds their bytes followed by at least eight spare zero bytes, and
    text ``i`` is ``data[bounds[i]:bounds[i + 1]]``.
    """

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def n(self) -> int:
        return len(self.bounds) - 1

    @property
    def size(self) -> int:
        return int(self.bounds[-1])


def pieces(texts: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[Piece]:
    """Cut a column of strings or bytes into pieces of about ``piece_bytes``; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    n = len(texts)
    if not n:
        return
    _, offsets, body = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(bounds, bounds[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        start, end = int(bounds[first]), int(bounds[last])
        own = np.zeros(end - start + 8, dtype=np.uint8)
        own[:end - start] = data[start:end]
        yield Piece(first, own, bounds[first:last + 1] - start)
        first = last


def id_and(field: StructField, columns: str) -> StructType:
    """The schema of a task's output: the ids it was given and further ``columns``."""
    return StructType([field, *StructType.fromDDL(columns)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    h ^= h >> np.uint64(32)
    h *= MIX_B
    h ^= h >> np.uint64(29)
    h *= MIX_A
    h ^= h >> np.uint64(32)
    return h


def eights(data: np.ndarray) -> np.ndarray:
    """View at every byte position the eight bytes that start there as one integer."""
    return np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes; ``data`` has eight spare bytes at its end."""
    view = eights(data)
    h = lengths.astype(np.uint64) * MIX_A
    h ^= _TAIL_MASKS[8]
    left, at, who = lengths.astype(np.int64), starts.astype(np.int64), None
    while True:
        step = view[at] & _TAIL_MASKS[np.minimum(left, 8)]
        if who is None:
            h = mix(h ^ step)
            who = np.flatnonzero(left > 8)
            left, at = left[who] - 8, at[who] + 8
        else:
            h[who] = mix(h[who] * MIX_A ^ step)
            more = left > 8
            who, left, at = who[more], left[more] - 8, at[more] + 8
        if not len(who):
            return h


@dataclass
class Words:
    """The words of a piece in order: byte starts, byte lengths, hashes, and
    ``bounds`` with text ``i`` owning words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def words(piece: Piece, inside: np.ndarray) -> Words:
    """Find the maximal runs of bytes of class ``inside`` within each text, A-Z
    read as a-z, and hash them."""
    data = FOLD_ASCII[piece.data]
    flags = np.zeros(piece.size + 2, dtype=bool)
    flags[1:-1] = inside[data[:piece.size]]
    here, before, after = flags[1:-1], flags[:-2].copy(), flags[2:].copy()
    inner = piece.bounds[1:-1]
    inner = inner[inner < piece.size]
    before[inner] = False
    after[inner[inner > 0] - 1] = False
    starts = np.flatnonzero(here & ~before)
    lengths = np.flatnonzero(here & ~after) + 1 - starts
    return Words(starts, lengths, span_hashes(data, starts, lengths), np.searchsorted(starts, piece.bounds))


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` consecutive word hashes."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= MIX_A
        out ^= out >> np.uint64(31)
        out += hashes[k:n + k]
    return mix(out)
