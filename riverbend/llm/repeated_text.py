"""Removal of text that repeats across documents, by radix passes over suffixes.

A passage repeats when a string of ``length`` bytes also starts in another
document.  Sorting all suffixes that far would put such strings side by side,
but one suffix per byte is many times the corpus.  The passes here order only
as much as it takes to tell groups of equal strings apart:

1. Of every window of ``length`` bytes the string of ``head`` bytes with the
   smallest hash is its anchor.  Equal windows have equal anchors at equal
   places, so suffixes that start at anchors (about one in fifteen) suffice.
   They are dealt out by the most significant digit: the hash of their head.
   A head that occurs in one document only ends there.
2. The next digit is all text that windows around the anchor can reach.  Where
   it is equal, every byte of it repeats, and the document with the smallest id
   is the one that keeps it.
3. What remains are anchors with a common head and different surroundings, the
   ends of repeated passages.  For those alone the last digit is taken, the
   windows themselves, and equal groups are exactly the repeated windows.  The
   surroundings of one anchor meet in one task for that.  Where they are too many,
   as around a passage that much of the corpus holds, windows are hashed where
   they stand and dealt out by their own hash instead.

Copies within one task are settled before anything is shuffled, so a passage
that most documents share reaches the shuffle a few times per task only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.key_filter import key_filter, maybe_in
from riverbend.llm.packed import MIX_A, MIX_B, Piece, eights, mix, pieces, span_hashes
from riverbend.llm.stored import stored
from riverbend.session import ship_package

_SPAN_LIST = "array<struct<start: int, end: int>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_ASKED = "array<struct<start: int, end: int, head: bigint, members: bigint>>"

_BYTE_RANKS = np.random.default_rng(11).integers(1 << 32, size=256, dtype=np.uint32)


@dataclass(frozen=True)
class Repeats:
    """``length`` bytes make a repeated string; ``head`` is the length of anchors.

    ``passes`` splits the first digit's values into that many runs over the
    text, each with its share of the shuffled rows.  ``members`` bounds how many
    surroundings of one anchor meet in a task.
    """

    length: int = 50
    head: int = 20
    passes: int = 2
    members: int = 20_000


def string_hashes(data: np.ndarray, n: int, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes (8 at least) from each of the first ``n`` positions.

    ``data`` must reach ``length`` bytes beyond them.
    """
    view = eights(data).copy()
    h = np.full(n, MIX_A)
    for k in [*range(0, length - 8, 8), length - 8]:
        h ^= view[k:k + n]
        h *= MIX_B
        h ^= h >> np.uint64(32)
    return mix(h)


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """A random order of strings: a 32-bit value for the ``length`` bytes from each position.

    Values of strings of 1, 2, 4, ... bytes are put together to the length
    wanted.  Those that reach beyond the end of ``data`` have no meaning.
    """
    def join(first: np.ndarray, second: np.ndarray, after: int) -> np.ndarray:
        out = first * np.uint32(0x9E3779B1 + 2 * after)
        out[:len(out) - after] += second[after:]
        return out

    part, size = _BYTE_RANKS[data], 1
    whole, done = (part, 1) if length & 1 else (None, 0)
    while 2 * size <= length:
        part, size = join(part, part, size), 2 * size
        if length & size:
            whole, done = (part, size) if whole is None else (join(whole, part, done), done + size)
    out = whole ^ (whole >> np.uint32(15))
    out *= np.uint32(0x85EBCA6B)
    out ^= out >> np.uint32(13)
    return out


def _reduce_ahead(values: np.ndarray, width: int, reduce: Callable) -> np.ndarray:
    """``reduce`` over each value and the ``width - 1`` after it, as far as there are."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:len(out) - step] = reduce(out[:len(out) - step], out[step:])
        done += step
    return out


def anchors(piece: Piece, how: Repeats) -> tuple[np.ndarray, ...]:
    """The anchors of a piece: head hash, hash of the surroundings, text, and
    start and end of the surroundings within the text."""
    n, reach = piece.size, how.length - how.head
    if n < how.length:
        return tuple(np.zeros(0, np.uint64) for _ in range(5))
    text_end = np.repeat(piece.bounds[1:].astype(np.int32), np.diff(piece.bounds))
    left = text_end - np.arange(n, dtype=np.int32)
    most = np.iinfo(np.uint32).max
    rank = np.clip(string_ranks(piece.data[:n], how.head), 1, most - 1)  # 0 and the largest mark places without a string
    rank[left < how.head] = most
    least = _reduce_ahead(rank, reach + 1, np.minimum)
    least[left < how.length] = 0
    largest = _reduce_ahead(least[::-1], reach + 1, np.maximum)[::-1]
    at = np.flatnonzero(largest == rank)
    text = np.searchsorted(piece.bounds, at, side="right") - 1
    start = np.maximum(at - reach, piece.bounds[text])
    end = np.minimum(at + how.length, text_end[at])
    head = span_hashes(piece.data, at, np.full(len(at), how.head))
    around = span_hashes(piece.data, start, end - start) ^ mix((at - start).astype(np.uint64))
    return head, around, text, start - piece.bounds[text], end - piece.bounds[text]


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's rows differ from the row before in any column."""
    changed = np.zeros(len(columns[0]), dtype=bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def _complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no value of the first column is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0)
        last = keys.to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(last, last[-1]))
        if cut or (held and held[-1].column(0)[-1] != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _find_anchors(how: Repeats, turn: int):
    """Step 1 in a task: anchors of one pass, copies within a batch settled at once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            found = []
            for piece in pieces(batch.column(1)):
                head, around, text, start, end = anchors(piece, how)
                mine = (head >> np.uint64(32)) % np.uint64(how.passes) == turn if len(head) else slice(None)
                found.append([column[mine] for column in (head, around, ids[piece.first + text], start, end)])
            head, around, doc, start, end = (np.concatenate(column) for column in zip(*found))
            order = np.lexsort((doc, around, head))
            head, around, doc, start, end = (c[order] for c in (head, around, doc, start, end))
            first = _firsts(head, around)
            copied = doc != doc[first][np.cumsum(first) - 1] if len(doc) else first
            # Settled copies travel under a key of their own and have no surroundings.
            key = np.where(copied, mix(doc.astype(np.uint64) * MIX_A), head).view(np.int64)
            for a in range(0, len(key), 100_000):
                part = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[part]), pa.array(around[part].view(np.int64), mask=copied[part]),
                     pa.array(doc[part]), pa.array(start[part].astype(np.int32)),
                     pa.array(end[part].astype(np.int32))], names=["head", "around", "id", "start", "end"])
    return run


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Step 2: per head, repeated surroundings (``members`` 0) and those to compare further."""
    for table in _complete_groups(batches):
        settled = table.column(1).combine_chunks().is_null().to_numpy(zero_copy_only=False)
        around = table.column(1).fill_null(0).to_numpy()
        head, doc, start, end = (table.column(k).to_numpy() for k in (0, 2, 3, 4))
        members = np.zeros(len(head), dtype=np.int64)
        gone = settled.copy()
        live = np.flatnonzero(~settled)
        if len(live):
            h, a, d = head[live], around[live], doc[live]
            of_head, of_both = _firsts(h), _firsts(h, a)
            at = np.flatnonzero(of_head)
            group = np.cumsum(of_head) - 1
            shared = np.minimum.reduceat(d, at) != np.maximum.reduceat(d, at)
            kinds = np.add.reduceat(of_both.astype(np.int64), at)
            repeated = d != d[of_both][np.cumsum(of_both) - 1]
            gone[live] = repeated
            differing = ~repeated & shared[group] & (kinds[group] > 1)
            members[live] = np.where(differing, np.add.reduceat(differing.astype(np.int64), at)[group], 0)
        keep = gone | (members > 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[keep]) for c in (doc, start, end, head, members)],
            names=["id", "start", "end", "head", "members"])


def merge_spans(start: np.ndarray, end: np.ndarray) -> list[dict]:
    """Join spans that overlap or touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order]) if len(end) else end
    new = np.append(True, start[1:] > end[:-1])[:len(start)]
    last = np.append(new[1:], True)[:len(start)]
    return [{"start": int(a), "end": int(b)} for a, b in zip(start[new], end[last])]


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, its repeated spans joined, and the surroundings still to compare."""
    for batch in batches:
        lists = batch.column(1)
        values, bounds = lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        start, end, members = (values.field(k).to_numpy() for k in ("start", "end", "members"))
        spans, asked = [], []
        for a, b in zip(bounds[:-1], bounds[1:]):
            open_ = members[a:b] > 0
            spans.append(merge_spans(start[a:b][~open_], end[a:b][~open_]))
            asked.append(values.take(pa.array(a + np.flatnonzero(open_))).to_pylist())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, _SPANS), pa.array(asked, pa.list_(values.type))],
            names=["id", "spans", "asked"])


def _windows(how: Repeats, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows within some texts: the text, the place in it and the hash."""
    (piece,) = pieces(texts, piece_bytes=1 << 60)
    row = np.repeat(np.arange(piece.n), np.diff(piece.bounds))
    data = np.concatenate([piece.data, np.zeros(how.length, np.uint8)])
    at = np.flatnonzero(piece.bounds[row + 1] - np.arange(piece.size) >= how.length)
    row = row[at]
    return row, at - piece.bounds[row], string_hashes(data, piece.size, how.length)[at]


def _later_copies(window: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which windows a document with a smaller id has too."""
    order = np.lexsort((doc, window))
    first = _firsts(window[order])
    later = np.zeros(len(window), dtype=bool)
    later[order] = doc[order] != doc[order][first][np.cumsum(first) - 1] if len(window) else first
    return later


def _joined(how: Repeats, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows at consecutive places of a text as spans: text, start and end."""
    begins = np.append(True, (place[1:] != place[:-1] + 1) | (row[1:] != row[:-1]))[:len(row)]
    ends = np.append(begins[1:], True)[:len(row)]
    return row[begins], place[begins], place[ends] + how.length


def _compare_windows(how: Repeats):
    """Step 3: of the texts around one head, the windows that a smaller id has too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _complete_groups(batches):
            head, doc, start = (table.column(k).to_numpy() for k in range(3))
            row, place, window = _windows(how, table.column(3))
            gone = _later_copies(mix(window ^ head[row].view(np.uint64) * MIX_A), doc[row])
            row, begin, end = _joined(how, row[gone], place[gone])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array((begin + start[row]).astype(np.int32)),
                 pa.array((end + start[row]).astype(np.int32))], names=["id", "start", "end"])
    return run


def _deal_windows(how: Repeats, at_once: int = 20_000):
    """Step 3 for anchors with many surroundings: their windows by hash, copies
    among ``at_once`` surroundings settled at once."""
    def deal(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        doc, start = table.column(1).to_numpy(), table.column(2).to_numpy()
        row, place, window = _windows(how, table.column(3))
        gone = _later_copies(window, doc[row])
        settled, begin, end = _joined(how, row[gone], place[gone])
        row, place, window = row[~gone], place[~gone], window[~gone]
        # Settled spans are spread by document.
        for key, row, begin, end, open_ in (
                (mix(doc[settled].astype(np.uint64) * MIX_A), settled, begin, end, False),
                (window, row, place, place + how.length, True)):
            for a in range(0, len(key), 100_000):
                part = slice(a, a + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[part].view(np.int64)), pa.array(doc[row[part]]),
                     pa.array((begin[part] + start[row[part]]).astype(np.int32)),
                     pa.array((end[part] + start[row[part]]).astype(np.int32)),
                     pa.array(np.full(len(key[part]), open_))], names=["window", "id", "start", "end", "open"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in _cut_surroundings(batches):
            held.append(batch)
            if sum(map(len, held)) >= at_once:
                yield from deal(held)
                held = []
        if sum(map(len, held)):
            yield from deal(held)
    return run


def _settle_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows sorted by hash and id, those that a smaller id has too, and all settled spans."""
    last, smallest = None, None
    for batch in batches:
        open_ = batch.column(4).to_numpy(zero_copy_only=False)
        window, doc = (batch.column(k).to_numpy()[open_] for k in (0, 1))
        gone = ~open_
        if len(window):
            first = _firsts(window)
            least = doc[first]
            if last == window[0]:
                least[0] = smallest
            gone[open_] = doc != least[np.cumsum(first) - 1]
            last, smallest = window[-1], least[-1]
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(gone)) for k in (1, 2, 3)],
                                         names=["id", "start", "end"])


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the surroundings that are asked for, one row each."""
    for batch in batches:
        for piece in pieces(batch.column(1)):
            asked = batch.column(2).slice(piece.first, piece.n)
            values = asked.flatten()
            text = np.repeat(np.arange(piece.n), asked.value_lengths().to_numpy())
            start, end, head = (values.field(k).to_numpy() for k in ("start", "end", "head"))
            begin = piece.bounds[text]
            raw = piece.data.tobytes()
            cut = [raw[a:b] for a, b in zip((begin + start).tolist(), (begin + end).tolist())]
            ids = batch.column(0).to_numpy(zero_copy_only=False)[piece.first + text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(head), pa.array(ids), pa.array(start), pa.array(cut, pa.binary())],
                names=["head", "id", "start", "text"])


def repeated_spans(docs: DataFrame, how: Repeats = Repeats()) -> DataFrame:
    """Per document (``id`` bigint, ``text``) the spans of bytes to remove: ``id``, ``spans``.

    Documents with nothing to remove are left out.
    """
    ship_package(docs.sparkSession)
    found = None
    for turn in range(how.passes):
        rows = docs.mapInArrow(_find_anchors(how, turn), "head bigint, around bigint, id bigint, start int, end int")
        settled = (rows.repartition("head").sortWithinPartitions("head", "around", "id")
                   .mapInArrow(_settle, "id bigint, start int, end int, head bigint, members bigint"))
        per_doc = settled.groupBy("id").agg(F.collect_list(F.struct("start", "end", "head", "members")).alias("found"))
        per_doc = stored(per_doc.mapInArrow(_gather, f"id bigint, spans {_SPAN_LIST}, asked {_ASKED}"))
        found = per_doc if found is None else found.unionByName(per_doc)

    def texts_asked(which: Callable) -> DataFrame:
        asked = found.select("id", F.filter("asked", which).alias("asked")).filter(F.size("asked") > 0)
        key = F.xxhash64("id")
        texts = maybe_in(docs, key, key_filter(asked, key), "__in").filter("__in").select("id", "text")
        return texts.join(asked, "id").select("id", "text", "asked")

    ends = (texts_asked(lambda a: a["members"] <= how.members)
            .mapInArrow(_cut_surroundings, "head bigint, id bigint, start int, text binary")
            .repartition("head").sortWithinPartitions("head")
            .mapInArrow(_compare_windows(how), "id bigint, start int, end int"))
    if not found.filter(F.exists("asked", lambda a: a["members"] > how.members)).isEmpty():
        ends = ends.unionByName(
            texts_asked(lambda a: a["members"] > how.members)
            .mapInArrow(_deal_windows(how), "window bigint, id bigint, start int, end int, open boolean")
            .repartition("window").sortWithinPartitions("window", "id")
            .mapInArrow(_settle_windows, "id bigint, start int, end int"))
    spans = found.select("id", F.explode("spans").alias("span")).select("id", "span.*").unionByName(ends)
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   how: Repeats = Repeats()) -> DataFrame:
    """Remove every byte covered by a string that also starts in a document with a smaller id.

    Returns ``id_col``, ``n_bytes``, ``removed`` (the spans taken out, in bytes,
    neither overlapping nor touching) and ``kept`` (the remaining bytes; a cut
    can fall inside a character, so they are binary).  Strings are judged on the
    input, and those repeated only within a document stay.  Ids are integers.
    Null texts are empty.  Rows without an id neither lose anything nor take
    anything from others.  Rows that repeat an id are one document: they get the
    same cuts, which only makes sense if their texts are equal too.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    spans = stored(repeated_spans(rows.filter(F.col("id").isNotNull()), how))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch.column(1)):
                removed, kept = [], []
                for text, spans in enumerate(batch.column(2).slice(piece.first, piece.n)):
                    data = piece.data[piece.bounds[text]:piece.bounds[text + 1]]
                    merged = []
                    if spans.is_valid:
                        own = spans.values
                        merged = merge_spans(own.field("start").to_numpy(), own.field("end").to_numpy())
                    if merged:
                        stay = np.ones(len(data), dtype=bool)
                        for span in merged:
                            stay[span["start"]:span["end"]] = False
                        data = data[stay]
                    removed.append(merged)
                    kept.append(data.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.n), pa.array(np.diff(piece.bounds)),
                     pa.array(removed, _SPANS), pa.array(kept, pa.binary())],
                    names=["id", "n_bytes", "removed", "kept"])

    key = F.xxhash64("id")
    marked = maybe_in(rows, key, key_filter(spans, key), "__in")
    touched = marked.filter("__in").select("id", "text").join(spans, "id", "left")
    untouched = marked.filter("not __in").select("id", "text", F.lit(None).cast(_SPAN_LIST).alias("spans"))
    return touched.unionByName(untouched).mapInArrow(
        cut, f"id bigint, n_bytes bigint, removed {_SPAN_LIST}, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    cut = remove_repeats(docs)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
