"""Benchmark decontamination with a generalised suffix automaton.

All test items, normalised to lower-case words, go into one automaton that
knows every run of words of every item.  A training text is streamed through
it while the length of the longest match that ends at the current word is
tracked; wherever it reaches the window length, those words are contaminated.

Most words of a corpus never get near a match.  A run of words can only occur
in an item if each pair of neighbours does, so pairs are looked up first, for
all texts of a batch at once, and only runs of known pairs that are long enough
are walked through the automaton.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.automaton import SuffixAutomaton
from riverbend.llm.packed import LETTER_OR_DIGIT, Piece, Words, id_and, pieces, slices, small_batches, words
from riverbend.llm.stored import stored
from riverbend.session import ship_package

WINDOW_WORDS = 10
#: Items are put into automata of at most about this many characters.
AUTOMATON_CHARS = 2_000_000
MAX_COVERAGE = 0.5

_FOUND = "array<struct<start: bigint, end: bigint, words: bigint>>"
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64())]))


class ItemMatcher:
    """Finds windows of test items in texts.

    A window is ``window`` consecutive words of an item; an item with fewer
    words, but not none, is one window.
    """

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int = WINDOW_WORDS) -> None:
        self.window = window
        self.automaton = SuffixAutomaton()
        found = [w for piece in pieces(pa.array([text for _, text in items], pa.string()))
                 for w in self._split(words(piece, LETTER_OR_DIGIT))]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        coded = [np.searchsorted(self.known, hashes).tolist() for hashes in found]
        pairs = {a * len(self.known) + b for text in coded for a, b in zip(text, text[1:])}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.shortest = min([window, *(len(text) for text in coded if text)])
        for text in coded:
            self.automaton.add(text)
        #: Per state and window length, the items with that window.
        self.items: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for (name, _), text in zip(items, coded):
            size = min(window, len(text))
            state = 0
            for i, word in enumerate(text):
                state = self.automaton.edges[state][word]
                if i + 1 >= size:
                    self.items[self._shorten(state, size)][size].add(name)

    @staticmethod
    def _split(found: Words) -> list[np.ndarray]:
        return [found.hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:])]

    def _shorten(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of what led to ``state``."""
        while self.automaton.longest[self.automaton.link[state]] >= length:
            state = self.automaton.link[state]
        return state

    def runs(self, found: Words) -> list[tuple[int, int]]:
        """First and last plus one of each run of words that may hold a window."""
        if not len(self.known) or not len(found.hashes):
            return []
        code = np.minimum(np.searchsorted(self.known, found.hashes), len(self.known) - 1)
        here = self.known[code] == found.hashes
        both = np.flatnonzero(here[:-1] & here[1:])
        if len(self.pairs):
            pair = code[both].astype(np.int64) * len(self.known) + code[both + 1]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            both = both[self.pairs[at] == pair]
        else:
            both = both[:0]
        joined = np.zeros(len(code) + 1, dtype=bool)
        joined[both + 1] = True
        joined[found.bounds[:-1]] = False
        first = np.flatnonzero(~joined[:-1] & here)
        gaps = np.flatnonzero(~joined)
        last = gaps[np.searchsorted(gaps, first, side="right")]
        long_enough = last - first >= self.shortest
        self.code = code
        return list(zip(first[long_enough].tolist(), last[long_enough].tolist()))

    def match(self, found: Words) -> tuple[np.ndarray, list[tuple[int, set[str]]]]:
        """Whether each word is inside a window, and per window found its first word and items."""
        hit = np.zeros(len(found.hashes), dtype=bool)
        seen = []
        edges, longest, link = self.automaton.edges, self.automaton.longest, self.automaton.link
        for first, last in self.runs(found):
            state = length = 0
            for i, word in enumerate(self.code[first:last].tolist(), start=first):
                while state and word not in edges[state]:
                    state = link[state]
                    length = longest[state]
                if word in edges[state]:
                    state, length = edges[state][word], length + 1
                at = state
                while at > 0:
                    for size, names in self.items[at].items() if at in self.items else ():
                        if size <= length:
                            hit[i + 1 - size:i + 1] = True
                            seen.append((i, names))
                    at = link[at]
        return hit, seen


def _spans(hit: np.ndarray, found: Words, piece: Piece) -> list[list[dict]]:
    """Per text the stretches of hit words, in bytes from its start."""
    spans: list[list[dict]] = [[] for _ in range(piece.n)]
    if hit.any():
        edge = np.zeros(len(hit) + 1, dtype=bool)
        edge[found.bounds] = True
        first = np.flatnonzero(hit & (edge[:-1] | ~np.append(False, hit[:-1])))
        last = np.flatnonzero(hit & (edge[1:] | ~np.append(hit[1:], False)))
        owner = np.searchsorted(found.bounds, first, side="right") - 1
        for text, a, b in zip(owner.tolist(), first.tolist(), last.tolist()):
            start = int(piece.bounds[text])
            spans[text].append({"start": int(found.starts[a]) - start, "words": b + 1 - a,
                                "end": int(found.starts[b] + found.lengths[b]) - start})
    return spans


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about ``AUTOMATON_CHARS``, each fetched when it is needed."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).dropna()
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // AUTOMATON_CHARS)
    for block in range(n_blocks):
        own = rows.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block)
        yield sorted((r["id"], r["text"]) for r in own.collect())


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, keep_text: bool = False) -> DataFrame:
    """Find where texts repeat windows of test items.

    Returns per row of ``docs``: ``id_col``, ``n_words``, ``spans`` (stretches
    of contaminated words: ``start`` and ``end`` in UTF-8 bytes and ``words``),
    ``items`` (distinct ids of the items found, as strings) and, if
    ``keep_text``, the text.  Null texts have no words.  Items without id or
    text are ignored.  Large benchmarks are split into several automata.  What
    one of them finds is stored before the next is built, so a task, the driver
    and the plan hold one at a time, however large the benchmark is.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"),
                       F.array().cast(_FOUND).alias("spans"), F.array().cast("array<string>").alias("items"))
    schema = id_and(rows.schema["id"], f"text string, n_words bigint, spans {_FOUND}, items array<string>")
    blocks = item_blocks(items, item_id_col, item_text_col)
    rows = rows.mapInArrow(_finder(next(blocks, []), window), schema)
    for block in blocks:
        rows = stored(rows).mapInArrow(_finder(block, window), schema)
    return rows.withColumnRenamed("id", id_col).drop(*([] if keep_text else ["text"]))


def _finder(block: list[tuple[str, str]], window: int):
    """The step that adds what one block of items finds to what earlier ones found."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemMatcher(block, window)
        for batch in slices(batches):
            for piece in pieces(batch.column(1)):
                part = batch.slice(piece.first, piece.n)
                found = words(piece, LETTER_OR_DIGIT)
                hit, seen = matcher.match(found)
                names = [set(earlier.as_py()) for earlier in part.column(4)]
                for i, own in seen:
                    names[int(np.searchsorted(found.bounds, i, side="right")) - 1] |= own
                for text, earlier in enumerate(part.column(3)):
                    for span in earlier.as_py():
                        start = piece.bounds[text] + span["start"]
                        first = int(np.searchsorted(found.starts, start))
                        hit[first:first + span["words"]] = True
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(found.bounds)),
                     pa.array(_spans(hit, found, piece), _SPANS),
                     pa.array([sorted(n) for n in names], pa.list_(pa.string()))],
                    names=["id", "text", "n_words", "spans", "items"])
    return run


def remove_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         window: int = WINDOW_WORDS, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Cut contaminated stretches out of texts: ``id_col``, ``text``, ``coverage``.

    Every stretch as long as a window or a whole short item goes.  When more
    than ``max_coverage`` of a text's words are contaminated, the rest is of no
    use either and the text becomes null.  Other null texts stay null.
    ``id_col`` can hold whole rows as structs.
    """
    found = find_contamination(docs, items, id_col, text_col, window=window, keep_text=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts: list[str | None] = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                text, spans = text.as_py(), spans.as_py()
                if text is not None and spans:
                    data, at, rest = text.encode(), 0, []
                    for span in spans:
                        rest.append(data[at:span["start"]])
                        at = span["end"]
                    text = b"".join([*rest, data[at:]]).decode()
                texts.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), batch.column(3)],
                                             names=["id", "text", "coverage"])

    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    coverage = hit / F.greatest("n_words", F.lit(1))
    kept = F.when(coverage <= max_coverage, F.col("text"))
    rows = found.select(F.col(id_col).alias("id"), kept.alias("text"), "spans", coverage.alias("coverage"))
    return (rows.mapInArrow(cut, id_and(rows.schema["id"], "text string, coverage double"))
            .withColumnRenamed("id", id_col).withColumnRenamed("text", text_col))


def contaminated_documents(spark, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
