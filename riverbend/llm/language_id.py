"""Language identification by cross-parsing.

A text in some language is made of pieces that other texts of that language
also contain.  For each language a suffix automaton of a bounded sample of
labelled text recognises every substring of the sample.  A new text is cut
greedily into the longest phrases that the automaton knows; the fewer phrases
per symbol, the closer the text is to that language.  The language needing the
fewest phrases wins.

Texts are reduced to lower-case letters with single separators, so digits,
punctuation and layout don't matter.  They are parsed in stretches of a fixed
number of symbols side by side, which makes the walk through the automaton a
few array operations per symbol position for thousands of stretches at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbend.llm.automaton import SuffixAutomaton
from riverbend.llm.labelled import stretches
from riverbend.llm.packed import Piece, id_and, pieces, slices
from riverbend.session import ship_package

SAMPLE_TEXTS = 150
SAMPLE_CHARS = 40_000
STRETCH = 256
UNKNOWN = "und"


def language_samples(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     lang_col: str = "lang", texts: int = SAMPLE_TEXTS,
                     chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """Text to learn each language from, the most frequent language first.

    Takes the ``texts`` documents per language with the smallest id hash and
    keeps at most ``chars`` characters of their joined text, so the sample has
    the same bound for any input.  Long texts give stretches from all over them.  Rows without text or language are ignored.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                           F.xxhash64(F.col(id_col)).alias("pick"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    order = Window.partitionBy("lang").orderBy("pick", "text")
    share = max(1, 4 * chars // texts)
    taken = (rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= texts)
             .select("lang", "rank", stretches("text", share).alias("text")).orderBy("lang", "rank").collect())
    joined: dict[str, str] = {}
    for row in taken:
        joined[row["lang"]] = (joined.get(row["lang"], "") + " " + row["text"])[:chars]
    return sorted(joined.items(), key=lambda item: (-sizes[item[0]], item[0]))


def letters_only(texts: pa.Array) -> Iterator[tuple[Piece, np.ndarray, np.ndarray]]:
    """Per piece of a batch: its symbols and each text's first symbol.

    Symbols are bytes of lower-case letters; everything between letters is one 0.
    """
    for piece in pieces(pc.utf8_lower(texts.cast(pa.large_string()))):
        data = piece.data[:piece.size]
        symbols = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 0)
        keep = symbols > 0
        keep[1:] |= symbols[:-1] > 0
        yield piece, symbols[keep], np.concatenate([[0], np.cumsum(keep)])[piece.bounds]


@lru_cache(maxsize=512)
def phrase_table(sample: str) -> tuple[np.ndarray, np.ndarray]:
    """The automaton of ``sample`` as arrays for stepping many texts at once.

    The first array maps a byte to a column.  In the second, the entry for a
    state and a column is twice the next state, plus one if a new phrase
    starts there because the current one can't be continued.  The last column
    stands for the end of a text and changes nothing.
    """
    symbols = [s for _, part, _ in letters_only(pa.array([sample])) for s in part.tolist()]
    automaton = SuffixAutomaton()
    automaton.add(symbols)
    edges = automaton.edges
    known = sorted(set(symbols))
    column = np.full(256, len(known), dtype=np.int32)
    column[known] = np.arange(len(known))
    step = np.empty((len(edges), len(known) + 2), dtype=np.int32)
    step[:] = [2 * edges[0].get(s, 0) + 1 for s in known] + [1, 0]
    step[:, -1] = 2 * np.arange(len(edges))
    where = [(state, column[s], 2 * to) for state, out in enumerate(edges) if state for s, to in out.items()]
    if where:
        rows, columns, values = np.array(where).T
        step[rows, columns] = values
    return column, step


def count_phrases(symbols: np.ndarray, bounds: np.ndarray, sample: str) -> np.ndarray:
    """How many phrases of ``sample`` each text needs; ``bounds`` are the texts' first symbols."""
    column, step = phrase_table(sample)
    end = step.shape[1] - 1
    n_stretches = -(-np.diff(bounds) // STRETCH)
    owner = np.repeat(np.arange(len(bounds) - 1), n_stretches)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(n_stretches) - n_stretches, n_stretches)
    start = bounds[owner] + nth * STRETCH
    length = np.minimum(bounds[owner + 1] - start, STRETCH)
    coded = np.append(column[symbols], np.full(STRETCH, end, np.int32))
    flat, width = step.reshape(-1), np.int32(step.shape[1])
    state = np.zeros(len(owner), dtype=np.int32)
    phrases = np.zeros(len(owner), dtype=np.int32)
    for k in range(int(length.max(initial=0))):
        reached = flat[state * width + np.where(k < length, coded[start + k], end)]
        phrases += reached & 1
        state = reached >> 1
    return np.bincount(owner, weights=phrases, minlength=len(bounds) - 1)


def identify_languages(docs: DataFrame, samples: list[tuple[str, str]], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict every text's language: ``id_col``, ``lang_pred``, ``score``, ``phrases``.

    ``phrases`` is the number of phrases per letter or separator for the chosen
    language.  ``score`` compares it with the runner-up: 0.5 is a tie, 1 means
    the runner-up needs infinitely more.  A null text, one without letters, and
    any text when there are no samples is ``und`` with score 0.  Ties go to the
    language that comes first in ``samples``.  Rows come back one for one,
    repeated or null ids included.
    """
    ship_package(docs.sparkSession)
    names = np.array([name for name, _ in samples] + [UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, texts, spelled = batch.column(0), batch.column(1), batch.column(2)
            has_letter = spelled.fill_null(False).to_numpy(zero_copy_only=False)
            for piece, symbols, bounds in letters_only(texts):
                rows = slice(piece.first, piece.first + piece.n)
                known = has_letter[rows] & (len(samples) > 0)
                size = np.maximum(np.diff(bounds), 1)
                best = np.full(piece.n, len(samples))
                score, least = np.zeros(piece.n), np.zeros(piece.n)
                if samples:
                    counts = np.stack([count_phrases(symbols, bounds, text) for _, text in samples])
                    best = np.where(known, counts.argmin(axis=0), best)
                    first = np.maximum(counts.min(axis=0), 0.5)
                    second = np.maximum(np.partition(counts, 1, axis=0)[1], 0.5) if len(samples) > 1 else first
                    score = np.where(known, second / (first + second), 0.0)
                    least = np.where(known, counts.min(axis=0) / size, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(piece.first, piece.n), pa.array(names[best], pa.string()), pa.array(score),
                     pa.array(least)], names=["id", "lang_pred", "score", "phrases"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.col(text_col).rlike(r"\p{L}").alias("spelled"))
    out = rows.mapInArrow(predict, id_and(rows.schema["id"], "lang_pred string, score double, phrases double"))
    return out.withColumnRenamed("id", id_col)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents.

    A quarter, chosen by a checksum of the id, is held out of the learning so
    that accuracy can be measured on it.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = language_samples(docs.filter(~held_out))
    found = identify_languages(docs, samples)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
