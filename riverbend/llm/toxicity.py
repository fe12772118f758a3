"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, one on toxic
text.  Every window of a few words is compressed with both.  A window that
grows shorter with the toxic dictionary contains strings that toxic texts
share; the proportion of such windows in a document, against a threshold
calibrated on texts that neither dictionary has seen, makes the score.

A few details make this work on windows as short as 24 bytes:

* The toxic dictionary is the ordinary one with toxic strings before it, so
  ordinary wording costs the same under both and only toxic strings make a
  difference.
* Toxic strings are those that toxic texts use many times as often as ordinary
  ones, chosen so that each toxic text is covered several times.
* The ordinary dictionary holds frequent words, and those parts of the toxic
  strings that ordinary texts share.  A window with such a part alone gains nothing.
* Each window starts with a marker that both dictionaries end with, so the
  compressor always has one long match and short windows aren't stored raw.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.labelled import labelled_sample
from riverbend.llm.packed import (FOLD_ASCII, LETTER_OR_DIGIT, Piece, byte_class, id_and, pieces, slices,
                                  small_batches, span_hashes)
from riverbend.session import ship_package

SAMPLE_TEXTS = 1600
SAMPLE_CHARS = 8_000
WINDOW_BYTES = 24
MARKER = b"\n\t\r\t\t\n\r\r\t\n\n\t\n\r\n\t"
CUT = 0.7

_WORD = re.compile(rb"[a-z\x80-\xff]+")
_LETTER = byte_class(lambda b: 0x61 <= b <= 0x7A or b >= 0x80)
_GRAM = 5
_BETWEEN = b"\n"


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and thresholds: a window counts when the toxic dictionary
    saves ``gain`` bytes, and a text is toxic when the proportion of such
    windows reaches ``share``."""

    ordinary: bytes
    toxic: bytes
    gain: int
    share: float


def _normalise(texts: pa.Array) -> Iterator[Piece]:
    """Lower-case, with everything between words turned into spaces, two for each byte.

    So two neighbouring words have a space each, and a word matches a string whole
    with the spaces around it, whatever stands beside it.
    """
    for piece in pieces(pc.utf8_lower(texts.cast(pa.large_string()))):
        data = FOLD_ASCII[piece.data]
        data = np.where(LETTER_OR_DIGIT[data], data, np.uint8(32))
        twice = 1 + (data == 32)
        piece.bounds = np.concatenate([[0], np.cumsum(twice)])[piece.bounds]
        piece.data = np.repeat(data, twice)
        yield piece


def _letters(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in lower case, spaces for all but letters, and where each text begins."""
    parts = [b" " + text.lower().encode() + b" " for text in texts]
    data = np.frombuffer(b"".join(parts) + b" " * 8, dtype=np.uint8)
    return np.where(_LETTER[data], data, np.uint8(32)), np.cumsum([0] + [len(part) for part in parts])[:-1]


def _strings(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``length`` bytes stand within words, word ends included, and their hashes."""
    n = max(len(data) - 7 - length, 0)
    gaps = np.concatenate([[0], np.cumsum(data == 32)])
    at = np.flatnonzero(gaps[length - 1:length - 1 + n] == gaps[1:1 + n])
    parts = [at[a:a + 1_000_000] for a in range(0, len(at), 1_000_000)]
    hashes = [span_hashes(data, part, np.full(len(part), length)) for part in parts]
    return at, np.concatenate([np.zeros(0, np.uint64), *hashes])


def _n_words(data: np.ndarray) -> int:
    return max(1, np.count_nonzero((data[:-1] == 32) & (data[1:] != 32)))


def _common_strings(toxic: Sequence[str], ordinary: Sequence[str], least: int, ratio: float,
                    longest: int = 12) -> dict[bytes, tuple[float, np.ndarray]]:
    """Strings ``ratio`` times as common among the words of toxic texts as among those of ordinary ones.

    For each, how many times as common it is and the toxic texts that hold it, ``least`` or more.
    """
    (data, begins), (other, _) = _letters(toxic), _letters(ordinary)
    n_words, n_other = _n_words(data), _n_words(other)
    found = {}
    for length in range(_GRAM, longest + 1):
        at, hashes = _strings(data, length)
        values, often = np.unique(hashes, return_counts=True)
        values, often = values[often >= least], often[often >= least]
        if not len(values):
            continue
        hashes_there = _strings(other, length)[1]
        place = np.minimum(np.searchsorted(values, hashes_there), len(values) - 1)
        there = np.bincount(place[values[place] == hashes_there], minlength=len(values))
        times = often / (there + 0.5) * n_other / n_words
        values, times = values[times >= ratio], times[times >= ratio]
        if not len(values):
            continue
        place = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
        telling = values[place] == hashes
        at, place = at[telling], place[telling]
        order = np.argsort(place, kind="stable")
        for k, own in enumerate(np.split(at[order], np.cumsum(np.bincount(place, minlength=len(values)))[:-1])):
            texts = np.unique(np.searchsorted(begins, own, side="right") - 1)
            if len(texts) >= least:
                found[data[own[0]:own[0] + length].tobytes()] = float(times[k]), texts
    return found


def telling_strings(toxic: Sequence[str], ordinary: Sequence[str], cover: int = 5,
                    ratios: Sequence[float] = (12.0, 4.0)) -> list[bytes]:
    """Strings that occur much more often in toxic than in ordinary texts.

    Occurrences per word count, not texts: what toxic texts say again and again
    may well be found once in many ordinary ones.  The first of ``ratios`` is
    how many times as common a string must be; texts that hold no such string
    get another chance with the next one.  Strings are picked one by one, the
    one that helps most texts first, until each toxic text holds ``cover`` of
    them or no string helps enough texts.
    """
    least = max(3, len(toxic) // 120)
    common = _common_strings(toxic, ordinary, least, min(ratios))
    missing = np.full(len(toxic), cover)
    chosen: list[bytes] = []
    for ratio in ratios:
        waiting = missing == cover
        members = {s: texts[waiting[texts]] for s, (times, texts) in common.items() if times >= ratio}
        members = {s: texts for s, texts in members.items() if len(texts) >= least}
        while members:
            helped = {s: int((missing[texts] > 0).sum()) for s, texts in members.items()}
            best = max(members, key=lambda s: (helped[s] * math.sqrt(len(s)), s))
            if helped[best] < least:
                break
            chosen.append(best)
            missing[members[best]] -= 1
            members = {s: t for s, t in members.items()
                       if helped[s] >= least and s not in best and best not in s}
    return chosen


def shared_parts(strings: Sequence[bytes], toxic: Sequence[str], ordinary: Sequence[str],
                 ratio: float = 12.0) -> list[bytes]:
    """Parts of ``strings`` that stand in ordinary texts too, less than ``ratio`` times as rarely as in toxic ones."""
    data, other = _letters(toxic)[0], _letters(ordinary)[0]
    times = _n_words(other) / _n_words(data)
    shared: list[bytes] = []
    for length in range(max(map(len, strings), default=0) - 1, _GRAM - 1, -1):
        parts = {s[i:i + length] for s in strings if len(s) > length for i in range(len(s) - length + 1)}
        parts = sorted(part for part in parts.difference(strings) if not any(part in longer for longer in shared))
        if not parts:
            continue
        packed = np.frombuffer(b"".join(parts) + bytes(8), dtype=np.uint8)
        hashes = span_hashes(packed, np.arange(len(parts)) * length, np.full(len(parts), length))
        order = np.argsort(hashes)
        often = []
        for text in (data, other):
            found = _strings(text, length)[1]
            place = np.minimum(np.searchsorted(hashes[order], found), len(parts) - 1)
            often.append(np.bincount(place[hashes[order][place] == found], minlength=len(parts)))
        shared += [parts[k] for k, here, there in zip(order, *often) if here * times < ratio * there]
    return shared


def train_dictionaries(toxic: Sequence[str], ordinary: Sequence[str], common: int = 300) -> tuple[bytes, bytes]:
    """The ordinary and the toxic dictionary."""
    words = Counter(w for text in ordinary for w in set(_WORD.findall(text.lower().encode())))
    strings = telling_strings(toxic, ordinary)
    frequent = [w for w, _ in sorted(words.items(), key=lambda item: (item[1], item[0]))[-common:]
                if not any(s in b" " + w + b" " for s in strings)]
    base = _BETWEEN.join([*shared_parts(strings, toxic, ordinary), b" " + b" ".join(frequent) + b" "]) + MARKER
    return base, b"".join(s + _BETWEEN for s in reversed(strings)) + base


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=14, hash_log=12, chain_log=13, search_log=5, min_match=_GRAM, target_length=16,
        strategy=zstandard.STRATEGY_LAZY, write_content_size=0, write_checksum=0, write_dict_id=0,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class WindowGains:
    """Bytes that the toxic dictionary saves, window by window."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.compressors = _compressor(ordinary), _compressor(toxic)

    def of(self, piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows per text; the text and the gain of each window."""
        per_text = -(-np.diff(piece.bounds) // WINDOW_BYTES)
        owner = np.repeat(np.arange(piece.n), per_text)
        if not len(owner):
            return per_text, owner, np.zeros(0, dtype=np.int64)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
        begin = piece.bounds[owner] + nth * WINDOW_BYTES
        gaps = np.append(np.flatnonzero(piece.data[:piece.size] == 32), piece.size)
        starts = np.where(nth == 0, begin, np.minimum(gaps[np.searchsorted(gaps, begin)], piece.bounds[owner + 1]))
        lengths = np.append(starts[1:], piece.size) - starts
        marker = np.frombuffer(MARKER, np.uint8)
        width = len(marker)
        out_starts = starts + width * np.arange(len(owner))
        packed = np.empty(piece.size + width * len(owner), dtype=np.uint8)
        packed[(out_starts[:, None] + np.arange(width)).ravel()] = np.tile(marker, len(owner))
        packed[np.arange(piece.size) + width * np.repeat(np.arange(1, len(owner) + 1), lengths)] = piece.data[:piece.size]
        segments = np.stack([out_starts, lengths + width], axis=1).astype(np.uint64)
        windows = zstandard.BufferWithSegments(packed.tobytes(), segments.tobytes())
        sizes = []
        for compressor in self.compressors:
            done = compressor.multi_compress_to_buffer(windows, threads=0)
            sizes.append(np.fromiter((len(done[i]) for i in range(len(owner))), np.int64, len(owner)))
        return per_text, owner, sizes[0] - sizes[1]


def gaining_shares(texts: pa.Array, gains: WindowGains, levels: Sequence[int]) -> np.ndarray:
    """Per text, the proportion of windows that gain at least each of ``levels`` bytes."""
    parts = [np.zeros((0, len(levels)))]
    for piece in _normalise(texts):
        n_windows, owner, gain = gains.of(piece)
        counts = [np.bincount(owner[gain >= level], minlength=piece.n) for level in levels]
        parts.append(np.stack(counts, axis=1) / np.maximum(n_windows, 1)[:, None])
    return np.concatenate(parts)


def fit_toxicity(toxic: Sequence[str], ordinary: Sequence[str]) -> ToxicityModel:
    """Train the dictionaries on all texts; thresholds come from texts they haven't seen.

    For the thresholds, each half of the texts is compressed with dictionaries
    trained on the other half.  They maximise hits minus twice the false
    alarms.  Without toxic examples the model calls nothing toxic.
    """
    levels = (1, 2, 3, 4, 5)
    found: list[list[np.ndarray]] = [[], []]
    for half in (0, 1):
        gains = WindowGains(*train_dictionaries(toxic[half::2], ordinary[half::2]))
        for label, part in enumerate((ordinary[1 - half::2], toxic[1 - half::2])):
            found[label].append(gaining_shares(pa.array(part, pa.string()), gains, levels))
    alarms, hits = (np.concatenate(shares) for shares in found)
    best = (0.0, levels[-1], 1.0)
    for k, level in enumerate(levels):
        for share in np.unique(hits[:, k][hits[:, k] > 0]):
            value = (hits[:, k] >= share).mean() - 2 * ((alarms[:, k] >= share).mean() if len(alarms) else 0.0)
            below = alarms[:, k][alarms[:, k] < share].max(initial=0.0)
            best = max(best, (round(float(value), 9), level, float(share + below) / 2))
    return ToxicityModel(*train_dictionaries(toxic, ordinary), best[1], best[2])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Score whole texts: ``id_col``, ``score`` from 0 to 1 and ``predicted`` 0 or 1.

    The score rises with the proportion of gaining windows and is 0.7 at the
    calibrated threshold, from where on ``predicted`` is 1.  Null and empty
    texts score 0.  Rows come back one for one, repeated or null ids included.
    """
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = WindowGains(model.ordinary, model.toxic)
        for batch in slices(batches):
            share = gaining_shares(batch.column(1), gains, (model.gain,))[:, 0]
            value = share / (share + model.share * (1 - CUT) / CUT)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(value), pa.array((share >= model.share).astype(np.int32))],
                names=["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(score, id_and(rows.schema["id"], "score double, predicted int"))
    return (out.withColumn("score", F.when(F.col("predicted") == 1, F.greatest("score", F.lit(CUT)))
                           .otherwise(F.least("score", F.lit(CUT - 1e-9))))
            .withColumnRenamed("id", id_col))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text the model calls toxic; null texts stay."""
    ship_package(docs.sparkSession)
    small_batches(docs.sparkSession)
    column = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = WindowGains(model.ordinary, model.toxic)
        for batch in slices(batches):
            share = gaining_shares(batch.column(column), gains, (model.gain,))[:, 0]
            yield batch.filter(pa.array(share < model.share))

    return docs.mapInArrow(keep, docs.schema)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on a bounded sample of ``docs`` that ``labels`` marks toxic or not."""
    ordinary, toxic = labelled_sample(docs, labels, "toxic", SAMPLE_TEXTS, SAMPLE_CHARS)
    return fit_toxicity(toxic, ordinary)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labelled ones.

    A third, chosen by a checksum of the id, is held out of the learning so
    that accuracy can be measured on it.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
