"""Document quality from a conditional random field over lines.

Bad documents are often bad in stretches: menus, tables cut to pieces, runs of
symbols, shouting.  A linear-chain conditional random field labels each line
good or bad from the line's make-up, that of its neighbours, and how labels
follow each other.  The probability of "good" from the forward-backward pass,
weighted by line length, makes the document's quality.

The field learns from labelled documents whose lines all take the document's
label.  Lines of the same position in many documents are worked on together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.labelled import labelled_sample
from riverbend.llm.packed import NOT_BLANK, Piece, id_and, pieces, slices, words
from riverbend.session import ship_package

SAMPLE_TEXTS = 1600
SAMPLE_CHARS = 8_000
CUT = 0.7

_CLASSES = ("small", "capital", "digit", "blank", "stop", "mark", "bar", "symbol")
_CLASS_OF = np.full(256, _CLASSES.index("small"), dtype=np.uint8)
for _name, _bytes in (("capital", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digit", b"0123456789"),
                      ("blank", bytes(range(33))), ("stop", b".,;:"), ("mark", b"!?'\"()-"), ("bar", b"|\x7f"),
                      ("symbol", b"#$%&*+/<=>@[\\]^_`{}~")):
    _CLASS_OF[list(_bytes)] = _CLASSES.index(_name)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the line features for "good", the score of each pair of
    neighbouring labels (bad 0, good 1), and the mean probability from which on
    a document counts as good."""

    weights: np.ndarray
    pairs: np.ndarray
    threshold: float


@dataclass
class Lines:
    """The lines of a piece: features, byte lengths, and ``bounds`` with text
    ``i`` owning lines ``bounds[i]:bounds[i + 1]``; every text has one at least."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def line_features(piece: Piece) -> Lines:
    """Describe every line by itself and by the lines before and after it."""
    breaks = np.flatnonzero(piece.data[:piece.size] == 10) + 1
    breaks = breaks[~np.isin(breaks, piece.bounds)]
    starts = np.concatenate([piece.bounds[:-1], breaks])
    owner = np.concatenate([np.arange(piece.n), np.searchsorted(piece.bounds, breaks, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    bounds = np.searchsorted(owner, np.arange(piece.n + 1))
    ends = np.append(starts[1:], piece.size)
    ends[bounds[1:] - 1] = piece.bounds[1:]
    size = ends - starts

    classes = _CLASS_OF[piece.data[:piece.size]]
    count = {}
    for k, name in enumerate(_CLASSES):
        running = np.concatenate([[0], np.cumsum(classes == k, dtype=np.int64)])
        count[name] = running[ends] - running[starts]
    found = words(piece, NOT_BLANK)
    same = np.append(found.hashes[1:] == found.hashes[:-1], False)
    running = np.concatenate([[0], np.cumsum(same)])
    word_from, word_to = np.searchsorted(found.starts, starts), np.searchsorted(found.starts, ends)
    n_words = np.maximum(word_to - word_from, 1)
    n, letters = np.maximum(size, 1), np.maximum(count["small"] + count["capital"], 1)
    own = np.stack([
        np.sqrt(count["capital"] / letters), np.sqrt(count["symbol"] / n), np.sqrt(count["mark"] / n),
        np.sqrt(count["bar"] / n), np.sqrt(count["digit"] / n), count["blank"] / n, count["stop"] / n_words,
        count["small"] / n, (running[word_to] - running[word_from]) / n_words, np.log1p(size) / 8,
        np.minimum(n / n_words, 40) / 10, size == 0,
    ], axis=1).astype(np.float64)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]] = 0
    after[bounds[1:] - 1] = 0
    edge = np.zeros((len(own), 2))
    edge[bounds[:-1], 0] = 1
    edge[bounds[1:] - 1, 1] = 1
    return Lines(np.hstack([np.ones((len(own), 1)), own, before, after, edge]), size, bounds)


def marginals(lines: Lines, weights: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once.

    Returns each line's probability of "good" and, summed over texts, the
    expected number of each pair of neighbouring labels.  Texts are taken
    longest first, so that at every position those that still have lines form
    a prefix.
    """
    n_lines = np.diff(lines.bounds)
    order = np.argsort(-n_lines, kind="stable")
    first, n_lines = lines.bounds[:-1][order], n_lines[order]
    longest = int(n_lines.max(initial=0))
    active = np.searchsorted(-n_lines, -np.arange(longest), side="left")
    node = np.zeros((len(lines.features), 2))
    node[:, 1] = lines.features @ weights
    ahead, back = np.zeros_like(node), np.zeros_like(node)
    for t in range(longest):
        at = first[:active[t]] + t
        ahead[at] = node[at]
        if t:
            reach = ahead[at - 1][:, :, None] + pairs
            ahead[at] += np.logaddexp(reach[:, 0], reach[:, 1])
    for t in range(longest - 2, -1, -1):
        at = first[:active[t + 1]] + t
        reach = (back[at + 1] + node[at + 1])[:, None, :] + pairs
        back[at] = np.logaddexp(reach[:, :, 0], reach[:, :, 1])
    both = ahead + back
    good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
    inner = np.ones(len(node), dtype=bool)
    inner[lines.bounds[:-1]] = False
    to = np.flatnonzero(inner)
    joint = ahead[to - 1][:, :, None] + pairs + (node[to] + back[to])[:, None, :]
    total = np.logaddexp(both[to, 0], both[to, 1])
    return good, np.exp(joint - total[:, None, None]).sum(axis=0)


def mean_probability(lines: Lines, good: np.ndarray) -> np.ndarray:
    """Per text, the lines' probabilities weighted by length (plus one, for empty lines)."""
    weight = lines.lengths + 1.0
    return np.add.reduceat(weight * good, lines.bounds[:-1]) / np.add.reduceat(weight, lines.bounds[:-1])


def fit_field(bad: Sequence[str], good: Sequence[str], rounds: int = 300, decay: float = 3e-4,
              pair_decay: float = 0.02) -> tuple[np.ndarray, np.ndarray]:
    """Line and pair weights that make the texts' labels most likely.

    Both labels weigh the same however many texts have them.  The scores of
    label pairs are held back more strongly than the line weights: as all lines
    of a learned text share its label, they would otherwise drown what the
    lines themselves show.
    """
    labels = np.repeat([0, 1], [len(bad), len(good)])
    (lines,) = map(line_features, pieces(pa.array([*bad, *good]), piece_bytes=1 << 40))
    n_lines = np.diff(lines.bounds)
    label = np.repeat(labels, n_lines)
    weights, pairs = np.zeros(lines.features.shape[1]), np.zeros((2, 2))
    seen = np.diag(np.bincount(labels, weights=n_lines - 1, minlength=2))
    balance = np.where(label == 1, (label == 0).mean(), (label == 1).mean()) * 2
    speed = [np.zeros_like(weights), np.zeros_like(pairs)]
    scale = [np.zeros_like(weights), np.zeros_like(pairs)]
    for step in range(1, rounds + 1):
        chance, expected = marginals(lines, weights, pairs)
        slopes = [lines.features.T @ (balance * (label - chance)) / len(label) - decay * weights,
                  (seen - expected) / len(label) - pair_decay * pairs]
        for k, value in enumerate((weights, pairs)):
            speed[k] = 0.9 * speed[k] + 0.1 * slopes[k]
            scale[k] = 0.99 * scale[k] + 0.01 * slopes[k] ** 2
            value += 0.1 * (speed[k] / (1 - 0.9 ** step)) / (np.sqrt(scale[k] / (1 - 0.99 ** step)) + 1e-8)
    return weights, pairs


def fit_quality(bad: Sequence[str], good: Sequence[str]) -> QualityModel:
    """Fit the field on all texts; the threshold comes from texts it hasn't seen.

    For the threshold, each half of the texts is scored by a field fitted on
    the other half.  With no examples of a label every text gets the other one.
    """
    if min(len(bad), len(good)) < 2:
        return QualityModel(np.zeros(39), np.zeros((2, 2)), 0.0 if len(good) >= len(bad) else 1.0)
    means: list[list[np.ndarray]] = [[], []]
    for half in (0, 1):
        field = fit_field(bad[half::2], good[half::2])
        for label, part in enumerate((bad[1 - half::2], good[1 - half::2])):
            (lines,) = map(line_features, pieces(pa.array(part), piece_bytes=1 << 40))
            means[label].append(mean_probability(lines, marginals(lines, *field)[0]))
    low, high = (np.sort(np.concatenate(m)) for m in means)
    cuts = np.unique(np.concatenate([low, high]))
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[:1])
    right = np.searchsorted(low, cuts) / len(low) - np.searchsorted(high, cuts) / len(high)
    return QualityModel(*fit_field(bad, good), float(cuts[right.argmax()]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Score whole texts: ``id_col``, ``score`` from 0 to 1 and ``predicted`` 0 or 1.

    The score is the length-weighted mean probability of "good", stretched so
    that the fitted threshold lies at 0.7, from where on ``predicted`` is 1.  A
    null or empty text is one empty line.  Rows come back one for one, repeated
    or null ids included.
    """
    ship_package(docs.sparkSession)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for piece in pieces(batch.column(1)):
                lines = line_features(piece)
                mean = mean_probability(lines, marginals(lines, model.weights, model.pairs)[0])
                value = np.interp(mean, [0, model.threshold, 1], [0, CUT, 1])
                predicted = mean >= model.threshold
                value = np.where(predicted, np.maximum(value, CUT), np.minimum(value, CUT - 1e-9))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(piece.first, piece.n), pa.array(value),
                     pa.array(predicted.astype(np.int32))], names=["id", "score", "predicted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(score, id_and(rows.schema["id"], "score double, predicted int"))
    return out.withColumnRenamed("id", id_col)


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the model on a bounded sample of ``docs`` whose quality ``labels`` gives."""
    bad, good = labelled_sample(docs, labels, "quality", SAMPLE_TEXTS, SAMPLE_CHARS)
    return fit_quality(bad, good)


def document_quality(spark, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labelled ones.

    A quarter, chosen by a checksum of the id, is held out of the learning so
    that accuracy can be measured on it.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn_quality(docs, labels.filter(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
