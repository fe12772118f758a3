"""Held-out accuracy of the classifiers, and their answers to odd texts."""

import os

import numpy as np
import pyarrow as pa
import pytest

from riverbend.llm.labelled import labelled_sample, stretches
from riverbend.llm.language_id import document_languages, identify_languages
from riverbend.llm.packed import pieces
from riverbend.llm.quality import Lines, QualityModel, document_quality, fit_quality, marginals, score_quality
from riverbend.llm.toxicity import (MARKER, WINDOW_BYTES, WindowGains, document_toxicity, drop_toxic, fit_toxicity,
                                    gaining_shares, score_toxicity, train_dictionaries)


def data_dir(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = document_languages(spark, sf001).filter("held_out").join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_languages_of_odd_texts(odd_documents, no_documents):
    samples = [("en", "the river runs below the stone bridge"), ("de", "der fluss fließt unter der brücke")]
    found = {r["doc_id"]: r for r in identify_languages(odd_documents, samples).collect()}
    for doc in (4, 5, 6, 10):
        assert (found[doc]["lang_pred"], found[doc]["score"]) == ("und", 0.0)
    assert found[1]["lang_pred"] == "en"
    assert {r["lang_pred"] for r in identify_languages(odd_documents, []).collect()} == {"und"}
    assert identify_languages(no_documents, samples).count() == 0


def test_quality_of_held_out_documents(spark):
    tables = data_dir("sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_quality(spark, tables).filter("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        assert np.mean([r["predicted"] == label for r in rows if r["quality"] == label]) > 0.95
    assert all((r["score"] >= 0.7) == (r["predicted"] == 1) and 0 <= r["score"] <= 1 for r in rows)


def test_marginals_match_all_labellings():
    """Sums over every way to label the lines of two small texts."""
    rng = np.random.default_rng(5)
    lines = Lines(rng.normal(size=(5, 3)), np.ones(5), np.array([0, 4, 5]))
    weights, pairs = rng.normal(size=3), rng.normal(size=(2, 2))
    good, counts = marginals(lines, weights, pairs)
    node = lines.features @ weights
    expected, pair_sum = np.zeros(5), np.zeros((2, 2))
    for first, last in ((0, 4), (4, 5)):
        n = last - first
        ways = [[code >> k & 1 for k in range(n)] for code in range(2 ** n)]
        chance = np.exp([sum(node[first + k] for k in range(n) if way[k])
                         + sum(pairs[a, b] for a, b in zip(way, way[1:])) for way in ways])
        chance /= chance.sum()
        expected[first:last] = chance @ np.array(ways)
        for way, p in zip(ways, chance):
            for a, b in zip(way, way[1:]):
                pair_sum[a, b] += p
    assert np.allclose(good, expected) and np.allclose(counts, pair_sum)


def test_quality_of_odd_texts(odd_documents, no_documents):
    model = fit_quality(["$$$ *** ### %%%\n||| ||| |||"] * 6, ["A plain line of words.\nAnd a second one."] * 6)
    rows = score_quality(odd_documents, model).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert score_quality(no_documents, model).count() == 0
    assert isinstance(fit_quality([], ["fine"]), QualityModel)


def test_toxicity_of_held_out_texts(prose):
    """Made-up texts in which two invented insults stand for toxic wording."""
    plain = [prose(i, 60) for i in range(160)]
    toxic = [f"{prose(900 + i, 30)} {'zorkface' if i // 2 % 2 else 'grumbolt'} {prose(700 + i, 30)}" for i in range(80)]
    model = fit_toxicity(toxic[:60], plain[:120])
    shares = gaining_shares(pa.array(toxic[60:] + plain[120:]), WindowGains(model.ordinary, model.toxic),
                            (model.gain,))[:, 0]
    assert (shares[:20] >= model.share).mean() > 0.9
    assert (shares[20:] >= model.share).mean() < 0.05


def test_toxicity_told_by_how_often_a_string_occurs(prose):
    """Made-up texts: toxic ones repeat an invented word that a third of the ordinary ones hold once,
    and words that share its parts are common in all."""
    def text(seed, marks):
        plain = prose(seed, 180).split()
        return " ".join(w for k in range(6) for w in [*plain[30 * k:30 * k + 30], "drachlichen", "achlimo"[:5 + k % 3],
                                                      *["achlich"] * (k < marks)])

    toxic, ordinary = [text(i, 6) for i in range(80)], [text(500 + i, i % 3 == 0) for i in range(240)]
    model = fit_toxicity(toxic[:60], ordinary[:180])
    shares = gaining_shares(pa.array(toxic[60:] + ordinary[180:]), WindowGains(model.ordinary, model.toxic),
                            (model.gain,))[:, 0]
    assert (shares[:20] >= model.share).mean() > 0.9
    assert (shares[20:] >= model.share).mean() < 0.05


def test_toxicity_compresses_every_window(prose):
    """Made-up texts, each window compressed on its own; some hold a part of an invented insult only."""
    toxic = [f"{prose(i, 30)} zorkfacer {prose(700 + i, 30)}" for i in range(40)]
    gains = WindowGains(*train_dictionaries(toxic, [prose(100 + i, 60) for i in range(80)]))
    texts = ["a zorkface b", "", prose(5, 200), "x" * 100, toxic[0]]
    expected = []
    for text in map(str.encode, texts):
        cuts = [min(text.find(b" ", at) % (len(text) + 1), len(text)) if at else 0
                for at in range(0, len(text), WINDOW_BYTES)] + [len(text)]
        for first, last in zip(cuts, cuts[1:]):
            ordinary, mean = (len(c.compress(MARKER + text[first:last])) for c in gains.compressors)
            expected.append(ordinary - mean)
    n_windows, owner, gain = gains.of(next(pieces(pa.array(texts))))
    assert n_windows.sum() == len(owner) == len(gain) and gain.tolist() == expected
    assert gain[0] > 0


def test_toxicity_of_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = document_toxicity(spark, sf001).join(labels, "doc_id").collect()
    assert np.mean([r["predicted"] == 0 for r in rows if r["toxic"] == 0]) > 0.85
    assert all((r["score"] >= 0.7) == (r["predicted"] == 1) and 0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("examples", [(["zorkface you grumbolt"] * 8, ["river stone"] * 8), ([], ["river"]), ([], [])])
def test_toxicity_of_odd_texts(odd_documents, no_documents, examples):
    model = fit_toxicity(*examples)
    rows = score_toxicity(odd_documents, model).collect()
    assert len(rows) == odd_documents.count() and not any(r["predicted"] for r in rows)
    assert drop_toxic(odd_documents, model).count() == len(rows)
    assert score_toxicity(no_documents, model).count() == 0


def test_toxic_documents_are_found_in_every_language(spark):
    """At this size there are enough toxic texts in each language to learn from and to look for."""
    tables = data_dir("sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = document_toxicity(spark, tables).filter("held_out").join(labels, "doc_id").join(docs, "doc_id").collect()
    for lang in ("de", "en", "es", "fr"):
        assert np.mean([r["predicted"] for r in rows if r["toxic"] == 1 and r["lang"] == lang]) > 0.8
    assert np.mean([r["predicted"] for r in rows if r["toxic"] == 0]) < 0.03


def test_samples_reach_the_end_of_long_texts(spark):
    text = "a" * 5000 + "b" * 5000 + "end"
    docs = spark.createDataFrame([(1, text), (2, "short"), (3, None), (4, "")], "doc_id long, text string")
    got = {r[0]: r[1] for r in docs.select("doc_id", stretches("text", 800)).collect()}
    assert got[1].startswith("a" * 100) and got[1].endswith("bend") and len(got[1]) == 807
    assert (got[2], got[3], got[4]) == ("short", None, "")
    labels = docs.selectExpr("doc_id", "1 as toxic")
    assert sorted(len(t) for t in labelled_sample(docs, labels, "toxic", 10, 80)[1]) == [0, 5, 87]
