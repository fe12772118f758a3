"""Hard negatives and whitening against plain computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from duckdb_results import assert_same_rows, duck
from riverbend.llm import hard_negatives as hard
from riverbend.llm.hard_negatives import hard_negatives
from riverbend.llm.vectors import complete_vectors, on_grid
from riverbend.llm.whitening import eigenvectors, whiten, whitened_embeddings

VECTORS = "vec_id long, label int, vector array<long>, key string, rank int, block int"


def plain_hard_negatives(rows, positives, negatives):
    found = []
    for anchor, label, x in rows:
        if anchor % 3:
            continue
        scored = [(-sum(a * b for a, b in zip(x, y)), i, other == label) for i, other, y in rows if i != anchor]
        for score, positive, _ in sorted(s for s in scored if s[2])[:positives]:
            near = sorted(s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score)
            found += [(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(near[:negatives])]
    return found


@pytest.mark.parametrize("per_block", [3, 8192])
def test_hard_negatives_with_ties_and_odd_rows(spark, monkeypatch, per_block):
    monkeypatch.setattr(hard, "CANDIDATES_PER_BLOCK", per_block)
    monkeypatch.setattr(hard, "ANCHORS_PER_BLOCK", per_block)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(3)), rng.integers(-3, 9, size=11).tolist()) for i in range(40)]
    rows += [(100 + i, i % 2, [5] * 11) for i in range(12)] + [(200, 1, [4, 4]), (201, 0, []), (202, 2, [-300] * 11)]
    odd = [(None, 1, [1] * 11), (300, None, [9] * 11), (303, 1, None), rows[0], rows[1]]
    table = spark.createDataFrame([(*row, "x", 1, 2) for row in rows + odd], VECTORS)
    result = hard_negatives(table, F.col("vec_id") % 3 == 0, positives=4, negatives=2)
    assert sorted(map(tuple, result.collect())) == sorted(plain_hard_negatives(rows, 4, 2))
    assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hard_negatives_of_embeddings(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(hard.embedding_hard_negatives(spark, tables), duck(hard.HARD_NEGATIVES_SQL, tables))


@pytest.mark.parametrize("gap", [1, 1e-3, 1e-8, 1e-12, 0])
def test_eigenvectors_of_close_eigenvalues(gap):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = np.arange(40, 0, -1.0)
    values[1:3] = values[0] * (1 - gap / 50), values[0] * (1 - gap / 25)
    matrix = (turn * values) @ turn.T
    found, vectors = eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-7


def check_whitened(result, vectors, components=4):
    """``vectors`` maps ids to whole-number vectors."""
    distinct = np.unique(np.array(list(vectors.values())), axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    rows = result.collect()
    for component in range(1, components + 1):
        own = [r for r in rows if r["component"] == component]
        wanted = np.array([(vectors[r["vec_id"]] - total / n) @ axes[:, -component] for r in own])
        wanted /= math.sqrt(values[-component])
        got = np.array([r["whitened"] for r in own])
        assert np.abs(got * np.sign(got @ wanted) - wanted).max() < 1e-9
        assert all(r["explained"] == pytest.approx(values[-component] / values.sum()) for r in own)
    assert all(r["deviation"] == ((n * vectors[r["vec_id"]] - total) ** 2).sum() and r["n"] == n for r in rows)
    assert max((r["identity_error"] for r in rows), default=0) < 1e-9
    return rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_whitened_embeddings(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = complete_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), "embedding")
    vectors = {r[0]: np.array(r[1]) for r in rows.select("vec_id", on_grid("embedding")).collect()}
    assert len(check_whitened(whitened_embeddings(spark, tables), vectors)) == 4 * rows.count()


def test_whitening_odd_rows(spark):
    vectors = {1: [5, 0, 1], 2: [-3, 1, 0], 3: [-3, 1, 0], 4: [1000, 7, 0], 5: [0, 0, 0], None: [5, 0, 1]}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(2, [-3, 1], 1), (6, None, 1), (5, [], 2), (1, [5, 0, 1], 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, n int")
    vectors = {i: np.array(v) for i, v in vectors.items()}
    short = {2: np.array([-3, 1, 0]), 5: np.zeros(3, int)}
    result = check_whitened(whiten(table.filter("size(vector) = 3")), vectors, 3)
    assert len(result) == 3 * 7
    assert {r["vec_id"] for r in whiten(table).collect()} >= set(short)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.filter("vec_id = 1")).count() == 0


def test_deviation_too_large_for_a_long_is_null(spark):
    table = spark.createDataFrame([(1, [2 ** 40]), (2, [0]), (3, [1])], "vec_id long, vector array<long>")
    assert {r["deviation"] for r in whiten(table).collect()} == {None}


def test_complete_vectors(spark):
    rows = [(1, [1.0, -0.5]), (2, None), (3, [None, 1.0]), (4, [float("nan")]), (5, [float("-inf"), 1.0]), (6, [-0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert complete_vectors(table, "embedding").select("vec_id", on_grid("embedding")).collect() == [
        (1, [256, -128]), (6, [0])]
