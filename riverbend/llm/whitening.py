"""Whitening embeddings: projection on the leading principal components, each scaled to variance one.

The covariance is summed by tasks in double precision.  Its eigenvectors are
first found in single precision, which is fast, and then corrected by the
iterations of Ogita and Aishima, which consist of a few matrix products in
double precision and double the number of right digits each time.  Where
eigenvalues lie closer together than such a correction can tell apart, the
small problem inside that cluster is solved on its own.

Covariance and mean are taken over the distinct vectors, so a vector that a
third of all rows share counts once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.packed import id_and, slices
from riverbend.llm.stored import stored
from riverbend.llm.vectors import as_matrix, complete_vectors, on_grid
from riverbend.session import ship_package

#: Corrections double the right digits, so from single precision two or three do.
MAX_CORRECTIONS = 20
#: Tasks that add up the sums of all others.
SUMMING_TASKS = 8
LONG_MAX = 2.0 ** 63


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One correction of approximate eigenvectors: eigenvalues, better vectors, and the
    distance below which two eigenvalues can't be told apart yet."""
    residual = np.eye(len(matrix)) - vectors.T @ vectors
    rotated = vectors.T @ matrix @ vectors
    rotated = (rotated + rotated.T) / 2  # rounding must not tilt close vectors towards each other
    values = np.diag(rotated) / (1 - np.diag(residual))
    unclear = 2 * (np.linalg.norm(rotated - np.diag(values), 2)
                   + np.linalg.norm(matrix, 2) * np.linalg.norm(residual, 2))
    gaps = values - values[:, None]
    apart = np.abs(gaps) > unclear
    change = np.where(apart, (rotated + values * residual) / np.where(apart, gaps, 1), residual / 2)
    return values, vectors + vectors @ change, unclear


def _solve_clusters(matrix: np.ndarray, values: np.ndarray, vectors: np.ndarray, unclear: float) -> np.ndarray:
    """Turn the vectors of each cluster of close eigenvalues to the eigenvectors inside the space they span."""
    order = np.argsort(values)
    vectors = vectors.copy()
    for cluster in np.split(order, np.flatnonzero(np.diff(values[order]) > unclear) + 1):
        if len(cluster) > 1:
            basis = np.linalg.qr(vectors[:, cluster])[0]
            shifted = matrix - values[cluster].mean() * np.eye(len(matrix))
            vectors[:, cluster] = basis @ np.linalg.eigh(basis.T @ shifted @ basis)[1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors (columns) of a symmetric matrix.

    Corrections go on until they no longer make the vectors more accurate.
    """
    size = np.abs(matrix).max(initial=0.0) or 1.0
    scaled = matrix / size
    vectors = np.linalg.eigh(scaled.astype(np.float32))[1].astype(np.float64)
    best = np.inf
    for _ in range(MAX_CORRECTIONS):
        values, better, unclear = _corrected(scaled, vectors)
        if unclear >= best / 2:
            break
        best = unclear
        vectors = _solve_clusters(scaled, values, better, unclear)
    vectors += vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2  # right angles between the closest ones, too
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ik,kj->j", vectors, scaled, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]


def _summed(vectors: DataFrame, of_batch) -> np.ndarray:
    """The sum over all rows of an array that ``of_batch`` makes of a batch.

    Each task sends one array, a few tasks add those up, and the driver adds up
    what they send.  Sums of whole numbers are exact up to 2 ** 53.
    """
    def adding(to_array):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in slices(batches, 4096):
                part = to_array(batch.column(0))
                total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["sums"])
        return run

    def rows_added(sums: pa.Array) -> np.ndarray:
        return sums.flatten().to_numpy().reshape(len(sums), -1).sum(axis=0)

    sums = vectors.select("vector").mapInArrow(adding(of_batch), "sums array<double>")
    last = sums.repartition(SUMMING_TASKS).mapInArrow(adding(rows_added), "sums array<double>")
    return np.sum([row["sums"] for row in last.collect()], axis=0)


def whiten(rows: DataFrame, components: int = 4, id_col: str = "vec_id") -> DataFrame:
    """Whiten ``rows`` (``id_col`` and ``vector`` of whole numbers).

    Returns per row and component: ``id_col``, ``component`` (from 1, by falling
    variance), ``n`` (distinct vectors), ``deviation`` (the exact sum over
    dimensions of ``(n * x - sum) ** 2``, null where a long can't hold it),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the
    identity at most, measured over the distinct vectors).

    Rows with a null vector are dropped, and rows repeated whole stay.  A
    shorter vector is taken to end in zeros.  Components without variance
    can't be scaled and are left out, so a table with a single distinct vector
    gives no rows, like an empty one.  The dimensions' covariance matrix is all
    that the driver holds.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.col(id_col).alias("id"), "vector").filter("vector is not null")
    distinct = stored(rows.select("vector").distinct())
    n, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    schema = id_and(rows.schema["id"], "component int, n long, deviation long, whitened double, explained double")
    if not n or not width:
        return _renamed(rows.sparkSession.createDataFrame([], schema), id_col, 0.0)

    totals = _summed(distinct, lambda v: as_matrix(v, width).sum(axis=0).astype(np.float64))
    centre = np.rint(totals / n)
    offset = totals / n - centre

    def products(column: pa.Array) -> np.ndarray:
        centred = as_matrix(column, width) - centre
        return centred.T @ centred

    # Centred at the whole number next to the mean, products stay exact; the rest of the mean is below one.
    covariance = _summed(distinct, products).reshape(width, width) / n - np.outer(offset, offset)
    values, vectors = eigenvectors(covariance)
    has_variance = values > width * np.finfo(float).eps * values[0] if values[0] > 0 else np.zeros(width, bool)
    kept = min(components, int(has_variance.sum()))
    scaled = vectors[:, :kept] / np.sqrt(values[:kept])
    explained = values[:kept] / np.trace(covariance)

    def project(matrix: np.ndarray) -> np.ndarray:
        return (matrix - centre - offset) @ scaled

    def spread(column: pa.Array) -> np.ndarray:
        whitened = project(as_matrix(column, width))
        return whitened.T @ whitened

    error = np.abs(_summed(distinct, spread).reshape(kept, kept) / n - np.eye(kept)).max() if kept else 0.0
    sums = totals.astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            matrix = as_matrix(batch.column(1), width)
            fits = ((n * matrix.astype(float) - totals) ** 2).sum(axis=1) < LONG_MAX * (1 - 1e-9)
            deviation = ((n * matrix - sums) ** 2).sum(axis=1)
            row = np.repeat(np.arange(len(matrix)), kept)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(matrix))),
                 pa.array(np.full(len(row), n)), pa.array(deviation[row], mask=~fits[row]),
                 pa.array(project(matrix).ravel()), pa.array(np.tile(explained, len(matrix)))],
                names=["id", "component", "n", "deviation", "whitened", "explained"])

    return _renamed(rows.mapInArrow(run, schema), id_col, float(error))


def _renamed(result: DataFrame, id_col: str, error: float) -> DataFrame:
    return result.withColumnRenamed("id", id_col).withColumn("identity_error", F.lit(error))


def whitened_embeddings(spark, tables_dir: str) -> DataFrame:
    """The embeddings on their four leading components, entries read as 256ths."""
    rows = complete_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    return whiten(rows.select("vec_id", on_grid("embedding").alias("vector")))
