"""One-dimensional k-means (Lloyd's algorithm) with a fixed start and stop rule.

Centroid ``i`` starts at ``low + i / k * (high - low)``.  Each round assigns
every value to the nearest centroid (lower index on ties), moves each
centroid to the mean of its values (an empty cluster keeps its place), and
stops after the first round whose mean absolute move is strictly below the
tolerance.

Scale: the values are first reduced to ``(value, weight)`` pairs, which is
exact for means and small when values repeat, and that table is
checkpointed to the shared folder.  Each round is one aggregate over it whose
result is ``k`` rows; only those ``k`` rows reach the driver, and the new
centroids are bound into the next round's plan as an array literal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.functions.centroids import nearest_centroid_index
from riverbend.session import work_root


@dataclass
class KMeansResult:
    centroids: list[float]
    iterations: int
    converged: bool


def initial_centroids(k: int, low: float, high: float) -> list[float]:
    return [low + i / k * (high - low) for i in range(k)]


def clean_values(df: DataFrame, col: str) -> DataFrame:
    """Drop null and NaN values."""
    return df.filter(F.col(col).isNotNull() & ~F.isnan(col))


def lloyd_1d(values: DataFrame, col: str, k: int = 4, low: float = 0.0, high: float = 4.0,
             tolerance: float = 0.01, max_rounds: int = 100) -> KMeansResult:
    work_root(values.sparkSession)
    weighted = (clean_values(values, col).groupBy(F.col(col).alias("v"))
                .agg(F.count("*").alias("w")).checkpoint(eager=True))
    centroids = initial_centroids(k, low, high)
    for rounds in range(1, max_rounds + 1):
        cluster = nearest_centroid_index(F.col("v"), centroids)
        stats = (weighted.groupBy(cluster.alias("i"))
                 .agg(F.sum(F.col("v") * F.col("w")).alias("s"), F.sum("w").alias("n"))
                 .collect())
        means = {r.i: r.s / r.n for r in stats}
        new = [means.get(i, c) for i, c in enumerate(centroids)]
        move = sum(abs(a - b) for a, b in zip(new, centroids)) / k
        centroids = new
        if move < tolerance:
            return KMeansResult(centroids, rounds, True)
    return KMeansResult(centroids, max_rounds, False)


def assign(df: DataFrame, col: str, centroids: list[float], out: str = "cluster") -> DataFrame:
    return df.withColumn(out, nearest_centroid_index(F.col(col), centroids))


def result_frame(spark, result: KMeansResult) -> DataFrame:
    rows = [(i, float(c), result.iterations, result.converged) for i, c in enumerate(result.centroids)]
    return spark.createDataFrame(rows, "cluster int, centroid double, iterations int, converged boolean")


def centroid_value(col: Column, centroids: list[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(c)) for c in centroids]),
                        nearest_centroid_index(col, centroids) + 1)
