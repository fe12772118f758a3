"""Clustering student grade points with one-dimensional k-means.

Defaults: k = 4 over the range 0 to 4 (start centroids 0, 1, 2, 3),
tolerance 0.01 on the mean absolute centroid move, at most 100 rounds.
Non-convergence is reported in the result (``converged`` false), not raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.centroids import nearest_centroid_index
from riverbend.operators.kmeans import (assign, centroid_value, clean_values, lloyd_1d,
                                        result_frame)
from riverbend.sources.delimited import read_tsv
from riverbend.sources.tables import read_table

STUDENT_SCHEMA = "name string, age int, gpa double"
DEFAULT_CENTROIDS = [0.0, 1.0, 2.0, 3.0]


def kmeans_summary(spark: SparkSession, students: DataFrame, **params) -> DataFrame:
    return result_frame(spark, lloyd_1d(students, "gpa", **params))


def kmeans_assignments(students: DataFrame, **params) -> DataFrame:
    result = lloyd_1d(students, "gpa", **params)
    kept = clean_values(students, "gpa").select("name", "age", "gpa")
    return assign(kept, "gpa", result.centroids)


def nearest_centroids(students: DataFrame, centroids: list[float] = DEFAULT_CENTROIDS) -> DataFrame:
    kept = clean_values(students, "gpa")
    return kept.select("name", "gpa", nearest_centroid_index(F.col("gpa"), centroids).alias("cluster"),
                       centroid_value(F.col("gpa"), centroids).alias("centroid"))


def run_kmeans(spark: SparkSession, path: str, **params) -> DataFrame:
    """Read the tab-separated student file with its declared schema and cluster it."""
    return kmeans_summary(spark, read_tsv(spark, path, STUDENT_SCHEMA), **params)


# -- queries over the input tables -------------------------------------------

def _students(spark, tables_dir):
    return read_table(spark, tables_dir, "student_scores")


def kmeans_1d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_summary(spark, _students(spark, tables_dir))


def kmeans_1d_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kmeans_assignments(_students(spark, tables_dir))


def nearest_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_centroids(_students(spark, tables_dir))


NEAREST_CENTROID_SQL = """
SELECT name, gpa, CAST(i AS INTEGER) AS cluster, c AS centroid FROM (
  SELECT s.name, s.gpa, c.i, c.c,
         row_number() OVER (PARTITION BY s.rid ORDER BY abs(s.gpa - c.c), c.i) AS rn
  FROM (SELECT row_number() OVER () AS rid, name, gpa FROM student_scores
        WHERE gpa IS NOT NULL AND NOT isnan(gpa)) s,
       (VALUES (0, 0.0::DOUBLE), (1, 1.0::DOUBLE), (2, 2.0::DOUBLE), (3, 3.0::DOUBLE)) c(i, c))
WHERE rn = 1
"""
