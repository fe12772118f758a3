"""Embedding vectors on a grid of whole numbers, on which sums and products are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def on_grid(vector: str, scale: int = 256) -> Column:
    """Each entry ``c`` of a vector as the whole number ``floor(scale * c)``."""
    return F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")))


def complete_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is there and has neither null nor non-finite entries."""
    return df.filter(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """A column of whole-number vectors as the rows of a matrix ``width`` wide.  Shorter ones end in zeros."""
    vectors = vectors.cast(pa.large_list(pa.int64()))
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(vectors), width), dtype=np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix
