"""Nearest-centroid lookup as a column expression.

``array_min`` over ``(distance, index)`` structs compares distance first and
index second, so the lowest index wins ties; the centroid list is bound as an
array literal, which lets a caller rebind it each iteration without a UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_centroid_index(value: Column, centroids: list[float]) -> Column:
    """Zero-based index of the centroid at the least absolute distance (lowest index on ties)."""
    cs = F.array(*[F.lit(float(c)) for c in centroids])
    scored = F.transform(cs, lambda c, i: F.struct(F.abs(c - value).alias("d"), i.alias("i")))
    return F.array_min(scored)["i"].cast("int")
