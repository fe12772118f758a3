"""Frequent items in bounded memory.

``frequent_items`` finds heavy hitters with Spark's mergeable frequent-items
sketch (``approx_top_k``): one sketch per task, merged like any partial
aggregate, all inside the JVM.

Distinct counts use the built-in HyperLogLog++ (``approx_count_distinct``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, col: str, support: float, error: float,
                   min_support: float | None = None) -> DataFrame:
    """Items whose share of the non-null values is at least ``support``, with
    estimated counts ``est_count`` within ``error * N`` of the truth.

    No item below ``min_support`` (default ``support / 2``) is reported;
    ``error`` must be at most half of ``support - min_support``.
    """
    min_support = support / 2 if min_support is None else min_support
    if 2 * error > support - min_support:
        raise ValueError("error must be at most half of support - min_support")
    # A sketch of m counters is off by at most 3.5 / m of all values.
    counters = math.ceil(3.5 / error)
    most = math.ceil(1 / (min_support - error)) if min_support > error else counters
    values = df.select(F.col(col).cast("string").alias("item")).filter("item is not null")
    found = values.agg(F.count("*").alias("total"),
                       F.expr(f"approx_top_k(item, {min(most, counters)}, {counters})").alias("top"))
    rows = found.select("total", F.explode("top").alias("top")).select("total", "top.item", "top.count")
    cut = (support + min_support) / 2
    return rows.filter(F.col("count") >= cut * F.col("total")).select("item", F.col("count").alias("est_count"))
