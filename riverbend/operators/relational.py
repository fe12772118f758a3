"""Relational operators shared by several jobs.

Each is a thin composition of DataFrame calls so that Catalyst still sees the
whole plan: joins are plain equi-joins (Spark picks broadcast or sort-merge at
run time under adaptive execution), aggregations run partial-then-final, and
top-k uses ``orderBy(...).limit(k)``, which plans as a per-partition top-k
(``TakeOrderedAndProject``) rather than a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left outer equi-join on same-named keys; duplicate keys multiply rows."""
    return left.join(right, list(keys), "left")


def show_all(df: DataFrame) -> None:
    """Print every row of a small result, such as a report."""
    df.show(max(1, df.count()), truncate=False)


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int,
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank column.

    ``order`` must be a total order (end it with a unique tie-breaker) so the
    result is repeatable.  The limit runs as a distributed top-k; only the k
    survivors are numbered, in a single small partition.
    """
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank_col, *[c for c in top.columns])


def deviation_from_group_mean_by_join(df: DataFrame, value: str, group: Sequence[str],
                                      out: str) -> DataFrame:
    """Each row's ``value`` minus the mean of ``value`` over its group, signed;
    the mean ignores nulls and a null value gives a null deviation.

    The grouped mean is one row per group after a partial aggregate, so a hot
    group never gathers its rows in one task; the join back uses null-safe
    equality so that null keys find their group.
    """
    renamed = {g: f"__g{i}" for i, g in enumerate(group)}
    means = (df.groupBy(*group).agg(F.avg(value).alias("__mean"))
             .withColumnsRenamed(renamed))
    cond = [F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()]
    joined = df.join(means, cond, "left")
    return joined.select(*df.columns, (F.col(value) - F.col("__mean")).alias(out))
