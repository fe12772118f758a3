"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are inner products of whole-number vectors, computed by the method of
the Four Russians.  An anchor's entries are taken in groups of eight, and for
each group a table holds the sums of all 256 subsets.  Candidates are stored as
bit planes: plane ``k`` holds bit ``k`` of every entry, so eight entries make
one byte, which is the index into the group's table.  A score adds up the
looked-up sums of a plane, from the highest plane to the lowest, doubling in
between.  Nothing is rounded, and every row is scored.

Anchors and candidates are dealt into blocks by a hash of the whole row, and
each pair of blocks is one unit of work of bounded size, however frequent a
label or a vector is.  A first pass compares anchors with rows of their own
label and finds the positives, a second one compares them with all other rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbend.llm.stored import stored
from riverbend.llm.vectors import as_matrix, complete_vectors, on_grid
from riverbend.session import ship_package

ANCHORS_PER_BLOCK = 512
CANDIDATES_PER_BLOCK = 8192
#: Anchors scored together; their tables and scores fit a processor's cache.
ANCHORS_AT_ONCE = 64
#: The members of each of the 256 subsets of eight entries.
SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def to_planes(matrix: np.ndarray, bits: int) -> np.ndarray:
    """Rows of whole numbers as bit planes in two's complement: row, plane, byte."""
    return np.stack([np.packbits((matrix >> plane & 1).astype(np.uint8), axis=1) for plane in range(bits)], axis=1)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers back from their bit planes; the highest plane holds the sign."""
    value = np.left_shift(1, np.arange(planes.shape[1]))
    value[-1] *= -1
    return (np.unpackbits(planes, axis=2) * value[:, None]).sum(axis=1)


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The exact inner product of every anchor (whole numbers) with every candidate (bit planes)."""
    n_planes, groups = planes.shape[1:]
    tables = SUBSETS @ anchors.reshape(len(anchors), groups, 8).transpose(1, 2, 0)
    scores = np.zeros((len(planes), len(anchors)), dtype=np.int64)
    for plane in range(n_planes - 1, -1, -1):
        sums = sum(tables[group].take(planes[:, plane, group], axis=0) for group in range(groups))
        scores = -sums if plane == n_planes - 1 else 2 * scores + sums
    return scores.T


def _scored(anchors: pd.DataFrame, candidates: pd.DataFrame, width: int, same_label: bool):
    """Per anchor the sort keys of its candidates in rising order: higher scores later,
    and of equal scores the smaller id later.  ``key >> shift`` is the score, and the
    bits below it are the place of the candidate in ``ids``."""
    def planes(rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(rows["planes"]), np.uint8).reshape(len(rows), -1, width)

    for label, own in anchors.groupby("label"):
        others = candidates[(candidates["label"] == label) == same_label].sort_values("vec_id", ascending=False)
        if not len(others):
            continue
        ids, stored_planes = others["vec_id"].to_numpy(), planes(others)
        shift = len(ids).bit_length()
        for first in range(0, len(own), ANCHORS_AT_ONCE):
            part = own.iloc[first:first + ANCHORS_AT_ONCE]
            keys = (inner_products(from_planes(planes(part)), stored_planes) << shift) + np.arange(len(ids))
            for anchor, row in zip(part.itertuples(), keys):
                yield anchor, np.sort(row[ids != anchor.vec_id]), ids, shift


def _positives(width: int, count: int):
    def of_blocks(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [(anchor.vec_id, anchor.label, anchor.planes, ids[key & (1 << shift) - 1], key >> shift)
                 for anchor, keys, ids, shift in _scored(anchors, candidates, width, same_label=True)
                 for key in keys[-count:]]
        return pd.DataFrame(found, columns=["vec_id", "label", "planes", "positive_id", "positive_score"])
    return of_blocks


def _negatives(width: int, count: int, low: int, high: int):
    def of_blocks(anchors: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        for anchor, keys, ids, shift in _scored(anchors, candidates, width, same_label=False):
            for positive in anchor.positives:
                score = positive["positive_score"]
                least, most = -(-low * score // 100), high * score // 100
                first, end = np.searchsorted(keys, [least << shift, most + 1 << shift])
                found += [(anchor.vec_id, positive["positive_id"], ids[key & (1 << shift) - 1], score, key >> shift)
                          for key in keys[max(first, end - count):end]]
        return pd.DataFrame(found, columns=["anchor_id", "positive_id", "negative_id", "positive_score",
                                            "negative_score"])
    return of_blocks


def _in_blocks(rows: DataFrame, per_block: int) -> tuple[DataFrame, int]:
    """``rows`` with a block number each, and the number of blocks."""
    blocks = max(1, -(-rows.count() // per_block))
    return rows.withColumn("block", F.pmod(F.xxhash64("vec_id", "planes"), F.lit(blocks)).cast("int")), blocks


def _compare(anchors: DataFrame, candidates: DataFrame, candidate_blocks: int, compare, schema: str) -> DataFrame:
    """Run ``compare`` on every pair of an anchor block and a candidate block."""
    anchors, anchor_blocks = _in_blocks(anchors, ANCHORS_PER_BLOCK)

    def for_each(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = anchors.withColumn("with_block", for_each(candidate_blocks)).groupBy("block", "with_block")
    right = candidates.withColumn("with_block", for_each(anchor_blocks)).groupBy("with_block", "block")
    return left.cogroup(right).applyInPandas(compare, schema)


def _first(rows: DataFrame, group: list[str], score: str, row_id: str, count: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Find hard negatives among ``rows`` (``vec_id``, ``label``, ``vector`` of whole numbers).

    An anchor's positives are the ``positives`` other rows of its label that
    score highest.  For each of them the ``negatives`` highest rows of other
    labels are returned whose score is from ``low`` to ``high`` percent of the
    positive's; smaller ids go first among equal scores, and fewer rows come
    back where there are fewer.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector take no part, and a row that is
    repeated whole counts once.  Different rows with one id all take part, but
    never as partners of each other.  A shorter vector is taken to end in
    zeros.  Other columns are ignored; an empty table gives no rows.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                       "vector", F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna()
    longest, least, most = rows.agg(F.max(F.size("vector")), F.min(F.array_min("vector")),
                                    F.max(F.array_max("vector"))).first()
    width = max(1, -(-(longest or 0) // 8))
    bits = 1 + max((least or 0).bit_length(), (most or 0).bit_length())

    def pack(batches):
        for batch in batches:
            planes = to_planes(as_matrix(batch.column("vector"), 8 * width), bits)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "is_anchor")),
                 pa.array([row.tobytes() for row in planes], pa.binary())],
                names=["vec_id", "label", "is_anchor", "planes"])

    packed = stored(rows.mapInArrow(pack, "vec_id long, label long, is_anchor boolean, planes binary").distinct())
    anchors = packed.filter("is_anchor").drop("is_anchor")
    candidates, blocks = _in_blocks(packed.drop("is_anchor"), CANDIDATES_PER_BLOCK)

    near = _compare(anchors, candidates, blocks, _positives(width, positives),
                    "vec_id long, label long, planes binary, positive_id long, positive_score long")
    near = _first(near, ["vec_id", "label", "planes"], "positive_score", "positive_id", positives)
    with_positives = stored(near.groupBy("vec_id", "label", "planes").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    found = _compare(with_positives, candidates, blocks, _negatives(width, negatives, low, high),
                     "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    found = _first(found, ["anchor_id", "positive_id", "positive_score"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.  Labels of every seventh one are
    shifted by one, so that positives aren't simply the nearest rows."""
    rows = complete_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), "embedding")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), on_grid("embedding").alias("vector")),
                          F.col("vec_id") % 50 == 0)


#: The same rows by plain comparison of every anchor with every row.
HARD_NEGATIVES_SQL = """
WITH r AS MATERIALIZED (
  SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
         list_transform(embedding, lambda c: floor(256 * c::DOUBLE)) AS x
  FROM embeddings
  WHERE label IS NOT NULL AND vec_id IS NOT NULL AND embedding IS NOT NULL
    AND len(list_filter(embedding, lambda c: c IS NULL OR NOT isfinite(c))) = 0),
s AS MATERIALIZED (
  SELECT a.vec_id AS anchor_id, b.vec_id AS other_id, a.label = b.label AS same,
         list_dot_product(a.x, b.x)::BIGINT AS score
  FROM r a, r b WHERE a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id),
p AS (
  SELECT anchor_id, other_id AS positive_id, score AS positive_score FROM s WHERE same
  QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, other_id) <= 5)
SELECT anchor_id, positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, other_id)::INTEGER AS rank,
       other_id AS negative_id, positive_score, score AS negative_score
FROM p JOIN s USING (anchor_id)
WHERE NOT same AND 50 * positive_score <= 100 * score AND 100 * score <= 95 * positive_score
QUALIFY rank <= 3
"""
