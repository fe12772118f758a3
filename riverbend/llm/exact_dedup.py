"""Exact duplicates by progressive refinement.

Texts can only be equal if their lengths are, then only if a hash of their
beginnings is, and only those that still have a partner are hashed in full.
Each step passes on the keys that occur more than once as a small bit table of
fixed size, so texts themselves are never shuffled and no group of copies,
however large, is gathered in one task.  Everything runs as DataFrame
expressions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbend.llm.key_filter import key_filter, maybe_in
from riverbend.llm.spread_join import spread_lookup

PREFIX_CHARS = 128


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     carry: Sequence[str] = ()) -> DataFrame:
    """For every row the copy that stays: ``id_col``, ``keep_id``, ``group_size``, ``kept``.

    Texts are equal when they are identical; null counts as empty.  Of equal
    texts the row with the largest id stays.  A row without an id is never
    matched and always kept, with a null ``keep_id``.  Rows that repeat an id
    and its text count as copies and are all kept when their id is the largest.
    ``carry`` names further columns of ``docs`` to pass through.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    passed = [f"__carry{i}" for i in range(len(carry))]
    rows = docs.select(
        F.col(id_col).alias("__id"), text.alias("__text"), F.octet_length(text).alias("__size"),
        *[F.col(c).alias(p) for c, p in zip(carry, passed)])
    narrow = rows.filter(F.col("__id").isNotNull())

    by_size = F.xxhash64("__size")
    sizes = narrow.groupBy("__size").count().filter("count > 1")
    same_size = maybe_in(narrow, by_size, key_filter(sizes, by_size), "__same")

    beginning = F.xxhash64("__size", F.substring("__text", 1, PREFIX_CHARS))
    starts = (same_size.filter("__same").select(beginning.alias("__start"))
              .groupBy("__start").count().filter("count > 1"))
    compared = maybe_in(rows.withColumn("__start", beginning), F.col("__start"),
                        key_filter(starts, F.col("__start")), "__same")

    # Rows without a partner get a key of their own, which also spreads them evenly.
    in_full = F.when(F.col("__same") & F.col("__id").isNotNull(), F.unhex(F.sha2("__text", 256)))
    hashed = compared.select("__id", *passed, in_full.alias("__full"))
    groups = (hashed.filter(F.col("__full").isNotNull()).groupBy("__full")
              .agg(F.max("__id").alias("__keep"), F.count("*").alias("__n")).filter("__n > 1")
              .withColumnRenamed("__full", "__group"))
    key = F.coalesce(F.col("__full"), F.unhex(F.hex(F.xxhash64("__id", F.lit("alone")))))
    joined = spread_lookup(hashed.withColumn("__key", key), "__key", groups, "__group", spread_by="__id")
    return joined.select(
        F.col("__id").alias(id_col), F.coalesce("__keep", "__id").alias("keep_id"),
        F.coalesce("__n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("__keep") == F.col("__id"), F.lit(True)).alias("kept"),
        *[F.col(p).alias(c) for c, p in zip(carry, passed)])


def document_copies(spark, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, with the digest of its text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return exact_duplicates(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
