"""A compact set of keys of a fixed size, for skipping work on rows that can't match.

Joining wide rows to a large set of keys shuffles every wide row.  Here the keys
are reduced to a bit table whose size doesn't depend on their number, so it can
always be broadcast.  A key in the set is always found; another one is found by
chance about as often as bits are set, which costs work but never changes a
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.llm.stored import stored

FILTER_BITS = 24


def key_filter(keys: DataFrame, key: Column, bits: int = FILTER_BITS) -> DataFrame:
    """The bit table of ``key`` (a bigint): at most ``2 ** bits / 64`` rows of 16 bytes."""
    slot = F.pmod(key, F.lit(1 << bits))
    rows = keys.select(F.shiftright(slot, 6).alias("__word"), (slot % 64).cast("int").alias("__bit"))
    return rows.groupBy("__word").agg(F.expr("bit_or(shiftleft(1L, __bit))").alias("__mask"))


def maybe_in(df: DataFrame, key: Column, table: DataFrame, flag: str, bits: int = FILTER_BITS) -> DataFrame:
    """``df`` with a boolean column ``flag``: false means ``key`` is surely not in the set."""
    slot = F.pmod(key, F.lit(1 << bits))
    table = F.broadcast(table)
    joined = df.withColumn("__slot", slot)
    joined = joined.join(table, F.shiftright(joined["__slot"], 6) == table["__word"], "left")
    hit = F.expr("coalesce(shiftright(__mask, cast(__slot % 64 as int)) & 1L, 0L) = 1L")
    return joined.withColumn(flag, hit).drop("__slot", "__word", "__mask")


def drop_rows(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``df`` without the rows whose ``column`` is among ``keys`` (one column, any number of rows).

    Only rows that may be among them take part in the join; the others, with
    whatever long texts they hold, stay where they are.  Null matches nothing.
    """
    keys = stored(keys.select(F.col(keys.columns[0]).alias("__gone")).filter("__gone is not null"))
    marked = maybe_in(df, F.xxhash64(column), key_filter(keys, F.xxhash64("__gone")), "__maybe")
    checked = marked.filter("__maybe")
    checked = checked.join(keys, checked[column] == keys["__gone"], "left_anti")
    return marked.filter("not __maybe").unionByName(checked).drop("__maybe")
