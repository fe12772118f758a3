"""Near duplicates by b-bit MinHash.

A document is the set of its distinct word shingles.  Many hash functions are
minimised over the set.  Groups of minima (bands) that two documents share make
them candidates; of each minimum only the lowest bits are kept, packed into a
few integers, and counting equal positions estimates the similarity of a
candidate pair, corrected for positions that agree by chance.  Pairs that can't
reach the threshold by that estimate are dropped, the others are confirmed on
their full sets.

Documents with equal sets are one node of the graph.  Within a band's bucket
every document is first compared with the bucket's smallest id only, which
settles close groups of any size in one comparison per document.  Where a
small bucket still holds several components, its documents are compared with
each other.  The documents of large ones, such as texts made from one template,
are grouped anew by their rarest shingles: two similar sets always share one of
those, and unlike ones hardly ever do, so no link is lost and the work grows
with the number of documents, not of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riverbend.llm.components import connected_components
from riverbend.llm.key_filter import key_filter, maybe_in
from riverbend.llm.packed import (MIX_A, NOT_BLANK, id_and, mix, pieces, shingle_hashes, slices, small_batches,
                                  words)
from riverbend.llm.spread_join import spread_lookup
from riverbend.llm.stored import stored
from riverbend.session import ship_package


@dataclass(frozen=True)
class NearDuplicates:
    """Settings: a pair is linked when ``100 * shared >= percent * all`` shingles.

    With 24 bands of 4 minima a pair at 80 percent is missed with a chance of
    3 in a million.  ``margin`` is how far below the threshold an estimate may
    lie: seven standard deviations of the estimate from 96 positions.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 24
    rows: int = 4
    low_bits: int = 4
    margin: float = 0.3
    block: int = 256


#: Counters for how common shingles are; shingles with the same remainder share one.
COUNTERS = 1 << 20


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than ``width`` has its whole sequence as its only
    shingle, one without words has none.
    """
    for piece in pieces(texts):
        found = words(piece, NOT_BLANK)
        for first, last in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
            hashes = found.hashes[first:last]
            yield np.unique(shingle_hashes(hashes, min(width, len(hashes)))) if last > first else hashes


def minima(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 512):
        np.minimum(least, (shingles[k:k + 512] * factors[:, None]).min(axis=1), out=least)
    return least


def pack_low_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Keep the lowest ``bits`` of every value after mixing, packed into 64-bit integers."""
    low = mix(values.copy()) & np.uint64((1 << bits) - 1)
    each = 64 // bits
    low = np.append(low, np.zeros(-len(low) % each, np.uint64)).reshape(-1, each)
    return np.bitwise_or.reduce(low << (np.arange(each, dtype=np.uint64) * np.uint64(bits)), axis=1)


def signatures(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """Per document (``id``, ``text``): set size, a 128-bit digest of the set, band keys, packed minima."""
    n_hashes = how.bands * how.rows
    factors = np.random.default_rng(7).integers(1 << 62, size=n_hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, wholes, keys, packed = [], [], [], []
            for shingles in shingle_sets(batch.column(1), how.shingle_words):
                least = minima(shingles, factors)
                key = np.arange(how.bands, dtype=np.uint64)
                for column in least.reshape(how.bands, how.rows).T:
                    key = mix(key * MIX_A + column)
                sizes.append(len(shingles))
                wholes.append(np.array([shingles.sum(), mix(shingles.copy()).sum()], dtype=np.uint64).tobytes())
                keys.append(key.view(np.int64))
                packed.append(pack_low_bits(least, how.low_bits).view(np.int64))
            if sizes:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(wholes, pa.binary()),
                     pa.array(keys, pa.list_(pa.int64())), pa.array(packed, pa.list_(pa.int64()))],
                    names=["id", "size", "whole", "keys", "packed"])

    return docs.select("id", "text").mapInArrow(
        run, id_and(docs.schema["id"], "size bigint, whole binary, keys array<bigint>, packed array<bigint>"))


def estimated_similarity(a: Column, b: Column, how: NearDuplicates) -> Column:
    """Share of equal positions in two packed signatures, less what chance adds."""
    lanes = sum(1 << k for k in range(0, 64, how.low_bits))
    lanes -= (1 << 64) if lanes >= 1 << 63 else 0

    def unequal(x: Column, y: Column) -> Column:
        differ = x.bitwiseXOR(y)
        for k in range(1, how.low_bits):
            differ = differ.bitwiseOR(F.shiftrightunsigned(x.bitwiseXOR(y), k))
        return F.bit_count(differ.bitwiseAND(F.lit(lanes)))

    wrong = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    chance = 2.0 ** -how.low_bits
    return (1 - wrong / (how.bands * how.rows) - chance) / (1 - chance)


def _shingles(docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """The full shingle set of each document: ``id``, ``shingles``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), how.shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["id", "shingles"])

    return docs.select("id", "text").mapInArrow(run, id_and(docs.schema["id"], "shingles array<bigint>"))


def confirmed(pairs: DataFrame, docs: DataFrame, how: NearDuplicates) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    sets = _shingles(docs, how)
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    together = F.size("of_a") + F.size("of_b") - shared
    return pairs.join(right, "b").join(left, "a").filter(100 * shared >= how.percent * together).select("a", "b")


def _chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id may be among ``ids``; wide rows aren't shuffled for it."""
    key = F.xxhash64("id")
    return maybe_in(docs, key, key_filter(ids, key), "__in").filter("__in").drop("__in")


def open_groups(members: DataFrame) -> DataFrame:
    """The ``members`` (``bucket``, ``id``, ``component``) of buckets that hold several components.

    Adds the bucket's largest component, ``main``, its size ``n_main``, and the
    number ``n_others`` of the other members.  Buckets often repeat others with
    the same documents; one of them is enough.
    """
    parts = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("same"))
    groups = parts.groupBy("bucket").agg(
        F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("n"),
        F.sum("same").alias("same")).filter("n > largest.size")
    groups = groups.groupBy("n", "same").agg(F.min_by(F.struct("bucket", "largest"), "bucket").alias("one"))
    return members.join(groups.select(
        "one.bucket", F.col("one.largest.component").alias("main"), F.col("one.largest.size").alias("n_main"),
        (F.col("n") - F.col("one.largest.size")).alias("n_others")), "bucket")


def by_rarest_shingles(sets: DataFrame, how: NearDuplicates) -> DataFrame:
    """Put each document (``id``, ``component``, ``shingles``) into a bucket per rare shingle.

    Of two sets similar enough, each has so few shingles that the other lacks
    that they share one of their rarest ``size - needed + 1``, in any order that
    is the same for all.  Rarity is read off a table of counters whose size
    doesn't depend on the data; it decides how small the buckets get, never
    which links are found.
    """
    counter = F.pmod("shingle", F.lit(COUNTERS)).alias("counter")
    counted = sets.select(F.explode("shingles").alias("shingle")).groupBy(counter).count().toArrow()
    common = np.zeros(COUNTERS, dtype=np.int64)
    common[counted["counter"].to_numpy()] = counted["count"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest = []
            for shingles in batch.column(2):
                shingles = np.asarray(shingles.values)
                often = common[shingles % COUNTERS]
                needed = -(-how.percent * len(shingles) // 100)
                first = np.lexsort((shingles, often))[:len(shingles) - needed + 1]
                rarest.append(shingles[first[often[first] > 1]])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rarest, pa.list_(pa.int64()))],
                                             names=["id", "component", "rarest"])

    columns = sets.select("id", "component", "shingles")
    schema = StructType([*columns.schema.fields[:2], StructField("rarest", columns.schema["shingles"].dataType)])
    return columns.mapInArrow(run, schema).select(F.explode("rarest").alias("bucket"), "id", "component").distinct()


def compare_blocks(members: DataFrame, how: NearDuplicates) -> DataFrame:
    """Links between documents of different components that share a bucket.

    ``members`` are those of ``open_groups`` with their ``shingles``.  The main
    component of a bucket and its other members are each dealt into blocks.
    Every block of others meets every block of the main component and of the
    others, so each group has a bounded size, and a component isn't compared
    with itself however large it is.  Of all links in a group only a spanning
    forest is returned, never all pairs.
    """
    def blocks(size: str) -> Column:
        return F.ceil(F.col(size) / how.block).cast("int")

    def cells(numbers: Column, kind: str, first, second) -> Column:
        return F.transform(numbers, lambda k: F.xxhash64("bucket", F.lit(kind), first(k), second(k)))

    of_main, of_others = (F.sequence(F.lit(0), blocks(size) - 1) for size in ("n_main", "n_others"))
    is_main = F.col("component") == F.col("main")
    own = F.pmod(F.xxhash64("id"), F.when(is_main, blocks("n_main")).otherwise(blocks("n_others"))).cast("int")
    with_main = cells(of_main, "main", lambda k: k, lambda k: own)
    with_others = cells(F.filter(of_others, lambda k: k != own), "others",
                        lambda k: F.least(k, own), lambda k: F.greatest(k, own))
    met = F.when(is_main, cells(of_others, "main", lambda k: own, lambda k: k)).otherwise(F.concat(with_main, with_others))
    dealt = members.select(F.explode(met).alias("cell"), "id", "component", "shingles")
    ends = StructType([StructField(name, members.schema["id"].dataType) for name in "ab"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(),
                       (np.asarray(s.values) for s in batch.column(3)))
            for row in rows:
                if held and held[0][0] != row[0]:
                    yield from linked(held)
                    held = []
                held.append(row)
        yield from linked(held)

    def linked(group: list[tuple]) -> Iterator[pa.RecordBatch]:
        group = list({row[1]: row for row in group}.values())
        if len({row[2] for row in group}) < 2:
            return
        ids, sets = [row[1] for row in group], [row[3] for row in group]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        column = np.cumsum(often > 1) - 1
        several = often[code] > 1
        owner, code = owner[several], column[code[several]]
        shared = np.zeros((len(sets), len(sets)), dtype=np.float32)
        order = np.argsort(code, kind="stable")
        owner, code = owner[order], code[order]
        for first in range(0, int(code.max(initial=-1)) + 1, 4096):
            a, b = np.searchsorted(code, [first, first + 4096])
            present = np.zeros((len(sets), 4096), dtype=np.float32)
            present[owner[a:b], code[a:b] - first] = 1
            shared += present @ present.T
        together = sizes[:, None] + sizes - shared
        near = 100 * shared >= how.percent * together
        component = np.unique([str(row[2]) for row in group], return_inverse=True)[1]
        links = []
        for i, j in zip(*np.nonzero(np.triu(near, 1) & (component[:, None] != component))):
            if component[i] != component[j]:
                links.append((ids[i], ids[j]))
                component[component == component[j]] = component[i]
        if links:
            yield pa.RecordBatch.from_pandas(pd.DataFrame(links, columns=["a", "b"]), preserve_index=False)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, ends)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    how: NearDuplicates = NearDuplicates()) -> DataFrame:
    """Group near duplicates: ``id_col``, ``n_shingles``, ``component_id``, ``kept``.

    ``component_id`` is the smallest id that can be reached over links, the
    document's own included; that document is the one kept.  Texts without
    words, null ones too, are linked with nothing, and so are rows without an
    id, whose ``component_id`` is null and which are kept.  Rows that repeat an
    id are kept or dropped together.
    """
    spark = docs.sparkSession
    ship_package(spark)
    small_batches(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    named = rows.filter(F.col("id").isNotNull())
    prints = stored(signatures(named, how))

    nodes = (prints.filter("size > 0").groupBy("whole")
             .agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                  F.min_by(F.struct("keys", "packed"), "id").alias("first"))
             .select("whole", "id", "copies", "first.*"))
    buckets = nodes.select("id", F.explode("keys").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = stored(buckets.join(shared, "bucket"))

    packed_a = nodes.select(F.col("id").alias("a"), F.col("packed").alias("packed_a"))
    packed_b = nodes.select(F.col("id").alias("b"), F.col("packed").alias("packed_b"))
    pairs = members.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    likely = estimated_similarity(F.col("packed_a"), F.col("packed_b"), how) >= how.percent / 100 - how.margin
    pairs = stored(pairs.join(packed_b, "b").join(packed_a, "a").filter(likely).select("a", "b"))
    involved = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    links = stored(confirmed(pairs, _chosen(named, involved), how))
    components = connected_components(links)

    labelled = (members.filter("n > 2").join(components, F.col("id") == F.col("node"), "left")
                .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    left = stored(open_groups(labelled))
    if not left.isEmpty():
        sets = _shingles(_chosen(named, left.select("id")), how)
        is_large = F.col("n_main") + F.col("n_others") > how.block
        crowded = left.filter(is_large).select("id", "component").distinct()
        if not crowded.isEmpty():
            sets = stored(sets)
            regrouped = stored(by_rarest_shingles(crowded.join(sets, "id"), how))
            left = left.filter(~is_large).unionByName(open_groups(regrouped))
        more = compare_blocks(left.join(sets, "id"), how)
        components = connected_components(links.unionByName(more))

    # Sets with a single document and no links need no lookup: they are their own component.
    classes = (nodes.join(components, F.col("id") == F.col("node"), "left")
               .filter("copies > 1 or component is not null")
               .select(F.col("whole").alias("set"), F.coalesce("component", "id").alias("component")))
    grouped = spread_lookup(prints.select("id", "size", "whole"), "whole", classes, "set", spread_by="id")
    result = grouped.select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
    nameless = _shingles(rows.filter(F.col("id").isNull()), how).select(
        "id", F.size("shingles").cast("long").alias("n_shingles"), F.col("id").alias("component_id"))
    return result.unionByName(nameless).withColumn(
        "kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))).withColumnRenamed("id", id_col)


def near_duplicate_documents(spark, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, by pairs of neighbouring words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs, how=NearDuplicates(shingle_words=2))
