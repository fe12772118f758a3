"""Word counts at a moment: running counts, answers as of a time, and rolling top lists.

Time is cut into slices of an hour.  How often a word had occurred by some
moment is the sum of its counts in all earlier slices plus its count within the
moment's own slice.  So a message that arrives late only touches its slice, and
a frequent word is spread over as many tasks as there are slices.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riverbend.session import ship_package
from riverbend.streaming.runner import start_stream, write_batch

SLICE_SECONDS = 3600
#: Within a slice, words are dealt over so many groups of state.
SHARES = 4
ORDER = ["timestamp", "partition", "offset", "pos"]
OCCURRENCE = ("partition int, offset long, timestamp timestamp, pos int, word string, slice long, n long, "
              "in_order boolean")
STATE = "words array<string>, counts array<long>, latest timestamp, partition int, offset long"


def time_slice(moment: str) -> Column:
    return F.floor(F.unix_micros(moment) / (SLICE_SECONDS * 1_000_000))


# -- running counts -----------------------------------------------------------

def _count_on(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Number the new occurrences of one group of words in one slice, going on from the counts in its state."""
    words, counts, *latest = state.get if state.exists else ([], [], None, 0, 0)
    known = dict(zip(words, counts))
    new = pd.concat(list(parts)).sort_values(ORDER)
    by_word = new.groupby("word", sort=False)
    new["n"] = by_word.cumcount() + 1 + new["word"].map(known).fillna(0).astype("int64")

    def place(row: int) -> tuple:
        return new["timestamp"].iat[row], new["partition"].iat[row], new["offset"].iat[row]

    last = None if latest[0] is None else (pd.Timestamp(latest[0]), *latest[1:])
    late = 0 if last is None else bisect_right(range(len(new)), last, key=place)
    new["in_order"] = np.arange(len(new)) >= late
    known.update(by_word["n"].max().items())
    moment, partition, offset = max(place(-1), last or place(-1))
    state.update((list(known), [int(n) for n in known.values()], moment.to_pydatetime(), int(partition), int(offset)))
    # With the occurrences of a word side by side, later shuffles by word are smaller.
    together = by_word.ngroup().argsort(kind="stable")
    yield new.iloc[together][["partition", "offset", "timestamp", "pos", "word", "slice", "n", "in_order"]]


def counted_occurrences(tokens: DataFrame) -> DataFrame:
    """A stream of tokens, each numbered among the occurrences of its word in its time slice.

    Counts per word and slice live in the query's state.  ``in_order`` is false
    for a token that came after later ones of its slice.
    """
    ship_package(tokens.sparkSession)
    groups = tokens.withColumn("slice", time_slice("timestamp")).withColumn(
        "share", F.pmod(F.xxhash64("word"), F.lit(SHARES)).cast("int"))
    return groups.groupBy("slice", "share").applyInPandasWithState(
        _count_on, OCCURRENCE, STATE, "append", GroupStateTimeout.NoTimeout)


def running_counts(occurrences: DataFrame) -> DataFrame:
    """Per stored occurrence its word's count so far, in order of timestamp, partition, offset and position.

    Numbers within a slice are taken as the stream wrote them.  Only words of
    which a slice got late tokens are numbered again there, and only the time
    span with late tokens is read for it.
    """
    key = ["word", "slice"]
    totals = occurrences.groupBy(*key).agg(F.max("n").alias("total"), (~F.every("in_order")).alias("again"))
    earlier = Window.partitionBy("word").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*key, "again", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    late = occurrences.filter("not in_order")
    touched = F.col("slice").between(late.agg(F.min("slice")).scalar(), late.agg(F.max("slice")).scalar())
    renumbered = occurrences.filter(touched).join(before.filter("again"), key).withColumn(
        "n", F.row_number().over(Window.partitionBy(*key).orderBy(*ORDER)))
    return occurrences.join(before.filter("not again"), key).unionByName(renumbered).select(
        "partition", "offset", "pos", "word", (F.col("before") + F.col("n")).cast("long").alias("count"))


# -- answers as of a moment -----------------------------------------------------

def counts_until(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """``asked`` (``word``, ``moment``, any other columns) with ``count``: how often the word occurs
    in ``counts`` (``word``, ``moment``, ``n``) up to and including that moment."""
    counts = counts.withColumn("slice", time_slice("moment"))
    marks = asked.select("word", "moment").distinct().withColumn("slice", time_slice("moment"))
    points = counts.select("word", "slice", "moment", "n", F.lit(False).alias("is_mark")).unionByName(
        marks.select("word", "slice", "moment", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_mark")))
    slices = points.groupBy("word", "slice").agg(F.sum("n").alias("n"), F.max("is_mark").alias("is_mark"))
    earlier = Window.partitionBy("word").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select("word", "slice", "is_mark", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    before = before.filter("is_mark").drop("is_mark")
    so_far = Window.partitionBy("word", "slice").orderBy("moment").rangeBetween(Window.unboundedPreceding, 0)
    inside = points.join(before, ["word", "slice"]).withColumn("count", F.col("before") + F.sum("n").over(so_far))
    return asked.join(inside.filter("is_mark").select("word", "moment", "count"), ["word", "moment"])


ANSWER = "request_id long, total long"


def start_live_answers(messages: DataFrame, requests: DataFrame, output: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Answer requests from word counts as they stood when asked, while both keep arriving.

    ``messages`` and ``requests`` are streams of tokens: (``moment``, ``word``)
    and (``request_id``, ``moment``, ``word``), with a null word for a request
    without any.  A request and an occurrence are put together once: in the
    batch that brings the later of the two, whichever it is.  Each batch writes
    what it adds to answers, so an answer is the sum over all batches and
    ``read_answers`` can tell it at any time.  A batch repeated after a failure
    replaces its own output.
    """
    spark = messages.sparkSession
    both = messages.select(F.lit(None).cast("long").alias("request_id"), "moment", "word").unionByName(
        requests.select("request_id", "moment", "word"))

    def earlier(name: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        rows = spark.read.schema(f"{schema}, batch_id long").parquet(f"{output}/{name}")
        return rows.filter(F.col("batch_id") < batch_id).drop("batch_id")

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch.filter("request_id is null").groupBy("word", "moment").agg(F.count("*").alias("n")),
                        f"{output}/counts", batch_id)
            write_batch(batch.filter("request_id is not null").groupBy("request_id", "word", "moment").agg(
                F.count("*").alias("times")), f"{output}/requests", batch_id)
        finally:
            batch.unpersist()
        new_counts = spark.read.parquet(f"{output}/counts/batch_id={batch_id}")
        new_requests = spark.read.parquet(f"{output}/requests/batch_id={batch_id}")
        old_counts = earlier("counts", "word string, moment timestamp, n long", batch_id)
        old_requests = earlier("requests", "request_id long, word string, moment timestamp, times long", batch_id)
        first = new_counts.agg(F.min("moment")).first()[0]
        touched = old_requests.filter(F.col("moment") >= F.lit(first)) if first else old_requests.limit(0)
        found = counts_until(new_requests, old_counts.unionByName(new_counts)).unionByName(
            counts_until(touched, new_counts))
        added = found.select("request_id", (F.col("count") * F.col("times")).alias("total")).unionByName(
            new_requests.select("request_id", F.lit(0).cast("long").alias("total")))
        write_batch(added.groupBy("request_id").agg(F.sum("total").alias("total")), f"{output}/answers", batch_id)

    return start_stream(both, checkpoint, sink=answer, trigger=trigger)


def read_answers(spark: SparkSession, output: str) -> DataFrame:
    """One row per request seen so far: ``request_id`` and ``total``."""
    added = spark.read.schema(f"{ANSWER}, batch_id long").parquet(f"{output}/answers")
    return added.groupBy("request_id").agg(F.sum("total").alias("total"))


# -- rolling top lists -------------------------------------------------------

TOP_LIST = "window_start timestamp, top array<struct<place: long, word: string>>"


def start_rolling_top(tokens: DataFrame, output: str, checkpoint: str, length: str = "1 hour", step: str = "10 minutes",
                      keep: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Keep the most frequent words of every sliding window of a stream of (``timestamp``, ``word``).

    Counts per window and word live in the query's state.  As they only grow,
    a window's new list comes from its old list and the words whose count
    changed; nothing else has to be looked at.  Each batch writes all lists anew
    (``keep`` words a window), and ``read_rolling_top`` reads the latest at any time.
    """
    spark = tokens.sparkSession
    counts = tokens.groupBy(F.window("timestamp", length, step).start.alias("window_start"), "word").agg(
        F.count("*").alias("count"))

    def renew(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("window_start", F.struct((-F.col("count")).alias("place"), "word").alias("entry"))
        if batch_id:
            old = read_lists(spark, output, F.lit(batch_id - 1)).select("window_start", F.explode("top").alias("entry"))
            changed = changed.unionByName(old)
        # A word in both has its larger, newer count first.
        entries = changed.groupBy("window_start", "entry.word").agg(F.min("entry").alias("entry"))
        ranked = entries.withColumn("rank", F.row_number().over(Window.partitionBy("window_start").orderBy("entry")))
        lists = ranked.filter(F.col("rank") <= keep).groupBy("window_start").agg(
            F.array_sort(F.collect_list("entry")).alias("top"))
        write_batch(lists.coalesce(1), output, batch_id)  # one file, so readers see all of it or nothing

    return start_stream(counts, checkpoint, sink=renew, output_mode="update", trigger=trigger)


def read_lists(spark: SparkSession, output: str, batch: Column | None = None) -> DataFrame:
    """The lists as one batch left them, by default the latest."""
    lists = spark.read.schema(f"{TOP_LIST}, batch_id long").parquet(output)
    wanted = lists.agg(F.max("batch_id")).scalar() if batch is None else batch
    return lists.filter(F.col("batch_id") == wanted).drop("batch_id")


def read_rolling_top(spark: SparkSession, output: str) -> DataFrame:
    """The current lists: ``window_start``, ``rank``, ``word`` and ``count``."""
    entries = read_lists(spark, output).select("window_start", F.posexplode("top").alias("rank", "entry"))
    return entries.select("window_start", (F.col("rank") + 1).cast("int").alias("rank"), "entry.word",
                          (-F.col("entry.place")).alias("count"))
