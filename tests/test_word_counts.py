"""Counts as of a moment while messages and requests arrive in any order, with stops in between."""

import datetime as dt
import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duckdb_results import assert_same_rows, duck
from riverbend.streaming import word_counts


def _add_file(rows, folder, name):
    """Add one file to a folder that a stream reads."""
    os.makedirs(folder, exist_ok=True)
    rows.coalesce(1).write.parquet(f"{folder}-{name}")
    (part,) = [f for f in os.listdir(f"{folder}-{name}") if f.endswith(".parquet")]
    shutil.copy(f"{folder}-{name}/{part}", f"{folder}/{name}.parquet")


def _halves(spark, path, column, late_first):
    rows = spark.read.parquet(path)
    middle = rows.select(F.percentile_approx(F.unix_micros(column), 0.5)).first()[0]
    late = F.unix_micros(column) > middle
    return [rows.filter(late), rows.filter(~late)] if late_first else [rows.filter(~late), rows.filter(late)]


@pytest.mark.parametrize("late_hour", [None, 2])
def test_only_hours_with_late_words_are_numbered_again(spark, late_hour):
    """Five hours of made-up occurrences; in one of them, the first word came last."""
    hours, minutes = range(5), range(4)
    rows = []
    for hour in hours:
        late = hour == late_hour
        for minute in minutes:
            came = (minute - 1) % len(minutes) if late else minute
            rows.append((0, 10 * hour + minute, dt.datetime(1970, 1, 1, hour, minute), 0, "a", hour, came + 1,
                         not (late and minute == 0)))
    ordered = spark.sparkContext.accumulator(0)

    @F.udf("timestamp")
    def counted(timestamp):
        ordered.add(1)
        return timestamp

    occurrences = spark.createDataFrame(rows, word_counts.OCCURRENCE).withColumn("timestamp", counted("timestamp"))
    counts = {row["offset"]: row["count"] for row in word_counts.running_counts(occurrences).collect()}
    assert [counts[10 * hour + minute] for hour in hours for minute in minutes] == list(range(1, 21))
    assert ordered.value == (0 if late_hour is None else len(minutes))


def test_occurrences_of_a_word_are_stored_side_by_side():
    """Made-up words in two batches; the second batch starts with a message from before the first one's last."""
    class State:
        exists = False

        def update(self, value):
            self.exists, self.get = True, value

    def count(*messages):
        rows = [(0, offset, pd.Timestamp(2020, 1, 1, 0, minute), pos, word, 0)
                for offset, minute, text in messages for pos, word in enumerate(text.split())]
        new = pd.DataFrame(rows, columns=["partition", "offset", "timestamp", "pos", "word", "slice"])
        (counted,) = word_counts._count_on((0, 0), iter([new[::2], new[1::2]]), state)
        return list(counted[["word", "offset", "pos", "n", "in_order"]].itertuples(index=False, name=None))

    state = State()
    assert count((0, 1, "a b a"), (2, 3, "b a")) == [
        ("a", 0, 0, 1, True), ("a", 0, 2, 2, True), ("a", 2, 1, 3, True), ("b", 0, 1, 1, True), ("b", 2, 0, 2, True)]
    assert count((1, 2, "b c"), (3, 3, "c b")) == [
        ("b", 1, 0, 3, False), ("b", 3, 1, 4, True), ("c", 1, 1, 1, False), ("c", 3, 0, 2, True)]
