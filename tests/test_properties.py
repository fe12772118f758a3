"""Properties checked on generated input against plain-Python definitions."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbend.functions.text import split_drop_trailing, split_keep_empty, split_whitespace
from riverbend.plans import salaries

ALPHABET = "ab \t\n\u00a0\u2003\u2007\u001f\u0085."  # spaces, no-break spaces, a separator, NEL
JAVA_WHITESPACE = re.compile("[ \t\n\x0b\x0c\r\x1c-\x1f\u1680\u2000-\u2006\u2008-\u200a"
                             "\u2028\u2029\u205f\u3000]+")


def drop_trailing(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def whitespace_runs(s):
    return [t for t in JAVA_WHITESPACE.split(s) if t]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=8), min_size=50, max_size=200))
def test_splitters_match_their_definitions(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select("i", split_drop_trailing("s").alias("d"), split_keep_empty("s").alias("k"),
                     split_whitespace("s").alias("w")).collect()
    for r in rows:
        s = texts[r.i]
        assert r.d == drop_trailing(s), s
        assert r.k == s.split(" "), s
        assert r.w == whitespace_runs(s), s


def test_deviations_sum_to_zero_per_zip(spark, sf001):
    dev = salaries.deviation_from_zip_mean_age_query(spark, sf001)
    sums = dev.groupBy("zipcode").agg(F.sum("mean_age_diff").alias("s")).collect()
    assert all(r.s is None or abs(r.s) < 1e-6 for r in sums)


def test_word_counts_do_not_depend_on_partitioning(spark, sf001):
    from riverbend.plans import words
    lines = words.read_table(spark, sf001, "prose_lines")
    one = sorted(map(tuple, words.word_counts(lines.coalesce(1)).collect()))
    many = sorted(map(tuple, words.word_counts(lines.repartition(13)).collect()))
    assert one == many
