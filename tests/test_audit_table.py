"""The typed audit table, its merged folders, and messages used once."""

import os

import numpy as np
import pytest
from duckdb_results import assert_same_rows, duck
from pyspark.sql import functions as F

from riverbend.sources.topic import TOPIC_SCHEMA, TopicSource
from riverbend.streaming import audit_table
from riverbend.streaming.merged_table import current_folders
from riverbend.streaming.seen_offsets import BLOCK, unseen


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    assert_same_rows(audit_table.audit_log_table(spark, tables), duck(audit_table.AUDIT_LOG_TABLE_SQL, tables))


def test_each_place_is_new_once():
    seen, rng = np.zeros(BLOCK // 8, np.uint8), np.random.default_rng(5)
    known = set()
    for _ in range(20):
        places = rng.integers(0, BLOCK, 500)
        expected = []
        for place in places.tolist():
            expected.append(place not in known)
            known.add(place)
        assert unseen(seen, places).tolist() == expected


def test_merges_while_growing_and_resumes(spark, odd, tmp_dir):
    """One file a micro-batch, in two runs; copies of a message fall into different files."""
    messages = spark.read.schema(TOPIC_SCHEMA).parquet(f"{odd}/audit_messages.parquet")
    rows = messages.collect()
    topic = f"{tmp_dir}/topic"
    paths = [f"{tmp_dir}/{name}" for name in ("table", "quarantine", "checkpoint")]
    source = TopicSource.files(f"{topic}/*", max_files_per_trigger=1)
    for run, shares in enumerate((range(0, 5), range(5, 11))):
        for share in shares:
            spark.createDataFrame(rows[share::11], TOPIC_SCHEMA).coalesce(1).write.parquet(f"{topic}/{share}")
        audit_table.keep_audit_table(spark, source, *paths, fan_in=2, levels=3, keep_seconds=0)
    table = audit_table.read_audit_table(spark, paths[0])
    assert_same_rows(table.drop("log_date"), duck(audit_table.AUDIT_LOG_TABLE_SQL, odd))
    aside = audit_table.read_quarantine(spark, paths[1])
    assert table.count() + aside.count() == messages.select("partition", "offset").distinct().count()
    assert current_folders(spark, paths[0]) == [(0, 7), (8, 9), (10, 10)]
    # Only what the second run merged itself is deleted by it.
    assert "batches=6-6" not in os.listdir(paths[0])


def test_each_line_is_parsed_once(spark, odd, tmp_dir, monkeypatch):
    """The quarantine, the table and its division into files share what was read from the lines."""
    parsed, with_fields = spark.sparkContext.accumulator(0), audit_table.with_fields

    @F.udf("string")
    def counted(line):
        parsed.add(1)
        return line

    monkeypatch.setattr(audit_table, "with_fields",
                        lambda messages: with_fields(messages.withColumn("value", counted("value"))))
    source = TopicSource.files(odd, glob="audit_messages.parquet")
    audit_table.keep_audit_table(spark, source, *[f"{tmp_dir}/{name}" for name in ("table", "quarantine", "checkpoint")])
    messages = source.batch(spark).dropDuplicates(["partition", "offset"])
    assert parsed.value == messages.count()
    aside = audit_table.read_quarantine(spark, f"{tmp_dir}/quarantine")
    as_they_came = with_fields(messages).filter("logged_at is null").select(aside.columns)
    assert aside.exceptAll(as_they_came).isEmpty() and aside.count() == as_they_came.count() > 0


def test_unfinished_merge_is_not_read(spark, tmp_dir):
    for span, done in (("0-0", True), ("1-1", True), ("0-1", False), ("2-2", True)):
        os.makedirs(f"{tmp_dir}/batches={span}")
        if done:
            open(f"{tmp_dir}/batches={span}/_SUCCESS", "w").close()
    assert current_folders(spark, tmp_dir) == [(0, 0), (1, 1), (2, 2)]
    open(f"{tmp_dir}/batches=0-1/_SUCCESS", "w").close()
    assert current_folders(spark, tmp_dir) == [(0, 1), (2, 2)]


def test_fields_of_lines(spark):
    """Made-up audit log lines."""
    good = "2015-11-20 10:15:01,250 INFO  audit: allowed=no\tip=\tsrc=/a/cmd=x\tcmd=open\tcmd=delete\tdst=null\tjunk"
    lines = [good, "2015-02-30 10:15:01,250 INFO audit: allowed=true", "2015-11-20 10:15:01,250 WARN nothing", "", None,
             "audit: allowed=true 2015-11-20 10:15:01,250", "2015-11-20 10:15:01,250audit: allowed=false"]
    found = audit_table.with_fields(spark.createDataFrame([(line,) for line in lines], "value string")).collect()
    assert [row["logged_at"] is not None for row in found] == [True, False, False, False, False, False, True]
    first = found[0]
    assert first["logged_at"].microsecond == 250_000
    assert [first[c] for c in ("allowed", "ip", "cmd", "src", "dst", "perm")] == [None, "", "open", "/a/cmd=x", None, None]
    assert found[6]["allowed"] is False
