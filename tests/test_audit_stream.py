import os

import pytest

from duckdb_results import assert_same_rows, duck
from riverbend.plans import audit
from riverbend.sources.topic import TopicSource
from riverbend.streaming import audit_stream as st


def test_counts_per_batch_match_sql(spark, sf001):
    assert_same_rows(st.audit_command_counts(spark, sf001), duck(audit.AUDIT_COMMAND_COUNTS_PER_BATCH_SQL, sf001))


def test_running_totals_match_sql(spark, odd):
    assert_same_rows(st.audit_command_running_totals(spark, odd), duck(audit.AUDIT_COMMAND_TOTALS_SQL, odd))


def test_dedup_copy_matches_sql(spark, odd):
    assert_same_rows(st.audit_messages_deduplicated(spark, odd), duck(st.AUDIT_MESSAGES_DEDUPLICATED_SQL, odd))


def _split_topic(spark, tables, folder, parts):
    """Write the audit topic as several files, ordered by broker time, with copies spread out."""
    df = spark.read.parquet(os.path.join(tables, "audit_messages.parquet"))
    rows = sorted(df.collect(), key=lambda r: (r.timestamp, r.partition, r.offset))
    size = len(rows) // parts + 1
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{folder}/part{i}")
    return [f"{folder}/part{i}" for i in range(parts)]


def test_restart_neither_loses_nor_repeats(spark, odd, tmp_dir):
    staged = _split_topic(spark, odd, f"{tmp_dir}/staged", 4)
    topic_dir = f"{tmp_dir}/topic"
    os.makedirs(topic_dir)
    source = TopicSource.files(topic_dir, max_files_per_trigger=1)
    # first run sees two files, second run (same checkpoint) the rest
    for i in range(2):
        os.rename(f"{staged[i]}/" + [f for f in os.listdir(staged[i]) if f.endswith(".parquet")][0],
                  f"{topic_dir}/m{i}.parquet")
    st.copy_topic_once(spark, source, f"{tmp_dir}/table", f"{tmp_dir}/ck")
    totals_1 = st.command_running_totals(spark, source, f"{tmp_dir}/tot", f"{tmp_dir}/ck2")
    for i in range(2, 4):
        os.rename(f"{staged[i]}/" + [f for f in os.listdir(staged[i]) if f.endswith(".parquet")][0],
                  f"{topic_dir}/m{i}.parquet")
    copied = st.copy_topic_once(spark, source, f"{tmp_dir}/table", f"{tmp_dir}/ck")
    assert_same_rows(copied, duck(st.AUDIT_MESSAGES_DEDUPLICATED_SQL, odd))
    totals = st.command_running_totals(spark, source, f"{tmp_dir}/tot", f"{tmp_dir}/ck2")
    assert_same_rows(totals, duck(audit.AUDIT_COMMAND_TOTALS_SQL, odd))
    per_batch = st.command_counts_per_batch(spark, source, f"{tmp_dir}/pb", f"{tmp_dir}/ck3")
    assert_same_rows(per_batch, duck(audit.AUDIT_COMMAND_COUNTS_PER_BATCH_SQL, odd))
