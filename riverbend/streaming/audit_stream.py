"""Streaming jobs over the audit log topic.

* ``command_counts_per_batch`` - commands counted per 10-second batch of
  broker time.  Each micro-batch counts its own rows per (batch start,
  command) and appends them idempotently; the report sums the partial counts,
  so the result does not depend on where micro-batches happen to split.
* ``command_running_totals`` - a checkpointed streaming aggregate in update
  mode; every micro-batch appends the counts it changed to the output, and
  the report reads the totals from the aggregate's committed state.
* ``copy_topic_once`` - the topic copied into a table with one row per
  message: de-duplicated in checkpointed state, written by the exactly-once
  file sink.

Redelivered copies share ``(partition, offset)``.  The pairs seen so far are part
of each job's state, so a copy counts once however late it comes, and so does a
new message of a partition that has fallen behind.

``start_command_running_totals`` runs until it is stopped; its totals can be read
with ``running_totals`` meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbend.functions.logs import parse_audit
from riverbend.sources.topic import TopicSource, table_topic
from riverbend.session import scratch_path, unique_name
from riverbend.streaming.runner import (dedup_messages, drain, read_aggregate_state, read_batches, run_available,
                                        start_stream, write_batch)
from riverbend.streaming.seen_offsets import use_once

KEY = ["partition", "offset"]
BATCH_SECONDS = 10
#: Of each micro-batch, the latest counts are printed, so many rows at most; all are written.
REPORT_ROWS = 50


def batch_start(ts: str = "timestamp", seconds: int = BATCH_SECONDS):
    """Broker time floored to a multiple of ``seconds`` (UTC, zone-independent)."""
    secs = F.unix_seconds(F.col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def parsed_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    stream = source.stream(spark)
    parsed = parse_audit(stream, keep=["partition", "offset", "timestamp"])
    return dedup_messages(parsed, KEY)


def command_counts_per_batch(spark: SparkSession, source: TopicSource, output: str,
                             checkpoint: str, show: bool = False) -> DataFrame:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # Each micro-batch gets its own view and its own grouped count.
        view = unique_name("audit_batch")
        batch.select(batch_start().alias("batch_start"), "command").createOrReplaceTempView(view)
        counts = batch.sparkSession.sql(
            f"SELECT batch_start, command, count(*) AS invocation_count FROM {view} "
            "GROUP BY batch_start, command")
        write_batch(counts, output, batch_id)
        if show:
            written = batch.sparkSession.read.parquet(f"{output}/batch_id={batch_id}")
            written.orderBy(F.desc("batch_start"), F.desc("invocation_count"), "command").show(REPORT_ROWS, truncate=False)

    run_available(parsed_messages(spark, source), checkpoint, sink=per_batch)
    partial = read_batches(spark, output, "batch_start timestamp, command string, invocation_count long")
    return partial.groupBy("batch_start", "command").agg(
        F.sum("invocation_count").alias("invocation_count"))


def start_command_running_totals(spark: SparkSession, source: TopicSource, output: str, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Start keeping the totals; see ``start_stream`` for ``trigger``."""
    totals = parsed_messages(spark, source).groupBy("command").agg(F.count("*").alias("invocation_count"))
    return start_stream(totals, checkpoint, output_mode="update", trigger=trigger,
                        sink=lambda batch, batch_id: write_batch(batch, output, batch_id))


def running_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The totals as of the last finished micro-batch, also while the stream runs."""
    return read_aggregate_state(spark, checkpoint, ["invocation_count"]).select("command", "invocation_count")


def command_running_totals(spark: SparkSession, source: TopicSource, output: str, checkpoint: str) -> DataFrame:
    """Count everything available and return the totals."""
    drain(start_command_running_totals(spark, source, output, checkpoint))
    return running_totals(spark, checkpoint)


def copy_topic_once(spark: SparkSession, source: TopicSource, table_path: str,
                    checkpoint: str) -> DataFrame:
    run_available(use_once(source.stream(spark)), checkpoint, fmt="parquet", path=table_path)
    return spark.read.parquet(table_path).select("offset", "partition", "timestamp", "key", "value")


# -- queries over the input tables -------------------------------------------

def audit_command_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "audit-batches")
    return command_counts_per_batch(spark, table_topic(spark, tables_dir, "audit_messages"),
                                    f"{run}/out", f"{run}/checkpoint", show=True)


def audit_command_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "audit-totals")
    return command_running_totals(spark, table_topic(spark, tables_dir, "audit_messages"),
                                  f"{run}/out", f"{run}/checkpoint")


def audit_messages_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "audit-copy")
    return copy_topic_once(spark, table_topic(spark, tables_dir, "audit_messages"),
                           f"{run}/table", f"{run}/checkpoint")


AUDIT_MESSAGES_DEDUPLICATED_SQL = """
SELECT DISTINCT "offset", partition, timezone('UTC', timestamp) AS timestamp, key, value FROM audit_messages
"""
