"""The audit log as one typed table, kept by a stream: the base for later reports.

A log line is a clock reading, a level and ``audit: `` followed by ``name=value``
fields separated by tabs.  Lines of any other form go to a quarantine as they came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.logs import log_second
from riverbend.session import scratch_path
from riverbend.sources.topic import TOPIC_SCHEMA, TopicSource, table_topic
from riverbend.streaming.merged_table import merging_sink, read_merged
from riverbend.streaming.runner import read_batches, run_available, write_batch
from riverbend.streaming.seen_offsets import use_once

TEXT_FIELDS = ["ugi", "ip", "cmd", "src", "dst", "perm", "proto"]
RECORD = ("partition int, offset long, logged_at timestamp, allowed boolean, "
          + ", ".join(f"{name} string" for name in TEXT_FIELDS))
TABLE = f"{RECORD}, log_date date"
_CLOCK = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}"
_CLOCK_LENGTH = 23
_MARK = "audit: "


def logged_at(line: Column) -> Column:
    """The clock reading a line starts with, in UTC to the millisecond; null when it isn't a real one."""
    second = log_second(F.substring(line, 1, 10), F.substring(line, 12, 8))
    millis = F.substring(line, 21, 3).try_cast("int")
    return F.when(line.rlike(_CLOCK), F.timestamp_micros(F.unix_micros(second) + millis * 1000))


def _field(pieces: Column, name: str) -> Column:
    """The first field called ``name``; null when there is none or it says ``null``."""
    found = F.get(F.filter(pieces, lambda piece: piece.startswith(f"{name}=")), F.lit(0))
    return F.nullif(F.substr(found, F.lit(len(name) + 2)), F.lit("null"))


def with_fields(messages: DataFrame) -> DataFrame:
    """Add the typed fields of ``value``; ``logged_at`` is null where the message isn't a record."""
    mark = F.locate(_MARK, F.col("value"), _CLOCK_LENGTH + 1)
    read = messages.withColumn("logged_at", F.when(mark > 0, logged_at(F.col("value")))).withColumn(
        "pieces", F.split(F.substr("value", mark + len(_MARK)), "\t", -1))
    allowed = _field(F.col("pieces"), "allowed")
    return read.withColumns({
        "allowed": F.when(allowed == "true", True).when(allowed == "false", False),
        **{name: _field(F.col("pieces"), name) for name in TEXT_FIELDS}}).drop("pieces")


def keep_audit_table(spark: SparkSession, source: TopicSource, table: str, quarantine: str, checkpoint: str,
                     **merging) -> None:
    """Add everything available to the table, partitioned by log date, and to the quarantine.

    ``merging`` takes the settings of ``merging_sink``.
    """
    add = merging_sink(table, TABLE, "log_date", ["partition", "offset"], **merging)
    record_columns = [part.split()[0] for part in RECORD.split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        # What is read from the lines is stored for both outputs, and a line itself only if it goes to the quarantine.
        read = with_fields(batch).withColumn("value", F.when(F.col("logged_at").isNull(), F.col("value"))).persist()
        try:
            write_batch(read.filter("logged_at is null").select(*batch.columns), quarantine, batch_id)
            utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("logged_at") / 86400).cast("int"))
            add(read.filter("logged_at is not null").select(*record_columns, utc_day.alias("log_date")), batch_id)
        finally:
            read.unpersist()

    run_available(use_once(source.stream(spark)), checkpoint, sink=write)


def read_audit_table(spark: SparkSession, table: str) -> DataFrame:
    """The records, with the ``log_date`` that the table is partitioned by."""
    return read_merged(spark, table, TABLE)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return read_batches(spark, quarantine, TOPIC_SCHEMA).drop("batch_id")


def audit_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "audit-table")
    keep_audit_table(spark, table_topic(spark, tables_dir, "audit_messages"), f"{run}/table", f"{run}/quarantine",
                     f"{run}/checkpoint")
    return read_audit_table(spark, f"{run}/table").drop("log_date")


# -- the same result as DuckDB SQL, used by the tests --------------------------

_FIELDS_SQL = ", ".join(
    f"nullif(list_filter(pieces, lambda x: starts_with(x, '{name}='))[1][{len(name) + 2}:], 'null') AS {name}"
    for name in TEXT_FIELDS)

AUDIT_LOG_TABLE_SQL = f"""
WITH u AS (SELECT DISTINCT partition, "offset", value FROM audit_messages),
     r AS (SELECT partition, "offset", try_strptime(value[:23], '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
                  string_split(value[24 + strpos(value[24:], 'audit: ') + 6:], chr(9)) AS pieces
           FROM u WHERE regexp_matches(value, '{_CLOCK}') AND contains(value[24:], 'audit: ')),
     f AS (SELECT *, list_filter(pieces, lambda x: starts_with(x, 'allowed='))[1][9:] AS a FROM r)
SELECT partition, "offset", logged_at::TIMESTAMP AS logged_at,
       CASE a WHEN 'true' THEN true WHEN 'false' THEN false END AS allowed, {_FIELDS_SQL}
FROM f WHERE logged_at IS NOT NULL
"""
