"""Reports over the file-system audit log topic.

Messages redelivered by the broker repeat with the same ``(partition,
offset)``.  Every report parses first and de-duplicates the *parsed* rows,
so the shuffle that removes copies carries a handful of short strings per
message instead of whole (possibly very long) log lines.  All counts are
partial-then-final aggregates: the one client address that sends a tenth of
the traffic costs one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.functions.logs import log_hour, log_second, parse_audit
from riverbend.operators.relational import ranked_top_k
from riverbend.sources.tables import read_table

MESSAGE_KEY = ["partition", "offset"]


def audit_records(messages: DataFrame, columns: Sequence[str] = ("date", "time", "ip", "command")) -> DataFrame:
    """One row per distinct matching message: partition, offset and ``columns``."""
    parsed = parse_audit(messages, keep=MESSAGE_KEY)
    return parsed.select(*MESSAGE_KEY, *columns).distinct()  # copies of a message agree in every column


def command_counts_hourly(records: DataFrame) -> DataFrame:
    hourly = records.select(log_hour("date", "time").alias("log_hour"), "command")
    return (hourly.filter(F.col("log_hour").isNotNull())
            .groupBy("log_hour", "command").agg(F.count("*").alias("invocation_count")))


def client_daily_activity(records: DataFrame) -> DataFrame:
    return records.groupBy("date", "ip").agg(
        F.count("*").alias("requests"), F.countDistinct("command").alias("distinct_commands"))


def client_sessions(records: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each client's requests cut into sessions where it was silent for ``gap_minutes`` or longer.

    Two neighbouring requests within one slot of the clock as long as the gap are always of
    one session.  So requests are first counted per slot and command, and only these
    counts of a client are put in order: a busy client has hardly more of them than a quiet
    one.  They stay where they were ordered, and the records are read once.
    """
    gap = gap_minutes * 60
    second = F.unix_seconds(log_second("date", "time"))
    timed = records.select("ip", "command", second.alias("second")).filter("second is not null")
    by_command = timed.groupBy("ip", F.floor(F.col("second") / gap).alias("slot"), "command").agg(
        F.min("second").alias("first"), F.max("second").alias("last"), F.count("*").alias("requests"))
    in_order = Window.partitionBy("ip").orderBy("slot")
    begin = F.min("first").over(in_order.rangeBetween(Window.currentRow, Window.currentRow))
    silent = begin - F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1))
    begins = by_command.withColumn("start", F.when(silent.isNull() | (silent >= gap), begin))
    session = F.max("start").over(in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return begins.withColumn("session", session).groupBy("ip", "session").agg(
        F.timestamp_seconds(F.min("first")).alias("started"), F.timestamp_seconds(F.max("last")).alias("ended"),
        F.sum("requests").alias("requests"), F.countDistinct("command").alias("distinct_commands")).drop("session")


def top_clients(records: DataFrame, k: int = 10) -> DataFrame:
    counts = records.groupBy("ip").agg(F.count("*").alias("requests"))
    return ranked_top_k(counts, [F.desc("requests"), F.asc("ip")], k)


def distinct_clients_per_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    return records.groupBy("date").agg(
        F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_clients"))


def access_records(messages: DataFrame) -> DataFrame:
    """Matching messages with the requesting user (the ``ugi=`` name) and whether
    access was allowed; one row per distinct message."""
    parsed = parse_audit(messages, keep=MESSAGE_KEY + ["value"])
    user = F.nullif(F.regexp_extract("value", r"ugi=([^\s(]+)", 1), F.lit(""))
    allowed = F.nullif(F.regexp_extract("value", r"allowed=(\w+)", 1), F.lit(""))
    return (parsed.select(*MESSAGE_KEY, user.alias("user"), "command", allowed.alias("allowed"))
            .distinct())


def delivery_lateness(messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per log hour: messages, and the median (approximate, rank error about
    1/``accuracy``) and largest delay in seconds of broker time behind the
    logged time; one count per distinct message.  The largest delay bounds the
    watermark that event-time windows need."""
    parsed = parse_audit(messages, keep=MESSAGE_KEY + ["timestamp"]).distinct()
    logged = log_second("date", "time")
    delay = (F.unix_micros("timestamp") - F.unix_micros(logged)) / F.lit(1e6)
    timed = parsed.select(log_hour("date", "time").alias("log_hour"), delay.alias("delay"))
    return (timed.filter(F.col("log_hour").isNotNull())
            .groupBy("log_hour").agg(F.count("*").alias("messages"),
                                     F.percentile_approx("delay", 0.5, accuracy).alias("median_delay_s"),
                                     F.max("delay").alias("max_delay_s")))


def denied_requests(access: DataFrame) -> DataFrame:
    """Per user and command with at least one refusal: requests, refusals, and their share."""
    refused = F.col("allowed") == "false"
    grouped = access.groupBy("user", "command").agg(
        F.count("*").alias("requests"), F.count(F.when(refused, 1)).alias("denied"))
    return grouped.filter(F.col("denied") > 0).withColumn(
        "denied_share", F.col("denied") / F.col("requests"))



def commands_per_user_daily(messages: DataFrame) -> DataFrame:
    """Per log date, requesting user and command, the number of matching messages."""
    user = F.nullif(F.regexp_extract("value", r"ugi=(\S*)", 1), F.lit(""))
    parsed = parse_audit(messages, keep=MESSAGE_KEY + ["value"]).withColumn("user", user)
    return (parsed.select(*MESSAGE_KEY, "date", "user", "command").distinct()
            .groupBy("date", "user", "command").agg(F.count("*").alias("requests")))


def path_usage(messages: DataFrame) -> DataFrame:
    """For every path and every directory above it: requests, opens and the last open.

    A request for ``/a/b`` counts for ``/a/b``, ``/a`` and ``/``.  Counts are
    taken per requested path first, so the root directory, which every request
    reaches, is a sum over paths and not over messages.
    """
    def field(name: str) -> Column:
        found = F.filter(F.split("value", "\t"), lambda part: part.startswith(f"{name}="))
        return F.substring(F.get(found, 0), len(name) + 2, 1 << 30)

    parsed = parse_audit(messages, keep=MESSAGE_KEY + ["value"])
    requests = parsed.select(*MESSAGE_KEY, log_second("date", "time").alias("at"), field("cmd").alias("command"),
                             field("src").alias("path")).distinct()
    requests = requests.filter(F.col("at").isNotNull() & F.col("command").isNotNull() & F.col("path").startswith("/"))
    opened = F.col("command") == "open"
    per_path = requests.groupBy("path").agg(
        F.count("*").alias("requests"), F.count_if(opened).alias("opens"), F.max(F.when(opened, F.col("at"))).alias("last"))
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = F.transform(above, lambda path: F.when(path == "", F.lit("/")).otherwise(path))
    reached = per_path.withColumn("path", F.explode(F.array_distinct(F.concat(F.array("path"), above))))
    return reached.groupBy("path").agg(F.sum("requests").alias("requests"), F.sum("opens").alias("opens"),
                                       F.max("last").alias("last_opened"))


# -- queries over the input tables -------------------------------------------

def _records(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return audit_records(read_table(spark, tables_dir, "audit_messages"), columns)


def audit_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_records(read_table(spark, tables_dir, "audit_messages"))


def audit_command_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return command_counts_hourly(_records(spark, tables_dir, "date", "time", "command"))


def audit_client_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_daily_activity(_records(spark, tables_dir, "date", "ip", "command"))


def audit_client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_sessions(audit_records(read_table(spark, tables_dir, "audit_messages")))


def audit_top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_clients(_records(spark, tables_dir, "ip"))


def audit_distinct_clients_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_clients_per_day(_records(spark, tables_dir, "date", "ip"))


def audit_delivery_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery_lateness(read_table(spark, tables_dir, "audit_messages"))


def audit_commands_per_user_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return commands_per_user_daily(read_table(spark, tables_dir, "audit_messages"))


def audit_path_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return path_usage(read_table(spark, tables_dir, "audit_messages"))


def audit_denied_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = read_table(spark, tables_dir, "audit_messages")
    return denied_requests(access_records(messages))


# -- the same results as DuckDB SQL, used by the tests ---------------------

_PATTERN = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t\n\x0B\f\r]+([0-9]{2}:[0-9]{2}:[0-9]{2})"
            r"(?s:.*)ip=(\S+)(?s:.*)cmd=(\S+)")

AUDIT_RECORDS_SQL = f"""
SELECT DISTINCT partition, "offset",
       regexp_extract(value, '{_PATTERN}', 1) AS date, regexp_extract(value, '{_PATTERN}', 2) AS time,
       regexp_extract(value, '{_PATTERN}', 3) AS ip, regexp_extract(value, '{_PATTERN}', 4) AS command
FROM audit_messages WHERE regexp_matches(value, '{_PATTERN}')
"""

AUDIT_COMMAND_COUNTS_HOURLY_SQL = f"""
SELECT date_trunc('hour', try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S'))::TIMESTAMP AS log_hour,
       command, count(*) AS invocation_count
FROM ({AUDIT_RECORDS_SQL})
WHERE try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
"""

AUDIT_CLIENT_DAILY_ACTIVITY_SQL = f"""
SELECT date, ip, count(*) AS requests, count(DISTINCT command) AS distinct_commands
FROM ({AUDIT_RECORDS_SQL}) GROUP BY date, ip
"""

AUDIT_CLIENT_SESSIONS_SQL = f"""
WITH r AS (SELECT ip, command, try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS t
           FROM ({AUDIT_RECORDS_SQL})),
     g AS (SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS silence FROM r WHERE t IS NOT NULL),
     s AS (SELECT *, count(*) FILTER (WHERE silence >= INTERVAL 30 MINUTE)
                     OVER (PARTITION BY ip ORDER BY t) AS session FROM g)
SELECT ip, min(t) AS started, max(t) AS ended, count(*) AS requests, count(DISTINCT command) AS distinct_commands
FROM s GROUP BY ip, session
"""

AUDIT_TOP_CLIENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY requests DESC, ip) AS INTEGER) AS rank, ip, requests
FROM (SELECT ip, count(*) AS requests FROM ({AUDIT_RECORDS_SQL}) GROUP BY ip)
ORDER BY requests DESC, ip LIMIT 10
"""

AUDIT_COMMAND_TOTALS_SQL = f"""
SELECT command, count(*) AS invocation_count FROM ({AUDIT_RECORDS_SQL}) GROUP BY command
"""

AUDIT_COMMAND_COUNTS_PER_BATCH_SQL = f"""
SELECT time_bucket(INTERVAL 10 SECOND, m.timestamp)::TIMESTAMP AS batch_start, r.command,
       count(*) AS invocation_count
FROM ({AUDIT_RECORDS_SQL}) r
JOIN (SELECT DISTINCT partition, "offset", timezone('UTC', timestamp) AS timestamp FROM audit_messages) m
  USING (partition, "offset")
GROUP BY ALL
"""

AUDIT_DENIED_REQUESTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT partition, "offset", nullif(regexp_extract(value, 'ugi=([^\\s(]+)', 1), '') AS user,
         regexp_extract(value, '{_PATTERN}', 4) AS command,
         nullif(regexp_extract(value, 'allowed=(\\w+)', 1), '') AS allowed
  FROM audit_messages WHERE regexp_matches(value, '{_PATTERN}'))
SELECT user, command, count(*) AS requests, count(*) FILTER (WHERE allowed = 'false') AS denied,
       count(*) FILTER (WHERE allowed = 'false') / count(*) AS denied_share
FROM a GROUP BY user, command HAVING count(*) FILTER (WHERE allowed = 'false') > 0
"""

AUDIT_COMMANDS_PER_USER_DAILY_SQL = f"""
SELECT date, user, command, count(*) AS requests
FROM (SELECT DISTINCT partition, "offset", regexp_extract(value, '{_PATTERN}', 1) AS date,
             nullif(regexp_extract(value, 'ugi=(\\S*)', 1), '') AS user, regexp_extract(value, '{_PATTERN}', 4) AS command
      FROM audit_messages WHERE regexp_matches(value, '{_PATTERN}'))
GROUP BY ALL
"""

AUDIT_DELIVERY_COUNTS_SQL = f"""
SELECT date_trunc('hour', try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S'))::TIMESTAMP AS log_hour,
       count(*) AS messages,
       max(epoch_us(timezone('UTC', m.timestamp)) - epoch_us(try_strptime(date || ' ' || time,
           '%Y-%m-%d %H:%M:%S'))) / 1e6 AS max_delay_s
FROM ({AUDIT_RECORDS_SQL}) r
JOIN (SELECT DISTINCT partition, "offset", timestamp FROM audit_messages) m USING (partition, "offset")
WHERE try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY 1
"""
