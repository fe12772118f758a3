"""Parsing file-system audit log lines.

A line matches when it contains, anywhere, a date (``yyyy-MM-dd``), white
space, a time (``HH:mm:ss``), then later ``ip=`` and later still ``cmd=``.
The pattern is unanchored and greedy: the date and time are the leftmost
match, ``ip`` is the run after the last ``ip=`` that still has a ``cmd=``
after it, and ``command`` is the run after the last ``cmd=``.  Lines that do
not match are dropped.  One ``regexp_extract`` per field keeps the parse in
generated JVM code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AUDIT_PATTERN = (r"([0-9]{4}-[0-9]{2}-[0-9]{2})[ \t\n\x0B\f\r]+([0-9]{2}:[0-9]{2}:[0-9]{2})"
                 r"(?s:.*)ip=(\S+)(?s:.*)cmd=(\S+)")
AUDIT_FIELDS = {"date": 1, "time": 2, "ip": 3, "command": 4}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_audit(c: Column | str) -> Column:
    return F.coalesce(_col(c).rlike(AUDIT_PATTERN), F.lit(False))



_FIELDS_JOINED = "(?s)^.*?" + AUDIT_PATTERN + ".*$"


def parse_audit(df: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Matching lines as ``keep`` columns plus ``date``, ``time``, ``ip``, ``command``.

    The pattern runs twice per line instead of once per field: a match test,
    then one replacement that rewrites the line to its four groups joined by
    tabs (no group can hold white space), which a split takes apart.  The groups
    come out of an ``explode`` of one element, as a later filter on a field would
    otherwise be moved before the parse and repeat it for every use of the field.
    """
    joined = F.split(F.regexp_replace(F.col(value), _FIELDS_JOINED, "$1\t$2\t$3\t$4"), "\t", 4)
    matched = df.filter(matches_audit(value)).select(*(keep or []), F.explode(F.array(joined)).alias("__g"))
    return matched.select(*(keep or []), *[F.get(F.col("__g"), i - 1).alias(n)
                                           for n, i in AUDIT_FIELDS.items()])


def log_second(date: Column | str, time: Column | str) -> Column:
    """The logged date and time as a UTC timestamp; null when not a real clock reading."""
    return F.concat(_col(date), F.lit(" "), _col(time), F.lit("Z")).try_cast("timestamp")


def log_hour(date: Column | str, time: Column | str) -> Column:
    """The logged date and time read as UTC and truncated to the hour; null
    when it is not a real clock reading.  Independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(log_second(date, time)) / 3600) * 3600)
