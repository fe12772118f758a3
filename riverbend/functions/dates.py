"""Dates and timestamps held as text.

Parsing is strict about shape (a regular expression checks the whole text)
and lenient about padding (one- or two-digit fields), and a parsed value must
be a real calendar day and clock reading.  All arithmetic is on
``timestamp_ntz`` values, so the results do not depend on the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INVALID_DATE = "Invalid Date"
SHIFT_DEFAULT = "2014-01-01 00:00:00"

_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
_MDY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
_MDY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"
_MDY_HMS = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})-([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _group(s: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(s, pattern, i).try_cast("int")


def parse_ymd(c: Column | str) -> Column:
    """``year-month-day`` text (month and day of one or two digits) as a date, else null."""
    s = _col(c)
    ts = F.try_make_timestamp_ntz(
        _group(s, _YMD, 1), _group(s, _YMD, 2), _group(s, _YMD, 3),
        F.lit(0), F.lit(0), F.lit(0))
    return F.when(s.rlike(_YMD), F.to_date(ts))


def year_text(c: Column | str) -> Column:
    """Four-digit year of a valid date, else null."""
    return F.date_format(parse_ymd(c), "yyyy")


def checked_date(c: Column | str) -> Column:
    """A valid date rewritten as ``yyyy-MM-dd``, else the text ``Invalid Date``."""
    return F.coalesce(F.date_format(parse_ymd(c), "yyyy-MM-dd"), F.lit(INVALID_DATE))


def parse_mdy_hms(c: Column | str) -> Column:
    """``MM-dd-yyyy-HH:mm:ss`` text (fields of one or two digits) as ``timestamp_ntz``, else null."""
    s = _col(c)
    parts = [_group(s, _MDY_HMS, i) for i in range(1, 7)]
    month, day, year, hour, minute, second = parts
    ts = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    # make_timestamp accepts second = 60 as the next minute; a clock reading never has it.
    return F.when(s.rlike(_MDY_HMS) & (second < 60), ts)


def parse_mdy_hm(c: Column | str) -> Column:
    """``M/d/yyyy H:mm`` text in UTC as a timestamp, else null."""
    s = _col(c)
    month, day, year, hour, minute = (_group(s, _MDY_HM, i) for i in range(1, 6))
    ts = F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(s.rlike(_MDY_HM), ts)


def parse_mdy(c: Column | str) -> Column:
    """``M/d/yyyy`` text as a date, else null."""
    s = _col(c)
    month, day, year = (_group(s, _MDY, i) for i in range(1, 4))
    return F.when(s.rlike(_MDY), F.to_date(F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))))


def shift_timestamp_text(c: Column | str, hours: int = 3, default: str = SHIFT_DEFAULT) -> Column:
    """Parse ``MM-dd-yyyy-HH:mm:ss``, go back ``hours`` of elapsed time, format as
    ``yyyy-MM-dd HH:mm:ss``; null or unparsable text gives ``default``, never null."""
    ts = parse_mdy_hms(c)
    shifted = ts - F.expr(f"INTERVAL {int(hours)} HOURS")
    return F.coalesce(F.date_format(shifted, "yyyy-MM-dd HH:mm:ss"), F.lit(default))


SHIFT_FUNCTION_SQL_BODY = (
    "coalesce(date_format(CASE WHEN s RLIKE '{p}' AND "
    "try_cast(regexp_extract(s, '{p}', 6) AS INT) < 60 THEN "
    "try_make_timestamp_ntz(try_cast(regexp_extract(s, '{p}', 3) AS INT), "
    "try_cast(regexp_extract(s, '{p}', 1) AS INT), try_cast(regexp_extract(s, '{p}', 2) AS INT), "
    "try_cast(regexp_extract(s, '{p}', 4) AS INT), try_cast(regexp_extract(s, '{p}', 5) AS INT), "
    "try_cast(regexp_extract(s, '{p}', 6) AS INT)) END - INTERVAL {h} HOURS, "
    "'yyyy-MM-dd HH:mm:ss'), '{d}')"
)


def shift_function_body(hours: int = 3, default: str = SHIFT_DEFAULT) -> str:
    """The same shift as a SQL expression over a parameter named ``s``."""
    return SHIFT_FUNCTION_SQL_BODY.format(p=_MDY_HMS.replace("\\", "\\\\"), h=int(hours), d=default)
