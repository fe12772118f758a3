"""Numbers held as text.

Three conversion policies appear in the jobs:

* strict - the text must be a number or the job fails (``to_double_strict``);
* lenient - bad text becomes null (``int_or_null``, ``decimal_or_null``);
* bulk-load - a field takes its leading number, else 0 (``leading_int``,
  ``leading_decimal``), as a database bulk loader converts text.

``coerce_to_double`` is the cast to a primitive double: null and empty become
0.0 and any other non-number fails the job (ANSI cast).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_CONTROL_AND_SPACE = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_to_double(c: Column | str) -> Column:
    """Null or empty text gives 0.0; other text must be a decimal number
    (surrounding white space allowed) or the job fails, whatever the session's
    ANSI setting."""
    s = _col(c)
    text = F.trim(s)
    return (F.when(s.isNull() | (s == ""), F.lit(0.0))
            .when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit("not a number: "), s))))


def trim_control(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, as ``String.trim`` does."""
    return F.regexp_replace(_col(c), _CONTROL_AND_SPACE, "")


def int_or_null(c: Column | str) -> Column:
    """An optional sign and digits as int; anything else (or out of range) is null."""
    s = _col(c)
    return F.when(s.rlike(INT_TEXT), s.try_cast("int"))



def decimal_or_null(c: Column | str, allow_spaces: bool = False) -> Column:
    """A decimal number as double, else null; optionally with surrounding spaces."""
    s = _col(c)
    if allow_spaces:
        s = F.trim(s)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def int_strict(c: Column | str) -> Column:
    """An optional sign and digits as int; other text fails the job."""
    s = _col(c)
    return F.when(s.rlike(INT_TEXT), s.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("not an integer: "), F.coalesce(s, F.lit("null")))))


def decimal_strict(c: Column | str) -> Column:
    """A decimal number as double; other text fails the job."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.cast("double")).otherwise(
        F.raise_error(F.concat(F.lit("not a number: "), F.coalesce(s, F.lit("null")))))


def leading_int(c: Column | str) -> Column:
    """Bulk-load conversion: the leading integer after spaces, else 0; null stays null."""
    s = F.ltrim(_col(c))
    digits = F.regexp_extract(s, r"^[+-]?[0-9]+", 0)
    return F.when(_col(c).isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(F.nullif(digits, F.lit("")).try_cast("int"), F.lit(0)))


def leading_decimal(c: Column | str) -> Column:
    """Bulk-load conversion: the leading decimal number after spaces, else 0.0; null stays null."""
    s = F.ltrim(_col(c))
    digits = F.regexp_extract(s, r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", 0)
    return F.when(_col(c).isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.nullif(digits, F.lit("")).try_cast("double"), F.lit(0.0)))
