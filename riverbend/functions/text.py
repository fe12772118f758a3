"""Splitting text into tokens and fields, and rendering report lines.

Three splitters disagree on empty tokens, and word counts keep whatever they
produce, so each is a separate column function:

* ``split_drop_trailing`` - split at every separator, keep empty tokens
  between separators and before a leading one, drop all empty tokens at the
  end (the JVM ``String.split`` rule).  Only separators give ``[]``; ``""``
  gives ``[""]``.
* ``split_keep_empty`` - split at every separator and keep every token, so n
  separators give n + 1 tokens.
* ``split_whitespace`` - maximal runs of characters that are not white space
  (Java's ``Character.isWhitespace``: no-break spaces are not white space).

All are JVM-side expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_empty(c: Column | str, sep: str = " ") -> Column:
    """Split at each separator, keeping every empty token; null stays null."""
    return F.split(_col(c), _quoted(sep), -1)


def split_drop_trailing(c: Column | str, sep: str = " ") -> Column:
    """Split at each separator and drop the empty tokens at the end."""
    s = _col(c)
    stripped = F.regexp_replace(s, "(?:" + _quoted(sep) + ")+\\z", "")
    return (F.when(s.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(stripped) == 0) & (F.length(s) > 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _quoted(sep), -1)))


WHITESPACE_RUN = "\\P{javaWhitespace}+"


def split_whitespace(c: Column | str) -> Column:
    """Maximal runs of non-white-space characters; never an empty token."""
    s = _col(c)
    return F.when(s.isNull(), F.array().cast("array<string>")).otherwise(
        F.regexp_extract_all(s, F.lit(WHITESPACE_RUN), 0))


def field(fields: Column, i: int) -> Column:
    """Zero-based field of a split array; null past the end."""
    return F.get(fields, i)


def report_line(name: Column | str, count: Column | str, width: int = 35) -> Column:
    """The name left-justified to ``width`` characters (never cut), then the count."""
    return F.format_string(f"%-{width}s%d", _col(name), _col(count))


def pair_line(word: Column | str, count: Column | str) -> Column:
    """A ``(word,count)`` text line, as tuple output is printed."""
    return F.format_string("(%s,%d)", _col(word), _col(count))
