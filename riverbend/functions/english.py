"""English term analysis: segment, strip possessives, lower-case, drop stop
words, stem.

Segmentation approximates the Unicode word-boundary rules (UAX #29) with one
JVM regular expression: a word is a run of letters, digits, marks, format
characters and connector punctuation, where an apostrophe, full stop, middle dot or
colon may join two letters and a full stop, comma, semicolon or apostrophe two digits
(so ``don't``, ``e.g`` and ``12.50`` stay whole).  Each Han, Hiragana or
Katakana character is a word of its own.

Everything up to the stop-word filter is a built-in column expression.  The
Porter stemmer runs in Python, so jobs reduce to distinct words first and
stem each distinct word once through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riverbend.functions.porter import stem

# The English stop words removed before stemming (33 words).
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

_IDEOGRAPHIC = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD_CHAR = r"[[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\p{Cf}]&&[^" + _IDEOGRAPHIC + r"]]"
# Marks and format characters, such as accents and soft hyphens, belong to the character before them.
_AFTER = r"[\p{M}\p{Cf}]{0,8}"
_JOIN = (r"(?:(?<=[\p{L}\p{Nl}]" + _AFTER + r")['‘’.․:·‧՟״：﹒．＇](?=[\p{L}\p{Nl}])"
         r"|(?<=\p{Nd}" + _AFTER + r")['‘’.․,;،٬，；﹒．＇](?=\p{Nd}))")
WORD_PATTERN = (r"[" + _IDEOGRAPHIC + r"]|" + _WORD_CHAR + r"+(?:" + _JOIN + _WORD_CHAR + r"+)*")
_HAS_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_POSSESSIVE = r"['’][sS]\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def segment_words(c: Column | str) -> Column:
    """Words of a text column by the approximate word-boundary rules; null gives none."""
    s = F.coalesce(_col(c), F.lit(""))
    words = F.regexp_extract_all(s, F.lit(WORD_PATTERN), 0)
    return F.filter(words, lambda w: w.rlike(_HAS_LETTER_OR_DIGIT))


def normalise_word(c: Column | str) -> Column:
    """Remove a final possessive 's, then lower-case.  The regular expression
    only runs on words that hold an apostrophe."""
    w = _col(c)
    has_apostrophe = w.contains("'") | w.contains("’")
    return F.lower(F.when(has_apostrophe, F.regexp_replace(w, _POSSESSIVE, "")).otherwise(w))


def is_stop_word(c: Column | str) -> Column:
    return _col(c).isin(STOP_WORDS)


@F.pandas_udf(StringType())
def porter_stem(words: pd.Series) -> pd.Series:
    """Porter stems of a batch of lower-case words."""
    return words.map(stem)


def candidate_words(df: DataFrame, text_col: str, keep: list[str] | None = None,
                    word_col: str = "word") -> DataFrame:
    """One row per word occurrence: possessive removed, lower-cased, stop words dropped."""
    keep = keep or []
    exploded = df.select(*keep, F.explode(segment_words(text_col)).alias("__w"))
    words = exploded.select(*keep, normalise_word("__w").alias(word_col))
    return words.filter((F.length(word_col) > 0) & ~is_stop_word(word_col))
