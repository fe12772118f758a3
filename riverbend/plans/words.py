"""Word counts and tokenisation over text lines.

Inputs are lines ``(file_name, line_no, line)``.  Splitting is a JVM
expression followed by ``explode``/``posexplode``, so tokenising never
shuffles; counting is a partial-then-final aggregate whose shuffle carries at
most one row per distinct word and task.

English term counts stem in Python, but only distinct words reach Python:
counts by word come first, then each distinct word is stemmed once and the
counts are summed per stem.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.english import candidate_words, porter_stem
from riverbend.functions.text import (pair_line, split_drop_trailing, split_keep_empty,
                                      split_whitespace)
from riverbend.operators.relational import ranked_top_k
from riverbend.session import scratch_path, ship_package
from riverbend.sources.delimited import write_delimited
from riverbend.sources.tables import read_table
from riverbend.sources.text import read_lines, read_numbered_lines


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` over space-split tokens, trailing empty tokens dropped."""
    words = lines.select(F.explode(split_drop_trailing(line_col, " ")).alias("word"))
    return words.groupBy("word").count()


def top_words(lines: DataFrame, k: int = 50) -> DataFrame:
    counts = word_counts(lines)
    return ranked_top_k(counts, [F.desc("count"), F.asc("word")], k)


def _positional(lines: DataFrame, tokens) -> DataFrame:
    return lines.select("file_name", "line_no", F.posexplode(tokens).alias("pos", "token"))


def tokens_drop_trailing(lines: DataFrame) -> DataFrame:
    return _positional(lines, split_drop_trailing("line", " "))


def tokens_keep_empty(lines: DataFrame) -> DataFrame:
    return _positional(lines, split_keep_empty("line", " "))


def tokens_whitespace(lines: DataFrame) -> DataFrame:
    return _positional(lines, split_whitespace("line"))


def distinct_tokens_per_file_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct white-space tokens per file (HyperLogLog++, ``rsd`` relative SD)."""
    tokens = lines.select("file_name", F.explode(split_whitespace("line")).alias("token"))
    return tokens.groupBy("file_name").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("distinct_tokens"))


def stemmed_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` over English terms: counts per word, stem each distinct
    word once, then sum per stem."""
    ship_package(lines.sparkSession)
    words = candidate_words(lines, line_col)
    per_word = words.groupBy("word").count()
    stemmed = per_word.select(porter_stem("word").alias("term"), "count")
    return stemmed.groupBy("term").agg(F.sum("count").alias("count")).withColumnRenamed("term", "word")


def skip_first_lines(lines: DataFrame) -> DataFrame:
    """Drop each file's first line (its header)."""
    return lines.filter(F.col("line_no") != 1)


def english_terms(lines: DataFrame) -> DataFrame:
    """Per line and distinct term, the number of occurrences in that line.

    Words are counted per line first, which segments the text once; the stemmer
    and the final sum by term see the reduced rows only.
    """
    ship_package(lines.sparkSession)
    keys = ["file_name", "line_no"]
    words = candidate_words(lines, "line", keep=keys).groupBy(*keys, "word").agg(F.count("*").alias("n"))
    stemmed = words.select(*keys, porter_stem("word").alias("term"), "n")
    return stemmed.groupBy(*keys, "term").agg(F.sum("n").alias("occurrences"))


def file_term_weights(lines: DataFrame) -> DataFrame:
    """Per file and English term: occurrences, the files that have the term, and
    ``occurrences * ln(files / files_with_term)``."""
    n_files = lines.agg(F.countDistinct("file_name")).first()[0]
    terms = english_terms(lines).groupBy("file_name", "term").agg(F.sum("occurrences").alias("occurrences"))
    spread = terms.groupBy("term").agg(F.count("*").alias("files_with_term"))
    weight = F.col("occurrences") * F.log(F.lit(float(n_files)) / F.col("files_with_term"))
    return terms.join(spread, "term").select("file_name", "term", "occurrences", "files_with_term",
                                             weight.alias("weight"))


# -- jobs over files ---------------------------------------------------------

def write_pairs(counts: DataFrame, output_path: str, replace: bool = False) -> None:
    """Write ``(word,count)`` text lines."""
    (counts.select(pair_line("word", "count").alias("value")).write
     .mode("overwrite" if replace else "errorifexists").text(output_path))


def run_word_count(spark: SparkSession, input_path: str, output_path: str,
                   replace: bool = False) -> DataFrame:
    """Count words of every text file under ``input_path`` and write ``(word,count)`` lines."""
    write_pairs(word_counts(read_lines(spark, input_path)), output_path, replace)
    return spark.read.text(output_path)


def run_stemmed_word_count(spark: SparkSession, input_path: str, output_path: str,
                           skip_header: bool = False, replace: bool = False) -> DataFrame:
    """Count English terms of the text files under ``input_path``; write ``word<TAB>count`` lines.
    With ``skip_header`` the first line of every file is skipped."""
    lines = read_numbered_lines(spark, input_path)
    if skip_header:
        lines = skip_first_lines(lines)
    write_delimited(stemmed_word_counts(lines), output_path, "\t", False,
                    mode="overwrite" if replace else "errorifexists")
    return spark.read.schema("word string, count long").option("sep", "\t").csv(output_path)


# -- queries over the input tables -------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "prose_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Also writes the counts as text pairs under the working folder."""
    run = scratch_path(spark, "word-count")
    counts = word_counts(_lines(spark, tables_dir)).checkpoint()
    write_pairs(counts, f"{run}/pairs")
    return counts


def top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_words(_lines(spark, tables_dir))


def split_tokens_drop_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens_drop_trailing(_lines(spark, tables_dir))


def split_tokens_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens_keep_empty(_lines(spark, tables_dir))


def split_tokens_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokens_whitespace(_lines(spark, tables_dir))


def distinct_tokens_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_tokens_per_file_approx(_lines(spark, tables_dir))


def _write_terms(lines: DataFrame) -> DataFrame:
    """Count terms once, write them tab-separated under the working folder and return them."""
    run = scratch_path(lines.sparkSession, "stemmed-word-count")
    counts = stemmed_word_counts(lines).checkpoint()
    write_delimited(counts, f"{run}/terms", "\t", False)
    return counts


def stemmed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_terms(_lines(spark, tables_dir))


def stemmed_word_count_headerless(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _write_terms(skip_first_lines(_lines(spark, tables_dir)))


def file_term_weights_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return file_term_weights(_lines(spark, tables_dir))


def english_terms_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return english_terms(_lines(spark, tables_dir))


# -- the same results as DuckDB SQL, used by the tests ---------------------
# DuckDB's string_split keeps every empty token, like split_keep_empty; the
# trailing-drop rule is written out.

_DROP_TRAILING_TOKENS = """
CASE WHEN regexp_full_match(line, ' +') THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_DROP_TRAILING_TOKENS}) AS word FROM prose_lines)
GROUP BY word
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 50
"""

SPLIT_TOKENS_DROP_TRAILING_SQL = f"""
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_name, line_no, {_DROP_TRAILING_TOKENS} AS t FROM prose_lines)
"""

SPLIT_TOKENS_KEEP_EMPTY_SQL = """
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_name, line_no, string_split(line, ' ') AS t FROM prose_lines)
"""

_WHITESPACE = (r"[\t\n\x0B\f\r\x1C-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
               r"\x{2028}\x{2029}\x{205F}\x{3000}]")

SPLIT_TOKENS_WHITESPACE_SQL = ("""
SELECT file_name, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT file_name, line_no,
             list_filter(regexp_split_to_array(line, '""" + _WHITESPACE + """+'), lambda x: x <> '') AS t
      FROM prose_lines)
""")
