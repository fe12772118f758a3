"""The visitor records as a typed table, with broken records set aside.

Fields in double quotes may hold commas, which a plain split at commas would
take for field borders.  A record is parsed inside the JVM: text between quotes
keeps its commas aside while the line is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.functions.dates import parse_mdy, parse_mdy_hm
from riverbend.functions.numbers import int_or_null
from riverbend.session import scratch_path
from riverbend.sources.tables import read_table

COLUMNS = """namelast namefirst namemid uin bdgnbr access_type toa poa tod pod appt_made_date appt_start_date
             appt_end_date appt_cancel_date total_people last_updatedby post last_entry_date terminal_suffix
             host_namelast host_namefirst meeting_loc meeting_room caller_name_last caller_name_first caller_room
             description release_date""".split()
TIMES = {"toa", "tod", "appt_made_date", "appt_start_date", "appt_end_date", "appt_cancel_date", "last_entry_date"}
_KEPT_COMMA = "\x01"


def quoted_fields(line: str) -> Column:
    """The fields of a comma line; those in double quotes keep their commas and lose their quotes."""
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 1, F.translate(part, ",", _KEPT_COMMA)).otherwise(part))
    return F.transform(F.split(F.array_join(parts, ""), ",", -1), lambda text: F.translate(text, _KEPT_COMMA, ","))


def _typed(name: str, text: Column) -> Column:
    if name in TIMES:
        return parse_mdy_hm(text)
    if name == "total_people":
        return int_or_null(text)
    return parse_mdy(text) if name == "release_date" else text


def sorted_lines(lines: DataFrame) -> DataFrame:
    """Each ``line`` with its ``fields`` and ``kind``: header, broken (an open quote or too few fields) or record."""
    parsed = lines.select("line", quoted_fields("line").alias("fields"))
    open_quote = F.length(F.regexp_replace("line", '[^"]', "")) % 2 == 1
    return parsed.withColumn("kind", F.when(F.get("fields", F.lit(0)) == "NAMELAST", "header").when(
        open_quote | (F.size("fields") < len(COLUMNS)), "broken").otherwise("record"))


def visit_records(lines: DataFrame) -> DataFrame:
    """The typed records among ``lines``."""
    return sorted_lines(lines).filter("kind = 'record'").select(
        *[_typed(name, F.get("fields", F.lit(i))).alias(name) for i, name in enumerate(COLUMNS)])


def load_visit_records(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Write the typed records among ``lines`` to ``table`` and broken lines to ``quarantine``; return the table."""
    visit_records(lines).write.parquet(table)
    sorted_lines(lines).filter("kind = 'broken'").select("line").write.text(quarantine)
    return lines.sparkSession.read.parquet(table)


def visit_records_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "visit-records")
    return load_visit_records(read_table(spark, tables_dir, "visit_lines"), f"{run}/table", f"{run}/quarantine")


def returning(records: DataFrame) -> DataFrame:
    """Of the visitors who first came in a month, how many came again each number of months later.

    A visitor is a pair of last and first name.  Its months are gathered in one
    set, which the calendar bounds however often the visitor came.
    """
    month = (F.year("toa") * 12 + F.month("toa") - 1).alias("month")
    visits = records.filter("toa is not null").select("namelast", "namefirst", month)
    months = visits.groupBy("namelast", "namefirst").agg(F.collect_set("month").alias("months"))
    came = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = came.groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count("*").alias("visitors"))
    everyone = F.max("visitors").over(Window.partitionBy("first"))
    return counts.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("first_month"),
        "months_later", "visitors", (F.col("visitors") / everyone).alias("share"))


def returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returning(visit_records(read_table(spark, tables_dir, "visit_lines")))
