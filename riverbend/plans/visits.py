"""Visitor-record analysis over comma lines split naively (no quote handling).

A record is a line split at every comma with trailing empty fields dropped;
well-formed records have more than 20 fields, field 19 is the host and
fields 0 and 1 form the visitor name.  Quoted commas shift fields, exactly as
a plain split does.

One visitor name is far more frequent than the rest; counting by name is a
partial aggregate, so the hot name costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.text import report_line, split_drop_trailing
from riverbend.operators.relational import ranked_top_k
from riverbend.operators.sketches import frequent_items
from riverbend.session import work_root
from riverbend.sources.tables import read_table
from riverbend.sources.text import read_lines

HOST_FIELD = 19
MIN_FIELDS = 21


def records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Well-formed records: ``fields`` array of lines with more than 20 fields."""
    fields = lines.select(split_drop_trailing(line_col, ",").alias("fields"))
    return fields.filter(F.size("fields") >= MIN_FIELDS)


def potus_visits(lines: DataFrame, marker: str = "POTUS") -> DataFrame:
    """``(name, host)`` of records whose host field contains ``marker`` (case-sensitive)."""
    recs = records(lines)
    host = F.get(F.col("fields"), HOST_FIELD)
    name = F.concat(F.get(F.col("fields"), 0), F.lit(", "), F.get(F.col("fields"), 1))
    return recs.filter(host.contains(marker)).select(name.alias("name"), host.alias("host"))


def top_visitors(lines: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` most frequent visitor names with a padded report line."""
    counts = potus_visits(lines).groupBy("name").count()
    top = ranked_top_k(counts, [F.desc("count"), F.asc("name")], k)
    return top.select(F.col("rank").cast("int").alias("rank"), "name", "count",
                      report_line("name", "count").alias("report_line"))


def visits_by_host(lines: DataFrame) -> DataFrame:
    recs = records(lines)
    return (recs.select(F.get(F.col("fields"), HOST_FIELD).alias("host"))
            .groupBy("host").agg(F.count("*").alias("visits")))


APPOINTMENT_FIELD = 6
_MDY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def visits_by_month(lines: DataFrame, marker: str = "POTUS") -> DataFrame:
    """Matching visit records per month of their appointment time (field 6,
    ``M/d/yyyy H:mm``); records whose field 6 is not such a time (shifted by
    quoted commas, or empty) form the null month."""
    recs = records(lines).filter(F.get(F.col("fields"), HOST_FIELD).contains(marker))
    text = F.get(F.col("fields"), APPOINTMENT_FIELD)
    part = [F.regexp_extract(text, _MDY_HM, i).try_cast("int") for i in range(1, 6)]
    ts = F.try_make_timestamp_ntz(part[2], part[0], part[1], part[3], part[4], F.lit(0))
    month = F.when(text.rlike(_MDY_HM), F.date_format(ts, "yyyy-MM"))
    return recs.groupBy(month.alias("month")).agg(F.count("*").alias("visits"))


def approx_top_visitors(lines: DataFrame, support: float = 0.01,
                        error: float = 0.001) -> DataFrame:
    """Names making up at least ``support`` of the matching records, with counts
    estimated by a mergeable frequent-items sketch of error ``error``."""
    names = potus_visits(lines).select("name")
    return frequent_items(names, "name", support=support, error=error).withColumnRenamed(
        "item", "name")


def print_report(df: DataFrame) -> None:
    """Print the report lines in rank order (only the top-k rows reach the driver)."""
    for row in df.orderBy("rank").select("report_line").toLocalIterator():
        print(row.report_line)


def run_top_visitors(spark: SparkSession, path: str, k: int = 50) -> DataFrame:
    """Read the visit file as text lines, print the report and return the ranked rows."""
    result = top_visitors(read_lines(spark, path), k)
    print_report(result)
    return result


# -- queries over the input tables -------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_lines")


def top_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prints the report, then returns the ranked rows (saved once, not recomputed)."""
    work_root(spark)
    result = top_visitors(_lines(spark, tables_dir)).checkpoint(eager=True)
    print_report(result)
    return result


def potus_visit_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return potus_visits(_lines(spark, tables_dir))


def visits_by_host_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_by_host(_lines(spark, tables_dir))


def visits_by_month_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_by_month(_lines(spark, tables_dir))


def approx_top_visitors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_visitors(_lines(spark, tables_dir))


# -- the same results as DuckDB SQL, used by the tests ---------------------

_FIELDS = """CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
     ELSE string_split(regexp_replace(line, ',+$', ''), ',') END"""

POTUS_VISIT_RECORDS_SQL = f"""
SELECT f[1] || ', ' || f[2] AS name, f[20] AS host
FROM (SELECT {_FIELDS} AS f FROM visit_lines)
WHERE len(f) > 20 AND contains(f[20], 'POTUS')
"""

TOP_VISITORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, name) AS INTEGER) AS rank, name, count,
       rpad(name, CAST(greatest(35, length(name)) AS INTEGER), ' ') || CAST(count AS VARCHAR) AS report_line
FROM (SELECT name, count(*) AS count FROM ({POTUS_VISIT_RECORDS_SQL}) GROUP BY name)
ORDER BY count DESC, name LIMIT 50
"""

VISITS_BY_HOST_SQL = f"""
SELECT f[20] AS host, count(*) AS visits
FROM (SELECT {_FIELDS} AS f FROM visit_lines)
WHERE len(f) > 20 GROUP BY f[20]
"""

VISITS_BY_MONTH_SQL = f"""
SELECT strftime(CASE WHEN regexp_full_match(f[7], '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}')
                     THEN try_strptime(f[7], '%m/%d/%Y %H:%M') END, '%Y-%m') AS month,
       count(*) AS visits
FROM (SELECT {_FIELDS} AS f FROM visit_lines)
WHERE len(f) > 20 AND contains(f[20], 'POTUS')
GROUP BY 1
"""
