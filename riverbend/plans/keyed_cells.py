"""Salaries in a keyed cell table: import, typed scans, write-back and views.

The chain: import each salary row as text cells keyed by id, read the
cells back as typed rows, compute each row's age minus its zip code's mean
age, write that back as a new ``meanAgeDiffForZip`` cell with a newer
version, declare a typed view over the cells by column mapping, and average
salary by gender and zip code over the view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.operators.relational import deviation_from_group_mean_by_join
from riverbend.sources import cells as c
from riverbend.session import scratch_path, unique_name
from riverbend.sources.tables import read_table

FAMILY = "cf1"
IMPORT_TS = 1000
WRITE_BACK_TS = 2000
DIFF_QUALIFIER = "meanAgeDiffForZip"
SALARY_QUALIFIERS = {"gender": "string", "age": "int", "salary": "double", "zipcode": "int"}
VIEW_MAPPING = {
    "gender": (FAMILY, "gender", "string"),
    "age": (FAMILY, "age", "int"),
    "salary": (FAMILY, "salary", "double"),
    "zipcode": (FAMILY, "zipcode", "int"),
    "mean_age_diff_for_zip": (FAMILY, DIFF_QUALIFIER, "int"),
}


def import_salaries(salaries: DataFrame, ts: int = IMPORT_TS) -> DataFrame:
    return c.to_cells(salaries, "id", FAMILY, list(SALARY_QUALIFIERS), ts)


def import_database_to_cells(spark: SparkSession, url: str, table: str, partitions: int,
                             properties: dict[str, str], cell_path: str) -> DataFrame:
    """Read the salary table from a database in parallel id ranges and store it
    as cells keyed by id."""
    from riverbend.sources.jdbc import read_database_table
    salaries = read_database_table(spark, url, table, "id", partitions, properties)
    c.store_cells(import_salaries(salaries), cell_path, mode="errorifexists")
    return c.read_cells(spark, cell_path)


def change_cells(changes: DataFrame) -> DataFrame:
    """Cells written by inserts and updates of a change log, versioned by ``seq``."""
    upserts = changes.filter(F.col("op").isin("I", "U"))
    return c.to_cells(upserts, "row_id", FAMILY,
                      {"gender": "gender", "age": "age", "salary": "salary", "zipcode": "zip"},
                      F.col("seq"))


def typed_salaries(cells: DataFrame, write_order: str | None = None) -> DataFrame:
    return c.scan_cells(cells, FAMILY, SALARY_QUALIFIERS, key_name="id", key_type="long",
                        write_order=write_order)


def age_difference_cells(cells: DataFrame, ts: int = WRITE_BACK_TS) -> DataFrame:
    """``meanAgeDiffForZip`` cells: age minus the zip's mean age, for rows with an age."""
    rows = typed_salaries(cells).select("id", "zipcode", "age")
    diffs = deviation_from_group_mean_by_join(rows, "age", ["zipcode"], "diff")
    return c.to_cells(diffs, "id", FAMILY, {DIFF_QUALIFIER: "diff"}, ts)


def salary_view(cells: DataFrame) -> DataFrame:
    return c.mapped_view(cells, "id", "long", VIEW_MAPPING)


def keyed_salary_etl(salaries: DataFrame) -> DataFrame:
    cells = import_salaries(salaries)
    with_diff = cells.unionByName(age_difference_cells(cells))
    view = salary_view(with_diff)
    return view.groupBy("gender", "zipcode").agg(F.avg("salary").alias("avg_salary"))


def run_keyed_salary_etl(spark: SparkSession, salaries: DataFrame, cell_path: str,
                         view_name: str = "salaries_by_cells") -> DataFrame:
    """The chain against a stored cell table: import, write back, view, average."""
    c.store_cells(import_salaries(salaries), cell_path, mode="errorifexists")
    imported = c.read_cells(spark, cell_path)
    c.store_cells(age_difference_cells(imported), cell_path, mode="append")
    salary_view(c.read_cells(spark, cell_path)).createOrReplaceTempView(view_name)
    return spark.sql(f"SELECT gender, zipcode, avg(salary) AS avg_salary FROM {view_name} "
                     "GROUP BY gender, zipcode")


# -- queries over the input tables -------------------------------------------

def _salaries(spark, tables_dir):
    return read_table(spark, tables_dir, "salaries")


def import_salaries_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import into a cell table stored under the working folder; returns its cells."""
    path = scratch_path(spark, "cells")
    c.store_cells(import_salaries(_salaries(spark, tables_dir)), path, mode="errorifexists")
    return c.read_cells(spark, path)


def scan_keyed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    imported = import_salaries(_salaries(spark, tables_dir)).withColumn("written", F.lit(0))
    changed = change_cells(read_table(spark, tables_dir, "salary_changes")).withColumn("written", F.lit(1))
    return typed_salaries(imported.unionByName(changed), write_order="written")


def keyed_table_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declares the typed view over the cells by name and reads it back by that name."""
    cells = import_salaries(_salaries(spark, tables_dir))
    name = unique_name("salaries_by_cells")
    salary_view(cells.unionByName(age_difference_cells(cells))).createOrReplaceTempView(name)
    return spark.table(name)


def key_ordered_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = scratch_path(spark, "cells")
    c.store_cells(import_salaries(_salaries(spark, tables_dir)), path, mode="errorifexists")
    return c.first_stored_rows(spark, path, f"{path}-first-keys", 5)


def put_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the imported cells, append the age-difference cells to the same
    table, and return the appended cells as numbers."""
    path = scratch_path(spark, "cells")
    c.store_cells(import_salaries(_salaries(spark, tables_dir)), path, mode="errorifexists")
    c.store_cells(age_difference_cells(c.read_cells(spark, path)), path, mode="append")
    written = c.read_cells(spark, path).filter(F.col("qualifier") == DIFF_QUALIFIER)
    return written.select("row_key", "ts", F.col("value").cast("double").alias("diff"))


def keyed_salary_etl_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain against a cell table stored under the working folder."""
    return run_keyed_salary_etl(spark, _salaries(spark, tables_dir), scratch_path(spark, "cells"),
                                view_name=unique_name("salaries_by_cells"))


# -- the same results as DuckDB SQL, used by the tests ---------------------

_SALARY_TEXT = """CASE WHEN salary = trunc(salary) AND abs(salary) < 1e7
                 THEN CAST(CAST(salary AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(salary AS VARCHAR) END"""

IMPORT_SALARIES_TO_CELLS_SQL = f"""
SELECT * FROM (
  SELECT CAST(id AS VARCHAR) AS row_key, 'cf1' AS family, 'gender' AS qualifier, 1000::BIGINT AS ts,
         gender AS value FROM salaries
  UNION ALL SELECT CAST(id AS VARCHAR), 'cf1', 'age', 1000, CAST(age AS VARCHAR) FROM salaries
  UNION ALL SELECT CAST(id AS VARCHAR), 'cf1', 'salary', 1000, {_SALARY_TEXT} FROM salaries
  UNION ALL SELECT CAST(id AS VARCHAR), 'cf1', 'zipcode', 1000, CAST(zipcode AS VARCHAR) FROM salaries)
WHERE value IS NOT NULL
"""

KEY_ORDERED_SCAN_SQL = f"""
SELECT * FROM ({IMPORT_SALARIES_TO_CELLS_SQL})
WHERE row_key IN (SELECT DISTINCT CAST(id AS VARCHAR) AS k FROM salaries ORDER BY k LIMIT 5)
"""

_DIFF = "age - avg(age) OVER (PARTITION BY zipcode)"

PUT_CELLS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS row_key, 2000::BIGINT AS ts, diff
FROM (SELECT id, {_DIFF} AS diff FROM salaries) WHERE diff IS NOT NULL
"""

KEYED_TABLE_VIEW_SQL = f"""
SELECT id, gender, age, salary, zipcode, CAST(trunc({_DIFF}) AS INTEGER) AS mean_age_diff_for_zip
FROM salaries
"""

KEYED_SALARY_ETL_SQL = """
SELECT gender, zipcode, avg(salary) AS avg_salary FROM salaries GROUP BY gender, zipcode
"""

SCAN_KEYED_CELLS_SQL = """
WITH cells AS (
  SELECT id AS row_key, 1000::BIGINT * 2 AS ts, gender, age, salary, zipcode FROM salaries
  UNION ALL
  SELECT row_id, seq * 2 + 1, gender, age, salary, zip FROM salary_changes WHERE op IN ('I', 'U'))
SELECT row_key AS id,
       arg_max(gender, ts) FILTER (WHERE gender IS NOT NULL) AS gender,
       arg_max(age, ts) FILTER (WHERE age IS NOT NULL) AS age,
       arg_max(salary, ts) FILTER (WHERE salary IS NOT NULL) AS salary,
       arg_max(zipcode, ts) FILTER (WHERE zipcode IS NOT NULL) AS zipcode
FROM cells GROUP BY row_key
HAVING count(gender) + count(age) + count(salary) + count(zipcode) > 0
"""
