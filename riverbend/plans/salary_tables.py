"""Stored salary tables: declaring, loading, importing, editing and compacting.

Tables here are file tables in the catalog (CSV, ORC, Parquet).  Spark
cannot update or delete rows of such tables in place, so every change is a
job that writes a *new* table version and repoints readers; appends only add
files.  Edits are applied lazily and written once, so an update followed by
a delete costs one rewrite, and that rewrite is also the major compaction: it
folds the base and all appended delta files into few large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.numbers import int_or_null
from riverbend.operators import changes as ch
from riverbend.operators.relational import show_all
from riverbend.plans.salaries import (NEW_SALARY_ROWS, delete_gender_in_zip, fold_changes, lenient_rows,
                                      raise_salary_in_zip)
from riverbend.session import scratch_path, unique_name
from riverbend.sources.jdbc import read_database_table, resolve_password, write_database_table
from riverbend.sources.tables import read_table

TRANSACTIONAL_SCHEMA = "gender string, age int, salary int, zip int"


def _quote(path: str) -> str:
    return path.replace("'", "\\'")


# -- delimited tables over files ---------------------------------------------

def _line_rows(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a table of comma lines, one per line, bad fields read as null."""
    return lenient_rows(spark.table(name).withColumnRenamed("value", "line"))


def declare_external_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Declare the catalog table ``name`` over the comma lines in ``folder``, left
    in place, and return its rows.  Every line is a row, a blank one too."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (value string) USING text LOCATION '{_quote(folder)}'")
    return _line_rows(spark, name)


def load_files_into_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Create the managed table ``name`` of comma lines if absent, add the lines
    of the files in ``folder``, and return the table's rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (value string) USING text")
    spark.read.option("recursiveFileLookup", True).text(folder).write.insertInto(name)
    return _line_rows(spark, name)


# -- bucketed ORC table with edits and compaction -----------------------------

def create_bucketed_orc(spark: SparkSession, name: str, location: str,
                        schema: str = TRANSACTIONAL_SCHEMA, bucket_col: str = "age",
                        buckets: int = 4) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema}) USING orc "
              f"CLUSTERED BY ({bucket_col}) INTO {buckets} BUCKETS LOCATION '{_quote(location)}'")


def write_bucketed_orc(df: DataFrame, name: str, location: str, bucket_col: str = "age",
                       buckets: int = 4) -> DataFrame:
    """Write ``df`` as a new bucketed ORC table.  Rows are gathered by the
    bucketing column, and adaptive execution splits what is large and joins what
    is small, so the number of writing tasks and files follows the data's size."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (df.hint("rebalance", F.col(bucket_col)).write.format("orc")
     .bucketBy(buckets, bucket_col).option("path", location).saveAsTable(name))
    return spark.table(name)


def transactional_stage(lines: DataFrame) -> DataFrame:
    """Stage rows for the transactional table: gender keeps its first character,
    age, salary and zip are integers or null."""
    fields = F.split(F.col("line"), ",", -1)
    return lines.select(F.substring(F.get(fields, 0), 1, 1).alias("gender"),
                        int_or_null(F.get(fields, 1)).alias("age"),
                        int_or_null(F.get(fields, 2)).alias("salary"),
                        int_or_null(F.get(fields, 3)).alias("zip"))


def transactional_edits(spark: SparkSession, staged: DataFrame, work: str,
                        reports: list[DataFrame] | None = None) -> DataFrame:
    """Insert staged rows and two literal rows into a bucketed ORC table (each
    insert appends files), update and delete in zip 98390, then compact into a
    new table version.  File layouts before and after
    the compaction are appended to ``reports``."""
    base_name, compacted_name = unique_name("salaries_txn"), unique_name("salaries_txn")
    create_bucketed_orc(spark, base_name, f"{work}/v0")
    staged.write.insertInto(base_name)
    spark.createDataFrame([(g, a, int(s), z) for g, a, s, z in NEW_SALARY_ROWS],
                          TRANSACTIONAL_SCHEMA).write.insertInto(base_name)
    # Read the files rather than the bucketed table: the planner may drop the
    # bucketed scan after the optimizer has dropped the repartition that relied on it.
    current = spark.read.schema(TRANSACTIONAL_SCHEMA).orc(f"{work}/v0")
    if reports is not None:
        reports.append(ch.file_report(current).withColumn("stage", F.lit("before compaction")))
    edited = delete_gender_in_zip(raise_salary_in_zip(current, 98390, 10000, zip_col="zip"),
                                  98390, "F", zip_col="zip")
    result = write_bucketed_orc(edited, compacted_name, f"{work}/v1")
    if reports is not None:
        reports.append(ch.file_report(result).withColumn("stage", F.lit("after compaction")))
    return result


# -- change deltas and their file layout -------------------------------------

def write_change_deltas(changes: DataFrame, location: str, deltas: int = 8) -> DataFrame:
    """Store a change log as ``deltas`` small delta files, by ranges of ``seq``."""
    changes.repartitionByRange(deltas, "seq").write.parquet(location)
    return changes.sparkSession.read.parquet(location)


def compaction_file_report(spark: SparkSession, salaries: DataFrame, changes: DataFrame,
                           work: str) -> DataFrame:
    """File layout of the base table and its deltas before a major compaction,
    and of the new base after it."""
    salaries.write.parquet(f"{work}/base")
    base = spark.read.parquet(f"{work}/base")
    deltas = write_change_deltas(changes, f"{work}/deltas")
    before = (ch.file_report(base).withColumn("table", F.lit("base"))
              .unionByName(ch.file_report(deltas).withColumn("table", F.lit("delta")))
              .withColumn("stage", F.lit("before")))
    compacted = fold_changes(base, deltas)
    compacted.coalesce(max(1, base.rdd.getNumPartitions())).write.parquet(f"{work}/base-v1")
    after = (ch.file_report(spark.read.parquet(f"{work}/base-v1")).withColumn("table", F.lit("base"))
             .withColumn("stage", F.lit("after")))
    return before.unionByName(after).select("stage", "table", "file_path", "rows", "bytes")


# -- database imports ---------------------------------------------------------

def import_to_orc(spark: SparkSession, source: DataFrame, name: str, location: str) -> DataFrame:
    """Drop ``name``, recreate it with the source's columns and types as ORC, copy every row.

    Each import writes a folder of its own under ``location``: dropping an
    external table leaves its files, and readers of the earlier copy may still need them."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    source.write.format("orc").option("path", f"{location}/{unique_name('import')}").saveAsTable(name)
    return spark.table(name)


def import_with_password_alias(spark: SparkSession, read_source, provider_path: str, alias: str,
                               name: str, location: str) -> DataFrame:
    """The ORC import with the password resolved by alias from a credential
    store; ``read_source(password)`` opens the source.  A missing alias fails
    before anything is written."""
    password = resolve_password(spark, provider_path, alias)
    return import_to_orc(spark, read_source(password), name, location)


def load_lines_to_database(spark: SparkSession, lines: DataFrame, url: str, table: str,
                           properties: dict[str, str], last_id: int = 0) -> DataFrame:
    """Bulk-load salary lines into a database table, numbering rows
    ``last_id + 1 ...`` in (file_name, line_no) order like an auto-increment
    key; returns the rows written."""
    from riverbend.plans.salaries import bulk_load_rows
    rows = ch.assign_dense_ids(bulk_load_rows(lines), ["file_name", "line_no"], last_id).select(
        "id", "gender", "age", "salary", "zipcode")
    write_database_table(rows, url, table, properties)
    return rows


def import_database_to_orc(spark: SparkSession, url: str, source_table: str, key: str,
                           partitions: int, properties: dict[str, str], name: str,
                           location: str) -> DataFrame:
    """Read a database table in parallel key ranges and copy it into a new ORC table."""
    source = read_database_table(spark, url, source_table, key, partitions, properties)
    return import_to_orc(spark, source, name, location)


# -- queries over the input tables -------------------------------------------

def edit_salary_files(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Declare the table ``name`` over the salary files in ``folder``, insert its rows into the
    transactional table, edit and compact that, and print its files before and after."""
    declare_external_table(spark, name, folder)
    staged = transactional_stage(spark.table(name).withColumnRenamed("value", "line"))
    reports: list[DataFrame] = []
    result = transactional_edits(spark, staged, scratch_path(spark, "salaries-txn"), reports)
    for report in reports:
        show_all(report.orderBy("file_path"))
    return result.select("gender", "age", "salary", "zip")


def table_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compaction_file_report(spark, read_table(spark, tables_dir, "salaries"),
                                  read_table(spark, tables_dir, "salary_changes"),
                                  scratch_path(spark, "compaction"))


def import_salaries_to_orc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return import_to_orc(spark, read_table(spark, tables_dir, "salaries"), unique_name("salaries_orc"),
                         scratch_path(spark, "salaries-orc"))



TRANSACTIONAL_SALARY_EDITS_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM salary_feed),
     staged AS (
       SELECT substr(f[1], 1, 1) AS gender,
              CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
              CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS salary,
              CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS zip
       FROM f
       UNION ALL SELECT 'M', 40, 90000, 98390 UNION ALL SELECT 'F', 35, 50000, 98390),
     updated AS (SELECT gender, age, CASE WHEN zip = 98390 THEN salary + 10000 ELSE salary END AS salary, zip
                 FROM staged)
SELECT gender, age, salary, zip FROM updated WHERE NOT coalesce(zip = 98390 AND gender = 'F', false)
"""

IMPORT_SALARIES_TO_ORC_SQL = "SELECT id, gender, age, salary, zipcode FROM salaries"
