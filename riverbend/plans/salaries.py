"""Salary tables: parsing salary lines, grouped statistics and table changes.

Salary lines are ``gender,age,salary,zip`` text, split at every comma with
trailing empty fields dropped; extra fields are ignored.  Three parsing
policies exist because the jobs they model treat bad rows differently:

* strict (``strict_rows``) - trim each field; a short line or a bad number
  fails the whole job;
* validated (``validate_lines``) - the same checks, but bad lines go to a
  quarantine with a reason instead of failing;
* lenient (``lenient_rows``) - a delimited table read in place: a missing or
  malformed field is null.

Grouped statistics and changes are plain aggregates, anti-joins and unions;
nothing collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.functions.numbers import (decimal_or_null, decimal_strict, int_or_null, int_strict,
                                         leading_decimal, leading_int, trim_control)
from riverbend.functions.text import split_drop_trailing
from riverbend.operators import changes as ch
from riverbend.operators.relational import deviation_from_group_mean_by_join, show_all
from riverbend.session import scratch_path, unique_name, work_root
from riverbend.sources.tables import read_table

SALARY_COLUMNS = ["gender", "age", "salary", "zipcode"]
CHANGE_COLUMNS = ["op", "gender", "age", "salary", "zip"]


def _fields(line: str = "line") -> Column:
    return split_drop_trailing(line, ",")


def _f(i: int) -> Column:
    return F.get(F.col("__f"), i)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("__f", _fields())


# -- parsing -----------------------------------------------------------------

def lenient_rows(lines: DataFrame, first_char_gender: bool = False,
                 keep: list[str] | None = None) -> DataFrame:
    """Delimited-table reading: missing fields null, age and zip null unless an
    optional sign and digits, salary null unless a decimal number (surrounding
    spaces allowed); gender as it stands, or only its first character."""
    df = with_fields(lines)
    g = F.substring(_f(0), 1, 1) if first_char_gender else _f(0)
    return df.select(*(keep or []), g.alias("gender"), int_or_null(_f(1)).alias("age"),
                     decimal_or_null(trim_control(_f(2))).alias("salary"),
                     int_or_null(_f(3)).alias("zip"))


def strict_rows(lines: DataFrame) -> DataFrame:
    """Trimmed, typed rows; the job fails on the first short or malformed line."""
    df = with_fields(lines)
    g, a, s, z = (trim_control(_f(i)) for i in range(4))
    problem = _problem(g, a, s, z)
    checked = df.filter(F.when(problem.isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed salary line: "), problem, F.lit(": "), F.col("line")))))
    return checked.select(g.alias("gender"), int_strict(a).alias("age"),
                          decimal_strict(s).alias("salary"), int_strict(z).alias("zip"))


def _problem(g: Column, a: Column, s: Column, z: Column) -> Column:
    """Why a line is invalid, or null when it is valid."""
    return (F.when(F.size(F.col("__f")) < 4, F.lit("fewer than four fields"))
            .when(int_or_null(a).isNull(), F.lit("age is not an integer"))
            .when(decimal_or_null(s).isNull(), F.lit("salary is not a number"))
            .when(int_or_null(z).isNull(), F.lit("zip is not an integer")))


def validate_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, quarantine)``: typed rows of valid lines, and the other lines
    with ``file_name``, ``line_no``, ``line`` and ``reason``."""
    df = with_fields(lines)
    g, a, s, z = (trim_control(_f(i)) for i in range(4))
    tagged = df.withColumn("__problem", _problem(g, a, s, z))
    valid = tagged.filter(F.col("__problem").isNull()).select(
        "file_name", "line_no", g.alias("gender"), int_or_null(a).alias("age"),
        decimal_or_null(s).alias("salary"), int_or_null(z).alias("zip"))
    quarantine = tagged.filter(F.col("__problem").isNotNull()).select(
        "file_name", "line_no", "line", F.col("__problem").alias("reason"))
    return valid, quarantine


def run_validation(spark: SparkSession, lines: DataFrame, valid_path: str,
                   quarantine_path: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Write valid rows and the quarantine (with reasons) as Parquet tables and
    report how many lines went where."""
    valid, quarantine = validate_lines(lines)
    valid.write.parquet(valid_path)
    quarantine.write.parquet(quarantine_path)
    stored_valid = spark.read.parquet(valid_path)
    stored_quarantine = spark.read.parquet(quarantine_path)
    counts = {"valid": stored_valid.count(), "quarantined": stored_quarantine.count()}
    print(f"salary lines: {counts['valid']} valid, {counts['quarantined']} quarantined")
    return stored_valid, stored_quarantine, counts


def bulk_load_rows(lines: DataFrame) -> DataFrame:
    """Bulk-loader conversion: missing fields null, numbers take their leading
    number after spaces (else 0), gender keeps its first character."""
    df = with_fields(lines)
    return df.select("file_name", "line_no", F.substring(_f(0), 1, 1).alias("gender"),
                     leading_int(_f(1)).alias("age"), leading_decimal(_f(2)).alias("salary"),
                     leading_int(_f(3)).alias("zipcode"))


def gender_of_line(lines: DataFrame) -> DataFrame:
    return with_fields(lines).select(trim_control(_f(0)).alias("gender"))


# -- grouped statistics ------------------------------------------------------

def avg_salary_by_gender_zip(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy("gender", "zipcode").agg(F.avg("salary").alias("avg_salary"))


def deviation_from_zip_mean_age(salaries: DataFrame) -> DataFrame:
    """Age minus the zip's mean age; the per-zip mean is a partial aggregate
    joined back, so the hot zip code never gathers in one task."""
    df = salaries.select("id", "zipcode", "age")
    return deviation_from_group_mean_by_join(df, "age", ["zipcode"], "mean_age_diff")


def salary_quartiles_by_zip(salaries: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zip code (null its own group): salaries counted and their approximate
    quartiles (rank error about 1/``accuracy`` of the group), from a bounded
    sketch per group, so the hot zip code needs no sort of its salaries."""
    quartiles = F.percentile_approx("salary", [0.25, 0.5, 0.75], accuracy)
    grouped = salaries.filter(F.col("salary").isNotNull()).groupBy("zipcode").agg(
        F.count("*").alias("salaries"), quartiles.alias("q"))
    return grouped.select("zipcode", "salaries", F.col("q")[0].alias("q1"),
                          F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def gender_breakdown_sql(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rows per gender through SQL over a temporary view of ``rows``."""
    view = unique_name("salary_rows")
    rows.createOrReplaceTempView(view)
    return spark.sql(f"SELECT gender, count(*) AS count FROM {view} GROUP BY gender")


# -- table changes -----------------------------------------------------------

def salary_rows(salaries: DataFrame) -> DataFrame:
    return salaries.select(*SALARY_COLUMNS)


def insert_select(target: DataFrame, staged: DataFrame) -> DataFrame:
    return ch.insert_rows(target, staged)


NEW_SALARY_ROWS = [("M", 40, 90000.0, 98390), ("F", 35, 50000.0, 98390)]


def insert_values(spark: SparkSession, target: DataFrame) -> DataFrame:
    rows = spark.createDataFrame(NEW_SALARY_ROWS, "gender string, age int, salary double, zipcode int")
    return ch.insert_rows(target, rows)


def raise_salary_in_zip(df: DataFrame, zipcode: int, amount: float, zip_col: str = "zipcode") -> DataFrame:
    return ch.update_where(df, F.col(zip_col) == zipcode,
                           {"salary": F.col("salary") + F.lit(amount).cast(df.schema["salary"].dataType)})


def delete_gender_in_zip(df: DataFrame, zipcode: int, gender: str, zip_col: str = "zipcode") -> DataFrame:
    return ch.delete_where(df, (F.col(zip_col) == zipcode) & (F.col("gender") == gender))


def _change_rows(changes: DataFrame) -> DataFrame:
    return ch.reject_null_keys(changes, "row_id").select(
        F.col("row_id").alias("id"), "seq", *CHANGE_COLUMNS)


CHANGE_SCHEMA = ("row_id long, seq long, op string, gender string, age int, salary double, "
                 "zip int, changed_at timestamp")


def merge_change_deltas(spark: SparkSession, delta_paths: list[str], output: str,
                        rows_per_file: int = 5_000_000) -> DataFrame:
    """Merge many small change deltas into one delta at ``output`` holding the
    newest change per row id (delete markers kept), written as few large files
    clustered by row id.  The merged inputs are left for the caller to remove."""
    work_root(spark)
    deltas = spark.read.schema(CHANGE_SCHEMA).parquet(*delta_paths)
    merged = newest_changes(deltas).select(F.col("id").alias("row_id"), "seq", *CHANGE_COLUMNS)
    merged = merged.checkpoint(eager=True)
    files = max(1, -(-merged.count() // rows_per_file))
    merged.repartitionByRange(files, "row_id").write.parquet(output)
    return spark.read.parquet(output)


def newest_changes(changes: DataFrame) -> DataFrame:
    """Newest change per row id (delete markers kept)."""
    return ch.latest_change(_change_rows(changes), "id", "seq", CHANGE_COLUMNS)


def upsert_salaries(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Inserts and updates only (deletes ignored): the newest change per id replaces or adds the row."""
    upserts = _change_rows(changes).filter(F.col("op").isin("I", "U"))
    latest = ch.latest_change(upserts, "id", "seq", CHANGE_COLUMNS)
    rows = latest.select("id", "gender", "age", "salary", F.col("zip").alias("zipcode"))
    return ch.upsert(base.select("id", *SALARY_COLUMNS), rows, "id")


def fold_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """All changes applied in ``seq`` order: the newest change per id decides
    whether the row exists and what it holds."""
    latest = newest_changes(changes).withColumnRenamed("zip", "zipcode")
    return ch.apply_change_log(base.select("id", *SALARY_COLUMNS), latest, "id")


def covering_index_by_gender(salaries: DataFrame) -> DataFrame:
    return ch.build_covering_index(salaries, "gender", "id", ["salary"])


def count_by_gender_from_index(index: DataFrame) -> DataFrame:
    return index.groupBy("gender").count()


SEQUENCE_START = 1_000_000_000_000


def with_sequence_ids(rows: DataFrame, last_id: int = SEQUENCE_START) -> DataFrame:
    """Ids ``last_id + 1 ...`` in order of ``(file_name, line_no)``."""
    return ch.assign_dense_ids(rows, ["file_name", "line_no"], last_id)


def issue_sequence_ids(spark: SparkSession, rows: DataFrame, sequence_path: str,
                       start: int = SEQUENCE_START, output: str | None = None) -> DataFrame:
    """Number ``rows`` after the sequence's last issued id (``start`` for a new
    sequence) and record the new last id at ``sequence_path`` for the next run."""
    last = ch.read_last_id(spark, sequence_path, start)
    numbered = with_sequence_ids(rows, last)
    if output:
        numbered.write.parquet(output)
        numbered = spark.read.parquet(output)
    ch.record_last_id(spark, sequence_path, numbered, last)
    return numbered


# -- queries over the input tables -------------------------------------------

def _salaries(spark, tables_dir):
    return read_table(spark, tables_dir, "salaries")


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "salary_feed")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "salary_changes")


def avg_salary_by_gender_zip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_salary_by_gender_zip(_salaries(spark, tables_dir))


def deviation_from_zip_mean_age_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deviation_from_zip_mean_age(_salaries(spark, tables_dir))


def salary_quartiles_by_zip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return salary_quartiles_by_zip(_salaries(spark, tables_dir))


def gender_breakdown_from_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    view = unique_name("salaries")
    _salaries(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT gender, count(*) AS count FROM {view} GROUP BY gender")


def gender_breakdown_from_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per gender by SQL over a temporary view of the parsed lines; prints the result."""
    work_root(spark)
    result = gender_breakdown_sql(spark, gender_of_line(_feed(spark, tables_dir))).checkpoint(eager=True)
    show_all(result)
    return result


def salary_lines_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strict_rows(read_table(spark, tables_dir, "salary_export"))


def salary_lines_validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "validated")
    valid, _, _ = run_validation(spark, _feed(spark, tables_dir), f"{run}/valid", f"{run}/quarantine")
    return valid


def salary_external_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lenient_rows(_feed(spark, tables_dir))


def insert_select_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the salary rows as a table and appends the staged rows to its files."""
    table = scratch_path(spark, "salaries")
    salary_rows(_salaries(spark, tables_dir)).write.parquet(table)
    return ch.append_rows(spark, table, lenient_rows(_feed(spark, tables_dir)))


def insert_values_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insert_values(spark, salary_rows(_salaries(spark, tables_dir)))


def update_where_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the updated table as a new version and points the view ``salaries_current`` at it."""
    base = _salaries(spark, tables_dir).select("id", *SALARY_COLUMNS)
    return ch.publish_version(spark, raise_salary_in_zip(base, 95102, 10000), "salaries_current")


def delete_where_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the remaining rows as a new version and points the view ``salaries_current`` at it."""
    base = _salaries(spark, tables_dir).select("id", *SALARY_COLUMNS)
    return ch.publish_version(spark, delete_gender_in_zip(base, 95102, "F"), "salaries_current")


def upsert_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_salaries(_salaries(spark, tables_dir), _changes(spark, tables_dir))


def keyed_salary_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the change log into a new table version, then rebuild the gender
    index from it and print the count by gender answered from the index."""
    version = ch.publish_version(spark, fold_changes(_salaries(spark, tables_dir),
                                                     _changes(spark, tables_dir)), "salaries_current")
    index = store_gender_index(spark, version)
    show_all(count_by_gender_from_index(index))
    return version


def compact_changes_minor(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = newest_changes(_changes(spark, tables_dir))
    return latest.select(F.col("id").alias("row_id"), "seq", *CHANGE_COLUMNS)


def compact_changes_major(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the compacted table as a new version without deltas, points the view
    ``salaries_compacted`` at it, and prints the file layout before and after."""
    base = _salaries(spark, tables_dir)
    version = ch.publish_version(spark, fold_changes(base, _changes(spark, tables_dir)), "salaries_compacted")
    for table in (base, version):
        show_all(ch.file_report(table).orderBy("file_path"))
    return version


def row_history(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version a row has had, with the changes that started and ended it.

    Base rows are first versions (``valid_from`` null).  Any change ends the
    current version of its row; all but deletes start a new one.
    """
    first = base.select("id", F.lit(None).cast("long").alias("valid_from"), F.lit("I").alias("op"), *SALARY_COLUMNS)
    later = changes.select(F.col("row_id").alias("id"), F.col("seq").alias("valid_from"), "op", "gender", "age",
                           "salary", F.col("zip").alias("zipcode")).distinct()
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("valid_from"))
    versions = first.unionByName(later).withColumn("valid_to", F.lead("valid_from").over(order))
    return versions.filter("op <> 'D'").select("id", "valid_from", "valid_to", *SALARY_COLUMNS)


def salary_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_history(_salaries(spark, tables_dir), _changes(spark, tables_dir))


def store_gender_index(spark: SparkSession, salaries: DataFrame) -> DataFrame:
    """(Re)build the gender index as its own stored table and return it."""
    name = unique_name("salaries_by_gender")
    return ch.save_index(covering_index_by_gender(salaries), name, scratch_path(spark, name))


def covering_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_gender_index(spark, _salaries(spark, tables_dir))


def assign_sequence_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = lenient_rows(_feed(spark, tables_dir), keep=["file_name", "line_no"])
    run = scratch_path(spark, "sequence")
    numbered = issue_sequence_ids(spark, staged, f"{run}/last_id", output=f"{run}/rows")
    return numbered.select("id", "gender", "age", "salary", "zip")


def load_salary_file_to_database_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = bulk_load_rows(_feed(spark, tables_dir))
    numbered = ch.assign_dense_ids(rows, ["file_name", "line_no"], 0)
    return numbered.select("id", "gender", "age", "salary", "zipcode")


# -- the same results as DuckDB SQL, used by the tests ---------------------

_F = """(CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
      ELSE string_split(regexp_replace(line, ',+$', ''), ',') END)"""
_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"
_DEC = ("CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN TRY_CAST({x} AS DOUBLE) END")


def _sql_int(x: str) -> str:
    return _INT.format(x=x)


def _sql_dec(x: str) -> str:
    return _DEC.format(x=x)


def _sql_trim(x: str) -> str:
    return _TRIM.format(x=x)


AVG_SALARY_BY_GENDER_ZIP_SQL = """
SELECT gender, zipcode, avg(salary) AS avg_salary FROM salaries GROUP BY gender, zipcode
"""

DEVIATION_FROM_ZIP_MEAN_AGE_SQL = """
SELECT id, zipcode, age, age - avg(age) OVER (PARTITION BY zipcode) AS mean_age_diff FROM salaries
"""

GENDER_BREAKDOWN_FROM_TABLE_SQL = "SELECT gender, count(*) AS count FROM salaries GROUP BY gender"

GENDER_BREAKDOWN_FROM_FILE_SQL = f"""
SELECT {_sql_trim('f[1]')} AS gender, count(*) AS count
FROM (SELECT {_F} AS f FROM salary_feed) GROUP BY 1
"""

_LENIENT = f"""f[1] AS gender, {_sql_int('f[2]')} AS age,
       {_sql_dec(_sql_trim('f[3]'))} AS salary, {_sql_int('f[4]')} AS zip"""

SALARY_EXTERNAL_TABLE_SQL = f"SELECT {_LENIENT} FROM (SELECT {_F} AS f FROM salary_feed)"

SALARY_LINES_VALIDATED_SQL = f"""
SELECT file_name, line_no, g AS gender, {_sql_int('a')} AS age, {_sql_dec('s')} AS salary,
       {_sql_int('z')} AS zip
FROM (SELECT file_name, line_no, len(f) AS n, {_sql_trim('f[1]')} AS g, {_sql_trim('f[2]')} AS a,
             {_sql_trim('f[3]')} AS s, {_sql_trim('f[4]')} AS z
      FROM (SELECT file_name, line_no, {_F} AS f FROM salary_feed))
WHERE n >= 4 AND {_sql_int('a')} IS NOT NULL AND {_sql_dec('s')} IS NOT NULL
  AND {_sql_int('z')} IS NOT NULL
"""

SALARY_LINES_STRICT_SQL = f"""
SELECT g AS gender, {_sql_int('a')} AS age, {_sql_dec('s')} AS salary, {_sql_int('z')} AS zip
FROM (SELECT line, len(f) AS n, {_sql_trim('f[1]')} AS g, {_sql_trim('f[2]')} AS a,
             {_sql_trim('f[3]')} AS s, {_sql_trim('f[4]')} AS z
      FROM (SELECT line, {_F} AS f FROM salary_export))
WHERE CASE WHEN n >= 4 AND {_sql_int('a')} IS NOT NULL AND {_sql_dec('s')} IS NOT NULL
                AND {_sql_int('z')} IS NOT NULL THEN true ELSE error('malformed salary line: ' || line) END
"""

INSERT_SELECT_SQL = f"""
SELECT gender, age, salary, zipcode FROM salaries
UNION ALL
SELECT {_LENIENT} FROM (SELECT {_F} AS f FROM salary_feed)
"""

INSERT_VALUES_SQL = """
SELECT gender, age, salary, zipcode FROM salaries
UNION ALL SELECT 'M', 40, 90000.0, 98390 UNION ALL SELECT 'F', 35, 50000.0, 98390
"""

UPDATE_WHERE_SQL = """
SELECT id, gender, age, CASE WHEN zipcode = 95102 THEN salary + 10000 ELSE salary END AS salary, zipcode
FROM salaries
"""

DELETE_WHERE_SQL = """
SELECT id, gender, age, salary, zipcode FROM salaries
WHERE NOT coalesce(zipcode = 95102 AND gender = 'F', false)
"""

_LATEST_UPSERT = """
SELECT row_id, arg_max(struct_pack(gender := gender, age := age, salary := salary, zip := zip), seq) AS c
FROM salary_changes WHERE op IN ('I', 'U') GROUP BY row_id
"""

UPSERT_BY_KEY_SQL = f"""
SELECT id, gender, age, salary, zipcode FROM salaries
WHERE id NOT IN (SELECT row_id FROM ({_LATEST_UPSERT}))
UNION ALL
SELECT row_id, c.gender, c.age, c.salary, c.zip FROM ({_LATEST_UPSERT})
"""

_LATEST_ANY = """
SELECT row_id, arg_max(struct_pack(seq := seq, op := op, gender := gender, age := age,
                                   salary := salary, zip := zip), seq) AS c
FROM salary_changes GROUP BY row_id
"""

FOLD_CHANGES_SQL = f"""
SELECT id, gender, age, salary, zipcode FROM salaries
WHERE id NOT IN (SELECT row_id FROM ({_LATEST_ANY}))
UNION ALL
SELECT row_id, c.gender, c.age, c.salary, c.zip FROM ({_LATEST_ANY}) WHERE c.op <> 'D'
"""

COMPACT_CHANGES_MINOR_SQL = f"""
SELECT row_id, c.seq, c.op, c.gender, c.age, c.salary, c.zip FROM ({_LATEST_ANY})
"""

SALARY_ROW_HISTORY_SQL = """
SELECT id, valid_from, valid_to, gender, age, salary, zipcode
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to
      FROM (SELECT id, NULL AS valid_from, 'I' AS op, gender, age, salary, zipcode FROM salaries
            UNION ALL SELECT DISTINCT row_id, seq, op, gender, age, salary, zip FROM salary_changes))
WHERE op <> 'D'
"""

COVERING_INDEX_SQL = "SELECT gender, id, salary FROM salaries"

ASSIGN_SEQUENCE_IDS_SQL = f"""
SELECT 1000000000000 + row_number() OVER (ORDER BY file_name, line_no) AS id, {_LENIENT}
FROM (SELECT file_name, line_no, {_F} AS f FROM salary_feed)
"""

_LEAD_INT = ("CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim({x}), "
             "'^[+-]?[0-9]+'), '') AS INTEGER), 0) END")
_LEAD_DEC = ("CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(TRY_CAST(nullif(regexp_extract(ltrim({x}), "
             "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'), '') AS DOUBLE), 0) END")

LOAD_SALARY_FILE_TO_DATABASE_SQL = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS id, substr(f[1], 1, 1) AS gender,
       {_LEAD_INT.format(x='f[2]')} AS age, {_LEAD_DEC.format(x='f[3]')} AS salary,
       {_LEAD_INT.format(x='f[4]')} AS zipcode
FROM (SELECT file_name, line_no, {_F} AS f FROM salary_feed)
"""
