"""Visitor records as a table, the gender index under changes, rolling files and the first stored rows."""

import csv
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from duckdb_results import assert_same_rows, duck
from riverbend.plans import visit_table
from riverbend.sources import cells
from riverbend.streaming import gender_index
from riverbend.streaming.runner import drain, rolling_text_sink


def _expected_visit(line):
    fields = next(csv.reader([line]))[:28]

    def read(text, pattern):
        try:
            return dt.datetime.strptime(text, pattern)
        except ValueError:
            return None

    for i, name in enumerate(visit_table.COLUMNS):
        if name in visit_table.TIMES:
            fields[i] = read(fields[i], "%m/%d/%Y %H:%M")
    fields[14] = int(fields[14]) if fields[14].isdigit() else None
    released = read(fields[27], "%m/%d/%Y")
    fields[27] = released.date() if released else None
    return tuple(fields)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_visit_records(spark, request, tmp_dir, which):
    lines = spark.read.parquet(f"{request.getfixturevalue(which)}/visit_lines.parquet")
    rows = visit_table.load_visit_records(lines, f"{tmp_dir}/table", f"{tmp_dir}/broken").collect()
    texts = [r["line"] for r in lines.select("line").collect()]
    whole = [t for t in texts if not t.startswith("NAMELAST,") and len(next(csv.reader([t]))) >= 28]
    assert sorted(map(tuple, rows), key=str) == sorted(map(_expected_visit, whole), key=str)
    headers = sum(t.startswith("NAMELAST,") for t in texts)
    assert len(rows) + headers + spark.read.text(f"{tmp_dir}/broken").count() == len(texts)


def test_broken_visit_lines(spark):
    rest = "," * 26
    rows = [(f'"DOE, JR",ANN{rest}', "record"), (f'"DOE, JR,ANN{rest}', "broken"), ("DOE,ANN", "broken"), ("", "broken"),
            (f"NAMELAST,NAMEFIRST{rest}", "header"), ("NAMELAST", "header"), (f"DOE,ANN{rest},more", "record")]
    lines = spark.createDataFrame(rows, "line string, expected string")
    got = {r["line"]: (r["kind"], r["fields"]) for r in visit_table.sorted_lines(lines).collect()}
    assert {line: kind for line, (kind, _) in got.items()} == dict(rows)
    assert got[rows[0][0]][1][:2] == ["DOE, JR", "ANN"]


@pytest.mark.parametrize("descending", [True, False])
def test_index_follows_changes_in_any_order(spark, odd, tmp_dir, descending):
    changes = spark.read.parquet(f"{odd}/salary_changes.parquet").select("row_id", "seq", "op", "gender", "salary")
    middle = changes.approxQuantile("seq", [0.5], 0)[0]
    parts = [changes.filter(F.col("seq") > middle), changes.filter(F.col("seq") <= middle), changes.limit(40)]
    gender_index.create_index(spark.read.parquet(f"{odd}/salaries.parquet"), f"{tmp_dir}/index")
    base = {f: os.path.getmtime(f"{tmp_dir}/index/base/{f}") for f in os.listdir(f"{tmp_dir}/index/base")}
    for part in parts if descending else [parts[1], parts[0], parts[2]]:
        part.coalesce(1).write.mode("append").parquet(f"{tmp_dir}/changes")
        stream = spark.readStream.schema(gender_index.CHANGE_SCHEMA).parquet(f"{tmp_dir}/changes")
        drain(gender_index.start_upkeep(stream, f"{tmp_dir}/index", f"{tmp_dir}/checkpoint"))
        assert gender_index.count_by_gender(spark, f"{tmp_dir}/index").count() > 1
    assert_same_rows(gender_index.read_index(spark, f"{tmp_dir}/index"), duck(gender_index.CHANGED_INDEX_SQL, odd))
    assert base == {f: os.path.getmtime(f"{tmp_dir}/index/base/{f}") for f in os.listdir(f"{tmp_dir}/index/base")}


def test_files_share_the_folders_of_even_tasks(spark, tmp_dir):
    """Made-up lines; one is empty and one holds a byte that is deliberately no UTF-8."""
    made_up = F.when(F.col("id") == 0, F.lit("")).when(F.col("id") == 1, F.unhex(F.lit("41FF42")).cast("string"))
    lines = spark.range(4000).select(made_up.otherwise(F.lpad(F.col("id").cast("string"), 19, "x")).alias("value"))
    rolling_text_sink(f"{tmp_dir}/out", "checkpoint", 1000, task_bytes=20_000)(lines, 0)
    folders = {folder: [os.path.getsize(f"{folder}/{f}") for f in files if f.endswith(".txt")]
               for folder, _, files in os.walk(f"{tmp_dir}/out")}
    folders = {folder: sizes for folder, sizes in folders.items() if sizes}
    assert len(folders) == 4 and all(len(sizes) in (20, 21) for sizes in folders.values())
    assert all(sum(size < 1000 for size in sizes) <= 1 and max(sizes) < 1020 for sizes in folders.values())
    stored = spark.read.text(f"{tmp_dir}/out").select(F.hex("value").alias("value"))
    assert sorted(stored.collect()) == sorted(lines.select(F.hex("value").alias("value")).collect())


def test_first_stored_rows_skip_the_rest(spark, tmp_dir):
    rows = spark.range(5000).select(F.col("id").cast("string").alias("row_key"), F.lit("f").alias("family"),
                                    F.explode(F.array(F.lit("a"), F.lit("b"))).alias("qualifier"), F.lit(1).cast("long").alias("ts"),
                                    F.lit("v").alias("value"))
    cells.store_cells(rows, f"{tmp_dir}/cells")
    first = cells.first_rows(cells.read_cells(spark, f"{tmp_dir}/cells"), 3)
    assert {r["row_key"] for r in first.collect()} == {"0", "1", "10"} and first.count() == 6
    assert "PushedFilters: [In(row_key" in first._jdf.queryExecution().toString()


def test_whole_numbers_beyond_a_double(spark):
    big = 2 ** 53 + 1
    rows = [("1", "f", "a", 1, str(big)), ("2", "f", "a", 1, "-7.9")]
    got = cells.scan_cells(spark.createDataFrame(rows, cells.CELL_SCHEMA), "f", {"a": "long"})
    assert {r["row_key"]: r["a"] for r in got.collect()} == {"1": big, "2": -7}
