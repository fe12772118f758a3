import pytest

from duckdb_results import assert_same_rows, duck
from riverbend.plans import keyed_cells as kc
from riverbend.sources import cells as c

CASES = [
    (kc.import_salaries_to_cells, kc.IMPORT_SALARIES_TO_CELLS_SQL),
    (kc.key_ordered_scan, kc.KEY_ORDERED_SCAN_SQL),
    (kc.put_cells, kc.PUT_CELLS_SQL),
    (kc.keyed_table_view, kc.KEYED_TABLE_VIEW_SQL),
    (kc.keyed_salary_etl_query, kc.KEYED_SALARY_ETL_SQL),
    (kc.scan_keyed_cells, kc.SCAN_KEYED_CELLS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), duck(sql, tables))


def _documented(spark):
    # small made-up salary rows
    rows = [(1, "M", 57, 39000.0, 95050), (2, "F", 63, 41000.0, 95102), (3, "M", 55, 99000.0, 94040),
            (4, "M", 51, 58000.0, 95102), (5, "M", 75, 43000.0, 95101), (6, "M", 94, 11000.0, 95051),
            (7, "M", 28, 6000.0, 94041), (8, "M", 14, 0.0, 95102), (9, "M", 3, 0.0, 95101),
            (10, "M", 25, 26000.0, 94040)]
    return spark.createDataFrame(rows, "id long, gender string, age int, salary double, zipcode int")


def test_documented_chain(spark, tmp_dir):
    salaries = _documented(spark)
    cells = kc.import_salaries(salaries)
    assert cells.count() == 40
    assert cells.filter("row_key = '1' AND qualifier = 'salary'").first().value == "39000.0"
    first = sorted({r.row_key for r in c.first_rows(cells, 3).collect()})
    assert first == ["1", "10", "2"]
    diffs = {r.row_key: float(r.value) for r in kc.age_difference_cells(cells).collect()}
    assert round(diffs["2"], 4) == 20.3333 and round(diffs["8"], 4) == -28.6667
    view = {r.id: r.mean_age_diff_for_zip for r in kc.salary_view(
        cells.unionByName(kc.age_difference_cells(cells))).collect()}
    assert view[8] == -28 and view[9] == -36
    result = kc.run_keyed_salary_etl(spark, salaries, f"{tmp_dir}/cells")
    got = {(r.gender, r.zipcode): r.avg_salary for r in result.collect()}
    assert len(got) == 7 and got[("M", 94040)] == 62500 and got[("M", 95101)] == 21500
    assert c.read_cells(spark, f"{tmp_dir}/cells").count() == 50


def test_newest_version_wins(spark):
    cells = spark.createDataFrame(
        [("1", "cf1", "age", 1, "10"), ("1", "cf1", "age", 5, "20"), ("1", "cf2", "age", 9, "99"),
         ("2", "cf1", "gender", 1, "F")], c.CELL_SCHEMA)
    rows = {r.id: (r.gender, r.age) for r in c.scan_cells(cells, "cf1", {"gender": "string", "age": "int"},
                                                           "id", "long").collect()}
    assert rows == {1: (None, 20), 2: ("F", None)}


def test_first_rows_open_only_their_files(spark, tmp_dir):
    path, listing = f"{tmp_dir}/cells", f"{tmp_dir}/first-keys"

    def add(keys, ts):
        cells = spark.createDataFrame([(str(k), "f", "q", ts, "v") for k in keys], c.CELL_SCHEMA)
        cells.repartitionByRange(4, "row_key").write.mode("append").parquet(path)

    add(range(1000, 2000), 1)
    first = c.first_stored_rows(spark, path, listing, 5)
    assert sorted(r.row_key for r in first.collect()) == ["1000", "1001", "1002", "1003", "1004"]
    assert len(first.inputFiles()) == 1 and len(c.read_cells(spark, path).inputFiles()) == 4
    add([1001, 10, 1999], 2)  # later files are listed when they are first needed
    again = c.first_stored_rows(spark, path, listing, 3)
    assert sorted((r.row_key, r.ts) for r in again.collect()) == [("10", 2), ("1000", 1), ("1001", 1), ("1001", 2)]
    many = c.KEYS_PER_FILE + 150
    assert c.first_stored_rows(spark, path, listing, many).select("row_key").distinct().count() == many


def test_first_rows_of_no_cells(spark, tmp_dir):
    spark.createDataFrame([], c.CELL_SCHEMA).write.parquet(f"{tmp_dir}/cells")
    assert c.first_stored_rows(spark, f"{tmp_dir}/cells", f"{tmp_dir}/first-keys", 5).count() == 0
