import pytest
from pyspark.sql import functions as F

from duckdb_results import assert_same_rows, duck
from riverbend.plans import salaries as s

CASES = [
    (s.avg_salary_by_gender_zip_query, s.AVG_SALARY_BY_GENDER_ZIP_SQL),
    (s.deviation_from_zip_mean_age_query, s.DEVIATION_FROM_ZIP_MEAN_AGE_SQL),
    (s.gender_breakdown_from_table, s.GENDER_BREAKDOWN_FROM_TABLE_SQL),
    (s.gender_breakdown_from_file, s.GENDER_BREAKDOWN_FROM_FILE_SQL),
    (s.salary_external_rows, s.SALARY_EXTERNAL_TABLE_SQL),
    (s.salary_lines_strict, s.SALARY_LINES_STRICT_SQL),
    (s.salary_lines_validated, s.SALARY_LINES_VALIDATED_SQL),
    (s.insert_select_query, s.INSERT_SELECT_SQL),
    (s.insert_values_query, s.INSERT_VALUES_SQL),
    (s.update_where_query, s.UPDATE_WHERE_SQL),
    (s.delete_where_query, s.DELETE_WHERE_SQL),
    (s.upsert_by_key, s.UPSERT_BY_KEY_SQL),
    (s.keyed_salary_upserts, s.FOLD_CHANGES_SQL),
    (s.compact_changes_major, s.FOLD_CHANGES_SQL),
    (s.compact_changes_minor, s.COMPACT_CHANGES_MINOR_SQL),
    (s.covering_index_query, s.COVERING_INDEX_SQL),
    (s.assign_sequence_ids, s.ASSIGN_SEQUENCE_IDS_SQL),
    (s.load_salary_file_to_database_rows, s.LOAD_SALARY_FILE_TO_DATABASE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), duck(sql, tables))


def test_strict_fails_on_bad_line(spark, sf001):
    with pytest.raises(Exception, match="malformed salary line"):
        s.strict_rows(s.read_table(spark, sf001, "salary_feed")).count()


def test_strict_keeps_every_line(spark, sf001):
    assert s.salary_lines_strict(spark, sf001).count() == s.read_table(spark, sf001, "salary_export").count()


def _lines(spark, texts):
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(texts)],
                                 "file_name string, line_no int, line string")


def test_strict_good_lines(spark):
    rows = s.strict_rows(_lines(spark, ["M,57,39000,95050", " F , 63 ,41000.0,95102,extra"])).collect()
    assert sorted(tuple(r) for r in rows) == [("F", 63, 41000.0, 95102), ("M", 57, 39000.0, 95050)]


def test_validated_law(spark, sf001):
    feed = s.read_table(spark, sf001, "salary_feed")
    valid, quarantine = s.validate_lines(feed)
    assert valid.count() + quarantine.count() == feed.count()
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_lenient_examples(spark):
    rows = s.lenient_rows(_lines(spark, ["M,57,1,2,9", "M,57", "M,,1,2", "M,x,1,2"])).collect()
    assert [tuple(r) for r in rows] == [("M", 57, 1.0, 2), ("M", 57, None, None),
                                        ("M", None, 1.0, 2), ("M", None, 1.0, 2)]


def test_edit_script(spark):
    base = spark.createDataFrame([("M", 57, 39000.0, 95050)], "gender string, age int, salary double, zipcode int")
    step1 = s.insert_values(spark, base)
    step2 = s.raise_salary_in_zip(step1, 98390, 10000)
    step3 = s.delete_gender_in_zip(step2, 98390, "F")
    assert sorted(tuple(r) for r in step3.collect()) == [("M", 40, 100000.0, 98390), ("M", 57, 39000.0, 95050)]


def test_sequence_upsert_index(spark):
    # made-up salary rows and changes for this test
    base = spark.createDataFrame(
        [(1, "M", 23, 50000.0, 60616), (2, "M", 43, 100000.0, 98390), (3, "F", 50, 125000.0, 98390),
         (4, "F", 29, 70000.0, 60616), (5, "M", 18, 10000.0, 60616), (6, "F", 55, 150000.0, 30130)],
        "id long, gender string, age int, salary double, zipcode int")
    changes = spark.createDataFrame(
        [(4, 10, "U", "F", 28, 70100.0, 60616), (6, 11, "D", None, None, None, None)],
        "row_id long, seq long, op string, gender string, age int, salary double, zip int")
    upserted = s.upsert_salaries(base, changes)
    assert upserted.count() == 6
    final = s.fold_changes(base, changes)
    assert final.count() == 5
    assert final.filter("id = 4").first().salary == 70100.0
    counts = {r.gender: r["count"] for r in s.count_by_gender_from_index(s.covering_index_by_gender(final)).collect()}
    assert counts == {"F": 2, "M": 3}


def test_fold_is_idempotent(spark, sf001):
    once = s.compact_changes_major(spark, sf001)
    twice = s.fold_changes(once, s.read_table(spark, sf001, "salary_changes"))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_dense_ids_do_not_depend_on_partitions(spark, sf001):
    feed = s.read_table(spark, sf001, "salary_feed").repartition(7)
    staged = s.lenient_rows(feed, keep=["file_name", "line_no"])
    ids = [r.id for r in s.with_sequence_ids(staged, 10).collect()]
    assert sorted(ids) == list(range(11, 11 + feed.count()))


def test_sequence_continues_across_runs(spark, tmp_dir):
    rows = spark.createDataFrame([("a", i, "M", 1, 1.0, 1) for i in range(1, 6)],
                                 "file_name string, line_no int, gender string, age int, salary double, zip int")
    first = s.issue_sequence_ids(spark, rows, f"{tmp_dir}/seq", start=100, output=f"{tmp_dir}/r1")
    assert sorted(r.id for r in first.collect()) == [101, 102, 103, 104, 105]
    second = s.issue_sequence_ids(spark, rows, f"{tmp_dir}/seq", start=100, output=f"{tmp_dir}/r2")
    assert sorted(r.id for r in second.collect()) == [106, 107, 108, 109, 110]


def test_validation_writes_both_tables(spark, sf001, tmp_dir):
    feed = s.read_table(spark, sf001, "salary_feed")
    valid, quarantine, counts = s.run_validation(spark, feed, f"{tmp_dir}/v", f"{tmp_dir}/q")
    assert counts["valid"] + counts["quarantined"] == feed.count()
    assert set(quarantine.columns) == {"file_name", "line_no", "line", "reason"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_salary_quartiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {r.zipcode: r for r in s.salary_quartiles_by_zip_query(spark, tables).collect()}
    names, rows = duck("SELECT zipcode, list(salary ORDER BY salary) FROM salaries "
                       "WHERE salary IS NOT NULL GROUP BY zipcode", tables)
    assert set(got) == {z for z, _ in rows}
    for zipcode, values in rows:
        r = got[zipcode]
        assert r.salaries == len(values)
        for q, p in ((r.q1, 0.25), (r.median, 0.5), (r.q3, 0.75)):
            below = sum(1 for v in values if v < q)
            at_or_below = sum(1 for v in values if v <= q)
            target = p * len(values)
            assert below - 1 <= target <= at_or_below + 1
