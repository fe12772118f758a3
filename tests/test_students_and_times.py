import numpy as np
import pytest

from duckdb_results import assert_same_rows, duck
from riverbend.operators.kmeans import lloyd_1d
from riverbend.plans import students, timestamps


def brute_force_kmeans(values, k=4, low=0.0, high=4.0, tol=0.01, rounds=100):
    cs = [low + i / k * (high - low) for i in range(k)]
    for r in range(1, rounds + 1):
        groups = {i: [] for i in range(k)}
        for v in values:
            d = [abs(v - c) for c in cs]
            groups[d.index(min(d))].append(v)
        new = [float(np.mean(groups[i])) if groups[i] else cs[i] for i in range(k)]
        move = sum(abs(a - b) for a, b in zip(new, cs)) / k
        cs = new
        if move < tol:
            return cs, r, True
    return cs, rounds, False


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_kmeans_matches_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    names, rows = duck("SELECT gpa FROM student_scores WHERE gpa IS NOT NULL AND NOT isnan(gpa)", tables)
    cs, it, conv = brute_force_kmeans([r[0] for r in rows])
    got = sorted(students.kmeans_1d(spark, tables).collect())
    assert [r.cluster for r in got] == [0, 1, 2, 3]
    assert all(r.iterations == it and r.converged == conv for r in got)
    assert np.allclose([r.centroid for r in got], cs, atol=1e-9)


def test_kmeans_small_examples(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 0.5, 1, 1.5, 2, 2.5, 3, 4]], "gpa double")
    res = lloyd_1d(df, "gpa")
    assert res.iterations == 2 and res.converged
    assert np.allclose(res.centroids, [0.25, 1.25, 2.25, 3.5])
    res = lloyd_1d(spark.createDataFrame([(0.1,), (0.3,), (None,), (float("nan"),)], "gpa double"), "gpa")
    assert np.allclose(res.centroids, [0.2, 1, 2, 3])


def test_kmeans_reports_non_convergence(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 0.5, 1, 1.5, 2, 2.5, 3, 4]], "gpa double")
    res = lloyd_1d(df, "gpa", max_rounds=1)
    assert not res.converged and res.iterations == 1


def test_assignments_use_final_centroids(spark, sf001):
    rows = students.kmeans_1d_assignments(spark, sf001)
    cs = [r.centroid for r in sorted(students.kmeans_1d(spark, sf001).collect())]
    for r in rows.collect():
        d = [abs(r.gpa - c) for c in cs]
        assert r.cluster == d.index(min(d))
    names, exp = duck("SELECT count(*) FROM student_scores WHERE gpa IS NOT NULL AND NOT isnan(gpa)", sf001)
    assert rows.count() == exp[0][0]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nearest_centroid_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(students.nearest_centroid(spark, tables), duck(students.NEAREST_CENTROID_SQL, tables))


def test_nearest_centroid_ties(spark):
    df = spark.createDataFrame([("a", 0.5), ("b", 3.9), ("c", 1.5)], "name string, gpa double")
    got = {r.name: (r.cluster, r.centroid) for r in students.nearest_centroids(df).collect()}
    assert got == {"a": (0, 0.0), "b": (3, 3.0), "c": (1, 1.0)}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shift_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(timestamps.shift_timestamp_text_query(spark, tables),
                     duck(timestamps.SHIFT_TIMESTAMP_TEXT_SQL, tables))


EXAMPLES = {
    "05-18-2014-09:24:00": "2014-05-18 06:24:00", "03-01-2016-01:00:00": "2016-02-29 22:00:00",
    "01-01-2015-02:59:59": "2014-12-31 23:59:59", "5-8-2014-9:4:0": "2014-05-08 06:04:00",
    "": "2014-01-01 00:00:00", "02-30-2014-09:24:00": "2014-01-01 00:00:00",
    "05-18-2014-09:24:00x": "2014-01-01 00:00:00", " 05-18-2014-09:24:00": "2014-01-01 00:00:00",
    "05/18/2014-09:24:00": "2014-01-01 00:00:00", "05-18-2014-09:24:60": "2014-01-01 00:00:00",
}


def test_shift_examples_and_stored_function(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(list(EXAMPLES) + [None])], "id long, s string")
    got = {r.id: r.shifted for r in timestamps.shift_timestamps(df).collect()}
    expected = list(EXAMPLES.values()) + ["2014-01-01 00:00:00"]
    assert [got[i] for i in range(len(expected))] == expected
    timestamps.register_shift_function(spark)
    other = spark.newSession()
    assert "2014-01-01 00:00:00" in timestamps.describe_function(other)
    stored = {r.id: r.shifted for r in timestamps.shift_with_stored_function(other, df).collect()}
    assert stored == got


def test_permanent_function_query(spark, sf001):
    assert_same_rows(timestamps.permanent_time_shift_function(spark, sf001),
                     duck(timestamps.SHIFT_TIMESTAMP_TEXT_SQL, sf001))


def test_kmeans_job_reads_tab_file_with_schema(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/students")
    with open(f"{tmp_dir}/students/s.tsv", "w") as fh:
        # made-up students for this test
        fh.write("Ann\t20\t0\nBob\t21\t0.5\nCy\t22\t1\nDee\t20\t1.5\nEd\t23\t2\nFay\t20\t2.5\nGus\t21\t3\nHal\t22\t4\n")
    rows = sorted(students.run_kmeans(spark, f"{tmp_dir}/students").collect())
    assert np.allclose([r.centroid for r in rows], [0.25, 1.25, 2.25, 3.5])
    assert all(r.iterations == 2 and r.converged for r in rows)
