import os

import pytest
from pyspark.sql import functions as F

from duckdb_results import assert_same_rows, duck
from riverbend.plans import salaries as s
from riverbend.plans import salary_tables as t
from riverbend.session import unique_name
from riverbend.sources.jdbc import MissingCredential, resolve_password


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("\n".join(lines) + "\n")


LINES = ["M,57,1,2,9", "M,57", "M,,1,2", "M,x,1,2", " F,63 , 41000.0 ,95102", "MALE,30,39000,10261",
         "", ",41,NaN,95102", "F,41,39000d,95102"]


def test_external_table_matches_lenient_parse(spark, tmp_dir):
    _write_lines(f"{tmp_dir}/feed", "a.csv", LINES)
    table = t.declare_external_table(spark, unique_name("ext"), f"{tmp_dir}/feed")
    lines = spark.createDataFrame([(l,) for l in LINES], "line string")
    expected = sorted(map(tuple, s.lenient_rows(lines).collect()), key=str)
    assert sorted(map(tuple, table.collect()), key=str) == expected
    assert os.path.exists(f"{tmp_dir}/feed/a.csv")


def test_load_into_table_visible_to_later_session(spark, tmp_dir):
    _write_lines(f"{tmp_dir}/feed", "a.csv", LINES)
    name = unique_name("loaded")
    t.load_files_into_table(spark, name, f"{tmp_dir}/feed")
    assert spark.newSession().table(name).count() == len(LINES)


def test_transactional_edits_match_sql(spark, sf001, tmp_dir):
    spark.read.parquet(f"{sf001}/salary_feed.parquet").select("line").write.text(f"{tmp_dir}/feed")
    name = unique_name("staged")
    assert_same_rows(t.edit_salary_files(spark, name, f"{tmp_dir}/feed"), duck(t.TRANSACTIONAL_SALARY_EDITS_SQL, sf001))
    assert spark.table(name).count() == spark.read.parquet(f"{sf001}/salary_feed.parquet").count()


def test_compaction_leaves_one_file_per_bucket(spark, tmp_dir):
    staged = spark.createDataFrame([("M", a, 1000 * a, 98390 if a % 2 else 11111) for a in range(1, 40)],
                                   t.TRANSACTIONAL_SCHEMA)
    reports = []
    result = t.transactional_edits(spark, staged, tmp_dir, reports)
    after = reports[1].collect()
    assert len(after) <= 4
    assert sum(r.rows for r in after) == result.count() == 40


def test_file_report(spark, sf001):
    rows = t.table_file_report(spark, sf001).collect()
    stages = {(r.stage, r.table) for r in rows}
    assert stages == {("before", "base"), ("before", "delta"), ("after", "base")}
    assert sum(r.rows for r in rows if r.stage == "after") == s.compact_changes_major(spark, sf001).count()


def test_blank_lines_and_odd_numbers(spark, tmp_dir):
    _write_lines(f"{tmp_dir}/feed", "a.csv", ["M,40,39000,1", "", ",41,NaN,95102", "F,41,39000d,95102"])
    rows = t.declare_external_table(spark, unique_name("ext"), f"{tmp_dir}/feed").collect()
    assert len(rows) == 4
    assert [(r.gender, r.salary) for r in rows if r.zip == 95102] == [("", None), ("F", None)]


def test_a_second_import_replaces_the_first(spark, tmp_dir):
    name = unique_name("orc")
    for n in (5, 3):
        imported = t.import_to_orc(spark, spark.range(n), name, f"{tmp_dir}/orc")
        assert imported.count() == spark.table(name).count() == n


def test_import_to_orc_matches_source(spark, sf001):
    assert_same_rows(t.import_salaries_to_orc(spark, sf001), duck(t.IMPORT_SALARIES_TO_ORC_SQL, sf001))


def _credential_store(spark, path, alias, secret):
    jvm = spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration()
    conf.set("hadoop.security.credential.provider.path", path)
    provider = jvm.org.apache.hadoop.security.alias.CredentialProviderFactory.getProviders(conf).get(0)
    chars = spark.sparkContext._gateway.new_array(jvm.char, len(secret))
    for i, ch in enumerate(secret):
        chars[i] = ch
    provider.createCredentialEntry(alias, chars)
    provider.flush()


def test_password_alias(spark, sf001, tmp_dir):
    store = f"jceks://file{tmp_dir}/creds.jceks"
    # a made-up password, only for this test
    _credential_store(spark, store, "salaries.db.password", "not-a-real-secret")
    assert resolve_password(spark, store, "salaries.db.password") == "not-a-real-secret"
    seen = []
    result = t.import_with_password_alias(
        spark, lambda pw: seen.append(pw) or s.read_table(spark, sf001, "salaries"), store,
        "salaries.db.password", unique_name("imported"), f"{tmp_dir}/orc")
    assert seen == ["not-a-real-secret"] and result.count() == 1200
    with pytest.raises(MissingCredential):
        t.import_with_password_alias(spark, lambda pw: None, store, "missing", unique_name("x"), f"{tmp_dir}/x")
    assert not os.path.exists(f"{tmp_dir}/x")


def test_spool_ingest_resumes_without_duplicates(spark, tmp_dir):
    from riverbend.streaming.spool import spool_to_bucketed_orc
    # made-up salary lines for this test
    files = {f"s{i}.csv": [f"M,{20 + i},{1000 * i}.0,9{i:04d}", f" F,3{i},x,1", "m,,5,"] for i in range(5)}
    spool = f"{tmp_dir}/spool"
    os.makedirs(spool)
    name = unique_name("spooled")
    for f in ["s0.csv", "s1.csv", "s2.csv"]:
        _write_lines(spool, f, files[f])
    first = spool_to_bucketed_orc(spark, spool, name, f"{tmp_dir}/table", f"{tmp_dir}/ck").count()
    assert first == 9
    for f in ["s3.csv", "s4.csv"]:
        _write_lines(spool, f, files[f])
    table = spool_to_bucketed_orc(spark, spool, name, f"{tmp_dir}/table", f"{tmp_dir}/ck")
    assert table.count() == 15
    again = spool_to_bucketed_orc(spark, spool, name, f"{tmp_dir}/table", f"{tmp_dir}/ck")
    assert again.count() == 15
    genders = sorted({r.gender for r in again.collect()})
    assert genders == [" ", "M", "m"]
