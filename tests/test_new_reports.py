"""Path usage, term weights, moving averages and row history."""

import math
from collections import defaultdict

import pytest
from duckdb_results import assert_same_rows, duck

from riverbend.plans import audit, salaries, stocks, visit_table, words


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_matches_sql(spark, request, tables):
    tables = request.getfixturevalue(tables)
    for query, sql in ((audit.audit_commands_per_user_daily, audit.AUDIT_COMMANDS_PER_USER_DAILY_SQL),
                       (audit.audit_client_sessions, audit.AUDIT_CLIENT_SESSIONS_SQL),
                       (stocks.stock_moving_averages, stocks.STOCK_MOVING_AVERAGES_SQL),
                       (salaries.salary_row_history, salaries.SALARY_ROW_HISTORY_SQL)):
        assert_same_rows(query(spark, tables), duck(sql, tables))


def test_current_versions_are_the_folded_table(spark, odd):
    current = salaries.salary_row_history(spark, odd).filter("valid_to is null").drop("valid_from", "valid_to")
    assert_same_rows(current, duck(salaries.FOLD_CHANGES_SQL, odd))


def test_requests_count_for_every_directory_above(spark):
    """Made-up audit log lines."""
    line = "2015-11-20 10:15:0{0},001 INFO audit: allowed=true\tugi=u\tip=/10.0.0.2\tcmd={1}\tsrc={2}\tdst=null"
    values = [line.format(1, "open", "/a/b"), line.format(2, "open", "/a/cmd=x"), line.format(3, "delete", "/a"),
              line.format(4, "open", "relative"), line.format(1, "open", "/a/b")]
    rows = [(i, 0, v) for i, v in enumerate(values)] + [(0, 0, values[0])]
    found = audit.path_usage(spark.createDataFrame(rows, "offset long, partition int, value string")).collect()
    assert {r["path"]: (r["requests"], r["opens"], r["last_opened"] and r["last_opened"].second) for r in found} == {
        "/": (4, 3, 2), "/a": (4, 3, 2), "/a/b": (2, 2, 1), "/a/cmd=x": (1, 1, 2)}


def test_term_weights(spark, sf001):
    lines = words.english_terms_query(spark, sf001).collect()
    files = duck("SELECT count(DISTINCT file_name) FROM prose_lines", sf001)[1][0][0]
    counts, having = defaultdict(int), defaultdict(set)
    for r in lines:
        counts[r["file_name"], r["term"]] += r["occurrences"]
        having[r["term"]].add(r["file_name"])
    found = words.file_term_weights_query(spark, sf001).collect()
    assert len(found) == len(counts)
    for r in found:
        n = len(having[r["term"]])
        assert (r["occurrences"], r["files_with_term"]) == (counts[r["file_name"], r["term"]], n)
        assert r["weight"] == pytest.approx(r["occurrences"] * math.log(files / n))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_returning_visitors(spark, request, tables):
    tables = request.getfixturevalue(tables)
    months = defaultdict(set)
    for row in visit_table.visit_records_table(spark, tables).select("namelast", "namefirst", "toa").collect():
        if row["toa"] is not None:
            months[row["namelast"], row["namefirst"]].add(row["toa"].year * 12 + row["toa"].month - 1)
    expected = defaultdict(int)
    for came in months.values():
        for month in came:
            expected[f"{min(came) // 12:04d}-{min(came) % 12 + 1:02d}", month - min(came)] += 1
    found = visit_table.returning_visitors(spark, tables).collect()
    assert {(r["first_month"], r["months_later"]): r["visitors"] for r in found} == expected and expected
    assert all(r["share"] == r["visitors"] / expected[r["first_month"], 0] for r in found)


def test_session_borders(spark):
    """Made-up requests just below and at half an hour of silence."""
    times = ["10:29:59", "10:59:58", "11:29:58", "11:29:58", "12:00:00"]
    rows = [("2015-11-20", t, "10.0.0.9", "open") for t in times] + [("2015-02-30", "10:00:00", "10.0.0.9", "open")]
    found = audit.client_sessions(spark.createDataFrame(rows, "date string, time string, ip string, command string"))
    assert sorted((f"{r['started']:%H:%M:%S}", f"{r['ended']:%H:%M:%S}", r["requests"]) for r in found.collect()) == [
        ("10:29:59", "10:59:58", 2), ("11:29:58", "11:29:58", 2), ("12:00:00", "12:00:00", 1)]


def test_sessions_parse_each_line_once(spark):
    """Made-up audit log lines."""
    line = "2015-11-20 {0},001 INFO audit: allowed=true\tip=/10.0.0.2\tcmd={1}\tsrc=/a"
    values = [line.format("10:29:59", "open"), line.format("10:30:00", "delete"), line.format("10:30:00", "open"),
              line.format("11:00:00", "open")]
    messages = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset long, value string")
    found = audit.client_sessions(audit.audit_records(messages))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert sorted((f"{r['started']:%H:%M:%S}", r["requests"], r["distinct_commands"]) for r in found.collect()) == [
        ("10:29:59", 3, 2), ("11:00:00", 1, 1)]
