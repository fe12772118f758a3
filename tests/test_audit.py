import pytest

from duckdb_results import assert_same_rows, duck
from riverbend.functions.logs import parse_audit
from riverbend.plans import audit

CASES = [
    (audit.audit_records_query, audit.AUDIT_RECORDS_SQL),
    (audit.audit_command_counts_hourly, audit.AUDIT_COMMAND_COUNTS_HOURLY_SQL),
    (audit.audit_client_daily_activity, audit.AUDIT_CLIENT_DAILY_ACTIVITY_SQL),
    (audit.audit_top_clients, audit.AUDIT_TOP_CLIENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), duck(sql, tables))


def test_parse_examples(spark):
    # made-up audit log lines for this test
    lines = ["2015-11-20 10:15:02,001 INFO ip=/10.0.0.1 cmd=open src=/a",
             "2015-11-20 10:15:02,001 INFO ip=/10.0.0.1 cmd=open src=/a/cmd=x",
             "2015-11-20 10:15:02,001 WARN heartbeat", None,
             "2015-11-20  10:15:02,001  INFO audit: allowed=true\tugi=u\tip=/10.0.0.2\tcmd=mkdirs\tsrc=/b"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "offset long, value string")
    got = {r.offset: (r.date, r.time, r.ip, r.command) for r in parse_audit(df, keep=["offset"]).collect()}
    assert got == {0: ("2015-11-20", "10:15:02", "/10.0.0.1", "open"),
                   1: ("2015-11-20", "10:15:02", "/10.0.0.1", "x"),
                   4: ("2015-11-20", "10:15:02", "/10.0.0.2", "mkdirs")}


def test_distinct_clients_within_bound(spark, sf001):
    est = {r.date: r.distinct_clients for r in audit.audit_distinct_clients_per_day_approx(spark, sf001).collect()}
    exact = dict(duck(f"SELECT date, count(DISTINCT ip) FROM ({audit.AUDIT_RECORDS_SQL}) GROUP BY date", sf001)[1])
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_denied_requests_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(audit.audit_denied_requests(spark, tables), duck(audit.AUDIT_DENIED_REQUESTS_SQL, tables))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_delivery_lateness(spark, request, which):
    tables = request.getfixturevalue(which)
    got = audit.audit_delivery_lateness(spark, tables)
    assert_same_rows(got.select("log_hour", "messages", "max_delay_s"), duck(audit.AUDIT_DELIVERY_COUNTS_SQL, tables))
    names, rows = duck(f"""
        SELECT date_trunc('hour', try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S'))::TIMESTAMP AS h,
               list((epoch_us(timezone('UTC', m.timestamp)) - epoch_us(try_strptime(date || ' ' || time,
                    '%Y-%m-%d %H:%M:%S'))) / 1e6) AS delays
        FROM ({audit.AUDIT_RECORDS_SQL}) r
        JOIN (SELECT DISTINCT partition, "offset", timestamp FROM audit_messages) m USING (partition, "offset")
        WHERE try_strptime(date || ' ' || time, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1""", tables)
    delays = {h: sorted(d) for h, d in rows}
    for r in got.collect():
        d = delays[r.log_hour]
        below = sum(1 for x in d if x < r.median_delay_s)
        at_or_below = sum(1 for x in d if x <= r.median_delay_s)
        assert below <= len(d) / 2 <= at_or_below + 1


def test_a_filter_on_a_parsed_field_does_not_repeat_the_parse(spark):
    # a made-up log line
    line = "2020-01-02 03:04:05,678 INFO audit: ip=/10.0.0.1\tcmd=open\tsrc=/a"
    messages = spark.createDataFrame([(0, 1, line)], "partition int, offset long, value string")
    counts = audit.command_counts_hourly(audit.audit_records(messages, ["date", "time", "command"]))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert [(row["command"], row["invocation_count"]) for row in counts.collect()] == [("open", 1)]
