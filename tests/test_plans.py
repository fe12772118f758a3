"""Plan properties: no Python where built-in expressions suffice, pruned scans."""

import pytest

from riverbend.sources.tables import read_table
from riverbend.plans import audit, keyed_cells, salaries, stocks, students, timestamps, visits, words

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "pythonUDF")

JVM_ONLY = [
    stocks.stock_yearly_summary, stocks.stock_overall_summary, stocks.price_dates_checked_query,
    visits.top_visitors_query, visits.visits_by_host_query, visits.visits_by_month_query,
    words.word_count, words.top_words_query, words.split_tokens_whitespace,
    words.distinct_tokens_per_file, salaries.deviation_from_zip_mean_age_query,
    salaries.upsert_by_key, salaries.compact_changes_major, salaries.salary_lines_validated,
    salaries.load_salary_file_to_database_rows, salaries.salary_quartiles_by_zip_query,
    students.nearest_centroid, timestamps.shift_timestamp_text_query,
    keyed_cells.scan_keyed_cells, keyed_cells.keyed_table_view,
    audit.audit_records_query, audit.audit_client_daily_activity, audit.audit_denied_requests,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[q.__name__ for q in JVM_ONLY])
def test_no_python_stage(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def test_python_only_on_distinct_words(spark, sf001):
    plan = _plan(words.stemmed_word_counts(read_table(spark, sf001, "prose_lines")))
    # the stemmer sits above the first aggregate by word, so it sees distinct words
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:]


def test_scans_read_only_used_columns(spark, sf001):
    plan = _plan(stocks.stock_yearly_summary(spark, sf001))
    assert "stock_price_open" not in plan and "stock_volume" not in plan and "exchange" not in plan
    plan = _plan(salaries.avg_salary_by_gender_zip_query(spark, sf001))
    assert "ReadSchema: struct<gender:string,salary:double,zipcode:int>" in plan
