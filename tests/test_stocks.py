import pytest

from duckdb_results import assert_same_rows, duck
from riverbend.plans import stocks

CASES = [
    (stocks.stock_yearly_summary, stocks.STOCK_YEARLY_SUMMARY_SQL),
    (stocks.stock_overall_summary, stocks.STOCK_OVERALL_SUMMARY_SQL),
    (stocks.price_dividend_join_query, stocks.PRICE_DIVIDEND_JOIN_SQL),
    (stocks.coerce_prices_query, stocks.COERCE_PRICES_SQL),
    (stocks.price_years_query, stocks.PRICE_YEARS_SQL),
    (stocks.price_dates_checked_query, stocks.PRICE_DATES_CHECKED_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(query(spark, tables), duck(sql, tables))


def _small(spark):
    # made-up prices and dividends for this test
    prices = spark.createDataFrame(
        [("AA", "2009-01-02", "12.0", "10.0"), ("AA", "2009-06-01", "15.0", "11.0"),
         ("AA", "2010-01-04", "17.0", "16.0"), ("AB", "2009-01-02", "5.0", "")],
        "stock_symbol string, date string, stock_price_high string, stock_price_low string")
    dividends = spark.createDataFrame(
        [("AA", "2009-01-02", "0.17"), ("AA", "2009-07-04", "0.99")],
        "stock_symbol string, date string, dividends string")
    return prices, dividends


def test_yearly_small_example(spark):
    prices, dividends = _small(spark)
    rows = sorted(tuple(r) for r in stocks.yearly_summary(prices, dividends).collect())
    assert rows == [("AA", "2009", 15.0, 10.0, 0.17), ("AA", "2010", 17.0, 16.0, 0.0),
                    ("AB", "2009", 5.0, 0.0, 0.0)]


def test_overall_small_example(spark):
    prices, dividends = _small(spark)
    rows = sorted(tuple(r) for r in stocks.overall_summary(prices, dividends).collect())
    assert rows == [("AA", 17.0, 10.0, 0.17), ("AB", 5.0, 0.0, 0.0)]


def test_non_numeric_price_fails(spark):
    prices = spark.createDataFrame([("AA", "2009-01-02", "abc", "1")],
                                   "stock_symbol string, date string, stock_price_high string, stock_price_low string")
    with pytest.raises(Exception):
        stocks.coerce_prices(prices).collect()


def test_dates(spark):
    df = spark.createDataFrame([(x,) for x in ["2011-3-7", "2011-02-30", "2011-13-04", "2011-03-07x", None, "2012-02-29"]],
                               "date string").withColumn("stock_symbol", __import__("pyspark.sql.functions").sql.functions.lit("X"))
    years = {r.date: r.year for r in stocks.price_years(df).collect()}
    assert years == {"2011-3-7": "2011", "2011-02-30": None, "2011-13-04": None, "2011-03-07x": None,
                     None: None, "2012-02-29": "2012"}
    checked = {r.date: r.checked_date for r in stocks.price_dates_checked(df).collect()}
    assert checked["2011-3-7"] == "2011-03-07" and checked[None] == "Invalid Date"
    assert checked["2011-02-30"] == "Invalid Date"


def test_file_jobs_round_trip(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/prices")
    os.makedirs(f"{tmp_dir}/dividends")
    with open(f"{tmp_dir}/prices/p.csv", "w") as fh:
        fh.write("exchange,stock_symbol,date,stock_price_high,stock_price_low\n"
                 "NYSE,AA,2009-01-02,12.0,10.0\nNYSE,AA,2009-06-01,15.0,11.0\n"
                 "NYSE,AA,2010-01-04,17.0,16.0\nNYSE,AB,2009-01-02,5.0,\n")
    with open(f"{tmp_dir}/dividends/d.csv", "w") as fh:
        fh.write("exchange,stock_symbol,date,dividends\nNYSE,AA,2009-01-02,0.17\nNYSE,AA,2009-07-04,0.99\n")
    p, d = f"{tmp_dir}/prices", f"{tmp_dir}/dividends"
    yearly = stocks.run_yearly_summary(spark, p, d, f"{tmp_dir}/out1", header=True)
    assert sorted(tuple(r) for r in yearly.collect()) == [
        ("AA", "2009", 15.0, 10.0, 0.17), ("AA", "2010", 17.0, 16.0, 0.0), ("AB", "2009", 5.0, 0.0, 0.0)]
    overall = stocks.run_overall_summary(spark, p, d, f"{tmp_dir}/out2")
    assert sorted(tuple(r) for r in overall.collect()) == [("AA", 17.0, 10.0, 0.17), ("AB", 5.0, 0.0, 0.0)]
    # an existing output is kept unless replacing is asked for
    with pytest.raises(Exception):
        stocks.run_overall_summary(spark, p, d, f"{tmp_dir}/out2")
    again = stocks.run_overall_summary(spark, p, d, f"{tmp_dir}/out2", replace=True)
    assert again.count() == 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dividend_yield_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same_rows(stocks.stock_dividend_yield(spark, tables), duck(stocks.STOCK_DIVIDEND_YIELD_SQL, tables))
