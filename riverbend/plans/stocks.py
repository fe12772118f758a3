"""Stock price and dividend summaries.

Daily prices are left-joined to dividends on symbol and date *text* (before
any parsing), the text prices are coerced to doubles (missing becomes 0.0, a
non-number fails the job), and the highest high, lowest low and largest
dividend are taken per symbol and year, or per symbol over all dates.

Plan shape: the dividend side is a small fraction of the price side, so the
left join is usually broadcast by adaptive execution; the grouped extremes run
as a partial aggregate before the only shuffle, keyed by (symbol, year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.functions.dates import checked_date, parse_ymd, year_text
from riverbend.functions.numbers import coerce_to_double, decimal_strict
from riverbend.operators.relational import left_join
from riverbend.session import scratch_path
from riverbend.sources.delimited import read_csv_with_header, write_delimited
from riverbend.sources.tables import read_table

JOIN_KEYS = ["stock_symbol", "date"]


def price_dividend_join(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Every price row with each dividend of equal symbol and date text (or none)."""
    p = prices.select("stock_symbol", "date", "stock_price_high", "stock_price_low")
    d = dividends.select("stock_symbol", "date", "dividends")
    return left_join(p, d, JOIN_KEYS)


def coerce_prices(prices: DataFrame) -> DataFrame:
    """Text high and low prices as doubles; null or empty gives 0.0."""
    return prices.select("stock_symbol", "date",
                         coerce_to_double("stock_price_high").alias("high"),
                         coerce_to_double("stock_price_low").alias("low"))


def _measures() -> list:
    return [F.max("high").alias("max_high"), F.min("low").alias("min_low"),
            F.max("dividend").alias("max_dividend")]


def _joined_measures(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    joined = price_dividend_join(prices, dividends)
    return joined.select(
        "stock_symbol", "date",
        coerce_to_double("stock_price_high").alias("high"),
        coerce_to_double("stock_price_low").alias("low"),
        coerce_to_double("dividends").alias("dividend"))


def yearly_summary(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per (symbol, year): max high, min low, max dividend; invalid dates give a null year."""
    m = _joined_measures(prices, dividends).withColumn("year", year_text("date"))
    return m.groupBy("stock_symbol", "year").agg(*_measures())


def overall_summary(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per symbol over all its price rows: max high, min low, max dividend."""
    return _joined_measures(prices, dividends).groupBy("stock_symbol").agg(*_measures())


def price_years(prices: DataFrame) -> DataFrame:
    return prices.select("stock_symbol", "date", year_text("date").alias("year"))


def price_dates_checked(prices: DataFrame) -> DataFrame:
    return prices.select("stock_symbol", "date", checked_date("date").alias("checked_date"))


def dividend_yield(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per symbol and year: the year's dividends (each distinct dividend row
    once, empty amounts skipped), the mean closing price of its distinct
    trading days, and their ratio.  Rows with invalid dates are left out."""
    paid = (dividends.select("stock_symbol", "date", "dividends").dropDuplicates()
            .filter(F.length(F.coalesce("dividends", F.lit(""))) > 0)
            .select("stock_symbol", year_text("date").alias("year"),
                    F.col("dividends").cast("double").alias("amount"))
            .filter(F.col("year").isNotNull())
            .groupBy("stock_symbol", "year").agg(F.sum("amount").alias("dividends")))
    # A day may be listed several times, also with different prices: each day counts once.
    closes = (prices.filter(F.length(F.coalesce("stock_price_close", F.lit(""))) > 0)
              .select("stock_symbol", parse_ymd("date").alias("day"), F.col("stock_price_close").cast("double").alias("close"))
              .filter(F.col("day").isNotNull())
              .groupBy("stock_symbol", "day").agg(F.avg("close").alias("close"))
              .groupBy("stock_symbol", F.date_format("day", "yyyy").alias("year")).agg(F.avg("close").alias("mean_close")))
    joined = paid.join(closes, ["stock_symbol", "year"])
    return joined.withColumn("dividend_yield", F.col("dividends") / F.col("mean_close"))


def moving_averages(prices: DataFrame, spans: tuple[int, ...] = (50, 200)) -> DataFrame:
    """Per symbol and trading day the close and its mean over the latest ``spans``
    days with a close, null while there are fewer.

    A day's close is the mean of its distinct listed closes.  Days are reduced
    to one row before the window, so a symbol's window is as long as its history.
    """
    listed = prices.filter(F.length("stock_price_close") > 0).select(
        "stock_symbol", parse_ymd("date").alias("day"), "stock_price_close").filter(F.col("day").isNotNull())
    closes = listed.select("stock_symbol", "day", decimal_strict("stock_price_close").alias("close")).distinct()
    daily = closes.groupBy("stock_symbol", "day").agg(F.avg("close").alias("close"))
    for n in spans:
        latest = Window.partitionBy("stock_symbol").orderBy("day").rowsBetween(1 - n, 0)
        daily = daily.withColumn(f"avg_{n}", F.when(F.count("*").over(latest) == n, F.avg("close").over(latest)))
    return daily


# -- jobs over files ---------------------------------------------------------

def run_yearly_summary(spark: SparkSession, prices_path: str, dividends_path: str,
                       output_path: str, header: bool = False, replace: bool = False) -> DataFrame:
    """Read both comma files by header, write the yearly summary as comma text
    to ``output_path`` (replacing an earlier output when ``replace``), and
    return the written result."""
    prices = read_csv_with_header(spark, prices_path)
    dividends = read_csv_with_header(spark, dividends_path)
    write_delimited(yearly_summary(prices, dividends), output_path, ",", header,
                    mode="overwrite" if replace else "errorifexists")
    return spark.read.schema(
        "stock_symbol string, year string, max_high double, min_low double, max_dividend double"
    ).option("header", header).csv(output_path)


def run_overall_summary(spark: SparkSession, prices_path: str, dividends_path: str,
                        output_path: str, replace: bool = False) -> DataFrame:
    """Read both comma files by header with quoting off, write the per-symbol
    summary as tab-separated text with a header (replacing an earlier output
    when ``replace``), and return the written result."""
    prices = read_csv_with_header(spark, prices_path, quoting=False)
    dividends = read_csv_with_header(spark, dividends_path, quoting=False)
    write_delimited(overall_summary(prices, dividends), output_path, "\t", True,
                    mode="overwrite" if replace else "errorifexists")
    return spark.read.schema(
        "stock_symbol string, max_high double, min_low double, max_dividend double"
    ).option("header", True).option("sep", "\t").csv(output_path)


# -- queries over the input tables -------------------------------------------

def _write_summary(summary: DataFrame, label: str, sep: str, header: bool) -> DataFrame:
    """Compute a summary once, write it as text under the working folder and return it."""
    run = scratch_path(summary.sparkSession, label)
    summary = summary.checkpoint()
    write_delimited(summary, f"{run}/summary", sep, header)
    return summary


def stock_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = yearly_summary(read_table(spark, tables_dir, "stock_prices"),
                             read_table(spark, tables_dir, "stock_dividends"))
    return _write_summary(summary, "stock-yearly", ",", False)


def stock_overall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    summary = overall_summary(read_table(spark, tables_dir, "stock_prices"),
                              read_table(spark, tables_dir, "stock_dividends"))
    return _write_summary(summary, "stock-overall", "\t", True)


def price_dividend_join_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_dividend_join(read_table(spark, tables_dir, "stock_prices"),
                               read_table(spark, tables_dir, "stock_dividends"))


def coerce_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_prices(read_table(spark, tables_dir, "stock_prices"))


def price_years_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_years(read_table(spark, tables_dir, "stock_prices"))


def price_dates_checked_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_dates_checked(read_table(spark, tables_dir, "stock_prices"))


def stock_moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return moving_averages(read_table(spark, tables_dir, "stock_prices"))


def stock_dividend_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dividend_yield(read_table(spark, tables_dir, "stock_prices"),
                          read_table(spark, tables_dir, "stock_dividends"))


# -- the same results as DuckDB SQL, used by the tests ---------------------

_VALID_YMD = ("CASE WHEN regexp_full_match(p.date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
              "THEN try_strptime(p.date, '%Y-%m-%d') END")

STOCK_YEARLY_SUMMARY_SQL = f"""
SELECT p.stock_symbol, strftime({_VALID_YMD}, '%Y') AS year,
       max(coalesce(nullif(p.stock_price_high, ''), '0')::DOUBLE) AS max_high,
       min(coalesce(nullif(p.stock_price_low, ''), '0')::DOUBLE) AS min_low,
       max(coalesce(nullif(d.dividends, ''), '0')::DOUBLE) AS max_dividend
FROM stock_prices p LEFT JOIN stock_dividends d
  ON p.stock_symbol = d.stock_symbol AND p.date = d.date
GROUP BY ALL
"""

STOCK_OVERALL_SUMMARY_SQL = """
SELECT p.stock_symbol,
       max(coalesce(nullif(p.stock_price_high, ''), '0')::DOUBLE) AS max_high,
       min(coalesce(nullif(p.stock_price_low, ''), '0')::DOUBLE) AS min_low,
       max(coalesce(nullif(d.dividends, ''), '0')::DOUBLE) AS max_dividend
FROM stock_prices p LEFT JOIN stock_dividends d
  ON p.stock_symbol = d.stock_symbol AND p.date = d.date
GROUP BY ALL
"""

PRICE_DIVIDEND_JOIN_SQL = """
SELECT p.stock_symbol, p.date, p.stock_price_high, p.stock_price_low, d.dividends
FROM stock_prices p LEFT JOIN stock_dividends d
  ON p.stock_symbol = d.stock_symbol AND p.date = d.date
"""

COERCE_PRICES_SQL = """
SELECT stock_symbol, date,
       coalesce(nullif(stock_price_high, ''), '0')::DOUBLE AS high,
       coalesce(nullif(stock_price_low, ''), '0')::DOUBLE AS low
FROM stock_prices
"""

PRICE_YEARS_SQL = f"""
SELECT p.stock_symbol, p.date, strftime({_VALID_YMD}, '%Y') AS year FROM stock_prices p
"""

PRICE_DATES_CHECKED_SQL = f"""
SELECT p.stock_symbol, p.date, coalesce(strftime({_VALID_YMD}, '%Y-%m-%d'), 'Invalid Date') AS checked_date
FROM stock_prices p
"""

_YEAR_OF = ("strftime(CASE WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            "THEN try_strptime({d}, '%Y-%m-%d') END, '%Y')")

STOCK_MOVING_AVERAGES_SQL = """
WITH listed AS (
  SELECT DISTINCT stock_symbol, try_strptime(date, '%Y-%m-%d')::DATE AS day, stock_price_close::DOUBLE AS close
  FROM stock_prices WHERE stock_price_close <> '' AND regexp_full_match(date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')),
daily AS (SELECT stock_symbol, day, avg(close) AS close FROM listed WHERE day IS NOT NULL GROUP BY ALL)
SELECT stock_symbol, day, close, CASE WHEN count(*) OVER a = 50 THEN avg(close) OVER a END AS avg_50,
       CASE WHEN count(*) OVER b = 200 THEN avg(close) OVER b END AS avg_200
FROM daily WINDOW a AS (PARTITION BY stock_symbol ORDER BY day ROWS 49 PRECEDING),
                  b AS (PARTITION BY stock_symbol ORDER BY day ROWS 199 PRECEDING)
"""

STOCK_DIVIDEND_YIELD_SQL = f"""
WITH paid AS (
  SELECT stock_symbol, {_YEAR_OF.format(d='date')} AS year, sum(dividends::DOUBLE) AS dividends
  FROM (SELECT DISTINCT stock_symbol, date, dividends FROM stock_dividends)
  WHERE coalesce(dividends, '') <> '' AND {_YEAR_OF.format(d='date')} IS NOT NULL GROUP BY ALL),
closes AS (
  SELECT stock_symbol, {_YEAR_OF.format(d='date')} AS year, avg(close) AS mean_close
  FROM (SELECT stock_symbol, min(date) AS date, avg(stock_price_close::DOUBLE) AS close FROM stock_prices
        WHERE coalesce(stock_price_close, '') <> ''
        GROUP BY stock_symbol, regexp_replace(date, '-0?(\\d+)-0?(\\d+)$', '-\\1-\\2'))
  WHERE {_YEAR_OF.format(d='date')} IS NOT NULL GROUP BY ALL)
SELECT stock_symbol, year, dividends, mean_close, dividends / mean_close AS dividend_yield
FROM paid JOIN closes USING (stock_symbol, year)
"""
