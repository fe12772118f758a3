"""Shifting timestamps held as text, as a column function and as a stored function.

``shift_timestamps`` applies the shift as a built-in expression.
``register_shift_function`` stores the same logic in the catalog as a SQL
function with a description, so any later session of the application can call
it by name (and, with a persistent catalog, later applications too).  Being a
SQL function, it is inlined into the caller's plan and runs in generated code,
unlike a JVM or Python UDF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.functions.dates import shift_function_body, shift_timestamp_text
from riverbend.sources.tables import read_table

SHIFT_FUNCTION = "time_minus_three_hours"
SHIFT_DESCRIPTION = ("Parses MM-dd-yyyy-HH:mm:ss text, subtracts three hours and returns "
                     "yyyy-MM-dd HH:mm:ss; null or unparsable input gives 2014-01-01 00:00:00")


def shift_timestamps(df: DataFrame, col: str = "s") -> DataFrame:
    return df.select("id", shift_timestamp_text(col).alias("shifted"))


def register_shift_function(spark: SparkSession, name: str = SHIFT_FUNCTION) -> None:
    """Store the shift in the catalog as ``name(s STRING) RETURNS STRING``."""
    comment = SHIFT_DESCRIPTION.replace("'", "")
    spark.sql(f"CREATE OR REPLACE FUNCTION {name}(s STRING) RETURNS STRING "
              f"COMMENT '{comment}' RETURN {shift_function_body()}")


def describe_function(spark: SparkSession, name: str = SHIFT_FUNCTION) -> str:
    """The catalog's extended description of a function, as text."""
    rows = spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect()
    return "\n".join(r[0] for r in rows)


def shift_with_stored_function(spark: SparkSession, df: DataFrame,
                               name: str = SHIFT_FUNCTION) -> DataFrame:
    return df.select("id", F.call_function(name, F.col("s")).alias("shifted"))


# -- queries over the input tables -------------------------------------------

def shift_timestamp_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shift_timestamps(read_table(spark, tables_dir, "timestamp_texts"))


def permanent_time_shift_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the function in this session, show its stored description, then
    call it by name from a new session."""
    register_shift_function(spark)
    later = spark.newSession()
    print(describe_function(later))
    return shift_with_stored_function(later, read_table(later, tables_dir, "timestamp_texts"))


SHIFT_TIMESTAMP_TEXT_SQL = """
SELECT id, coalesce(strftime(CASE WHEN regexp_full_match(s,
         '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}-[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
       THEN try_strptime(s, '%m-%d-%Y-%H:%M:%S') END - INTERVAL 3 HOUR, '%Y-%m-%d %H:%M:%S'),
       '2014-01-01 00:00:00') AS shifted
FROM timestamp_texts
"""
