"""Reading the input tables.

Every job names the tables it reads; a table lives as Parquet at
``{tables_dir}/{name}.parquet``.  Parquet keeps column pruning and filter
pushdown at the scan, so jobs select only the columns they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))
