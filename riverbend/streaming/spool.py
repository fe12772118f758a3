"""Ingesting salary files dropped into a spool folder into a bucketed ORC table.

Each new file is read once (the checkpoint records which files are done;
optionally Spark archives consumed files).  Every micro-batch is written with
``INSERT OVERWRITE ... PARTITION (batch_id = n)``, so a batch replayed after a
failure replaces its own rows instead of adding them twice.  The table is
bucketed by age into 4 buckets; the per-batch partitions pile up like delta
files and can be compacted with ``salary_tables.write_bucketed_orc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.plans.salaries import lenient_rows
from riverbend.session import unique_name
from riverbend.streaming.runner import run_available

SPOOL_TABLE_SCHEMA = "gender string, age int, salary double, zip int, batch_id bigint"


def create_spool_table(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({SPOOL_TABLE_SCHEMA}) USING orc "
              f"PARTITIONED BY (batch_id) CLUSTERED BY (age) INTO 4 BUCKETS LOCATION '{location}'")


def spool_rows(lines: DataFrame) -> DataFrame:
    """Lenient salary rows; gender keeps only its first character."""
    return lenient_rows(lines, first_char_gender=True)


def spool_to_bucketed_orc(spark: SparkSession, spool_dir: str, table: str, location: str,
                          checkpoint: str, archive_dir: str | None = None,
                          files_per_batch: int = 1) -> DataFrame:
    """Ingest every file in ``spool_dir`` not yet recorded in ``checkpoint``."""
    create_spool_table(spark, table, location)
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    lines = reader.text(spool_dir).select(F.col("value").alias("line"))
    rows = spool_rows(lines)

    def insert_batch(batch: DataFrame, batch_id: int) -> None:
        view = unique_name("spool_batch")
        batch.createOrReplaceTempView(view)
        batch.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) "
                               f"SELECT gender, age, salary, zip FROM {view}")

    run_available(rows, checkpoint, sink=insert_batch)
    return spark.table(table)
