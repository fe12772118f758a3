"""A secondary index of the salary table, kept up to date by a stream of its changes.

The index holds (gender, id, salary) sorted by gender.  A batch of changes adds
a small file with the latest state of each row that it touched; the large base
isn't rewritten.  Readers put both together: of all that is known about a row,
the change with the largest ``seq`` counts, so it doesn't matter in which order
changes arrive or whether they come again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riverbend.operators.changes import latest_change
from riverbend.plans.salaries import FOLD_CHANGES_SQL, covering_index_by_gender
from riverbend.session import scratch_path
from riverbend.sources.tables import read_table
from riverbend.sources.topic import table_stream
from riverbend.streaming.runner import drain, start_stream, write_batch

CHANGE_SCHEMA = "row_id long, seq long, op string, gender string, salary double"
ENTRY = ["gender", "id", "salary"]


def create_index(salaries: DataFrame, folder: str) -> None:
    """Store the index of the table as it is."""
    covering_index_by_gender(salaries).write.parquet(f"{folder}/base")


def start_upkeep(changes: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Bring the index up to date with a stream of changes (``CHANGE_SCHEMA``), batch by batch."""
    def add(batch: DataFrame, batch_id: int) -> None:
        latest = latest_change(batch, "row_id", "seq", ["op", "gender", "salary"])
        write_batch(latest, f"{folder}/changes", batch_id)

    return start_stream(changes, checkpoint, sink=add, trigger=trigger)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The entries with all changes that have arrived so far."""
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(f"{folder}/changes")
    latest = latest_change(changes, "row_id", "seq", ["op", "gender", "salary"]).withColumnRenamed("row_id", "id")
    untouched = spark.read.parquet(f"{folder}/base").join(latest, "id", "left_anti")
    return untouched.select(*ENTRY).unionByName(latest.filter("op <> 'D'").select(*ENTRY))


def count_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return read_index(spark, folder).groupBy("gender").count()


def gender_index_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = scratch_path(spark, "gender-index")
    create_index(read_table(spark, tables_dir, "salaries"), f"{run}/index")
    drain(start_upkeep(table_stream(spark, tables_dir, "salary_changes", CHANGE_SCHEMA), f"{run}/index",
                       f"{run}/checkpoint"))
    return read_index(spark, f"{run}/index")


#: The index built anew from the table with all changes applied.
CHANGED_INDEX_SQL = f"SELECT gender, id, salary FROM ({FOLD_CHANGES_SQL})"
