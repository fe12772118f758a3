"""Text files read as lines, with file names and line numbers.

``read_lines`` gives one row per line of every file under a folder.
``read_numbered_lines`` adds the 1-based line number within each file without
reading any file in a single task: a large file is split across tasks, each
split's rows are contiguous within its task, so

    line_no = (lines in earlier splits of the same file) + (row index within the split) + 1.

The per-split line counts form a small table (one row per split) whose
running sum per file gives each split's offset; joining it back is a
broadcast-sized join, chosen by adaptive execution from the actual size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``line`` row per line of the text files under ``path``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(file_name, line_no, line)`` for every line of every file under ``path``."""
    raw = (spark.read.option("recursiveFileLookup", recursive).text(path)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   F.col("value").alias("line")))
    splits = (raw.groupBy("file_path", "block_start")
              .agg(F.min("row_id").alias("first_row"), F.count("*").alias("n")))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "block_start", "first_row",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = raw.join(offsets, ["file_path", "block_start"])
    return numbered.select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).cast("int").alias("line_no"),
        "line")
