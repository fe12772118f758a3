"""A stream's output table that stays in few files while it grows.

Every micro-batch writes one folder, ``batches=7-7``.  Whenever eight of them are
complete they are merged into one more folder, ``batches=0-7``, later eight of those into
``batches=0-63``, and so on.  A folder counts once its write has been committed.
Readers take the widest complete folders that don't overlap, so they see every
row exactly once: before a merge is complete in the small folders, afterwards in
the merged one.

Merged folders don't replace anything in place.  The small ones stay for readers
that started earlier, and are deleted later by the run that wrote them.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FAN_IN = 8
#: Folders of 8 ** 3 micro-batches aren't merged any further.
LEVELS = 3


def _storage(spark: SparkSession, path: str):
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def _complete(spark: SparkSession, table: str, first: int, last: int) -> bool:
    files, marker = _storage(spark, f"{table}/batches={first}-{last}/_SUCCESS")
    return files.exists(marker)


def current_folders(spark: SparkSession, table: str) -> list[tuple[int, int]]:
    """The first and last micro-batch of each folder that makes up the table now."""
    files, root = _storage(spark, table)
    if not files.exists(root):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(root)]
    spans = [tuple(map(int, name.removeprefix("batches=").split("-"))) for name in names if name.startswith("batches=")]
    chosen, covered = [], -1
    for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
        if first > covered and _complete(spark, table, first, last):
            chosen.append((first, last))
            covered = last
    return chosen


def _read(spark: SparkSession, table: str, spans: list[tuple[int, int]], schema: str) -> DataFrame:
    folders = [f"{table}/batches={first}-{last}" for first, last in spans]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", table).parquet(*folders).drop("batches")


def read_merged(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table as of now; ``schema`` includes the column it is partitioned by."""
    return _read(spark, table, current_folders(spark, table), schema)


def merging_sink(table: str, schema: str, partition_by: str, order_by: list[str], fan_in: int = FAN_IN,
                 levels: int = LEVELS, keep_seconds: float = 3600) -> Callable[[DataFrame, int], None]:
    """A sink that writes each micro-batch to ``table`` and merges as it goes.

    Rows are dealt out by ranges of ``partition_by`` and ``order_by``, so a
    folder has few files a partition, and a large partition takes several tasks.
    A batch repeated after a failure finds its folder complete and skips it, or
    writes it anew.  Folders of this run are deleted ``keep_seconds`` after they were merged.
    """
    written: set[tuple[int, int]] = set()
    merged: list[tuple[float, tuple[int, int]]] = []

    def write(rows: DataFrame, first: int, last: int) -> None:
        if not _complete(rows.sparkSession, table, first, last):
            (rows.repartitionByRange(partition_by, *order_by).sortWithinPartitions(partition_by, *order_by)
             .write.mode("overwrite").partitionBy(partition_by).parquet(f"{table}/batches={first}-{last}"))
            written.add((first, last))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not any(first <= batch_id <= last for first, last in current_folders(spark, table)):
            write(batch, batch_id, batch_id)
        for width in (fan_in ** level for level in range(1, levels + 1)):
            if (batch_id + 1) % width:
                break
            start = batch_id + 1 - width
            parts = [span for span in current_folders(spark, table) if start <= span[0] and span[1] <= batch_id]
            if parts != [(start, batch_id)]:
                write(_read(spark, table, parts, schema), start, batch_id)
                merged.extend((time.monotonic(), span) for span in parts if span in written)
        while merged and merged[0][0] + keep_seconds <= time.monotonic():
            first, last = merged.pop(0)[1]
            files, folder = _storage(spark, f"{table}/batches={first}-{last}")
            files.delete(folder, True)

    return sink
