"""Running Structured Streaming queries to completion and idempotent batch sinks.

``drain`` runs a query with the ``availableNow`` trigger: it processes
everything the source holds (split into micro-batches by the source's rate
limits) and stops; a later run with the same checkpoint resumes from where
it stopped.

``write_batch`` is the sink used inside ``foreachBatch``: each micro-batch
goes to its own ``batch_id=N`` folder in overwrite mode, so a batch replayed
after a failure replaces its earlier output instead of duplicating it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_settings(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streaming queries with their state in RocksDB, on the executors' disks,
    and in ``partitions`` parts (default: the cluster's cores).  A query copies the
    session's settings when it starts and a new checkpoint records them, so they
    are restored right after starting; an existing checkpoint keeps its own."""
    wanted = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism),
              "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_stream(df: DataFrame, checkpoint: str, sink: Callable | None = None,
                 fmt: str | None = None, path: str | None = None, output_mode: str = "append",
                 options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` and return the running query.

    ``trigger`` takes the arguments of ``DataStreamWriter.trigger``, such as
    ``{"processingTime": "10 seconds"}`` for a query that runs until it is
    stopped; by default it ends when everything available is processed.
    """
    writer = (df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
              .trigger(**(trigger or {"availableNow": True})).options(**(options or {})))
    with state_settings(df.sparkSession):
        return writer.foreachBatch(sink).start() if sink is not None else writer.format(fmt).start(path)


def run_available(df: DataFrame, checkpoint: str, **how) -> None:
    """``start_stream`` with the ``availableNow`` trigger, and wait for it to finish."""
    drain(start_stream(df, checkpoint, **how))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``.  Only a replay of the
    same batch finds that folder, and then it replaces this job's own earlier
    attempt, so the sink holds each batch exactly once."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def rolling_text_sink(output: str, checkpoint: str, rotate_bytes: int,
                      task_bytes: int = 1 << 20) -> Callable[[DataFrame, int], None]:
    """A sink for one text column that starts a new file once ``rotate_bytes`` are written.

    Each batch deals its lines evenly over as many tasks as its size asks for.  A task
    joins lines until they fill a file and writes its files into one folder, so only
    its last file is shorter, and folders are far fewer than files.  A batch
    repeated after a failure replaces its own files, and files of other runs in
    ``output`` stay.
    """
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def fill_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, size = [], 0
        for batch in batches:
            files = []
            for line in batch.column(0).to_pylist():
                lines.append(line or b"")
                size += len(lines[-1]) + 1
                if size >= rotate_bytes:
                    files.append(b"\n".join(lines))
                    lines, size = [], 0
            yield pa.record_batch({"text": pa.array(files, pa.binary())})
        if lines:
            yield pa.record_batch({"text": pa.array([b"\n".join(lines)], pa.binary())})

    def write(batch: DataFrame, batch_id: int) -> None:
        column = batch.columns[0]
        batch = batch.persist()
        try:
            total = batch.agg(F.coalesce(F.sum(F.octet_length(column) + 1), F.lit(0))).first()[0]
            dealt = batch.select(F.col(column).cast("binary")).repartition(total // max(task_bytes, rotate_bytes) + 1)
            files = dealt.mapInArrow(fill_files, "text binary")
            (files.select(F.col("text").cast("string"), F.spark_partition_id().alias("task"))
             .write.mode("overwrite").partitionBy("task").option("maxRecordsPerFile", 1)
             .text(f"{output}/run={run}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batch outputs written by ``write_batch`` (with their ``batch_id``)."""
    return spark.read.schema(f"{schema}, batch_id long").parquet(path)


def dedup_messages(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep one copy per message key, however late a copy or a new message comes.

    The keys seen so far stay in the query's state.  A watermark would bound it,
    but would also drop every new message that is older than the watermark.
    """
    return stream.dropDuplicates(keys)


def read_aggregate_state(spark: SparkSession, checkpoint: str,
                         value_names: list[str] | None = None) -> DataFrame:
    """The committed state of a query's streaming aggregate, read from its
    checkpoint: grouping columns and aggregate buffers, one row per key.
    ``value_names`` renames the buffer fields in order (a count's buffer is
    one long)."""
    operators = spark.read.format("state-metadata").load(checkpoint).collect()
    ids = [r.operatorId for r in operators if r.operatorName == "stateStoreSave"]
    if not ids:
        raise ValueError(f"no streaming aggregate in {checkpoint}")
    state = spark.read.format("statestore").option("operatorId", ids[0]).load(checkpoint)
    keys = state.select("key.*").columns
    values = state.select("value.*").columns
    names = value_names or values
    return state.select(*[F.col(f"key.{k}").alias(k) for k in keys],
                        *[F.col(f"value.{v}").alias(n) for v, n in zip(values, names)])
