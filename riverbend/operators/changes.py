"""Row changes on tables that have no transactional storage format.

Each change is a DataFrame job that reads a table version and produces the
next one; callers write the result to a *new* location and then repoint
readers (``publish_version``), never overwriting the table being read.

* ``update_where`` / ``delete_where`` - SQL semantics: every assignment sees
  the old row, and a predicate that is null neither updates nor deletes.
* ``latest_change`` - the newest change per key, as one partial aggregate
  (``max_by`` over the order column), so a key changed very often costs one
  row per task before the shuffle, never a sort of all its changes.
* ``upsert`` / ``apply_change_log`` - replace, add or remove keyed rows.
* ``assign_dense_ids`` - gap-free increasing ids in a given order without a
  global single-partition window.
* ``build_covering_index`` - a copy ordered by a secondary key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbend.session import scratch_path, work_root


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Apply ``assignments`` to rows where ``predicate`` is true; all read the old row."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns({name: F.when(hit, value).otherwise(F.col(name))
                           for name, value in assignments.items()})


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop rows where ``predicate`` is true; a null predicate keeps the row."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))


def insert_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows, matching columns by position (as ``INSERT INTO ... SELECT``)."""
    aligned = rows.select(*[rows[c].cast(t).alias(n) for c, (n, t) in
                            zip(rows.columns, [(f.name, f.dataType) for f in df.schema.fields])])
    return df.unionByName(aligned)


def append_rows(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Add rows to the Parquet table at ``path``, matching columns by position.
    Only files are added; those that are there stay as they are."""
    table = spark.read.parquet(path)
    insert_rows(table.limit(0), rows).write.mode("append").parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def reject_null_keys(changes: DataFrame, key: str) -> DataFrame:
    """Fail the job if any change row has a null key."""
    check = F.when(F.col(key).isNotNull(), F.lit(True)).otherwise(
        F.raise_error(F.lit(f"change row with null key {key}")))
    return changes.filter(check)


def latest_change(changes: DataFrame, key: str, order: str,
                  columns: Sequence[str]) -> DataFrame:
    """The change with the largest ``order`` per ``key``: ``key``, ``order`` and ``columns``."""
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(F.col(order), *[F.col(c) for c in columns]), F.col(order)).alias("__c"))
    return latest.select(key, *[F.col(f"__c.{c}").alias(c) for c in [order, *columns]])


def upsert(base: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Rows of ``changes`` (one per key) replace or add base rows with the same key."""
    cols = base.columns
    kept = base.join(changes.select(key), key, "left_anti")
    return kept.unionByName(changes.select(*cols))


def apply_change_log(base: DataFrame, log: DataFrame, key: str, op: str = "op",
                     delete_op: str = "D") -> DataFrame:
    """Apply a change log whose rows are already the newest per key: every
    insert or update sets the row, a delete removes it."""
    cols = base.columns
    kept = base.join(log.select(key), key, "left_anti")
    survivors = log.filter(F.col(op) != delete_op).select(*cols)
    return kept.unionByName(survivors)


def assign_dense_ids(df: DataFrame, order: Sequence[str], last_id: int | Column,
                     id_col: str = "id") -> DataFrame:
    """Number rows ``last_id + 1, last_id + 2, ...`` without gaps in ``order``.

    The rows are range-partitioned and sorted by ``order`` and checkpointed to
    the shared folder, so the counting pass and the numbering pass see the same
    partitions.  Each row's id is its partition's offset (a running sum over one
    row per partition) plus its position within the partition.
    """
    work_root(df.sparkSession)
    sorted_rows = (df.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__mid", F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    pos = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = sorted_rows.groupBy(part.alias("__part")).agg(F.count("*").alias("__n"))
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(
        Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__offset"))
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("__part"))
    base = last_id if isinstance(last_id, Column) else F.lit(int(last_id))
    new_id = (base + F.col("__offset") + pos + 1).cast("long")
    return numbered.select(new_id.alias(id_col), *df.columns)


def number_within_groups(df: DataFrame, group: Sequence[str], order: Sequence[str],
                         out: str = "n") -> DataFrame:
    """Number rows 1, 2, ... within each group in ``order`` (a total order),
    without gathering any group in one task.

    Rows are range-partitioned on (group, order), so a group holding a third of
    all rows spans many tasks.  Each task counts its rows per group; a running
    sum over those per-(task, group) counts (at most one row per task for any
    group) gives each task's starting number for the group.
    """
    keys = [*group, *order]
    work_root(df.sparkSession)
    sorted_rows = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("__mid", F.monotonically_increasing_id())
                   .withColumn("__part", F.shiftright(F.col("__mid"), 33))
                   .checkpoint(eager=True))
    per_task = sorted_rows.groupBy("__part", *group).agg(
        F.min("__mid").alias("__first"), F.count("*").alias("__rows"))
    earlier = Window.partitionBy(*group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {g: f"__g{i}" for i, g in enumerate(group)}
    offsets = per_task.select(
        "__part", *[F.col(g).alias(r) for g, r in renamed.items()], "__first",
        F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__offset"))
    cond = [sorted_rows["__part"] == offsets["__part"]] + [
        sorted_rows[g].eqNullSafe(offsets[r]) for g, r in renamed.items()]
    numbered = sorted_rows.join(offsets, cond)
    value = (F.col("__offset") + F.col("__mid") - F.col("__first") + 1).cast("long")
    return numbered.select(*[sorted_rows[c] for c in df.columns], value.alias(out))


def read_last_id(spark: SparkSession, sequence_path: str, start: int) -> int:
    """The last issued id recorded at ``sequence_path``, or ``start`` if none is."""
    try:
        row = spark.read.parquet(sequence_path).agg(F.max("last_id")).first()
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return start
    return start if row is None or row[0] is None else int(row[0])


def record_last_id(spark: SparkSession, sequence_path: str, numbered: DataFrame, previous: int,
                   id_col: str = "id") -> None:
    """Record the largest issued id (or ``previous`` when nothing was numbered).
    Each run appends one row; the sequence's last id is the largest recorded."""
    last = numbered.agg(F.coalesce(F.max(id_col), F.lit(previous)).cast("long").alias("last_id"))
    last.coalesce(1).write.mode("append").parquet(sequence_path)


def build_covering_index(df: DataFrame, key: str, pk: str, included: Sequence[str]) -> DataFrame:
    """Rows ``(key, pk, *included)`` range-partitioned and sorted by ``(key, pk)``.

    Including ``pk`` in the range key splits a hot secondary-key value across
    partitions instead of sending it to one task.
    """
    return (df.select(key, pk, *included).repartitionByRange(key, pk)
            .sortWithinPartitions(key, pk))


def save_index(index: DataFrame, name: str, path: str) -> DataFrame:
    """Store an index as a Parquet table at a new ``path`` under catalog name ``name``."""
    index.write.format("parquet").option("path", path).saveAsTable(name)
    return index.sparkSession.table(name)


def publish_version(spark: SparkSession, df: DataFrame, label: str, fmt: str = "parquet",
                    view: str | None = None) -> DataFrame:
    """Write ``df`` as a new table version under the shared folder and point the
    temporary view ``view`` (default: ``label``) at it; returns the new version."""
    path = scratch_path(spark, label)
    df.write.format(fmt).save(path)
    version = spark.read.format(fmt).load(path)
    version.createOrReplaceTempView(view or label)
    return version


def file_report(df: DataFrame) -> DataFrame:
    """Data files behind a file-based table: path, row count and size in bytes."""
    return (df.select(F.col("_metadata.file_path").alias("file_path"),
                      F.col("_metadata.file_size").alias("file_size"))
            .groupBy("file_path").agg(F.count("*").alias("rows"),
                                      F.first("file_size").alias("bytes")))
