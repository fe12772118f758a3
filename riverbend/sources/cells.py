"""A wide-column cell table kept as rows of ``(row_key, family, qualifier, ts, value)``.

Every value is text, a missing value has no cell, and several versions of a
cell may exist; the one with the largest ``ts`` wins.  Row keys sort as
strings (``"10"`` before ``"9"``).

* ``to_cells`` - one text cell per non-null column (``unpivot`` then drop nulls).
* ``scan_cells`` - chosen qualifiers as typed columns, newest version winning:
  a ``pivot`` over the listed qualifiers with ``max_by(value, ts)``, one
  partial aggregate, so often-changed rows cost one row per task.
* ``mapped_view`` - a typed view over the cells from a column mapping.
* ``first_rows`` - all cells of the first n row keys; ``first_stored_rows`` opens
  only the files that hold them, by a list of each file's first keys.
* ``store_cells`` / ``put_cells`` - write cells; adding cells only appends files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELL_SCHEMA = "row_key string, family string, qualifier string, ts long, value string"
FIRST_KEYS_SCHEMA = "file string, row_key string"
#: So many of each file's smallest row keys are listed.
KEYS_PER_FILE = 100


def to_cells(df: DataFrame, key: str, family: str, columns: Mapping[str, str] | Sequence[str],
             ts: int | Column) -> DataFrame:
    """One cell per non-null value of ``columns`` (qualifier name -> source column)."""
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    stamp = ts if isinstance(ts, Column) else F.lit(int(ts))
    as_text = df.select(F.col(key).cast("string").alias("row_key"), stamp.cast("long").alias("ts"),
                        *[F.col(src).cast("string").alias(q) for q, src in mapping.items()])
    cells = as_text.unpivot(["row_key", "ts"], list(mapping), "qualifier", "value")
    return cells.filter(F.col("value").isNotNull()).select(
        "row_key", F.lit(family).alias("family"), "qualifier", "ts", "value")


def scan_cells(cells: DataFrame, family: str, qualifiers: Mapping[str, str],
               key_name: str = "row_key", key_type: str = "string",
               write_order: str | None = None) -> DataFrame:
    """Typed rows: the key plus one column per qualifier (name -> Spark type),
    each from its newest cell; a missing cell gives null.  With ``write_order``,
    a cell written later at the same version replaces the earlier one."""
    names = list(qualifiers)
    chosen = cells.filter((F.col("family") == family) & F.col("qualifier").isin(names))
    version = F.struct("ts", write_order) if write_order else F.col("ts")
    wide = chosen.groupBy("row_key").pivot("qualifier", names).agg(F.max_by("value", version))
    return wide.select(F.col("row_key").cast(key_type).alias(key_name),
                       *[_typed(F.col(q), t).alias(q) for q, t in qualifiers.items()])


def _typed(value: Column, spark_type: str) -> Column:
    if spark_type in ("int", "integer", "long", "bigint"):
        # Whole numbers are read as they are, as a double can't hold long ones; decimals are truncated toward zero.
        return F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.cast(spark_type)).otherwise(
            value.cast("double").cast(spark_type))
    return value.cast(spark_type)


def mapped_view(cells: DataFrame, key_name: str, key_type: str,
                mapping: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """Typed view from ``column -> (family, qualifier, type)``; one row per row key."""
    families = {fam for fam, _, _ in mapping.values()}
    if len(families) != 1:
        raise ValueError("one column family per view")
    family = families.pop()
    scanned = scan_cells(cells, family, {q: t for _, q, t in mapping.values()},
                         key_name=key_name, key_type=key_type)
    return scanned.select(key_name, *[F.col(q).alias(col) for col, (_, q, _) in mapping.items()])


def first_rows(cells: DataFrame, n: int) -> DataFrame:
    """All cells of the first ``n`` row keys in string order (the limit counts rows).

    Finding the keys reads one column.  A stored table is sorted by key, so the
    filter on those few keys then skips all files and row groups without them.
    """
    keys = [row["row_key"] for row in cells.select("row_key").distinct().orderBy("row_key").limit(n).collect()]
    return cells.filter(F.col("row_key").isin(keys))


def store_cells(cells: DataFrame, path: str, mode: str = "append") -> None:
    """Write cells clustered by row key; appending adds files and rewrites none.
    The range key includes the version, so a row with very many versions is
    split across tasks instead of landing in one."""
    (cells.repartitionByRange("row_key", "ts")
     .sortWithinPartitions("row_key", "family", "qualifier", "ts")
     .write.mode(mode).parquet(path))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CELL_SCHEMA).parquet(path)


def list_first_keys(spark: SparkSession, path: str, listing: str) -> DataFrame:
    """Add the smallest row keys of each file in ``path`` to ``listing``, reading only files not listed yet."""
    Path = spark._jvm.org.apache.hadoop.fs.Path
    if Path(listing).getFileSystem(spark._jsc.hadoopConfiguration()).exists(Path(listing)):
        known = {row["file"] for row in spark.read.schema(FIRST_KEYS_SCHEMA).parquet(listing).select("file").distinct().collect()}
    else:
        known = set()
    names = [file.rsplit("/", 1)[1] for file in read_cells(spark, path).inputFiles()]
    new = [f"{path}/{name}" for name in names if name not in known]
    if new or not known:
        cells = spark.read.schema(CELL_SCHEMA).parquet(*(new or [path]))
        keys = cells.select(F.col("_metadata.file_name").alias("file"), "row_key").distinct()
        place = F.row_number().over(Window.partitionBy("file").orderBy("row_key"))
        (keys.withColumn("place", place).filter(F.col("place") <= KEYS_PER_FILE).drop("place")
         .write.mode("append").parquet(listing))
    return spark.read.schema(FIRST_KEYS_SCHEMA).parquet(listing)


def first_stored_rows(spark: SparkSession, path: str, listing: str, n: int) -> DataFrame:
    """``first_rows`` of the cells stored in ``path``, reading only the files that hold them.

    A key among the first ``n`` of all is among the first ``n`` of every file it is in, so
    the listing names all its files.  For more keys than are listed a file, all files are read.
    """
    if n > KEYS_PER_FILE:
        return first_rows(read_cells(spark, path), n)
    listed = list_first_keys(spark, path, listing)
    keys = [row["row_key"] for row in listed.select("row_key").distinct().orderBy("row_key").limit(n).collect()]
    files = [row["file"] for row in listed.filter(F.col("row_key").isin(keys)).select("file").distinct().collect()]
    cells = spark.read.schema(CELL_SCHEMA).parquet(*([f"{path}/{name}" for name in files] or [path]))
    return cells.filter(F.col("row_key").isin(keys))
