"""Delimited files: reading by header, reading typed lines, writing.

By default Spark's CSV writer trims values, writes null as an empty field and
reads an empty field back as null.  Counted words and report lines must keep
their spaces, so the writer here turns trimming off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv_with_header(spark: SparkSession, path: str, sep: str = ",",
                         quoting: bool = True) -> DataFrame:
    """A delimited file (or folder) named by its header line, every field as text.

    Types are never inferred.  With ``quoting=False`` a double quote is an
    ordinary character, as in a plain ``split``.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("sep", sep).option("mode", "PERMISSIVE"))
    if not quoting:
        reader = reader.option("quote", "")
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: str, header: bool = False) -> DataFrame:
    """A tab-separated file with a declared schema."""
    return (spark.read.option("sep", "\t").option("header", header)
            .schema(schema).csv(path))


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = False,
                    mode: str = "errorifexists") -> None:
    """Write ``df`` as delimited text; ``mode="overwrite"`` replaces an existing folder."""
    (df.write.mode(mode)
     .option("sep", sep).option("header", header)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
