"""Relational databases over JDBC, and passwords kept in credential stores.

``read_database_table`` reads a whole table in parallel key ranges: it asks
the database for the key's bounds, then Spark issues one range query per
partition, so no single task reads the table.  ``resolve_password`` looks a
password up by alias in a Hadoop credential store (``jceks://...``), so it
never appears in arguments, logs or job output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class MissingCredential(KeyError):
    """The alias is not in the credential store."""


def resolve_password(spark: SparkSession, provider_path: str, alias: str) -> str:
    """The secret stored under ``alias`` in the credential store at ``provider_path``."""
    jvm = spark.sparkContext._jvm
    conf = jvm.org.apache.hadoop.conf.Configuration(spark.sparkContext._jsc.hadoopConfiguration())
    conf.set("hadoop.security.credential.provider.path", provider_path)
    secret = conf.getPassword(alias)
    if secret is None:
        raise MissingCredential(f"no credential named {alias!r} in the store")
    return "".join(secret)


def read_database_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                        properties: dict[str, str]) -> DataFrame:
    """A database table read as ``partitions`` parallel ranges of the numeric ``key``."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def write_database_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                         mode: str = "append") -> None:
    """Write rows to a database table (batched inserts from every task)."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def credential_store_uri(path: str) -> str:
    """The ``jceks://`` provider URI for a store file at a Hadoop path
    (``file:/a/b`` gives ``jceks://file/a/b``; ``hdfs://nn/a`` gives ``jceks://hdfs@nn/a``)."""
    from urllib.parse import urlparse
    parsed = urlparse(path)
    scheme = parsed.scheme or "file"
    authority = f"@{parsed.netloc}" if parsed.netloc else ""
    return f"jceks://{scheme}{authority}{parsed.path}"
