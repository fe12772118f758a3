"""Intermediate results kept in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riverbend.session import work_root

#: Lets Spark delete a query's shuffle files when the query ends, not when the
#: driver next collects garbage.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep its rows in the checkpoint folder.

    Later steps read them from there, also after executors are lost, and the
    shuffle files it took are released at once.
    """
    spark = df.sparkSession
    work_root(spark)
    before = spark.conf.get(RELEASE_SHUFFLES, None)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        if before is None:
            spark.conf.unset(RELEASE_SHUFFLES)
        else:
            spark.conf.set(RELEASE_SHUFFLES, before)
