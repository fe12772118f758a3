"""Looking up values for rows whose keys are very unevenly frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 16


def spread_lookup(rows: DataFrame, key: str, table: DataFrame, table_key: str, spread_by: str,
                  shares: int = SHARES) -> DataFrame:
    """Left join of ``rows`` with ``table``, which has each ``table_key`` once.

    Rows of one key are dealt over ``shares`` groups by a hash of ``spread_by``,
    and the table is repeated for each, so a key that a third of all rows have
    doesn't end up in a single task.
    """
    dealt = rows.withColumn("__share", F.pmod(F.xxhash64(spread_by), F.lit(shares)).cast("int"))
    repeated = table.withColumn("__of_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    same = (dealt[key] == repeated[table_key]) & (dealt["__share"] == repeated["__of_share"])
    return dealt.join(repeated, same, "left").drop("__share", "__of_share")
