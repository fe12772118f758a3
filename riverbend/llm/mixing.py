"""Mixing sources to target weights by Poisson replication.

Each document is repeated a number of times drawn from a Poisson distribution
whose mean is the repetition its source needs to reach its weight.  The draw
inverts the distribution at a number hashed from seed and id, so a document
gets the same count in every run, wherever its task runs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbend.llm.stored import stored

SEED = 20_240
TEMPERATURE = 0.5
LARGEST_RATE = 32.0
#: Enough steps for a rate of 32: more than 120 has a chance below 1e-30.
STEPS = 120
#: Sources whose rates, a kilobyte each, are sent to every task.
BROADCAST_SOURCES = 50_000


def repetition_rates(docs: DataFrame, source_col: str, weights: Mapping[str, float] | None = None,
                     temperature: float = TEMPERATURE) -> DataFrame:
    """Per source its number of documents ``n`` and mean repetition ``rate``.

    The mixture is as large as the input on average.  ``weights`` gives each
    source's share (they need not add up to one; sources that aren't named get
    none).  Without weights, shares follow the source's size to the power
    ``temperature``: 1 leaves the mixture as it is, 0 evens the sources out.
    Documents without a source form a source of their own, named by null.
    """
    sizes = docs.groupBy(F.col(source_col).alias("__source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighted = sizes.withColumn("__weight", F.pow("n", F.lit(temperature)))
    else:
        named = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
        share = F.coalesce(F.try_element_at(named, F.col("__source")), F.lit(0.0)) if weights else F.lit(0.0)
        weighted = sizes.withColumn("__weight", share.cast("double"))
    total = weighted.agg(F.sum("n"), F.sum("__weight")).first()
    scale = float(total[0]) / total[1] if total[1] else 0.0
    return weighted.select("__source", "n", (F.lit(scale) * F.col("__weight") / F.col("n")).alias("rate"))


def _poisson_steps(rate: Column) -> Column:
    """The distribution function of a Poisson variable at 0, 1, 2, ... as an array."""
    start = F.exp(-rate)
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(STEPS)),
        F.struct(start.alias("chance"), F.array(start).alias("below")),
        lambda so_far, k: F.struct(
            (so_far["chance"] * rate / k).alias("chance"),
            F.concat(so_far["below"], F.array(F.element_at(so_far["below"], -1) + so_far["chance"] * rate / k))
            .alias("below")),
        lambda done: done["below"])


def mix_sources(docs: DataFrame, source_col: str = "source", id_col: str = "doc_id",
                weights: Mapping[str, float] | None = None, temperature: float = TEMPERATURE,
                seed: int = SEED, copy_col: str = "copy") -> DataFrame:
    """Repeat and shuffle documents so that sources reach their weights.

    Returns the columns of ``docs`` and ``copy_col``, numbering a document's
    repetitions from 1; documents drawn zero times are left out.  See
    ``repetition_rates`` for the weights.  The order is random but the same for
    the same seed and input: rows are dealt to partitions and sorted within
    them by a hash of id, copy and seed.  Rows that repeat an id get the same
    count, and rows without an id share one draw per source.
    """
    rates = repetition_rates(docs, source_col, weights, temperature)
    # Large rates are split into a sum of small ones, which keeps exp(-rate) away from zero.
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_RATE), F.lit(1)).cast("int")
    steps = stored(rates.select("__source", parts.alias("__parts"), _poisson_steps(F.col("rate") / parts).alias("__steps"))
                   .filter("rate > 0"))
    if steps.count() <= BROADCAST_SOURCES:  # texts then move only once, when they are shuffled
        steps = F.broadcast(steps)
    joined = docs.join(steps, F.col(source_col).eqNullSafe(F.col("__source")))

    def draw(part):
        number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), part), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("__steps", lambda below: number >= below))

    times = F.aggregate(F.sequence(F.lit(1), F.col("__parts")), F.lit(0), lambda total, part: total + draw(part))
    repeated = joined.withColumn("__times", times).filter("__times > 0").withColumn(
        copy_col, F.explode(F.sequence(F.lit(1), F.col("__times"))))
    place = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col(copy_col))
    return (repeated.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place")
            .select(*docs.columns, copy_col))


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents mixed so that large sources weigh less than their size."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
