"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRETCHES = 8


def stretches(text: str, chars: int) -> Column:
    """A text of at most ``chars`` characters whole; of a longer one, stretches from all over
    it, first and last characters included, as lines of about ``chars`` characters together."""
    size = max(1, chars // STRETCHES)
    gap = (F.length(text) - size) / (STRETCHES - 1)
    part = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)),
                       lambda i: F.substring(F.col(text), F.floor(i * gap).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) > chars, F.array_join(part, "\n")).otherwise(F.col(text))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int, chars: int,
                    id_col: str = "doc_id", text_col: str = "text") -> tuple[list[str], list[str]]:
    """Texts labelled 0 and texts labelled 1, at most ``per_class`` of each.

    The rows with the smallest id hash are taken, so the choice neither depends
    on row order nor grows with the input; of longer texts, ``stretches`` of about
    ``chars`` characters are kept.  Rows without a label, an id or a text are left out.
    """
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marks = marks.filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
    marks = marks.withColumn("place", F.xxhash64("id"))
    first, second = (marks.filter(F.col("label") == label).orderBy("place", "id").limit(per_class)
                     for label in (0, 1))
    picked = first.unionByName(second)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.filter(F.col("text").isNotNull()).join(F.broadcast(picked), "id")
            .select("label", "place", stretches("text", chars).alias("text")).collect())
    rows.sort(key=lambda row: (row["place"], row["text"]))
    return [r["text"] for r in rows if r["label"] == 0], [r["text"] for r in rows if r["label"] == 1]
