"""From raw documents to a training corpus, stage by stage.

Every stage takes the documents that the one before kept and returns documents
with the same columns; the last one adds the number of the copy.  Between
stages the documents are written as Parquet and read again, so a stage that
fails can be repeated alone and no lineage grows beyond one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbend.llm.decontamination import MAX_COVERAGE, remove_contamination
from riverbend.llm.exact_dedup import exact_duplicates
from riverbend.llm.key_filter import drop_rows
from riverbend.llm.mixing import mix_sources
from riverbend.llm.near_dedup import near_duplicates
from riverbend.llm.toxicity import drop_toxic, learn_toxicity
from riverbend.session import scratch_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that a model learned from the labelled ones calls toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return drop_toxic(docs, learn_toxicity(docs, labels))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with identical texts keep the one with the largest id."""
    return drop_rows(docs, exact_duplicates(docs).filter("not kept").select("doc_id"), "doc_id")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles keep one per group."""
    return drop_rows(docs, near_duplicates(docs).filter("not kept").select("doc_id"), "doc_id")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of texts; drop texts that consist mostly of them."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    others = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    cleaned = remove_contamination(docs.select(F.struct(*others).alias("row"), "text"), items, id_col="row")
    changed = F.when(F.col("coverage") > 0, F.length("text").cast("long"))
    columns = {"text": F.col("text"), "n_chars": F.coalesce(changed, F.col("row.n_chars"))}
    return cleaned.filter(F.col("coverage") <= MAX_COVERAGE).select(
        *[columns.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents so that small sources count for more, and shuffle them."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", cut_benchmark_passages),
    ("mixing", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
