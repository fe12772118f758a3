import pytest

from duckdb_results import assert_same_rows, duck


def _staged_topic(spark, tables, folder, parts):
    """The sentence topic written as ``parts`` files in (timestamp, partition, offset) order."""
    import os
    df = spark.read.parquet(os.path.join(tables, "sentence_messages.parquet"))
    rows = sorted(df.collect(), key=lambda r: (r.timestamp, r.partition, r.offset))
    size = len(rows) // parts + 1
    chunks = []
    for i in range(parts):
        path = f"{folder}/chunk{i}"
        spark.createDataFrame(rows[i * size:(i + 1) * size], df.schema).coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def _publish(chunk, topic_dir, i):
    import os
    os.makedirs(topic_dir, exist_ok=True)
    name = [f for f in os.listdir(chunk) if f.endswith(".parquet")][0]
    os.rename(f"{chunk}/{name}", f"{topic_dir}/m{i}.parquet")


def test_numbering_splits_a_hot_group(spark):
    from riverbend.operators.changes import number_within_groups
    # one group holds most rows; small partitions force it across tasks
    df = spark.range(0, 3000).selectExpr("CASE WHEN id % 10 < 8 THEN 'hot' ELSE CAST(id % 10 AS STRING) END AS g",
                                         "id")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        rows = number_within_groups(df, ["g"], ["id"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    by_group = {}
    for r in sorted(rows, key=lambda r: r.id):
        by_group.setdefault(r.g, []).append(r.n)
    assert all(ns == list(range(1, len(ns) + 1)) for ns in by_group.values())
    assert len(by_group["hot"]) == 2400
