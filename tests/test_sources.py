from riverbend.sources.jdbc import credential_store_uri
from riverbend.sources.topic import TopicSink, TopicSource


def test_credential_store_uri():
    assert credential_store_uri("file:/tmp/a/b.jceks") == "jceks://file/tmp/a/b.jceks"
    assert credential_store_uri("/tmp/x.jceks") == "jceks://file/tmp/x.jceks"
    assert credential_store_uri("hdfs://nn:8020/a/b.jceks") == "jceks://hdfs@nn:8020/a/b.jceks"


def test_topic_options():
    kafka = TopicSource.kafka("broker:9092", "sentences")
    assert kafka.options == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "sentences",
                             "startingOffsets": "earliest"}
    files = TopicSource.files("/topics/audit", glob="*.parquet", max_files_per_trigger=2)
    assert files.options == {"pathGlobFilter": "*.parquet", "maxFilesPerTrigger": "2"}
    assert TopicSink.kafka("broker:9092", "out").options["topic"] == "out"


def test_file_topic_round_trip(spark, tmp_dir):
    import datetime as dt
    # made-up messages for this test
    rows = [(0, 0, dt.datetime(2016, 3, 1), "story", "a b"), (1, 0, dt.datetime(2016, 3, 1), None, None)]
    spark.createDataFrame(rows, "offset long, partition int, timestamp timestamp, key string, value string") \
        .write.parquet(f"{tmp_dir}/topic")
    source = TopicSource.files(f"{tmp_dir}/topic")
    assert sorted(map(tuple, source.batch(spark).select("offset", "key", "value").collect()),
                  key=str) == [(0, "story", "a b"), (1, None, None)]
