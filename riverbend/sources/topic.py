"""Message topics as DataFrames: ``(offset, partition, timestamp, key, value)``.

A topic is read from a Kafka cluster when the Kafka connector is on the
classpath (``TopicSource.kafka``), or from a folder of Parquet files holding
the same columns (``TopicSource.files``), which is how a captured topic, a
replay or a test feeds the same jobs.  Both give a streaming or a batch
DataFrame with string keys and values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "offset long, partition int, timestamp timestamp, key string, value string"
#: Captured topics are streamed in micro-batches of at most this many files.
FILES_PER_BATCH = 256
TOPIC_COLUMNS = ["offset", "partition", "timestamp", "key", "value"]


@dataclass
class TopicSource:
    fmt: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str, earliest: bool = True) -> TopicSource:
        return cls("kafka", None, {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic,
                                   "startingOffsets": "earliest" if earliest else "latest"})

    @classmethod
    def files(cls, folder: str, glob: str | None = None,
              max_files_per_trigger: int | None = None) -> TopicSource:
        options = {}
        if glob:
            options["pathGlobFilter"] = glob
        if max_files_per_trigger:
            options["maxFilesPerTrigger"] = str(max_files_per_trigger)
        return cls("files", folder, options)

    def _normalise(self, df: DataFrame) -> DataFrame:
        if self.fmt == "kafka":
            return df.select("offset", "partition", "timestamp",
                             F.col("key").cast("string").alias("key"),
                             F.col("value").cast("string").alias("value"))
        return df.select(*TOPIC_COLUMNS)

    def stream(self, spark: SparkSession) -> DataFrame:
        """The topic as a stream."""
        if self.fmt == "kafka":
            return self._normalise(spark.readStream.format("kafka").options(**self.options).load())
        return self._normalise(spark.readStream.schema(TOPIC_SCHEMA).options(**self.options).parquet(self.path))

    def batch(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "kafka":
            opts = {k: v for k, v in self.options.items() if k != "startingOffsets"}
            return self._normalise(spark.read.format("kafka").options(**opts).load())
        opts = {k: v for k, v in self.options.items() if k != "maxFilesPerTrigger"}
        return self._normalise(spark.read.schema(TOPIC_SCHEMA).options(**opts).parquet(self.path))


@dataclass
class TopicSink:
    fmt: str
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str) -> TopicSink:
        return cls("kafka", None, {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic})

    @classmethod
    def files(cls, folder: str) -> TopicSink:
        return cls("files", folder)

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Publish a streaming frame of ``(key, value)`` text messages."""
        out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        writer = out.writeStream.option("checkpointLocation", checkpoint).trigger(
            **(trigger or {"availableNow": True}))
        if self.fmt == "kafka":
            return writer.format("kafka").options(**self.options).start()
        return writer.format("parquet").start(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.fmt == "kafka":
            opts = {"kafka.bootstrap.servers": self.options["kafka.bootstrap.servers"],
                    "subscribe": self.options["topic"]}
            return spark.read.format("kafka").options(**opts).load().select(
                F.col("key").cast("string"), F.col("value").cast("string"))
        return spark.read.schema("key string, value string").parquet(self.path)


def _stored_table(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream the Parquet table ``{tables_dir}/{name}.parquet`` from, and the file to pick in it.

    The table may be a folder of part files, as Spark writes it, or one file.  A
    stream reads folders only, so a single file is picked out of its folder by name.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location)
    return (path, None) if status.isDirectory() else (tables_dir, f"{name}.parquet")


def table_topic(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = FILES_PER_BATCH) -> TopicSource:
    """A topic captured as the Parquet table ``{tables_dir}/{name}.parquet``."""
    folder, glob = _stored_table(spark, tables_dir, name)
    return TopicSource.files(folder, glob=glob, max_files_per_trigger=max_files_per_trigger)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """Any Parquet table as a stream of its rows."""
    folder, glob = _stored_table(spark, tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(folder)
