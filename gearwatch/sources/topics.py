"""Topics: a stream of text messages, on Kafka or in a folder.

Every job talks to a topic through one ``value`` column holding the message
text. A ``Topic`` is either a Kafka topic (``bootstrap`` servers given) or a
folder of Parquet files with the columns in ``schemas.TOPIC_SCHEMA``; the
folder form needs no broker and keeps message text byte for byte, including
line breaks that a text file would split.

A folder topic has one kind of writer: a stream, or batches sent by
``publish``. A stream keeps a log of its files, and readers of a folder with
such a log see only what is in it, so the other kind of writer is refused.
Kafka needs the spark-sql-kafka package on the classpath; the option building is
the same either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gearwatch import schemas
from gearwatch.sources.tables import holds


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: a Kafka topic name plus servers, or a folder."""

    name: str
    bootstrap: str | None = None
    folder: str | None = None
    kafka_options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.bootstrap is None) == (self.folder is None):
            raise ValueError("a topic needs exactly one of bootstrap servers or a folder")

    @classmethod
    def in_folder(cls, folder: str) -> "Topic":
        return cls(name=folder.rstrip("/").rsplit("/", 1)[-1], folder=folder)

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap is not None

    def source_options(self, starting: str = "earliest", max_per_trigger: int | None = None) -> dict[str, str]:
        """Options of a streaming read from the first (or latest) offset."""
        if self.is_kafka:
            opts = {
                "kafka.bootstrap.servers": self.bootstrap,
                "subscribe": self.name,
                "startingOffsets": starting,
                "failOnDataLoss": "true",
            }
            if max_per_trigger:
                opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        else:
            if starting != "earliest":
                raise ValueError("a folder topic is always read from its first file")
            opts = {}
            if max_per_trigger:
                opts["maxFilesPerTrigger"] = str(max_per_trigger)
        opts.update(self.kafka_options if self.is_kafka else {})
        return opts

    def sink_options(self, checkpoint: str) -> dict[str, str]:
        """Options of a streaming write of a ``value`` column."""
        opts = {"checkpointLocation": checkpoint}
        if self.is_kafka:
            opts.update({"kafka.bootstrap.servers": self.bootstrap, "topic": self.name})
            opts.update(self.kafka_options)
        else:
            opts["path"] = self.folder
        return opts


def read_stream(
    spark: SparkSession, topic: Topic, starting: str = "earliest", max_per_trigger: int | None = None
) -> DataFrame:
    """Subscribe to ``topic``; one row per message with its text in ``value``.

    Kafka's binary value is cast to text. The offset and arrival time travel
    along as ``offset`` and ``timestamp``.
    """
    opts = topic.source_options(starting, max_per_trigger)
    if topic.is_kafka:
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select(
            F.col("value").cast("string").alias("value"),
            F.col("partition"),
            F.col("offset"),
            F.col("timestamp"),
        )
    return spark.readStream.schema(schemas.TOPIC_SCHEMA).options(**opts).parquet(topic.folder)


def read_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Read everything on ``topic`` now, as a batch."""
    if topic.is_kafka:
        opts = topic.source_options()
        opts.pop("maxOffsetsPerTrigger", None)
        raw = spark.read.format("kafka").options(**opts).load()
        return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset", "timestamp")
    return spark.read.schema(schemas.TOPIC_SCHEMA).parquet(topic.folder)


def as_messages(value: Column, partition: Column | None = None, offset: Column | None = None,
                timestamp: Column | None = None) -> list[Column]:
    """Columns of a topic record with the given message text and position."""
    return [
        value.cast("string").alias("value"),
        (partition if partition is not None else F.lit(None)).cast("int").alias("partition"),
        (offset if offset is not None else F.lit(None)).cast("long").alias("offset"),
        (timestamp if timestamp is not None else F.lit(None)).cast("timestamp").alias("timestamp"),
    ]


def write_stream(df: DataFrame, topic: Topic, checkpoint: str, query_name: str | None = None):
    """Start publishing the ``value`` column of a streaming frame to ``topic``.

    Messages carry no key, as readings need no ordering beyond arrival. The
    Kafka sink is at-least-once; the folder sink commits each batch once.
    Returns the ``DataStreamWriter`` so the caller picks the trigger.
    """
    if "value" not in df.columns:
        raise ValueError("a topic record needs a 'value' column")
    if topic.is_kafka:
        out = df.select(F.col("value").cast("string"))
        writer = out.writeStream.format("kafka")
    else:
        # Files without messages, published only to create the folder, can go unseen.
        if (holds(df.sparkSession, topic.folder, "*.parquet") and not holds(df.sparkSession, topic.folder, "_spark_metadata")
                and not read_batch(df.sparkSession, topic).isEmpty()):
            raise ValueError(f"{topic.folder} holds published batches, which readers would no longer see; stream to a new topic")
        out = df.select(*as_messages(F.col("value"), *(F.col(c) if c in df.columns else None
                                                        for c in ("partition", "offset", "timestamp"))))
        writer = out.writeStream.format("parquet")
    writer = writer.outputMode("append").options(**topic.sink_options(checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return writer


def publish(df: DataFrame, topic: Topic) -> None:
    """Append the ``value`` column (and position, when present) of a batch
    frame to ``topic``. Folder topics get Parquet files; Kafka gets records."""
    if topic.is_kafka:
        opts = {"kafka.bootstrap.servers": topic.bootstrap, "topic": topic.name}
        opts.update(topic.kafka_options)
        df.select(F.col("value").cast("string")).write.format("kafka").options(**opts).save()
        return
    if holds(df.sparkSession, topic.folder, "_spark_metadata"):
        raise ValueError(f"{topic.folder} is written by a stream, and readers would not see a batch; publish to another topic")
    cols = as_messages(F.col("value"), *(F.col(c) if c in df.columns else None
                                         for c in ("partition", "offset", "timestamp")))
    df.select(*cols).write.mode("append").parquet(topic.folder)
