"""Broker messages: decoding, publishing and the topic as a stream.

A message is ``key`` (the viewer id as UTF-8 digits) and ``value`` (one
JSON event object), plus the broker's topic, partition, offset and append
time.  The topic is read with Spark's Kafka source; a folder of Parquet
files in the same column layout stands in for it where no broker is
available (each file behaves like a range of offsets).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions import decode_event_json, encode_event_json, message_key
from reelpulse.operators.computed import expand_struct
from reelpulse.schema import EVENT_FIELDS, MESSAGE_SCHEMA


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: partition, offset, the seven event fields and broker time.

    Broken payloads give a row whose event fields are all null.  Each payload
    is parsed once, however many fields later steps read.  Works on batch and
    streaming input alike.
    """
    stamped = messages.select("partition", "offset", "value", F.col("timestamp").alias("broker_timestamp"))
    decoded = expand_struct(stamped, ["partition", "offset", "broker_timestamp"], decode_event_json(F.col("value")))
    return decoded.select("partition", "offset", *EVENT_FIELDS, "broker_timestamp")


def encode_messages(events: DataFrame) -> DataFrame:
    """Events as broker messages keyed by viewer, value a JSON object with explicit nulls."""
    return events.select(
        message_key("user_id").alias("key"), encode_event_json(*EVENT_FIELDS).cast("binary").alias("value")
    )


@dataclass(frozen=True)
class Topic:
    """Where the message topic lives.

    ``bootstrap_servers`` set: a Kafka topic read with the Kafka source.
    Otherwise ``path`` is a folder of Parquet files in the broker column
    layout.  ``options`` pass through to the reader (credentials, security,
    ``maxOffsetsPerTrigger`` and so on).
    """

    name: str = "playback-events"
    bootstrap_servers: str | None = None
    path: str | None = None
    files_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def kafka_source_options(topic: Topic, bounded: bool = False) -> dict[str, str]:
    """Options of Spark's Kafka source for ``topic``.

    Reading starts from the earliest retained offset when no checkpoint
    exists; a streaming checkpoint's stored offsets take precedence after
    that.  Lost data fails the query rather than being skipped silently.
    """
    options = {
        "kafka.bootstrap.servers": topic.bootstrap_servers or "",
        "subscribe": topic.name,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }
    if bounded:
        options["endingOffsets"] = "latest"
        del options["failOnDataLoss"]
    options.update(topic.options)
    return options


def kafka_sink_options(topic: Topic) -> dict[str, str]:
    """Options of Spark's Kafka sink for ``topic``."""
    return {"kafka.bootstrap.servers": topic.bootstrap_servers or "", "topic": topic.name, **topic.options}


def read_topic_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as an unbounded stream.

    On first start the whole retained topic is read; afterwards the
    streaming checkpoint's stored offsets decide where to resume.
    """
    if topic.bootstrap_servers:
        return spark.readStream.format("kafka").options(**kafka_source_options(topic)).load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA).options(**topic.options)
    if topic.files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(topic.files_per_trigger))
    return reader.parquet(topic.path)


# Partitions of a topic kept in a Parquet folder.
PARTITIONS = 64


def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """The retained topic as a bounded DataFrame."""
    if topic.bootstrap_servers:
        return spark.read.format("kafka").options(**kafka_source_options(topic, bounded=True)).load()
    return spark.read.schema(MESSAGE_SCHEMA).options(**topic.options).parquet(topic.path)


def publish(messages: DataFrame, topic: Topic) -> None:
    """Write ``key``/``value`` messages to the topic (Kafka, or a Parquet topic folder)."""
    if topic.bootstrap_servers:
        messages.select("key", "value").write.format("kafka").options(**kafka_sink_options(topic)).save()
        return
    # A message's key names its partition, as with a broker's default
    # partitioner; messages without a key are spread.  Offsets only rise
    # within a partition, so nothing has to be shuffled to count them.
    stamped = messages.select(
        "key",
        "value",
        F.lit(topic.name).alias("topic"),
        F.pmod(F.hash(F.coalesce("key", "value")), F.lit(PARTITIONS)).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    stamped.write.mode("append").parquet(topic.path)
