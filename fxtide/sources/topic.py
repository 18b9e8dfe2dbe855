"""Message topics: the rates topic and the scalar topic.

Messages have the columns a topic reader gives: ``key``, ``value`` (bytes),
``topic``, ``partition``, ``offset`` and the broker ``timestamp``. They are
read from the broker with the Kafka source, or from files landed in the same
shape. Landed files may hold the same message twice when a landing batch was
written twice; :func:`distinct_messages` keeps one copy per position.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtide.sources.landing import read_table, stream_table

MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
)
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

#: Consumer request timeout used by both topic jobs.
REQUEST_TIMEOUT_MS = 60_000


def kafka_starting_offsets(topic: str, start: str | Mapping[int, int]) -> str:
    """``startingOffsets`` for the Kafka source: ``earliest``, ``latest`` or a
    first offset per partition."""
    if isinstance(start, str):
        return start
    import json

    return json.dumps({topic: {str(p): int(o) for p, o in start.items()}})


def read_kafka_topic(spark: SparkSession, servers: str, topic: str,
                     start: str | Mapping[int, int] = "earliest", stream: bool = True,
                     options: Mapping[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic with the Kafka source, as a stream or a batch.

    Requires the Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    r = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", kafka_starting_offsets(topic, start))
        .option("kafka.request.timeout.ms", str(REQUEST_TIMEOUT_MS))
    )
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r.load().select(*MESSAGE_COLUMNS)


def read_landed_topic(spark: SparkSession, root: str, name: str = "rate_messages") -> DataFrame:
    """A landed topic table as a batch of messages."""
    return read_table(spark, root, name, MESSAGE_SCHEMA)


def stream_landed_topic(spark: SparkSession, root: str, name: str = "rate_messages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic table as a stream of messages."""
    return stream_table(spark, root, name, MESSAGE_SCHEMA, max_files_per_trigger)


#: Columns that name one message.
POSITION = ["topic", "partition", "offset"]


def distinct_messages(messages: DataFrame, position: list[str] | None = None) -> DataFrame:
    """One row per message position (topic, partition, offset by default).

    Copies written by a repeated landing batch are equal in every column, so
    keeping any one row per position is exact. The de-duplication groups on
    the position alone and merges map-side; jobs that derive narrow columns
    from a message (decode, validate, project) should do so before calling
    this, so that the shuffle carries those columns instead of the raw
    payload, and columns no later step reads are pruned from it.
    """
    return messages.dropDuplicates(position or POSITION)


def from_position(messages: DataFrame, start: str | Mapping[int, int] = "earliest") -> DataFrame:
    """Messages at or after a start position: ``earliest`` keeps all; a map
    gives the first offset per partition (partitions not named start at 0)."""
    if isinstance(start, str):
        if start != "earliest":
            raise ValueError("a landed topic can only be read from 'earliest' or given offsets")
        return messages
    if not start:
        return messages
    # element_at on a missing key is null under ANSI-off and an error under
    # ANSI-on, so look the key up with try_element_at instead.
    first = F.coalesce(
        F.try_element_at(
            F.create_map(*[x for p, o in start.items() for x in (F.lit(int(p)), F.lit(int(o)))]),
            F.col("partition"),
        ),
        F.lit(0),
    )
    return messages.where(F.col("offset") >= first)


def drop_tombstones(messages: DataFrame) -> DataFrame:
    """Drop messages whose value is null. Empty values are kept so that they
    fail decoding later."""
    return messages.where(F.col("value").isNotNull())
