"""Topics that deliver prediction messages from the scorer to its consumers.

``publish`` takes rows with a ``key`` and a JSON ``payload``; any other columns are sent as
headers. ``subscribe`` returns a stream of ``TOPIC_RECORD_SCHEMA`` rows from the earliest offset.
"""

from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    current_timestamp,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftright,
    struct,
    unix_micros,
    when,
)

from clearway.functions.times import from_epoch
from clearway.functions.values import number_array
from clearway.operators.keys import deduplicate_stream
from clearway.sources.folders import Folder
from clearway.sources.schemas import TOPIC_RECORD_SCHEMA
from clearway.sources.sinks import AppendTable
from clearway.sources.tables import cached, file_stream

# monotonically_increasing_id() puts the row index in these low bits and the partition ID above.
ROW_BITS = 33
# Headers that identify a message's source report, by event ID or by file name and position.
ORIGIN_HEADERS = ("event_id", "file_name", "position")


class Topic(Protocol):
    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        """Publish one batch of a producer's messages, blocking until they are stored."""

    def subscribe(self, consumer: str) -> DataFrame:
        """Stream all past and future messages. Each consumer checkpoints its own offsets."""


class FolderTopic:
    """A topic backed by a shared folder. Publishing a batch is idempotent.

    Multiple producers are supported, but they must not publish concurrently.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._next_offset: int | None = None
        Folder(spark, path).create()

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        """Append messages in row order, assigning contiguous offsets after the existing ones."""
        table = AppendTable(self.spark, f"{self.path}/producer={producer}")
        if self._next_offset is None:
            reader = self.spark.read.schema(TOPIC_RECORD_SCHEMA).option(
                "recursiveFileLookup", True
            )
            self._next_offset = (
                reader.parquet(self.path).agg(F.max("msg_offset") + 1).first()[0]
            )
        # Invalidate the cached offset so that the next call looks it up again if this write fails.
        first_offset, self._next_offset = self._next_offset or 0, None
        is_replay = table.has(batch_id)

        partition_id = shiftright("row_id", ROW_BITS).cast("int")
        with cached(
            messages.withColumn("row_id", monotonically_increasing_id())
        ) as indexed_df:
            sizes = dict(indexed_df.groupBy(partition_id).count().collect())
            ordered_sizes = (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))
            start_offsets = list(accumulate(ordered_sizes, initial=first_offset))
            offset = (
                number_array(start_offsets)[partition_id] + col("row_id") % 2**ROW_BITS
            )
            sent_at = from_epoch(unix_micros(current_timestamp()), "MICROSECOND")
            records = indexed_df.select(
                offset.alias("msg_offset"), sent_at.alias("sent_at"), "*"
            )
            table.write(records.drop("row_id"), batch_id)
        self._next_offset = first_offset if is_replay else start_offsets[-1]

    def subscribe(self, consumer: str) -> DataFrame:
        return file_stream(self.spark).schema(TOPIC_RECORD_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        """Read all published messages, including keys and headers."""
        return self.spark.read.parquet(self.path)


class KafkaTopic:
    """A topic on a Kafka broker. Requires Spark's ``spark-sql-kafka-0-10`` package.

    Spark's Kafka sink is at-least-once: a batch replayed after a crash is sent again. Each message
    therefore gets a ``message_id`` header built from its producer and origin. Subscribers
    deduplicate on that ID, keeping the first copy in their state store. Messages without an
    origin, or from a producer that sets no ID, are not deduplicated.
    """

    # Offsets are per partition, so the partition ID is encoded in the low digits of ``msg_offset``.
    # Messages with the same key share a partition, which preserves their order.
    MAX_PARTITIONS = 10_000
    MESSAGES_PER_BATCH = 100_000_000

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self.spark = spark
        self.servers = servers
        self.name = name

    def publish(self, messages: DataFrame, producer: str, batch_id: int) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        self.to_kafka_rows(messages, producer).write.format("kafka").options(
            **options
        ).save()

    def subscribe(self, consumer: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.source_options(consumer)
        )
        return self.from_kafka_rows(reader.load())

    def source_options(self, consumer: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "groupIdPrefix": consumer,
            "includeHeaders": "true",
            "maxOffsetsPerTrigger": str(self.MESSAGES_PER_BATCH),
        }

    @staticmethod
    def to_kafka_rows(messages: DataFrame, producer: str) -> DataFrame:
        """Convert messages to the schema expected by Spark's Kafka sink."""
        origin = concat_ws(
            "/", *(name for name in ORIGIN_HEADERS if name in messages.columns)
        )
        message_id = when(origin != "", concat(lit(f"{producer}/"), origin))
        messages = messages.withColumn("message_id", message_id)
        headers = [
            struct(lit(name), col(name).cast("string"))
            for name in messages.columns
            if name not in ("key", "payload")
        ]
        return messages.select(
            col("key").cast("binary"),
            col("payload").cast("binary").alias("value"),
            array(*headers)
            .cast("array<struct<key:string,value:binary>>")
            .alias("headers"),
        )

    @classmethod
    def from_kafka_rows(cls, df: DataFrame) -> DataFrame:
        """Convert rows from Spark's Kafka source to topic records, deduplicated by message ID."""
        offset = col("offset") * cls.MAX_PARTITIONS + col("partition")
        id_headers = F.filter("headers", lambda header: header["key"] == "message_id")
        message_id = get(id_headers, 0)["value"]
        records = df.select(
            struct(message_id, when(message_id.isNull(), offset)).alias("identity"),
            offset.alias("msg_offset"),
            from_epoch(unix_micros("timestamp"), "MICROSECOND").alias("sent_at"),
            make_valid_utf8(col("value").cast("string")).alias("payload"),
        )
        return deduplicate_stream(records, "identity", order="msg_offset").drop(
            "identity"
        )


def open_topic(spark: SparkSession, address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port]/name``, otherwise a folder topic."""
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address)
    servers, _, name = address.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, got {address}")
    return KafkaTopic(spark, servers, name)
