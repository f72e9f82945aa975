"""Prediction topic consumers: the parsed message archive, the live map and its event log."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from clearway.functions.display import marker_radius
from clearway.functions.severity import severity_colour, severity_level
from clearway.operators.markers import (
    format_markers,
    to_log_entries,
    to_marker_updates,
    merge_markers,
    number_log_entries,
)
from clearway.operators.messages import (
    MESSAGE_COLUMNS,
    dead_letters,
    filter_valid_messages,
    parse_messages,
    parse_valid_messages,
)
from clearway.sources.folders import create_scratch_folder
from clearway.sources.sinks import AppendTable, MergeTable
from clearway.sources.tables import cached, stream_table
from clearway.streaming.job import StreamJob

DEFAULT_CONSUMER = "live-map"


class TopicJob(StreamJob):
    """Base class for jobs that process the valid messages in a stream of topic records."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.store_messages(parse_valid_messages(batch), batch_id)

    @abstractmethod
    def store_messages(self, messages: DataFrame, batch_id: int) -> None:
        """Write the parsed, valid messages of one micro-batch."""


class MessageArchive(TopicJob):
    """Appends every valid message to a flat, typed table."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.table = AppendTable(spark, self.path("messages"))

    def store_messages(self, messages: DataFrame, batch_id: int) -> None:
        self.table.append(
            messages.select("msg_offset", "sent_at", *MESSAGE_COLUMNS), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


class MarkerMapJob(TopicJob):
    """Maintains the latest marker size and colour for every location seen in the stream."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.table = MergeTable(spark, self.path("markers"), merge_markers)

    def store_messages(self, messages: DataFrame, batch_id: int) -> None:
        self.table.upsert(to_marker_updates(messages), batch_id)

    def result(self) -> DataFrame:
        return format_markers(self.table.read(), "last_offset", "n_messages")


class RecentLogJob(TopicJob):
    """Maintains the most recent event log entries."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.table = self.snapshot_table("recent_log")

    def store_messages(self, messages: DataFrame, batch_id: int) -> None:
        entries = self.table.with_previous(to_log_entries(messages), batch_id)
        self.table.replace(number_log_entries(entries), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ConsumerService(StreamJob):
    """Parses each message once and writes the map, log, dead-letter and ledger tables.

    Each consumer name gets its own subfolder, and therefore tracks its own topic offsets.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        name: str = DEFAULT_CONSUMER,
    ):
        super().__init__(spark, f"{output_dir or create_scratch_folder(spark)}/{name}")
        self.name = name
        self.map = MarkerMapJob(spark, self.output_dir)
        self.log = RecentLogJob(spark, self.output_dir)
        self.dead_letters = AppendTable(spark, self.path("dead_letters"))
        self.ledger = AppendTable(spark, self.path("ledger"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(parse_messages(batch)) as parsed_df:
            self.dead_letters.append(dead_letters(parsed_df), batch_id)
            valid_df = filter_valid_messages(parsed_df)
            self.map.store_messages(valid_df, batch_id)
            self.log.store_messages(valid_df, batch_id)
            self.ledger.append(_to_ledger_entries(parsed_df), batch_id)

    def result(self) -> DataFrame:
        """Return the ledger, which records each message's effect on the map."""
        return self.ledger.read()


def _to_ledger_entries(parsed_df: DataFrame) -> DataFrame:
    is_valid = isnull("fault")
    level = severity_level(col("severity"))
    outcome = (
        when(~is_valid, "dead").when(level.isNotNull(), "logged").otherwise("resized")
    )
    return parsed_df.select(
        "msg_offset",
        outcome.alias("outcome"),
        when(is_valid, marker_radius(col("duration_name"))).alias("radius"),
        when(is_valid, severity_colour(level)).alias("colour"),
    )


def stream_parse_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the stream of JSON prediction messages into a flat, typed table."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return MessageArchive(spark, output_dir).catch_up(topic).result()


def stream_map_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest marker size and colour for each location in the message stream."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return MarkerMapJob(spark, output_dir).catch_up(topic).result()


def stream_recent_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a rolling log of the 50 most recent predicted accidents in the message stream."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return RecentLogJob(spark, output_dir).catch_up(topic).result()


def run_consumer_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the consumer service on the topic from its last checkpoint and return the ledger."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return ConsumerService(spark, output_dir).catch_up(topic).result()
