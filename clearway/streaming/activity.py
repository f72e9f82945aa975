"""Time-based aggregations of the prediction topic.

Messages can arrive days late and must still be counted, which rules out watermarks and therefore
Spark's built-in time and session windows. Each job instead keeps partial aggregates that can be
merged in any order.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    floor,
    isnotnull,
    lit,
    timestamp_add,
    try_divide,
)

from clearway.functions.severity import is_severe
from clearway.functions.times import MINUTE, epoch_seconds, hour_start, seconds_between
from clearway.functions.values import as_bit
from clearway.operators.keys import deduplicate_stream
from clearway.operators.markers import (
    LOCATION_KEYS,
    format_markers,
    to_marker_updates,
    merge_markers,
)
from clearway.operators.messages import message_dedup_key, parse_valid_messages
from clearway.operators.running import with_running_totals
from clearway.sources.sinks import MergeTable, sum_by
from clearway.sources.tables import cached, stream_table
from clearway.streaming.consumer import TopicJob
from clearway.streaming.job import StreamJob

EPISODE_GAP_SECONDS = 30 * MINUTE
ACTIVE_HOURS = 24


class HourlyCityCountsJob(StreamJob):
    """Counts deduplicated messages by hour sent and city."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.table = MergeTable(
            spark, self.path("hourly_counts"), sum_by("hour_start", "city")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        metrics = parse_valid_messages(source).select(
            message_dedup_key().alias("identity"),
            hour_start(col("sent_at")).alias("hour_start"),
            "city",
            lit(1).alias("n_messages"),
            as_bit(is_severe("level")).alias("n_severe"),
            as_bit(isnotnull("duration")).alias("n_timed"),
            col("duration").alias("minutes"),
        )
        return deduplicate_stream(metrics, "identity").drop("identity")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        counts = self.table.read().withColumn(
            "mean_minutes", try_divide("minutes", "n_timed")
        )
        return counts.drop("minutes", "n_timed")


class LocationEpisodesJob(TopicJob):
    """Sessionizes each location's messages into episodes, splitting on gaps over 30 minutes."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.table = MergeTable(spark, self.path("episodes"), merge_episodes)

    def store_messages(self, messages: DataFrame, batch_id: int) -> None:
        episodes = messages.select(
            *LOCATION_KEYS,
            col("sent_at").alias("first_sent"),
            col("sent_at").alias("last_sent"),
            lit(1).alias("n_messages"),
            col("level").alias("worst_severity"),
        )
        self.table.upsert(episodes, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def merge_episodes(episodes: DataFrame) -> DataFrame:
    """Merge each location's episodes that overlap or are at most ``EPISODE_GAP_SECONDS`` apart.

    Episodes that start in the same half hour always merge. Pre-aggregating them limits the window
    input to 48 rows per day, even for the busiest location.
    """
    aggregations = (
        F.min("first_sent").alias("first_sent"),
        F.max("last_sent").alias("last_sent"),
        F.sum("n_messages").alias("n_messages"),
        F.max("worst_severity").alias("worst_severity"),
    )
    time_bucket = floor(epoch_seconds(col("first_sent")) / EPISODE_GAP_SECONDS)
    window = Window.partitionBy(*LOCATION_KEYS).orderBy("first_sent")
    max_previous_end = F.max("last_sent").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.groupBy(*LOCATION_KEYS, time_bucket.alias("slot"))
        .agg(*aggregations)
        .withColumn("gap", seconds_between(max_previous_end, col("first_sent")))
        .withColumn(
            "episode_no", count_if(col("gap") > EPISODE_GAP_SECONDS).over(window)
        )
        .groupBy(*LOCATION_KEYS, "episode_no")
        .agg(*aggregations)
        .drop("episode_no")
    )


class ActiveMarkersJob(TopicJob):
    """Maintains map markers for the 24 hours up to the latest message, evicting older state.

    A message can arrive after another but expire before it, making the earlier one visible again.
    The state therefore holds each marker's current messages plus any that could reappear.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.state = self.snapshot_table("marker_state")
        self.table = self.snapshot_table("active_markers")

    def store_messages(self, messages: DataFrame, batch_id: int) -> None:
        expiry = timestamp_add("HOUR", lit(ACTIVE_HOURS), "updated_at")
        updates = to_marker_updates(messages).withColumn("expires_at", expiry)
        with cached(self.state.with_previous(updates, batch_id)) as all_updates:
            max_event_time = all_updates.select(F.max("updated_at")).scalar()
            unexpired_df = all_updates.filter(col("expires_at") > max_event_time)
            active_df = merge_markers(unexpired_df, [*LOCATION_KEYS, "expires_at"])
            state = self.state.replace(_drop_superseded_updates(active_df), batch_id)
        markers = merge_markers(
            state, LOCATION_KEYS, F.max("expires_at").alias("expires_at")
        )
        self.table.replace(
            format_markers(markers, "last_offset", "expires_at"), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _drop_superseded_updates(updates: DataFrame) -> DataFrame:
    """Drop updates that can never be displayed because newer ones expire no earlier."""
    running_max_df = with_running_totals(
        updates,
        LOCATION_KEYS,
        [desc("expires_at")],
        -floor(epoch_seconds(col("expires_at")) / MINUTE),
        last_offset=(F.max, col("last_offset")),
        level_offset=(F.max, col("level_offset")),
    )
    sets_radius = col("last_offset") == col("running_last_offset")
    sets_colour = col("level_offset") == col("running_level_offset")
    return running_max_df.filter(sets_radius | sets_colour).select(updates.columns)


def stream_hourly_city_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of predicted accidents by city from the message stream."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return HourlyCityCountsJob(spark, output_dir).catch_up(topic).result()


def stream_location_episodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize the message stream into episodes of continuous activity per location."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return LocationEpisodesJob(spark, output_dir).catch_up(topic).result()


def stream_active_markers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain map markers for the last 24 hours only, so state stays bounded in long runs."""
    topic = stream_table(spark, data_dir, "topic_messages")
    return ActiveMarkersJob(spark, output_dir).catch_up(topic).result()
