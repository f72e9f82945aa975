"""Streaming jobs that monitor data quality and category vocabularies in live reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from clearway.functions.coordinates import starts_in_city_box
from clearway.functions.times import HOUR, hour_start, seconds_between
from clearway.functions.values import any_of, as_bit, is_missing
from clearway.models.tabular import InputEncoding
from clearway.operators.features import MEASUREMENTS, report_start_time
from clearway.operators.keys import deduplicate_stream
from clearway.operators.sizing import broadcast_if_small, join_lookup
from clearway.operators.vocabulary import (
    VOCABULARY_SIZES,
    top_k_values,
    fill_null_weather,
    value_counts,
)
from clearway.sources.sinks import MergeTable, sum_by
from clearway.sources.tables import read_table, stream_table
from clearway.streaming.job import StreamJob

LATE_THRESHOLD_SECONDS = HOUR
VALUE_KEYS = ("column_name", "category_value")


class ReportQualityJob(StreamJob):
    """Counts duplicates, late arrivals and data quality issues by report arrival hour."""

    def __init__(
        self, spark: SparkSession, cities: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        self.cities = cities
        self.table = MergeTable(
            spark, self.path("report_quality"), sum_by("hour_start")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        received_at = col("received_at")
        hour = hour_start(received_at).alias("hour_start")
        metric_conditions = {
            "n_reports": lit(True),
            "n_bad_time": report_start_time().isNull(),
            "n_late": seconds_between(report_start_time(), received_at)
            > LATE_THRESHOLD_SECONDS,
            "n_missing_number": any_of(map(is_missing, MEASUREMENTS)),
            "n_unknown_city": isnull("lat_lo"),
            "n_outside_box": ~starts_in_city_box(),
        }
        quality_flags = join_lookup(source, self.cities.drop("state"), "city").select(
            "event_id",
            hour,
            *(
                as_bit(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        deliveries = source.select(hour, lit(1).alias("n_deliveries"))
        reports = deduplicate_stream(quality_flags, "event_id").drop("event_id")
        return deliveries.unionByName(reports, allowMissingColumns=True).fillna(0)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class LiveVocabularyJob(StreamJob):
    """Maintains the top-k cities, streets and weather conditions across all reports received.

    Exact counts for every value are stored in a table. Counts never decrease, so the only top-k
    candidates are the previous vocabulary and the values in the current batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        encoding: InputEncoding,
        output_dir: str | None = None,
    ):
        super().__init__(spark, output_dir)
        self.encoding = encoding
        self.counts = MergeTable(spark, self.path("value_counts"), sum_by(*VALUE_KEYS))
        self.table = self.snapshot_table("live_vocabulary")

    def prepare(self, source: DataFrame) -> DataFrame:
        return deduplicate_stream(
            source.select("event_id", *VOCABULARY_SIZES), "event_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.upsert(
            value_counts(fill_null_weather(batch), [*VOCABULARY_SIZES]), batch_id
        )
        updated_keys = self.counts.read_part(batch_id).select(*VALUE_KEYS)
        candidate_keys = broadcast_if_small(
            self.table.with_previous(updated_keys, batch_id)
        )
        counts = self.counts.read().withColumn("value", struct(*VALUE_KEYS))
        candidate_keys = candidate_keys.select(struct(*VALUE_KEYS).alias("value"))
        candidate_counts = counts.join(candidate_keys, "value", "semi").drop("value")
        is_known = self.encoding.is_known(col("column_name"), col("category_value"))
        vocabulary = top_k_values(candidate_counts, VOCABULARY_SIZES).withColumn(
            "is_known", is_known
        )
        self.table.replace(vocabulary, batch_id)

    def result(self) -> DataFrame:
        column_aliases = {"column_name": "feature_name", "n_rows": "n_reports"}
        return self.table.read().withColumnsRenamed(column_aliases)


def stream_report_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count duplicates, late arrivals and data quality issues in the report stream by hour."""
    job = ReportQualityJob(
        spark, read_table(spark, data_dir, "city_profiles"), output_dir
    )
    return job.catch_up(stream_table(spark, data_dir, "live_reports")).result()


def stream_vocabulary_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the top-k values from live reports, flagging those in the saved models' encoding."""
    job = LiveVocabularyJob(spark, InputEncoding.load(spark, data_dir), output_dir)
    return job.catch_up(stream_table(spark, data_dir, "live_reports")).result()
