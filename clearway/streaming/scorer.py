"""Streaming service that scores reports and publishes prediction messages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from clearway.models.scoring import sort_by_arrival, build_prediction_messages
from clearway.models.store import Models, ModelStore
from clearway.models.tabular import load_table_forests
from clearway.operators.features import SERVING_SOURCE_COLUMNS, split_scorable
from clearway.operators.keys import deduplicate_stream
from clearway.operators.messages import parse_messages
from clearway.sources.sinks import AppendTable
from clearway.sources.tables import cached, stream_table
from clearway.sources.topics import FolderTopic, Topic
from clearway.streaming.job import StreamJob

log = logging.getLogger(__name__)


class ScoringService(StreamJob):
    """Publishes one message per scorable report and writes the rest to a rejects table.

    If no topic is given, messages go to the ``topic`` folder in the output directory. With
    ``aligned``, features are derived the same way as in training; see ``with_aligned_inputs``. With
    ``in_order``, each batch is sorted by arrival time before publishing, which requires a shuffle.
    Reports with a null ID cannot be deduplicated, so each such row is treated as a separate report.
    """

    def __init__(
        self,
        spark: SparkSession,
        models: Models,
        output_dir: str | None = None,
        topic: Topic | None = None,
        aligned: bool = False,
        in_order: bool = False,
    ):
        super().__init__(spark, output_dir)
        self.models = models
        self.aligned = aligned
        self.in_order = in_order
        self.topic = topic or FolderTopic(spark, f"{self.output_dir}/topic")
        self.rejects = AppendTable(spark, self.path("rejected_reports"))

    def prepare(self, source: DataFrame) -> DataFrame:
        input_columns = ("event_id", "received_at", "raw_text", *SERVING_SOURCE_COLUMNS)
        reports = source.select(
            *(name for name in input_columns if name in source.columns)
        )
        has_id = isnotnull("event_id")
        return deduplicate_stream(reports.filter(has_id), "event_id").union(
            reports.filter(~has_id)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Batch IDs are only unique per checkpoint, so use its query ID to identify the producer.
        producer_id = f"scorer-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        with cached(batch):
            scorable, rejects = split_scorable(batch)
            self.rejects.write(rejects, batch_id)
            reports = sort_by_arrival(scorable) if self.in_order else scorable
            self.topic.publish(self.messages(reports), producer_id, batch_id)

    def messages(self, reports: DataFrame) -> DataFrame:
        """Build prediction messages for a batch of scorable reports."""
        return build_prediction_messages(reports, self.models, self.aligned)

    def result(self) -> DataFrame:
        """Return each report's ``status`` and its message, if sent. Requires a ``FolderTopic``."""
        sent = parse_messages(self.topic.read()).withColumns(
            {"status": lit("sent"), "severity": col("severity").cast("int")}
        )
        rejected = self.rejects.read().select(
            "event_id", lit("rejected").alias("status")
        )
        return sent.unionByName(rejected, allowMissingColumns=True)

    def outcomes(self) -> DataFrame:
        """Return each report's ID, status, predictions, coordinates and payload."""
        prediction_columns = ("severity", "duration_class", "duration_name")
        return self.result().select(
            "event_id", "status", *prediction_columns, "lat", "lng", "payload"
        )


class ReloadingScoringService(ScoringService):
    """A scoring service that hot-swaps to the latest models in a store between batches.

    Each message records the model versions used in its ``<model name>_version`` headers.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: ModelStore,
        output_dir: str | None = None,
        topic: Topic | None = None,
        aligned: bool = False,
        in_order: bool = False,
    ):
        self.model_store = store
        self.versions = store.latest_versions()
        super().__init__(
            spark, store.load(self.versions), output_dir, topic, aligned, in_order
        )

    def messages(self, reports: DataFrame) -> DataFrame:
        latest_versions = self.model_store.latest_versions()
        if latest_versions != self.versions:
            self.models, self.versions = (
                self.model_store.load(latest_versions),
                latest_versions,
            )
            log.info("Switched to model versions %s", latest_versions)
        headers = {
            f"{name}_version": lit(version) for name, version in self.versions.items()
        }
        return super().messages(reports).withColumns(headers)

    def versions_used(self) -> DataFrame:
        """Return each report's status, predictions and the model versions that scored it."""
        version_columns = ("severity_version", "duration_version")
        return self.result().select(
            "event_id", "status", *version_columns, "severity", "duration_class"
        )


def stream_scoring_service(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream live reports through the scoring service, resuming from the last checkpoint."""
    service = ScoringService(spark, load_table_forests(spark, data_dir), output_dir)
    return service.catch_up(stream_table(spark, data_dir, "live_reports")).outcomes()
