"""End-to-end pipelines combining ingestion, training, scoring and message consumption."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from clearway.models.fitted import FitSettings, Trainer
from clearway.models.scoring import with_scores
from clearway.models.store import ModelStore
from clearway.models.tabular import load_table_forests
from clearway.operators.metrics import LABEL_COLUMNS
from clearway.plans.training import retrain, training_rows
from clearway.sources.exports import stream_archive
from clearway.sources.folders import create_scratch_folder
from clearway.sources.tables import read_table, stream_table
from clearway.streaming.consumer import ConsumerService
from clearway.streaming.ingest import ExportMerger
from clearway.streaming.scorer import ReloadingScoringService, ScoringService


def serve_map(store: ModelStore, reports: DataFrame, output_dir: str) -> DataFrame:
    """Score all available reports, consume their messages, and return the map.

    The scorer and consumer share only the topic, and each resumes from its own checkpoint.
    """
    scorer = ScoringService(store.spark, store.load(), f"{output_dir}/scorer").catch_up(
        reports
    )
    consumer = ConsumerService(store.spark, output_dir)
    consumer.catch_up(scorer.topic.subscribe(consumer.name))
    return consumer.map.result().select("lat", "lng", "n_messages", "radius", "colour")


def retrain_and_serve_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Train both models, score the report stream, and build the map using only the messages."""
    output_dir = output_dir or create_scratch_folder(spark)
    store = ModelStore(spark, f"{output_dir}/models")
    retrain(spark, data_dir, store, settings)
    return serve_map(store, stream_table(spark, data_dir, "live_reports"), output_dir)


@contextmanager
def scoring_in_background(
    data_dir: str, reports: DataFrame, output_dir: str | None = None
) -> Iterator[tuple[ReloadingScoringService, StreamingQuery]]:
    """Run a background scorer that reloads new models, draining its input on normal exit.

    An empty model store is initialized with the saved forests in ``data_dir``.
    """
    spark = reports.sparkSession
    output_dir = output_dir or create_scratch_folder(spark)
    store = ModelStore(spark, f"{output_dir}/models")
    if not store.released_versions():
        store.save(load_table_forests(spark, data_dir))
    scorer = ReloadingScoringService(spark, store, f"{output_dir}/scorer")
    query = scorer.start(reports, every="100 milliseconds")
    try:
        yield scorer, query
        query.processAllAvailable()
    finally:
        query.stop()


def stream_swap_retrained_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Retrain and hot-swap the models while the scoring stream runs, without losing reports.

    The stream is never stopped or drained for training. Each row records the model versions used.
    """
    reports = stream_table(spark, data_dir, "live_reports")
    with scoring_in_background(data_dir, reports, output_dir) as (scorer, _):
        retrain(spark, data_dir, scorer.model_store, settings)
    return scorer.versions_used()


def refresh_and_retrain(
    exports: DataFrame,
    merger: ExportMerger,
    store: ModelStore,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Merge all available exports, then retrain both models on the full history and save them.

    Returns each cleaned accident with predictions from the newly saved models.
    """
    training_df = training_rows(merger.catch_up(exports).result(), "merge_action")
    store.save(Trainer(training_df, settings).fit_both())
    return with_scores(training_df, store.load()).select(
        *(
            "accident_id",
            "merge_action",
            "city",
            "street",
            "weather_condition",
            *LABEL_COLUMNS.values(),
        ),
        *(
            col(f"{name}_score.prediction").alias(f"predicted_{name}")
            for name in LABEL_COLUMNS
        ),
    )


def refresh_history_and_retrain(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FitSettings = FitSettings(),
) -> DataFrame:
    """Stream the archived exports into a stored copy of the history and retrain on the result."""
    merger = ExportMerger(
        spark, output_dir, read_table(spark, data_dir, "accident_history")
    )
    archive = read_table(spark, data_dir, "accident_csv_lines")
    exports = stream_archive(archive, f"{merger.output_dir}/exports")
    store = ModelStore(spark, f"{merger.output_dir}/models")
    return refresh_and_retrain(exports, merger, store, settings)
