"""Batch scoring with the saved severity and duration random forests."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    substring_index,
    when,
    year,
)

from clearway.functions.values import any_of
from clearway.models.scoring import (
    sort_by_arrival,
    labelled_predictions,
    build_prediction_messages,
    with_scores,
)
from clearway.models.store import Models
from clearway.models.tabular import InputEncoding, load_table_forests
from clearway.operators.csv_records import BAD_SHAPE, filter_accepted_lines
from clearway.operators.features import (
    INPUTS,
    MEASUREMENTS,
    SERVING_SOURCE_COLUMNS,
    deduplicate_reports,
    split_scorable,
    with_history_inputs,
    with_report_inputs,
)
from clearway.operators.messages import MESSAGE_COLUMNS, parse_messages
from clearway.operators.metrics import with_duration_label
from clearway.operators.named_records import (
    parse_fields_by_header,
    validate_with_condition,
)
from clearway.operators.vocabulary import OTHER, VOCABULARY_SIZES
from clearway.sources.exports import extract_archive_headers
from clearway.sources.folders import create_scratch_folder
from clearway.sources.tables import read_table, save_table, stored
from clearway.sources.topics import FolderTopic, Topic


def prepare_serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the model features for every live report, matching the scoring service."""
    reports = deduplicate_reports(read_table(spark, data_dir, "live_reports"))
    return with_report_inputs(reports).select("event_id", *INPUTS)


def unscorable_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the live reports that cannot be scored, listing their invalid fields."""
    _, rejects = split_scorable(read_table(spark, data_dir, "live_reports"))
    return save_table(deduplicate_reports(rejects), output_dir, "rejected_reports")


def assemble_report_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scorable live reports as feature vectors using the saved models' category indexes."""
    encoding = InputEncoding.load(spark, data_dir)
    return (
        encoding.encodable(prepare_serving_features(spark, data_dir))
        .select("event_id", encoding.vector.alias("features"))
        .withColumn("n_unknown", encoding.count_unknown(col("features")))
    )


def score_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the live reports with both saved forests, and save the scores and rejected reports."""
    output_dir = output_dir or create_scratch_folder(spark)
    unscorable_reports(spark, data_dir, output_dir)
    models = load_table_forests(spark, data_dir)
    scores = with_scores(prepare_serving_features(spark, data_dir), models).select(
        "event_id",
        col("severity_score.prediction").alias("severity"),
        col("severity_score.probability").alias("severity_probability"),
        col("duration_score.prediction").alias("duration_class"),
        col("duration_score.probability").alias("duration_probability"),
    )
    return save_table(scores, output_dir, "report_scores")


def publish_reports(
    raw_reports: DataFrame, models: Models, topic: Topic, in_order: bool = False
) -> str:
    """Publish one message per deduplicated, scorable report and return the run's producer ID.

    ``in_order`` publishes in arrival order, at the cost of a second shuffle.
    """
    reports = deduplicate_reports(split_scorable(raw_reports)[0])
    messages = build_prediction_messages(
        sort_by_arrival(reports) if in_order else reports, models
    )
    return _publish_once(messages, topic)


def _publish_once(messages: DataFrame, topic: Topic) -> str:
    producer_id = f"batch-{uuid.uuid4().hex}"
    topic.publish(messages, producer_id, batch_id=0)
    return producer_id


def publish_source_reports(
    lines: DataFrame, headers: DataFrame, models: Models, topic: Topic, output_dir: str
) -> str:
    """Publish one message per report in the CSV export lines and return the run's producer ID.

    Fields are resolved by column name from ``headers``, and no ID column is required. Lines that
    can't be scored are saved to the rejected_lines table with their raw text and rejection reason.
    """
    has_null_field = any_of(isnull(name) for name in ("start_time", *MEASUREMENTS))
    with stored(
        validate_with_condition(
            parse_fields_by_header(lines, headers, SERVING_SOURCE_COLUMNS),
            ~has_null_field,
        )
    ) as validated:
        lineage_columns = ["file_name", "position"]
        rejects = validated.filter(isnotnull("rejection")).select(
            *lineage_columns, "rejection.*"
        )
        save_table(rejects, output_dir, "rejected_lines")
        truncated_start_time = substring_index(col("start_time").cast("string"), ".", 1)
        reports = filter_accepted_lines(validated).withColumn(
            "start_time", truncated_start_time
        )
        return _publish_once(
            build_prediction_messages(reports, models, headers=lineage_columns), topic
        )


def score_source_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the archived CSV exports as reports, either publishing or rejecting each line."""
    output_dir = output_dir or create_scratch_folder(spark)
    topic = FolderTopic(spark, f"{output_dir}/topic")
    models = load_table_forests(spark, data_dir)
    archive = read_table(spark, data_dir, "accident_csv_lines")
    lines = archive.withColumnRenamed("line_no", "position")
    producer_id = publish_source_reports(
        lines, extract_archive_headers(archive), models, topic, output_dir
    )

    lineage_columns = "file_name", col("position").alias("line_no")
    published = parse_messages(
        topic.read().filter(col("producer") == producer_id)
    ).select(
        *lineage_columns,
        lit("sent").alias("status"),
        col("severity").cast("int"),
        *("duration_class", "lat", "lng", "payload"),
    )
    status = when(col("reason") == BAD_SHAPE, "broken").otherwise("unscorable")
    rejected_lines = read_table(spark, output_dir, "rejected_lines")
    rejected = rejected_lines.select(*lineage_columns, status.alias("status"))
    return published.unionByName(rejected, allowMissingColumns=True)


def publish_prediction_messages(
    spark: SparkSession, data_dir: str, topic_dir: str | None = None
) -> DataFrame:
    """Score the live reports, publish a JSON message for each, and read the messages back."""
    topic = FolderTopic(spark, topic_dir or create_scratch_folder(spark))
    reports = read_table(spark, data_dir, "live_reports")
    producer_id = publish_reports(reports, load_table_forests(spark, data_dir), topic)
    published = parse_messages(topic.read().filter(col("producer") == producer_id))
    return published.select("event_id", "payload", *MESSAGE_COLUMNS).drop(
        "epoch_seconds"
    )


def explain_severity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature contributions to the saved severity forest's prediction for each report."""
    forest = load_table_forests(spark, data_dir)["severity"]
    explained = forest.explain(prepare_serving_features(spark, data_dir), "explanation")
    return explained.select("event_id", "explanation.*").withColumnRenamed(
        "prediction", "severity"
    )


def backtest_saved_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full history with the saved forests and compute accuracy by model and year."""
    history = read_table(spark, data_dir, "accident_history")
    accidents = (
        with_duration_label(with_history_inputs(history))
        .fillna(OTHER, list(VOCABULARY_SIZES))
        .withColumn("start_year", year("start_time"))
    )
    prediction = col("prediction")
    label = col("label")
    return (
        labelled_predictions(
            accidents, load_table_forests(spark, data_dir), "start_year"
        )
        .groupBy("model_name", "start_year")
        .agg(
            count("*").alias("n_scored"),
            count_if(prediction == label).alias("n_correct"),
            count_if(prediction < label).alias("n_under"),
        )
        .withColumn("accuracy", col("n_correct") / col("n_scored"))
    )
