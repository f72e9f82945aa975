"""Jobs that join model predictions to their accident records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    hour,
    isnotnull,
    lit,
    min_by,
    timestamp_add,
)

from clearway.functions.conditions import hour_band
from clearway.functions.durations import class_minutes, class_name, duration_minutes
from clearway.functions.severity import severity_colour, severity_name
from clearway.functions.times import epoch_seconds, from_epoch, parse_time
from clearway.operators.messages import parse_valid_messages
from clearway.operators.metrics import get_latest_predictions
from clearway.operators.sizing import join_lookup
from clearway.sources.tables import materialize, read_table


def _read_scored_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = get_latest_predictions(read_table(spark, data_dir, "score_log"))
    return read_table(spark, data_dir, "accident_history").join(
        predictions, "accident_id"
    )


def pair_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scored accident's latest severity and duration prediction, with display names."""
    severity = col("predicted_severity")
    duration = col("predicted_duration")
    return _read_scored_accidents(spark, data_dir).select(
        "accident_id",
        "city",
        "start_lat",
        "start_lng",
        severity,
        severity_name(severity).alias("severity_name"),
        severity_colour(severity).alias("colour"),
        duration.alias("duration_class"),
        class_minutes(duration).alias("duration_minutes"),
        class_name(duration).alias("duration_name"),
    )


def expected_clearance_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scored accident's clearance time using hourly and street traffic factors."""
    accidents = _read_scored_accidents(spark, data_dir).filter(
        isnotnull("start_time") & isnotnull("predicted_duration")
    )
    # Use decimals: a float product can fall just below an integer, so floor would drop a minute.
    hour_factor = hour_band(hour("start_time"))["traffic_factor"].cast("decimal(2,1)")
    traffic_factor = hour_factor * coalesce("traffic_mult", lit(1)).cast(
        "decimal(18,6)"
    )
    base_minutes = class_minutes(col("predicted_duration"))
    expected_end = timestamp_add("MINUTE", "expected_minutes", "start_time")
    return (
        join_lookup(accidents, read_table(spark, data_dir, "street_profiles"), "street")
        .withColumn(
            "expected_minutes", floor(base_minutes * traffic_factor).cast("int")
        )
        .select(
            "accident_id",
            base_minutes.alias("base_minutes"),
            traffic_factor.cast("double").alias("traffic_factor"),
            "expected_minutes",
            expected_end.alias("expected_end"),
            (col("end_time") > expected_end).alias("overran"),
        )
    )


def published_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join published messages, which have no id, to accidents on coordinates and start time."""
    messages = materialize(
        parse_valid_messages(read_table(spark, data_dir, "topic_messages")).select(
            "msg_offset",
            "lat",
            "lng",
            epoch_seconds(parse_time(col("time_text"))).alias("second"),
            col("severity").alias("predicted_severity"),
            col("duration").alias("predicted_minutes"),
        )
    )
    # Messages span weeks and the history spans years, so a time filter prunes most of the scan.
    min_ts, max_ts = messages.agg(F.min("second"), F.max("second")).fillna(0).first()
    start = col("start_time")
    accidents = (
        read_table(spark, data_dir, "accident_history")
        .filter(
            (start >= from_epoch(lit(min_ts))) & (start < from_epoch(lit(max_ts + 1)))
        )
        .groupBy(
            col("start_lat").alias("lat"),
            col("start_lng").alias("lng"),
            epoch_seconds(start).alias("second"),
        )
        .agg(
            F.min("accident_id").alias("accident_id"),
            count("*").alias("n_candidates"),
            min_by("severity", "accident_id").alias("actual_severity"),
            min_by(duration_minutes(), "accident_id").alias("actual_minutes"),
        )
    )
    return messages.join(accidents, ["lat", "lng", "second"]).select(
        "msg_offset",
        "accident_id",
        "n_candidates",
        "predicted_severity",
        "actual_severity",
        "predicted_minutes",
        "actual_minutes",
    )
