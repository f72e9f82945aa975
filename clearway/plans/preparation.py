"""Preprocessing steps from raw history to the training table, each runnable as a standalone job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from clearway.functions.durations import class_name, duration_minutes
from clearway.functions.values import text_array
from clearway.operators.cleaning import clean_history, remove_duration_outliers
from clearway.operators.features import (
    CATEGORY_INPUTS,
    INPUTS,
    deduplicate_reports,
    flag_bits,
    with_history_inputs,
)
from clearway.operators.splits import is_test_row
from clearway.operators.vocabulary import (
    VOCABULARY_SIZES,
    collapse_rare_categories,
    fit_vocabulary,
    collect_vocabulary_values,
    fill_null_weather,
    rank_values_with_coverage,
    value_counts,
)
from clearway.sources.folders import create_scratch_folder
from clearway.sources.tables import read_table, save_table

# Number of most frequent values kept per column when a scoring batch has no fitted vocabulary.
BATCH_VOCABULARY_SIZE = 128


def derive_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive duration, time, location and road features for every accident, without filtering."""
    history = read_table(spark, data_dir, "accident_history")
    extra_flags = flag_bits("crossing", "traffic_signal")
    return (
        with_history_inputs(history)
        .withColumns({"duration_minutes": duration_minutes(), **extra_flags})
        .select("accident_id", "severity", "duration_minutes", *INPUTS, *extra_flags)
    )


def label_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid and outlier durations, and label each accident with its duration class."""
    trimmed, cutoff_minutes = remove_duration_outliers(
        read_table(spark, data_dir, "accident_history")
    )
    return trimmed.select(
        "accident_id",
        "duration_minutes",
        "duration_class",
        class_name(col("duration_class")).alias("duration_name"),
        lit(cutoff_minutes).cast("double").alias("cut_minutes"),
    )


def fit_category_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the most frequent cities, streets and weather conditions after outlier removal."""
    trimmed, _ = remove_duration_outliers(
        read_table(spark, data_dir, "accident_history")
    )
    return save_table(
        fit_vocabulary(fill_null_weather(trimmed)), output_dir, "vocabulary"
    )


def apply_vocabulary_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collapse rare categories in live reports using the vocabulary fitted on the history."""
    vocabulary = fit_category_vocabulary(spark, data_dir, output_dir)
    reports = deduplicate_reports(read_table(spark, data_dir, "live_reports"))
    return _clean_text_columns(
        collapse_rare_categories(
            fill_null_weather(reports), collect_vocabulary_values(vocabulary)
        )
    )


def collapse_rare_in_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse rare categories in live reports using a vocabulary fitted on the same batch."""
    reports = deduplicate_reports(read_table(spark, data_dir, "live_reports"))
    vocabulary = fit_vocabulary(
        reports, dict.fromkeys(VOCABULARY_SIZES, BATCH_VOCABULARY_SIZE)
    )
    return _clean_text_columns(
        collapse_rare_categories(reports, collect_vocabulary_values(vocabulary))
    )


def _clean_text_columns(reports: DataFrame) -> DataFrame:
    selected = reports.select("event_id", "city", "street", "weather_condition")
    return selected.toDF(
        "event_id", "city_cleaned", "street_cleaned", "weather_cleaned"
    )


def build_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the cleaned features and labels, along with the vocabulary and duration cutoff."""
    output_dir = output_dir or create_scratch_folder(spark)
    cleaned = clean_history(read_table(spark, data_dir, "accident_history"))
    cutoff = spark.sql(
        "SELECT double(:minutes) AS cut_minutes", {"minutes": cleaned.cut_minutes}
    )
    save_table(cutoff, output_dir, "duration_cut")
    save_table(cleaned.vocabulary, output_dir, "vocabulary")
    return save_table(cleaned.rows, output_dir, "training_table")


def index_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the training table's categorical values by descending frequency and save the mapping.

    The last index of each column has a null value and is reserved for unseen categories.
    """
    training_rows = clean_history(read_table(spark, data_dir, "accident_history")).rows
    column_names = spark.tvf.explode(text_array(CATEGORY_INPUTS)).toDF("column_name")
    counts = value_counts(training_rows, CATEGORY_INPUTS).unionByName(
        column_names.withColumn("n_rows", lit(0)), allowMissingColumns=True
    )
    indexes = rank_values_with_coverage(counts).select(
        "column_name",
        (col("value_rank") - 1).cast("int").alias("value_index"),
        "category_value",
        "n_rows",
    )
    return save_table(indexes, output_dir, "category_indexes")


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic 80/20 train/test split using a seeded hash of the accident ID."""
    split_name = when(is_test_row("accident_id"), "test").otherwise("train")
    history = read_table(spark, data_dir, "accident_history")
    return history.select("accident_id", "severity", split_name.alias("split_name"))
