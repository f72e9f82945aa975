"""Exact data profiles of the raw accident history, for review before training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from clearway.functions.durations import duration_minutes
from clearway.functions.values import first_match
from clearway.operators.cleaning import (
    duration_cut,
    is_within_cutoff,
    has_missing_input,
    with_positive_duration,
)
from clearway.operators.features import CATEGORY_INPUTS
from clearway.operators.percentiles import exact_duration_percentiles
from clearway.operators.profile import profile_columns
from clearway.operators.vocabulary import rank_values_with_coverage, value_counts
from clearway.sources.tables import read_table

ALL_SEVERITIES = 0
DURATION_PERCENTS = {
    "p25": 25,
    "p50": 50,
    "p75": 75,
    "p90": 90,
    "p99": 99,
    "max_minutes": 100,
}


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, missing values and distinct values in each column of the history."""
    return profile_columns(read_table(spark, data_dir, "accident_history"))


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each categorical feature's values by frequency, with cumulative row coverage."""
    history = read_table(spark, data_dir, "accident_history")
    return rank_values_with_coverage(value_counts(history, CATEGORY_INPUTS))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of positive durations by severity (0 means all severities)."""
    positive_durations = with_positive_duration(
        read_table(spark, data_dir, "accident_history")
    )
    histogram = (
        positive_durations.withColumn(
            "severity", explode(array("severity", lit(ALL_SEVERITIES)))
        )
        .groupBy("severity", "duration_minutes")
        .agg(count("*").alias("n_rows"))
    )
    percentiles = exact_duration_percentiles(
        histogram, ["severity"], list(DURATION_PERCENTS.values())
    )
    return percentiles.groupBy("severity").agg(
        F.max("n_values").alias("n_accidents"),
        *(
            F.max(when(col("percent") == percent, col("duration_minutes"))).alias(name)
            for name, percent in DURATION_PERCENTS.items()
        ),
    )


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accidents that each cleaning rule drops before training, by state."""
    history = read_table(spark, data_dir, "accident_history")
    minutes = col("duration_minutes")
    drop_rules = {
        "no_duration": minutes.isNull(),
        "not_positive": minutes <= 0,
        "trimmed": ~is_within_cutoff(duration_cut(with_positive_duration(history))),
        "missing_input": has_missing_input(),
    }
    outcome = first_match(
        [(condition, name) for name, condition in drop_rules.items()], "kept"
    )
    return (
        history.withColumn("duration_minutes", duration_minutes())
        .withColumn("fate", outcome)
        .groupBy("state")
        .agg(
            count("*").alias("n_accidents"),
            *(
                count_if(col("fate") == name).alias(f"n_{name}")
                for name in [*drop_rules, "kept"]
            ),
        )
    )
