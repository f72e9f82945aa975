"""Clean raw accidents into the training table used by both models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from clearway.functions.durations import duration_class, duration_minutes
from clearway.functions.values import any_of, is_missing
from clearway.operators.features import (
    INPUTS,
    MEASUREMENTS,
    PLAIN_CATEGORIES,
    with_history_inputs,
)
from clearway.operators.percentiles import exact_duration_percentiles
from clearway.operators.vocabulary import (
    collapse_rare_categories,
    materialize_vocabulary,
    fit_vocabulary,
    collect_vocabulary_values,
    fill_null_weather,
)

# Durations above this percentile are assumed to come from records that were closed late.
CUTOFF_PERCENTILE = 99


def with_positive_duration(history: DataFrame) -> DataFrame:
    """Add duration_minutes and duration_class, keeping only accidents with a positive duration."""
    minutes = col("duration_minutes")
    with_duration = history.withColumn("duration_minutes", duration_minutes()).filter(
        minutes > 0
    )
    return with_duration.withColumn("duration_class", duration_class(minutes))


def duration_cut(df: DataFrame, relative_error: float = 0.0) -> float | None:
    """Return the outlier cutoff for durations, or None if the input is empty.

    The result is exact unless ``relative_error``, a fraction of the row count, is nonzero.
    """
    if relative_error:
        cutoffs = df.approxQuantile(
            "duration_minutes", [CUTOFF_PERCENTILE / 100], relative_error
        )
    else:
        histogram = df.groupBy("duration_minutes").agg(count("*").alias("n_rows"))
        percentile = exact_duration_percentiles(histogram, [], [CUTOFF_PERCENTILE])
        cutoffs = [row.duration_minutes for row in percentile.collect()]
    return cutoffs[0] if cutoffs else None


def is_within_cutoff(cutoff_minutes: float | None) -> Column:
    """Check whether an accident's duration is at or below the outlier cutoff."""
    return col("duration_minutes") <= lit(cutoff_minutes).cast("double")


def remove_duration_outliers(history: DataFrame) -> tuple[DataFrame, float | None]:
    """Return accidents with a positive, non-outlier duration, and the cutoff in minutes."""
    with_duration = with_positive_duration(history)
    cutoff_minutes = duration_cut(with_duration)
    return with_duration.filter(is_within_cutoff(cutoff_minutes)), cutoff_minutes


def has_missing_input() -> Column:
    """Check whether a raw accident with a duration is missing a value required for training."""
    missing_checks = [is_missing(name) for name in MEASUREMENTS]
    missing_checks += [
        isnull(name) for name in ("weather_timestamp", *PLAIN_CATEGORIES)
    ]
    return any_of(missing_checks)


@dataclass(frozen=True)
class TrainingData:
    """Cleaned training rows with the fitted vocabulary and duration cutoff."""

    rows: DataFrame
    vocabulary: DataFrame
    cut_minutes: float | None


def clean_history(
    history: DataFrame, keep: Sequence[str] = ("accident_id",)
) -> TrainingData:
    """Remove duration outliers, collapse rare categories and drop incomplete rows.

    The output has the ``keep`` columns, the features and both labels. Two aggregations over a few
    columns compute the cutoff and vocabulary; the remaining steps are filters and projections.
    """
    trimmed, cutoff_minutes = remove_duration_outliers(fill_null_weather(history))
    vocabulary = materialize_vocabulary(fit_vocabulary(trimmed))
    complete = trimmed.filter(~has_missing_input() & isnotnull("severity"))
    features = collapse_rare_categories(
        with_history_inputs(complete), collect_vocabulary_values(vocabulary)
    )
    return TrainingData(
        features.select(*keep, *INPUTS, "duration_class", "severity"),
        vocabulary,
        cutoff_minutes,
    )
