"""Join predictions to ground-truth labels and compute classification metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when

from clearway.functions.durations import duration_class, duration_minutes
from clearway.functions.values import decode
from clearway.operators.joins import salted_join

# The label column that each model predicts. Both have classes from 0 to N_CLASSES - 1.
LABEL_COLUMNS = {"severity": "severity", "duration": "duration_class"}
N_CLASSES = 5


def with_duration_label(history: DataFrame) -> DataFrame:
    """Add duration_minutes and duration_class; the class is null without a positive duration."""
    durations_df = history.withColumn("duration_minutes", duration_minutes())
    return durations_df.withColumn(
        "duration_class", duration_class(col("duration_minutes"))
    )


def with_model_label(df: DataFrame) -> DataFrame:
    """Select the ``label`` for each row's model_name and drop rows where it is null."""
    label = decode(
        col("model_name"), {name: col(column) for name, column in LABEL_COLUMNS.items()}
    )
    return (
        df.withColumn("label", label)
        .filter(isnotnull("label"))
        .drop(*LABEL_COLUMNS.values())
    )


def select_accident_labels(
    history: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select accident_id, both label columns and any ``extra_columns``."""
    return with_duration_label(history).select(
        "accident_id", *LABEL_COLUMNS.values(), *extra_columns
    )


def join_scores_to_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join scores to the output of ``select_accident_labels``, dropping unlabelled scores.

    Individual log entries are salted by score_id. Input without that column must already be
    aggregated by accident.
    """
    if "score_id" in scores.columns:
        return with_model_label(
            salted_join(scores, labels, ["accident_id"], "score_id")
        )
    return with_model_label(scores.join(labels, "accident_id"))


def get_latest_predictions(score_log: DataFrame) -> DataFrame:
    """Return each model's latest prediction as ``predicted_<model>``, one row per scored accident."""
    predictions_df = score_log.filter(isnotnull("prediction"))
    by_recency = struct("model_version", "scored_at", "score_id", "prediction")
    latest = {
        name: F.max(when(col("model_name") == name, by_recency))
        for name in LABEL_COLUMNS
    }
    return predictions_df.groupBy("accident_id").agg(
        *(
            entry["prediction"].alias(f"predicted_{name}")
            for name, entry in latest.items()
        )
    )


def compute_confusion_counts(labelled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count n_cases per label and prediction, with marginal totals n_labelled and n_predicted."""
    counts = labelled_df.groupBy(*keys, "label", "prediction").agg(
        count("*").alias("n_cases")
    )
    # A group has one row per class pair, so both marginal totals share one small shuffle.
    return counts.repartition(*keys).withColumns(
        {
            "n_labelled": F.sum("n_cases").over(Window.partitionBy(*keys, "label")),
            "n_predicted": F.sum("n_cases").over(
                Window.partitionBy(*keys, "prediction")
            ),
        }
    )


def compute_classification_metrics(
    labelled_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per group in one pass."""
    n_correct = when(col("label") == col("prediction"), col("n_cases")).otherwise(0)
    n_labelled = col("n_labelled")
    n_predicted = col("n_predicted")
    n_cases = F.sum("n_cases")
    accuracy = F.sum(n_correct) / n_cases
    return (
        compute_confusion_counts(labelled_df, keys)
        .groupBy(*keys)
        .agg(
            n_cases.alias("n_cases"),
            accuracy.alias("accuracy"),
            (F.sum(n_correct / n_predicted * n_labelled) / n_cases).alias(
                "weighted_precision"
            ),
            # Recall times support is a class's true positives, so weighted recall equals accuracy.
            accuracy.alias("weighted_recall"),
            (
                F.sum(2 * n_correct / (n_labelled + n_predicted) * n_labelled) / n_cases
            ).alias("weighted_f1"),
        )
    )
