"""Evaluate past model versions by comparing their logged scores with ground-truth labels.

A *case* is a logged prediction, deduplicated by score_id, for an accident whose true class is
known.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
)

from clearway.functions.values import fraction_where
from clearway.operators.keys import first_per_key
from clearway.operators.metrics import (
    N_CLASSES,
    select_accident_labels,
    compute_confusion_counts,
    join_scores_to_labels,
    compute_classification_metrics,
)
from clearway.operators.running import balanced_block_id, with_running_totals
from clearway.sources.tables import materialize, read_table

MODEL_VERSION_KEYS = ("model_name", "model_version")
SEGMENT_COLUMNS = ("state", "city", "weather_condition", "sunrise_sunset")
CONFIDENCE_BINS = 10


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    predictions_df = read_table(spark, data_dir, "score_log").filter(
        isnotnull("prediction")
    )
    history = read_table(spark, data_dir, "accident_history")
    return join_scores_to_labels(
        first_per_key(predictions_df, "score_id"),
        select_accident_labels(history, extra_columns),
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and weighted precision, recall and F1 for every logged model version."""
    return compute_classification_metrics(
        _read_labelled_scores(spark, data_dir), MODEL_VERSION_KEYS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's confusion matrix; the diagonal shares are recall and precision."""
    n_cases = col("n_cases")
    return compute_confusion_counts(
        _read_labelled_scores(spark, data_dir), MODEL_VERSION_KEYS
    ).select(
        *MODEL_VERSION_KEYS,
        "label",
        "prediction",
        n_cases,
        (n_cases / col("n_labelled")).alias("share_of_label"),
        (n_cases / col("n_predicted")).alias("share_of_prediction"),
    )


def accuracy_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each version's accuracy by state, city, weather and daylight to find weak segments."""
    segment_keys = [*MODEL_VERSION_KEYS, "segment_name", "segment_value"]
    prediction = col("prediction")
    label = col("label")
    counts_by_label = (
        _read_labelled_scores(spark, data_dir, SEGMENT_COLUMNS)
        .unpivot(
            [*MODEL_VERSION_KEYS, label, prediction],
            SEGMENT_COLUMNS,
            "segment_name",
            "segment_value",
        )
        .groupBy(*segment_keys, label)
        .agg(
            count("*").alias("n"),
            count_if(prediction == label).alias("n_correct"),
            count_if(prediction < label).alias("n_under"),
        )
    )
    return counts_by_label.groupBy(segment_keys).agg(
        F.sum("n").alias("n_cases"),
        (F.sum("n_correct") / F.sum("n")).alias("accuracy"),
        (F.sum("n_under") / F.sum("n")).alias("under_share"),
        (F.max("n") / F.sum("n")).alias("majority_share"),
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with observed accuracy for each version and confidence bin."""
    confidence = array_max("probability")
    bin_no = least(floor(confidence * CONFIDENCE_BINS), lit(CONFIDENCE_BINS - 1))
    return (
        _read_labelled_scores(spark, data_dir)
        .filter(confidence.isNotNull())
        .groupBy(*MODEL_VERSION_KEYS, bin_no.cast("int").alias("bin_no"))
        .agg(
            count("*").alias("n_cases"),
            avg(confidence).alias("mean_confidence"),
            fraction_where(col("prediction") == col("label")).alias("accuracy"),
        )
    )


def class_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact one-vs-rest ROC AUC for each version and class.

    To avoid a pairwise join, the positives at each score are multiplied by the running count of
    lower-scored negatives. Ties count as half.
    """
    keys = [*MODEL_VERSION_KEYS, "class_no"]
    class_scores = posexplode(F.slice("probability", 1, N_CLASSES)).alias(
        "class_no", "score"
    )
    is_positive = col("label") == col("class_no")
    histogram = materialize(
        _read_labelled_scores(spark, data_dir)
        .select(*MODEL_VERSION_KEYS, "label", class_scores)
        .filter(isnotnull("score"))
        .groupBy(*keys, "score")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
    )
    positives = col("positives")
    negatives = col("negatives")
    block = balanced_block_id(histogram, "score")
    ranked_df = with_running_totals(
        histogram, keys, ["score"], block, negatives=(F.sum, negatives)
    )
    concordant_pairs = F.sum(positives * (col("running_negatives") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        ranked_df.groupBy(keys)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(concordant_pairs, total_pairs).alias("auc"),
        )
        .filter(isnotnull("auc"))
    )


def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model versions pairwise on the accidents that both scored.

    Accidents with the same label and per-version predictions are aggregated first, so version
    pairs are generated once per distinct pattern instead of once per accident.
    """
    accident_keys = ["model_name", "accident_id"]
    predictions_df = read_table(spark, data_dir, "score_log").filter(
        isnotnull("prediction")
    )
    latest_prediction = F.max(struct("scored_at", "score_id", "prediction"))[
        "prediction"
    ]
    version_predictions = (
        predictions_df.groupBy(*accident_keys, "model_version")
        .agg(latest_prediction.alias("prediction"))
        .groupBy(accident_keys)
        .agg(
            sort_array(collect_list(struct("model_version", "prediction"))).alias(
                "answers"
            )
        )
        .filter(size("answers") > 1)
    )
    labelled_df = join_scores_to_labels(
        version_predictions,
        select_accident_labels(read_table(spark, data_dir, "accident_history")),
    )
    pattern_counts = labelled_df.groupBy("model_name", "label", "answers").count()
    older_predictions = F.slice("answers", 1, col("place"))
    pairs = pattern_counts.select(
        "*", posexplode("answers").alias("place", "new")
    ).withColumn("old", explode(older_predictions))

    old = col("old.prediction")
    new = col("new.prediction")
    label = col("label")
    outcomes = {
        "n_both_right": (old == label) & (new == label),
        "n_only_old_right": (old == label) & (new != label),
        "n_only_new_right": (old != label) & (new == label),
        "n_both_wrong": (old != label) & (new != label),
        "n_agree": old == new,
    }
    return pairs.groupBy(
        "model_name",
        col("old.model_version").alias("old_version"),
        col("new.model_version").alias("new_version"),
    ).agg(
        F.sum("count").alias("n_accidents"),
        *(
            F.sum(condition.cast("int") * col("count")).alias(name)
            for name, condition in outcomes.items()
        ),
    )
