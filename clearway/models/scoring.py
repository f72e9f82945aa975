"""Apply models to DataFrames. Scores are added as columns, so no join or shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, inline, isnotnull, lit, struct

from clearway.models.fitted import FittedForest, score_with_shared_encoding
from clearway.models.store import Models
from clearway.operators.features import (
    INPUTS,
    collapse_unknown_categories,
    with_report_inputs,
    with_uncollapsed_inputs,
)
from clearway.operators.messages import PAYLOAD_REPORT_FIELDS, build_message_payload
from clearway.operators.metrics import LABEL_COLUMNS
from clearway.operators.vocabulary import VOCABULARY_SIZES


def with_scores(df: DataFrame, models: Models, suffix: str = "score") -> DataFrame:
    """Add each model's prediction and probability as the struct ``<model name>_<suffix>``."""
    models_by_column = {f"{name}_{suffix}": model for name, model in models.items()}
    if _share_encoders(models):
        return score_with_shared_encoding(df, models_by_column)
    for output_col, model in models_by_column.items():
        df = model.score(df, output_col)
    return df


def _share_encoders(models: Models) -> bool:
    if len(models) < 2 or not all(
        isinstance(model, FittedForest) for model in models.values()
    ):
        return False
    first, *others = models.values()
    return all(map(first.encodes_like, others))


def labelled_predictions(
    accidents: DataFrame, models: Models, *extra_cols: str
) -> DataFrame:
    """Return model_name, label and prediction per accident and model, excluding null labels."""
    structs = [
        struct(
            lit(name).alias("model_name"),
            col(LABEL_COLUMNS[name]).alias("label"),
            col(f"{name}_score.prediction").alias("prediction"),
        )
        for name in models
    ]
    predictions = with_scores(accidents, models).select(
        *extra_cols, inline(array(*structs))
    )
    return predictions.filter(isnotnull("label"))


def with_aligned_scores(reports: DataFrame, models: Models) -> DataFrame:
    """Score raw reports on features derived as in training, using each model's own vocabulary."""
    df = with_uncollapsed_inputs(reports).withColumn(
        "uncollapsed", struct(*VOCABULARY_SIZES)
    )
    original_cols = {name: col("uncollapsed")[name] for name in VOCABULARY_SIZES}
    for name, model in models.items():
        collapsed = collapse_unknown_categories(df, model.known_values)
        df = with_scores(collapsed, {name: model}).withColumns(original_cols)
    return df.drop("uncollapsed")


def build_prediction_messages(
    reports: DataFrame,
    models: Models,
    aligned: bool = False,
    headers: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Build a message (key, payload, ``headers``) per scorable raw report, preserving row order.

    If ``aligned`` is true, features are derived as in training; see ``with_aligned_inputs``.
    """
    report = col("report")
    reports = reports.withColumn("report", struct(*PAYLOAD_REPORT_FIELDS))
    if aligned:
        scored = with_aligned_scores(reports, models)
    else:
        scored = with_scores(
            with_report_inputs(reports).select(*headers, report, *INPUTS), models
        )
    severity = col("severity_score.prediction")
    duration = col("duration_score.prediction")
    return scored.select(
        concat_ws(",", report["start_lat"], report["start_lng"]).alias("key"),
        build_message_payload(report, severity, duration).alias("payload"),
        *headers,
    )


def sort_by_arrival(reports: DataFrame) -> DataFrame:
    """Sort reports by arrival before publishing, so later ones override earlier ones on the map."""
    return reports.orderBy("received_at", "event_id")
