"""Jobs that monitor training-serving skew and data drift to show when retraining is needed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    ln,
    size,
    struct,
    try_divide,
    when,
)

from clearway.functions.values import nan_to_null
from clearway.models.scoring import with_scores
from clearway.models.tabular import InputEncoding, load_table_forests
from clearway.operators.cleaning import clean_history
from clearway.operators.features import (
    COORDINATES,
    WEATHER_READINGS,
    deduplicate_reports,
    serving_inputs,
    with_aligned_inputs,
    with_report_inputs,
)
from clearway.operators.metrics import N_CLASSES
from clearway.operators.percentiles import exact_percentiles
from clearway.operators.running import balanced_block_id
from clearway.operators.vocabulary import (
    VOCABULARY_SIZES,
    most_frequent_value,
    value_counts,
)
from clearway.plans.scoring import prepare_serving_features
from clearway.sources.tables import materialize, read_table

# Features that are computed differently in serving and training.
SKEWED_INPUTS = (*COORDINATES, "weather_hour", "weather_day", *VOCABULARY_SIZES)
DRIFT_EDGE_PERCENTS = range(10, 100, 10)
MISSING_BIN = -1
# Lower bound on bin shares, so the PSI term stays finite when a bin is empty in one dataset.
MIN_BIN_SHARE = 0.0001


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feature, the accidents whose serving and training values would differ."""
    serving_exprs = serving_inputs(col("start_time"))
    serving_struct = struct(
        *(serving_exprs[name].alias(name) for name in SKEWED_INPUTS)
    )
    history = read_table(spark, data_dir, "accident_history").withColumn(
        "served", serving_struct
    )
    counts = clean_history(history, keep=["served"]).rows.agg(
        count("*").alias("n_rows"),
        *(
            count_if(col(name) != col("served")[name]).alias(name)
            for name in SKEWED_INPUTS
        ),
    )
    return counts.unpivot(
        "n_rows", SKEWED_INPUTS, "feature_name", "n_different"
    ).select(
        "feature_name",
        "n_rows",
        "n_different",
        try_divide("n_different", "n_rows").alias("different_share"),
    )


def skew_effect_on_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live reports by each model's predictions on serving and training-aligned features.

    Rows where the two classes differ are predictions that would change if the skew were removed.
    """
    models = load_table_forests(spark, data_dir)
    reports = deduplicate_reports(read_table(spark, data_dir, "live_reports"))
    serving_features = with_report_inputs(reports.withColumn("report", struct("*")))
    scored = with_scores(serving_features, models, "served").select(
        "report.*", *(f"{name}_served" for name in models)
    )
    aligned = with_aligned_inputs(scored, models["severity"].known_values)
    prediction_pairs = [
        struct(
            lit(name).alias("model_name"),
            col(f"{name}_served.prediction").alias("served_class"),
            col(f"{name}_aligned.prediction").alias("aligned_class"),
        )
        for name in models
    ]
    by_model = with_scores(aligned, models, "aligned").select(
        inline(array(*prediction_pairs))
    )
    return by_model.groupBy(by_model.columns).agg(count("*").alias("n_reports"))


def unseen_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live categorical values outside the saved models' vocabulary, by day and feature."""
    encoding = InputEncoding.load(spark, data_dir)
    reports = deduplicate_reports(read_table(spark, data_dir, "live_reports"))
    with_date = reports.withColumn("received_date", col("received_at").cast("date"))
    counts = value_counts(with_date, list(encoding.known_values), ["received_date"])
    name = col("column_name")
    value = col("category_value")
    n_rows = col("n_rows")
    return (
        counts.withColumn("unseen", when(~encoding.is_known(name, value), value))
        .groupBy("received_date", name.alias("feature_name"))
        .agg(
            F.sum(n_rows).alias("n_reports"),
            F.sum(n_rows * value.isNull().cast("int")).alias("n_null"),
            F.sum(n_rows * isnotnull("unseen").cast("int")).alias("n_unseen"),
            count("unseen").alias("n_unseen_values"),
            most_frequent_value(col("unseen"), n_rows).alias("top_unseen"),
        )
    )


def measurement_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index of live weather readings over historical deciles."""
    history = read_table(spark, data_dir, "accident_history")
    reports = deduplicate_reports(read_table(spark, data_dir, "live_reports"))
    readings = [nan_to_null(name).alias(name) for name in WEATHER_READINGS]
    value, is_live = col("value"), col("is_live")
    histogram = materialize(
        history.select(lit(False).alias("is_live"), *readings)
        .union(reports.select(lit(True), *readings))
        .unpivot("is_live", WEATHER_READINGS, "feature_name", "value")
        .groupBy("feature_name", "value")
        .agg(count_if(~is_live).alias("n_history"), count_if(is_live).alias("n_live"))
    )
    bin_index = size(F.filter(coalesce("edges", array()), lambda edge: edge < value))
    bins = (
        # Safe to broadcast: one row per feature, with at most nine bin edges.
        histogram.join(
            broadcast(_compute_decile_edges(histogram, "n_history")),
            "feature_name",
            "left",
        )
        .withColumn("bin_no", when(value.isNull(), MISSING_BIN).otherwise(bin_index))
        .groupBy("feature_name", "bin_no")
        .agg(F.sum("n_history").alias("n_history"), F.sum("n_live").alias("n_live"))
    )
    by_feature = Window.partitionBy("feature_name")
    expected, actual = (
        greatest(
            try_divide(count_col, F.sum(count_col).over(by_feature)), lit(MIN_BIN_SHARE)
        )
        for count_col in ("n_history", "n_live")
    )
    psi_terms = bins.withColumn("psi_term", (actual - expected) * ln(actual / expected))
    return psi_terms.withColumn("psi", F.sum("psi_term").over(by_feature))


def weather_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the saved models' live predictions on weather readings.

    Each reading is set to each of its deciles in all scorable reports, with other features fixed.
    """
    models = load_table_forests(spark, data_dir)
    reports = materialize(
        with_scores(prepare_serving_features(spark, data_dir), models, "actual")
    )
    readings = reports.unpivot([], WEATHER_READINGS, "feature_name", "value")
    histogram = materialize(
        readings.groupBy(readings.columns).agg(count("*").alias("n_rows"))
    )
    # Safe to collect: one row per feature, with at most nine values.
    grid = [
        struct(lit(name).alias("feature_name"), lit(value).alias("trial_value"))
        for name, values in _compute_decile_edges(histogram, "n_rows").collect()
        for value in values
    ]
    grid = array(*grid).cast("array<struct<feature_name string, trial_value double>>")
    overrides = {
        name: when(col("feature_name") == name, col("trial_value")).otherwise(col(name))
        for name in WEATHER_READINGS
    }
    scored = with_scores(
        reports.select("*", inline(grid)).withColumns(overrides), models
    )
    responses = [
        struct(
            lit(name).alias("model_name"),
            col(f"{name}_score.probability").alias("probability"),
            (col(f"{name}_score.prediction") - col(f"{name}_actual.prediction")).alias(
                "shift"
            ),
        )
        for name in models
    ]
    mean_probabilities = (avg(col("probability")[label]) for label in range(N_CLASSES))
    by_model = scored.select("feature_name", "trial_value", inline(array(*responses)))
    return by_model.groupBy("model_name", "feature_name", "trial_value").agg(
        count("*").alias("n_reports"),
        array(*mean_probabilities).alias("mean_probability"),
        count_if(col("shift") > 0).alias("n_higher"),
        count_if(col("shift") < 0).alias("n_lower"),
    )


def _compute_decile_edges(histogram: DataFrame, count_col: str) -> DataFrame:
    observed_values = histogram.filter(isnotnull("value") & (col(count_col) > 0))
    deciles = exact_percentiles(
        observed_values.withColumnRenamed(count_col, "n_rows"),
        ["feature_name"],
        "value",
        DRIFT_EDGE_PERCENTS,
        balanced_block_id(observed_values, "value"),
    )
    return deciles.groupBy("feature_name").agg(collect_set("value").alias("edges"))
