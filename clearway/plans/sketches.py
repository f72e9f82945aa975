"""Approximate profiles of the history, using sketches to keep shuffles small at any cardinality."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    year,
)

from clearway.functions.values import is_missing, nan_to_null
from clearway.operators.cleaning import (
    duration_cut,
    is_within_cutoff,
    with_positive_duration,
)
from clearway.operators.features import MEASUREMENTS
from clearway.operators.vocabulary import VOCABULARY_SIZES
from clearway.sources.tables import read_table, save_table

# A rank error of 0.01 at the 99th percentile could return the maximum, removing no outliers.
CUTOFF_RANK_ERROR = 0.001
# A frequent-items sketch of this size overcounts by at most 0.0003 of the rows. Filtering estimates
# at MIN_FREQUENT_SHARE therefore keeps all values with a share above 0.002 and none below 0.001,
# which leaves fewer than MAX_FREQUENT_ITEMS.
MAX_TRACKED_ITEMS = 10_000
MIN_FREQUENT_SHARE = 0.0015
MAX_FREQUENT_ITEMS = 1_000
# A KLL sketch of this size has a normalized rank error of at most about 0.0004.
QUANTILE_SKETCH_SIZE = 8_192
# 2 ** 14 HyperLogLog registers give a standard error of under 1%.
DISTINCT_SKETCH_BITS = 14
MERGE_GROUPS = 256
ALL_YEARS = -1


def trim_durations_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save accidents up to the approximate 99th duration percentile and return counts by class."""
    positive_durations = with_positive_duration(
        read_table(spark, data_dir, "accident_history")
    )
    cutoff_minutes = duration_cut(positive_durations, CUTOFF_RANK_ERROR)
    within_cutoff = is_within_cutoff(cutoff_minutes)
    trimmed = positive_durations.filter(within_cutoff).select(
        "accident_id", "duration_minutes", "duration_class"
    )
    save_table(trimmed, output_dir, "trimmed_durations")
    return positive_durations.groupBy("duration_class").agg(
        count("*").alias("n_positive"),
        lit(cutoff_minutes).cast("double").alias("cut_minutes"),
        count_if(within_cutoff).alias("n_kept"),
        count_if(~within_cutoff).alias("n_trimmed"),
    )


def frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent cities, streets and weather conditions using approximate top-k sketches."""
    history = read_table(spark, data_dir, "accident_history")
    max_tracked = lit(MAX_TRACKED_ITEMS)
    sketches = _build_column_sketches(
        history.select(*VOCABULARY_SIZES),
        lambda values: call_function("approx_top_k_accumulate", values, max_tracked),
        lambda partials: call_function("approx_top_k_combine", partials, max_tracked),
    )
    top_k = inline(
        call_function("approx_top_k_estimate", col("sketch"), lit(MAX_FREQUENT_ITEMS))
    )
    return (
        sketches.select(
            "column_name", top_k.alias("category_value", "approx_rows"), "n_values"
        )
        .filter(isnotnull("category_value"))
        .filter(col("approx_rows") >= col("n_values") * MIN_FREQUENT_SHARE)
    )


def measurement_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of each measurement column to help detect sensor faults."""
    history = read_table(spark, data_dir, "accident_history")
    sketches = _build_column_sketches(
        history.select([nan_to_null(name).alias(name) for name in MEASUREMENTS]),
        lambda values: kll_sketch_agg_double(values, QUANTILE_SKETCH_SIZE),
        lambda partials: kll_merge_agg_double(partials, QUANTILE_SKETCH_SIZE),
    )
    probabilities = lit([percent / 100 for percent in range(1, 100)])
    quantiles = posexplode(kll_sketch_get_quantile_double("sketch", probabilities))
    return sketches.select("*", quantiles.alias("place", "approx_value")).select(
        col("column_name").alias("feature_name"),
        (col("place") + 1).alias("percent_no"),
        "approx_value",
        "n_values",
    )


def distinct_locations_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct location and street counts by state and year (-1 means all years)."""
    history = read_table(spark, data_dir, "accident_history").dropna(
        subset=["state", "start_time"]
    )
    has_coordinates = ~is_missing("start_lat") & ~is_missing("start_lng")
    # Hash streets too, because the HLL sketch ignores empty strings.
    hashed_keys = {
        "approx_locations": when(has_coordinates, xxhash64("start_lat", "start_lng")),
        "approx_streets": when(isnotnull("street"), xxhash64("street")),
    }
    yearly_sketches = history.groupBy(
        "state", year("start_time").alias("start_year")
    ).agg(
        count("*").alias("n_accidents"),
        *(
            hll_sketch_agg(key, DISTINCT_SKETCH_BITS).alias(name)
            for name, key in hashed_keys.items()
        ),
    )
    return (
        yearly_sketches.withColumn(
            "start_year", explode(array("start_year", lit(ALL_YEARS)))
        )
        .groupBy("state", "start_year")
        .agg(
            F.sum("n_accidents").alias("n_accidents"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in hashed_keys
            ),
        )
    )


def _build_column_sketches(
    df: DataFrame,
    sketch_agg: Callable[[Column], Column],
    merge_agg: Callable[[Column], Column],
) -> DataFrame:
    """Return a (column_name, n_values, sketch) row for each column with any non-null value.

    Partial sketches are merged in two stages; otherwise a single task would have to merge one
    sketch per input file split.
    """
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(name).alias("n_values"),
            sketch_agg(col(name)).alias("sketch"),
        )
        for name in df.columns
    ]
    return (
        df.withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(array(*summaries).alias("columns"))
        .select(inline("columns"))
        .filter(col("n_values") > 0)
        .groupBy("column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            merge_agg(col("sketch")).alias("sketch"),
        )
    )
