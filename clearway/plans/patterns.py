"""Accident frequency and severity by time, location and conditions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    dayofweek,
    desc,
    explode,
    first,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    year,
)

from clearway.functions.durations import duration_minutes
from clearway.functions.severity import is_severe
from clearway.functions.times import epoch_seconds, from_epoch, month_start, time_slot
from clearway.operators.enrichment import with_weather_category
from clearway.operators.intervals import summarize_overlaps
from clearway.operators.percentiles import exact_duration_percentiles
from clearway.operators.sizing import join_lookup
from clearway.sources.schemas import ROAD_FLAGS
from clearway.sources.tables import materialize, read_table

SUBTOTAL = -1
TOP_STREETS = 5
TRAILING_MONTHS = 12


def weekly_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accidents by weekday and time slot; -1 marks a subtotal over that dimension."""
    history = read_table(spark, data_dir, "accident_history").filter(
        isnotnull("start_time")
    )
    minutes = col("duration_minutes")
    # Pre-aggregate to 28 groups so the cube does not duplicate accident rows for each subtotal.
    slot_counts = (
        history.withColumn("duration_minutes", duration_minutes())
        .groupBy(
            dayofweek("start_time").alias("day_of_week"),
            time_slot(col("start_time")).alias("time_slot"),
        )
        .agg(
            count("*").alias("accidents"),
            count_if(is_severe()).alias("severe"),
            count_if(minutes > 0).alias("timed"),
            count_if(minutes > 60).alias("over_hour"),
        )
    )
    return (
        slot_counts.cube("day_of_week", "time_slot")
        .agg(
            F.sum("accidents").alias("n_accidents"),
            (F.sum("severe") / F.sum("accidents")).alias("severe_share"),
            F.sum("timed").alias("n_timed"),
            try_divide(F.sum("over_hour"), F.sum("timed")).alias("over_hour_share"),
        )
        .fillna(SUBTOTAL, ["day_of_week", "time_slot"])
    )


def weather_and_street_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare severity and median clearance time across weather categories and street types."""
    keys = ["category", "street_type"]
    history = read_table(spark, data_dir, "accident_history")
    accidents = join_lookup(
        with_weather_category(
            history, read_table(spark, data_dir, "weather_categories")
        ),
        read_table(spark, data_dir, "street_profiles"),
        "street",
    )
    histogram = materialize(
        accidents.groupBy(*keys, duration_minutes().alias("duration_minutes")).agg(
            count("*").alias("n_rows"), count_if(is_severe()).alias("n_severe")
        )
    )
    medians = exact_duration_percentiles(
        histogram.filter(col("duration_minutes") > 0), keys, [50]
    )
    medians = medians.select(*keys, col("duration_minutes").alias("median_minutes"))
    severe_share = F.sum("n_severe") / F.sum("n_rows")
    overall_share = histogram.agg(severe_share).first()[0] or 0.0
    return (
        histogram.unionByName(medians, allowMissingColumns=True)
        .groupBy(keys)
        .agg(
            F.sum("n_rows").alias("n_accidents"),
            severe_share.alias("severe_share"),
            try_divide(severe_share, lit(overall_share)).alias("severe_lift"),
            F.max("median_minutes").alias("median_minutes"),
        )
    )


def road_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the share of severe accidents with and without each road feature."""
    history = read_table(spark, data_dir, "accident_history")
    flag_counts = [
        struct(
            lit(flag).alias("flag_name"),
            count_if(flag).alias("n_with"),
            count_if(col(flag) & is_severe()).alias("severe_with"),
        )
        for flag in ROAD_FLAGS
    ]
    counts = history.agg(
        count("*").alias("n_all"),
        count_if(is_severe()).alias("severe_all"),
        array(*flag_counts).alias("flags"),
    )
    n_without = col("n_all") - col("n_with")
    share_with = try_divide("severe_with", "n_with")
    share_without = try_divide(col("severe_all") - col("severe_with"), n_without)
    return counts.select("*", inline("flags")).select(
        "flag_name",
        "n_with",
        n_without.alias("n_without"),
        share_with.alias("severe_share_with"),
        share_without.alias("severe_share_without"),
        try_divide(share_with, share_without).alias("relative_risk"),
    )


def top_streets_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five streets with the most accidents in every city."""
    city_keys = ["state", "city"]
    history = read_table(spark, data_dir, "accident_history").dropna(
        subset=[*city_keys, "street"]
    )
    counts = history.groupingSets(
        [[*city_keys, "street"], city_keys], *city_keys, "street"
    ).agg(count("*").alias("n_accidents"), count_if(is_severe()).alias("n_severe"))
    # The city total (null street) ranks first. A ranking-only window allows limit pushdown, so
    # each task shuffles only its local top rows, regardless of how many streets a city has.
    by_count = Window.partitionBy(city_keys).orderBy(desc("n_accidents"), "street")
    return (
        counts.withColumn("place", row_number().over(by_count))
        .filter(col("place") <= 1 + TOP_STREETS)
        .withColumn(
            "city_share", col("n_accidents") / first("n_accidents").over(by_count)
        )
        .filter(isnotnull("street"))
        .withColumn("street_rank", col("place") - 1)
        .select(
            *city_keys, "street_rank", "street", "n_accidents", "n_severe", "city_share"
        )
    )


def monthly_state_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accident counts and trailing severe share per state, zero-filling gaps."""
    monthly_counts = (
        read_table(spark, data_dir, "accident_history")
        .dropna(subset=["state", "start_time"])
        .groupBy("state", month_start(col("start_time")).alias("month_start"))
        .agg(count("*").alias("n_accidents"), count_if(is_severe()).alias("n_severe"))
    )
    by_month = Window.partitionBy("state").orderBy("month_start")
    month_index = year("month_start") * 12 + month("month_start")
    months_to_next = coalesce(lead(month_index).over(by_month) - month_index, lit(1))
    is_observed = (col("step") == 0).cast("int")
    gap_filled = (
        monthly_counts.withColumn("months_to_next", months_to_next)
        .withColumn("step", explode(sequence(lit(0), col("months_to_next") - 1)))
        .select(
            "state",
            add_months("month_start", "step").alias("month_start"),
            *(
                (col(name) * is_observed).alias(name)
                for name in ("n_accidents", "n_severe")
            ),
        )
    )
    trailing = by_month.rowsBetween(1 - TRAILING_MONTHS, Window.currentRow)
    share = try_divide(
        F.sum("n_severe").over(trailing), F.sum("n_accidents").over(trailing)
    )
    return gap_filled.withColumns(
        {
            "n_year_before": lag("n_accidents", 12).over(by_month),
            "trailing_severe_share": share,
        }
    )


def peak_open_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's peak concurrent accidents and total time with at least one open."""
    city_keys = ["state", "city"]
    accidents = read_table(spark, data_dir, "accident_history").dropna(subset=city_keys)
    start = epoch_seconds(col("start_time"))
    end = epoch_seconds(col("end_time"))
    return summarize_overlaps(accidents, city_keys, start, end).select(
        *city_keys,
        col("n_intervals").alias("n_accidents"),
        "peak_open",
        from_epoch(col("peak_second")).alias("peak_at"),
        col("covered_seconds").alias("blocked_seconds"),
    )
