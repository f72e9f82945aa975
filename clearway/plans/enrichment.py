"""Enrichment jobs for accidents and reports. No job drops or duplicates an accident or report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    isnotnull,
    isnull,
    size,
    struct,
    transform,
    when,
)

from clearway.functions import conditions
from clearway.functions.coordinates import starts_in_city_box
from clearway.functions.values import is_missing
from clearway.operators.enrichment import with_enclosing_boxes, with_weather_category
from clearway.operators.features import deduplicate_reports, report_start_time
from clearway.operators.sizing import join_lookup
from clearway.sources.tables import read_table


def _read_reports_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_reports = read_table(spark, data_dir, "live_reports")
    return deduplicate_reports(
        raw_reports.withColumn("start_hour", F.hour(report_start_time()))
    )


def _read_history_with_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = read_table(spark, data_dir, "city_profiles")
    history = read_table(spark, data_dir, "accident_history")
    return join_lookup(
        history, profiles.withColumnRenamed("state", "profile_state"), "city"
    )


def enrich_hour_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add light conditions and traffic and risk factors to each live report by hour of day."""
    hour = col("start_hour")
    banded_df = _read_reports_with_hour(spark, data_dir).withColumn(
        "band", conditions.hour_band(hour)
    )
    day_night = conditions.day_or_night(hour).alias("day_night")
    return banded_df.select("event_id", "start_hour", "band.*", day_night)


def enrich_street_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the street type and the combined street and hour traffic factor to each report."""
    streets = read_table(spark, data_dir, "street_profiles")
    hour_factor = conditions.hour_band(col("start_hour"))["traffic_factor"]
    return join_lookup(
        _read_reports_with_hour(spark, data_dir), streets, "street"
    ).select(
        "event_id",
        "street_type",
        "traffic_mult",
        hour_factor.alias("hour_factor"),
        (hour_factor * col("traffic_mult")).alias("combined_factor"),
    )


def weather_hazard_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag wet, humid and low-visibility weather and estimate wind chill for each live report."""
    weather = col("weather_condition")
    wind_chill = conditions.wind_chill(col("temperature_f"), col("wind_speed_mph"))
    return deduplicate_reports(read_table(spark, data_dir, "live_reports")).select(
        "event_id",
        conditions.is_wet(weather).alias("is_wet"),
        conditions.is_humid(weather).alias("is_humid"),
        conditions.visibility_level(weather).alias("visibility_level"),
        wind_chill.alias("wind_chill_estimate"),
    )


def enrich_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each accident to its city profile and validate its state and coordinates against it."""
    return _read_history_with_city_profile(spark, data_dir).select(
        "accident_id",
        "city",
        isnotnull("profile_state").alias("has_profile"),
        "profile_state",
        "temp_lo",
        "temp_hi",
        (col("state") == col("profile_state")).alias("state_matches"),
        starts_in_city_box().alias("in_box"),
    )


def check_temperature_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each accident's temperature against its city's expected range at that time of day."""
    lo, hi = conditions.temperature_limits(
        F.hour("start_time"), col("temp_lo"), col("temp_hi")
    )
    temperature = col("temperature_f")
    verdict = (
        when(isnull("allowed_lo") | is_missing(temperature), "unknown")
        .when(temperature < col("allowed_lo"), "too_cold")
        .when(temperature > col("allowed_hi"), "too_hot")
        .otherwise("plausible")
    )
    return (
        _read_history_with_city_profile(spark, data_dir)
        .select(
            "accident_id", temperature, lo.alias("allowed_lo"), hi.alias("allowed_hi")
        )
        .withColumn("verdict", verdict)
    )


def categorize_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each accident's free-text weather condition to a canonical category."""
    history = read_table(spark, data_dir, "accident_history")
    categorized_df = with_weather_category(
        history, read_table(spark, data_dir, "weather_categories")
    )
    return categorized_df.select(
        "accident_id", "weather_condition", "category", "n_categories"
    )


def locate_city_by_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each accident to a city by bounding box, to recover missing or misspelt city names."""
    boxes = read_table(spark, data_dir, "city_profiles").drop("temp_lo", "temp_hi")
    history = read_table(spark, data_dir, "accident_history")
    city = col("city")
    # Sort the reported city first, then the other candidates by name.
    candidates = transform(
        "boxes",
        lambda box: struct(
            ~box["city"].eqNullSafe(city),
            box["city"].alias("city"),
            box["state"].alias("state"),
        ),
    )
    return (
        with_enclosing_boxes(history, boxes, col("start_lat"), col("start_lng"))
        .withColumn("located", array_min(candidates))
        .select(
            "accident_id",
            size("boxes").alias("n_boxes"),
            col("located.city").alias("located_city"),
            col("located.state").alias("located_state"),
            (col("located.city") == city).eqNullSafe(True).alias("same_as_reported"),
        )
    )
