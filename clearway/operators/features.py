"""Derive the 21 model features from accidents (training) and reports (serving)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    dayofweek,
    hour,
    lit,
    month,
    when,
)

from clearway.functions.coordinates import round_degrees
from clearway.functions.times import parse_time, time_slot
from clearway.functions.values import any_of, as_bit, with_pushdown_barrier, is_missing
from clearway.operators.keys import first_per_key
from clearway.operators.vocabulary import (
    OTHER,
    VOCABULARY_SIZES,
    collapse_rare_categories,
    fill_null_weather,
)

# Model inputs in feature vector order. Despite its name, weather_day holds a month.
INPUTS = (
    "start_lat",
    "start_lng",
    "state",
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_direction",
    "wind_speed_mph",
    "sunrise_sunset",
    "civil_twilight",
    "start_hour",
    "day_of_week",
    "start_month",
    "weather_hour",
    "weather_day",
    "time_slot",
    "city",
    "street",
    "junction_bin",
    "weather_condition",
)
# Categorical features whose rare values are not collapsed. A null excludes the row from training.
PLAIN_CATEGORIES = ("state", "wind_direction", "sunrise_sunset", "civil_twilight")
CATEGORY_INPUTS = (*PLAIN_CATEGORIES, *VOCABULARY_SIZES)

COORDINATES = ("start_lat", "start_lng")
WEATHER_READINGS = (
    "temperature_f",
    "humidity_pct",
    "pressure_in",
    "visibility_mi",
    "wind_speed_mph",
)
MEASUREMENTS = (*COORDINATES, *WEATHER_READINGS)
COORDINATE_DECIMALS = 1
# Source columns required from reports (serving) and accidents (training).
SERVING_SOURCE_COLUMNS = ("start_time", "junction", *MEASUREMENTS, *CATEGORY_INPUTS)
TRAINING_SOURCE_COLUMNS = (
    "severity",
    "end_time",
    "weather_timestamp",
    *SERVING_SOURCE_COLUMNS,
)


def _time_inputs(start_time: Column, weather_time: Column) -> dict[str, Column]:
    return {
        "start_hour": hour(start_time),
        "day_of_week": dayofweek(start_time),
        "start_month": month(start_time),
        "weather_hour": hour(weather_time),
        "weather_day": month(weather_time),
        "time_slot": time_slot(start_time),
    }


def _location_inputs(halves_to_even: bool) -> dict[str, Column]:
    return {
        name: round_degrees(col(name), COORDINATE_DECIMALS, halves_to_even)
        for name in COORDINATES
    }


def flag_bits(*flags: str) -> dict[str, Column]:
    """Encode each road flag as a 0/1 column named ``<flag>_bin``."""
    return {f"{flag}_bin": as_bit(col(flag)) for flag in flags}


def training_inputs(start_time: Column, weather_time: Column) -> dict[str, Column]:
    """Return the derived training features; the rest pass through. Coordinates round half up."""
    return {
        **_location_inputs(halves_to_even=False),
        **_time_inputs(start_time, weather_time),
        **flag_bits("junction"),
    }


def serving_inputs(start_time: Column) -> dict[str, Column]:
    """Return the derived serving features; the rest pass through.

    Unlike training, serving rounds half to even, uses the start time as the weather timestamp
    and does not apply a vocabulary.
    """
    return {
        **_location_inputs(halves_to_even=True),
        **_time_inputs(start_time, start_time),
        **flag_bits("junction"),
        **{name: coalesce(name, lit(OTHER)) for name in VOCABULARY_SIZES},
    }


def with_history_inputs(history: DataFrame) -> DataFrame:
    """Add model features to accidents, replacing raw columns of the same name."""
    return history.withColumns(
        training_inputs(col("start_time"), col("weather_timestamp"))
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate redelivered reports by event_id."""
    return first_per_key(reports, "event_id")


def report_start_time() -> Column:
    """Parse a report's start_time, returning null if it is missing or malformed."""
    return parse_time(col("start_time"))


def with_report_inputs(reports: DataFrame) -> DataFrame:
    """Add model features to reports, replacing raw columns of the same name."""
    parsed = reports.select("*", with_pushdown_barrier(started_at=report_start_time()))
    return parsed.withColumns(serving_inputs(col("started_at"))).drop("started_at")


def with_aligned_inputs(
    reports: DataFrame, vocabulary: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Like ``with_report_inputs``, but apply the training transformations and model vocabulary.

    A rare city maps to 'Other', as it did in training, rather than being an unseen category.
    """
    return collapse_unknown_categories(with_uncollapsed_inputs(reports), vocabulary)


def with_uncollapsed_inputs(reports: DataFrame) -> DataFrame:
    """Apply the model-independent steps of ``with_aligned_inputs``."""
    start_time = col("started_at")
    parsed = fill_null_weather(reports).select(
        "*", with_pushdown_barrier(started_at=report_start_time())
    )
    return parsed.withColumns(training_inputs(start_time, start_time)).drop(
        "started_at"
    )


def collapse_unknown_categories(
    df: DataFrame, vocabulary: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Collapse out-of-vocabulary cities, streets and weather conditions."""
    return collapse_rare_categories(
        df, {name: vocabulary[name] for name in VOCABULARY_SIZES}
    )


def split_scorable(reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw reports into scorable rows and rejected rows annotated with ``bad_fields``."""
    errors = {name: is_missing(name) for name in MEASUREMENTS}
    errors["start_time"] = report_start_time().isNull()
    is_invalid = any_of(errors.values())
    bad_fields = array_compact(
        array(*(when(errors[name], name) for name in sorted(errors)))
    )
    audit_columns = [
        name
        for name in ("event_id", "received_at", "raw_text")
        if name in reports.columns
    ]
    rejected = reports.filter(is_invalid).select(
        *audit_columns, "start_time", bad_fields.alias("bad_fields")
    )
    return reports.filter(~is_invalid), rejected
