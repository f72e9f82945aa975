"""Serialize and parse JSON prediction messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    current_timestamp,
    isnotnull,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from clearway.functions import json_values
from clearway.functions.durations import class_minutes, class_name
from clearway.functions.severity import severity_level
from clearway.functions.values import with_pushdown_barrier
from clearway.sources.schemas import MESSAGE_SCHEMA

# Report fields copied into the payload, and the placeholder for null text fields.
PAYLOAD_REPORT_FIELDS = (
    "start_lat",
    "start_lng",
    "temperature_f",
    "weather_condition",
    "start_time",
    "city",
    "street",
)
NULL_PLACEHOLDER = "None"
# Message fields that get a more descriptive column name when flattened.
_COLUMN_NAMES = {"timestamp": "epoch_seconds", "details.time": "time_text"}


def _column_name(path: str) -> str:
    return _COLUMN_NAMES.get(path, path.rpartition(".")[2])


MESSAGE_COLUMNS = tuple(
    _column_name(path) for path, _ in json_values.iter_leaf_fields(MESSAGE_SCHEMA)
)


def build_message_payload(
    report: Column, severity: Column, duration_class: Column
) -> Column:
    """Build the JSON payload from a raw report struct and its severity and duration predictions."""

    def field_or_placeholder(field: str) -> Column:
        return coalesce(report[field], lit(NULL_PLACEHOLDER))

    def named_struct(**fields: Column) -> Column:
        return struct(*(value.alias(name) for name, value in fields.items()))

    minutes = class_minutes(duration_class)
    duration_name = class_name(duration_class)
    message = named_struct(
        severity=severity.cast("double"),
        duration=minutes,
        duration_name=duration_name,
        location=named_struct(lat=report["start_lat"], lng=report["start_lng"]),
        timestamp=current_timestamp().cast("double"),
        details=named_struct(
            temperature=report["temperature_f"],
            weather=field_or_placeholder("weather_condition"),
            time=field_or_placeholder("start_time"),
            estimated_duration=duration_name,
            duration_minutes=concat(minutes.cast("string"), lit(" minutes")),
            duration_class=duration_class,
            city=field_or_placeholder("city"),
            street=field_or_placeholder("street"),
        ),
    )
    return to_json(message, {"ignoreNullFields": "false"})


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse each payload into ``MESSAGE_COLUMNS``, with a ``fault`` code for invalid messages.

    A message is valid if it is a single strict JSON object with a numeric location. Any other
    field that is missing or has the wrong type becomes null. Malformed payloads never raise.
    """
    message, fault = _payload_parse_exprs()
    fields = [
        f"message.{path} AS {_column_name(path)}"
        for path, _ in json_values.iter_leaf_fields(MESSAGE_SCHEMA)
    ]
    parsed_df = records.select("*", message).selectExpr("* EXCEPT (message)", *fields)
    return parsed_df.withColumn("fault", fault)


@cache
def _payload_parse_exprs() -> tuple[Column, Column]:
    """Build the large message and fault expressions, cached to avoid a rebuild per micro-batch."""
    payload = col("payload")
    fault = (
        when(_has_location(), None)
        .when(payload.isNull() | payload.rlike(r"\A[ \t\r\n]*\z"), "empty")
        .when(~json_values.is_json(payload), "not_json")
        .when(json_values.starts_as_object(payload), "no_location")
        .otherwise("not_object")
    )
    return (
        with_pushdown_barrier(
            message=json_values.parse_json_strict(payload, MESSAGE_SCHEMA)
        ),
        fault,
    )


def _has_location() -> Column:
    return isnotnull("lat") & isnotnull("lng")


def filter_valid_messages(parsed_df: DataFrame) -> DataFrame:
    """Keep the valid parsed messages and add their nullable severity ``level``."""
    return parsed_df.filter(_has_location()).withColumn(
        "level", severity_level(col("severity"))
    )


def parse_valid_messages(records: DataFrame) -> DataFrame:
    """Parse topic records and keep the valid messages."""
    return filter_valid_messages(parse_messages(records))


def dead_letters(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid messages with their raw payload and rejection ``reason``."""
    invalid_df = parsed_df.filter(~_has_location())
    return invalid_df.select(
        "msg_offset", "sent_at", "payload", col("fault").alias("reason")
    )


def message_dedup_key() -> Column:
    """Return the deduplication key for resent messages: a SHA-256 of send time and payload.

    Hashing keeps multi-kilobyte payloads out of shuffles and streaming state.
    """
    return unhex(sha2(concat_ws("|", col("sent_at").cast("string"), "payload"), 256))
