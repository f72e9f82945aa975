"""The state behind the live map, as partial results that merge in any order.

A marker takes its size from the newest message at its location, and its colour from the newest
one that has a severity level. Remembering both offsets makes that an ordinary aggregation, so a
busy location is reduced within each task before anything is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit, max_by, row_number, when

from clearway.functions.display import (
    location_text,
    marker_colour,
    marker_radius,
    text_or_default,
)
from clearway.functions.severity import severity_name

LOCATION_KEYS = ("lat", "lng")
MAX_LOG_ENTRIES = 50


def to_marker_updates(messages: DataFrame) -> DataFrame:
    """Each usable message as the marker that it would make on an empty map."""
    return messages.select(
        *LOCATION_KEYS,
        col("msg_offset").alias("last_offset"),
        col("sent_at").alias("updated_at"),
        marker_radius(col("duration_name")).alias("radius"),
        when(isnotnull("level"), col("msg_offset")).alias("level_offset"),
        "level",
        lit(1).cast("long").alias("n_messages"),
    )


def merge_markers(
    updates: DataFrame, keys: Sequence[str] = LOCATION_KEYS, *extra: Column
) -> DataFrame:
    """Combine marker updates, or results of this function, into one row for each key."""
    return updates.groupBy(*keys).agg(
        F.max("last_offset").alias("last_offset"),
        max_by("updated_at", "last_offset").alias("updated_at"),
        max_by("radius", "last_offset").alias("radius"),
        F.max("level_offset").alias("level_offset"),
        max_by("level", "level_offset").alias("level"),
        F.sum("n_messages").alias("n_messages"),
        *extra,
    )


def format_markers(markers: DataFrame, *keep: str) -> DataFrame:
    """Merged markers as the map draws them: location, radius and colour."""
    return markers.select(
        *LOCATION_KEYS, "radius", marker_colour(col("level")).alias("colour"), *keep
    )


def duration_text() -> Column:
    """How a parsed message words its duration."""
    return text_or_default(col("duration_name"), col("estimated_duration"))


def to_log_entries(messages: DataFrame) -> DataFrame:
    """The event log's entries for the newest of the messages that have a severity level."""
    rated = messages.filter(isnotnull("level"))
    return take_latest_entries(rated).select(
        "msg_offset",
        col("level").alias("severity"),
        severity_name(col("level")).alias("severity_name"),
        duration_text().alias("duration_text"),
        location_text(col("lat"), col("lng")).alias("location_text"),
        "weather",
    )


def take_latest_entries(rows: DataFrame) -> DataFrame:
    """As many of the newest rows as the log holds; each task passes on only its own newest."""
    return rows.orderBy(desc("msg_offset")).limit(MAX_LOG_ENTRIES)


def number_log_entries(entries: DataFrame) -> DataFrame:
    """The newest entries with their ``entry_no``, from 1."""
    entry_no = row_number().over(Window.orderBy(desc("msg_offset")))
    return take_latest_entries(entries).select(entry_no.alias("entry_no"), "*")
