"""Accident durations and the five classes that the duration model predicts."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from clearway.functions.times import MINUTE, epoch_seconds
from clearway.functions.values import bin_by_edges, decode

# Classes 0 to 4: inclusive upper bounds in minutes (the last class is unbounded), the minutes
# reported for each predicted class, and display names.
CLASS_EDGES = (5, 15, 60, 180)
CLASS_MINUTES = (5, 15, 60, 180, 360)
CLASS_NAMES = ("Very Short", "Short", "Medium", "Long", "Very Long")


def duration_minutes(
    start_col: str = "start_time", end_col: str = "end_time"
) -> Column:
    """Return minutes from start to end, each truncated to seconds. May be zero or negative."""
    return (epoch_seconds(col(end_col)) - epoch_seconds(col(start_col))) / MINUTE


def duration_class(minutes: Column) -> Column:
    """Bin a duration into its class, or return null if it is not positive."""
    return when(minutes > 0, bin_by_edges(minutes, CLASS_EDGES))


def class_minutes(class_no: Column) -> Column:
    """Return the minutes reported for a class; unknown classes default to the longest."""
    return decode(class_no, dict(enumerate(CLASS_MINUTES)), CLASS_MINUTES[-1])


def class_name(class_no: Column) -> Column:
    """Return the display name of a class; unknown classes default to the longest."""
    return decode(class_no, dict(enumerate(CLASS_NAMES)), CLASS_NAMES[-1])
