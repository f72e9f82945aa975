"""Date and time arithmetic on ``timestamp_ntz``.

All timestamps are wall-clock times without a time zone. Spark's ``date_trunc`` and
``timestamp_diff`` convert through the session time zone and give incorrect results around daylight
saving transitions; these expressions are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    hour,
    lit,
    timestamp_add,
    trunc,
    unix_timestamp,
    when,
)

from clearway.functions.values import bin_by_edges

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# yyyy-MM-dd HH:mm:ss
TIME_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
# The last hours of the night, morning and afternoon slots; later hours are in the evening slot.
_SLOT_LAST_HOURS = (5, 11, 17)


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01'")


def parse_time(text: Column) -> Column:
    """Parse a timestamp strictly as ``yyyy-MM-dd HH:mm:ss``, or return null if it is invalid."""
    return when(text.rlike(rf"\A{TIME_PATTERN}\z"), text.try_cast("timestamp_ntz"))


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since the Unix epoch, rounded down."""
    # Spark truncates towards zero, which rounds pre-1970 timestamps up to the next second.
    truncated = unix_timestamp(time)
    return truncated - ((time < _epoch()) & (from_epoch(truncated) > time)).cast("int")


def from_epoch(offset: Column, unit: str = "SECOND") -> Column:
    """Return the timestamp ``offset`` units after the Unix epoch."""
    return timestamp_add(unit, offset, _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end`` as a decimal with six places."""
    return (end - start).cast("decimal(18,6)")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(time), time.cast("date").cast("timestamp_ntz"))


def month_start(time: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(time.cast("date"), "month")


def time_slot(time: Column) -> Column:
    """Return 0 for night, 1 for morning, 2 for afternoon and 3 for evening or a null timestamp."""
    return coalesce(
        bin_by_edges(hour(time), _SLOT_LAST_HOURS), lit(len(_SLOT_LAST_HOURS))
    )
