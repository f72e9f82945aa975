"""The four severity levels."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, when

from clearway.functions.values import decode

# Display name and map colour of each level, and the fallback colour for markers without a level.
NAMES = {1: "Minor", 2: "Moderate", 3: "Severe", 4: "Fatal"}
COLOURS = {1: "#22c55e", 2: "#facc15", 3: "#f97316", 4: "#dc2626"}
UNKNOWN_SEVERITY_COLOUR = "#9ca3af"

LOWEST, HIGHEST = min(NAMES), max(NAMES)


def severity_level(severity: Column) -> Column:
    """Round a severity half-up to an integer level, or return null if it is out of range."""
    is_in_range = (severity >= LOWEST - 0.5) & (severity < HIGHEST + 0.5)
    return when(is_in_range, floor(severity + 0.5).cast("int"))


def is_severe(level_col: str = "severity") -> Column:
    """Check whether the severity level is 3 (Severe) or 4 (Fatal)."""
    return col(level_col).isin(3, 4)


def severity_name(level: Column) -> Column:
    """Return the display name of a level, or null if the level is unknown."""
    return decode(level, NAMES)


def severity_colour(level: Column) -> Column:
    """Return the map colour of a level, or null if the level is unknown."""
    return decode(level, COLOURS)
