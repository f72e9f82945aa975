"""Display formatting for map markers and event log entries."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, format_string, lit, when

from clearway.functions.severity import (
    UNKNOWN_SEVERITY_COLOUR,
    severity_colour,
    severity_name,
)
from clearway.functions.values import decode

# Marker radius in pixels by duration name. Unlisted names use DEFAULT_RADIUS, and messages
# without a duration name use DEFAULT_DURATION_NAME.
MARKER_RADII = {"Very Short": 6, "Short": 8, "Medium": 10, "Long": 12, "Very Long": 16}
DEFAULT_RADIUS = 8
DEFAULT_DURATION_NAME = "Medium"

UNKNOWN_PLACE = "Unknown"


def text_or_default(text: Column, default: Column) -> Column:
    """Return ``text``, or ``default`` if the text is null or empty."""
    return when(text != "", text).otherwise(default)


def marker_radius(duration_name: Column) -> Column:
    """Return the marker radius in pixels, which increases with accident duration."""
    return decode(
        text_or_default(duration_name, lit(DEFAULT_DURATION_NAME)),
        MARKER_RADII,
        DEFAULT_RADIUS,
    )


def marker_colour(level: Column) -> Column:
    """Return the colour for a severity level, or grey if the level is unknown."""
    return coalesce(severity_colour(level), lit(UNKNOWN_SEVERITY_COLOUR))


def severity_text(level: Column) -> Column:
    """Format a severity level, e.g. ``Severe (3)``."""
    return concat(severity_name(level), lit(" ("), level.cast("string"), lit(")"))


def place_text(city: Column, street: Column) -> Column:
    """Format a city and street, e.g. ``Springfield, Mill Rd``."""
    return concat_ws(
        ", ", *(coalesce(part, lit(UNKNOWN_PLACE)) for part in (city, street))
    )


def location_text(lat: Column, lng: Column) -> Column:
    """Format a coordinate pair, e.g. ``[35.1200, -75.5940]``."""
    # Adding zero normalizes -0.0 to 0.0.
    return format_string("[%.4f, %.4f]", lat + 0.0, lng + 0.0)
