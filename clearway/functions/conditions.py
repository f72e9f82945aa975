"""Driving conditions derived from the hour of day and the weather."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, lit, struct, when

from clearway.functions.values import first_match, nan_to_null

# Time-of-day bands: (last hour, light condition, traffic factor, risk factor).
HOUR_BANDS = (
    (4, "Night", 0.8, 1.1),
    (6, "Dawn", 1.0, 1.2),
    (9, "Day", 1.3, 1.2),
    (15, "Day", 1.0, 1.0),
    (18, "Day", 1.5, 1.3),
    (21, "Dusk", 1.1, 1.1),
    (23, "Night", 0.8, 1.1),
)
# First and last hour of daylight.
DAYLIGHT_HOURS = (6, 19)
# A city's usual temperature range applies during WARM_HOURS (inclusive). At other hours, its
# lower and upper bounds drop by NIGHT_COOLING degrees Fahrenheit.
WARM_HOURS = (6, 20)
NIGHT_COOLING = (10, 15)
# Drop in apparent temperature, in degrees Fahrenheit per mph of wind.
CHILL_PER_MPH = 0.7

# Keywords match substrings of a weather description; visibility values must match it exactly.
PRECIPITATION_KEYWORDS = ("Rain", "Storm")
HUMIDITY_KEYWORDS = ("Rain", "Fog")
LOW_VISIBILITY = ("Fog", "Heavy Rain", "Snow")
REDUCED_VISIBILITY = ("Light Rain", "Light Snow", "Mist")


def hour_band(hour: Column) -> Column:
    """Return a struct of twilight, traffic_factor and risk_factor, or null for a null hour."""
    bands = [
        (hour <= last_hour, struct(*map(lit, values)))
        for last_hour, *values in HOUR_BANDS
    ]
    band_schema = "struct<twilight:string,traffic_factor:double,risk_factor:double>"
    return first_match(bands).cast(band_schema)


def day_or_night(hour: Column) -> Column:
    """Return 'Day' during daylight hours and 'Night' otherwise, or null for a null hour."""
    return when(hour.between(*DAYLIGHT_HOURS), "Day").when(hour.isNotNull(), "Night")


def temperature_limits(
    hour: Column, daytime_min: Column, daytime_max: Column
) -> tuple[Column, Column]:
    """Return the plausible temperature range for an hour, given a city's usual daytime range."""
    is_night = (~hour.between(*WARM_HOURS)).cast("int")
    return (
        daytime_min - is_night * NIGHT_COOLING[0],
        daytime_max - is_night * NIGHT_COOLING[1],
    )


def is_wet(weather: Column) -> Column:
    """Check whether the weather description mentions rain or a storm (case-sensitive)."""
    return weather.rlike("|".join(PRECIPITATION_KEYWORDS))


def is_humid(weather: Column) -> Column:
    """Check whether the weather description mentions rain or fog (case-sensitive)."""
    return weather.rlike("|".join(HUMIDITY_KEYWORDS))


def visibility_level(weather: Column) -> Column:
    """Classify visibility as 'low', 'reduced' or 'normal'; null if the weather is null."""
    return (
        when(weather.isin(*LOW_VISIBILITY), "low")
        .when(weather.isin(*REDUCED_VISIBILITY), "reduced")
        .when(weather.isNotNull(), "normal")
    )


def wind_chill(temperature: Column, wind_speed: Column) -> Column:
    """Return the wind chill rounded half-even to one decimal, or null if a reading is missing.

    Decimal arithmetic keeps rounding ties exact. Readings that overflow the decimal type fall back
    to floating point, which has no fractional digits to round at that magnitude.
    """
    decimal_type = "decimal(35,20)"
    chill = wind_speed.try_cast(decimal_type) * lit(CHILL_PER_MPH).cast("decimal(1,1)")
    rounded = bround(temperature.try_cast(decimal_type) - chill, 1).cast("double")
    return coalesce(rounded, nan_to_null(temperature - wind_speed * CHILL_PER_MPH))
