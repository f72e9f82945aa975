"""Profile table lookups that need more than a simple equi-join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from clearway.functions.coordinates import is_in_bounding_box
from clearway.operators.sizing import join_lookup, materialize_if_large

MIN_CELL_DEGREES = 0.001


def with_weather_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add the first matching weather ``category`` by name and the match count ``n_categories``."""
    conditions = categories.select(
        "category", explode(array_distinct("wordings")).alias("weather_condition")
    )
    by_condition = conditions.groupBy("weather_condition").agg(
        F.min("category").alias("category"),
        count("*").cast("int").alias("n_categories"),
    )
    categorized = join_lookup(
        df, materialize_if_large(by_condition), "weather_condition"
    )
    return categorized.fillna({"n_categories": 0})


def with_enclosing_boxes(
    df: DataFrame, boxes: DataFrame, lat: Column, lng: Column
) -> DataFrame:
    """Add ``boxes``, an array of the bounding box rows that contain the point.

    Boxes are indexed by the grid cells they overlap, so a point is compared only with the boxes
    in its own cell, using an equi-join that never duplicates or regroups the input rows. The cell
    size is the root mean square of the boxes' longer sides, so a box overlaps at most nine cells
    on average, regardless of the size distribution.
    """
    lat_lo, lat_hi, lng_lo, lng_hi = (
        _clamp(col(bound)) for bound in ("lat_lo", "lat_hi", "lng_lo", "lng_hi")
    )
    valid_boxes = boxes.filter((lat_lo <= lat_hi) & (lng_lo <= lng_hi))
    longer_side = greatest(lat_hi - lat_lo, lng_hi - lng_lo)
    rms_side = valid_boxes.agg(sqrt(avg(longer_side**2))).first()[0]
    cell_degrees = max(rms_side or 0.0, MIN_CELL_DEGREES)

    def to_cell(degrees: Column) -> Column:
        return floor(degrees / cell_degrees)

    by_cell = (
        valid_boxes.withColumn(
            "_row", explode(sequence(to_cell(lat_lo), to_cell(lat_hi)))
        )
        .withColumn("_column", explode(sequence(to_cell(lng_lo), to_cell(lng_hi))))
        .groupBy("_row", "_column")
        .agg(collect_list(struct(*boxes.columns)).alias("boxes"))
    )
    indexed = df.withColumns(
        {"_row": to_cell(_clamp(lat)), "_column": to_cell(_clamp(lng))}
    )
    enclosing = F.filter(
        coalesce("boxes", array()), lambda box: is_in_bounding_box(lat, lng, box)
    )
    joined = join_lookup(indexed, materialize_if_large(by_cell), ["_row", "_column"])
    return joined.select(*df.columns, enclosing.alias("boxes"))


def _clamp(degrees: Column) -> Column:
    """Clamp coordinates to [-180, 180] to keep the grid bounded."""
    return least(greatest(degrees, lit(-180.0)), lit(180.0))
