"""Schemas for the input tables and the prediction message."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ROAD_FLAGS = (
    "amenity",
    "bump",
    "crossing",
    "give_way",
    "junction",
    "no_exit",
    "railway",
    "roundabout",
    "station",
    "stop_sign",
    "traffic_calming",
    "traffic_signal",
    "turning_loop",
)

# A historical accident record. CSV exports have the same fields in the same order.
ACCIDENT_SCHEMA = _struct(
    accident_id=_LONG,
    source_name=_STRING,
    severity=_INT,
    start_time=_TIMESTAMP,
    end_time=_TIMESTAMP,
    start_lat=_DOUBLE,
    start_lng=_DOUBLE,
    end_lat=_DOUBLE,
    end_lng=_DOUBLE,
    distance_mi=_DOUBLE,
    description=_STRING,
    street=_STRING,
    city=_STRING,
    county=_STRING,
    state=_STRING,
    zipcode=_STRING,
    country=_STRING,
    timezone_name=_STRING,
    airport_code=_STRING,
    weather_timestamp=_TIMESTAMP,
    temperature_f=_DOUBLE,
    wind_chill_f=_DOUBLE,
    humidity_pct=_DOUBLE,
    pressure_in=_DOUBLE,
    visibility_mi=_DOUBLE,
    wind_direction=_STRING,
    wind_speed_mph=_DOUBLE,
    precipitation_in=_DOUBLE,
    weather_condition=_STRING,
    **dict.fromkeys(ROAD_FLAGS, _BOOLEAN),
    sunrise_sunset=_STRING,
    civil_twilight=_STRING,
    nautical_twilight=_STRING,
    astronomical_twilight=_STRING,
)

# An accident report received by the scoring service. Start and end times are unvalidated strings.
REPORT_SCHEMA = _struct(
    event_id=_LONG,
    received_at=_TIMESTAMP,
    start_time=_STRING,
    end_time=_STRING,
    temperature_f=_DOUBLE,
    humidity_pct=_DOUBLE,
    pressure_in=_DOUBLE,
    visibility_mi=_DOUBLE,
    wind_speed_mph=_DOUBLE,
    precipitation_in=_DOUBLE,
    wind_chill_f=_DOUBLE,
    start_lat=_DOUBLE,
    start_lng=_DOUBLE,
    weather_condition=_STRING,
    wind_direction=_STRING,
    civil_twilight=_STRING,
    sunrise_sunset=_STRING,
    state=_STRING,
    city=_STRING,
    street=_STRING,
    junction=_BOOLEAN,
    crossing=_BOOLEAN,
    traffic_signal=_BOOLEAN,
)

# The JSON payload published for each scored report.
MESSAGE_SCHEMA = _struct(
    severity=_DOUBLE,
    duration=_INT,
    duration_name=_STRING,
    location=_struct(lat=_DOUBLE, lng=_DOUBLE),
    timestamp=_DOUBLE,
    details=_struct(
        temperature=_DOUBLE,
        weather=_STRING,
        time=_STRING,
        estimated_duration=_STRING,
        duration_minutes=_STRING,
        duration_class=_INT,
        city=_STRING,
        street=_STRING,
    ),
)

# A raw record consumed from a topic; offsets increase in arrival order.
TOPIC_RECORD_SCHEMA = _struct(msg_offset=_LONG, sent_at=_TIMESTAMP, payload=_STRING)

TABLE_SCHEMAS = {
    "accident_history": ACCIDENT_SCHEMA,
    "accident_csv_lines": _struct(file_name=_STRING, line_no=_LONG, line_text=_STRING),
    "live_reports": REPORT_SCHEMA,
    "topic_messages": TOPIC_RECORD_SCHEMA,
    "score_log": _struct(
        score_id=_LONG,
        accident_id=_LONG,
        model_name=_STRING,
        model_version=_INT,
        scored_at=_TIMESTAMP,
        prediction=_INT,
        probability=ArrayType(_DOUBLE),
    ),
    "map_markers": _struct(
        lat=_DOUBLE, lng=_DOUBLE, radius=_INT, colour=_STRING, updated_at=_TIMESTAMP
    ),
    "city_profiles": _struct(
        city=_STRING,
        state=_STRING,
        lat_lo=_DOUBLE,
        lat_hi=_DOUBLE,
        lng_lo=_DOUBLE,
        lng_hi=_DOUBLE,
        temp_lo=_DOUBLE,
        temp_hi=_DOUBLE,
    ),
    "street_profiles": _struct(
        street=_STRING, street_type=_STRING, traffic_mult=_DOUBLE
    ),
    "weather_categories": _struct(category=_STRING, wordings=ArrayType(_STRING)),
    "model_inputs": _struct(
        feature_name=_STRING,
        feature_no=_LONG,
        is_category=_BOOLEAN,
        known_values=ArrayType(_STRING),
    ),
    "forest_nodes": _struct(
        model_name=_STRING,
        tree_no=_LONG,
        node_no=_LONG,
        left_no=_LONG,
        right_no=_LONG,
        feature_no=_LONG,
        split_values=ArrayType(_DOUBLE),
        class_counts=ArrayType(_DOUBLE),
    ),
}
