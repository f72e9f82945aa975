"""Test column functions on boundary values and against plain Python equivalents."""

import math
import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col

from clearway.functions import conditions, display, durations, severity, times
from clearway.functions.coordinates import map_tile, round_degrees
from clearway.operators.vocabulary import collapse_rare_categories
from clearway.sources.tables import table_from_rows
from tests.odd_tables import INVALID_TIMESTAMPS, CITY_NAMES, BASE_TIMESTAMPS


@pytest.fixture
def evaluate(spark):
    def apply_rule(rule, type_name: str, values) -> list:
        df = table_from_rows(
            spark, [{"value": value} for value in values], f"value {type_name}"
        )
        return [row[0] for row in df.select(rule(col("value"))).collect()]

    return apply_rule


@pytest.mark.parametrize(
    ("rule", "type_name", "expected"),
    [
        (
            durations.duration_class,
            "double",
            {
                None: None,
                -1: None,
                0: None,
                0.01: 0,
                5: 0,
                5.01: 1,
                15: 1,
                60: 2,
                180: 3,
                181: 4,
            },
        ),
        (durations.class_minutes, "int", {None: None, 0: 5, 3: 180, 4: 360, 9: 360}),
        (durations.class_name, "int", {None: None, 0: "Very Short", -1: "Very Long"}),
        (
            severity.severity_level,
            "double",
            {
                None: None,
                0.49: None,
                0.5: 1,
                2.5: 3,
                4.49: 4,
                4.5: None,
                math.nan: None,
            },
        ),
        (display.marker_radius, "string", {None: 10, "": 10, "long": 8, "Long": 12}),
        (
            conditions.day_or_night,
            "int",
            {None: None, 5: "Night", 6: "Day", 20: "Night"},
        ),
        (
            conditions.is_wet,
            "string",
            {None: None, "Hailstorm": False, "Dust Storm": True},
        ),
        (
            conditions.visibility_level,
            "string",
            {"Fog": "low", "Mist": "reduced", "": "normal"},
        ),
        (
            times.parse_time,
            "string",
            {
                **dict.fromkeys(INVALID_TIMESTAMPS),
                str(BASE_TIMESTAMPS[0]): BASE_TIMESTAMPS[0],
            },
        ),
        (
            times.time_slot,
            "timestamp_ntz",
            {None: 3, BASE_TIMESTAMPS[0]: 0, datetime(2024, 1, 1, 6): 1},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rule_handles_boundary_values(evaluate, rule, type_name, expected):
    assert evaluate(rule, type_name, expected) == list(expected.values())


@pytest.mark.parametrize("decimals", [1, 2])
@pytest.mark.parametrize("mode", [ROUND_HALF_UP, ROUND_HALF_EVEN])
def test_coordinate_rounding_matches_decimal_rounding(evaluate, decimals, mode):
    rng = random.Random(1)
    ties = [
        round((n + 0.5) / 10**decimals, 3) for n in rng.sample(range(-1800, 1800), 500)
    ]
    values = [*ties, *(math.nextafter(tie, 0) for tie in ties), 1e15 + 0.25]
    values += [rng.uniform(-180, 180) for _ in range(500)]
    step = Decimal(10) ** -decimals
    expected = [float(Decimal(repr(value)).quantize(step, mode)) for value in values]
    to_even = mode == ROUND_HALF_EVEN
    assert (
        evaluate(lambda x: round_degrees(x, decimals, to_even), "double", values)
        == expected
    )


def test_epoch_seconds_rounds_down_across_dst_and_before_epoch(evaluate):
    epoch = datetime(1970, 1, 1)
    timestamps = [
        ts - timedelta(microseconds=n)
        for ts in (*BASE_TIMESTAMPS, epoch)
        for n in (0, 1, 10**6)
    ]
    expected = [(timestamp - epoch) // timedelta(seconds=1) for timestamp in timestamps]
    assert evaluate(times.epoch_seconds, "timestamp_ntz", timestamps) == expected


def test_vocabulary_values_match_exactly(spark):
    vocabulary = [*CITY_NAMES[::2], "O'Hare", "back\\slash", "${spark.master}"]
    values = [*CITY_NAMES, *vocabulary, "OHare", None]
    df = table_from_rows(
        spark, [{"a": text, "b": text} for text in values], "a string, b string"
    )
    actual = collapse_rare_categories(df, {"a": vocabulary, "b": []}).collect()
    assert actual == [
        (text if text in vocabulary else "Other", "Other") for text in values
    ]


def test_poles_and_date_line_map_to_edge_tiles(evaluate):
    points = [[90.0, -180.0], [-90.0, 180.0], [0.0, 0.0], [51.5, -0.12]]
    tiles = evaluate(
        lambda point: array(*map_tile(point[0], point[1], 10)), "array<double>", points
    )
    assert tiles == [[0, 0], [1023, 1023], [512, 512], [511, 340]]
