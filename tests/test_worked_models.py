"""Test model features, scoring and monitoring on synthetic rows against hand-computed results."""

import math
from datetime import date, datetime, timedelta

from clearway.operators.features import CATEGORY_INPUTS, INPUTS
from clearway.plans import monitoring, preparation, scoring
from tests.support import rows

SUNDAY = datetime(2024, 3, 10, 7)
DEFAULT_FEATURES = {
    "start_lat": 35.25,
    "start_lng": -75.35,
    "state": "AA",
    "temperature_f": 50.0,
    "humidity_pct": 60.0,
    "pressure_in": 30.0,
    "visibility_mi": 10.0,
    "wind_direction": "N",
    "wind_speed_mph": 5.0,
    "sunrise_sunset": "Day",
    "civil_twilight": "Day",
    "city": "Ash",
    "street": "Ring",
    "junction": True,
    "weather_condition": "Fog",
}
PASSTHROUGH_FEATURE_VALUES = ("AA", 50.0, 60.0, 30.0, 10.0, "N", 5.0, "Day", "Day")

KNOWN_CATEGORIES = {name: [DEFAULT_FEATURES[name]] for name in CATEGORY_INPUTS} | {
    "city": ["Other", "Ash"]
}
MODEL_INPUTS = rows(
    "feature_name feature_no is_category known_values",
    *(
        (name, i, name in KNOWN_CATEGORIES, KNOWN_CATEGORIES.get(name, []))
        for i, name in enumerate(INPUTS)
    ),
)
# Severity: one tree splits on start_lat <= 35.2, the other is a leaf. Duration: splits on city == "Other".
FOREST_NODES = rows(
    "model_name tree_no node_no left_no right_no feature_no split_values class_counts",
    ("severity", 0, 0, 1, 2, 0, [35.2], [0, 0, 3, 5, 0]),
    ("severity", 0, 1, -1, -1, -1, [], [0, 0, 3, 1, 0]),
    ("severity", 0, 2, -1, -1, -1, [], [0, 0, 0, 4, 0]),
    ("severity", 1, 0, -1, -1, -1, [], [0, 0, 1, 1, 0]),
    ("duration", 0, 0, 1, 2, 17, [0], [2, 1, 0, 0, 1]),
    ("duration", 0, 1, -1, -1, -1, [], [2, 0, 0, 0, 0]),
    ("duration", 0, 2, -1, -1, -1, [], [0, 1, 0, 0, 1]),
)
MODEL_TABLES = {"model_inputs": MODEL_INPUTS, "forest_nodes": FOREST_NODES}


def make_accident(accident_id: int, minutes: int = 10, **overrides) -> dict:
    timestamps = {
        "start_time": SUNDAY,
        "end_time": SUNDAY + timedelta(minutes=minutes),
        "weather_timestamp": datetime(2024, 2, 29, 23),
    }
    return (
        {"accident_id": accident_id, "severity": 2}
        | timestamps
        | DEFAULT_FEATURES
        | overrides
    )


def reports(*overrides: dict) -> list[dict]:
    """Build reports with sequential IDs from 0 and append a duplicate of the first."""
    defaults = {"received_at": SUNDAY, "start_time": str(SUNDAY)} | DEFAULT_FEATURES
    records = [
        {"event_id": i} | defaults | override for i, override in enumerate(overrides)
    ]
    return records + records[:1]


def test_history_features_keep_accidents_with_missing_values(check):
    check(
        preparation.derive_history_features,
        [
            (
                0,
                2,
                -3.0,
                35.3,
                -75.4,
                *PASSTHROUGH_FEATURE_VALUES,
                7,
                1,
                3,
                23,
                2,
                1,
                "Ash",
                "Ring",
                1,
                "Fog",
                0,
                1,
            ),
            (1, *[None] * 18, 3, None, None, 0, None, 0, 0),
        ],
        accident_history=[
            make_accident(0, -3, traffic_signal=True),
            {"accident_id": 1},
        ],
    )


def test_vocabulary_ranks_null_first_and_skips_accidents_without_a_duration(check):
    check(
        preparation.fit_category_vocabulary,
        [
            ("city", 1, None, 1),
            ("city", 2, "Ash", 1),
            ("city", 3, "ash", 1),
            ("street", 1, "Ring", 3),
            ("weather_condition", 1, "NULL", 2),
            ("weather_condition", 2, "Fog", 1),
        ],
        accident_history=[
            make_accident(0, city="ash"),
            make_accident(1, weather_condition="NULL"),
            make_accident(2, city=None, weather_condition=None),
            make_accident(3, minutes=0, city="Elm"),
        ],
    )


def test_out_of_vocabulary_values_map_to_other(check):
    check(
        preparation.apply_vocabulary_to_reports,
        [
            (0, "Ash", "Ring", "Fog"),
            (1, "Other", "Other", "NULL"),
            (2, "Other", "Ring", "Other"),
        ],
        accident_history=[
            make_accident(0),
            make_accident(1, city=None, weather_condition=None),
        ],
        live_reports=reports(
            {},
            {"city": None, "street": "ring", "weather_condition": None},
            {"city": "Elm", "weather_condition": "Fog "},
        ),
    )


def test_null_counts_toward_batch_vocabulary_limit(check):
    streets = [f"Road {number:03}" for number in reversed(range(128))] + [None]
    expected_streets = ["Other", *streets[1:-1], "Other"]
    check(
        preparation.collapse_rare_in_batch,
        [(i, "Ash", street, "Fog") for i, street in enumerate(expected_streets)],
        live_reports=reports(*({"street": street} for street in streets)),
    )


TRAINING_HISTORY = [
    make_accident(0, minutes=5, state="BB"),
    make_accident(1, minutes=181, city=None, weather_condition=None),
    make_accident(2, minutes=0),
    make_accident(3, temperature_f=math.nan),
    make_accident(4, wind_direction=None),
]


def test_training_table_contains_complete_accidents_with_labels(check):
    time_features = (7, 1, 3, 23, 2, 1)
    check(
        preparation.build_training_table,
        [
            (
                0,
                35.3,
                -75.4,
                "BB",
                *PASSTHROUGH_FEATURE_VALUES[1:],
                *time_features,
                "Ash",
                "Ring",
                1,
                "Fog",
                0,
                2,
            ),
            (
                1,
                35.3,
                -75.4,
                *PASSTHROUGH_FEATURE_VALUES,
                *time_features,
                "Other",
                "Ring",
                1,
                "NULL",
                4,
                2,
            ),
        ],
        accident_history=TRAINING_HISTORY,
    )


def test_last_category_index_is_reserved_for_unseen_values(check):
    counts = {
        "state": {"AA": 1, "BB": 1, None: 0},
        "wind_direction": {"N": 2, None: 0},
        "sunrise_sunset": {"Day": 2, None: 0},
        "civil_twilight": {"Day": 2, None: 0},
        "city": {"Ash": 1, "Other": 1, None: 0},
        "street": {"Ring": 2, None: 0},
        "weather_condition": {"Fog": 1, "NULL": 1, None: 0},
    }
    check(
        preparation.index_categories,
        [
            (name, i, *entry)
            for name in counts
            for i, entry in enumerate(counts[name].items())
        ],
        accident_history=TRAINING_HISTORY,
    )


def test_detects_train_serve_skew_in_rounding_weather_time_and_missing_weather(check):
    check(
        monitoring.train_serve_skew,
        [
            ("start_lat", 2, 2, 1.0),
            ("start_lng", 2, 0, 0.0),
            ("weather_hour", 2, 2, 1.0),
            ("weather_day", 2, 2, 1.0),
            ("city", 2, 0, 0.0),
            ("street", 2, 0, 0.0),
            ("weather_condition", 2, 1, 0.5),
        ],
        accident_history=TRAINING_HISTORY,
    )


def test_only_invalid_timestamps_and_numeric_features_make_a_report_unscorable(check):
    check(
        scoring.unscorable_reports,
        [
            (0, SUNDAY, "2023-02-29 07:00:00", ["pressure_in", "start_time"]),
            (1, SUNDAY, str(SUNDAY), ["start_lng"]),
        ],
        live_reports=reports(
            {"start_time": "2023-02-29 07:00:00", "pressure_in": math.nan},
            {"start_lng": None},
            {"state": None, "temperature_f": 810.0, "end_time": "soon"},
        ),
    )


def test_vectors_index_unseen_values_after_known_categories(check):
    def make_vector(state_index: int, city_index: int) -> list[float]:
        values = (
            35.2,
            -75.4,
            state_index,
            50,
            60,
            30,
            10,
            0,
            5,
            0,
            0,
            7,
            1,
            3,
            7,
            3,
            1,
            city_index,
            0,
            1,
            0,
        )
        return list(map(float, values))

    check(
        scoring.assemble_report_vectors,
        [
            (0, make_vector(0, 1), 0),
            (1, make_vector(1, 2), 2),
            (2, make_vector(0, 0), 0),
        ],
        live_reports=reports(
            {}, {"state": None, "city": "ash"}, {"city": None}, {"start_time": ""}
        ),
        model_inputs=MODEL_INPUTS,
    )


SCORED_REPORTS = reports(
    {"city": "Elm"}, {"start_lat": 36.0, "city": None}, {"start_lat": None}
)


def test_scoring_averages_leaf_probabilities_and_breaks_ties_by_lowest_class(check):
    check(
        scoring.score_reports,
        [
            (0, 2, [0.0, 0.0, 0.625, 0.375, 0.0], 1, [0.0, 0.5, 0.0, 0.0, 0.5]),
            (1, 3, [0.0, 0.0, 0.25, 0.75, 0.0], 0, [1.0, 0.0, 0.0, 0.0, 0.0]),
        ],
        live_reports=SCORED_REPORTS,
        **MODEL_TABLES,
    )


def test_explanations_attribute_contributions_to_split_features(check):
    zero_contributions = [0.0] * 20
    check(
        scoring.explain_severity_predictions,
        [
            (0, 2, 0.4375, [0.1875, *zero_contributions], 0.625),
            (1, 3, 0.5625, [0.1875, *zero_contributions], 0.75),
        ],
        live_reports=SCORED_REPORTS,
        **MODEL_TABLES,
    )


def test_correcting_skew_changes_predictions_for_rounding_tie_and_rare_city(check):
    check(
        monitoring.skew_effect_on_predictions,
        [
            ("severity", 2, 3, 1),
            ("severity", 3, 3, 1),
            ("duration", 1, 0, 1),
            ("duration", 0, 0, 1),
        ],
        live_reports=SCORED_REPORTS,
        **MODEL_TABLES,
    )


def test_backtest_scores_only_severity_for_accidents_without_a_duration(check):
    check(
        scoring.backtest_saved_forests,
        [
            ("severity", 2024, 3, 1, 1, 1 / 3),
            ("duration", 2024, 2, 1, 1, 0.5),
            ("severity", 2023, 1, 0, 0, 0.0),
        ],
        accident_history=[
            make_accident(0, severity=3),
            make_accident(1, minutes=16, severity=4),
            make_accident(2, minutes=0),
            make_accident(3, start_time=datetime(2023, 1, 1), end_time=None),
            make_accident(4, humidity_pct=None),
        ],
        **MODEL_TABLES,
    )


def test_unseen_values_are_counted_separately_from_nulls(check):
    day = date(2024, 3, 10)
    known_category_rows = [
        (day, name, 4, 0, 0, 0, None) for name in CATEGORY_INPUTS if name != "city"
    ]
    check(
        monitoring.unseen_category_rates,
        [(day, "city", 4, 1, 2, 2, ""), *known_category_rows],
        live_reports=reports({"city": "Elm"}, {"city": ""}, {"city": None}, {}),
        model_inputs=MODEL_INPUTS,
    )
