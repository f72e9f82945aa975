"""Test reports and lookups on synthetic accidents against hand-computed results."""

import json
import math
from datetime import date, datetime, timedelta

from clearway.plans import (
    enrichment,
    evaluation,
    hotspots,
    loading,
    outcomes,
    patterns,
    preparation,
    profiling,
    topic,
)
from clearway.sources.schemas import ACCIDENT_SCHEMA, ROAD_FLAGS
from tests.support import rows

SUNDAY = datetime(2024, 3, 10)


def history(columns: str, *entries: tuple) -> list[dict]:
    """Build accident records with sequential IDs from 0."""
    return [{"accident_id": i} | row for i, row in enumerate(rows(columns, *entries))]


def scores(*entries: tuple) -> list[dict]:
    """Build score log entries with sequential IDs from 0 and append a duplicate of the first."""
    log = rows("accident_id model_name model_version prediction", *entries)
    log = [{"score_id": i, "scored_at": SUNDAY} | entry for i, entry in enumerate(log)]
    return log + log[:1]


def at(hours: int = 0, minutes: int = 0) -> datetime:
    return SUNDAY + timedelta(hours=hours, minutes=minutes)


def lasting(minutes: int) -> tuple[datetime, datetime]:
    return SUNDAY, at(minutes=minutes)


CITIES = rows(
    "city state lat_lo lat_hi lng_lo lng_hi temp_lo temp_hi",
    ("Ash", "AA", 0, 2, 0, 2, 30, 70),
    ("Elm", "BB", 1, 3, 1, 3, 40, 80),
)
STREETS = rows("street street_type traffic_mult", ("Ring", "highway", 1.5))


def test_confusion_matrix_counts_each_score_of_a_known_accident(check):
    predictions = (0, 2), (0, 3), (1, 2), (2, 3), (2, None), (9, 2)
    check(
        evaluation.confusion_matrix,
        [
            ("severity", 1, 2, 2, 2, 2 / 3, 1.0),
            ("severity", 1, 2, 3, 1, 1 / 3, 0.5),
            ("severity", 1, 3, 3, 1, 1.0, 0.5),
        ],
        accident_history=history("severity", (2,), (2,), (3,)),
        score_log=scores(
            *(
                (accident_id, "severity", 1, severity)
                for accident_id, severity in predictions
            )
        ),
    )


def test_accuracy_by_segment_includes_null_group(check):
    null_columns = "city", "weather_condition", "sunrise_sunset"
    check(
        evaluation.accuracy_by_segment,
        [
            ("severity", 1, "state", "AA", 2, 0.5, 0.5, 0.5),
            ("severity", 1, "state", None, 1, 0.0, 0.0, 1.0),
            *(
                ("severity", 1, name, None, 3, 1 / 3, 1 / 3, 2 / 3)
                for name in null_columns
            ),
        ],
        accident_history=history("severity state", (2, "AA"), (3, "AA"), (2, None)),
        score_log=scores(
            (0, "severity", 1, 2), (1, "severity", 1, 2), (2, "severity", 1, 4)
        ),
    )


def test_weekly_risk_grid_with_subtotals(check):
    accidents = (
        (3, *lasting(61)),
        (1, at(5), at(6)),
        (4, at(30), at(30)),
        (4, None, at(1)),
    )
    sunday_metrics = (2, 0.5, 2, 0.5)
    monday_metrics = (1, 1.0, 0, None)
    check(
        patterns.weekly_risk_grid,
        [
            *((*cell, *sunday_metrics) for cell in [(1, 0), (1, -1), (-1, 0)]),
            *((*cell, *monday_metrics) for cell in [(2, 1), (2, -1), (-1, 1)]),
            (-1, -1, 3, 2 / 3, 2, 0.5),
        ],
        accident_history=history("severity start_time end_time", *accidents),
    )


def test_road_feature_impact_treats_null_as_false(check):
    unset_flag_rows = [
        (flag, 0, 3, None, 2 / 3, None) for flag in ROAD_FLAGS if flag != "bump"
    ]
    check(
        patterns.road_feature_impact,
        [("bump", 1, 2, 1.0, 0.5, 2.0), *unset_flag_rows],
        accident_history=history("severity bump", (4, True), (3, False), (2, None)),
    )


def test_top_street_shares_include_lower_ranked_streets_in_city_total(check):
    accidents = [
        ("S", "C", street, 2) for street in ["z", "a", "B", "", "c", "d", None]
    ]
    tied_rows = [
        ("S", "C", rank, name, 1, 0, 1 / 7)
        for rank, name in enumerate(["", "B", "a", "c"], 2)
    ]
    check(
        patterns.top_streets_per_city,
        [("S", "C", 1, "z", 2, 1, 2 / 7), *tied_rows],
        accident_history=history(
            "state city street severity", *accidents, ("S", "C", "z", 3)
        ),
    )


def test_monthly_state_trend_fills_missing_months(check):
    accidents = (
        ("S", 4, datetime(2023, 1, 31)),
        ("S", 1, datetime(2024, 2, 1)),
        (None, 4, SUNDAY),
    )
    check(
        patterns.monthly_state_trend,
        [
            ("S", date(2023, 1, 1), 1, 1, None, 1.0),
            *(("S", date(2023, month, 1), 0, 0, None, 1.0) for month in range(2, 13)),
            ("S", date(2024, 1, 1), 0, 0, 1, None),
            ("S", date(2024, 2, 1), 1, 0, 0, 0.0),
        ],
        accident_history=history("state severity start_time", *accidents),
    )


def test_hotspot_cells_round_half_away_from_zero_and_rank_ties_equally(check):
    check(
        hotspots.hotspot_cells,
        [
            (2, -2, 2, 1, 2.5, "B", 1),
            (1, 0, 2, 0, 2.0, "a", 1),
            (900, 0, 1, 1, 3.0, None, 3),
        ],
        accident_history=history(
            "start_lat start_lng severity street",
            (0.15, -0.15, 4, "a"),
            (0.24, -0.2, 1, "B"),
            (0.14, 0, 2, None),
            (0.05, 0, 2, "a"),
            (90, 0, 3, None),
            (90.01, 0, 3, "a"),
            (math.nan, 0, 3, "a"),
        ),
    )


def test_hotspot_regions_connect_diagonally_but_not_through_sparse_cells(check):
    coordinates = 3 * [(0, 0.01)] + 4 * [(0.01, 0)] + 2 * [(0.02, 0)] + 3 * [(0.03, 0)]
    check(
        hotspots.hotspot_regions,
        [(0, 1, 3, 0, 1, 2, 7), (1, 0, 4, 0, 1, 2, 7), (3, 0, 3, 3, 0, 1, 3)],
        accident_history=history("start_lat start_lng", *coordinates),
    )


def test_duration_percentiles_are_not_interpolated(check):
    accidents = [(2, *lasting(minutes)) for minutes in (0, 10, 20, 30, 40)] + [
        (3, *lasting(50))
    ]
    check(
        profiling.duration_percentiles,
        [
            (0, 5, 20.0, 30.0, 40.0, 50.0, 50.0, 50.0),
            (2, 4, 10.0, 20.0, 30.0, 40.0, 40.0, 40.0),
            (3, 1, 50.0, 50.0, 50.0, 50.0, 50.0, 50.0),
        ],
        accident_history=history("severity start_time end_time", *accidents),
    )


def test_category_frequencies_rank_null_first_in_a_tie(check):
    null_columns = "city street weather_condition wind_direction sunrise_sunset civil_twilight".split()
    check(
        profiling.category_frequencies,
        [
            ("state", 1, "S", 2, 0.5),
            ("state", 2, None, 1, 0.75),
            ("state", 3, "", 1, 1.0),
            *((name, 1, None, 4, 1.0) for name in null_columns),
        ],
        accident_history=history("state", ("S",), ("",), (None,), ("S",)),
    )


def test_cleaning_losses_count_accidents_by_first_failed_check(check):
    intervals = [
        (SUNDAY, None),
        lasting(0),
        lasting(-1),
        lasting(500),
        *99 * [lasting(10)],
    ]
    check(
        profiling.cleaning_losses,
        [(None, 103, 1, 2, 1, 99, 0)],
        accident_history=history("start_time end_time", *intervals),
    )


def test_duration_classes_have_inclusive_upper_bounds(check):
    check(
        preparation.label_durations,
        [
            (0, 5.0, 0, "Very Short", 181.0),
            (1, 15.0, 1, "Short", 181.0),
            (2, 60.0, 2, "Medium", 181.0),
            (3, 180.0, 3, "Long", 181.0),
            (4, 181.0, 4, "Very Long", 181.0),
        ],
        accident_history=history(
            "start_time end_time", *map(lasting, (5, 15, 60, 180, 181, 0))
        ),
    )


def test_paired_scores_use_latest_version_with_non_null_prediction(check):
    check(
        outcomes.pair_model_scores,
        [
            (0, "Ash", 1.0, 2.0, 3, "Severe", "#f97316", 1, 15, "Short"),
            (1, "Elm", 3.0, 4.0, None, None, None, 7, 360, "Very Long"),
        ],
        accident_history=history(
            "city start_lat start_lng", ("Ash", 1, 2), ("Elm", 3, 4)
        ),
        score_log=scores(
            (0, "severity", 2, 3),
            (0, "severity", 1, 4),
            (0, "severity", 3, None),
            (0, "duration", 1, 1),
            (1, "duration", 1, 7),
        ),
    )


def test_expected_clearance_time_scales_by_hour_and_street(check):
    check(
        outcomes.expected_clearance_time,
        [(0, 60, 1.95, 117, at(9, 57), False), (1, 5, 1.1, 5, at(19, 5), None)],
        accident_history=history(
            "street start_time end_time",
            ("Ring", at(8), at(9, 57)),
            ("ring", at(19), None),
        ),
        score_log=scores((0, "duration", 1, 2), (1, "duration", 1, 0)),
        street_profiles=STREETS,
    )


def test_hour_bands(check):
    reports = (
        (0, str(at(5))),
        (0, str(at(5))),
        (1, str(at(19, 59))),
        (2, at(8).isoformat()),
    )
    check(
        enrichment.enrich_hour_band,
        [
            (0, 5, "Dawn", 1.0, 1.2, "Night"),
            (1, 19, "Dusk", 1.1, 1.1, "Day"),
            (2, *5 * [None]),
        ],
        live_reports=rows("event_id start_time", *reports),
    )


def test_street_traffic_requires_street_and_hour_multipliers(check):
    reports = (0, "Ring", str(at(16))), (1, "Ring ", str(at(22))), (2, "Ring", None)
    check(
        enrichment.enrich_street_traffic,
        [
            (0, "highway", 1.5, 1.5, 2.25),
            (1, None, None, 0.8, None),
            (2, "highway", 1.5, None, None),
        ],
        live_reports=rows("event_id street start_time", *reports),
        street_profiles=STREETS,
    )


def test_city_enrichment_validates_state_and_bounding_box(check):
    check(
        enrichment.enrich_city,
        [
            (0, "Ash", True, "AA", 30.0, 70.0, False, True),
            (1, "Ash", True, "AA", 30.0, 70.0, None, None),
            (2, "ash", False, *5 * [None]),
        ],
        accident_history=history(
            "city state start_lat start_lng",
            ("Ash", "BB", 2, 0),
            ("Ash", None, 9, math.nan),
            ("ash", "AA", 1, 1),
        ),
        city_profiles=CITIES,
    )


def test_plausible_temperatures_are_lower_at_night(check):
    readings = (
        ("Ash", at(20), 70),
        ("Ash", at(21), 70),
        ("Ash", at(6), 29),
        ("Oak", at(6), 50),
    )
    check(
        enrichment.check_temperature_plausibility,
        [
            (0, 70.0, 30.0, 70.0, "plausible"),
            (1, 70.0, 20.0, 55.0, "too_hot"),
            (2, 29.0, 30.0, 70.0, "too_cold"),
            (3, 50.0, None, None, "unknown"),
        ],
        accident_history=history("city start_time temperature_f", *readings),
        city_profiles=CITIES,
    )


def test_condition_in_two_weather_categories_does_not_duplicate_accidents(check):
    check(
        enrichment.categorize_weather,
        [(0, "Mist", "Wet", 2), (1, "mist", None, 0), (2, None, None, 0)],
        accident_history=history("weather_condition", ("Mist",), ("mist",), (None,)),
        weather_categories=rows(
            "category wordings", ("dim", ["Mist", "Mist"]), ("Wet", ["Mist"])
        ),
    )


def test_overlapping_bounding_boxes_resolve_to_reported_city(check):
    accidents = ("Elm", 2, 2), (None, 1, 1), ("Ash", 3, 3), ("Ash", 4, 1)
    check(
        enrichment.locate_city_by_coordinates,
        [
            (0, 2, "Elm", "BB", True),
            (1, 2, "Ash", "AA", False),
            (2, 1, "Elm", "BB", False),
            (3, 0, None, None, False),
        ],
        accident_history=history("city start_lat start_lng", *accidents),
        city_profiles=CITIES,
    )


def test_dead_letters_report_first_validation_error(check):
    # Synthetic payloads; all but the last are intentionally invalid.
    reason_by_payload = {
        " \n": "empty",
        "{'a': 1}": "not_json",
        "[{}]": "not_object",
        '{"location": {"lat": "1", "lng": 2}}': "no_location",
        '{"location": {"lat": 1, "lng": 2}, "severity": "high"}': None,
    }
    entries = [
        (offset, SUNDAY, *entry)
        for offset, entry in enumerate(reason_by_payload.items())
    ]
    check(
        topic.dead_letter_messages,
        entries[:-1],
        topic_messages=rows(
            "msg_offset sent_at payload", *(entry[:3] for entry in entries)
        ),
    )


def test_infers_narrowest_compatible_type_for_each_csv_column(check):
    header = "id,size,when,open,note,spare"
    lines = [
        header,
        '1,2,2024-02-29 07:00:00.5,TRUE,"1,5",',
        header,
        "2147483648,1e3,,false,7,",
        "too,short",
    ]
    check(
        loading.infer_csv_column_types,
        [
            ("a.csv", 1, "id", "bigint", 2),
            ("a.csv", 2, "size", "double", 2),
            ("a.csv", 3, "when", "timestamp", 1),
            ("a.csv", 4, "open", "boolean", 2),
            ("a.csv", 5, "note", "string", 2),
            ("a.csv", 6, "spare", "string", 0),
        ],
        accident_csv_lines=rows(
            "file_name line_no line_text",
            *(("a.csv", *line) for line in enumerate(lines, 1)),
        ),
    )


def test_profile_distinguishes_null_nan_and_empty_strings(check):
    expected_counts = {
        "accident_id": (0, 0, 0, 4),
        "city": (1, 0, 1, 3),
        "start_lat": (1, 1, 0, 1),
    }
    columns = enumerate(ACCIDENT_SCHEMA.names, 1)
    check(
        profiling.profile_history,
        [
            (name, position, 4, *expected_counts.get(name, (4, 0, 0, 0)))
            for position, name in columns
        ],
        accident_history=history(
            "city start_lat", ("Ash", 0.0), ("ash", -0.0), ("", math.nan), (None, None)
        ),
    )


def test_hazard_flags_use_raw_weather_condition(check):
    check(
        enrichment.weather_hazard_flags,
        [
            (0, True, True, "low", 19.6),
            (1, False, False, "normal", None),
            (2, False, False, "reduced", 43.0),
            (3, None, None, None, None),
        ],
        live_reports=rows(
            "event_id weather_condition temperature_f wind_speed_mph",
            (0, "Heavy Rain", 20.0, 0.5),
            (1, "Hailstorm", 20.0, math.nan),
            (2, "Mist", 50.0, 10.0),
            (3, None, None, 1.0),
        ),
    )


def test_accident_is_counted_once_in_first_matching_weather_category(check):
    check(
        patterns.weather_and_street_impact,
        [("damp", "highway", 3, 1 / 3, 2 / 3, 10.0), (None, None, 1, 1.0, 2.0, None)],
        accident_history=history(
            "weather_condition street severity start_time end_time",
            ("Mist", "Ring", 3, *lasting(10)),
            ("Mist", "Ring", 2, *lasting(30)),
            ("Mist", "Ring", 1, *lasting(0)),
            ("mist", "Lane", 4, *lasting(-5)),
        ),
        weather_categories=rows(
            "category wordings", ("fog", ["Mist"]), ("damp", ["Mist"])
        ),
        street_profiles=STREETS,
    )


def messages(*entries: tuple) -> list[dict]:
    """Build topic messages with sequential offsets from 0, given (lat, lng, fields) tuples."""
    payloads = (
        {"location": {"lat": lat, "lng": lng}} | fields for lat, lng, fields in entries
    )
    records = (
        (offset, SUNDAY, json.dumps(payload)) for offset, payload in enumerate(payloads)
    )
    return rows("msg_offset sent_at payload", *records)


def test_message_matches_first_accident_with_same_coordinates_and_start_second(check):
    time_fields = {"details": {"time": "2024-03-10 00:00:00"}}
    check(
        outcomes.published_prediction_outcomes,
        [(0, 0, 2, 2.5, 3, 15, 20.0), (1, 0, 2, None, 3, None, 20.0)],
        topic_messages=messages(
            (1.5, 2, time_fields | {"severity": 2.5, "duration": 15}),
            (1.5, 2.0, time_fields | {"severity": "3"}),
            (1.51, 2, time_fields),
            (1.5, 2, {}),
        ),
        accident_history=history(
            "start_lat start_lng severity start_time end_time",
            (1.5, 2.0, 3, SUNDAY.replace(microsecond=900_000), at(minutes=20)),
            (1.5, 2.0, 1, *lasting(5)),
            (1.5, 2.0, 1, None, None),
        ),
    )


def test_popup_shows_latest_message_with_valid_severity(check):
    details = {
        "estimated_duration": "Short",
        "city": "Ash",
        "weather": "Fog",
        "temperature": 20,
    }
    check(
        topic.marker_popups,
        [(1.0, 2.0, 1, "Severe (3)", "Short", "Ash, Unknown", "Fog", 20.0, None)],
        topic_messages=messages(
            (1, 2, {"severity": 1, "duration_name": "Long"}),
            (1, 2, {"severity": 2.5, "duration_name": "", "details": details}),
            (1, 2, {"severity": 4.5}),
            (3, 4, {}),
        ),
    )


def test_markers_cluster_by_tile_and_split_at_higher_zoom(check):
    severe_marker = 1, 1, 6, "#f97316"
    unrated_marker = 1, 0, 12, "#9ca3af"
    check(
        topic.cluster_map_markers,
        [
            *(
                (z, 2**z // 2, 2**z // 2, -0.02, 0.13, 2, 1, 12, severe_marker[-1])
                for z in (4, 6, 8, 10)
            ),
            (12, 2048, 2048, -0.01, 0.01, *severe_marker),
            (12, 2050, 2048, -0.03, 0.25, *unrated_marker),
        ],
        topic_messages=messages(
            (-0.01, 0.01, {"severity": 3, "duration_name": "Very Short"}),
            (-0.03, 0.25, {"duration_name": "Long"}),
            (91, 0, {"severity": 4}),
        ),
    )
