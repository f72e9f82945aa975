"""Expected prediction messages for the saved forests, computed without Spark."""

import json

from clearway.plans import scoring_sql
from tests.support import index_by_key, run_sql

DURATIONS = [
    (5, "Very Short"),
    (15, "Short"),
    (60, "Medium"),
    (180, "Long"),
    (360, "Very Long"),
]


def assert_one_message_per_report(published: list[dict], data_dir: str) -> None:
    """Assert that exactly one correct payload was published per scorable report, with no extras."""
    reports = index_by_key(
        run_sql("SELECT DISTINCT * FROM live_reports", data_dir), "event_id"
    )
    scores = index_by_key(run_sql(scoring_sql.REPORT_SCORES, data_dir), "event_id")
    assert index_by_key(published, "event_id").keys() == scores.keys()
    for row in published:
        message = json.loads(row["payload"])
        assert isinstance(message.pop("timestamp"), float)
        assert message == _build_expected_message(
            reports[row["event_id"]], scores[row["event_id"]]
        )


def _build_expected_message(report: dict, score: dict) -> dict:
    minutes, duration_name = DURATIONS[score["duration_class"]]
    return {
        "severity": score["severity"],
        "duration": minutes,
        "duration_name": duration_name,
        "location": {"lat": report["start_lat"], "lng": report["start_lng"]},
        "details": {
            "temperature": report["temperature_f"],
            "weather": str(report["weather_condition"]),
            "time": report["start_time"],
            "estimated_duration": duration_name,
            "duration_minutes": f"{minutes} minutes",
            "duration_class": score["duration_class"],
            "city": str(report["city"]),
            "street": str(report["street"]),
        },
    }
