"""Generate small test tables with a high proportion of edge cases.

All rows are synthetic, and the malformed CSV lines and payloads are intentional.
Values are sampled from short lists to produce duplicate keys, tied counts and skew (one key holds a
third of a table). They cover rounding ties, class boundaries and daylight saving transitions.
"""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clearway.operators.features import CATEGORY_INPUTS, INPUTS, WEATHER_READINGS
from clearway.sources.schemas import ACCIDENT_SCHEMA, ROAD_FLAGS, TABLE_SCHEMAS

NAN = math.nan
# The last two sort differently by code point than by UTF-16 code unit.
CITY_NAMES = [
    "Ashby",
    "ashby",
    " Ashby",
    "",
    "Other",
    "Zoë",
    "Zoë",
    "～",
    "\U0001f6a7",
]
STREET_NAMES = [f"Road {number}" for number in range(170)] + [
    'Mill, "Old" \\ Rd',
    "",
    "x" * 3000,
]
WEATHER_CONDITIONS = [
    "Fog",
    "Mist",
    "Heavy Rain",
    "Hailstorm",
    "Dust Storm",
    "NULL",
    "Other",
    "",
    "fog ",
]
WEATHER_CONDITIONS += [f"Cloud {number}" for number in range(30)]
STRING_VALUES_BY_COLUMN = {
    "state": ["AA", "BB", "aa", ""],
    "city": CITY_NAMES,
    "street": STREET_NAMES,
    "weather_condition": WEATHER_CONDITIONS,
    "wind_direction": ["N", "S", "CALM", ""],
    "sunrise_sunset": ["Day", "Night"],
    "civil_twilight": ["Day", "Night", "Dawn"],
}
COORDINATES = [
    (35.25, -75.35),
    (35.35, -75.25),
    (1.005, -1.005),
    (0.0, 0.0),
    (-0.0, 0.04),
]
COORDINATES += [
    (35.0, -76.0),
    (0.01, -0.01),
    (0.02, -0.02),
    (90.0, 180.0),
    (91.0, 10.0),
]
COORDINATES += [(35.12345, -75.00005)]
MEASUREMENT_VALUES = [
    0.0,
    -0.0,
    0.5,
    1.5,
    10.0,
    20.0,
    20.05,
    29.92,
    45.0,
    60.0,
    -88.0,
    810.0,
]
# In New York, the first timestamp falls in a DST gap and the second in a DST overlap.
BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2022, 12, 31, 23),
]
OFFSETS_SECONDS = [-60, 0, 0.4, 1, 300, 301, 900, 901, 3600, 3601, 10800, 10801]
INVALID_TIMESTAMPS = [
    None,
    "",
    " 2024-03-10 02:30:00",
    "2024-03-10 02:30:00\n",
    "2024-03-10T02:30:00",
    "2024-3-10 02:30:00",
    "2023-02-29 10:00:00",
    "2024-03-10 24:00:00",
    "2024-03-10 02:30:00.5",
]
INVALID_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "plain words",
    '{"location": {"lat": 1.0, "lng": 2',
    "{'location': {'lat': 1.0, 'lng': 2.0}}",
    '{"location": {"lat": 1.0, "lng": 2.0}} and more',
    '{"location": {"lat": 1.0, "lng": 2.0}}{}',
    '[{"location": {"lat": 1.0, "lng": 2.0}}]',
    "5",
    "null",
    '"text"',
    "{}",
    '{"location": [1.0, 2.0]}',
    '{"location": {"lat": "1.0", "lng": 2.0}}',
    '{"location": {"lat": true, "lng": 2.0}}',
]
# Pairs of field index and an invalid or borderline replacement value.
CSV_FIELD_CORRUPTIONS = [
    (0, ""),
    (0, "99999999999999999999"),
    (0, " 7"),
    (2, "0"),
    (2, ""),
    (2, "+2"),
    (2, "2.0"),
    (3, "2023-02-29 10:00:00"),
    (3, "2024-03-10 02:30:00.123456789"),
    (4, "2024-03-10"),
    (5, "NaN"),
    (5, "1d"),
    (5, "-.5e1"),
    (20, "41,5"),
    (29, "yes"),
    (29, "TRUE"),
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    history = [_generate_accident(rng, accident_id) for accident_id in range(-5, 600)]
    return {
        "accident_history": history,
        "accident_csv_lines": _generate_csv_lines(rng),
        "live_reports": _add_duplicates(
            rng, [_generate_report(rng, event_id) for event_id in range(400)]
        ),
        "topic_messages": _generate_messages(rng, history),
        "score_log": _add_duplicates(
            rng, [_score(rng, score_id) for score_id in range(600)]
        ),
        "map_markers": [
            {
                "lat": lat,
                "lng": lng,
                "radius": 6,
                "colour": "#123456",
                "updated_at": BASE_TIMESTAMPS[2],
            }
            for lat, lng in [*COORDINATES[:4], (5.0, 5.0), (50.0, 0.0)]
        ],
        "city_profiles": _make_rows(
            "city_profiles",
            ("Ashby", "AA", 35.0, 35.25, -76.0, -75.35, 20.0, 60.0),
            ("ashby", "BB", 35.25, 35.35, -75.35, -75.25, 10.0, 45.0),
            ("", "", 0.0, 0.0, 0.0, 0.04, 0.0, 0.0),
            ("Inside Out", "AA", 36.0, 35.0, -75.0, -76.0, 0.0, 1.0),
            ("～", "BB", 1.0, 1e9, -1e9, 20.0, 0.0, 1.0),
        ),
        "street_profiles": _make_rows(
            "street_profiles",
            *(
                (street, f"type {n % 3}", 0.35 + n / 4)
                for n, street in enumerate(STREET_NAMES[:3])
            ),
            *(
                (street, "lane", round(0.05 * n, 2))
                for n, street in enumerate(STREET_NAMES[3:60], 1)
            ),
        ),
        "weather_categories": _make_rows(
            "weather_categories",
            ("murky", ["Fog", "Fog", "Mist"]),
            ("Wet", ["Heavy Rain", "Mist", ""]),
            ("unsorted", []),
        ),
        "model_inputs": _make_rows(
            "model_inputs",
            *(
                (name, n, name in STRING_VALUES_BY_COLUMN, _get_known_categories(name))
                for n, name in list(enumerate(INPUTS))[::-1]
            ),
        ),
        "forest_nodes": [
            node
            for model_name in ("severity", "duration")
            for tree_no in range(6)
            for node in _generate_tree_nodes(rng, model_name, tree_no, depth=tree_no)
        ],
    }


def generate_learnable_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate input tables where two features determine the labels of about 90% of accidents."""
    rng = random.Random(seed)
    tables = generate_tables()
    history = [_generate_accident(rng, accident_id) for accident_id in range(2500)]
    for accident in history:
        if accident["start_time"] and rng.random() < 0.9:
            accident["severity"] = 2 if (accident["visibility_mi"] or 0) > 5 else 4
            minutes = 10 if accident["sunrise_sunset"] == "Day" else 100
            accident["end_time"] = accident["start_time"] + timedelta(minutes=minutes)
    lines = [
        to_csv_line(ACCIDENT_SCHEMA.names),
        *(to_csv_line(to_csv_fields(row)) for row in history),
        "a,b",
    ]
    line_rows = _make_rows(
        "accident_csv_lines", *(("all.csv", n, text) for n, text in enumerate(lines, 1))
    )
    return {**tables, "accident_history": history, "accident_csv_lines": line_rows}


def write(data_dir, tables: dict[str, list[dict]]) -> str:
    """Write tables as Parquet files and return the directory path."""
    for name, rows in tables.items():
        write_parquet(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def append_part_file(data_dir, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    write_parquet(
        f"{table_dir}/{len(list(table_dir.iterdir()))}.parquet", table_name, rows
    )


def write_parquet(path: str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def to_csv_line(values) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def to_csv_fields(accident: dict) -> list:
    return [
        None if accident.get(name) is NAN else accident.get(name)
        for name in ACCIDENT_SCHEMA.names
    ]


def _make_rows(table_name: str, *rows: tuple) -> list[dict]:
    return [
        dict(zip(TABLE_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]


def _skewed_choice(rng: random.Random, values):
    """Return the first value with probability 1/3, otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _inject_edge_case(rng: random.Random, value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else value


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + [rows[0]] * (len(rows) // 2) + rng.choices(rows, k=30)
    return rng.sample(rows, len(rows))


def _generate_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(minutes=30 * rng.randrange(-30, 30))
    offset += timedelta(microseconds=rng.choice([0, 0, 1, 700_000]))
    return rng.choice(BASE_TIMESTAMPS) + _skewed_choice(
        rng, [timedelta(0), offset, offset, offset]
    )


def _generate_features(rng: random.Random) -> dict:
    lat, lng = _skewed_choice(rng, COORDINATES)
    return {
        "start_lat": _inject_edge_case(rng, lat, None, NAN),
        "start_lng": _inject_edge_case(rng, lng, None, NAN),
        **{
            name: _inject_edge_case(rng, rng.choice(MEASUREMENT_VALUES), None, NAN)
            for name in WEATHER_READINGS
        },
        **{
            name: _inject_edge_case(rng, _skewed_choice(rng, values), None)
            for name, values in STRING_VALUES_BY_COLUMN.items()
        },
        **{flag: rng.choice([True, False, None]) for flag in ROAD_FLAGS[1:]},
    }


def _generate_accident(rng: random.Random, accident_id: int) -> dict:
    start = _generate_timestamp(rng)
    duration_seconds = _inject_edge_case(
        rng, rng.choice(OFFSETS_SECONDS), 40_000, 40_000, rng.randrange(10**7)
    )
    return {
        "accident_id": accident_id,
        "severity": rng.randint(1, 4),
        "start_time": _inject_edge_case(rng, start, None),
        "end_time": _inject_edge_case(
            rng, start + timedelta(seconds=duration_seconds), None
        ),
        "weather_timestamp": _inject_edge_case(
            rng, start + timedelta(hours=rng.randint(-1, 1)), None
        ),
        "description": _inject_edge_case(
            rng, "Lane closed.", 'Said "stop", twice. \\' * 1500
        ),
        **_generate_features(rng),
    }


def _generate_report(rng: random.Random, event_id: int) -> dict:
    start = _generate_timestamp(rng).replace(microsecond=0)
    return {
        "event_id": event_id,
        "received_at": start
        + timedelta(seconds=rng.choice([*OFFSETS_SECONDS, 3600.000001])),
        "start_time": (
            str(start) if rng.random() < 0.9 else rng.choice(INVALID_TIMESTAMPS)
        ),
        **_generate_features(rng),
    }


def _score(rng: random.Random, score_id: int) -> dict:
    probabilities = rng.choice(
        [[0.7, 0.3, 0, 0, 0], [1, 0, 0, 0, 0], [0.2] * 5, [0.6, 0.1, 0.1, 0.2, 0]]
    )
    return {
        "score_id": score_id,
        "accident_id": _inject_edge_case(
            rng, _skewed_choice(rng, range(3, 90)), 10_000
        ),
        "model_name": rng.choice(["severity", "duration"]),
        "model_version": rng.choice([1, 2, 10]),
        "scored_at": _generate_timestamp(rng),
        "prediction": _inject_edge_case(rng, rng.randint(0, 4), None, 7),
        "probability": _inject_edge_case(rng, rng.sample(probabilities, 5), None),
    }


def _generate_csv_lines(rng: random.Random) -> list[dict]:
    line_rows = []
    for file_name, n_lines in [
        ("b.csv", 150),
        ("b.csv.1", 40),
        ("a/00 %=.csv", 30),
        ("007", 0),
    ]:
        header = to_csv_line(f"{name},{file_name}" for name in ACCIDENT_SCHEMA.names)
        lines = [header]
        for _ in range(n_lines):
            fields = to_csv_fields(
                _generate_accident(rng, _skewed_choice(rng, range(590, 640)))
            )
            if file_name != "b.csv.1" and rng.random() < 0.3:
                field_index, text = rng.choice(CSV_FIELD_CORRUPTIONS)
                fields[field_index] = text
            line = to_csv_line(fields)
            bad_lines = [
                "",
                " ",
                header,
                lines[-1],
                line + ",",
                line + '"open',
                to_csv_line(fields[:9]),
            ]
            lines.append(rng.choice(bad_lines) if rng.random() < 0.2 else line)
        line_rows += [
            (file_name, line_no, text) for line_no, text in enumerate(lines, start=1)
        ]
    return _make_rows("accident_csv_lines", *rng.sample(line_rows, len(line_rows)))


def _generate_payload(rng: random.Random, accident: dict) -> str:
    lat, lng = _inject_edge_case(
        rng, _skewed_choice(rng, COORDINATES), (5, 5), (rng.random(), 1.0)
    )
    message = {
        "severity": rng.choice(
            [1, 2.0, 2.0, 2.0, 2.5, 1.49, 0.5, 4.5, 0, "3", True, None]
        ),
        "duration": rng.choice([5, 60, 2.5, "60", 2**40, None]),
        "duration_name": rng.choice(
            ["Very Short", "Long", "Very Long", "long", "", 7, None]
        ),
        "location": {"lng": lng, "lat": lat},
        "timestamp": 1733677493.695,
        "details": {
            "temperature": rng.choice([20, 20.5, "warm", None]),
            "weather": rng.choice([accident["weather_condition"], {"sky": "grey"}]),
            "time": str(accident["start_time"])[:19],
            "estimated_duration": rng.choice(["Short", None]),
            "city": accident["city"],
            "street": accident["street"],
        },
    }
    if (lat, lng) == (5, 5):
        message.update(severity=5, details="none")
    return json.dumps(
        message, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )


def _generate_messages(rng: random.Random, history: list[dict]) -> list[dict]:
    messages = [
        (_generate_timestamp(rng), _generate_payload(rng, rng.choice(history)))
        for _ in range(500)
    ]
    messages += [(BASE_TIMESTAMPS[0], payload) for payload in INVALID_PAYLOADS * 2]
    messages += [(datetime(2030, 1, 1), "unusable, so it doesn't move the clock")]
    messages += rng.choices(messages, k=60)
    offsets = rng.sample(range(-1000, 2**40), len(messages))
    return _make_rows(
        "topic_messages",
        *((offset, *message) for offset, message in zip(offsets, messages)),
    )


def _get_known_categories(feature_name: str) -> list[str]:
    return (
        STRING_VALUES_BY_COLUMN[feature_name][::2]
        if feature_name in CATEGORY_INPUTS
        else []
    )


def _generate_tree_nodes(
    rng: random.Random, model_name: str, tree_no: int, depth: int, node_no: int = 0
):
    class_counts = [float(rng.randint(0, 1)) for _ in range(4)] + [1.0]
    if depth == 0 or (node_no and rng.random() < 0.15):
        return _make_rows(
            "forest_nodes", (model_name, tree_no, node_no, -1, -1, -1, [], class_counts)
        )
    feature_no = rng.randrange(len(INPUTS))
    feature_name = INPUTS[feature_no]
    if feature_name in CATEGORY_INPUTS:
        split = [
            float(index)
            for index in range(len(_get_known_categories(feature_name)) + 1)
            if rng.random() < 0.5
        ]
    else:
        split = [rng.choice([0.0, 1.5, 3.0, 10.0, 20.0, 35.2, -75.3])]
    left, right = 2 * node_no + 2, 2 * node_no + 1
    node = (model_name, tree_no, node_no, left, right, feature_no, split, class_counts)
    return [
        *_generate_tree_nodes(rng, model_name, tree_no, depth - 1, left),
        *_generate_tree_nodes(rng, model_name, tree_no, depth - 1, right),
        *_make_rows("forest_nodes", node),
    ]
