"""Test that approximate jobs match exact results within their documented error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import datetime, timedelta

import pytest

from clearway.operators.features import MEASUREMENTS
from clearway.plans import shared_sql, sketches
from clearway.sources.tables import read_table
from tests import odd_tables
from tests.support import assert_same_rows, collect_rows, run_sql


@pytest.fixture(scope="module")
def varied_dir(tmp_path_factory):
    """Write synthetic accidents to several files, with cardinality above any sketch's capacity."""
    rng = random.Random(1)
    base_dir = tmp_path_factory.mktemp("varied")
    tables = odd_tables.generate_tables()
    odd_tables.append_part_file(
        base_dir, "accident_history", tables.pop("accident_history")
    )
    for part_no in range(3):
        start = datetime(2021 + part_no, 6, 1)
        accidents = [
            {
                "start_time": start,
                "end_time": start + timedelta(seconds=rng.lognormvariate(8, 2)),
                "state": rng.choice(["AA", "AA", "BB"]),
                "city": (
                    "Ashby" if rng.random() < 1 / 3 else f"Town {rng.randrange(10**6)}"
                ),
                "street": f"Road {rng.randrange(rng.choice([300, 10**6]))}",
                "start_lat": rng.random() + part_no,
                "start_lng": rng.choice([0.0, rng.random()]),
            }
            for _ in range(30_000)
        ]
        odd_tables.append_part_file(base_dir, "accident_history", accidents)
    return odd_tables.write(base_dir, tables)


@pytest.fixture(params=["varied_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def get_column_values(column: str, data_dir: str) -> list:
    sql = f"SELECT {column} AS value FROM accident_history WHERE {column} IS NOT NULL"
    return [row["value"] for row in run_sql(sql, data_dir)]


def test_trim_cutoff_is_near_99th_percentile_and_counts_are_exact(
    spark, data_dir, tmp_path
):
    actual = collect_rows(
        sketches.trim_durations_approx(spark, data_dir, str(tmp_path))
    )
    cutoff = f"'{actual[0]['cut_minutes'] if actual else 0}'::DOUBLE"
    expected_sql = f"""WITH {shared_sql.ACCIDENTS_CTE}
        SELECT {shared_sql.duration_class("minutes")} AS duration_class, count(*) AS n_positive,
            (SELECT max(minutes) FROM accidents WHERE minutes = {cutoff}) AS cut_minutes,
            count(*) FILTER (minutes <= {cutoff}) AS n_kept, n_positive - n_kept AS n_trimmed
        FROM accidents WHERE minutes > 0 GROUP BY duration_class"""
    assert_same_rows(actual, run_sql(expected_sql, data_dir))
    n_kept, n_positive = (
        sum(row[column] for row in actual) for column in ("n_kept", "n_positive")
    )
    assert n_kept >= (0.99 - sketches.CUTOFF_RANK_ERROR) * n_positive - 1
    assert read_table(spark, str(tmp_path), "trimmed_durations").count() == n_kept


def test_frequent_values_are_included_and_rare_values_excluded(spark, data_dir):
    actual = sketches.frequent_values_approx(spark, data_dir).collect()
    for column in ("city", "street", "weather_condition"):
        counts = Counter(get_column_values(column, data_dir))
        n = counts.total()
        frequent = {
            row.category_value: row for row in actual if row.column_name == column
        }
        assert frequent.keys() >= {
            value for value, count in counts.items() if count > 0.002 * n
        }
        for value, row in frequent.items():
            assert row.n_values == n
            assert counts[value] >= 0.001 * n >= abs(row.approx_rows - counts[value])


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    actual = sorted(sketches.measurement_percentiles_approx(spark, data_dir).collect())
    for column in MEASUREMENTS:
        values = sorted(
            value
            for value in get_column_values(column, data_dir)
            if not math.isnan(value)
        )
        rows = [row for row in actual if row.feature_name == column]
        assert [row.percent_no for row in rows] == list(range(1, 100) if values else [])
        assert rows == sorted(rows, key=lambda row: row.approx_value)
        for _, percentile, value, n in rows:
            lower_rank = bisect_left(values, value)
            upper_rank = bisect_right(values, value)
            assert n == len(values) and lower_rank < upper_rank
            assert upper_rank >= (percentile / 100 - 0.001) * n - 1
            assert lower_rank <= (percentile / 100 + 0.001) * n + 1


def test_approx_distinct_counts_are_within_10_percent(spark, data_dir):
    has_coordinates = f"NOT {shared_sql.is_missing('start_lat + start_lng')}"
    sql = f"""SELECT state, coalesce(year, -1) AS start_year, count(*) AS n_accidents,
            count(DISTINCT (start_lat, start_lng)) FILTER ({has_coordinates}) AS approx_locations,
            count(DISTINCT street) AS approx_streets
        FROM (SELECT *, year(start_time) AS year FROM accident_history)
        WHERE state IS NOT NULL AND year IS NOT NULL GROUP BY state, ROLLUP (year) ORDER BY ALL"""
    actual = sorted(sketches.distinct_locations_approx(spark, data_dir).collect())
    for row, exact in zip(actual, run_sql(sql, data_dir), strict=True):
        assert row[:3] == tuple(exact.values())[:3]
        for column in ("approx_locations", "approx_streets"):
            assert abs(row[column] - exact[column]) <= 0.1 * exact[column]
