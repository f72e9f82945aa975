"""Helpers for comparing results, ignoring row order and floating-point noise."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its rows."""
    return _run_sql_as_arrow(sql, data_dir).to_pylist()


def _run_sql_as_arrow(sql: str, data_dir: str):
    with duckdb.connect() as connection:
        for path in (
            path for path in Path(data_dir).glob("*.parquet") if path.stem in sql
        ):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(columns: str, *records: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def index_by_key(records: list[dict], key: str) -> dict:
    """Index rows by a key column, asserting that the key is unique."""
    rows_by_key = {row[key]: row for row in records}
    assert len(rows_by_key) == len(records)
    return rows_by_key


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = _run_sql_as_arrow(sql, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(collect_rows(actual_df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        differences = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _values_match(actual_row[name], value)
        }
        assert not differences, actual_row


def _sort_key(row: dict) -> list[str]:
    return [repr(_round_if_float(value)) for value in row.values()]


def _round_if_float(value):
    if isinstance(value, list):
        return [_round_if_float(element) for element in value]
    return round(value, 8) + 0.0 if isinstance(value, float) else value


def _values_match(one, other) -> bool:
    if isinstance(one, list) and isinstance(other, list):
        return len(one) == len(other) and all(map(_values_match, one, other))
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-12)
    return type(one) is type(other) and one == other
