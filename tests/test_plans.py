"""Test physical plan properties that results on small tables would not reveal."""

import re

import pytest

from clearway.operators import sizing
from clearway.plans import (
    enrichment,
    evaluation,
    hotspots,
    loading,
    outcomes,
    patterns,
    preparation,
    profiling,
    scoring,
    topic,
)
from clearway.sources.exports import archive_to_export_lines
from clearway.sources.tables import read_table
from clearway.streaming import reports
from tests.support import assert_matches_sql, settings
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@pytest.fixture
def no_automatic_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@parametrize_jobs(
    preparation.derive_history_features,
    preparation.label_durations,
    preparation.split_train_test,
    enrichment.enrich_city,
    enrichment.check_temperature_plausibility,
)
def test_row_level_jobs_do_not_shuffle(spark, odd_dir, job):
    assert not re.search(r"\bExchange", get_executed_plan(job(spark, odd_dir)))


@parametrize_jobs(
    patterns.peak_open_accidents,
    patterns.top_streets_per_city,
    patterns.weekly_risk_grid,
    patterns.monthly_state_trend,
    patterns.road_feature_impact,
    profiling.cleaning_losses,
    scoring.backtest_saved_forests,
)
def test_history_is_scanned_once_with_description_column_pruned(spark, odd_dir, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        plan = get_executed_plan(job(spark, odd_dir))
    assert plan.count("FileScan") == 1
    assert "description" not in plan


@parametrize_jobs(
    scoring.prepare_serving_features,
    evaluation.classification_metrics,
    patterns.top_streets_per_city,
)
def test_partial_window_group_limit_reduces_hot_keys_before_shuffle(
    spark, odd_dir, job
):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial",
        get_executed_plan(job(spark, odd_dir)),
    )


def test_filter_pushdown_does_not_duplicate_payload_parsing(spark, odd_dir):
    plan = get_executed_plan(topic.marker_popups(spark, odd_dir))
    assert plan.count("from_json(StructField(values") == 1


def test_filter_pushdown_does_not_duplicate_start_time_parsing(spark, odd_dir):
    assert (
        get_executed_plan(scoring.explain_severity_predictions(spark, odd_dir)).count(
            "RLIKE"
        )
        == 1
    )


def test_both_forests_share_one_arrow_eval_python_node(spark, odd_dir):
    plan = get_executed_plan(scoring.backtest_saved_forests(spark, odd_dir))
    assert re.findall(r"\w+EvalPython", plan) == ["ArrowEvalPython"]


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_large_archive_joins_lines_to_headers_without_shuffle(
    spark, odd_dir, monkeypatch
):
    archive_df = read_table(spark, odd_dir, "accident_csv_lines")
    monkeypatch.setattr(
        sizing, "BROADCAST_BYTES", sizing.estimate_input_bytes(archive_df) // 2
    )
    assert not re.search(
        r"\bExchange", get_executed_plan(archive_to_export_lines(archive_df))
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
@parametrize_jobs(
    enrichment.enrich_city,
    enrichment.categorize_weather,
    enrichment.locate_city_by_coordinates,
    hotspots.hotspot_regions,
    loading.audit_csv_load,
    outcomes.expected_clearance_time,
    reports.stream_report_quality,
)
def test_large_tables_fall_back_to_non_broadcast_joins(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    result_df = job(spark, odd_dir)
    assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], odd_dir)
