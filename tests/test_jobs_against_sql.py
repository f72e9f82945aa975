"""Test each deterministic job against its reference SQL on sample, edge-case and empty tables."""

import pytest

from clearway.plans import (
    enrichment,
    enrichment_sql,
    evaluation,
    evaluation_sql,
    hotspots,
    hotspots_sql,
    loading,
    loading_sql,
    monitoring,
    monitoring_sql,
    outcomes,
    outcomes_sql,
    patterns,
    patterns_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
    topic,
    topic_sql,
)
from clearway.streaming import (
    activity,
    activity_sql,
    consumer,
    consumer_sql,
    ingest,
    ingest_sql,
    reports,
    reports_sql,
    scores,
    scores_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    loading.ingest_history_csv: loading_sql.LOADED_ACCIDENTS,
    loading.merge_csv_into_history: loading_sql.MERGED_HISTORY,
    loading.audit_csv_load: loading_sql.LINE_COUNTS_BY_FILE,
    loading.infer_csv_column_types: loading_sql.INFERRED_TYPES,
    profiling.profile_history: profiling_sql.COLUMN_PROFILES,
    profiling.category_frequencies: profiling_sql.CATEGORY_COVERAGE,
    profiling.duration_percentiles: profiling_sql.DURATION_PERCENTILES,
    profiling.cleaning_losses: profiling_sql.DROPPED_ROWS_BY_STATE,
    preparation.derive_history_features: preparation_sql.HISTORY_FEATURES,
    preparation.label_durations: preparation_sql.DURATION_LABELS,
    preparation.fit_category_vocabulary: preparation_sql.HISTORY_VOCABULARY,
    preparation.apply_vocabulary_to_reports: preparation_sql.REPORTS_IN_HISTORY_VOCABULARY,
    preparation.collapse_rare_in_batch: preparation_sql.REPORTS_IN_OWN_VOCABULARY,
    preparation.build_training_table: preparation_sql.TRAINING_TABLE,
    preparation.index_categories: preparation_sql.CATEGORY_INDEXES,
    scoring.prepare_serving_features: scoring_sql.SERVING_FEATURES,
    scoring.unscorable_reports: scoring_sql.REJECTED_REPORTS,
    scoring.assemble_report_vectors: scoring_sql.REPORT_VECTORS,
    scoring.score_reports: scoring_sql.REPORT_SCORES,
    scoring.explain_severity_predictions: scoring_sql.SEVERITY_EXPLANATIONS,
    scoring.backtest_saved_forests: scoring_sql.BACKTEST_BY_YEAR,
    evaluation.classification_metrics: evaluation_sql.METRICS_BY_VERSION,
    evaluation.confusion_matrix: evaluation_sql.CONFUSION_CELLS,
    evaluation.accuracy_by_segment: evaluation_sql.SEGMENT_ACCURACY,
    evaluation.probability_calibration: evaluation_sql.CALIBRATION_BINS,
    evaluation.class_ranking_quality: evaluation_sql.AUC_BY_CLASS,
    evaluation.compare_model_versions: evaluation_sql.VERSIONS_HEAD_TO_HEAD,
    monitoring.train_serve_skew: monitoring_sql.SKEW_BY_INPUT,
    monitoring.skew_effect_on_predictions: monitoring_sql.SERVED_AND_ALIGNED_CLASSES,
    monitoring.unseen_category_rates: monitoring_sql.UNSEEN_VALUES_BY_DAY,
    monitoring.measurement_drift: monitoring_sql.STABILITY_BY_BIN,
    enrichment.enrich_hour_band: enrichment_sql.HOUR_CONDITIONS,
    enrichment.enrich_street_traffic: enrichment_sql.STREET_TRAFFIC,
    enrichment.weather_hazard_flags: enrichment_sql.WEATHER_HAZARDS,
    enrichment.enrich_city: enrichment_sql.CITY_CHECKS,
    enrichment.check_temperature_plausibility: enrichment_sql.TEMPERATURE_VERDICTS,
    enrichment.categorize_weather: enrichment_sql.WEATHER_CATEGORIES,
    enrichment.locate_city_by_coordinates: enrichment_sql.LOCATED_CITIES,
    outcomes.pair_model_scores: outcomes_sql.LATEST_SCORES,
    outcomes.expected_clearance_time: outcomes_sql.CLEARANCE_TIMES,
    outcomes.published_prediction_outcomes: outcomes_sql.MESSAGE_OUTCOMES,
    patterns.weekly_risk_grid: patterns_sql.WEEKLY_GRID,
    patterns.weather_and_street_impact: patterns_sql.IMPACT_BY_WEATHER_AND_STREET,
    patterns.road_feature_impact: patterns_sql.RISK_BY_ROAD_FLAG,
    patterns.top_streets_per_city: patterns_sql.TOP_STREETS,
    patterns.monthly_state_trend: patterns_sql.STATE_MONTHS,
    patterns.peak_open_accidents: patterns_sql.CITY_PEAKS,
    hotspots.hotspot_cells: hotspots_sql.RANKED_CELLS,
    hotspots.hotspot_regions: hotspots_sql.DENSE_REGIONS,
    hotspots.link_secondary_accidents: hotspots_sql.ACCIDENT_CHAINS,
    topic.compact_message_topic: topic_sql.COMPACTED_TOPIC,
    topic.dead_letter_messages: topic_sql.DEAD_LETTERS,
    topic.message_delivery_audit: topic_sql.DELIVERY_BY_DAY,
    topic.upsert_map_markers: topic_sql.MERGED_MARKERS,
    topic.marker_popups: topic_sql.CURRENT_POPUPS,
    topic.cluster_map_markers: topic_sql.MARKERS_BY_TILE,
    topic.marker_severity_history: topic_sql.SEVERITY_RUNS,
    ingest.stream_ingest_csv_exports: ingest_sql.LOADED_ROWS_BY_MONTH,
    consumer.stream_parse_messages: consumer_sql.FLAT_MESSAGES,
    consumer.stream_map_markers: consumer_sql.CURRENT_MARKERS,
    consumer.stream_recent_log: consumer_sql.LATEST_LOG_ENTRIES,
    consumer.run_consumer_service: consumer_sql.MESSAGE_LEDGER,
    activity.stream_hourly_city_counts: activity_sql.COUNTS_BY_HOUR_AND_CITY,
    activity.stream_location_episodes: activity_sql.EPISODES,
    activity.stream_active_markers: activity_sql.MARKERS_OF_LAST_DAY,
    reports.stream_report_quality: reports_sql.QUALITY_BY_HOUR,
    reports.stream_vocabulary_refresh: reports_sql.TOP_LIVE_VALUES,
    scores.stream_join_model_scores: scores_sql.PAIRED_SCORES,
    scores.stream_running_accuracy: scores_sql.ACCURACY_BY_MONTH,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(spark, request, tables, job):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)
