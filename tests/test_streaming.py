"""Test that streaming results are unaffected by out-of-order data, restarts and crashes."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from clearway.models.fitted import Trainer
from clearway.models.tabular import load_table_forests
from clearway.plans import loading_sql, monitoring_sql, scoring_sql, topic, topic_sql
from clearway.sources.exports import stream_export_text, unpack_archive
from clearway.sources.folders import NumberedParts
from clearway.sources.foreign import stream_json_reports
from clearway.sources.tables import read_table, stream_table
from clearway.sources.topics import FolderTopic
from clearway.streaming import (
    activity,
    consumer,
    consumer_sql,
    ingest,
    reports,
    scorer,
    scores,
    system,
)
from tests import odd_tables
from tests.expected_messages import assert_one_message_per_report
from tests.support import (
    assert_matches_sql,
    index_by_key,
    collect_rows,
    run_sql,
    settings,
)
from tests.test_jobs_against_sql import REFERENCE_SQL_BY_JOB

SOURCE_TABLE_BY_JOB = {
    consumer.stream_parse_messages: "topic_messages",
    activity.stream_hourly_city_counts: "topic_messages",
    activity.stream_location_episodes: "topic_messages",
    activity.stream_active_markers: "topic_messages",
    reports.stream_report_quality: "live_reports",
    reports.stream_vocabulary_refresh: "live_reports",
    scores.stream_join_model_scores: "score_log",
    scores.stream_running_accuracy: "score_log",
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def crash_after_write(monkeypatch):
    """Return a function that injects one failure after N writes, before the checkpoint commit."""
    original_commit = NumberedParts.commit

    def inject_failure(n_writes: int = 1):
        countdown = iter(range(n_writes - 1, -1, -1))

        def commit_then_crash(parts, *args):
            part_no = original_commit(parts, *args)
            if next(countdown, None) == 0:
                raise OSError("crash made up for the test")
            return part_no

        monkeypatch.setattr(NumberedParts, "commit", commit_then_crash)

    return inject_failure


def write_micro_batches(data_dir, source_table: str):
    """Write the edge-case tables, yielding after each of three random parts of the source table."""
    tables = odd_tables.generate_tables()
    rows = tables.pop(source_table)
    odd_tables.write(data_dir, tables)
    random.Random(1).shuffle(rows)
    for part_no in range(3):
        odd_tables.append_part_file(data_dir, source_table, rows[part_no::3])
        yield part_no


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_job_tolerates_out_of_order_data_restarts_and_crash(
    spark, tmp_path, crash_after_write, job
):
    data_dir = str(tmp_path)
    output_dir = f"{tmp_path}/output"
    for part_no in write_micro_batches(data_dir, SOURCE_TABLE_BY_JOB[job]):
        if part_no == 1:
            crash_after_write()
            with pytest.raises(StreamingQueryException, match="made up"):
                job(spark, data_dir, output_dir)
        else:
            result_df = job(spark, data_dir, output_dir)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], data_dir)


def test_consumer_recovers_automatically_with_all_tables_consistent(
    spark, tmp_path, crash_after_write
):
    data_dir = str(tmp_path)
    for part_no in write_micro_batches(data_dir, "topic_messages"):
        service = consumer.ConsumerService(spark, f"{tmp_path}/output")
        if part_no == 1:
            crash_after_write(3)
        service.run_forever(stream_table(spark, data_dir, "topic_messages"), every=None)
    assert_matches_sql(service.result(), consumer_sql.MESSAGE_LEDGER, data_dir)
    assert_matches_sql(service.map.result(), consumer_sql.CURRENT_MARKERS, data_dir)
    assert_matches_sql(service.log.result(), consumer_sql.LATEST_LOG_ENTRIES, data_dir)
    assert_matches_sql(service.dead_letters.read(), topic_sql.DEAD_LETTERS, data_dir)


def test_scorer_publishes_each_message_exactly_once(spark, tmp_path, crash_after_write):
    data_dir = str(tmp_path)
    for part_no in write_micro_batches(data_dir, "live_reports"):
        service = scorer.ScoringService(
            spark, load_table_forests(spark, data_dir), data_dir
        )
        if part_no == 1:
            crash_after_write(2)
        service.run_forever(stream_table(spark, data_dir, "live_reports"), every=None)
    assert_one_message_per_report(collect_rows(service.topic.read()), data_dir)
    assert_matches_sql(service.rejects.read(), scoring_sql.REJECTED_REPORTS, data_dir)


def test_scorer_with_new_checkpoint_is_not_treated_as_replay(spark, odd_dir, tmp_path):
    models = load_table_forests(spark, odd_dir)
    topic = FolderTopic(spark, str(tmp_path))
    for _ in range(2):
        service = scorer.ScoringService(spark, models, topic=topic)
        service.catch_up(stream_table(spark, odd_dir, "live_reports"))
    assert set(Counter(row.event_id for row in topic.read().collect()).values()) == {2}


def test_aligned_scorer_uses_same_features_as_training(spark, odd_dir):
    service = scorer.ScoringService(
        spark, load_table_forests(spark, odd_dir), aligned=True
    )
    published = (
        service.catch_up(stream_table(spark, odd_dir, "live_reports"))
        .topic.read()
        .collect()
    )
    expected = Counter()
    for row in run_sql(monitoring_sql.SERVED_AND_ALIGNED_CLASSES, odd_dir):
        if row["model_name"] == "severity":
            expected[row["aligned_class"]] += row["n_reports"]
    assert Counter(json.loads(row.payload)["severity"] for row in published) == expected


def test_scoring_service_accounts_for_every_report(spark, odd_dir, empty_dir):
    actual = index_by_key(
        collect_rows(scorer.stream_scoring_service(spark, odd_dir)), "event_id"
    )
    for rejected_row in run_sql(scoring_sql.REJECTED_REPORTS, odd_dir):
        assert list(actual.pop(rejected_row["event_id"]).values())[1:] == [
            "rejected",
            *[None] * 6,
        ]
    assert_one_message_per_report(list(actual.values()), odd_dir)
    for row in actual.values():
        message = json.loads(row["payload"])
        flattened = {
            **message,
            **message["location"],
            **message["details"],
            "status": "sent",
        }
        assert all(
            row[name] == flattened[name]
            for name in row.keys() - {"event_id", "payload"}
        )
    assert scorer.stream_scoring_service(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [consumer.run_consumer_service, ingest.stream_ingest_csv_exports],
    ids=lambda job: job.__name__,
)
def test_replay_into_same_output_dir_is_idempotent(spark, odd_dir, tmp_path, job):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, odd_dir, str(tmp_path)), REFERENCE_SQL_BY_JOB[job], odd_dir
    )


def test_marker_falls_back_to_earlier_offset_when_latest_expires(spark, tmp_path):
    def process_messages(*messages):
        rows = [
            {
                "msg_offset": offset,
                "sent_at": datetime(2024, 1, 1) + timedelta(hours=hour),
                "payload": json.dumps(
                    {"severity": severity, "location": {"lat": lat, "lng": 0}}
                ),
            }
            for offset, hour, lat, severity in messages
        ]
        odd_tables.append_part_file(tmp_path, "topic_messages", rows)
        job = activity.ActiveMarkersJob(spark, f"{tmp_path}/output")
        job.catch_up(stream_table(spark, str(tmp_path), "topic_messages"))
        return (
            dict(job.result().select("lat", "colour").collect()),
            job.state.read().count(),
        )

    assert process_messages((0, 5, 1, 2), (1, 10, 1, 1), (2, 0, 1, 4)) == (
        {1: "#dc2626"},
        2,
    )
    assert process_messages((3, 24, 2, 0)) == ({1: "#22c55e", 2: "#9ca3af"}, 2)
    assert process_messages((4, 34, 2, 0), (5, 10, 3, 4)) == ({2: "#9ca3af"}, 1)


def test_scores_exactly_one_hour_apart_join_across_batches(spark, tmp_path):
    noon = datetime(2024, 1, 1, 12, 0, 0, 900)
    hour = timedelta(hours=1)
    tick = timedelta.resolution
    batches = {
        "duration": {
            1: noon - hour - tick,
            2: noon - hour,
            3: noon + hour,
            4: noon + hour + tick,
        },
        "severity": {5: noon},
    }
    for model_name, timestamps in batches.items():
        base_row = {
            "accident_id": 1,
            "model_name": model_name,
            "model_version": 1,
            "prediction": 2,
        }
        rows = [
            {**base_row, "score_id": key, "scored_at": ts}
            for key, ts in timestamps.items()
        ]
        odd_tables.append_part_file(tmp_path, "score_log", rows)
        result_df = scores.stream_join_model_scores(
            spark, str(tmp_path), f"{tmp_path}/output"
        )
    actual = Counter(map(tuple, result_df.select(*scores.SCORE_ID_COLUMNS).collect()))
    assert actual == Counter([(None, 1), (5, 2), (5, 3), (None, 4)])


def test_end_to_end_map_shows_latest_message_per_location(
    spark, learnable_dir, tmp_path
):
    markers = system.retrain_and_serve_map(
        spark, learnable_dir, str(tmp_path)
    ).collect()
    sql = f"""SELECT DISTINCT event_id, start_lat, start_lng
        FROM live_reports ANTI JOIN ({scoring_sql.REJECTED_REPORTS}) USING (event_id)"""
    counts = Counter(
        (row["start_lat"], row["start_lng"]) for row in run_sql(sql, learnable_dir)
    )
    expected = {}
    for row in (
        FolderTopic(spark, f"{tmp_path}/scorer/topic")
        .read()
        .sort("msg_offset")
        .collect()
    ):
        message = json.loads(row.payload)
        location = (message["location"]["lat"], message["location"]["lng"])
        radius = [6, 8, 10, 12, 16][message["details"]["duration_class"]]
        expected[location] = (
            counts[location],
            radius,
            {2: "#facc15", 4: "#dc2626"}[message["severity"]],
        )
    assert {row[:2]: row[2:] for row in markers} == expected
    assert len(markers) == len(counts) and len({row.colour for row in markers}) == 2


def test_hot_swap_to_retrained_models_loses_no_reports(
    spark, learnable_dir, tmp_path, monkeypatch
):
    reports = odd_tables.generate_learnable_tables()["live_reports"]
    fit_both = Trainer.fit_both
    odd_tables.append_part_file(tmp_path, "live_reports", reports[::3])
    stream_df = stream_table(spark, str(tmp_path), "live_reports")
    with system.scoring_in_background(learnable_dir, stream_df) as (service, query):

        def fit_while_reports_arrive(trainer):
            odd_tables.append_part_file(tmp_path, "live_reports", reports[1::3])
            models = fit_both(trainer)
            query.processAllAvailable()
            return models

        monkeypatch.setattr(Trainer, "fit_both", fit_while_reports_arrive)
        system.retrain(spark, learnable_dir, service.model_store)
        odd_tables.append_part_file(tmp_path, "live_reports", reports[2::3])
    actual = index_by_key(collect_rows(service.versions_used()), "event_id")
    assert {actual[row["event_id"]]["severity_version"] for row in reports[1::3]} <= {
        0,
        None,
    }
    assert all(
        row["severity_version"] == row["duration_version"] for row in actual.values()
    )
    inputs = index_by_key(
        run_sql("SELECT DISTINCT * FROM live_reports", learnable_dir), "event_id"
    )
    old_scores = index_by_key(
        run_sql(scoring_sql.REPORT_SCORES, learnable_dir), "event_id"
    )
    assert actual.keys() == inputs.keys()
    v0_ids, v1_ids = (
        [key for key, row in actual.items() if row["severity_version"] == version]
        for version in (0, 1)
    )
    assert v0_ids and v1_ids and sorted(v0_ids + v1_ids) == sorted(old_scores)
    assert all(actual[key]["severity"] == old_scores[key]["severity"] for key in v0_ids)
    is_correct = [
        (actual[k]["severity"] == 2) == (inputs[k]["visibility_mi"] > 5) for k in v1_ids
    ]
    assert sum(is_correct) > 0.9 * len(v1_ids)


def test_in_place_model_swap_scores_every_report(spark, learnable_dir):
    result_df = system.stream_swap_retrained_models(spark, learnable_dir)
    assert result_df.count() == len(
        run_sql("SELECT DISTINCT event_id FROM live_reports", learnable_dir)
    )


def test_scorer_accepts_reports_without_ids_and_rejects_malformed_json(
    spark, odd_dir, tmp_path
):
    weather_fields = (
        "Temperature(F)",
        "Humidity(%)",
        "Pressure(in)",
        "Visibility(mi)",
        "Wind_Speed(mph)",
    )
    report = {
        "Start_Time": "2025-01-02 03:04:05",
        "Start_Lat": 30,
        "Start_Lng": -90,
        "City": "Ashby",
    }
    # These malformed lines are synthetic test data.
    malformed_lines = ['{"Start_Lat": 3', "no JSON"]
    lines = [
        json.dumps(report | dict.fromkeys(weather_fields, 9.5))
    ] * 10 + malformed_lines
    (tmp_path / "reports.json").write_text("\n".join(lines))
    service = scorer.ScoringService(spark, load_table_forests(spark, odd_dir))
    actual = (
        service.catch_up(stream_json_reports(spark, str(tmp_path))).result().collect()
    )
    outcomes = Counter((row.status, row.city, row.temperature) for row in actual)
    assert outcomes == {("sent", "Ashby", 9.5): 10, ("rejected", None, None): 2}
    assert {row.raw_text for row in service.rejects.read().collect()} == set(
        malformed_lines
    )


def test_scorer_can_publish_in_arrival_order(spark, odd_dir):
    service = scorer.ScoringService(
        spark, load_table_forests(spark, odd_dir), in_order=True
    )
    published_df = service.catch_up(
        stream_table(spark, odd_dir, "live_reports")
    ).topic.read()
    arrivals_df = (
        read_table(spark, odd_dir, "live_reports")
        .select("event_id", "received_at")
        .distinct()
    )
    offsets_df = (
        published_df.join(arrivals_df, "event_id")
        .sort("received_at", "event_id")
        .select("msg_offset")
    )
    assert [offset for (offset,) in offsets_df.collect()] == list(
        range(published_df.count())
    )


def test_stream_retries_connection_errors_but_fails_on_persistent_errors(
    spark, odd_dir, monkeypatch
):
    errors = [ConnectionRefusedError()] * 3 + [
        ValueError("fault made up for the test")
    ] * 2

    def raise_next_error(*_):
        raise errors.pop(0)

    monkeypatch.setattr(consumer.MessageArchive, "store", raise_next_error)
    monkeypatch.setattr("clearway.streaming.job.FIRST_RETRY_SECONDS", 0)
    stream_df = stream_table(spark, odd_dir, "topic_messages")
    with pytest.raises(StreamingQueryException, match="made up"):
        consumer.MessageArchive(spark).run_forever(
            stream_df, every=None, max_failures=2
        )
    assert not errors


def test_late_score_lookup_reads_only_relevant_date_partitions(spark, tmp_path):
    base_row = {
        "accident_id": 1,
        "model_name": "severity",
        "model_version": 1,
        "prediction": 2,
    }
    timestamps = [
        datetime(2024, month, day, 12) for month in range(1, 13) for day in (10, 12)
    ]
    rows = [
        {**base_row, "score_id": i, "scored_at": ts} for i, ts in enumerate(timestamps)
    ]
    odd_tables.append_part_file(tmp_path, "score_log", rows)
    job = scores.ScorePairingJob(spark).catch_up(
        stream_table(spark, str(tmp_path), "score_log")
    )
    candidates_df = job.entries_near(job.entries.read().filter("score_id IN (0, 23)"))
    assert sorted(row.score_id for row in candidates_df.collect()) == [0, 23]
    assert len({path.rpartition("/")[0] for path in candidates_df.inputFiles()}) == 2


def test_export_merge_is_order_independent_and_recovers_from_crash(
    spark, sample_dir, tmp_path, crash_after_write
):
    archive_df = read_table(spark, sample_dir, "accident_csv_lines")
    files = sorted(
        name for (name,) in archive_df.select("file_name").distinct().collect()
    )
    seed_df = read_table(spark, sample_dir, "accident_history")
    crash_after_write(2)
    for batch_no, batch_files in enumerate(
        [files[len(files) // 2 :], files[: len(files) // 2], files[:1]]
    ):
        unpack_archive(
            archive_df.filter(col("file_name").isin(batch_files)),
            f"{tmp_path}/csv/{batch_no}",
        )
        merger = ingest.ExportMerger(spark, f"{tmp_path}/tables", seed_df)
        merger.run_forever(stream_export_text(spark, f"{tmp_path}/csv"), every=None)
    assert_matches_sql(merger.result(), loading_sql.MERGED_HISTORY, sample_dir)


def test_retraining_uses_full_refreshed_history(spark, tmp_path):
    tables = odd_tables.generate_learnable_tables()
    tables["accident_history"] = tables["accident_history"][1000:]
    tables["accident_csv_lines"] = tables["accident_csv_lines"][:1500]
    actual = system.refresh_history_and_retrain(
        spark, odd_tables.write(tmp_path, tables)
    ).collect()
    assert {row.merge_action for row in actual} == {"inserted", "replaced", "kept"}
    assert len({row.accident_id for row in actual}) == len(actual)
    assert sum(row.predicted_severity == row.severity for row in actual) > 0.8 * len(
        actual
    )
    assert sum(
        row.predicted_duration == row.duration_class for row in actual
    ) > 0.8 * len(actual)


def test_topic_compaction_preserves_map_and_log(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path)
    topic.compact_message_topic(spark, sample_dir, output_dir)
    recompacted_df = topic.compact_message_topic(spark, output_dir, output_dir)
    assert_matches_sql(recompacted_df, topic_sql.COMPACTED_TOPIC, sample_dir)
    assert [path.name for path in tmp_path.glob("*/version=*")] == ["version=1"]
    assert_matches_sql(
        consumer.stream_recent_log(spark, output_dir),
        consumer_sql.LATEST_LOG_ENTRIES,
        sample_dir,
    )
    markers_df = consumer.stream_map_markers(spark, output_dir).drop("n_messages")
    sql = f"SELECT * EXCLUDE n_messages FROM ({consumer_sql.CURRENT_MARKERS})"
    assert_matches_sql(markers_df, sql, sample_dir)
