"""Test that tables and topics stay consistent across crashes, replays and restarts."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, isnull, lit, nullif

from clearway.operators import joins
from clearway.sources import buckets, folders
from clearway.sources.buckets import KeyedTable
from clearway.sources.sinks import AppendTable, MergeTable, SnapshotTable, sum_by
from clearway.sources.tables import read_table, save_table
from clearway.sources.topics import FolderTopic, KafkaTopic, open_topic
from clearway.streaming.consumer import ConsumerService, stream_parse_messages


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def list_entry_names(directory: Path) -> list[str]:
    return sorted(entry.name for entry in directory.iterdir())


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert ids(table.read()) == [0, 1, 2]
    assert ids(table.replace(table.read().filter("id > 0"))) == [1, 2]


def test_retention_only_removes_versions_from_current_run(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/version=0")
    for _ in range(4):
        table = SnapshotTable(spark, str(tmp_path), kept_versions=2)
        table.replace(spark.range(1))
    assert list_entry_names(tmp_path) == ["version=0", "version=3", "version=4"]
    assert table.superseded() == {0: f"{tmp_path}/version=0"}


def test_versions_with_active_buckets_are_retained(spark, tmp_path):
    def make_df(n_keys, value):
        return spark.range(n_keys).withColumn("value", lit(value))

    table = KeyedTable(
        spark, str(tmp_path), make_df(0, 0).schema, ["id"], col("id"), kept_versions=1
    )
    for value, n_keys in enumerate([2, 1, 1, 0]):
        table.upsert(make_df(n_keys, value))
    assert sorted(table.read().collect()) == [(0, 2), (1, 0)]
    assert list_entry_names(tmp_path) == ["version=0", "version=2", "version=3"]


def count_shuffle_records(spark, job_group: str) -> int:
    """Return the total number of shuffle records written by a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def test_upsert_does_not_shuffle_unchanged_rows(spark, tmp_path):
    seed_df = spark.range(20_000).withColumn("value", lit(0))
    table = KeyedTable(
        spark, str(tmp_path), seed_df.schema, ["id"], col("id") % 3, seed_df
    )
    updates_df = seed_df.filter("id % 1000 = 0")
    table.upsert(updates_df)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "upsert")
    try:
        table.upsert(updates_df.withColumn("value", lit(1)))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 20 <= count_shuffle_records(spark, "upsert") < 200
    assert sorted(table.read().collect()) == [(i, i % 1000 == 0) for i in range(20_000)]


def test_upsert_is_correct_with_saturated_filter_and_limits_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    monkeypatch.setattr(buckets, "FILES_PER_BUCKET", 2)
    seed_df = spark.range(200).select(
        nullif("id", lit(0)).alias("id"), lit(-1).alias("value")
    )
    table = KeyedTable(
        spark, str(tmp_path), seed_df.schema, ["id"], isnull("value"), seed_df
    )
    for value in range(5):
        updates_df = seed_df.filter(col("id") % 8 == value)
        table.upsert(
            updates_df.select(col("id").cast("int"), lit(value).alias("value"))
        )
        assert len(table.read().inputFiles()) <= 2
    expected = [(None, -1), *((i, i % 8 if i % 8 < 5 else -1) for i in range(1, 200))]
    assert table.read().orderBy("id").collect() == expected


def test_mixing_table_layouts_is_rejected(spark, tmp_path):
    append_path, snapshot_path, plain_path = (
        f"{tmp_path}/{name}" for name in ("appended", "replaced", "plain")
    )
    AppendTable(spark, append_path).append(spark.range(1), 0)
    SnapshotTable(spark, snapshot_path).replace(spark.range(1))
    spark.range(1).write.parquet(plain_path)
    with pytest.raises(ValueError, match="A stream appends"):
        SnapshotTable(spark, append_path).replace(spark.range(2))
    for path in (snapshot_path, plain_path):
        with pytest.raises(ValueError, match="replaced as a whole"):
            AppendTable(spark, path).append(spark.range(2), 0)
    spark.range(1).write.parquet(f"{snapshot_path}/batch=0")
    with pytest.raises(ValueError, match="A stream appends"):
        SnapshotTable(spark, snapshot_path).read()


def test_single_file_table_saved_twice_reads_and_streams_without_duplicates(
    spark, odd_dir, tmp_path
):
    records_df = read_table(spark, odd_dir, "topic_messages")
    data_dir = str(tmp_path)
    pq.write_table(records_df.limit(5).toArrow(), tmp_path / "topic_messages.parquet")
    for _ in range(2):
        save_table(records_df, data_dir, "topic_messages")
    assert read_table(spark, data_dir, "topic_messages").count() == records_df.count()
    n_valid = stream_parse_messages(spark, odd_dir).count()
    assert stream_parse_messages(spark, data_dir).count() == n_valid
    assert pq.read_table(tmp_path / "topic_messages.parquet").num_rows == 5


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch_id, start in [(0, 0), (1, 2), (1, 2)]:
        AppendTable(spark, str(tmp_path)).append(
            spark.range(start, start + 2), batch_id
        )
    assert ids(AppendTable(spark, str(tmp_path)).read()) == [0, 1, 2, 3]


def test_append_is_rejected_after_checkpoint_loss(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for batch_id in range(2):
        table.append(spark.range(1), batch_id)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(spark.range(1), 0)


def test_compaction_counts_each_batch_exactly_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(MergeTable, "FAN_IN", 2)
    table = MergeTable(spark, str(tmp_path), sum_by("key"))
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7, 8]:
        table.upsert(spark.sql(f"SELECT 'a' AS key, {2**batch_id}L AS n"), batch_id)
        assert table.read().collect() == [("a", 2 ** (batch_id + 1) - 1)]
    assert "batch=0" not in list_entry_names(tmp_path)


def test_offsets_are_contiguous_across_batches_producers_and_restarts(spark, tmp_path):
    for producer, batch_id, start in [
        ("b", 0, 0),
        ("b", 1, 10),
        ("b", 1, 10),
        ("a", 0, 20),
    ]:
        messages_df = spark.range(start, start + 10, 1, 3).selectExpr(
            "'' key", "'' payload", "id"
        )
        FolderTopic(spark, str(tmp_path)).publish(messages_df, producer, batch_id)
    published = FolderTopic(spark, str(tmp_path)).read().orderBy("msg_offset").collect()
    assert [row.id for row in published] == list(range(30))
    assert [row.msg_offset for row in published] == list(range(30))


def test_messages_round_trip_through_kafka_connector_schema(spark):
    messages_df = spark.sql("SELECT '1,2' key, '\"Zoë\"' payload, 7 event_id")
    kafka_df = KafkaTopic.to_kafka_rows(messages_df, "scorer")
    assert kafka_df.first().headers == [("event_id", b"7"), ("message_id", b"scorer/7")]
    no_event_id_df = KafkaTopic.to_kafka_rows(messages_df.drop("event_id"), "scorer")
    assert no_event_id_df.first().headers == [("message_id", None)]
    consumed_df = kafka_df.selectExpr(
        "*", "5L offset", "2 partition", "timestamp_seconds(60) timestamp"
    )
    record = KafkaTopic.from_kafka_rows(consumed_df).first()
    assert record == (50_002, datetime(1970, 1, 1, 0, 1), '"Zoë"')


def test_messages_resent_after_crash_are_deduplicated(spark, tmp_path):
    landing_dir = str(tmp_path / "rows")
    output_dir = str(tmp_path / "consumer")
    payload = json.dumps({"severity": 2, "location": {"lat": 1, "lng": 2}})

    def publish_and_consume(producer, *entries):
        """Write (offset, event ID) pairs in the Kafka connector schema and restart the consumer."""
        messages_df = spark.createDataFrame(entries, "key string, event_id long")
        df = KafkaTopic.to_kafka_rows(
            messages_df.withColumn("payload", lit(payload)), producer
        )
        df = df.selectExpr(
            "*", "bigint(string(key)) offset", "0 partition", "now() timestamp"
        )
        df.write.parquet(landing_dir, mode="append")
        stream_df = KafkaTopic.from_kafka_rows(
            spark.readStream.schema(df.schema).parquet(landing_dir)
        )
        return ConsumerService(spark, output_dir).catch_up(stream_df)

    publish_and_consume(
        "scorer", ("2", 7), ("0", 7), ("1", 8), ("3", None), ("4", None)
    )
    publish_and_consume("scorer", ("5", 8), ("6", 9))
    service = publish_and_consume("another scorer", ("7", 7))
    offsets = [
        row.msg_offset // KafkaTopic.MAX_PARTITIONS
        for row in service.result().collect()
    ]
    assert sorted(offsets) == [0, 1, 3, 4, 6, 7]
    assert service.map.result().first().n_messages == 6


def test_open_topic_parses_folder_and_kafka_addresses(spark, tmp_path):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    options = open_topic(spark, "kafka://one:9092,two:9092/predictions").source_options(
        "map"
    )
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "predictions",
        "earliest",
    )
    assert options["includeHeaders"] == "true"
    with pytest.raises(ValueError, match="kafka://host:port/topic"):
        open_topic(spark, "kafka://one:9092")


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    assert Path(folders.create_scratch_folder(spark)).parent == tmp_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.create_scratch_folder(spark)
