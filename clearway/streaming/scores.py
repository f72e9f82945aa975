"""Streaming jobs that pair logged model scores and track running accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, isnotnull, lit, when

from clearway.functions.times import (
    DAY,
    HOUR,
    epoch_seconds,
    month_start,
    seconds_between,
)
from clearway.operators.history import id_range
from clearway.operators.joins import salted_join
from clearway.operators.keys import deduplicate_stream
from clearway.operators.metrics import (
    LABEL_COLUMNS,
    select_accident_labels,
    join_scores_to_labels,
)
from clearway.operators.sizing import broadcast_if_small
from clearway.sources.buckets import DailyLog, bucket_of, collect_bucket_ids
from clearway.sources.folders import create_scratch_folder
from clearway.sources.sinks import AppendTable, MergeTable, sum_by
from clearway.sources.tables import cached, read_table, stream_table
from clearway.streaming.job import StreamJob

PAIRING_WINDOW_SECONDS = HOUR
PAIRING_KEYS = ("accident_id", "model_version")
SCORE_ID_COLUMNS = ("severity_score_id", "duration_score_id")


class ScorePairingJob(StreamJob):
    """Joins severity and duration scores on accident and model version within a one-hour window.

    Matching scores may arrive arbitrarily far apart, so a stream-stream join would need unbounded
    state and would send all rows for a hot accident ID to one task. Instead, entries are stored in
    a table partitioned by day, and each batch runs a salted join against only the days that can match.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.entries = DailyLog(spark, self.path("score_entries"))
        self.pairs = AppendTable(spark, self.path("score_pairs"))

    def prepare(self, source: DataFrame) -> DataFrame:
        valid_scores = source.filter(
            col("model_name").isin(*LABEL_COLUMNS) & isnotnull("prediction")
        )
        return deduplicate_stream(valid_scores.drop("probability"), "score_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        metadata_columns = {
            "arrived_in": lit(batch_id).cast("long"),
            "day": _day_number(0),
        }
        new_entries = self.entries.append_days(
            batch.withColumns(metadata_columns), batch_id
        )
        candidates = self.entries_near(new_entries)
        prior_entries = candidates.filter(col("arrived_in") < batch_id)
        self.pairs.write(
            _join_score_pairs(new_entries, candidates).unionByName(
                _join_score_pairs(prior_entries, new_entries)
            ),
            batch_id,
        )

    def entries_near(self, entries: DataFrame) -> DataFrame:
        """Read the day partitions that overlap the pairing windows of the given stored entries."""
        boundary_days = array(
            _day_number(-PAIRING_WINDOW_SECONDS), _day_number(PAIRING_WINDOW_SECONDS)
        )
        days = entries.select(explode(boundary_days)).distinct().collect()
        return self.entries.read_days([day for (day,) in days])

    def result(self) -> DataFrame:
        """Return all matched pairs and any entries that are still unmatched."""
        pairs = self.pairs.read()
        matched_ids = pairs.select(
            explode(array(*SCORE_ID_COLUMNS)).alias("score_id")
        ).distinct()
        unmatched = self.entries.read().join(matched_ids, "score_id", "anti")
        pair_columns = {
            alias: when(col("model_name") == model_name, col(source_column))
            for model_name in LABEL_COLUMNS
            for source_column, alias in _pair_column_aliases(model_name).items()
        }
        return pairs.unionByName(
            unmatched.withColumns(pair_columns).select(pairs.columns)
        )


def _day_number(offset_seconds: int) -> Column:
    return floor((epoch_seconds(col("scored_at")) + offset_seconds) / DAY)


def _pair_column_aliases(model_name: str) -> dict[str, str]:
    """Map a model's score columns to their names in the paired output."""
    return {
        "score_id": f"{model_name}_score_id",
        "prediction": LABEL_COLUMNS[model_name],
    }


def _join_score_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join severity entries from ``left`` to duration entries from ``right``.

    The join key includes a time bucket, so each entry is only compared with those close in time.
    Buckets are twice the width of the pairing window, so an entry's matches fall within two buckets.
    """

    def prepare_join_side(
        entries: DataFrame, model_name: str, *offsets: int
    ) -> DataFrame:
        scored_at_seconds = epoch_seconds(col("scored_at"))
        time_buckets = array(
            *(
                floor((scored_at_seconds + offset) / (2 * PAIRING_WINDOW_SECONDS))
                for offset in offsets
            )
        )
        model_entries = entries.filter(col("model_name") == model_name).withColumn(
            "slot", explode(time_buckets)
        )
        return model_entries.withColumnsRenamed(
            {**_pair_column_aliases(model_name), "scored_at": f"{model_name}_at"}
        )

    severities = prepare_join_side(left, "severity", 0)
    durations = prepare_join_side(
        right, "duration", -PAIRING_WINDOW_SECONDS, PAIRING_WINDOW_SECONDS
    )
    gap_seconds = F.abs(seconds_between(col("severity_at"), col("duration_at")))
    pairs = salted_join(
        severities, durations, [*PAIRING_KEYS, "slot"], "severity_score_id"
    )
    return pairs.filter(gap_seconds <= PAIRING_WINDOW_SECONDS).select(
        *PAIRING_KEYS, *SCORE_ID_COLUMNS, *LABEL_COLUMNS.values()
    )


class RunningAccuracyJob(StreamJob):
    """Counts total and correct predictions by model and scoring month.

    Historical labels are written once, partitioned by ID bucket, so each batch can prune partitions.
    """

    def __init__(
        self, spark: SparkSession, history: DataFrame, output_dir: str | None = None
    ):
        super().__init__(spark, output_dir)
        labels = select_accident_labels(history).withColumn(
            "bucket", bucket_of(id_range())
        )
        path = f"{create_scratch_folder(spark)}/labels"
        labels.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        self.labels = spark.read.schema(labels.schema).parquet(path)
        self.table = MergeTable(
            spark, self.path("accuracy"), sum_by("model_name", "month_start")
        )

    def prepare(self, source: DataFrame) -> DataFrame:
        month = month_start(col("scored_at")).alias("month_start")
        valid_scores = source.filter(isnotnull("prediction"))
        scores = valid_scores.select(
            "score_id", "accident_id", "model_name", month, "prediction"
        )
        return deduplicate_stream(scores, "score_id").drop("score_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # Pre-aggregating reduces join skew from hot accident IDs and gives the batch a known
        # size. Small batches are broadcast to avoid shuffling the labels.
        with cached(batch.groupBy(batch.columns).count()) as score_counts:
            bucket_filter = col("bucket").isin(
                collect_bucket_ids(score_counts, bucket_of(id_range()))
            )
            is_correct = (col("prediction") == col("label")).cast("int")
            accuracy_counts = join_scores_to_labels(
                broadcast_if_small(score_counts), self.labels.filter(bucket_filter)
            ).select(
                "model_name",
                "month_start",
                col("count").alias("n_cases"),
                (col("count") * is_correct).alias("n_correct"),
            )
            self.table.upsert(accuracy_counts, batch_id)

    def result(self) -> DataFrame:
        cumulative_window = Window.partitionBy("model_name").orderBy("month_start")
        accuracy = F.sum("n_correct").over(cumulative_window) / F.sum("n_cases").over(
            cumulative_window
        )
        return self.table.read().withColumn("running_accuracy", accuracy)


def stream_join_model_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Full outer join the severity and duration score streams, keeping unmatched entries."""
    scores = stream_table(spark, data_dir, "score_log")
    return ScorePairingJob(spark, output_dir).catch_up(scores).result()


def stream_running_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's cumulative accuracy by month from the score stream."""
    job = RunningAccuracyJob(
        spark, read_table(spark, data_dir, "accident_history"), output_dir
    )
    return job.catch_up(stream_table(spark, data_dir, "score_log")).result()
