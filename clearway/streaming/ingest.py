"""Streaming ingestion of CSV exports from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from clearway.functions.severity import is_severe
from clearway.functions.times import month_start
from clearway.operators.csv_records import (
    filter_accepted_lines,
    validate_lines,
    rejected_lines,
    write_validated_lines,
)
from clearway.operators.history import (
    cumulative_merge_action,
    open_history_table,
    build_history_upserts,
)
from clearway.sources.exports import as_export_lines, stream_archive
from clearway.sources.schemas import ACCIDENT_SCHEMA
from clearway.sources.sinks import AppendTable
from clearway.sources.tables import read_table, stored
from clearway.streaming.job import StreamJob


class ExportLoader(StreamJob):
    """Appends each file from ``stream_export_text`` once to accident_history and quarantine."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.history = AppendTable(
            spark, self.path("accident_history"), ACCIDENT_SCHEMA
        )
        self.quarantine = AppendTable(spark, self.path("quarantine"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        write_validated_lines(
            validate_lines(as_export_lines(batch)),
            self.history,
            self.quarantine,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.history.read()

    def monthly_counts(self) -> DataFrame:
        """Count stored rows, distinct accident IDs and severe rows by start month."""
        by_month = self.result().groupBy(
            month_start(col("start_time")).alias("month_start")
        )
        return by_month.agg(
            count("*").alias("n_rows"),
            count_distinct("accident_id").alias("n_accident_ids"),
            count_if(is_severe()).alias("n_severe"),
        )


class ExportMerger(StreamJob):
    """Upserts files from ``stream_export_text`` into accident_history, initialized from ``seed``.

    For each accident, the export whose name sorts last takes precedence, regardless of arrival
    order. Rejected lines are appended to landed_quarantine.
    """

    checkpoint_name = "_merge_checkpoint"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None = None,
        seed: DataFrame | None = None,
    ):
        super().__init__(spark, output_dir)
        self.history = open_history_table(spark, self.output_dir, seed)
        self.quarantine = AppendTable(spark, self.path("landed_quarantine"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with stored(validate_lines(as_export_lines(batch))) as validated_df:
            self.quarantine.write(rejected_lines(validated_df), batch_id)
            upserts = build_history_upserts(
                filter_accepted_lines(validated_df), self.history
            )
            with stored(upserts.filter(~col("overtaken"))) as changes:
                self.history.upsert(changes)

    def result(self) -> DataFrame:
        action = cumulative_merge_action().alias("merge_action")
        return self.history.read().select(*ACCIDENT_SCHEMA.names, action)


def stream_ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream each archived export into the history table once and return monthly row counts."""
    loader = ExportLoader(spark, output_dir)
    archive = read_table(spark, data_dir, "accident_csv_lines")
    exports = stream_archive(archive, f"{loader.output_dir}/exports")
    return loader.catch_up(exports).monthly_counts()
