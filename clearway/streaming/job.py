"""Base class for streaming jobs: startup, checkpoint recovery and retries after failures."""

import logging
import re
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clearway.sources.folders import is_local_master, create_scratch_folder
from clearway.sources.sinks import SnapshotTable
from clearway.sources.tables import table_path

log = logging.getLogger(__name__)

POLL_INTERVAL = "2 seconds"
# Streams replace a table every few seconds, so retain more versions for active readers.
RETAINED_VERSIONS = 30
FIRST_RETRY_SECONDS = 1
MAX_BACKOFF_SECONDS = 60
# A batch is considered unrecoverable after this many non-transient failures without progress.
MAX_FAILURES = 5
_TRANSIENT_ERROR_PATTERN = re.compile(
    r"(Connect|Socket|Timeout|UnknownHost|NoRouteToHost|Network|Disconnect|Retriable|FetchFailed)"
    r"\w*(Exception|Error)|ExecutorLostFailure"
)

# These jobs never drop late rows, so state grows with the stream. Keep it on disk, off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several processes per file.
_LOCAL_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """A streaming job whose checkpoint and tables share one output directory.

    A job resumes from any checkpoint in that directory. Spark may replay the last batch after a
    crash, so ``store`` must write only to idempotent sinks.
    """

    checkpoint_name = "_checkpoint"

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_dir or create_scratch_folder(spark)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Overrides may use Spark's state store."""
        return source

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(
        self, source: DataFrame, every: str | None = POLL_INTERVAL
    ) -> StreamingQuery:
        """Start the query in the background. With ``every=None`` it stops once caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/{self.checkpoint_name}")
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        with _stream_defaults(self.spark):
            return writer.start()

    def catch_up(self, source: DataFrame) -> Self:
        """Process all available data, then stop."""
        self.start(source, every=None).awaitTermination()
        return self

    def run_forever(
        self,
        source: DataFrame,
        every: str | None = POLL_INTERVAL,
        max_failures: int = MAX_FAILURES,
    ) -> None:
        """Run until stopped, restarting from the checkpoint with exponential backoff on failure.

        Transient errors are retried indefinitely. Other errors are raised after ``max_failures``
        occurrences without a successful batch.
        """
        backoff_seconds = FIRST_RETRY_SECONDS
        n_failures = 0
        while True:
            query = self.start(source, every)
            try:
                query.awaitTermination()
                return
            except StreamingQueryException as exc:
                if query.lastProgress:
                    backoff_seconds, n_failures = FIRST_RETRY_SECONDS, 0
                n_failures += not _TRANSIENT_ERROR_PATTERN.search(str(exc))
                if n_failures >= max_failures:
                    raise
                log.exception(
                    "%s failed; resuming in %d s", type(self).__name__, backoff_seconds
                )
                time.sleep(backoff_seconds)
                backoff_seconds = min(2 * backoff_seconds, MAX_BACKOFF_SECONDS)

    def path(self, table_name: str) -> str:
        """Return the path of one of the job's output tables."""
        return table_path(self.output_dir, table_name)

    def snapshot_table(self, table_name: str) -> SnapshotTable:
        """Return an output table that is replaced in full by each batch."""
        return SnapshotTable(
            self.spark, self.path(table_name), kept_versions=RETAINED_VERSIONS
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs, which a query copies at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local_master(spark):
        defaults.update(_LOCAL_SETTINGS)
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
