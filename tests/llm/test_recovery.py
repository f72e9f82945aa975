"""Test that operators return the same rows after losing shuffle output, as on executor failure."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

import corpus_pipeline
from clearway.llm import queries
from clearway.llm.revisits import resolve_revisits
from clearway.llm.warc import parse_records
from clearway.sources.tables import read_table
from tests.llm.test_revisits import response, revisit
from tests.support import assert_same_rows, collect_rows


@contextmanager
def losing_shuffle_output(spark, jobs_apart: int) -> Iterator[set[int]]:
    """Drop all shuffle output every `jobs_apart` jobs. Yield retried stage IDs, filled on exit."""
    spark_env = spark._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    started_stages = set()
    retried_stages = set()

    def drop_shuffle_output() -> None:
        next_job_id = 0
        while not stop_event.wait(0.01):
            started_stages.update(tracker.getActiveStageIds())
            job_id = max(tracker.getActiveJobsIds(), default=-1)
            if job_id >= next_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                next_job_id = job_id + jobs_apart

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield retried_stages
    finally:
        stop_event.set()
        thread.join()
    stages = filter(None, map(tracker.getStageInfo, started_stages))
    retried_stages.update(stage.stageId for stage in stages if stage.currentAttemptId)


def url_verdicts(spark, data_dir):
    return queries.url_verdicts(read_table(spark, data_dir, "pages"))


def resolved_revisits(spark, _):
    """Resolve synthetic captures of seven URLs, where every third capture is a full response."""
    captures = [
        ((revisit if i % 3 else response)(i, f"http://a.test/{i % 7}", i),)
        for i in range(600)
    ]
    return resolve_revisits(
        parse_records(spark.createDataFrame(captures, "record binary"))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.nearest_embeddings,
        queries.mixture_draws,
        queries.repeated_substrings,
        queries.personal_data_spans,
        queries.packed_pieces,
        queries.deduplicated_lines,
        url_verdicts,
        resolved_revisits,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_sample_dir, query
):
    expected = collect_rows(query(spark, small_sample_dir))
    # Infrequent drops may miss the output a short query still needs, so shorten the interval.
    for jobs_apart in (4, 3, 2, 1):
        with losing_shuffle_output(spark, jobs_apart) as retried_stages:
            assert_same_rows(collect_rows(query(spark, small_sample_dir)), expected)
        if retried_stages:
            return
    pytest.fail("No stage had to run again")
