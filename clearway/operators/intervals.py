"""Compute time interval overlaps without a self-join or shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from clearway.functions.times import DAY
from clearway.operators.joins import salt, get_shuffle_partitions
from clearway.sources.tables import materialize

# Skewed blocks are pre-aggregated to one delta per second, about 1.2 million rows for two weeks.
BLOCK_SECONDS = 14 * DAY
# A partition is skewed if its row count exceeds both this threshold and twice the mean.
PREAGGREGATION_THRESHOLD = 10_000


def summarize_overlaps(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    block_seconds: int = BLOCK_SECONDS,
) -> DataFrame:
    """Return n_intervals, peak_open, the earliest peak_second and covered_seconds per group.

    Intervals are half-open, ``[start, end)`` in seconds, and empty ones are ignored. A sweep line
    adds +1 at each start and -1 at each end, so the running sum is the number of open intervals.
    The sum is computed within time blocks, and only one summary row per block is shuffled for the
    group-level aggregation. The input is read once and eagerly materialized to a narrow scratch
    table.
    """
    block_keys = [*keys, "block"]
    events = materialize(
        _split_intervals_by_block(
            df.filter(end > start), keys, start, end, block_seconds
        )
    )
    deltas = _expand_to_deltas(_repartition_by_block(events, block_keys), block_keys)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = _summarize_blocks(deltas, block_keys).withColumn(
        "open_before", zeroifnull(F.sum("change").over(preceding_window))
    )
    max_open, min_open = (
        col("open_before") + col(name) for name in ("highest", "lowest")
    )
    return blocks.groupBy(*keys).agg(
        F.sum("n_starts").alias("n_intervals"),
        F.max(max_open).alias("peak_open"),
        F.min(struct(-max_open, "highest_at"))["highest_at"].alias("peak_second"),
        F.sum(when(min_open == 0, col("returns_less_leaves"))).alias("covered_seconds"),
    )


def _split_intervals_by_block(
    df: DataFrame, keys: Sequence[str], start: Column, end: Column, block_seconds: int
) -> DataFrame:
    """Convert intervals to events, each a ``change`` at a ``second`` within a ``block``.

    An interval within one block becomes a single row whose change is reversed after ``length``
    seconds. One that spans blocks becomes separate start and end rows with a null length.
    """
    within_block = floor(start / block_seconds) == floor(end / block_seconds)
    length = when(within_block, end - start).alias("length")
    is_start = col("end_no") == 0
    return (
        df.select(*keys, length, array(start, end).alias("ends"))
        .select(*keys, "length", posexplode("ends").alias("end_no", "second"))
        .filter(is_start | isnull("length"))
        .select(
            *keys,
            floor(col("second") / block_seconds).alias("block"),
            "second",
            "length",
            is_start.cast("int").alias("n_starts"),
            when(is_start, 1).otherwise(-1).alias("change"),
        )
    )


def _repartition_by_block(events: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Repartition events by block, pre-aggregating skewed partitions by second."""
    n_partitions = get_shuffle_partitions(events)
    bucket = salt(events, *block_keys)
    sizes = dict(events.groupBy(bucket).count().collect())
    threshold = max(PREAGGREGATION_THRESHOLD, 2 * sum(sizes.values()) / n_partitions)
    if skewed := [bucket_id for bucket_id, size in sizes.items() if size > threshold]:
        by_second = _expand_to_deltas(
            events.filter(bucket.isin(skewed)), block_keys
        ).groupBy(*block_keys, "second")
        aggregated = by_second.agg(
            F.sum("n_starts").alias("n_starts"), F.sum("change").alias("change")
        )
        events = events.filter(~bucket.isin(skewed)).unionByName(
            aggregated, allowMissingColumns=True
        )
    # An explicit partition count prevents coalescing, since most rows expand to two downstream.
    return events.repartition(n_partitions, *block_keys)


def _expand_to_deltas(events: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Emit each event's delta, plus a closing delta for events that have a length."""
    second, change = col("second"), col("change")
    opening = struct(second, "n_starts", change)
    closing = struct(
        (second + col("length")).alias("second"),
        lit(0).alias("n_starts"),
        (-change).alias("change"),
    )
    return events.select(*block_keys, inline(array(opening, closing))).filter(
        second.isNotNull()
    )


def _summarize_blocks(deltas: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Aggregate deltas to one row per block, with open counts relative to the block's start.

    Covered time is the sum of the timestamps where the open count drops to zero, minus those where
    it rises from zero. Within a block, this can only happen at the minimum count. Negative deltas
    sort first within each second so that intermediate counts cannot produce a false peak.
    """
    window = Window.partitionBy(*block_keys).orderBy("second", "change")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    second = col("second")
    level = col("level")
    lowest = col("lowest")
    extremes = {
        "lowest": least(F.min(level).over(full_window), lit(0)),
        "highest": F.max(level).over(full_window),
    }
    is_at_min = level == lowest
    was_at_min = level - col("change") == lowest
    return (
        deltas.withColumn("level", F.sum("change").over(running_window))
        .withColumns(extremes)
        .groupBy(*block_keys, *extremes)
        .agg(
            F.sum("n_starts").alias("n_starts"),
            F.sum("change").alias("change"),
            F.min(when(level == col("highest"), second)).alias("highest_at"),
            F.sum((is_at_min.cast("int") - was_at_min.cast("int")) * second).alias(
                "returns_less_leaves"
            ),
        )
    )
