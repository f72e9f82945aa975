"""Compute running aggregates over groups that are too large for one task.

A window processes each group in a single task. To avoid that, the sort order is first
range-partitioned into *blocks*. A block id is any value that is non-decreasing in that order, such
as the date of a timestamp. Each window then spans only one block of one group, or one summary row
per block.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    first,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

Measure = tuple[Callable[[str], Column], Column]

MAX_BLOCKS = 16_384
BLOCKS_PER_CORE = 8
SAMPLES_PER_BLOCK = 16


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    /,
    **measures: Measure,
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, within each group of ``keys``.

    A measure pairs ``F.sum``, ``F.max`` or ``F.min`` with the column to aggregate. The running
    value includes the current row. ``order`` must be unique within a group.
    """
    values = {f"running_{name}": value for name, (_, value) in measures.items()}
    blocks_df = rows.withColumns({"_block": block, "_is_seed": lit(False), **values})

    group_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(desc("_is_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    block_aggs = []
    seed_columns = {"_is_seed": lit(True)}
    result_columns = {}
    for name, (aggregate, _) in measures.items():
        running = f"running_{name}"
        total = f"total_{name}"
        block_aggs.append(aggregate(running).alias(running))
        seed_columns[running] = aggregate(running).over(preceding_blocks)
        seed_columns[total] = aggregate(running).over(all_blocks)
        result_columns[running] = aggregate(running).over(running_window)
        result_columns[total] = first(total).over(running_window)

    # Each block starts with a seed row holding the aggregate of all preceding blocks.
    seeds = (
        blocks_df.groupBy(*keys, "_block").agg(*block_aggs).withColumns(seed_columns)
    )
    seeded_df = blocks_df.unionByName(seeds, allowMissingColumns=True)
    return (
        seeded_df.withColumns(result_columns)
        .filter(~col("_is_seed"))
        .drop("_block", "_is_seed")
    )


def balanced_block_id(source_df: DataFrame, *order: Column | str) -> Column:
    """Assign roughly equal-sized blocks along an ascending order that has no natural block key.

    Boundaries are sampled from ``source_df``. It is scanned twice, so prefer a materialized table
    that the ordered rows derive from. The boundaries affect only load balance, never results.
    """
    key = struct(*order)
    n_blocks = min(
        MAX_BLOCKS,
        BLOCKS_PER_CORE * source_df.sparkSession.sparkContext.defaultParallelism,
    )
    return count_boundaries_up_to(
        key, sample_range_boundaries(source_df, key, n_blocks), n_blocks
    )


def sample_range_boundaries(source_df: DataFrame, key: Column, n_blocks: int) -> Column:
    """Return a constant, ascending array of about ``n_blocks`` sample quantiles of a struct key."""
    keys_df = source_df.select(key.alias("key"))
    n_samples = n_blocks * SAMPLES_PER_BLOCK
    sample = keys_df.sample(n_samples / max(n_samples, source_df.count()), seed=0)
    sorted_keys = sort_array(collect_list("key"))
    boundaries = F.filter(sorted_keys, lambda _, index: index % SAMPLES_PER_BLOCK == 0)
    boundaries_json = sample.agg(to_json(boundaries)).first()[0]
    return from_json(lit(boundaries_json), ArrayType(keys_df.schema["key"].dataType))


def count_boundaries_up_to(key: Column, boundaries: Column, n_blocks: int) -> Column:
    """Count the boundaries, sampled for ``n_blocks``, that are less than or equal to the key."""

    def binary_search_step(count: Column, step: Column) -> Column:
        return when(get(boundaries, count + step - 1) <= key, count + step).otherwise(
            count
        )

    # The sample may be larger than requested; the first step leaves room for that.
    steps = lit([2**power for power in reversed(range(n_blocks.bit_length() + 1))])
    return F.aggregate(steps, lit(0), binary_search_step)
