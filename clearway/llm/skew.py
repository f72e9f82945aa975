"""Skew-resistant joins and range partitioning for data with hot keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, broadcast, col, get, struct

from clearway.operators.joins import (
    salted_join,
    get_shuffle_partitions,
    unique_column_name,
)
from clearway.operators.running import (
    MAX_BLOCKS,
    count_boundaries_up_to,
    sample_range_boundaries,
)
from clearway.operators.sizing import BROADCAST_BYTES, estimate_input_bytes

BLOCKS_PER_PARTITION = 4
# Narrow rows compress so well that file size alone does not bound the broadcast size.
BROADCAST_ROWS = 500_000


def salted_lookup(
    rows: DataFrame,
    key: Column,
    table: DataFrame,
    salt_by: Column | str,
    columns_fn: Callable[[Column], dict[str, Column]] | None = None,
    may_broadcast: bool = False,
) -> DataFrame:
    """Left join ``rows`` to a lookup table, salting hot keys.

    The table's first column must be a unique join key. ``columns_fn`` builds the output columns
    from the matched row, a struct that is null if there is no match. By default, the table's
    non-key columns are added. With ``may_broadcast``, a materialized table is broadcast instead
    if its file size and row count are within the broadcast thresholds.
    """
    key_col = unique_column_name(rows, "key")
    match_col = unique_column_name(rows, "match")
    table_key, *value_cols = table.columns
    keyed = rows.withColumn(key_col, key)
    lookup = table.select(
        col(table_key).alias(key_col), struct(*value_cols).alias(match_col)
    )
    if (
        may_broadcast
        and estimate_input_bytes(table) <= BROADCAST_BYTES
        and table.count() <= BROADCAST_ROWS
    ):
        joined = keyed.join(broadcast(lookup), key_col, "left")
    else:
        joined = salted_join(keyed, lookup, [key_col], salt_by, "left")
    new_cols = (
        columns_fn(col(match_col))
        if columns_fn
        else {name: col(match_col)[name] for name in value_cols}
    )
    return joined.withColumns(new_cols).drop(key_col, match_col)


def with_range_blocks(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Assign materialized rows to balanced sort-key ranges, adding ``block`` and ``on_border``.

    Boundaries are sampled keys, each the inclusive lower bound of its block. A hot key with more
    rows than a block is almost certain to be a boundary, so its rows can be identified and
    distributed separately.
    """
    key = struct(*order)
    n_blocks = min(MAX_BLOCKS, BLOCKS_PER_PARTITION * get_shuffle_partitions(rows))
    boundaries = array_distinct(sample_range_boundaries(rows, key, n_blocks))
    with_block = rows.withColumn(
        "block", count_boundaries_up_to(key, boundaries, n_blocks)
    )
    return with_block.withColumn(
        "on_border", get(boundaries, col("block") - 1).eqNullSafe(key)
    )
