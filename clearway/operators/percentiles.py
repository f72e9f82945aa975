"""Compute exact percentiles without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit, sqrt

from clearway.operators.running import with_running_totals


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percents: Sequence[int],
    block: Column,
) -> DataFrame:
    """Return each group's value at ascending rank ceil(percent * n / 100), without interpolation.

    ``histogram`` has one row per group and distinct value, with its count in ``n_rows``. See
    ``with_running_totals`` for ``block``. The output columns are ``keys``, percent,
    ``value_column`` and n_values.
    """
    ranked_df = with_running_totals(
        histogram, keys, [value_column], block, rows=(F.sum, col("n_rows"))
    )
    target_rank = expr("(percent * total_rows + 99) div 100")
    last_rank = col("running_rows")
    return (
        ranked_df.withColumn("percent", explode(lit(list(percents))))
        .filter(target_rank.between(last_rank - col("n_rows") + 1, last_rank))
        .select(*keys, "percent", value_column, col("total_rows").alias("n_values"))
    )


def exact_duration_percentiles(
    histogram: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Compute ``exact_percentiles`` of ``duration_minutes``, which must be positive.

    Durations are whole seconds, so bucketing by square root bounds block size without sampling:
    up to a century there are about 7,000 blocks, the widest with under a million distinct values.
    """
    block = floor(sqrt("duration_minutes"))
    return exact_percentiles(histogram, keys, "duration_minutes", percents, block)
