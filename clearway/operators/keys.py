"""Deduplicate batch and streaming DataFrames by key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    first,
    min_by,
    row_number,
    struct,
)

from clearway.operators.joins import unique_column_name


def first_per_key(df: DataFrame, key: str, *order: Column) -> DataFrame:
    """Return the first row per key by ``order``. If omitted, a key's rows must be identical.

    Spark applies the limit within each task before the shuffle, so a hot key shuffles one row per
    task. Unlike ``dropDuplicates``, this avoids aggregating wide rows column by column.
    """
    rank_column = unique_column_name(df, "place")
    window = Window.partitionBy(key).orderBy(*order, key)
    ranked = df.withColumn(rank_column, row_number().over(window))
    return ranked.filter(col(rank_column) == 1).drop(rank_column)


def deduplicate_stream(
    stream: DataFrame, key: str, order: str | None = None
) -> DataFrame:
    """Emit each key of an update-mode stream once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate to the key's task. Aggregation combines them
    map-side, at the cost of keeping one row per key in state, so select only the needed columns
    first. Within a micro-batch, the row with the lowest ``order`` value is emitted, or an
    arbitrary row if ``order`` is omitted.
    """
    # In a streaming query this is the micro-batch timestamp, which is preserved on crash recovery.
    batch_time = current_timestamp()
    timestamped = stream.select(
        key, struct(*stream.columns).alias("row"), batch_time.alias("time")
    )
    is_new = (F.min("time") == F.max("time")).alias("is_new")
    first_row = min_by("row", col("row")[order]) if order else first("row")
    by_key = timestamped.groupBy(key).agg(first_row.alias("row"), is_new)
    return by_key.filter("is_new").select("row.*")
