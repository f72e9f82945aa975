"""Compute exact column statistics for any table with a flat schema."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, isnan, lit, struct, when

from clearway.functions.values import text_array

_STAT_COLUMNS = ("n_rows", "n_null", "n_nan", "n_empty", "n_distinct")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's 1-based position and its row, null, NaN, empty and distinct counts.

    Columns of the same type share one value-count aggregation, so each column is read once,
    values keep their compact native type, and duplicates are combined before the shuffle.
    """
    indices_by_type: dict[str, list[int]] = {}
    for index, (_, type_name) in enumerate(df.dtypes):
        indices_by_type.setdefault(type_name, []).append(index)
    stats_df = reduce(
        DataFrame.unionByName,
        (
            _compute_column_stats(df, type_name, indices)
            for type_name, indices in indices_by_type.items()
        ),
    )
    column_names_df = df.sparkSession.tvf.posexplode(text_array(df.columns))
    return (
        column_names_df.toDF("place", "column_name")
        .join(stats_df, "place", "left")
        .select("column_name", (col("place") + 1).alias("column_no"), *_STAT_COLUMNS)
        .fillna(0)
    )


def _compute_column_stats(
    df: DataFrame, type_name: str, indices: list[int]
) -> DataFrame:
    indexed_values = [
        struct(lit(index).alias("place"), df[index].alias("value")) for index in indices
    ]
    counts = df.select(inline(array(*indexed_values))).groupBy("place", "value").count()
    value, count = col("value"), col("count")
    is_nan = isnan(value) if type_name in ("float", "double") else lit(False)
    is_empty = value == "" if type_name == "string" else lit(False)
    return counts.groupBy("place").agg(
        F.sum(count).alias("n_rows"),
        F.sum(when(value.isNull(), count)).alias("n_null"),
        F.sum(when(is_nan, count)).alias("n_nan"),
        F.sum(when(is_empty, count)).alias("n_empty"),
        count_if(value.isNotNull() & ~is_nan).alias("n_distinct"),
    )
