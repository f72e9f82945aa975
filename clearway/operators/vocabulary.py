"""Count categorical values, build top-k vocabularies and collapse rare categories."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from clearway.functions.values import decode
from clearway.operators.running import balanced_block_id, with_running_totals
from clearway.operators.sizing import collect_at_most
from clearway.sources.tables import materialize, table_from_rows

# Vocabulary size for each high-cardinality feature, the category for out-of-vocabulary values,
# and the placeholder for null weather.
VOCABULARY_SIZES = {"city": 128, "street": 128, "weather_condition": 30}
OTHER = "Other"
UNKNOWN_WEATHER = "NULL"

MAX_VOCABULARY_ROWS = 100_000


def fill_null_weather(df: DataFrame) -> DataFrame:
    """Replace null weather with a placeholder so that models can learn it as its own category."""
    weather = coalesce("weather_condition", lit(UNKNOWN_WEATHER))
    return df.withColumn("weather_condition", weather)


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per ``column_name`` and ``category_value`` in one pass, including nulls."""
    unpivoted_df = df.unpivot(
        list(keys), list(columns), "column_name", "category_value"
    )
    return unpivoted_df.groupBy(unpivoted_df.columns).agg(F.count("*").alias("n_rows"))


def top_k_values(counts: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Return each column's top ``sizes[column_name]`` values by count, with 1-based ``value_rank``.

    Ties are broken deterministically: nulls first, then by code point.
    """
    by_count = Window.partitionBy("column_name").orderBy(
        desc("n_rows"), "category_value"
    )
    rank = col("value_rank")
    return (
        counts.withColumn("value_rank", row_number().over(by_count))
        # A constant limit lets Spark keep only each partition's top rows before the shuffle.
        .filter(rank <= max(sizes.values()))
        .filter(rank <= decode(col("column_name"), sizes))
        .select("column_name", "value_rank", "category_value", "n_rows")
    )


def most_frequent_value(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on a tie."""
    candidate = when(value.isNotNull(), struct(-count, value.alias("value")))
    return F.min(candidate)["value"]


def rank_values_with_coverage(counts: DataFrame) -> DataFrame:
    """Rank all value counts as in ``top_k_values`` and add the cumulative ``coverage``."""
    counts = materialize(counts)
    order = [-col("n_rows"), "category_value"]
    ranked_df = with_running_totals(
        counts,
        ["column_name"],
        order,
        balanced_block_id(counts, *order),
        values=(F.sum, lit(1)),
        rows=(F.sum, col("n_rows")),
    )
    return ranked_df.select(
        "column_name",
        col("running_values").alias("value_rank"),
        "category_value",
        "n_rows",
        try_divide("running_rows", "total_rows").alias("coverage"),
    )


def fit_vocabulary(
    df: DataFrame, sizes: Mapping[str, int] = VOCABULARY_SIZES
) -> DataFrame:
    """Return the most frequent values of each column in ``sizes``."""
    return top_k_values(value_counts(df, list(sizes)), sizes)


def materialize_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Compute a vocabulary once so that it can be reused without rescanning the data."""
    entries = collect_at_most(vocabulary, MAX_VOCABULARY_ROWS, "The vocabulary")
    rows = [entry.asDict() for entry in entries]
    return table_from_rows(vocabulary.sparkSession, rows, vocabulary.schema)


def collect_vocabulary_values(
    vocabulary: DataFrame, columns: Sequence[str] = tuple(VOCABULARY_SIZES)
) -> dict[str, list[str]]:
    """Collect each column's non-null vocabulary values, most frequent first."""
    entries = collect_at_most(vocabulary, MAX_VOCABULARY_ROWS, "The vocabulary")
    values_by_column = {column: [] for column in columns}
    for entry in sorted(entries, key=lambda entry: entry.value_rank):
        if entry.column_name in values_by_column and entry.category_value is not None:
            values_by_column[entry.column_name].append(entry.category_value)
    return values_by_column


def collapse_rare_categories(
    df: DataFrame, values_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Map null and out-of-vocabulary values in the given columns to 'Other', without a shuffle."""
    return df.withColumns(
        {
            column: when(col(column).isin(*values), col(column)).otherwise(OTHER)
            for column, values in values_by_column.items()
        }
    )
