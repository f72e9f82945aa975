"""Upsert new and updated accidents into the history table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, floor, isnotnull, isnull, struct, when
from pyspark.sql.types import StructType

from clearway.operators.keys import first_per_key
from clearway.operators.sizing import broadcast_if_small
from clearway.sources.buckets import KeyedTable
from clearway.sources.schemas import ACCIDENT_SCHEMA
from clearway.sources.tables import table_path

# IDs increase over time, so each export touches only a few ranges of this size.
IDS_PER_RANGE = 2**20
_MERGE_COLUMNS = (
    "origin struct<file_name string, position array<long>>, is_added boolean"
)


def id_range() -> Column:
    return floor(col("accident_id") / IDS_PER_RANGE)


def open_history_table(
    spark: SparkSession, folder: str, seed: DataFrame | None = None
) -> KeyedTable:
    """Open accident_history in ``folder``, initializing it from ``seed`` if it does not exist.

    Merged rows also record their source line (``origin``) and whether a merge inserted them
    (``is_added``).
    """
    schema = StructType([*ACCIDENT_SCHEMA, *StructType.fromDDL(_MERGE_COLUMNS)])
    path = table_path(folder, "accident_history")
    return KeyedTable(spark, path, schema, ["accident_id"], id_range(), seed)


def build_history_upserts(accepted: DataFrame, history: KeyedTable) -> DataFrame:
    """Build one upsert row per accident from the latest of its materialized ``accepted`` lines.

    ``is_known`` flags existing accidents; ``overtaken`` flags rows older than the stored version.
    """
    origin = struct("file_name", "position").alias("origin")
    incoming = accepted.select(*ACCIDENT_SCHEMA.names, origin)
    before = struct("origin", "is_added").alias("before")
    existing = history.near(accepted).select("accident_id", before)
    ids = broadcast_if_small(accepted.select("accident_id").distinct())
    latest = first_per_key(incoming, "accident_id", desc("origin"))
    return (
        latest.join(existing.join(ids, "accident_id", "semi"), "accident_id", "left")
        .withColumns(
            {
                "is_known": isnotnull("before"),
                "is_added": isnull("before") | col("before.is_added").eqNullSafe(True),
                "overtaken": (col("before.origin") > col("origin")).eqNullSafe(True),
            }
        )
        .drop("before")
    )


def cumulative_merge_action() -> Column:
    """Return the net effect of all merges on a history row: inserted, replaced or kept."""
    existing_row_action = when(isnull("origin"), "kept").otherwise("replaced")
    return when(col("is_added"), "inserted").otherwise(existing_row_action)
