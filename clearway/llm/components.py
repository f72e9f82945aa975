"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from clearway.llm.skew import salted_lookup
from clearway.llm.workspace import Workspace


def connected_components(pairs_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node in it.

    ``pairs_df`` is an edge list with two columns of the same sortable type. The edge count never
    grows, the iteration count is roughly logarithmic in the longest path, and high-degree nodes
    are salted across tasks.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    edges_df = workspace.store(
        "edges", edges_df.filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = workspace.store("edges", _small_star(edges_df))
        edges_df = workspace.store("edges", _large_star(edges_df))
    return edges_df.toDF("node", "component")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("least"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined_df = salted_lookup(edges_df, col("node"), _min_parents(edges_df), "parent")
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined_df.select(
        child.alias("node"), col("least").alias("parent")
    ).distinct()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect the children of each node to its minimum parent, if it has one."""
    joined_df = salted_lookup(edges_df, col("parent"), _min_parents(edges_df), "node")
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a parent has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_child") == 1) & (col("n") > 1)).isEmpty()
