"""Label connected components of grid cells in a fixed number of passes, whatever their diameter."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, floor

from clearway.functions.values import first_match
from clearway.operators.sizing import join_lookup
from clearway.sources.tables import materialize

# Cell coordinates must be within GRID_SIDE / 2 of zero, which holds for hundredths of a degree.
GRID_SIDE = 2**16
# Tile side lengths in cells, in ascending order. The largest tile covers the whole grid.
TILE_SIDES = (2**8, 2**12, GRID_SIDE)


def label_regions(
    cells: DataFrame, tile_sides: Sequence[int] = TILE_SIDES
) -> DataFrame:
    """Label distinct grid cells with their region's minimum cell, as region_lat and region_lng.

    ``cells`` has the integer columns cell_lat and cell_lng; adjacency uses 8-connectivity.
    Regions are first found within small tiles, then merged across tile boundaries within
    progressively larger tiles. A task processes only the edges inside a small tile or those
    crossing the internal boundaries of a larger one, so the tile geometry caps it at about a
    million edges for any input.
    """
    offset = GRID_SIDE // 2
    cell_id = (
        (col("cell_lat").cast("long") + offset) * GRID_SIDE + col("cell_lng") + offset
    )
    labelled_df = materialize(cells.withColumns({"cell": cell_id, "region": cell_id}))
    edges = materialize(_find_adjacent_pairs(labelled_df, tile_sides))
    sides_in_use = [
        row.tile_side for row in edges.select("tile_side").distinct().collect()
    ]
    for pass_no, side in enumerate(sorted(sides_in_use)):
        pass_edges = edges.filter(col("tile_side") == side)
        tiled_edges = pass_edges.select(
            _tile_id(col("a"), side).alias("tile"), "a", "b"
        )
        region_mapping = _merge_within_tiles(
            _to_region_edges(tiled_edges, labelled_df) if pass_no else tiled_edges
        )
        merged_df = join_lookup(labelled_df, region_mapping, "region")
        labelled_df = materialize(
            merged_df.withColumn("region", coalesce("merged_into", "region")).drop(
                "merged_into"
            )
        )
    region = col("region")
    return labelled_df.select(
        *cells.columns,
        (floor(region / GRID_SIDE) - offset).cast("int").alias("region_lat"),
        (region % GRID_SIDE - offset).cast("int").alias("region_lng"),
    )


def _tile_id(cell_id: Column, side: int) -> Column:
    return floor(cell_id / (GRID_SIDE * side)) * GRID_SIDE + floor(
        cell_id % GRID_SIDE / side
    )


def _find_adjacent_pairs(
    labelled_df: DataFrame, tile_sides: Sequence[int]
) -> DataFrame:
    """Return each adjacent cell pair a < b, with the side of the smallest tile containing both."""
    a, b = col("a"), col("b")
    forward_neighbours = array(
        *(a + offset for offset in (1, GRID_SIDE - 1, GRID_SIDE, GRID_SIDE + 1))
    )
    cells = labelled_df.select(col("cell").alias("a"))
    pairs = cells.withColumn("b", explode(forward_neighbours)).join(
        cells.toDF("b"), "b", "semi"
    )
    min_tile_side = first_match(
        [(_tile_id(a, side) == _tile_id(b, side), side) for side in tile_sides]
    )
    return pairs.withColumn("tile_side", min_tile_side)


def _to_region_edges(edges: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Map edges between cells to distinct edges between their current regions."""
    for endpoint in ("a", "b"):
        regions = labelled_df.select(col("cell").alias(endpoint), "region")
        edges = (
            edges.join(regions, endpoint)
            .withColumn(endpoint, col("region"))
            .drop("region")
        )
    return edges.distinct()


def _merge_within_tiles(edges: DataFrame) -> DataFrame:
    """Map each ``region`` with an edge to ``merged_into``, the smallest id reachable in its tile."""

    def union_find(tile: pa.Table) -> pa.Table:
        endpoints = np.stack([tile["a"].to_numpy(), tile["b"].to_numpy()])
        regions, indices = np.unique(endpoints, return_inverse=True)
        a, b = indices.reshape(endpoints.shape)
        root = np.arange(len(regions))
        while (root[a] != root[b]).any():
            # Union each root with its smallest adjacent root, then apply path compression.
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        return pa.table({"region": regions, "merged_into": regions[root]})

    return edges.groupBy("tile").applyInArrow(
        union_find, "region long, merged_into long"
    )
