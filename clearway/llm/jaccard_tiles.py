"""Candidate verification for the Jaccard join, in size-bounded tiles (pairs of blocks).

Each input row is a candidate text with ``node``, ``n_shingles``, ``shingles``, its shared
``signatures``, the most frequent of those as ``family``, and ``crowding``, the sum of their log2
frequencies divided by the shingle count.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    named_struct,
    pmod,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from clearway.llm.partenum import PartEnum
from clearway.llm.skew import salted_lookup
from clearway.llm.workspace import Workspace
from clearway.operators.joins import salted_join

NODE_TYPE = "struct<doc_id long, digest binary>"
# A text counts as at least this many shingles, which bounds the number of texts in a block.
MIN_WEIGHT = 512
# Number of high bits of the leader family's id that are used as the pool id.
LEADER_BITS = 43
MAX_LEADER_PRIORITY = 2 ** (63 - LEADER_BITS) - 1
# Maximum number of feature columns per matrix multiplication.
MATRIX_COLUMNS = 4096


def assign_pools(candidates: DataFrame, work: Workspace) -> DataFrame:
    """Add a ``pool`` column and drop families that have no candidate pairs.

    Each family is assigned to a leader, the family with the highest count for any of its
    signatures. The many small families that share a common passage are then packed into a few
    blocks instead of being compared pairwise.
    """
    family_counts = candidates.withColumn("signature", explode("signatures"))
    family_counts = family_counts.groupBy("signature", "family").count()
    # Pack count and family into one integer, so ties break deterministically across task retries.
    family_bits = shiftrightunsigned("family", 64 - LEADER_BITS)
    priority = (
        shiftleft(least("count", lit(MAX_LEADER_PRIORITY)), LEADER_BITS) + family_bits
    )
    signature_stats = family_counts.groupBy("signature").agg(
        F.sum("count").alias("n_texts"), F.max(priority).alias("standing")
    )
    shared = family_counts.join(signature_stats.filter(col("n_texts") > 1), "signature")
    pools = shared.groupBy("family").agg(
        (F.max("standing") % 2**LEADER_BITS).alias("pool")
    )
    pooled = salted_join(candidates, work.store("pools", pools), ["family"], "node")
    return work.store("pools", pooled)


def link_to_pool_centres(pooled: DataFrame, scheme: PartEnum) -> DataFrame:
    """Add ``centre``, the pool's most typical text, and flag similar texts as ``is_linked``."""
    centre = max_by(struct("node", "shingles"), struct("crowding", "node"))
    centres = pooled.groupBy("pool").agg(centre.alias("centre"))

    def compare_to_centre(match: Column) -> dict[str, Column]:
        centre_shingles = match["centre"]["shingles"]
        n_common = size(array_intersect("shingles", centre_shingles)).cast("long")
        is_linked = scheme.are_similar(
            n_common, col("n_shingles"), size(centre_shingles)
        )
        return {"centre": match["centre"]["node"], "is_linked": is_linked}

    return salted_lookup(pooled, col("pool"), centres, "node", compare_to_centre)


def find_similar_pairs(
    members: DataFrame,
    scheme: PartEnum,
    block_shingles: int,
    work: Workspace,
    forest: bool,
) -> DataFrame:
    """Return similar pairs (``a``, ``b``, ``similarity``) among texts that share a signature.

    Pairs within a pool are skipped if both texts are flagged ``is_linked``. With ``forest``, each
    tile returns only a spanning forest of its pairs, which preserves connectivity.
    """
    blocked = _assign_blocks(members, block_shingles, work)
    tiles = work.store("tiles", _build_tiles(blocked))
    sides = posexplode(array_distinct(array("left", "right"))).alias("side", "block")
    tile_blocks = tiles.select(struct("left", "right").alias("tile"), "common", sides)
    # Filter on shared signatures, so a large block is not replicated in full for just a few texts.
    tile_rows = tile_blocks.join(blocked, "block").filter(
        arrays_overlap("signatures", "common")
    )

    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, scheme, forest)

    by_tile = tile_rows.select(
        "tile", "side", "node", "signatures", "shingles"
    ).groupBy("tile")
    return by_tile.applyInArrow(
        verify, f"a {NODE_TYPE}, b {NODE_TYPE}, similarity double"
    )


def _assign_blocks(
    members: DataFrame, block_shingles: int, work: Workspace
) -> DataFrame:
    """Hash-partition each *unit* (a pool's linked or unlinked texts) into size-bounded blocks."""
    unit = struct("pool", "is_linked")
    weight = F.sum(greatest("n_shingles", lit(MIN_WEIGHT)))
    units = members.groupBy(unit.alias("unit")).agg(
        ceil(weight / block_shingles).alias("n")
    )
    large_units = work.store("large units", units.filter(col("n") > 1))

    def assign_block(large_unit: Column) -> dict[str, Column]:
        block_no = pmod(xxhash64("node", "pool"), coalesce(large_unit["n"], lit(1)))
        return {"block": _block(unit, block_no)}

    return salted_lookup(
        members, unit, large_units, "node", assign_block, may_broadcast=True
    )


def _block(unit: Column | str, block_no: Column | str) -> Column:
    return named_struct(lit("unit"), unit, lit("number"), block_no)


def _build_tiles(blocked: DataFrame) -> DataFrame:
    """Return the block pairs (``left``, ``right``) that share signatures, listed in ``common``.

    Each collected list is a subset of one block's signatures, so the block size bounds its length.
    """
    exploded = blocked.select(explode("signatures").alias("signature"), "block.*")
    postings = exploded.groupBy("signature", "unit").agg(
        sort_array(collect_set("number")).alias("numbers"),
        ((count("*") > 1) & ~col("unit.is_linked")).alias("meets_itself"),
    )
    other_postings = postings.toDF(
        "signature", "other_unit", "other_numbers", "other_meets_itself"
    )
    is_candidate_pair = (col("unit") < col("other_unit")) | (
        (col("unit") == col("other_unit"))
        & col("meets_itself")
        & col("other_meets_itself")
    )
    unit_pairs = postings.join(other_postings, "signature").filter(is_candidate_pair)
    tiles = unit_pairs.groupBy("unit", "numbers", "other_unit", "other_numbers")
    tiles = tiles.agg(collect_list("signature").alias("common"))
    tiles = tiles.withColumn("number", explode("numbers"))
    tiles = tiles.withColumn("other_number", explode("other_numbers"))
    left = _block("unit", "number")
    right = _block("other_unit", "other_number")
    tiles = tiles.filter(left <= right).groupBy(
        left.alias("left"), right.alias("right")
    )
    return tiles.agg(flatten(collect_list("common")).alias("common"))


def _verify_tile(tile: pa.Table, scheme: PartEnum, forest: bool) -> pa.Table:
    blocks = tile["tile"][0]
    is_self_join = blocks["left"] == blocks["right"]
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides == 0)
    right = left if is_self_join else np.flatnonzero(sides == 1)

    is_candidate = _intersection_sizes(tile["signatures"], left, right) > 0
    if is_self_join:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[col_mask]
    is_candidate = is_candidate[row_mask][:, col_mask]

    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    n_common = _intersection_sizes(tile["shingles"], left, right)
    matches = np.nonzero(
        is_candidate & scheme.are_similar(n_common, sizes[left, None], sizes[right])
    )
    a = left[matches[0]]
    b = right[matches[1]]
    n_common = n_common[matches]
    if forest:
        forest_idx = np.fromiter(_spanning_forest_indices(a, b, len(tile)), np.int64)
        a = a[forest_idx]
        b = b[forest_idx]
        n_common = n_common[forest_idx]
    similarity = n_common / (sizes[a] + sizes[b] - n_common)
    nodes = tile["node"]
    return pa.table({"a": nodes.take(a), "b": nodes.take(b), "similarity": similarity})


def _intersection_sizes(
    sets: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the features each ``left`` row shares with each ``right`` row other than itself."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if not counts.size:
        return counts
    row_idx = pc.list_parent_indices(sets).to_numpy()
    _, features = np.unique(pc.list_flatten(sets).to_numpy(), return_inverse=True)
    # A feature needs a column only if it occurs in at least two texts, and on both sides.
    is_shared = np.bincount(features) > 1
    for side in (left, right):
        is_shared &= np.bincount(features, np.isin(row_idx, side)) > 0
    col_idx = np.where(is_shared, is_shared.cumsum() - 1, -1)[features]
    n_columns = int(is_shared.sum())
    for start in range(0, n_columns, MATRIX_COLUMNS):
        matrix = np.zeros(
            (len(sets), min(MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        in_batch = (col_idx >= start) & (col_idx < start + MATRIX_COLUMNS)
        matrix[row_idx[in_batch], col_idx[in_batch] - start] = 1
        counts += (matrix[left] @ matrix[right].T).astype(np.int64)
    return counts


def _spanning_forest_indices(
    a: np.ndarray, b: np.ndarray, n_nodes: int
) -> Iterator[int]:
    """Yield the indices of edges ``(a[i], b[i])`` that form a spanning forest of the graph."""
    root = np.arange(n_nodes)
    while len(cross_edges := np.flatnonzero(root[a] != root[b])):
        # Attach each root to its smallest adjacent root, using a single edge.
        lower, higher = np.sort([root[a[cross_edges]], root[b[cross_edges]]], axis=0)
        np.minimum.at(root, higher, lower)
        merge_idx = np.flatnonzero(root[higher] == lower)
        yield from cross_edges[
            merge_idx[np.unique(higher[merge_idx], return_index=True)[1]]
        ]
        while (root != root[root]).any():
            root = root[root]
