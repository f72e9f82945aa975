"""Exact top-k maximum inner product search using tiled matrix multiplication.

Vectors are packed into query blocks and candidate shards. Each *tile* multiplies one block by one
shard and selects a local top k per query. The partial results are merged by tree reduction, so a
task holds only two matrices or a few top-k lists regardless of table size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from clearway.llm.workspace import Workspace, keep, ship_package

TOP_K_SCHEMA = (
    "block long, shard long, query_row long, query_id long, "
    "vec_ids array<long>, scores array<long>"
)
MAX_SCORE = 2**63 - 1
# Sentinel below every valid score, used to exclude self-matches.
NO_SCORE = -(2**63)
# Integer sums up to this magnitude are exact in double precision.
MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""

    def to_integer(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(value * scale))

    return transform(vector, to_integer)


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top ``k`` candidates for each query, breaking ties by ascending ``vec_id``.

    Rows with a null id, vector or vector component are ignored. Shorter vectors are zero-padded,
    and scores are clamped to the range of a long. Rows with duplicate ids are treated as separate
    queries and candidates. The result is empty if there are no queries.
    """

    k: int = 20
    block_rows: int = 2048
    shard_rows: int = 8192
    fan_in: int = 16
    rows_per_product: int = 256

    def search(self, vectors: DataFrame, is_query: Column) -> DataFrame:
        """Score the rows matching ``is_query`` against all other rows.

        Expects ``vec_id`` and an integer ``vector``. Returns ``query_id``, a 1-based ``rank``,
        ``vec_id`` and ``score``.
        """
        ship_package(vectors.sparkSession)
        is_valid = col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        valid_rows = vectors.filter(is_valid).select(
            monotonically_increasing_id().alias("row"),
            col("vec_id").cast("long"),
            col("vector").cast("array<long>"),
            is_query.alias("is_query"),
        )
        with Workspace() as workspace:
            top_k = keep(self._top_lists(workspace.store("rows", valid_rows)))
        hits = posexplode(arrays_zip("vec_ids", "scores")).alias("place", "found")
        return top_k.select("query_id", hits).select(
            "query_id",
            (col("place") + 1).alias("rank"),
            col("found.vec_ids").alias("vec_id"),
            col("found.scores").alias("score"),
        )

    def _top_lists(self, rows: DataFrame) -> DataFrame:
        n_rows, n_queries = rows.agg(count("*"), count_if("is_query")).first()
        n_blocks = 1 + n_queries // self.block_rows
        n_shards = 1 + n_rows // self.shard_rows
        blocks = _replicate_to_tiles(
            rows.filter("is_query"), "block", n_blocks, "shard", n_shards
        )
        shards = _replicate_to_tiles(rows, "shard", n_shards, "block", n_blocks)
        tiles = blocks.groupBy("block", "shard").cogroup(
            shards.groupBy("block", "shard")
        )
        top_k = tiles.applyInArrow(
            lambda block, shard: self._search_tile(block, shard), TOP_K_SCHEMA
        )
        while n_shards > 1:
            n_shards = -(-n_shards // self.fan_in)
            merge_groups = top_k.withColumn("shard", col("shard") % n_shards).groupBy(
                "block", "shard"
            )
            top_k = merge_groups.applyInArrow(
                lambda partials: self._merge(partials), TOP_K_SCHEMA
            )
        return top_k

    def _search_tile(self, block: pa.Table, shard: pa.Table) -> pa.Table:
        queries = _unpack_bundle(block)
        candidates = _unpack_bundle(shard).sort_by("vec_id")
        left, right = _to_matrices(queries["vector"], candidates["vector"])
        query_rows = queries["row"].to_numpy()
        candidate_rows = candidates["row"].to_numpy()
        hits = [np.empty((3, 0), np.int64)]
        for start in range(
            0, len(queries) if len(candidates) else 0, self.rows_per_product
        ):
            batch = slice(start, start + self.rows_per_product)
            scores = np.clip(left[batch] @ right.T, -MAX_SCORE, MAX_SCORE).astype(
                np.int64
            )
            scores[query_rows[batch, None] == candidate_rows] = NO_SCORE
            query_idx, candidate_idx = np.nonzero(_top_k_mask(scores, self.k))
            hits.append(
                np.stack(
                    [start + query_idx, candidate_idx, scores[query_idx, candidate_idx]]
                )
            )
        query_idx, candidate_idx, scores = np.concatenate(hits, axis=1)
        vec_ids = candidates["vec_id"].to_numpy()[candidate_idx]
        query_table = block.select(["block", "shard"]).take(
            np.zeros(len(queries), np.int64)
        )
        query_table = query_table.append_column("query_row", queries["row"])
        query_table = query_table.append_column("query_id", queries["vec_id"])
        return self._lists(query_table, query_idx, vec_ids, scores)

    def _merge(self, partials: pa.Table) -> pa.Table:
        query_rows = partials["query_row"].to_numpy()
        _, first_idx, inverse = np.unique(
            query_rows, return_index=True, return_inverse=True
        )
        query_idx = inverse[pc.list_parent_indices(partials["scores"]).to_numpy()]
        vec_ids = pc.list_flatten(partials["vec_ids"]).to_numpy()
        scores = pc.list_flatten(partials["scores"]).to_numpy()
        query_table = partials.drop_columns(["vec_ids", "scores"]).take(first_idx)
        return self._lists(query_table, query_idx, vec_ids, scores)

    def _lists(
        self,
        query_table: pa.Table,
        query_idx: np.ndarray,
        vec_ids: np.ndarray,
        scores: np.ndarray,
    ) -> pa.Table:
        """Append each query's top ``k`` ids and scores to ``query_table``, in rank order."""
        order = np.lexsort((vec_ids, -scores, query_idx))
        n_hits = np.bincount(query_idx, minlength=len(query_table))
        ranks = np.arange(len(order)) - np.repeat(np.cumsum(n_hits) - n_hits, n_hits)
        top_idx = order[ranks < self.k]
        bounds = np.cumulative_sum(np.minimum(n_hits, self.k), include_initial=True)
        for name, values in (("vec_ids", vec_ids), ("scores", scores)):
            query_table = query_table.append_column(
                name, pa.ListArray.from_arrays(bounds, values[top_idx])
            )
        return query_table


def _replicate_to_tiles(
    rows: DataFrame, bundle_col: str, n_bundles: int, replica_col: str, n_replicas: int
) -> DataFrame:
    """Hash-partition rows into ``n_bundles`` bundles and replicate each to all of its tiles."""
    bundles = rows.groupBy(pmod(xxhash64("row"), lit(n_bundles)).alias(bundle_col))
    packed = bundles.agg(collect_list(struct("row", "vec_id", "vector")).alias("rows"))
    replica_ids = sequence(lit(0).cast("long"), lit(n_replicas - 1))
    return packed.withColumn(replica_col, explode(replica_ids))


def _unpack_bundle(bundle: pa.Table) -> pa.Table:
    return pa.Table.from_struct_array(bundle["rows"].combine_chunks().flatten())


def _to_matrices(*vector_columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to zero-padded matrices of equal width.

    The dtype is chosen so that their product is exact.
    """
    lengths = [pc.list_value_length(column).to_numpy() for column in vector_columns]
    width = int(max(vector_lengths.max(initial=0) for vector_lengths in lengths))
    matrices, score_bound = [], float(width)
    for column, vector_lengths in zip(vector_columns, lengths):
        matrix = np.zeros((len(column), width), np.int64)
        matrix[np.arange(width) < vector_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
        matrices.append(matrix)
        score_bound *= np.abs(matrix, dtype=np.float64).max(initial=0)
    exact_dtype = np.float64 if score_bound < MAX_EXACT_DOUBLE_INT else object
    return [matrix.astype(exact_dtype) for matrix in matrices]


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores without sorting. Ties prefer the lower index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & (threshold != NO_SCORE)
    n_remaining = k - is_above.sum(axis=1, keepdims=True)
    return is_above | (
        is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= n_remaining)
    )
