"""Process a corpus shard by shard with access to corpus-wide fingerprint counts.

Shuffling one row per fingerprint would cost several times the corpus size. Instead, each shard
pre-aggregates its fingerprints and shuffles the packed counts to hash buckets. Each bucket sums
the counts and returns only those greater than one. A hot fingerprint therefore takes one entry per
shard, and no task holds more than about one shard of data.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from clearway.llm.arrays import to_binary_array, flatten_bytes, run_bounds
from clearway.llm.workspace import ship_package
from clearway.operators.joins import get_shuffle_partitions

SHARD_BYTES = 4 * 1024**2
PACKED_COUNTS_SCHEMA = "shard int, bucket int, keys binary, counts binary"
MAX_COUNT = 2**31 - 1

CorpusCounts = Callable[[np.ndarray], np.ndarray]


class Shards:
    """Materialized rows, hash-partitioned by key into shards of about ``shard_bytes`` each.

    Row sizes are read from the ``n_bytes`` column.
    """

    def __init__(self, rows: DataFrame, key: list[str], shard_bytes: int = SHARD_BYTES):
        ship_package(rows.sparkSession)
        self.count = 1 + (rows.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes
        shard_id = pmod(xxhash64(*key), lit(self.count)).cast("int")
        self._shards = group_round_robin(rows.withColumn("shard", shard_id), "shard")

    def apply_with_counts(
        self,
        fingerprint_fn: Callable[[pa.Table], np.ndarray],
        process_fn: Callable[[pa.Table, CorpusCounts], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``process_fn`` to each shard, passing a lookup for corpus-wide fingerprint counts.

        Fingerprints are uniformly distributed 64-bit hashes, keyed by bucket plus 32 more bits.
        Counts are consistent across shards and never underestimated. Hash collisions inflate
        about one in 4,000.
        """
        n_buckets = self.count

        def count_in_shard(shard: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                _keys(fingerprint_fn(shard), n_buckets), return_counts=True
            )
            bounds = run_bounds(keys >> 32)
            bucket_ids = (keys[bounds[:-1]] >> 32).astype(np.int32)
            shard_ids = np.full_like(bucket_ids, shard["shard"][0].as_py())
            return _pack_counts(shard_ids, bucket_ids, bounds, keys, counts)

        def process_shard(shard: pa.Table, packed_counts: pa.Table) -> pa.Table:
            keys, counts, _ = _unpack_counts(packed_counts.sort_by("bucket"))
            keys, counts = np.append(keys, np.iinfo(np.int64).max), np.append(counts, 1)

            def get_corpus_counts(hashes: np.ndarray) -> np.ndarray:
                hashes = _keys(hashes, n_buckets)
                indices = np.searchsorted(keys, hashes)
                return np.where(keys[indices] == hashes, counts[indices], 1)

            return process_fn(shard, get_corpus_counts)

        local_counts = self._shards.applyInArrow(count_in_shard, PACKED_COUNTS_SCHEMA)
        global_counts = group_round_robin(local_counts, "bucket").applyInArrow(
            _count_duplicate_keys, PACKED_COUNTS_SCHEMA
        )
        cogrouped = self._shards.cogroup(group_round_robin(global_counts, "shard"))
        return cogrouped.applyInArrow(process_shard, schema)


def group_round_robin(rows: DataFrame, id_col: str) -> GroupedData:
    """Group rows by a small integer id, assigning the groups to partitions round-robin.

    Hash partitioning so few large groups would cause task skew.
    """
    return rows.repartitionById(get_shuffle_partitions(rows), id_col).groupBy(id_col)


def _keys(fingerprints: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((fingerprints >> 1) % np.uint64(n_buckets << 32)).astype(np.int64)


def _count_duplicate_keys(bucket: pa.Table) -> pa.Table:
    keys, counts, bounds = _unpack_counts(bucket)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(inverse, counts), MAX_COUNT)[inverse]
    duplicate_idx = np.flatnonzero(totals > 1)
    bounds = np.searchsorted(duplicate_idx, bounds)
    packed = _pack_counts(
        bucket["shard"],
        bucket["bucket"],
        bounds,
        keys[duplicate_idx],
        totals[duplicate_idx],
    )
    return packed.filter(np.diff(bounds) > 0)


def _pack_counts(
    shard_ids, bucket_ids, bounds: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    keys, counts = (
        to_binary_array(values.astype(np.uint32), bounds) for values in (keys, counts)
    )
    return pa.table(
        {"shard": shard_ids, "bucket": bucket_ids, "keys": keys, "counts": counts}
    )


def _unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack rows into flat arrays of full keys and counts, plus the row offsets into them."""
    low_bits, byte_bounds = flatten_bytes(rows["keys"])
    bounds = byte_bounds // 4
    bucket_ids = rows["bucket"].to_numpy().astype(np.int64)
    keys = np.repeat(bucket_ids << 32, np.diff(bounds)) | low_bits.view(np.uint32)
    return (
        keys,
        flatten_bytes(rows["counts"])[0].view(np.uint32).astype(np.int64),
        bounds,
    )
