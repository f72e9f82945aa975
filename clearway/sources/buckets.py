"""Bucketed tables, where a small change touches only a few files."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clearway.operators.joins import split_by_bloom_filter
from clearway.operators.sizing import broadcast_if_small
from clearway.sources.folders import Folder
from clearway.sources.sinks import (
    BUCKET_MANIFEST,
    RETAINED_VERSIONS,
    AppendTable,
    SnapshotTable,
)

N_BUCKETS = 4096
DAYS_PER_BUCKET = 32
# An upsert may add a file to a bucket. Buckets are compacted once they average this many files.
FILES_PER_BUCKET = 8


def bucket_of(locality: Column) -> Column:
    return pmod(xxhash64(locality), lit(N_BUCKETS))


def collect_bucket_ids(rows: DataFrame, bucket: Column) -> list[int]:
    """Collect the distinct values of a ``bucket_of`` expression (at most ``N_BUCKETS``)."""
    return [bucket_id for (bucket_id,) in rows.select(bucket).distinct().collect()]


class KeyedTable(SnapshotTable):
    """A table with unique ``keys``, hash-bucketed by a ``locality`` expression over those keys.

    An upsert writes a version containing only the changed buckets, plus a manifest that maps each
    bucket to its version. The first upsert also buckets the existing data, or ``seed`` if the
    table doesn't exist yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: list[str],
        locality: Column,
        seed: DataFrame | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema, kept_versions)
        self._keys, self._seed = keys, seed
        self._bucket = bucket_of(locality)

    def read(self, version: int | None = None) -> DataFrame:
        if self.exists():
            return super().read(version).select(self._schema.names)
        if self._seed is None:
            return self._read()
        return self._read().unionByName(self._seed, allowMissingColumns=True)

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``rows`` map to, or the whole table if unbucketed."""
        manifest = self.bucket_versions(self.version())
        if manifest is None:
            return self.read()
        bucket_ids = set(map(str, collect_bucket_ids(rows, self._bucket)))
        return self._read(
            *self._bucket_paths({b: manifest[b] for b in bucket_ids & manifest.keys()})
        )

    def upsert(self, rows: DataFrame) -> None:
        """Atomically update or insert rows by key. ``rows`` is evaluated multiple times."""
        manifest = self.bucket_versions(self.version()) or {}
        version = self._parts.next_number()
        existing = self.near(rows).withColumn("bucket", self._bucket)
        candidates, non_candidates = split_by_bloom_filter(existing, rows, self._keys)
        false_positives = candidates.join(broadcast_if_small(rows), self._keys, "anti")
        to_rebalance = rows.select(*self._schema.names, self._bucket.alias("bucket"))
        to_rebalance = to_rebalance.unionByName(false_positives)
        if manifest and _has_few_files(existing):
            # Non-candidates are read bucket by bucket, so they can be rewritten without a shuffle.
            rewritten = to_rebalance.hint("rebalance", "bucket").unionByName(
                non_candidates
            )
        else:
            rewritten = to_rebalance.unionByName(non_candidates).hint(
                "rebalance", "bucket"
            )

        def write_version(path: str) -> None:
            rewritten.write.partitionBy("bucket").parquet(path)
            folder = Folder(self.spark, path)
            written_buckets = (
                name.removeprefix("bucket=") for name in folder.names("bucket=")
            )
            folder.child(BUCKET_MANIFEST).write_json(
                manifest | dict.fromkeys(written_buckets, version)
            )

        self._commit(write_version, version)


def _has_few_files(df: DataFrame) -> bool:
    folders = [path.rpartition("/")[0] for path in df.inputFiles()]
    return len(folders) < FILES_PER_BUCKET * len(set(folders))


class DailyLog(AppendTable):
    """An append-only table optimized for reads by its integer ``day`` column.

    Each partition holds about a month; Parquet statistics let readers skip other days within it.
    """

    def append_days(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch idempotently and return its stored rows."""
        self._schema = rows.schema
        bucketed = rows.withColumn("bucket", floor(col("day") / DAYS_PER_BUCKET))
        writer = bucketed.sortWithinPartitions("bucket", "day").write.partitionBy(
            "bucket"
        )
        return self.read_part(self._commit(writer.parquet, batch_id)).drop("bucket")

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read the given days. Unless ``days`` is empty, at least one of them must have rows."""
        buckets = ",".join({str(day // DAYS_PER_BUCKET) for day in days})
        paths = [f"{self.path}/{self.label}=*/bucket={{{buckets}}}"] if days else []
        return self._read(*paths).filter(col("day").isin(*days))
