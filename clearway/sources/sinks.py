"""Parquet tables with idempotent writes that are safe to retry after a crash.

Plain Parquet has no transactions: overwriting deletes the old table before the new one exists, and
appending a replayed micro-batch duplicates it. Here each write commits a numbered subfolder.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clearway.sources.folders import Folder, NumberedParts

# Number of versions to retain, so that active readers of older versions can finish.
RETAINED_VERSIONS = 3
# Written in versions that contain only some buckets; maps each bucket to the version storing it.
BUCKET_MANIFEST = "_buckets.json"


class MultipartTable:
    """A table stored as numbered Parquet folders (parts). Subclasses define which parts to read."""

    label = "batch"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._parts = NumberedParts(spark, path, self.label)

    def write(self, df: DataFrame, number: int | None = None) -> int:
        """Write ``df`` as the given or next part, skipping the write if that part exists."""
        self._schema = df.schema
        return self._commit(df.write.parquet, number)

    def write_sifted(
        self,
        df: DataFrame,
        keep: Column,
        set_aside: Callable[[DataFrame], object],
        number: int | None = None,
    ) -> int:
        """Pass all rows to the ``set_aside`` callback, then commit those matching ``keep``.

        A single partitioned write feeds both outputs, which avoids caching the whole DataFrame.
        """

        def write_part(path: str) -> None:
            with self._parts.staging() as staging:
                flagged_df = df.withColumn("kept", keep.eqNullSafe(True))
                flagged_df.write.partitionBy("kept").parquet(staging.path)
                accepted = staging.child("kept=true")
                rejected = staging.child("kept=false")
                accepted.create()
                rejected.create()
                set_aside(
                    self.spark.read.schema(df.schema).parquet(
                        accepted.path, rejected.path
                    )
                )
                accepted.move_to(Folder(self.spark, path))

        return self._commit(write_part, number)

    def has(self, number: int) -> bool:
        return self._parts.has(number)

    def read_part(self, number: int) -> DataFrame:
        """Read a single part."""
        return self._read(self._parts.path(number))

    def _commit(self, write_part: Callable[[str], None], number: int | None) -> int:
        self._refuse_other_layouts()
        return self._parts.commit(write_part, number)

    def _refuse_other_layouts(self) -> None:
        """Reject mixed table layouts, which would make readers miss or duplicate rows."""
        root = self._parts.root
        if root.is_file() or root.names("{version=,[!_.]*.parquet}"):
            raise ValueError(
                f"{self.path} is replaced as a whole, so a stream can't append to it"
            )

    def _read(self, *paths: str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self._schema).limit(0)
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*paths)


class SnapshotTable(MultipartTable):
    """A table that is replaced as a whole; its content is its greatest ``version=N`` folder.

    Plain Parquet at the path is its content until the first write, and is left as it is. If that
    is a single file, the versions lie beside it in ``<path>.versions``. Of the versions that this
    process writes, those that the last ``kept_versions`` no longer need are removed.
    """

    label = "version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        kept_versions: int = RETAINED_VERSIONS,
    ):
        super().__init__(spark, path, schema)
        self._kept_versions = max(1, kept_versions)
        if self._parts.root.is_file():
            self._parts = NumberedParts(spark, f"{path}.versions", self.label)

    def version(self) -> int | None:
        """Return the current version, or None before the first write."""
        return self._parts.latest()

    def exists(self) -> bool:
        folder = Folder(self.spark, self.path)
        return folder.is_file() or bool(folder.names("[!_.]"))

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Commit a new version, which may be derived from the previous one, and read it back.

        Streams pass the batch ID as the version, which makes replaying a batch idempotent.
        """
        return self.read(self.write(df, version))

    def with_previous(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union a micro-batch with the snapshot written by the previous batch, if any."""
        return (
            df.unionByName(self.read(batch_id - 1).select(df.columns))
            if batch_id
            else df
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given or current version."""
        return self._read(*self.paths(version))

    def paths(self, version: int | None = None) -> list[str]:
        """Return the data paths of the given or current version, for batch and stream readers."""
        version = self.version() if version is None else version
        if version is None:
            return [self.path]
        self._refuse_other_layouts()
        manifest = self.bucket_versions(version)
        return self._bucket_paths(manifest) if manifest else [self._parts.path(version)]

    def bucket_versions(self, version: int | None) -> dict[str, int] | None:
        """Return the bucket-to-version manifest as of ``version``, or None if not bucketed."""
        if version is None:
            return None
        manifest_file = Folder(self.spark, self._parts.path(version)).child(
            BUCKET_MANIFEST
        )
        return manifest_file.read_json() if manifest_file.exists() else None

    def superseded(self) -> dict[int, str]:
        """Return the paths of versions that no retained version references, from any writer."""
        versions = self._parts.numbers()
        in_use = set(versions[-self._kept_versions :])
        # Buckets only move to newer versions, so the oldest retained manifest lists every older
        # version still in use.
        in_use.update((self.bucket_versions(min(in_use, default=None)) or {}).values())
        return {
            version: self._parts.path(version)
            for version in versions
            if version not in in_use
        }

    def _bucket_paths(self, manifest: dict[str, int]) -> list[str]:
        return [
            f"{self._parts.path(part)}/bucket={bucket}"
            for bucket, part in manifest.items()
        ]

    def _commit(self, write_part: Callable[[str], None], number: int | None) -> int:
        number = super()._commit(write_part, number)
        self._parts.retire(self.superseded())
        return number

    def _refuse_other_layouts(self) -> None:
        if self._parts.root.names(f"{MultipartTable.label}="):
            raise ValueError(
                f"A stream appends to {self.path}, so it can't also have versions"
            )


class AppendTable(MultipartTable):
    """An append-only table with one ``batch=N`` folder per micro-batch."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""
        return self.read_part(self.write(df, batch_id))

    def read(self) -> DataFrame:
        """Read all committed batches. Requires a declared schema if there are none yet."""
        if self._schema and not self._parts.root.exists():
            return self._read()
        return self._read(self.path).drop(self.label)


class MergeTable(MultipartTable):
    """A keyed merge-on-read table that a stream can upsert into without a full rewrite per batch.

    Each batch writes a partial result, and ``merge`` combines them at read time; it must be
    associative and preserve the input columns. To limit the number of parts, every ``FAN_IN``-th
    batch compacts the last ``FAN_IN`` batches into its part, every ``FAN_IN**2``-th the last
    ``FAN_IN**2``, and so on. Over n batches a row is rewritten about log n times.
    """

    FAN_IN = 16

    def __init__(
        self, spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]
    ):
        super().__init__(spark, path)
        self._merge = merge
        self._superseded: list[int] = []

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table unless it is already committed. Batch IDs start at 0."""
        compacted_parts = self._chain(
            batch_id - 1, down_to=batch_id - self._span(batch_id)
        )
        if compacted_parts:
            df = df.unionByName(self._read(*map(self._parts.path, compacted_parts)))
        self.write(self._merge(df), batch_id)
        # Retain compacted parts until the next compaction, for active readers and batch replays.
        if compacted_parts and compacted_parts != self._superseded:
            self._parts.retire(self._superseded)
            self._superseded = compacted_parts

    def read(self) -> DataFrame:
        latest = self._parts.latest()
        if latest is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        parts = self._chain(latest)
        df = self._read(*map(self._parts.path, parts))
        return self._merge(df) if len(parts) > 1 else df

    def _span(self, batch_id: int) -> int:
        """Return the number of batches covered by this batch's part, ending at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.FAN_IN) == 0:
            span *= self.FAN_IN
        return span

    def _chain(self, batch_id: int, down_to: int = -1) -> list[int]:
        """Return the parts that cover each batch in ``(down_to, batch_id]`` exactly once."""
        parts = []
        while batch_id > down_to:
            parts.append(batch_id)
            batch_id -= self._span(batch_id)
        return parts


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that groups by ``keys`` and sums all other columns."""

    def merge(df: DataFrame) -> DataFrame:
        counter_cols = [name for name in df.columns if name not in keys]
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )

    return merge
