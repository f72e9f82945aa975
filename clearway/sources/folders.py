"""File system utilities for scratch folders and atomic commits."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession


class Folder:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme and host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self, prefix: str) -> list[str]:
        """List the names of entries that start with ``prefix``."""
        if not self._files.isDirectory(self._path):
            return []
        glob_filter = self.spark._jvm.org.apache.hadoop.fs.GlobFilter(f"{prefix}*")
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path, glob_filter)
        ]

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not exist yet."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_json(self, value: object) -> None:
        self.write_bytes(json.dumps(value).encode())

    def read_json(self):
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def _remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def is_local_master(spark: SparkSession) -> bool:
    """Return whether the session has a ``local`` master."""
    return spark.sparkContext.master.split("[")[0] == "local"


def _shared_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_master(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_scratch_root()


@cache
def _local_scratch_root() -> str:
    """Return a fallback scratch root for local mode, without changing the session config."""
    return f"file://{tempfile.mkdtemp(prefix='clearway-')}"


def create_scratch_folder(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = Folder(spark, f"{_shared_scratch_root(spark)}/clearway-{uuid.uuid4().hex}")
    folder.create()
    folder._remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it recursively when the context exits."""
    folder = Folder(spark, create_scratch_folder(spark))
    try:
        yield folder.path
    finally:
        folder._remove()


class NumberedParts:
    """Immutable, atomically committed subfolders named ``<label>=<number>``.

    A part is written to a hidden staging path and then renamed, so readers never see partial
    writes and a failed writer leaves earlier parts intact. Assumes a single writer at a time.
    """

    # Paths of the parts committed by this process, the only ones it is allowed to delete.
    _made_here: set[str] = set()

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.root = Folder(spark, path)
        self._prefix = f"{label}="

    def path(self, part_number: int) -> str:
        return f"{self.root.path}/{self._prefix}{part_number}"

    def has(self, part_number: int) -> bool:
        return Folder(self.root.spark, self.path(part_number)).exists()

    def numbers(self) -> list[int]:
        """Return all part numbers in ascending order."""
        names = self.root.names(self._prefix)
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def latest(self) -> int | None:
        """Return the highest part number, or None if there are no parts."""
        return max(self.numbers(), default=None)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def commit(
        self, write_fn: Callable[[str], None], part_number: int | None = None
    ) -> int:
        """Run ``write_fn`` on a staging path and commit the output as the given or next part.

        If the part already exists, as when a stream replays its last batch after a crash, it is
        kept. The write still runs, because Spark requires a stateful batch to be consumed.
        """
        if part_number is None:
            part_number = self.next_number()
        elif self.has(part_number + 1):
            raise ValueError(
                f"{self.root.path} is already past part {part_number}; "
                "it was written by a stream with another checkpoint"
            )
        with self.staging() as staging_folder:
            write_fn(staging_folder.path)
            part = Folder(self.root.spark, self.path(part_number))
            if not part.exists():
                staging_folder.move_to(part)
                self._made_here.add(part.path)
        return part_number

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a unique staging path under the root, hidden from readers and deleted on exit."""
        staging_folder = self.root.child(f"_staged-{uuid.uuid4().hex}")
        try:
            yield staging_folder
        finally:
            staging_folder._remove()

    def retire(self, part_numbers: Iterable[int]) -> None:
        """Delete superseded parts, but only those committed by this process."""
        for path in self._made_here.intersection(map(self.path, part_numbers)):
            self._made_here.remove(path)
            Folder(self.root.spark, path)._remove()
