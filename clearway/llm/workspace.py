"""Manage intermediate tables in shared scratch storage and ship code to the Python workers."""

import io
import zipfile
from contextlib import ExitStack
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import clearway
from clearway.sources.folders import Folder, create_scratch_folder, temporary_folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKAGE_ARCHIVE = "clearway-workers.zip"


class Workspace:
    """Context manager that holds a job's named intermediate tables and deletes them on exit.

    Materialising a table truncates lineage, so losing an executor recomputes only the current step.
    """

    def __init__(self) -> None:
        self._folders: dict[str, ExitStack] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a table, replacing any existing table with the same name.

        ``rows`` can safely read from the table being replaced.
        """
        with ExitStack() as cleanup:
            stored_df = _write(
                rows, cleanup.enter_context(temporary_folder(rows.sparkSession))
            )
            self.release(name)
            self._folders[name] = cleanup.pop_all()
        return stored_df

    def release(self, *names: str) -> None:
        """Delete the named tables. They must not be read afterwards."""
        for name in set(names) & set(self._folders):
            self._folders.pop(name).close()


def keep(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` for the lifetime of the application, so results can depend on them."""
    return _write(rows, create_scratch_folder(rows.sparkSession))


def _write(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, freeing shuffle files without waiting for GC."""
    spark, path = rows.sparkSession, f"{folder}/rows"
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, regardless of the launch directory."""
    root = Path(clearway.__file__).parent
    is_shipped = any(
        name.endswith(PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles
    )
    # If the root is not a directory, the package came from an archive passed to spark-submit.
    if is_shipped or not root.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    target = Folder(spark, create_scratch_folder(spark)).child(PACKAGE_ARCHIVE)
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)
