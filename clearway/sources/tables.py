"""Read and write Parquet tables. Table ``name`` is stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from clearway.sources.folders import create_scratch_folder, temporary_folder
from clearway.sources.schemas import TABLE_SCHEMAS
from clearway.sources.sinks import RETAINED_VERSIONS, SnapshotTable

# Approximate input size per micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 * 1024**3


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read plain Parquet, or the current version of a table written by ``save_table``.

    Input tables are read with their declared schemas and contain exactly those columns.
    """
    schema = TABLE_SCHEMAS.get(name)
    rows = SnapshotTable(spark, table_path(folder, name), schema).read()
    return rows.select(*schema.names) if schema else rows


def save_table(
    rows: DataFrame,
    folder: str | None,
    name: str,
    kept_versions: int = RETAINED_VERSIONS,
) -> DataFrame:
    """Atomically replace a table and read it back. Uses scratch space if ``folder`` is None."""
    spark = rows.sparkSession
    path = table_path(folder or create_scratch_folder(spark), name)
    return SnapshotTable(spark, path, kept_versions=kept_versions).replace(rows)


def table_from_rows(
    spark: SparkSession, rows: list[dict], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with the given schema from a small list of dicts; missing keys are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes each file under a folder once, oldest first."""
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=BATCH_BYTES
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of an input table.

    For a snapshot table, only the current version is read; later versions are not picked up.
    """
    paths = SnapshotTable(spark, table_path(folder, name)).paths()
    # A glob lets one path match either a single file or several folders.
    patterns = ",".join(path.removeprefix(f"{folder}/") for path in paths)
    return (
        file_stream(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(f"{folder}/{{{patterns}}}")
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and read them back, so they survive executor loss."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(rows, folder)


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    path = table_path(folder, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several outputs, and unpersist it on exit."""
    rows.persist(level)
    try:
        yield rows
    finally:
        rows.unpersist()
