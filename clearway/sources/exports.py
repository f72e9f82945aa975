"""CSV exports of historical accidents.

Ingestion operates on *export lines*: rows of ``file_name``, ``position`` (an array used as the sort
key within a file) and ``line_text``. They are read from CSV files, or from the archive table, which
stores one row per line. The first line of each file is its header.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    floor,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    zeroifnull,
)

from clearway.operators.sizing import join_lookup, materialize_if_large
from clearway.sources.folders import Folder, NumberedParts
from clearway.sources.tables import file_stream, stored

# An unpacked export is split into files of at most this many lines (about 100 MB).
LINES_PER_FILE = 250_000
_UNPACKED_PATH_PATTERN = r"/file_name=([^/]+)/piece=(\d+)/[^/]+\z"


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files under a folder as export lines. Large files are split across tasks.

    ``file_name`` is the path relative to the folder. Lines end with LF or CRLF; a lone CR is data.
    """
    text = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return as_export_lines(_with_file_metadata(text, folder))


def stream_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the text of files landing in a folder; pass each batch to ``as_export_lines``."""
    return _with_file_metadata(file_stream(spark).text(folder, lineSep="\n"), folder)


def _with_file_metadata(text: DataFrame, folder: str) -> DataFrame:
    path = _decode_path(
        regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    )
    root = f"{Folder(text.sparkSession, folder).absolute_path()}/"
    chunk_id = regexp_extract(path, _UNPACKED_PATH_PATTERN, 2).try_cast("long")
    file_name = (
        when(
            chunk_id.isNotNull(),
            _decode_path(regexp_extract(path, _UNPACKED_PATH_PATTERN, 1)),
        )
        .when(path.startswith(root), substr(path, lit(len(root) + 1)))
        .otherwise(substring_index(path, "/", -1))
    )
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return text.select(
        file_name.alias("file_name"),
        array(zeroifnull(chunk_id), "_metadata.file_block_start").alias("split"),
        line_without_cr.alias("line_text"),
    )


def _decode_path(path: Column) -> Column:
    return url_decode(replace(path, lit("+"), lit("%2B")))


def as_export_lines(text: DataFrame) -> DataFrame:
    """Convert text to export lines. The input must come from whole files, before any shuffle."""
    position = array_append("split", monotonically_increasing_id())
    return text.select("file_name", position.alias("position"), "line_text")


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return the ``header`` of each ``file_name`` from already materialized export lines."""
    return lines.groupBy("file_name").agg(
        min_by("line_text", "position").alias("header")
    )


@contextmanager
def stored_with_headers(lines: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield materialized export lines and their headers, scanning the files only once."""
    with stored(lines) as stored_lines, stored(
        extract_headers(stored_lines)
    ) as headers:
        yield stored_lines, headers


def extract_archive_headers(archive: DataFrame) -> DataFrame:
    """Return the ``header`` of each ``file_name`` in the archive."""
    headers = archive.filter(col("line_no") == 1)
    return materialize_if_large(
        headers.select("file_name", col("line_text").alias("header"))
    )


def archive_to_export_lines(archive: DataFrame) -> DataFrame:
    """Convert the archive to export lines; ``is_header`` flags headers, including repeated ones."""
    return join_lookup(archive, extract_archive_headers(archive), "file_name").select(
        "file_name",
        array("line_no").alias("position"),
        "line_text",
        col("line_text").eqNullSafe(col("header")).alias("is_header"),
    )


def unpack_archive(archive: DataFrame, folder: str, **outer_partitions: Column) -> None:
    """Write archived exports back to CSV files in a new folder for re-ingestion.

    Each export becomes a subfolder of one or more files that all start with its header, so no
    single task has to write a huge export. The files are read back under the original export name.
    Lines end with CRLF to preserve any trailing CR in the data. ``outer_partitions`` adds top-level
    partition columns derived from the export name.
    """
    lines = archive.withColumn("piece", floor((col("line_no") - 1) / LINES_PER_FILE))
    chunks = lines.select("file_name", "piece").distinct()
    headers = chunks.join(extract_archive_headers(archive), "file_name", "left").select(
        *chunks.columns,
        lit(None).cast("long").alias("line_no"),
        coalesce("header", lit("")).alias("line_text"),
    )
    partition_cols = [*outer_partitions, *chunks.columns]
    (
        headers.unionByName(lines.filter(col("line_no") != 1))
        .repartition(*chunks.columns)
        .withColumns(outer_partitions)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("line_no"))
        .select(*partition_cols, concat("line_text", lit("\r")))
        .write.partitionBy(*partition_cols)
        .text(folder)
    )


def stream_archive(archive: DataFrame, folder: str) -> DataFrame:
    """Stream archived exports with ``stream_export_text``, unpacking them on the first call."""
    unpacked = NumberedParts(archive.sparkSession, folder, "archive")
    if not unpacked.has(0):
        unpacked.commit(lambda path: unpack_archive(archive, path))
    return stream_export_text(archive.sparkSession, folder)
