"""Read and parse web archive records in the WARC format (ISO 28500)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from clearway.llm.columns import let
from clearway.llm.workspace import ship_package
from clearway.operators.joins import unique_column_name

BLANK_LINE = "\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b"
CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,10})[ \t]*\r?$")
BATCH_BYTES = 16 * 1024**2


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file`` name and raw ``record``.

    Each file (at most 2 GB on disk) is decompressed record by record in a single task. A truncated
    or corrupt file yields the records before the error, followed by one partial or null record.
    """
    ship_package(spark)

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for records in _batch_records(
                    _iter_records(_open_decompressed(content.as_buffer()))
                ):
                    columns = [
                        pa.repeat(file_path, len(records)),
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["file", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_records, "file string, record binary")


def _open_decompressed(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(pa.BufferReader(content))
    return gzip.open(stream) if stream.peek(2).startswith(GZIP_MAGIC) else stream


def _iter_records(stream: BinaryIO) -> Iterator[bytes | None]:
    try:
        for first_line in stream:
            if first_line.startswith(b"WARC/"):
                lines = [first_line]
                while lines[-1].strip():
                    lines.append(stream.readline())
                head = b"".join(lines)
                length_match = CONTENT_LENGTH_PATTERN.search(head)
                yield head + stream.read(int(length_match[1]) if length_match else 0)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _batch_records(records: Iterator[bytes | None]) -> Iterator[list]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record or b"")
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    yield batch


def parse_records(records: DataFrame) -> DataFrame:
    """Replace the raw ``record`` column with its parsed fields.

    Adds record_id, warc_type, target_uri, warc_date, profile and ``is_complete`` (neither marked as
    truncated nor shorter than its Content-Length). HTTP responses also populate http_status,
    http_headers (ordered name/value pairs) and payload. Missing or malformed fields are null.
    """

    def parse_fields(warc: Column) -> Column:
        head = warc["head"]
        content_length = _get_header_value(head, "Content-Length").try_cast("int")
        is_truncated = _get_header_value(head, "WARC-Truncated").isNotNull()
        is_complete = (octet_length(warc["body"]) >= content_length) & ~is_truncated

        def build_record(http: Column) -> Column:
            status = regexp_extract(
                http["head"], r"^HTTP/[0-9.]+ +([0-9]{3})", 1
            ).try_cast("int")
            return struct(
                _get_header_value(head, "WARC-Record-ID").alias("record_id"),
                lower(_get_header_value(head, "WARC-Type")).alias("warc_type"),
                _get_header_value(head, "WARC-Target-URI").alias("target_uri"),
                _get_header_value(head, "WARC-Date")
                .try_cast("timestamp")
                .alias("warc_date"),
                _get_header_value(head, "WARC-Profile").alias("profile"),
                coalesce(is_complete, lit(False)).alias("is_complete"),
                status.alias("http_status"),
                when(status.isNotNull(), _parse_headers(http["head"])).alias(
                    "http_headers"
                ),
                when(status.isNotNull(), http["body"]).alias("payload"),
            )

        return let(
            let(substring(warc["body"], 1, content_length), _split_head_and_body),
            build_record,
        )

    # Wrap in a generator (explode) so each record is parsed once, however many fields are used.
    parsed_col = unique_column_name(records, "parsed")
    parse_expr = explode(
        array(let(let(col("record"), _split_head_and_body), parse_fields))
    )
    df = records.withColumn(parsed_col, parse_expr)
    field_names = df.schema[parsed_col].dataType.names
    return df.withColumns({name: col(parsed_col)[name] for name in field_names}).drop(
        parsed_col, "record"
    )


def header(headers: Column, name: str) -> Column:
    """Return the value of the first header matching ``name``, ignoring case."""
    return get(
        F.filter(headers, lambda entry: lower(entry["name"]) == name.lower()), 0
    )["value"]


def _split_head_and_body(message: Column) -> Column:
    """Split a binary message at the first blank line and unfold header continuation lines."""
    raw_head = substring_index(message.cast("string"), BLANK_LINE, 1)
    body_start = octet_length(raw_head) + len(BLANK_LINE) + 1
    head = regexp_replace(make_valid_utf8(raw_head), r"\r\n[ \t]+", " ")
    return struct(head.alias("head"), substr(message, body_start).alias("body"))


def _get_header_value(head: Column, name: str) -> Column:
    value = regexp_extract(head, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1)
    return let(rtrim(value), lambda trimmed: when(trimmed != "", trimmed))


def _parse_headers(head: Column) -> Column:
    def parse_line(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(name.alias("name"), value.alias("value"))

    return transform(
        regexp_extract_all(head, lit(r"\n([^:\r\n]+:[^\r\n]*)"), 1), parse_line
    )
