"""Parse CSV export lines into typed columns, resolving fields by each file's header."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    size,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from clearway.functions.csv_fields import (
    RANGE_ERROR,
    to_quoted_csv_line,
    parse_csv_record,
    split_fields,
)
from clearway.functions.values import with_pushdown_barrier
from clearway.operators.csv_records import (
    ACCEPTED,
    BAD_REQUIRED,
    BAD_SHAPE,
    BAD_TYPE,
    SKIPPED,
    has_required_fields,
    with_rejections,
)
from clearway.operators.sizing import join_lookup
from clearway.sources.foreign import column_names, parse_numeric_id
from clearway.sources.schemas import ACCIDENT_SCHEMA

MISSING_COLUMN = "missing_column"


def parse_fields_by_header(
    lines: DataFrame,
    headers: DataFrame,
    columns: Collection[str],
    require_all: bool = False,
) -> DataFrame:
    """Parse the given ``columns`` of ``ACCIDENT_SCHEMA`` from export lines and add a ``verdict``.

    Files may differ in column order and contain extra columns. A requested column missing from a
    file is null, or rejects the file's lines if ``require_all`` is set. The id is read as a string.
    """
    fields = [field for field in ACCIDENT_SCHEMA if field.name in columns]
    schema = StructType(
        [
            StructField(f.name, StringType()) if f.name == "accident_id" else f
            for f in fields
        ]
    )
    parsed_headers = headers.withColumn(
        "names", column_names(split_fields(col("header")))
    )
    indices = array(
        *(array_position("names", name).cast("int") - 1 for name in schema.names)
    )
    layouts = parsed_headers.select(
        *headers.columns, size("names").alias("width"), indices.alias("places")
    )

    text, record = col("line_text"), col("record")
    joined_df = join_lookup(lines, layouts, "file_name")
    split_df = joined_df.select("*", with_pushdown_barrier(fields=split_fields(text)))
    selected_fields = transform(
        "places", lambda index: coalesce(get("fields", index), lit(""))
    )
    reordered_df = split_df.select(
        "*", with_pushdown_barrier(reordered=to_quoted_csv_line(selected_fields))
    )
    parsed_df = reordered_df.select(
        "*", with_pushdown_barrier(record=parse_csv_record(col("reordered"), schema))
    )
    has_unclosed_quote = regexp_count(text, lit('"')) % 2 == 1
    verdict = (
        when((text == "") | (text == col("header")), SKIPPED)
        .when(has_unclosed_quote | ~size("fields").eqNullSafe(col("width")), BAD_SHAPE)
        .when(lit(require_all) & array_contains("places", -1), MISSING_COLUMN)
        .when(record.isNull() | record[RANGE_ERROR].isNotNull(), BAD_TYPE)
        .otherwise(ACCEPTED)
    )
    validated_df = parsed_df.select(
        "file_name", "position", text, verdict.alias("verdict"), "record.*"
    )
    return validated_df.drop(RANGE_ERROR)


def validate_accidents_by_header(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Validate like ``validate_lines``, but by header name. Strip the prefix of ids like ``A-17``."""
    accidents = parse_fields_by_header(lines, headers, ACCIDENT_SCHEMA.names)
    accidents = accidents.withColumn(
        "accident_id", parse_numeric_id(col("accident_id"))
    )
    return validate_with_condition(
        accidents, has_required_fields(col("accident_id"), col("severity"))
    )


def validate_with_condition(parsed_df: DataFrame, condition: Column) -> DataFrame:
    """Finish validating parsed lines, also rejecting those where ``condition`` is false or null."""
    fails_condition = (col("verdict") == ACCEPTED) & ~condition.eqNullSafe(True)
    verdict = when(fails_condition, BAD_REQUIRED).otherwise(col("verdict"))
    return with_rejections(parsed_df.withColumn("verdict", verdict))
