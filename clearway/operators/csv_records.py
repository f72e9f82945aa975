"""Parse CSV export lines into typed accident records and validate each line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from clearway.functions import severity
from clearway.functions.csv_fields import RANGE_ERROR, has_field_count, parse_csv_record
from clearway.functions.values import with_pushdown_barrier
from clearway.operators.joins import salted_join
from clearway.sources.exports import extract_headers
from clearway.sources.schemas import ACCIDENT_SCHEMA
from clearway.sources.sinks import MultipartTable

SKIPPED, ACCEPTED = "skipped", "accepted"
REJECTION_REASONS = BAD_SHAPE, BAD_TYPE, BAD_REQUIRED = (
    "bad_shape",
    "bad_type",
    "bad_required",
)
VERDICTS = (SKIPPED, *REJECTION_REASONS, ACCEPTED)


def has_required_fields(accident_id: Column, severity_level: Column) -> Column:
    """Check that an accident has the ID and valid severity required by the history table."""
    return accident_id.isNotNull() & severity_level.isin(*severity.NAMES)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines and assign each the first matching status in ``VERDICTS``.

    The result has file_name, position, verdict and the ``ACCIDENT_SCHEMA`` columns. Raw text is
    kept only for rejected lines, in the ``rejection`` struct. Without an ``is_header`` column,
    headers are rejected like any other invalid line. ``rejected_lines`` then filters them out of
    that small set, which avoids reading each file twice.
    """
    text, record = col("line_text"), col("record")
    is_header = col("is_header") if "is_header" in lines.columns else lit(False)
    verdict_expr = (
        when(is_header | (text == ""), SKIPPED)
        .when(record.isNull() & ~has_field_count(text, len(ACCIDENT_SCHEMA)), BAD_SHAPE)
        .when(record.isNull() | record[RANGE_ERROR].isNotNull(), BAD_TYPE)
        .when(has_required_fields(record["accident_id"], record["severity"]), ACCEPTED)
        .otherwise(BAD_REQUIRED)
    )
    parsed = lines.select(
        "*", with_pushdown_barrier(record=parse_csv_record(text, ACCIDENT_SCHEMA))
    )
    verdict = verdict_expr.alias("verdict")
    validated = parsed.select("file_name", "position", text, verdict, "record.*")
    return with_rejections(validated.drop(RANGE_ERROR))


def with_rejections(validated: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a ``rejection`` struct (text and reason), null unless rejected."""
    verdict = col("verdict")
    rejection = struct("line_text", verdict.alias("reason"))
    is_rejected = ~verdict.isin(SKIPPED, ACCEPTED)
    return validated.withColumn("rejection", when(is_rejected, rejection)).drop(
        "line_text"
    )


def filter_accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated.filter(col("verdict") == ACCEPTED).drop("verdict", "rejection")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Extract quarantine records (file_name, raw line_text, reason) from all materialized lines."""
    lines = validated.select("file_name", "position", "rejection.*")
    rejected = lines.filter(isnotnull("reason"))
    with_headers = salted_join(
        rejected, extract_headers(lines), ["file_name"], "position"
    )
    is_header = col("line_text").eqNullSafe(col("header"))
    return with_headers.filter(~is_header).select("file_name", "line_text", "reason")


def write_validated_lines(
    validated: DataFrame,
    history: MultipartTable,
    quarantine: MultipartTable,
    part_no: int | None = None,
) -> None:
    """Write accepted lines to history and rejected lines to quarantine, evaluating the input once.

    The history files also contain lineage columns that the table's declared schema omits.
    """
    history.write_sifted(
        validated,
        keep=col("verdict") == ACCEPTED,
        set_aside=lambda written: quarantine.write(rejected_lines(written), part_no),
        number=part_no,
    )
