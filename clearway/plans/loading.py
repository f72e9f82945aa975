"""Jobs that validate CSV exports and load them into the accident history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    count_distinct,
    count_if,
    posexplode,
    posexplode_outer,
    size,
    when,
    zeroifnull,
)

from clearway.functions.csv_fields import (
    compatible_type_mask,
    narrowest_type,
    split_fields,
)
from clearway.operators.csv_records import (
    ACCEPTED,
    VERDICTS,
    filter_accepted_lines,
    validate_lines,
    rejected_lines,
    write_validated_lines,
)
from clearway.operators.history import open_history_table, build_history_upserts
from clearway.operators.named_records import validate_accidents_by_header
from clearway.operators.sizing import join_lookup
from clearway.sources.buckets import KeyedTable
from clearway.sources.exports import (
    archive_to_export_lines,
    extract_archive_headers,
    read_export_lines,
    stored_with_headers,
    unpack_archive,
)
from clearway.sources.folders import create_scratch_folder
from clearway.sources.schemas import ACCIDENT_SCHEMA
from clearway.sources.sinks import SnapshotTable
from clearway.sources.tables import (
    materialize,
    read_table,
    save_table,
    stored,
    table_path,
)


def load_exports(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the accident_history and quarantine tables with the exports under ``csv_dir``."""
    history = SnapshotTable(
        spark, table_path(output_dir, "accident_history"), ACCIDENT_SCHEMA
    )
    quarantine = SnapshotTable(spark, table_path(output_dir, "quarantine"))
    write_validated_lines(
        validate_lines(read_export_lines(spark, csv_dir)), history, quarantine
    )
    return history.read()


def load_by_name(spark: SparkSession, csv_dir: str, output_dir: str) -> DataFrame:
    """Overwrite the accident_history table from CSV files, matching columns by header name.

    Columns and their order may vary between files. Rejected lines overwrite the quarantine table.
    """
    history = SnapshotTable(
        spark, table_path(output_dir, "accident_history"), ACCIDENT_SCHEMA
    )
    quarantine = SnapshotTable(spark, table_path(output_dir, "quarantine"))
    with stored_with_headers(read_export_lines(spark, csv_dir)) as (lines, headers):
        write_validated_lines(
            validate_accidents_by_header(lines, headers), history, quarantine
        )
    return history.read()


def unpack_exports_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived exports as CSV files into a scratch folder and return its path."""
    csv_dir = f"{create_scratch_folder(spark)}/exports"
    unpack_archive(read_table(spark, data_dir, "accident_csv_lines"), csv_dir)
    return csv_dir


def ingest_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the archived CSV exports into a typed history table, quarantining invalid lines."""
    csv_dir = unpack_exports_to_scratch(spark, data_dir)
    return load_exports(spark, csv_dir, output_dir or create_scratch_folder(spark))


def merge_exports(history: KeyedTable, lines: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the last accepted export line per accident into a table from ``open_history_table``.

    Only the affected id ranges are read and rewritten. Returns the full history with the
    ``merge_action`` applied to each row by this merge.
    """
    with stored(validate_lines(lines)) as validated:
        save_table(rejected_lines(validated), output_dir, "quarantine")
        with stored(
            build_history_upserts(filter_accepted_lines(validated), history)
        ) as upserts:
            action = when(col("is_known"), "replaced").otherwise("inserted")
            actions = materialize(
                upserts.select("accident_id", action.alias("merge_action"))
            )
            history.upsert(upserts)
    merged = join_lookup(
        history.read().select(ACCIDENT_SCHEMA.names), actions, "accident_id"
    )
    return merged.fillna({"merge_action": "kept"})


def merge_csv_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and updated accidents from the archived exports into the history table."""
    output_dir = output_dir or create_scratch_folder(spark)
    history = open_history_table(
        spark, output_dir, read_table(spark, data_dir, "accident_history")
    )
    return merge_exports(history, _read_archived_lines(spark, data_dir), output_dir)


def audit_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each archived export's accepted lines, skipped lines and rejections by reason."""
    verdict = col("verdict")
    accepted_start = when(verdict == ACCEPTED, col("start_time"))
    accepted_id = when(verdict == ACCEPTED, col("accident_id"))
    return (
        validate_lines(_read_archived_lines(spark, data_dir))
        .groupBy("file_name")
        .agg(
            count("*").alias("n_lines"),
            *(count_if(verdict == name).alias(f"n_{name}") for name in VERDICTS),
            count_distinct(accepted_id).alias("n_accident_ids"),
            F.min(accepted_start).alias("first_start"),
            F.max(accepted_start).alias("last_start"),
        )
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export's schema from all its values to show where malformed data changes types."""
    archive = read_table(spark, data_dir, "accident_csv_lines")
    headers = extract_archive_headers(archive).withColumn(
        "names", split_fields(col("header"))
    )
    header_lookup = headers.select(
        "file_name", "header", size("names").alias("n_columns")
    )
    line_text = col("line_text")
    is_record = (line_text != col("header")) & (size("fields") == col("n_columns"))
    record_fields = posexplode_outer(when(is_record, col("fields")))
    column_stats = (
        join_lookup(archive, header_lookup, "file_name")
        .withColumn("fields", split_fields(line_text))
        .select("file_name", record_fields.alias("place", "field"))
        .filter(col("field") != "")
        .groupBy("file_name", "place")
        .agg(
            bit_and(compatible_type_mask(col("field"))).alias("types"),
            count("*").alias("n"),
        )
    )
    columns = headers.select(
        "file_name", posexplode("names").alias("place", "column_name")
    )
    return columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (col("place") + 1).alias("column_no"),
        "column_name",
        narrowest_type(col("types")).alias("inferred_type"),
        zeroifnull("n").alias("n_values"),
    )


def _read_archived_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_to_export_lines(read_table(spark, data_dir, "accident_csv_lines"))
