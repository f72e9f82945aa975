"""Data in the sources' own column names, such as ``Temperature(F)``, matched by name."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lit,
    lower,
    map_keys,
    map_values,
    regexp_replace,
    replace,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StructField, StructType

from clearway.functions.values import with_pushdown_barrier, decode
from clearway.sources.schemas import REPORT_SCHEMA
from clearway.sources.tables import file_stream

# Source names that differ from the canonical names by more than case and unit formatting.
_COLUMN_RENAMES = {
    "id": "accident_id",
    "source": "source_name",
    "stop": "stop_sign",
    "timezone": "timezone_name",
}
_UNIT_PATTERN = r"\((.+)\)"


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read well-formed CSV files that share a header; a malformed line fails the job.

    All columns are strings unless ``infer_types`` is set, which takes an extra pass.
    """
    return spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        inferSchema=infer_types,
        escape='"',
        mode="FAILFAST",
        recursiveFileLookup=True,
    )


def column_name(source_name: str) -> str:
    """Normalize a source column name, e.g. ``Humidity(%)`` to ``humidity_pct``."""
    name = re.sub(_UNIT_PATTERN, r"_\1", source_name.replace("%", "pct")).lower()
    return _COLUMN_RENAMES.get(name, name)


def column_names(source_names: Column) -> Column:
    """Normalize an array column of source names using the same rules as ``column_name``."""

    def normalize_name(source_name: Column) -> Column:
        percent_replaced = replace(source_name, lit("%"), lit("pct"))
        return lower(regexp_replace(percent_replaced, _UNIT_PATTERN, "_$1"))

    names = transform(source_names, normalize_name)
    return transform(names, lambda name: coalesce(decode(name, _COLUMN_RENAMES), name))


def parse_numeric_id(source_id: Column) -> Column:
    """Return the numeric part of an id such as ``A-17``, or null if it can't be parsed."""
    return regexp_replace(source_id.cast("string"), r"\A\p{Alpha}+-?", "").try_cast(
        "long"
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match a schema such as ``ACCIDENT_SCHEMA`` or ``REPORT_SCHEMA``.

    Extra columns are dropped. Missing columns and values that fail to cast become null, and the
    prefix is stripped from accident ids such as ``A-17``.
    """
    renamed = df.toDF(*map(column_name, df.columns))

    def cast_field(field: StructField) -> Column:
        column = col(field.name) if field.name in renamed.columns else lit(None)
        if field.name == "accident_id":
            column = parse_numeric_id(column)
        return column.try_cast(field.dataType).alias(field.name)

    return renamed.select(*map(cast_field, schema))


def stream_json_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Stream JSON Lines files landing in a folder as ``REPORT_SCHEMA`` rows.

    Fields may use canonical or source names. Values that fail to cast become null, as do all
    fields of a line that isn't a JSON object. A report without an id keeps its original line in
    ``raw_text``, so it can be traced if rejected.
    """
    lines = file_stream(spark).text(folder).filter(trim("value") != "")
    parsed = lines.select(
        "value", with_pushdown_barrier(fields=from_json("value", "map<string,string>"))
    )
    names = column_names(map_keys("fields"))
    values = map_values("fields")
    normalized = parsed.select(
        "value", with_pushdown_barrier(names=names, texts=values)
    )

    def extract_field(field: StructField) -> Column:
        index = array_position("names", field.name).cast("int") - 1
        return get("texts", index).try_cast(field.dataType).alias(field.name)

    reports = normalized.select(
        *map(extract_field, REPORT_SCHEMA), col("value").alias("raw_text")
    )
    return reports.withColumn("raw_text", when(isnull("event_id"), col("raw_text")))
