"""Strict parsing and type inference for CSV lines.

Spark's CSV parser is lenient: it closes unterminated quotes, trims numbers, and accepts ``NaN`` or
``1d`` as a number and a bare date as a timestamp. Loads that must account for every line validate
its format before passing it to that parser.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import StructType

from clearway.functions.times import TIME_PATTERN
from clearway.functions.values import first_match

RANGE_ERROR = "range_error"

# The accepted format for each type. Possessive quantifiers keep the regex engine from backtracking
# or recursing on very long fields.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?",
    "timestamp_ntz": rf"{TIME_PATTERN}(?:\.\d++)?",
    "boolean": "(?i:true|false)",
}
_TEXT_FIELD = r'(?:[^",]++|"[^"]*+")*+'
_PLAIN_OR_QUOTED_FIELD = r'(?:(?:"[^"]*+")++|[^",]*+)'
_COMMA_AND_FIELD = r',((?:[^",]++|"[^"]*+"?)*+)'
_MAX_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss.nnnnnnnnn")

# Bit flags for the candidate types in schema inference, narrowest first.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "timestamp": 8, "boolean": 16}


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def split_fields(line: Column) -> Column:
    """Split a line on commas outside double quotes and unquote each field."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_COMMA_AND_FIELD))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"') & field.like('"%"'), unquoted).otherwise(field)


def has_field_count(line: Column, n_fields: int) -> Column:
    """Check whether the line has exactly ``n_fields`` fields and balanced quotes."""
    return _full_match(line, ",".join([_TEXT_FIELD] * n_fields))


def _matches_schema(line: Column, schema: StructType, string_pattern: str) -> Column:
    """Check that the field count matches the schema and each field is empty or fits its format.

    One regex match per line is much cheaper than one per field.
    """

    def field_pattern(type_name: str) -> str:
        if type_name == "string":
            return string_pattern
        return f'(?:{_TYPE_PATTERNS[type_name]}|"{_TYPE_PATTERNS[type_name]}"|""|)'

    return _full_match(
        line, ",".join(field_pattern(f.dataType.simpleString()) for f in schema)
    )


def to_quoted_csv_line(fields: Column) -> Column:
    """Serialize an array of fields as a CSV line with every field quoted."""
    escaped = transform(fields, lambda field: replace(field, lit('"'), lit('""')))
    return concat(lit('"'), array_join(escaped, '","'), lit('"'))


def parse_csv_record(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct, or return null if its format doesn't match the schema.

    Empty fields become null. The extra field ``RANGE_ERROR`` is set if a number overflows its
    type or a date is invalid.
    """
    validated_line = (
        when(_matches_schema(line, schema, _PLAIN_OR_QUOTED_FIELD), line)
        # Requote the fields, because Spark doesn't honour quotes that open mid-field.
        .when(
            _matches_schema(line, schema, _TEXT_FIELD),
            to_quoted_csv_line(split_fields(line)),
        )
    )
    schema_ddl = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    options = {"escape": '"', "columnNameOfCorruptRecord": RANGE_ERROR}
    return from_csv(validated_line, f"{schema_ddl}, {RANGE_ERROR} string", options)


def compatible_type_mask(field: Column) -> Column:
    """Return a bitmask of a non-empty field's compatible types, to aggregate with ``bit_and``."""

    def matches_type(type_name: str) -> Column:
        return _full_match(field, _TYPE_PATTERNS[type_name])

    bits = _TYPE_BITS
    integer_value = when(
        ~field.contains(".") & matches_type("bigint"), field.try_cast("bigint")
    )
    numeric_mask = (
        when(integer_value.isNull(), bits["double"])
        .when(
            integer_value.between(-(2**31), 2**31 - 1),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .otherwise(bits["bigint"] | bits["double"])
    )
    is_timestamp = (
        matches_type("timestamp_ntz")
        & (length(field) <= _MAX_TIMESTAMP_LENGTH)
        & field.try_cast("timestamp_ntz").isNotNull()
    )
    return (
        when(matches_type("boolean"), bits["boolean"])
        .when(matches_type("double"), numeric_mask)
        .when(is_timestamp, bits["timestamp"])
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the narrowest type name in a ``compatible_type_mask``, defaulting to 'string'."""
    cases = [(type_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()]
    return first_match(cases, "string")
