"""Strict, type-aware parsing of JSON objects.

``from_json`` alone is too lenient for messages from external producers: it ignores text after the
first value, returns partial results for malformed input, and coerces numbers and objects into
string fields. ``parse_json_strict`` accepts the result of a single parse only when none of that
can have happened, and reparses the few remaining records field by field.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from clearway.functions.values import any_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}
_CORRUPT_RECORD_FIELD = StructField("_error", StringType())
# Matches strings that from_json may have coerced from another JSON type.
_COERCED_TEXT = r'\A(?:[\[{"]|(?:true|false|-?\d[\d.eE+-]*+)\z)'


def iter_leaf_fields(schema: StructType) -> Iterator[tuple[str, str]]:
    """Yield the dotted path and type name of every leaf field in a nested schema."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from (
                (f"{field.name}.{path}", type_name)
                for path, type_name in iter_leaf_fields(field.dataType)
            )
        else:
            yield field.name, field.dataType.simpleString()


def parse_json_strict(text: Column, schema: StructType) -> Column:
    """Parse one JSON object into a struct, or null if invalid. Missing/mistyped fields are null."""
    return coalesce(_parse_well_formed(text, schema), _parse_via_variants(text, schema))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value.

    Only a single value parses both as the contents of an array and as the value of an object key.
    """
    parses_in_array = _parse_wrapped('{"values":[', text, "]}")["_error"].isNull()
    parses_in_object = _parse_wrapped('{"value":', text, "}")["_error"].isNull()
    return text.isNotNull() & parses_in_array & parses_in_object


def starts_as_object(text: Column) -> Column:
    """Check whether JSON text starts as an object rather than an array, a scalar or null."""
    return text.rlike(r"\A\s*+\{")


def _parse_wrapped(
    prefix: str, text: Column, suffix: str, *fields: StructField
) -> Column:
    wrapped = concat(lit(prefix), text, lit(suffix))
    return from_json(
        wrapped, StructType([*fields, _CORRUPT_RECORD_FIELD]), _STRICT_JSON_OPTIONS
    )


def _bind_parsed(parsed: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(parsed)``, binding a lambda variable to avoid reparsing on each reference."""
    return transform(array(parsed), func)[0]


def _parse_well_formed(text: Column, schema: StructType) -> Column:
    """Parse text that is unambiguously one JSON object matching the schema, else return null."""
    string_paths = [
        path.split(".")
        for path, type_name in iter_leaf_fields(schema)
        if type_name == "string"
    ]

    def extract_single_value(wrapper: Column) -> Column:
        value = get(wrapper["values"], 0)
        reject_conditions = [
            wrapper["_error"].isNotNull(),
            size(wrapper["values"]) != 1,
        ]
        reject_conditions += [
            reduce(getitem, path, value).rlike(_COERCED_TEXT) for path in string_paths
        ]
        return when(any_of(reject_conditions), None).otherwise(value)

    # Wrap in an array to detect trailing content; text without "]" can't close the array early.
    wrapper = _parse_wrapped(
        '{"values":[', text, "]}", StructField("values", ArrayType(schema))
    )
    return when(~text.contains("]"), _bind_parsed(wrapper, extract_single_value))


def _parse_via_variants(text: Column, schema: StructType) -> Column:
    """Parse fields as variants to preserve their JSON types, and cast those matching the schema."""
    variants = from_json(text, _to_variant_schema(schema))
    typed_record = _bind_parsed(variants, lambda record: _cast_variant(record, schema))
    return when(starts_as_object(text) & is_json(text), typed_record)


def _to_variant_schema(target_type: DataType) -> DataType:
    if isinstance(target_type, StructType):
        return StructType(
            [
                StructField(field.name, _to_variant_schema(field.dataType))
                for field in target_type
            ]
        )
    return VariantType()


def _cast_variant(value: Column, target_type: DataType) -> Column:
    if isinstance(target_type, StructType):
        return struct(
            *(
                _cast_variant(value[f.name], f.dataType).alias(f.name)
                for f in target_type
            )
        )
    variant_type = schema_of_variant(value)
    type_name = target_type.simpleString()
    if type_name == "double":
        # Numbers have several variant types, so exclude the only two others that cast to double.
        is_compatible = ~variant_type.isin("STRING", "BOOLEAN")
    else:
        is_compatible = variant_type == {"string": "STRING", "int": "BIGINT"}[type_name]
    return when(is_compatible, value.try_cast(type_name))
