"""General-purpose column expressions."""

import json
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    avg,
    from_json,
    inline,
    isnan,
    isnull,
    lit,
    nanvl,
    struct,
    when,
)


def first_match(
    cases: Sequence[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, result) pairs, evaluated in order."""
    case_expr = when(*cases[0])
    for condition, result in cases[1:]:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def decode(value: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up a value in a static mapping. Unmapped values return ``default``; null stays null."""
    cases = [(value == key, result) for key, result in mapping.items()]
    return first_match([*cases, (value.isNotNull(), default)])


def bin_by_edges(value: Column, edges: Sequence[float]) -> Column:
    """Return the zero-based bin index, using ascending ``edges`` as inclusive upper bounds."""
    cases = [(value <= edge, bin_index) for bin_index, edge in enumerate(edges)]
    return first_match([*cases, (value.isNotNull(), len(edges))])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def is_missing(number: Column | str) -> Column:
    """Check whether a number is null or NaN."""
    return isnull(number) | isnan(number)


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return nanvl(number, lit(None).cast("double"))


def as_bit(flag: Column) -> Column:
    """Return 1 for true and 0 for false or null."""
    return when(flag, 1).otherwise(0)


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows that meet a condition, ignoring rows where it is null."""
    return avg(condition.cast("int"))


def text_array(strings: Sequence[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call instead of one per element."""
    return from_json(lit(json.dumps(list(strings))), "array<string>")


def number_array(numbers: Sequence[int]) -> Column:
    """Build an array literal of longs in the same way as ``text_array``."""
    return from_json(lit(json.dumps(list(numbers))), "array<long>")


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap expensive columns for a ``select`` so that each is evaluated once per row.

    Predicate pushdown through a plain projection copies the projected expression into every
    reference in the filter. Spark doesn't do this for the output of a generator.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )
