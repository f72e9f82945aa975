"""Small helpers for building column expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, lit, sequence, size, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once even if it is used inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def places(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` isn't positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def count_where(values: Column, condition: Callable[..., Column]) -> Column:
    return size(F.filter(values, condition))


def total(values: Column, func: Callable[[Column], Column]) -> Column:
    """Sum an integer-valued function over an array, returning a long."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + func(x))
