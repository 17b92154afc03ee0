"""Column expression helpers for per-document arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression referenced inside a lambda for every array element, which takes
    quadratic time on long texts. Binding it to an outer lambda variable turns each reference into a lookup.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def concat_bytes(parts: Column) -> Column:
    """Concatenate an array of binaries in linear time. Casting to string and back preserves arbitrary bytes."""
    return F.array_join(parts.cast("array<string>"), "").cast("binary")


def sorted_distinct(values: Column) -> Column:
    """Sort and deduplicate an array. Avoids ``array_distinct``, which takes quadratic time on structs."""
    return bind(
        F.sort_array(values),
        lambda sorted_values: F.filter(
            sorted_values,
            lambda value, i: ~value.eqNullSafe(F.get(sorted_values, i - 1)),
        ),
    )
