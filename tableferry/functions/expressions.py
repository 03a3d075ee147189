"""Small building blocks for Column expressions."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    element_at,
    equal_null,
    get,
    lit,
    map_from_arrays,
    reverse,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

ASCII_WHITESPACE = " \t\n\v\f\r"


def column(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return get(transform(array(value), lambda x: func(x)), 0)


def trim(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(ASCII_WHITESPACE))


def lower(text: Column) -> Column:
    """Lowercase text, with an ASCII fast path that avoids loading Spark's Unicode case tables (seconds per JVM)."""
    return when(
        text.rlike(r"[\p{IsUppercase}\p{Lt}\p{Cn}&&[^A-Z]]"), F.lower(text)
    ).otherwise(translate(text, string.ascii_uppercase, string.ascii_lowercase))


def upper(text: Column) -> Column:
    """Uppercase text, with the same ASCII fast path as ``lower``."""
    return when(
        text.rlike(r"[\p{IsLowercase}\p{Lt}\p{Cn}&&[^a-z]]"), F.upper(text)
    ).otherwise(translate(text, string.ascii_lowercase, string.ascii_uppercase))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return text.rlike(r"\A\s*+\z")


def string_array(items: Iterable[str]) -> Column:
    """A literal ``array<string>``, typed even when it is empty."""
    return array(*map(lit, items)).cast("array<string>")


def string_map(entries: Mapping[str, str]) -> Column:
    """Build a ``map<string,string>`` literal that keeps its type when empty."""
    return map_from_arrays(string_array(entries), string_array(entries.values()))


def map_from_arrays_last_wins(keys: Column, values: Column) -> Column:
    """Build a map like ``map_from_arrays``, but keep the last value for a duplicate key instead of failing."""
    distinct_keys = array_distinct(keys)
    last_values = transform(
        distinct_keys,
        lambda key: element_at(values, -array_position(reverse(keys), key).cast("int")),
    )
    has_duplicates = size(distinct_keys) < size(keys)
    return when(has_duplicates, map_from_arrays(distinct_keys, last_values)).otherwise(
        map_from_arrays(keys, values)
    )


def struct_of(**fields: Column | str) -> Column:
    """Build a struct with the given field names. String values are treated as column names."""
    return struct(
        *(
            (col(value) if isinstance(value, str) else value).alias(name)
            for name, value in fields.items()
        )
    )


def or_empty(items: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def first_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that matches the predicate, or null if none does."""
    return get(F.filter(items, lambda item: predicate(item)), 0)


def null_safe_contains(items: Column, item: Column | str) -> Column:
    """Check whether the array contains the item, returning false where ``array_contains`` would return null."""
    return coalesce(array_contains(items, item), lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Check for null-safe inequality, like SQL's ``IS DISTINCT FROM``."""
    return ~equal_null(left, right)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Returns false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def first_matching_label(
    conditions: Mapping[Any, Column], default: Any = None
) -> Column:
    """Return the label of the first true condition, or the default if none is true."""
    case_expr = F
    for label, condition in conditions.items():
        case_expr = case_expr.when(condition, lit(label))
    return case_expr.otherwise(lit(default))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    labels = array(
        *(when(condition, lit(label)) for label, condition in conditions.items())
    )
    return array_except(labels.cast("array<string>"), array(lit(None).cast("string")))


def bucket_index(value: Column, boundaries: Column, max_boundaries: int) -> Column:
    """Count the ``boundaries`` at or below the value using binary search. They must be sorted ascending."""
    steps = [1 << bit for bit in reversed(range(max(max_boundaries, 1).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda acc, step: when(
            try_element_at(boundaries, acc + step) <= value, acc + step
        ).otherwise(acc),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in exact decimal seconds, independent of the session time zone."""
    return (end - start).cast("decimal(20,6)")
