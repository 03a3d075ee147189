"""Column expressions for strict JSON parsing.

Values are parsed as variants and never coerced: a member of the wrong JSON type returns null, so
``"12"`` is not an integer and ``12`` is not a string. Variants sort object members and serialize
``1.0`` as ``1``, so use ``json_text`` to rewrite documents.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_filter,
    regexp_extract,
    schema_of_variant,
    size,
    substring_index,
    transform,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from tableferry.functions.expressions import bind, or_empty, trim

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_object(text: Column) -> Column:
    """Parse text as a variant, returning null unless it is exactly one JSON object."""
    return _parse_single_object(text, "variant")


def parse_members(text: Column, *names: str) -> Column:
    """Parse the named members into a struct of variants, or null unless the text is exactly one JSON object.

    Other members are validated but not materialized, which makes this cheaper than ``parse_object``.
    """
    return _parse_single_object(
        text, "struct<{}>".format(", ".join(f"`{name}`: variant" for name in names))
    )


def _parse_single_object(text: Column, object_type: str) -> Column:
    # Spark's parsers ignore trailing content after the first value. To detect it, wrap the text in an array
    # and append its hash as a sentinel, then check that the parser read exactly one item and reached the sentinel.
    body = trim_document(text)
    sentinel = xxhash64(text)
    wrapped_json = concat(
        lit('{"items":['), body, lit('],"seal":'), sentinel.cast("string"), lit("}")
    )
    schema = f"items array<{object_type}>, seal bigint, corrupt string"

    def extract_single_item(parsed: Column) -> Column:
        items = parsed["items"]
        is_valid = (
            isnull(parsed["corrupt"])
            & (parsed["seal"] == sentinel)
            & (size(items) == 1)
        )
        return when(is_valid, get(items, 0))

    return when(
        body.startswith("{"),
        bind(
            from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS), extract_single_item
        ),
    )


def trim_document(text: Column) -> Column:
    """Trim a JSON document, with a fast path for the common case of an object with no surrounding whitespace."""
    return when(text.startswith("{") & text.endswith("}"), text).otherwise(trim(text))


def is_number(value: Column) -> Column:
    """Check for a JSON number. Telling large integers from decimals requires the raw text: see ``json_text.kind``."""
    return substring_index(schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def has_value(value: Column) -> Column:
    """Check that the value is neither missing nor JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def member(value: Column, *path: str) -> Column:
    """Return the nested member at ``path``, matching names exactly, or null if it is missing."""
    if all(re.fullmatch(r"[\w .-]+", name) for name in path):
        return try_variant_get(
            value, "$" + "".join(f"['{name}']" for name in path), "variant"
        )
    for name in path:
        value = try_element_at(as_object(value), lit(name))
    return value


def as_object(value: Column) -> Column:
    """Extract a JSON object as a map from name to variant, or null for other types."""
    return try_variant_get(value, "$", "map<string,variant>")


def members(value: Column) -> Column:
    """Extract a JSON object as a map from name to variant, or an empty map for other types."""
    return coalesce(as_object(value), create_map())


def as_array(value: Column) -> Column:
    """Extract a JSON array as an array of variants, or null for other types."""
    return try_variant_get(value, "$", "array<variant>")


def as_string(value: Column) -> Column:
    """Extract a JSON string, or null for other types."""
    return _as_scalar(value, "STRING")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean, or null for other types."""
    return _as_scalar(value, "BOOLEAN")


def as_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits, or null otherwise."""
    return _as_scalar(value, "BIGINT")


def _as_scalar(value: Column, type_name: str) -> Column:
    return when(
        schema_of_variant(value) == type_name, try_variant_get(value, "$", type_name)
    )


def as_whole_number(value: Column) -> Column:
    """Extract a 64-bit integer from a JSON integer or a string of ASCII digits, or null otherwise."""
    digits = regexp_extract(as_string(value), r"\A[0-9]+\z", 0)
    return coalesce(as_integer(value), digits.try_cast("bigint"))


def string_items(value: Column) -> Column:
    """Return the string elements of a JSON array in order, or an empty array for other types."""
    return or_empty(F.filter(transform(as_array(value), as_string), isnotnull))


def string_members(value: Column) -> Column:
    """Return the string-valued members of a JSON object as a map, or an empty map for other types."""
    strings = transform_values(members(value), lambda _, item: as_string(item))
    return map_filter(strings, lambda _, item: isnotnull(item))


def ordered_members(text: Column, *path: str) -> Column:
    """Return the members of the object at ``path`` in document order. Requires valid JSON and simple path names."""
    schema = reduce(
        lambda inner, name: f"struct<{name}: {inner}>",
        reversed(path),
        "map<string,variant>",
    )
    return coalesce(
        reduce(lambda outer, name: outer[name], path, from_json(text, schema)),
        create_map(),
    )
