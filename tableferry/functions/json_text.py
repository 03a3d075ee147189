"""Helpers for editing already validated JSON while preserving unmodified values verbatim.

An object is represented by its *member texts*: a map, in document order, from each member's name to
the raw JSON text of its value. This preserves arbitrary-precision numbers and nested member order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    create_map,
    expr,
    get,
    isnotnull,
    isnull,
    json_object_keys,
    length,
    lit,
    ltrim,
    map_entries,
    map_filter,
    map_zip_with,
    parse_json,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    when,
)

from tableferry.functions.expressions import (
    bind,
    first_matching_label,
    map_from_arrays_last_wins,
    struct_of,
)

_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Skip shallow containers in one match. This is only an optimization: deeper ones are scanned segment by segment.
_SHALLOW_CONTAINER = reduce(
    lambda inner, _: rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|{inner})*+[\]}}]',
    range(5),
    "(?!)",
)
_NEXT_SHALLOW_VALUE = (
    rf"\G[{{,]\s*+{_STRING}\s*+:\s*+({_STRING}|{_SHALLOW_CONTAINER}|[\w.+-]++)\s*+"
)
# Matches a bracket, comma or colon, plus any following text that leaves the nesting depth unchanged.
_STRUCTURAL_SEGMENT = (
    rf'[\[\]{{}},:](?:{_STRING}|[^"\[\]{{}},:]++|{_SHALLOW_CONTAINER})*+'
)
_SCALAR_OR_OTHER = rf'{_STRING}|[-\d][-+.\deE]*+|[^-"\d]++'
_NEXT_SPACE = rf'\G((?:{_STRING}|[^"\s]++)*+)\s++'

# Tracks nesting depth across segments to find the colon before each top-level value and the delimiter after it.
_EXTRACT_VALUES_SQL = r"""
    object -> aggregate(
        object.steps,
        named_struct('depth', 0, 'at', 1, 'edges', cast(array() AS array<int>)),
        (seen, step) -> named_struct(
            'depth', seen.depth + decode(left(step, 1), '{', 1, '[', 1, '}', -1, ']', -1, 0),
            'at', seen.at + octet_length(step),
            'edges', if(seen.depth = 1 AND left(step, 1) IN (':', ',', '}'), seen.edges || array(seen.at), seen.edges)
        ),
        seen -> transform(object.names, (name, i) -> btrim(
            string(substr(object.bytes, seen.edges[2 * i] + 1, seen.edges[2 * i + 1] - seen.edges[2 * i] - 1)),
            ' \t\r\n'
        ))
    )
"""


def member_texts(text: Column) -> Column:
    """Split an already trimmed JSON object into member texts. Returns an empty map for null or non-objects."""

    def split_members(source: Column) -> Column:
        def build_member_map(arrays: Column) -> Column:
            names, shallow_values = arrays[0], arrays[1]
            values = when(
                size(shallow_values) == size(names), shallow_values
            ).otherwise(_extract_values_at_any_depth(source, names))
            return bind(
                values, lambda raw_values: map_from_arrays_last_wins(names, raw_values)
            )

        names_and_values = array(
            json_object_keys(source),
            regexp_extract_all(source, lit(_NEXT_SHALLOW_VALUE)),
        )
        return when(
            source.startswith("{"), bind(names_and_values, build_member_map)
        ).otherwise(create_map())

    return bind(text, split_members)


def _extract_values_at_any_depth(source: Column, names: Column) -> Column:
    scan_input = struct_of(
        names=names,
        steps=regexp_extract_all(source, lit(_STRUCTURAL_SEGMENT), 0),
        bytes=source.cast("binary"),
    )
    return call_function("transform", array(scan_input), expr(_EXTRACT_VALUES_SQL))[0]


def kind(text: Column) -> Column:
    """Return a value's JSON type, or "null" if missing. Any number without a fraction or exponent is an integer."""
    type_conditions = {
        "string": text.startswith('"'),
        "null": isnull(text) | (text == "null"),
        "boolean": text.isin("true", "false"),
        "object": text.startswith("{"),
        "array": text.startswith("["),
        "number": text.contains(".") | text.contains("e") | text.contains("E"),
    }
    return first_matching_label(type_conditions, "integer")


def member_kinds(members: Column) -> Column:
    """Map each member name to the JSON type of its value."""
    return transform_values(members, lambda _, text: kind(text))


def unquote(text: Column) -> Column:
    """Decode a JSON string literal, leaving any other value's text unchanged."""
    return when(text.startswith('"'), parse_json(text).cast("string")).otherwise(text)


def identity(text: Column) -> Column:
    """Build a canonical comparison key that ignores escaping, member order and number formatting."""

    def to_tagged_string(token: Column) -> Column:
        return (
            when(token.startswith('"'), concat(lit('"s'), substr(token, lit(2))))
            .when(
                token.rlike(r"\A[-\d]"),
                concat(lit('"n'), _canonicalize_number(token), lit('"')),
            )
            .otherwise(token)
        )

    # Parsing to a variant sorts members and resolves escapes. It would also round numbers, so encode them as strings.
    tagged_json = array_join(
        transform(regexp_extract_all(text, lit(_SCALAR_OR_OTHER), 0), to_tagged_string),
        "",
    )
    return bind(
        tagged_json, lambda value: coalesce(to_json(try_parse_json(value)), value)
    )


def _canonicalize_number(number: Column) -> Column:
    """Normalize a number to its sign, significant digits and a base-10 exponent that locates the first digit."""

    def to_scientific_notation(parts: Column) -> Column:
        mantissa = ltrim(parts[0], lit("-"))
        digits = replace(mantissa, lit("."))
        leading_zeros = length(digits) - length(ltrim(digits, lit("0")))
        exponent = coalesce(get(parts, 1), lit("0")).try_cast("decimal(37)")
        adjusted_exponent = exponent + (
            length(substring_index(mantissa, ".", 1)) - leading_zeros
        )
        sign = when(number.startswith("-"), "-").otherwise("")
        canonical = concat(
            sign, btrim(digits, lit("0")), lit("e"), adjusted_exponent.cast("string")
        )
        return when(leading_zeros == length(digits), "0").otherwise(
            coalesce(canonical, number)
        )

    return bind(split(number, "[eE]"), to_scientific_notation)


def member_text(members: Column, name: str) -> Column:
    """Return a member's raw JSON text, or null if it is missing."""
    return try_element_at(members, lit(name))


def nested_texts(members: Column, name: str) -> Column:
    """Return the member texts of the nested object under ``name``."""
    return member_texts(member_text(members, name))


def with_members(members: Column, updates: Mapping[str, Column]) -> Column:
    """Add or replace member texts, preserving the order of existing members. Null updates are ignored."""
    update_map = create_map(
        *(part for name, text in updates.items() for part in (lit(name), text))
    )
    merged = map_zip_with(members, update_map, lambda _, old, new: coalesce(new, old))
    return map_filter(merged, lambda _, text: isnotnull(text))


def quote(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    needs_escapes = text.rlike(r'["\\\x00-\x1f]')
    return when(needs_escapes, to_json(text.cast("variant"))).otherwise(
        concat(lit('"'), text, lit('"'))
    )


def render_object(members: Column) -> Column:
    """Serialize member texts as a JSON object."""
    parts = transform(
        map_entries(members),
        lambda entry: concat_ws(":", quote(entry["key"]), entry["value"]),
    )
    return concat(lit("{"), array_join(parts, ","), lit("}"))


def compact(text: Column) -> Column:
    """Minify JSON text by removing whitespace outside string literals."""
    return regexp_replace(text, _NEXT_SPACE, "$1")
