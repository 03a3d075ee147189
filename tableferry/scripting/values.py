"""Conversion between Arrow columns and the Python values that row scripts receive and return."""

from __future__ import annotations

import base64
import json
from contextlib import suppress
from datetime import UTC, date, datetime, time
from decimal import ROUND_HALF_UP, Context, Decimal
from typing import Any
from uuid import UUID

import pyarrow as pa
import pyarrow.compute as pc

from tableferry.functions.inference import LONG_INTEGER, WIDE_INTEGER

# Decimals with up to this many digits round-trip through a float without losing precision.
FLOAT_DIGITS = 15

CONVERSION_ERRORS = (
    TypeError,
    ValueError,
    ArithmeticError,
    RecursionError,
    pa.ArrowException,
)


class ExactNumber(float):
    """A high-precision decimal that acts as a float in script arithmetic but keeps its exact value when copied."""

    exact: Decimal

    def __new__(cls, exact: Decimal) -> ExactNumber:
        number = float.__new__(cls, exact)
        number.exact = exact
        return number


def native_values(array: pa.Array) -> list:
    """Convert an Arrow array to a list of native Python values."""
    is_int_or_float = pa.types.is_integer(array.type) or pa.types.is_floating(
        array.type
    )
    if pa.types.is_string(array.type) or (is_int_or_float and not array.null_count):
        return array.to_numpy(zero_copy_only=False).tolist()
    return array.to_pylist(maps_as_pydicts="lossy")


def json_values(array: pa.Array) -> list:
    """Convert an Arrow array to JSON-compatible values: floats for decimals, ISO strings for dates and times."""
    if pa.types.is_timestamp(array.type):
        iso_strings = pc.replace_substring(
            array.cast(pa.timestamp("us")).cast(pa.string()), " ", "T"
        )
        return native_values(
            pc.binary_join_element_wise(iso_strings, "+00:00", "")
            if array.type.tz
            else iso_strings
        )
    if pa.types.is_date(array.type):
        return native_values(array.cast(pa.string()))
    if pa.types.is_decimal(array.type) and array.type.precision <= FLOAT_DIGITS:
        return native_values(array.cast(pa.string()).cast(pa.float64()))
    if (
        pa.types.is_nested(array.type)
        or pa.types.is_decimal(array.type)
        or pa.types.is_binary(array.type)
    ):
        return [_to_json_compatible(value) for value in native_values(array)]
    return native_values(array)


def _to_json_compatible(value: Any) -> Any:
    match value:
        case dict():
            return {key: _to_json_compatible(item) for key, item in value.items()}
        case list():
            return [_to_json_compatible(item) for item in value]
        case Decimal():
            return ExactNumber(value)
        case date() | time():
            return value.isoformat()
        case UUID():
            return str(value)
        case bytes():
            return base64.b64encode(value).decode("ascii")
    return value


def with_exact_numbers(value: Any) -> Any:
    """Recursively convert high-precision decimals to strings so JSON encoding doesn't round them to floats."""
    match value:
        case dict():
            return {key: with_exact_numbers(item) for key, item in value.items()}
        case list():
            return [with_exact_numbers(item) for item in value]
        case ExactNumber():
            return with_exact_numbers(value.exact)
        case Decimal() if len(value.as_tuple().digits) > FLOAT_DIGITS:
            return str(value)
    return value


def _json_default(value: Any) -> Any:
    converted = _to_json_compatible(value)
    if converted is value:
        raise TypeError(f"{type(value).__name__} is not a value that a column can hold")
    return converted


def json_encoder(allow_nan: bool = True) -> json.JSONEncoder:
    """Create a compact JSON encoder that also supports decimals, dates, times, UUIDs and bytes."""
    return json.JSONEncoder(
        separators=(",", ":"), default=_json_default, allow_nan=allow_nan
    )


def json_kind(value: Any) -> str | None:
    """Return a value's JSON type, or ``None`` for null. Integers exceeding 53 and 64 bits get separate types."""
    match value:
        case None:
            return None
        case bool():
            return "boolean"
        case int() if abs(value) <= 2**53:
            return "integer"
        case int():
            return LONG_INTEGER if -(2**63) <= value < 2**63 else WIDE_INTEGER
        case float() | Decimal():
            return "number"
        case list() | tuple():
            return "array"
        case dict():
            return "object"
    return "string"


def json_kinds(values: list) -> list[str | None]:
    """Return the JSON type of each value. Except for integers, it depends only on the Python type."""
    python_types = set(map(type, values))
    if len(python_types) == 1 and not isinstance(values[0], int):
        return [json_kind(values[0])] * len(values)
    return list(map(json_kind, values))


def encode_json_values(values: list) -> tuple[list[str], dict[int, Exception]]:
    """Serialize each value to JSON and return the strings and any errors by index. Unserializable values become null."""
    encode = json_encoder().encode
    if values and set(map(type, values)) <= {float, int, bool, type(None)}:
        with suppress(*CONVERSION_ERRORS):
            return encode(values)[1:-1].split(","), {}
    encoded_values, errors = [], {}
    for index, value in enumerate(values):
        try:
            encoded_values.append(encode(value))
        except CONVERSION_ERRORS as error:
            encoded_values.append("null")
            errors[index] = error
    return encoded_values, errors


def to_array(values: list, target_type: pa.DataType) -> tuple[pa.Array, list[int]]:
    """Return an Arrow array of the target type and the indexes of values that failed conversion and became null."""
    try:
        return _convert_vectorized(values, target_type), []
    except CONVERSION_ERRORS:
        converted, invalid_indexes = [], []
    for index, value in enumerate(values):
        try:
            converted.append(pa.scalar(_coerce_value(value, target_type), target_type))
        except CONVERSION_ERRORS:
            converted.append(None)
            invalid_indexes.append(index)
    return pa.array(converted, target_type), invalid_indexes


def _convert_vectorized(values: list, target_type: pa.DataType) -> pa.Array:
    """Use vectorized Arrow conversion when all values match the ``json_values`` representation of the target type."""
    python_types = set(map(type, values)) - {type(None)}
    type_checks = {
        bool: pa.types.is_boolean,
        int: pa.types.is_integer,
        float: pa.types.is_floating,
        str: pa.types.is_string,
    }
    if any(
        python_types == {python_type} and matches(target_type)
        for python_type, matches in type_checks.items()
    ):
        return pa.array(values, target_type)
    if python_types == {str} and (
        pa.types.is_timestamp(target_type) or pa.types.is_date(target_type)
    ):
        string_array = pa.array(values, pa.string())
    elif python_types == {float} and pa.types.is_decimal(target_type):
        string_array = pa.array(values, pa.float64()).cast(pa.string())
    else:
        return pa.array(
            [_coerce_value(value, target_type) for value in values], target_type
        )
    try:
        return string_array.cast(target_type)
    except pa.ArrowInvalid:
        return pa.array(
            [_coerce_value(value, target_type) for value in values], target_type
        )


def _coerce_value(value: Any, target_type: pa.DataType) -> Any:
    """Coerce a value to the representation Arrow expects for the target type. Raise if it is incompatible."""
    types = pa.types
    match value:
        case None:
            return None
        case bool():
            if types.is_boolean(target_type):
                return value
        case int() | float() | Decimal() if types.is_decimal(target_type):
            exact = (
                value.exact if isinstance(value, ExactNumber) else Decimal(str(value))
            )
            return exact.quantize(
                Decimal(1).scaleb(-target_type.scale),
                ROUND_HALF_UP,
                Context(prec=target_type.precision),
            )
        case int() | float() | Decimal() if types.is_floating(target_type):
            return float(value)
        case int() | float() | Decimal() if types.is_integer(
            target_type
        ) and value == int(value):
            return int(value)
        case str() | datetime() if types.is_timestamp(target_type):
            timestamp = (
                datetime.fromisoformat(value) if isinstance(value, str) else value
            )
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
        case str() | date() if types.is_date(target_type) and not isinstance(
            value, datetime
        ):
            return date.fromisoformat(value) if isinstance(value, str) else value
        case str() | bytes() if types.is_binary(target_type):
            return (
                base64.b64decode(value, validate=True)
                if isinstance(value, str)
                else value
            )
        case str() | date() | time() | UUID() if types.is_string(target_type):
            return _to_json_compatible(value)
        case list() | tuple() if types.is_list(target_type):
            return [_coerce_value(item, target_type.value_type) for item in value]
        case dict() if types.is_map(target_type):
            return [
                (
                    _coerce_value(key, target_type.key_type),
                    _coerce_value(item, target_type.item_type),
                )
                for key, item in value.items()
            ]
        case dict() if types.is_struct(target_type) and value.keys() <= set(
            target_type.names
        ):
            return {
                field.name: _coerce_value(value.get(field.name), field.type)
                for field in target_type
            }
    raise TypeError(f"{type(value).__name__} doesn't fit {target_type}")
