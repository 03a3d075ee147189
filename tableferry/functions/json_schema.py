"""Helpers for reading JSON Schemas stored in a column and converting between JSON Schema and Spark types."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    concat_ws,
    get,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    transform,
    transform_values,
    try_to_binary,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from tableferry.functions import jsons
from tableferry.functions.expressions import bind, first_where, null_safe_contains
from tableferry.functions.sql_types import (
    SQL_TYPE,
    SqlType,
    parse_date,
    parse_utc_timestamp,
    sql_type_name,
    utc_to_instant,
)

# Field metadata keys. Parquet makes every column nullable, so the required flag is stored in metadata.
JSON_TYPE = "json-type"
REQUIRED = "required"

# Default Spark type for each JSON type, used when the schema declares nothing more specific.
SPARK_TYPES = {
    "boolean": BooleanType(),
    "integer": LongType(),
    "number": DoubleType(),
    "string": StringType(),
    "array": VariantType(),
    "object": VariantType(),
}
_FORMAT_TYPES = {"date": DateType(), "date-time": TimestampNTZType()}

# JSON numbers can't represent these floating-point values, so they are serialized as strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

# ``to_json`` options that preserve nulls and microsecond precision.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def properties(schema: Column) -> Column:
    """Return the schema's properties as a map from column name to definition."""
    return jsons.members(jsons.member(schema, "properties"))


def required_names(schema: Column) -> Column:
    """Return the names in the schema's ``required`` list."""
    return jsons.string_items(jsons.member(schema, "required"))


def declared_types(definition: Column) -> Column:
    """Return a property's type names in order, or null if it declares no type. A single name is wrapped in an array."""

    def parse_type_names(declared_type: Column) -> Column:
        type_names = F.filter(
            transform(jsons.as_array(declared_type), jsons.as_string), isnotnull
        )
        single_type = jsons.as_string(declared_type)
        return coalesce(type_names, when(isnotnull(single_type), F.array(single_type)))

    return bind(jsons.member(definition, "type"), parse_type_names)


def column_types(schema: Column) -> Column:
    """Map each column in the schema to its ``declared_types``."""
    return transform_values(
        properties(schema), lambda _, definition: declared_types(definition)
    )


def required_columns(schema: Column) -> Column:
    """Return the columns that are both listed as required and non-nullable."""
    non_nullable = map_filter(
        column_types(schema), lambda _, types: ~allows_null(types)
    )
    return array_intersect(map_keys(non_nullable), required_names(schema))


def type_signatures(schema: Column) -> Column:
    """Map each column in the schema to its distinct type names, sorted and comma-separated."""

    def build_signature(_name: Column, definition: Column) -> Column:
        return concat_ws(",", sort_array(array_distinct(declared_types(definition))))

    return transform_values(properties(schema), build_signature)


def primary_type(definition: Column) -> Column:
    """Return a property's single type, or the first non-null type in its list. Defaults to string."""
    declared_type = jsons.member(definition, "type")
    first_non_null = first_where(
        jsons.string_items(declared_type), lambda name: name != "null"
    )
    return coalesce(first_non_null, jsons.as_string(declared_type), lit("string"))


def allows_null(types: Column) -> Column:
    """Check whether the type names include null."""
    return null_safe_contains(types, "null")


def common_type(json_types: Collection[str]) -> str:
    """Return the JSON type that can hold non-null values of all the given types."""
    distinct_types = set(json_types)
    if distinct_types == {"integer", "number"}:
        return "number"
    return distinct_types.pop() if len(distinct_types) == 1 else "string"


def common_type_of(json_types: Column) -> Column:
    """Compute ``common_type`` for an array column of sorted, distinct types."""
    return (
        when(size(json_types) == 1, get(json_types, 0))
        .when(json_types == lit(["integer", "number"]), "number")
        .otherwise("string")
    )


def to_json_schema(schema: StructType) -> dict[str, Any]:
    """Convert a Spark schema to JSON Schema, adding SQL type names to preserve detail that JSON types lack."""
    required = [
        field.name
        for field in schema
        if field.metadata.get(REQUIRED) or not field.nullable
    ]
    definitions = {
        field.name: _build_property_definition(
            field.dataType, field.name not in required, field.metadata.get(SQL_TYPE)
        )
        for field in schema
    }
    return {
        "type": "object",
        "properties": definitions,
        **({"required": required} if required else {}),
    }


def _build_property_definition(
    data_type: DataType, nullable: bool = True, sql_type: str | None = None
) -> dict[str, Any]:
    match data_type:
        case VariantType():
            return {"type": [*SPARK_TYPES, "null"]}
        case StructType():
            definition = to_json_schema(data_type)
        case MapType():
            definition = {
                "type": "object",
                "additionalProperties": _build_property_definition(data_type.valueType),
            }
        case ArrayType():
            definition = {
                "type": "array",
                "items": _build_property_definition(data_type.elementType),
            }
        case BooleanType():
            definition = {"type": "boolean"}
        case IntegralType():
            definition = {"type": "integer"}
        case FractionalType():
            definition = {"type": "number"}
        case DateType():
            definition = {"type": "string", "format": "date"}
        case TimestampType() | TimestampNTZType():
            definition = {"type": "string", "format": "date-time"}
        case BinaryType():
            definition = {"type": "string", "contentEncoding": "base64"}
        case _:
            definition = {"type": "string"}
    sql_type = sql_type or sql_type_name(data_type)
    types = [definition["type"], "null"] if nullable else [definition["type"]]
    return {**definition, "type": types, **({SQL_TYPE: sql_type} if sql_type else {})}


def from_json_schema(schema: Mapping[str, Any]) -> StructType:
    """Convert a JSON Schema to a Spark schema, storing SQL type names and required flags in field metadata."""
    fields = []
    for name, definition in (schema.get("properties") or {}).items():
        metadata = {SQL_TYPE: definition[SQL_TYPE]} if SQL_TYPE in definition else {}
        if definition.get("format") == "uuid":
            metadata.setdefault(SQL_TYPE, "uuid")
        if name in (schema.get("required") or ()) and "null" not in _get_type_names(
            definition
        ):
            metadata[REQUIRED] = True
        fields.append(StructField(name, _to_spark_type(definition), True, metadata))
    return StructType(fields)


def _get_type_names(definition: Mapping[str, Any]) -> list[str]:
    declared_type = definition.get("type") or []
    return [declared_type] if isinstance(declared_type, str) else list(declared_type)


def _to_spark_type(definition: Mapping[str, Any]) -> DataType:
    json_types = {name for name in _get_type_names(definition) if name in SPARK_TYPES}
    json_type = common_type(json_types)
    if len(json_types) > 1 and json_type != "number":
        return VariantType()
    if json_type == "object" and definition.get("properties"):
        return from_json_schema(definition)
    if json_type == "object" and isinstance(
        definition.get("additionalProperties"), Mapping
    ):
        return MapType(StringType(), _to_spark_type(definition["additionalProperties"]))
    if json_type == "array" and isinstance(definition.get("items"), Mapping):
        return ArrayType(_to_spark_type(definition["items"]))
    exact_type = SqlType.named(definition.get(SQL_TYPE, "text")).spark_type
    if (
        not isinstance(exact_type, StringType)
        and _build_property_definition(exact_type)["type"][0] == json_type
    ):
        return exact_type
    if json_type == "string":
        return _FORMAT_TYPES.get(definition.get("format"), StringType())
    return SPARK_TYPES[json_type]


def decode_fields(record: Column, schema: StructType) -> list[Column]:
    """Decode a JSON record into one column per schema field, matching member names exactly."""
    return [
        decode(
            jsons.member(record, field.name),
            field.dataType,
            non_finite=SQL_TYPE in field.metadata,
        ).alias(field.name, metadata=field.metadata)
        for field in schema
    ]


def decode(value: Column, data_type: DataType, non_finite: bool = True) -> Column:
    """Decode a JSON value as the given Spark type without coercion, returning null on a mismatch.

    If ``non_finite`` is set, floating-point types also accept the strings for NaN and the infinities.
    """
    match data_type:
        case StringType():
            return jsons.as_string(value)
        case BooleanType():
            return jsons.as_boolean(value)
        case IntegralType():
            return jsons.as_integer(value).try_cast(data_type)
        case FractionalType():
            is_valid = jsons.is_number(value)
            if non_finite and not isinstance(data_type, DecimalType):
                is_valid = is_valid | jsons.as_string(value).isin(*_NON_FINITE)
            return when(is_valid, try_variant_get(value, "$", data_type.simpleString()))
        case DateType():
            return parse_date(jsons.as_string(value))
        case TimestampNTZType():
            return parse_utc_timestamp(jsons.as_string(value))
        case TimestampType():
            return utc_to_instant(parse_utc_timestamp(jsons.as_string(value)))
        case BinaryType():
            return try_to_binary(jsons.as_string(value), lit("base64"))
        case StructType():
            return when(
                isnotnull(jsons.as_object(value)),
                struct(*decode_fields(value, data_type)),
            )
        case ArrayType():
            items = jsons.as_array(value)
            decoded = transform(items, lambda item: decode(item, data_type.elementType))
            return bind(
                decoded, lambda array: when(_is_lossless_decode(items, array), array)
            )
        case MapType():
            members = jsons.as_object(value)
            decoded = transform_values(
                members, lambda _, item: decode(item, data_type.valueType)
            )
            return bind(
                decoded,
                lambda map_: when(
                    _is_lossless_decode(map_values(members), map_values(map_)), map_
                ),
            )
    return when(jsons.has_value(value), value)


def _is_lossless_decode(items: Column, decoded: Column) -> Column:
    decode_failures = zip_with(
        items, decoded, lambda item, result: jsons.has_value(item) & isnull(result)
    )
    return ~array_contains(decode_failures, True)
