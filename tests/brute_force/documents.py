"""Strict JSON parsing helpers that treat a field of the wrong type as missing."""

import json
import re

WHITESPACE = " \t\n\v\f\r"
JSON_TYPE_NAMES = {
    type(None): "null",
    bool: "boolean",
    int: "integer",
    float: "number",
    str: "string",
    list: "array",
    dict: "object",
}


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_object(text):
    try:
        value = json.loads(
            (text or "").strip(WHITESPACE), parse_constant=_reject_json_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get(obj, name, expected_type):
    """Return the field's value if it has the expected type, otherwise that type's empty value."""
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def get_string_or_none(obj, name):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, str) else None


def get_string_list(obj, name):
    return [item for item in get(obj, name, list) if isinstance(item, str)]


def parse_string_map(text):
    return {
        name: value
        for name, value in (parse_object(text) or {}).items()
        if isinstance(value, str)
    }


def properties(holder):
    return get(get(holder, "schema", dict), "properties", dict)


def type_names(definition):
    """Return a property's declared types, or None if it declares none."""
    declared_type = definition.get("type") if isinstance(definition, dict) else None
    if isinstance(declared_type, str):
        return [declared_type]
    return (
        get_string_list(definition, "type") if isinstance(declared_type, list) else None
    )


def required_columns(holder):
    required = get_string_list(get(holder, "schema", dict), "required")
    return [
        name
        for name, prop in properties(holder).items()
        if name in required and "null" not in (type_names(prop) or [])
    ]


def without_metadata(fields):
    return {
        name: value for name, value in fields.items() if not name.startswith("_sdc_")
    }


def as_bigint(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def parse_bigint(value):
    return as_bigint(
        int(value)
        if isinstance(value, str) and re.fullmatch("[0-9]+", value)
        else value
    )


def succeeded(run):
    return (run.tap_exit, run.transformer_exit, run.target_exit) == (0, 0, 0)
