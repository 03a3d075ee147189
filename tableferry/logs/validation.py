"""Validate records against their stream's active schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_values,
    map_zip_with,
    nvl2,
    size,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tableferry.functions import json_schema, json_text, jsons
from tableferry.functions.expressions import (
    bind,
    first_matching_label,
    null_safe_contains,
    string_array,
    struct_of,
)
from tableferry.logs.messages import (
    LINE_ID,
    has_delete_marker,
    record_texts,
    records_with_schema,
    with_line_text,
)
from tableferry.storage import ScratchSpace, save_table

NO_SCHEMA = "no_schema"
NO_KEY = "no_key"


@dataclass(frozen=True)
class ValidationResult:
    """The saved quarantine table and the counts of valid and quarantined records."""

    quarantine: DataFrame
    valid_records: int
    quarantined_records: int


def allowed_types(schema: Column) -> Column:
    """Map each column in a schema to its declared JSON types. Untyped columns allow every type."""
    all_types = string_array([*json_schema.SPARK_TYPES, "null"])
    return transform_values(
        json_schema.column_types(schema), lambda _, types: coalesce(types, all_types)
    )


def is_allowed(kind: Column, types: Column) -> Column:
    """Check whether the declared ``types`` allow the JSON type ``kind``. Integers also match ``number``."""
    return null_safe_contains(types, kind) | (
        (kind == "integer") & null_safe_contains(types, "number")
    )


def validate_records(lines: DataFrame) -> DataFrame:
    """Return one row per record, with its violations in ``faults``, an array of (fault, field) structs.

    A record without a schema reports only ``no_schema``. Otherwise a field can be flagged as ``undeclared``,
    ``wrong_type`` or ``null_not_allowed``, and a missing or null key column as ``no_key``.
    """
    key_names = array_distinct(jsons.string_items(col("key_properties")))
    declaration = struct_of(types=allowed_types(col("schema")), key=key_names)
    records = records_with_schema(
        lines, declaration, kinds=json_text.member_kinds(record_texts())
    )

    member_violations = map_values(
        map_zip_with("kinds", "declared.types", _member_violation)
    )
    violations = array_compact(
        concat(member_violations, transform("declared.key", _key_violation))
    )
    no_schema = array(struct_of(fault=lit(NO_SCHEMA), field=lit("")))
    return records.select(
        *LINE_ID, "stream", nvl2("declared", violations, no_schema).alias("faults")
    )


def _member_violation(name: Column, kind: Column, types: Column) -> Column:
    is_valid = isnull(kind) | is_allowed(kind, types)
    violation = first_matching_label(
        {"undeclared": isnull(types), "null_not_allowed": kind == "null"}, "wrong_type"
    )
    return when(~is_valid, struct_of(fault=violation, field=name))


def _key_violation(name: Column) -> Column:
    kind = coalesce(try_element_at("kinds", name), lit("null"))
    return when(kind == "null", struct_of(fault=lit(NO_KEY), field=name))


def quarantine_invalid_records(lines: DataFrame, path: str) -> ValidationResult:
    """Write invalid records and their raw lines to a new table, and count the valid and invalid records."""
    is_invalid = size("faults") > 0
    with ScratchSpace(lines.sparkSession, "faults") as scratch:
        validated = scratch.materialize(validate_records(lines))
        counts = validated.select(count_if(~is_invalid), count_if(is_invalid)).first()
        return ValidationResult(
            save_table(with_line_text(validated.filter(is_invalid), lines), path),
            *counts,
        )


def check_required_fields(lines: DataFrame) -> DataFrame:
    """Count checked records, missing values and nulls per job, stream and required field.

    A field is required if the schema lists it as required and declares a non-nullable type. Deletes
    are skipped because they contain only the key.
    """

    def null_flags_unless_deleted(fields: Column) -> Column:
        return when(
            ~has_delete_marker(fields),
            transform_values(fields, lambda _, text: text == "null"),
        )

    required = struct_of(required=json_schema.required_columns(col("schema")))
    records = records_with_schema(
        lines, required, is_null=bind(record_texts(), null_flags_unless_deleted)
    )
    required_fields = records.filter(isnotnull("is_null")).withColumn(
        "field", explode("declared.required")
    )
    is_null = try_element_at("is_null", col("field"))
    return required_fields.groupBy("job_id", "stream", "field").agg(
        count("*").alias("checked"),
        count_if(isnull(is_null)).alias("missing"),
        count_if(is_null).alias("null_values"),
    )
