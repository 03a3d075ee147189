"""Parse log lines into messages.

A *message* is a line containing exactly one JSON object. A SCHEMA message declares a stream's columns
and key, and applies to the RECORD messages that follow it. A STATE message contains bookmarks. Rows
with the same job ID and line number are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    map_filter,
    nullif,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tableferry.functions import json_text, jsons
from tableferry.functions.expressions import upper
from tableferry.operators.columns import ColumnRules, is_data_name
from tableferry.operators.frames import (
    broadcast_if_small,
    repartition_if_configured,
    with_computed,
)
from tableferry.operators.timeline import Timeline, last_before, previous_row

LINE_ID = ["job_id", "line_no"]

# Message types, the default stream name, and record metadata fields.
RECORD = "RECORD"
SCHEMA = "SCHEMA"
STATE = "STATE"
DEFAULT_STREAM = "__default__"
DELETED_AT = "_sdc_deleted_at"
CHANGE_POSITION = "_sdc_lsn"


def classify_lines(lines: DataFrame, *members: str) -> DataFrame:
    """Add ``message_type`` and ``stream`` (both null for non-messages), plus the requested members as variants.

    Each line is parsed once. The type is uppercased, or an empty string if the message has none.
    """
    message = col("_message")
    is_message = isnotnull(message)
    raw_type = message["type"].cast("string")
    normalized_type = coalesce(upper(jsons.as_string(message["type"])), lit(""))
    # Fast path: almost all types are already standard, and checking is much cheaper than normalizing.
    message_type = when(raw_type.isin(RECORD, SCHEMA, STATE), raw_type).when(
        is_message, normalized_type
    )
    explicit_stream = nullif(jsons.as_string(message["stream"]), lit(""))

    parsed = with_computed(
        lines,
        _message=jsons.parse_members(col("line_text"), "type", "stream", *members),
    )
    return with_computed(parsed, message_type=message_type).select(
        *lines.columns,
        "message_type",
        coalesce(explicit_stream, when(is_message, DEFAULT_STREAM)).alias("stream"),
        *(f"_message.{name}" for name in members),
    )


def prefilter_by_word(lines: DataFrame, word: str) -> DataFrame:
    """Keep lines containing ``word`` or an escape that could encode it. Much cheaper than parsing every line."""
    return lines.filter(
        col("line_text").contains(word) | col("line_text").contains("\\")
    )


def prefilter_schema_lines(lines: DataFrame) -> DataFrame:
    """Keep candidate SCHEMA lines, matching the end of that word case-insensitively or a Unicode-escaped letter."""
    return lines.filter(col("line_text").rlike(r'(?i)hema"|\\u00[4-7]'))


def parse_lines(lines: DataFrame, *members: str) -> DataFrame:
    """Repartition raw lines if configured and apply ``classify_lines``. Duplicates are retained.

    Call ``deduplicate_by_line_id`` after selecting the required columns to avoid shuffling the raw text.
    """
    return classify_lines(repartition_if_configured(lines, *LINE_ID), *members)


def deduplicate_by_line_id(df: DataFrame) -> DataFrame:
    """Return one row per job ID and line number."""
    return df.dropDuplicates(LINE_ID)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate and sort lines in a single shuffle, for callers that need the full line text."""
    partitioned = lines.select(*LINE_ID, "line_text").repartitionByRange(*LINE_ID)
    return deduplicate_by_line_id(partitioned).sortWithinPartitions(*LINE_ID)


def message_texts() -> Column:
    """Return a message's fields as a map of name to JSON text."""
    return json_text.member_texts(jsons.trim_document(col("line_text")))


def record_texts() -> Column:
    """Return a RECORD line's record as a map of field name to JSON text, empty if the record is missing."""
    return json_text.nested_texts(message_texts(), "record")


def is_type(*message_types: str) -> Column:
    """Check whether a classified line has one of the given message types. Returns null for non-messages."""
    return col("message_type").isin(*message_types)


def records(lines: DataFrame) -> DataFrame:
    """Return RECORD messages with their ``record`` field. Duplicates are retained."""
    return parse_lines(lines, "record").filter(is_type(RECORD))


def record_fields(lines: DataFrame, value_fn: Callable[[Column], Column]) -> DataFrame:
    """Return one row per distinct record and non-metadata ``field``, with ``value_fn`` of its text as ``value``."""
    field_values = transform_values(
        ColumnRules().apply_to_members(record_texts()), lambda _, text: value_fn(text)
    )
    record_lines = parse_lines(lines).filter(is_type(RECORD))
    deduplicated = deduplicate_by_line_id(
        record_lines.select(*LINE_ID, "stream", field_values.alias("fields"))
    )
    return deduplicated.select(
        *LINE_ID, "stream", explode("fields").alias("field", "value")
    )


def is_delete(record: Column) -> Column:
    """Check whether a record represents a deleted row."""
    return jsons.has_value(jsons.member(record, DELETED_AT))


def has_delete_marker(texts: Column) -> Column:
    """Apply the ``is_delete`` check to a map of field name to JSON text."""
    return json_text.kind(json_text.member_text(texts, DELETED_AT)) != "null"


def key_identity(texts: Column, key_names: Column) -> Column:
    """Build a canonical key string for equality checks; null if the key is empty or has a null or missing value."""
    values = transform(
        key_names, lambda name: coalesce(try_element_at(texts, name), lit("null"))
    )
    values_json = concat(lit("["), array_join(values, ","), lit("]"))
    is_complete = (size(key_names) > 0) & ~array_contains(values, "null")
    return when(
        is_complete, concat(to_json(key_names), json_text.identity(values_json))
    )


def data_members(record: Column) -> Column:
    """Return a map of a record's non-metadata fields, empty if the record is missing."""
    return map_filter(jsons.members(record), lambda name, _: is_data_name(name))


def job_timeline(lines: DataFrame) -> Timeline:
    """Build a timeline partitioned by job and ordered by line number."""
    return Timeline(lines, ["job_id"], ["line_no"])


def records_with_schema(
    lines: DataFrame,
    schema_expr: Column,
    *,
    whole_records: bool = False,
    **record_exprs: Column,
) -> DataFrame:
    """Return one row per RECORD, with derived columns and the latest preceding SCHEMA for its job and stream.

    ``record_exprs`` are evaluated on the line's columns. ``declared`` holds the struct that ``schema_expr``
    builds from the SCHEMA's ``schema`` and ``key_properties`` fields, or null if there is no such SCHEMA.
    By default the derived columns are shuffled instead of the raw lines. That saves nothing if they hold entire
    records, so set ``whole_records`` to shuffle once before parsing, which balances it regardless of file layout.
    """
    timeline = job_timeline(lines)

    def project_messages(df: DataFrame, *passthrough_columns: str) -> DataFrame:
        messages = classify_lines(df, "schema", "key_properties").filter(
            is_type(RECORD, SCHEMA)
        )
        return messages.select(
            *LINE_ID,
            *passthrough_columns,
            "stream",
            when(is_type(SCHEMA), schema_expr).alias("_declares"),
            *(
                when(is_type(RECORD), expr).alias(name)
                for name, expr in record_exprs.items()
            ),
        )

    active_schema = last_before(col("_declares"))
    if whole_records:
        projected = project_messages(timeline.deal(lines), *timeline.marks)
        scanned = timeline.scan(
            projected,
            within=["stream"],
            declared=active_schema,
            _before=previous_row("line_no"),
        )
        scanned = scanned.filter(~col("_before").eqNullSafe(struct("line_no"))).drop(
            "_before"
        )
    else:
        projected = deduplicate_by_line_id(
            project_messages(repartition_if_configured(lines, *LINE_ID))
        )
        scanned = timeline.scan(projected, within=["stream"], declared=active_schema)
    return scanned.filter(isnull("_declares")).drop("_declares")


def with_line_text(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Join the raw text onto a small, materialized table of line IDs. Other lines are dropped at the scan."""
    matched = lines.join(
        broadcast_if_small(df.select(*LINE_ID)), LINE_ID, "left_semi"
    ).select(*LINE_ID, "line_text")
    return df.join(deduplicate_by_line_id(matched), LINE_ID)
