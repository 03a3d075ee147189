"""Transform logs between the reader and the writer.

Records are transformed and schemas are updated to match. Blank lines are dropped and all others pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    arrow_udf,
    coalesce,
    col,
    concat,
    forall,
    format_string,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    nvl2,
    posexplode,
    size,
    sort_array,
    to_json,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tableferry.functions import json_schema, json_text, jsons
from tableferry.functions.expressions import (
    bind,
    first_where,
    is_blank,
    string_array,
    string_map,
    struct_of,
    trim,
)
from tableferry.functions.sql_types import SQL_TYPE
from tableferry.logs.messages import (
    LINE_ID,
    RECORD,
    SCHEMA,
    classify_lines,
    distinct_lines,
    is_type,
    job_timeline,
    message_texts,
)
from tableferry.operators.columns import ColumnRules
from tableferry.operators.frames import with_computed
from tableferry.operators.timeline import Timeline, last_before, sum_before
from tableferry.operators.transforms import RowScript
from tableferry.scripting.runner import record_message_mapper
from tableferry.storage import ScratchSpace


@dataclass(frozen=True)
class LogOptions:
    """Column rules, plus the upsert key and SQL types to declare, both of which use output column names.

    If a key loses a column it is no longer declared, since a writer would merge distinct rows on the
    partial key. Set ``shorten_keys`` to declare the partial key anyway when it is known to be unique.
    """

    rules: ColumnRules = field(default_factory=ColumnRules)
    upsert_key: Sequence[str] = ()
    sql_types: Mapping[str, str] = field(default_factory=dict)
    shorten_keys: bool = False

    def key(self, output_names: Column, inherited_key: Column) -> Column:
        """Return the upsert key columns present in the output, or the inherited key if no upsert key is set.

        Nulls in ``inherited_key`` mark dropped columns.
        """
        if self.upsert_key:
            return array_intersect(string_array(self.upsert_key), output_names)

        def resolve_key(names: Column) -> Column:
            is_declared = lit(self.shorten_keys) | forall(names, isnotnull)
            return array_distinct(
                F.filter(names, lambda name: is_declared & isnotnull(name))
            )

        return bind(inherited_key, resolve_key)

    def with_sql_types(self, definitions: Column) -> Column:
        """Annotate a schema's property definitions (a map of name to JSON text) with the configured SQL types."""

        def annotate(name: Column, definition: Column) -> Column:
            sql_type = try_element_at(string_map(self.sql_types), name)
            annotated = json_text.with_members(
                json_text.member_texts(definition),
                {SQL_TYPE: json_text.quote(sql_type)},
            )
            return nvl2(sql_type, json_text.render_object(annotated), definition)

        return (
            transform_values(definitions, annotate) if self.sql_types else definitions
        )


def transform_log(lines: DataFrame, options: LogOptions) -> DataFrame:
    """Apply the options to records and schemas.

    Returns ``line_out`` for each line, in order, with ``field_names`` for records and schemas and
    ``key_columns`` for schemas. Messages are serialized as compact JSON and other lines are trimmed.
    """
    rules = options.rules
    is_message = isnotnull("message_type")
    parsed = classify_lines(
        _non_blank_lines(lines).orderBy(*LINE_ID), "schema", "key_properties"
    )
    parsed = with_computed(parsed, message=when(is_message, message_texts()))
    body_name = when(is_type(RECORD), "record").when(is_type(SCHEMA), "schema")
    parsed = with_computed(
        parsed, body=json_text.member_texts(try_element_at("message", body_name))
    )
    parsed = with_computed(
        parsed,
        given=when(is_type(RECORD), col("body")).when(
            is_type(SCHEMA), _schema_properties()
        ),
    )
    projected = with_computed(parsed, fields=rules.apply_to_members(col("given")))

    key = options.key(map_keys("fields"), _renamed_key(rules))
    required = (
        rules.apply_to_names(json_schema.required_names(col("schema")))
        if rules.drop or rules.rename
        else None
    )
    updates = {
        "record": when(is_type(RECORD), json_text.render_object(col("fields"))),
        "schema": when(
            is_type(SCHEMA),
            _schema_text(options.with_sql_types(col("fields")), required),
        ),
        "key_properties": when(is_type(SCHEMA), to_json(key)),
    }
    rewritten = json_text.compact(
        json_text.render_object(json_text.with_members(col("message"), updates))
    )
    return projected.select(
        *LINE_ID,
        "message_type",
        sort_array(map_keys("fields")).alias("field_names"),
        when(is_type(SCHEMA), key).alias("key_columns"),
        when(is_message, rewritten).otherwise(trim(col("line_text"))).alias("line_out"),
    )


def transform_log_with_script(
    lines: DataFrame, options: LogOptions, script: RowScript, scratch: ScratchSpace
) -> DataFrame:
    """Run a row script once per record and number each job's output lines as ``out_no``.

    Records that the script filters out or fails on are dropped. The output schema can only be inferred
    from a transformed record, so each SCHEMA is deferred until just before its stream's next output
    record. A newer SCHEMA replaces a pending one, and a SCHEMA with no output record is dropped.
    """
    transformed = scratch.materialize(_run_script(lines, options.rules, script))
    timeline = job_timeline(transformed)
    has_schema = isnotnull("line_text")
    numbered = timeline.scan(
        _defer_schemas(transformed, timeline),
        lines_before=sum_before(1 + has_schema.cast("int")),
    )

    schema_line = struct_of(
        line_no="schema_line_no",
        message_type=lit(SCHEMA),
        key_columns="key",
        line_out="schema_out",
    )
    current_line = struct_of(
        line_no="line_no",
        message_type="message_type",
        key_columns=lit(None),
        line_out="line_out",
    )
    output_lines = when(has_schema, array(schema_line, current_line)).otherwise(
        array(current_line)
    )
    return (
        _reshape_schemas(numbered, options, script)
        .select("job_id", "lines_before", posexplode(output_lines))
        .select(
            "job_id", (col("lines_before") + col("pos") + 1).alias("out_no"), "col.*"
        )
        .orderBy("job_id", "out_no")
    )


def _run_script(lines: DataFrame, rules: ColumnRules, script: RowScript) -> DataFrame:
    """Return lines as ``line_out``, with records rewritten or dropped. Only records are sent to the Python UDF."""
    rewrite_udf = arrow_udf(
        record_message_mapper(script.code, set(rules.drop), dict(rules.rename)),
        "string",
    )
    is_record = is_type(RECORD)
    text = jsons.trim_document(col("line_text"))
    line_out = when(is_record, rewrite_udf(when(is_record, text))).otherwise(text)
    rewritten = with_computed(
        classify_lines(_non_blank_lines(lines)), line_out=line_out
    )
    return (
        rewritten.filter(isnotnull("line_out")).drop("line_text").fillna({"stream": ""})
    )


def _defer_schemas(lines: DataFrame, timeline: Timeline) -> DataFrame:
    """Drop SCHEMA rows, attaching a pending one to its stream's next record as ``line_text`` and ``schema_line_no``."""
    pending_schema = struct_of(
        line_no="line_no", text=when(is_type(SCHEMA), col("line_out"))
    )
    scanned = timeline.scan(
        lines,
        within=["stream"],
        before=last_before(when(is_type(RECORD, SCHEMA), pending_schema)),
    )
    return scanned.filter(~col("message_type").eqNullSafe(SCHEMA)).select(
        *LINE_ID,
        "message_type",
        "line_out",
        col("before.line_no").alias("schema_line_no"),
        when(is_type(RECORD), col("before.text")).alias("line_text"),
    )


def _reshape_schemas(
    lines: DataFrame, options: LogOptions, script: RowScript
) -> DataFrame:
    """Adapt the SCHEMA in ``line_text`` to the record in ``line_out``, adding it as ``schema_out`` with its ``key``."""
    rules = options.rules
    copies = string_map(script.copies)
    output_names = map_keys("kinds")

    def get_source_name(output_name: Column) -> Column:
        source_name = try_element_at(copies, output_name)
        return (
            coalesce(source_name, output_name)
            if script.inherit_by_name
            else source_name
        )

    def find_last_copy(source_name: Column) -> Column:
        return try_element_at(
            F.filter(output_names, lambda name: get_source_name(name) == source_name),
            lit(-1),
        )

    def resolve_definition(output_name: Column, kind: Column) -> Column:
        inferred = format_string(
            '{"type":["%s","null"]}', when(kind == "null", "string").otherwise(kind)
        )
        return coalesce(
            try_element_at("inputs", get_source_name(output_name)), inferred
        )

    def compute_for_schemas(df: DataFrame, **columns: Column) -> DataFrame:
        return with_computed(
            df,
            **{
                name: when(isnotnull("line_text"), value)
                for name, value in columns.items()
            },
        )

    parsed = compute_for_schemas(
        lines,
        message=message_texts(),
        declared=jsons.parse_members(col("line_text"), "schema", "key_properties"),
        kinds=json_text.member_kinds(
            json_text.nested_texts(json_text.member_texts(col("line_out")), "record")
        ),
    )
    parsed = compute_for_schemas(
        parsed.select("*", "declared.*"),
        body=json_text.nested_texts(col("message"), "schema"),
    )
    resolved = compute_for_schemas(
        compute_for_schemas(parsed, given=_schema_properties()),
        key=options.key(output_names, transform(_renamed_key(rules), find_last_copy)),
        inputs=rules.apply_to_members(col("given")),
        required_inputs=rules.apply_to_names(
            json_schema.required_columns(col("schema"))
        ),
    )
    required = F.filter(
        output_names,
        lambda name: array_contains("required_inputs", try_element_at(copies, name)),
    )
    updates = {
        "schema": _schema_text(
            options.with_sql_types(transform_values("kinds", resolve_definition)),
            required,
        ),
        "key_properties": to_json("key"),
    }
    return compute_for_schemas(
        resolved,
        schema_out=json_text.render_object(
            json_text.with_members(col("message"), updates)
        ),
    )


def _non_blank_lines(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines.filter(~is_blank(col("line_text"))))


def _renamed_key(rules: ColumnRules) -> Column:
    """Map the declared key columns to their output names, with null for dropped or overwritten columns."""

    def rename_key(key: Column) -> Column:
        names = concat(array_except(key, map_keys("given")), map_keys("given"))
        name_pairs = map_entries(rules.apply_to_members(map_from_arrays(names, names)))
        return transform(
            key,
            lambda name: first_where(name_pairs, lambda pair: pair["value"] == name)[
                "key"
            ],
        )

    return bind(jsons.string_items(col("key_properties")), rename_key)


def _schema_properties() -> Column:
    return json_text.nested_texts(col("body"), "properties")


def _schema_text(definitions: Column, required: Column | None) -> Column:
    """Serialize the message's schema with updated properties and, unless ``None``, updated required names.

    Empty properties are not added if the schema had none, and an empty required list is omitted.
    Returns null if the resulting schema is empty.
    """
    members = col("body")
    has_columns = (size(definitions) > 0) | (
        size(json_schema.properties(col("schema"))) > 0
    )
    updates = {"properties": when(has_columns, json_text.render_object(definitions))}
    if required is not None:
        members = map_filter(members, lambda name, _: name != "required")
        updates["required"] = when(size(required) > 0, to_json(required))
    return bind(
        json_text.with_members(members, updates),
        lambda texts: when(size(texts) > 0, json_text.render_object(texts)),
    )
