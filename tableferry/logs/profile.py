"""Profile logs: record counts, columns, field types and schema drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    least,
    lit,
    map_filter,
    map_keys,
    map_zip_with,
    min_by,
    nullif,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tableferry.functions import json_schema, json_text
from tableferry.logs.messages import (
    LINE_ID,
    RECORD,
    SCHEMA,
    data_members,
    is_delete,
    is_type,
    deduplicate_by_line_id,
    parse_lines,
    prefilter_schema_lines,
    record_fields,
    records,
)
from tableferry.operators.columns import is_data_name
from tableferry.operators.timeline import Timeline, previous_row

# A HyperLogLog sketch with 2^13 registers estimates distinct counts with a standard error of about 1%.
PROFILE_SKETCH_BITS = 13


def count_records(lines: DataFrame) -> DataFrame:
    """Count records, deletes and schemas per job and stream, and report the first and last record line numbers."""
    messages = parse_lines(lines, "record").filter(is_type(RECORD, SCHEMA))
    deduplicated = messages.select(
        *LINE_ID, "stream", "message_type", is_delete(col("record")).alias("is_delete")
    ).distinct()
    is_record = is_type(RECORD)
    record_line = when(is_record, col("line_no"))
    return deduplicated.groupBy("job_id", "stream").agg(
        count_if(is_record).alias("record_count"),
        count_if(is_record & col("is_delete")).alias("delete_count"),
        count_if(~is_record).alias("schema_count"),
        F.min(record_line).alias("first_record_line"),
        F.max(record_line).alias("last_record_line"),
    )


def read_volumes(lines: DataFrame) -> DataFrame:
    """Return the count (``rows_read``) and size (``record_bytes``) of RECORD lines for each job that has any."""
    sizes = (
        parse_lines(lines)
        .filter(is_type(RECORD))
        .select(*LINE_ID, octet_length("line_text").alias("bytes"))
    )
    return (
        sizes.distinct()
        .groupBy("job_id")
        .agg(count("*").alias("rows_read"), F.sum("bytes").alias("record_bytes"))
    )


def observed_columns(lines: DataFrame) -> DataFrame:
    """Return the union and intersection of record columns, and the distinct shape count, per job and stream.

    Records are reduced to distinct shapes (sets of column names), then to one row per column, before collecting.
    """
    shape = sort_array(map_keys(data_members(col("record"))))
    shapes = records(lines).select("job_id", "stream", shape.alias("shape")).distinct()
    # Append a null sentinel to every shape, so its count equals the number of shapes.
    names = shapes.withColumn(
        "name", explode(array_append("shape", lit(None).cast("string")))
    )
    column_counts = names.groupBy("job_id", "stream", "name").count()
    streams = column_counts.groupBy("job_id", "stream").agg(
        sort_array(
            collect_list(when(isnotnull("name"), struct("name", "count")))
        ).alias("columns"),
        F.max("count").alias("shape_count"),
    )
    common_columns = F.filter(
        "columns", lambda entry: entry["count"] == col("shape_count")
    )
    return streams.select(
        "job_id",
        "stream",
        col("columns.name").alias("all_columns"),
        common_columns["name"].alias("common_columns"),
        "shape_count",
    )


def infer_field_types(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Infer each field's type per sync and stream, both from all values and from the first value alone."""
    job_type_counts = (
        record_fields(lines, json_text.kind)
        .groupBy("job_id", "stream", "field", col("value").alias("kind"))
        .agg(count("*").alias("values"), F.min("line_no").alias("line_no"))
    )
    value_kind = nullif("kind", lit("null"))
    seen_types = sort_array(collect_set(value_kind))
    return (
        job_type_counts.join(runs.select("job_id", "sync_id"), "job_id")
        .groupBy("sync_id", "stream", "field")
        .agg(
            F.sum("values").alias("present"),
            F.sum(when(isnull(value_kind), col("values")).otherwise(0)).alias(
                "null_values"
            ),
            seen_types.alias("seen_types"),
            json_schema.common_type_of(seen_types).alias("inferred_type"),
            coalesce(min_by(value_kind, struct(*LINE_ID)), lit("string")).alias(
                "first_type"
            ),
        )
    )


def field_profile(lines: DataFrame) -> DataFrame:
    """Count string and integer values per job, stream and field, and estimate their cardinality."""

    def hash_value(text: Column) -> Column:
        kind = json_text.kind(text)
        value = when(text == "-0", "0").otherwise(json_text.unquote(text))
        return when(kind.isin("string", "integer"), xxhash64(kind, value))

    estimate = hll_sketch_estimate(hll_sketch_agg("value", PROFILE_SKETCH_BITS))
    return (
        record_fields(lines, hash_value)
        .filter(isnotnull("value"))
        .groupBy("job_id", "stream", "field")
        .agg(
            count("*").alias("value_count"),
            least(estimate, count("*")).alias("distinct_estimate"),
        )
    )


def schema_drift(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Find SCHEMA messages that add, remove or retype columns relative to the previous one in their sync and stream."""
    run_order = runs.select("job_id", "sync_id", "started_at")
    signatures = map_filter(
        json_schema.type_signatures(col("schema")), lambda name, _: is_data_name(name)
    )
    schemas = parse_lines(prefilter_schema_lines(lines), "schema").filter(
        is_type(SCHEMA)
    )
    schema_history = deduplicate_by_line_id(
        schemas.select(*LINE_ID, "stream", signatures.alias("columns"))
    ).join(run_order, "job_id")
    timeline = Timeline(
        lines.join(run_order, "job_id"), ["sync_id"], ["started_at", *LINE_ID]
    )

    old = col("before.columns")
    new = col("columns")
    is_retyped = map_zip_with(
        old, new, lambda _, old_type, new_type: old_type != new_type
    )
    diffs = timeline.scan(
        schema_history, within=["stream"], before=previous_row("columns")
    ).select(
        *LINE_ID,
        "sync_id",
        "stream",
        sort_array(array_except(map_keys(new), map_keys(old))).alias("added"),
        sort_array(array_except(map_keys(old), map_keys(new))).alias("removed"),
        sort_array(map_keys(map_filter(is_retyped, lambda _, flag: flag))).alias(
            "retyped"
        ),
    )
    return diffs.filter(size(concat("added", "removed", "retyped")) > 0)
