"""Apply column rules to records with no fixed schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    dense_rank,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    when,
)

from tableferry.functions import json_text, jsons
from tableferry.functions.expressions import bind
from tableferry.logs.messages import (
    LINE_ID,
    RECORD,
    classify_lines,
    is_type,
    job_timeline,
    deduplicate_by_line_id,
    parse_lines,
    record_texts,
)
from tableferry.operators.columns import ColumnRules
from tableferry.operators.frames import with_computed
from tableferry.operators.timeline import sum_before

# For rank limits up to this threshold, Spark applies the limit in each task before the shuffle.
WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def project_records(lines: DataFrame, rules: ColumnRules) -> DataFrame:
    """Apply column rules to each record, returning ``fields`` (as JSON text), ``field_names`` and ``record_json``."""
    records = classify_lines(
        deduplicate_by_line_id(lines.select(*LINE_ID, "line_text"))
    ).filter(is_type(RECORD))
    return with_computed(records, fields=rules.apply_to_members(record_texts())).select(
        *LINE_ID,
        "stream",
        "fields",
        sort_array(map_keys("fields")).alias("field_names"),
        json_text.render_object(col("fields")).alias("record_json"),
    )


def preview_records(
    lines: DataFrame,
    rules: ColumnRules,
    predicate: Callable[[Column], Column],
    limit: int,
) -> DataFrame:
    """Return each job's first ``limit`` records matching ``predicate``, with their line numbers and column names.

    ``predicate`` receives a map of the record's fields after ``rules`` are applied. Each task emits only its
    first records per job, and only the final selection is serialized. A large job is never shuffled to a
    single task, regardless of ``limit``.
    """
    is_match = is_type(RECORD) & predicate(
        rules.apply_to_members(jsons.members(col("record")))
    )
    candidates = parse_lines(lines, "record").select(
        *LINE_ID, when(is_match, col("line_text")).alias("line_text")
    )
    if max(limit, 1) > int(lines.sparkSession.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        candidates = _limit_by_segment(candidates, lines, limit)
    # Sort non-matching lines last instead of filtering them out, so a job with no matches still has a row.
    rank = dense_rank().over(
        Window.partitionBy("job_id").orderBy(isnull("line_text"), "line_no")
    )
    top_rows = candidates.withColumn("place", rank).filter(
        col("place") <= max(limit, 1)
    )

    def build_entry(fields: Column) -> Column:
        return struct(
            "line_no",
            map_keys(fields).alias("names"),
            json_text.render_object(fields).alias("text"),
        )

    is_in_preview = isnotnull("line_text") & (col("place") <= limit)
    entry = when(
        is_in_preview, bind(rules.apply_to_members(record_texts()), build_entry)
    )
    previews = top_rows.groupBy("job_id").agg(
        sort_array(collect_set(entry)).alias("shown")
    )
    return previews.select(
        "job_id",
        size("shown").alias("total"),
        col("shown.line_no").alias("line_nos"),
        sort_array(array_distinct(flatten("shown.names"))).alias("column_names"),
        col("shown.text").alias("records"),
    )


def _limit_by_segment(candidates: DataFrame, lines: DataFrame, limit: int) -> DataFrame:
    """Return each job's first ``limit`` lines with non-null text, plus one placeholder row with null text."""
    matches = deduplicate_by_line_id(candidates.filter(isnotnull("line_text")))
    top_rows = (
        job_timeline(lines)
        .scan(matches, earlier=sum_before(lit(1)))
        .filter(col("earlier") < limit)
    )
    return top_rows.drop("earlier").unionByName(
        lines.select("job_id").distinct(), allowMissingColumns=True
    )
