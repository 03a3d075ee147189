"""Detect runs that access the same database or table concurrently.

Overlaps are counted with a sweep line over start and end events, which avoids a self-join of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from tableferry.functions.expressions import seconds_between, struct_of
from tableferry.functions.options import OVERWRITE, load_method, schema_or_default
from tableferry.operators.timeline import Timeline, next_row, sum_before


def source_load_peaks(
    runs: DataFrame, requests: DataFrame, max_readers: int
) -> DataFrame:
    """Return each source's peak concurrent readers, when the peak first occurred, and the time above ``max_readers``."""
    source_col = "source_connection_id"
    events = _start_end_events(runs, requests, source_col)
    start_count = count_if(col("step") > 0)
    deltas = events.groupBy(source_col, "at").agg(
        F.sum("step").alias("step"), start_count.alias("starts")
    )
    running_totals = Timeline(events, [source_col], ["at"]).scan(
        deltas, before=sum_before(col("step")), next=next_row("at")
    )
    readers = col("before") + col("step")
    overloaded_seconds = when(
        readers > max_readers, seconds_between(col("at"), col("next.at"))
    ).otherwise(0)
    return running_totals.groupBy(source_col).agg(
        F.sum("starts").alias("run_count"),
        F.max(readers).alias("peak_readers"),
        min_by("at", struct(-readers, "at")).alias("peak_at"),
        F.sum(overloaded_seconds).cast("double").alias("seconds_over_limit"),
    )


def destination_conflicts(runs: DataFrame, requests: DataFrame) -> DataFrame:
    """Find runs that wrote to the same table concurrently, with counts of overlapping runs and overwrites.

    A run's overlap count is the number of other runs that started before its end, minus those that
    had ended by its start.
    """
    table_key = ["dest_connection_id", "dest_schema", "dest_table"]
    writes = requests.withColumns(
        {
            "dest_schema": schema_or_default(col("dest_schema")),
            "overwrite": (load_method(col("emit_method")) == OVERWRITE).cast("int"),
        }
    )
    events = _start_end_events(runs, writes, *table_key, "overwrite")
    is_start = col("step") > 0
    overwrite = col("overwrite")
    running_totals = Timeline(events, table_key, ["at", "step", "job_id"]).scan(
        events,
        runs_started=sum_before(when(is_start, 1)),
        runs_ended=sum_before(when(~is_start, 1)),
        overwrites_started=sum_before(when(is_start, overwrite)),
        overwrites_ended=sum_before(when(~is_start, overwrite)),
    )
    # Running totals never decrease, so max gives the value at a run's end event and min the value at its start.
    overlaps = running_totals.groupBy("job_id", *table_key).agg(
        (F.max("runs_started") - F.min("runs_ended") - 1).alias("overlapping_runs"),
        (
            F.max("overwrites_started") - F.min("overwrites_ended") - F.max(overwrite)
        ).alias("overlapping_overwrites"),
    )
    return overlaps.filter(col("overlapping_runs") > 0)


def _start_end_events(
    runs: DataFrame, requests: DataFrame, *request_cols: str
) -> DataFrame:
    """Explode each run with a positive duration into a start event and an end event, timestamped by ``at``.

    ``step`` is 1 for a start and -1 for an end, so end events sort first on ties.
    """
    events = array(
        struct_of(at="started_at", step=lit(1)), struct_of(at="ended_at", step=lit(-1))
    )
    return (
        runs.filter(col("ended_at") > col("started_at"))
        .join(requests.select("job_id", *request_cols), "job_id")
        .select("job_id", *request_cols, inline(events))
    )
