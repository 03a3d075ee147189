"""Process replication state and bookmarks across all syncs.

A state has the form ``{"bookmarks": {STREAM: {"lsn": POSITION}}}``. The target confirms a state by emitting
a STATE message. The next run resumes from the last state confirmed by a successful run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    posexplode,
    size,
    split,
    transform,
    try_element_at,
    when,
)

from tableferry.functions import json_text, jsons
from tableferry.functions.expressions import (
    bind,
    first_where,
    map_from_arrays_last_wins,
    or_empty,
    struct_of,
    upper,
)
from tableferry.functions.runs import is_successful
from tableferry.logs.messages import CHANGE_POSITION, STATE, prefilter_by_word, records
from tableferry.operators.frames import with_computed
from tableferry.operators.keys import latest_per_key
from tableferry.operators.timeline import Timeline, max_before
from tableferry.sinks.base import Destination
from tableferry.storage import ScratchSpace


def extract_state(message_text: Column) -> Column:
    """Return a STATE message's value as JSON text if it is a non-empty object, otherwise null."""
    value = json_text.member_text(
        json_text.member_texts(jsons.trim_document(message_text)), "value"
    )
    return bind(
        json_text.compact(value), lambda text: when(text.startswith('{"'), text)
    )


def parse_bookmarks(state_text: Column) -> Column:
    """Parse a state's bookmarks in document order. A malformed state yields no bookmarks.

    Each bookmark is a struct of ``stream``, ``lsn`` (the position, if it is a whole number that fits
    in 64 bits) and ``is_set`` (whether the position has a value).
    """

    def parse_entry(entry: Column) -> Column:
        position = jsons.member(entry["value"], "lsn")
        return struct_of(
            stream=entry["key"],
            lsn=jsons.as_whole_number(position),
            is_set=jsons.has_value(position),
        )

    is_valid_object = isnotnull(jsons.parse_object(state_text))
    ordered_bookmarks = jsons.ordered_members(
        when(is_valid_object, jsons.trim_document(state_text)), "bookmarks"
    )
    return transform(map_entries(ordered_bookmarks), parse_entry)


def end_bookmark(state_text: Column) -> Column:
    """Return a run's end bookmark: the first one with a position set, not the one with the highest position."""
    return first_where(parse_bookmarks(state_text), lambda bookmark: bookmark["is_set"])


def with_final_state(runs: DataFrame) -> DataFrame:
    """Add ``state_messages`` (the STATE message count in the target's stdout) and ``state_json`` (the last state)."""

    def is_state(line: Column) -> Column:
        return bind(
            jsons.parse_members(line, "type"),
            lambda message: upper(jsons.as_string(message["type"])) == STATE,
        )

    with_states = with_computed(
        runs, _states=F.filter(or_empty(split("target_stdout", "\n")), is_state)
    )
    last_message = try_element_at("_states", lit(-1))
    return with_computed(
        with_states,
        state_messages=size("_states"),
        state_json=extract_state(last_message),
    ).drop("_states")


def last_run_state(runs: DataFrame) -> DataFrame:
    """Return each run's final state, with the stream and LSN of its end bookmark."""
    with_end_bookmark = with_computed(
        with_final_state(runs), end=end_bookmark(col("state_json"))
    )
    return with_end_bookmark.select(
        "job_id",
        "state_messages",
        isnotnull("state_json").alias("has_state"),
        col("end.stream").alias("lsn_stream"),
        col("end.lsn").alias("lsn_end"),
        "state_json",
    )


def state_bookmarks(states: DataFrame) -> DataFrame:
    """Explode saved states into one row per sync and bookmark. ``is_end`` flags the run's end bookmark."""
    return (
        with_computed(states, bookmarks=parse_bookmarks(col("state_json")))
        .select(
            "sync_id",
            array_position("bookmarks.is_set", True).alias("end_no"),
            posexplode("bookmarks"),
        )
        .withColumn("bookmark_no", col("pos") + 1)
        .withColumn("is_end", col("bookmark_no") == col("end_no"))
        .select("sync_id", "bookmark_no", "col.stream", "col.lsn", "is_end")
    )


def confirmed_states(runs: DataFrame) -> DataFrame:
    """Return the successful runs that have a final state. Only these runs can update the saved state."""
    final_states = with_final_state(runs.filter(is_successful())).filter(
        isnotnull("state_json")
    )
    return final_states.select("sync_id", "job_id", "ended_at", "state_json")


def commit_states(store: Destination, runs: DataFrame) -> None:
    """Upsert each sync's latest confirmed state, unless the stored state is at least as recent."""
    latest = latest_per_key(confirmed_states(runs), ["sync_id"], ["ended_at", "job_id"])
    if store.exists():
        is_newer = isnull("saved_at") | (col("ended_at") > col("saved_at"))
        latest = latest.join(
            store.read().select("sync_id", "saved_at"), "sync_id", "left"
        ).filter(is_newer)
    updates = latest.select(
        "sync_id", "job_id", col("ended_at").alias("saved_at"), "state_json"
    )
    with ScratchSpace(runs.sparkSession, "states") as scratch:
        store.merge(scratch.materialize(updates), ["sync_id"])


def find_bookmark_regressions(runs: DataFrame) -> DataFrame:
    """Find confirmed bookmarks whose LSN is below the previous maximum for the same sync and stream."""
    bookmarks = confirmed_states(runs).select(
        "sync_id", "job_id", "ended_at", inline(parse_bookmarks(col("state_json")))
    )
    with_previous_max = Timeline(runs, ["sync_id"], ["ended_at", "job_id"]).scan(
        bookmarks.filter(isnotnull("lsn")),
        within=["stream"],
        earlier_max_lsn=max_before(col("lsn")),
    )
    regressions = with_previous_max.filter(col("lsn") < col("earlier_max_lsn"))
    return regressions.select("job_id", "stream", "sync_id", "lsn", "earlier_max_lsn")


def changes_after_bookmark(
    lines: DataFrame, runs: DataFrame, states: DataFrame
) -> DataFrame:
    """Count distinct new and replayed changes per sync and stream, and compute the next bookmark.

    A change is replayed if its position is at or below the saved bookmark.
    """
    lsn_by_stream = bind(
        parse_bookmarks(col("state_json")),
        lambda parsed: map_from_arrays_last_wins(parsed["stream"], parsed["lsn"]),
    )
    # Join the bookmarks to the runs so that the changes are never partitioned by stream alone.
    job_bookmarks = runs.select("job_id", "sync_id").join(
        states.select("sync_id", lsn_by_stream.alias("saved")), "sync_id", "left"
    )

    position = jsons.as_integer(jsons.member(col("record"), CHANGE_POSITION))
    replayed_count = count_if(col("position") <= col("bookmark"))
    return (
        records(prefilter_by_word(lines, CHANGE_POSITION))
        .select("job_id", "stream", position.alias("position"))
        .filter(isnotnull("position"))
        .join(job_bookmarks, "job_id")
        .select(
            "sync_id",
            "stream",
            try_element_at("saved", col("stream")).alias("bookmark"),
            "position",
        )
        .distinct()
        .groupBy("sync_id", "stream", "bookmark")
        .agg(
            (count("*") - replayed_count).alias("new_changes"),
            replayed_count.alias("replayed_changes"),
            greatest("bookmark", F.max("position")).alias("next_bookmark"),
        )
    )
