"""Replicate one stream from multiple syncs' logs into a typed table with schema evolution."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_filter,
    max_by,
    parse_json,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from tableferry.functions import json_text
from tableferry.functions.expressions import (
    any_of,
    column,
    first_matching_label,
    first_where,
)
from tableferry.functions.inference import LONG_INTEGER, WIDE_PREFIX, infer_field
from tableferry.functions.json_schema import SPARK_TYPES
from tableferry.functions.runs import is_successful
from tableferry.logs.messages import (
    CHANGE_POSITION,
    DEFAULT_STREAM,
    LINE_ID,
    RECORD,
    SCHEMA,
    STATE,
    is_type,
    job_timeline,
    has_delete_marker,
    prefilter_by_word,
    deduplicate_by_line_id,
    parse_lines,
    record_texts,
    with_line_text,
)
from tableferry.logs.states import parse_bookmarks, extract_state
from tableferry.logs.validation import NO_KEY, NO_SCHEMA, allowed_types, is_allowed
from tableferry.operators.columns import is_data_name
from tableferry.operators.frames import with_computed
from tableferry.operators.keys import latest_per_key
from tableferry.operators.timeline import Timeline, last_before
from tableferry.session import exact_column_names
from tableferry.sinks.base import DELETED, Destination
from tableferry.storage import ScratchSpace

# Reserved columns that track the source of each row.
LINEAGE_COLUMNS = {"_sync_id": "sync_id", "_job_id": "job_id", "_line_no": "line_no"}

_RUN_ORDER = ["started_at", "job_id"]


def stream_bookmark(state_text: Column, stream: str) -> Column:
    """Return the stream's log sequence number (LSN) from a state, or null if it has none."""
    return first_where(
        parse_bookmarks(state_text), lambda bookmark: bookmark["stream"] == stream
    )["lsn"]


class StreamMirror:
    """Replicate a stream's rows per sync, with one column per declared field and one bookmark per sync.

    ``key`` lists the key fields, which must be 64-bit integers. To avoid data loss, a column is widened when
    schemas conflict or a value does not fit, falling back to string. ``positions`` stores one ``bookmark``
    per ``sync_id``. Field names may differ only in case, so read the table under ``exact_column_names``.
    """

    def __init__(
        self,
        stream: str,
        key: Sequence[str],
        destination: Destination,
        positions: Destination,
        quarantine: Destination,
    ) -> None:
        self._stream = stream
        self._key = list(key)
        self._destination = destination
        self._positions = positions
        self._quarantine = quarantine

    def load(self, lines: DataFrame, runs: DataFrame) -> None:
        """Apply the changes from successful runs in start-time order.

        Records at or below their sync's bookmark are skipped as replays, and each run's last state updates
        that bookmark. Records that have no key or violate the active schema are quarantined.
        Bookmarks are committed last, so a failed load is safe to retry.
        """
        spark = lines.sparkSession
        successful_runs = runs.filter(is_successful()).select("sync_id", *_RUN_ORDER)
        with exact_column_names(spark), ScratchSpace(spark, "stream-mirror") as scratch:
            timeline, lines = job_timeline(lines), self._candidates(lines)
            messages = scratch.materialize(
                self._messages(
                    timeline.join(lines, successful_runs.select("job_id").distinct())
                )
            )
            successful_runs = scratch.materialize(
                self._with_bookmarks(successful_runs, messages)
            )
            records = scratch.materialize(
                self._checked_records(messages, successful_runs)
            )
            rejected = records.filter(isnotnull("reason")).select(
                "sync_id", *LINE_ID, "reason"
            )
            self._quarantine.merge(
                scratch.materialize(with_line_text(rejected, lines)), LINE_ID
            )
            valid = records.filter(isnull("reason"))
            changes = self._typed(
                scratch.materialize(self._net_changes(valid)),
                self._fields(messages, valid),
            )
            self._destination.merge(changes, ["_sync_id", *self._key])
            bookmarks = latest_per_key(
                successful_runs.filter(isnotnull("announced")), ["sync_id"], _RUN_ORDER
            )
            self._positions.merge(
                bookmarks.select("sync_id", col("announced").alias("bookmark")),
                ["sync_id"],
            )

    def _candidates(self, lines: DataFrame) -> DataFrame:
        """Prefilter lines by stream name, except for the default stream, whose messages may omit the name."""
        lines = lines.select(*LINE_ID, "line_text")
        return (
            lines
            if self._stream == DEFAULT_STREAM
            else prefilter_by_word(lines, self._stream)
        )

    def _messages(self, lines: DataFrame) -> DataFrame:
        """Parse and deduplicate the stream's messages: schema ``types``, record ``texts`` or an ``announced`` LSN."""
        is_target_stream = col("stream") == self._stream
        parsed = with_computed(
            parse_lines(lines, "schema"),
            types=when(
                is_target_stream & is_type(SCHEMA), allowed_types(col("schema"))
            ),
            texts=when(is_target_stream & is_type(RECORD), record_texts()),
            state=when(is_type(STATE), extract_state(col("line_text"))),
        )
        parsed = with_computed(
            parsed, announced=stream_bookmark(col("state"), self._stream)
        )
        payload_columns = ["types", "texts", "announced"]
        return deduplicate_by_line_id(
            parsed.filter(any_of(map(isnotnull, payload_columns))).select(
                *LINE_ID, *payload_columns
            )
        )

    def _with_bookmarks(self, runs: DataFrame, messages: DataFrame) -> DataFrame:
        """Add each run's starting ``bookmark`` and the last LSN it emitted (``announced``)."""
        states = messages.filter(isnotnull("announced")).groupBy("job_id")
        runs_with_lsn = runs.join(
            states.agg(max_by("announced", "line_no").alias("announced")),
            "job_id",
            "left",
        )
        bookmarked = Timeline(runs, ["sync_id"], _RUN_ORDER).scan(
            runs_with_lsn, bookmark=last_before(col("announced"))
        )
        if not self._positions.exists():
            return bookmarked
        saved = self._positions.read().select("sync_id", col("bookmark").alias("saved"))
        return bookmarked.join(saved, "sync_id", "left").withColumn(
            "bookmark", coalesce("bookmark", "saved")
        )

    def _checked_records(self, messages: DataFrame, runs: DataFrame) -> DataFrame:
        """Drop replayed records and validate the rest, adding non-null ``fields`` and any quarantine ``reason``."""
        timeline = job_timeline(messages)
        run_messages = timeline.join(
            messages.drop("announced"), runs.select("sync_id", *_RUN_ORDER, "bookmark")
        )
        records = timeline.scan(
            run_messages, declared=last_before(col("types"))
        ).filter("texts is not null")
        texts, fields = col("texts"), col("fields")
        lsn = json_text.member_text(texts, CHANGE_POSITION)
        is_at_or_below_bookmark = coalesce(
            lsn.try_cast("bigint") <= col("bookmark"), lsn.startswith("-")
        )
        is_replay = (
            (json_text.kind(lsn) == "integer")
            & isnotnull("bookmark")
            & is_at_or_below_bookmark
        )
        new_records = with_computed(
            records.filter(~is_replay),
            fields=map_filter(
                texts, lambda name, text: is_data_name(name) & (text != "null")
            ),
        )

        def violates_schema(entry: Column) -> Column:
            return ~is_allowed(
                json_text.kind(entry["value"]), try_element_at("declared", entry["key"])
            )

        key = array(
            *(
                json_text.member_text(fields, name).try_cast("bigint")
                for name in self._key
            )
        )
        reasons = {
            NO_KEY: exists(key, isnull),
            NO_SCHEMA: isnull("declared"),
            "breaks_schema": exists(map_entries(fields), violates_schema),
        }
        derived_columns = {
            "key": key,
            "is_delete": has_delete_marker(texts),
            "reason": first_matching_label(reasons),
        }
        return new_records.withColumns(derived_columns).select(
            "sync_id", *_RUN_ORDER, "line_no", "fields", *derived_columns
        )

    def _fields(self, messages: DataFrame, records: DataFrame) -> list[StructField]:
        """Infer a column for each declared field, wide enough for all its declared types and observed values."""
        declared = messages.select(explode("types")).select(
            "key", explode_outer("value").alias("kind")
        )
        observed = records.select(explode("fields")).select(
            "key", _storage_kind(col("value"))
        )
        field_kinds = (
            declared.union(observed)
            .filter(is_data_name(col("key")))
            .groupBy("key")
            .agg(collect_set("kind"))
        )
        kinds: Mapping[str, Sequence[str]] = {
            **dict(sorted(field_kinds.collect())),
            **dict.fromkeys(self._key, ["integer"]),
        }
        if reserved := sorted(LINEAGE_COLUMNS.keys() & kinds.keys()):
            raise ValueError(
                f"The fields {reserved} have the names of the table's own columns."
            )
        return [
            infer_field(
                name,
                [kind for kind in kind_names if kind.rpartition("_")[2] in SPARK_TYPES],
            )
            for name, kind_names in kinds.items()
        ]

    def _net_changes(self, records: DataFrame) -> DataFrame:
        latest = max_by(
            struct(*LINE_ID, "fields", "is_delete"), struct(*_RUN_ORDER, "line_no")
        ).alias("last")
        return (
            records.groupBy("sync_id", "key")
            .agg(latest)
            .select("sync_id", "key", "last.*")
        )

    def _typed(self, changes: DataFrame, fields: Sequence[StructField]) -> DataFrame:
        """Convert sparse change records to the destination table's typed columns.

        Each row is parsed into a struct once to avoid a map lookup per column.
        Key columns don't depend on that struct, so a merge can match keys without parsing.
        """
        string_schema = StructType(
            [StructField(field.name, StringType()) for field in fields]
        )
        texts = from_json(
            to_json("fields"),
            string_schema,
            {"columnNameOfCorruptRecord": "_sdc_corrupt"},
        )
        keys = {name: col("key")[index] for index, name in enumerate(self._key)}
        values = (
            keys[field.name] if field.name in keys else _typed_value(field)
            for field in fields
        )
        return changes.withColumn("texts", texts).select(
            *(column(source).alias(name) for name, source in LINEAGE_COLUMNS.items()),
            *(
                value.alias(field.name, metadata=field.metadata)
                for field, value in zip(fields, values)
            ),
            col("is_delete").alias(DELETED),
        )


def _storage_kind(text: Column) -> Column:
    """Return a value's JSON type, flagged if casting to the default Spark type would be lossy."""
    kind = json_text.kind(text)
    round_tripped = (
        when(kind == "integer", text.try_cast("bigint").cast("string"))
        .when(kind == "number", text.try_cast("double").cast("string"))
        .otherwise(to_json(try_parse_json(text)))
    )
    may_be_lossy = (kind != "string") & text.rlike(r"[\d.]{16}|\d[eE][-+]?\d{3}")
    is_lossy = ~json_text.identity(round_tripped).eqNullSafe(json_text.identity(text))
    # Only cast integers, since each failed cast incurs the cost of an exception.
    is_long = (kind == "integer") & ~text.try_cast("bigint").between(-(2**53), 2**53)
    return (
        when(may_be_lossy & is_lossy, concat(lit(WIDE_PREFIX), kind))
        .when(is_long, LONG_INTEGER)
        .otherwise(kind)
    )


def _typed_value(field: StructField) -> Column:
    text = col("texts")[field.name]
    match field.dataType:
        case StringType():
            return json_text.unquote(text)
        case VariantType():
            return parse_json(text)
        case data_type:
            return text.cast(data_type)
