"""Build tables from logs: decode a single stream, or load all streams using their declared keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    map_keys,
    size,
    sort_array,
    struct,
)

from tableferry.functions import json_text, jsons
from tableferry.functions.expressions import first_matching_label, struct_of
from tableferry.functions.json_schema import decode_fields, from_json_schema
from tableferry.functions.runs import is_successful
from tableferry.logs.messages import (
    DEFAULT_STREAM,
    LINE_ID,
    RECORD,
    classify_lines,
    is_type,
    key_identity,
    has_delete_marker,
    prefilter_by_word,
    record_texts,
    records_with_schema,
)
from tableferry.logs.validation import NO_KEY, NO_SCHEMA
from tableferry.operators.columns import ColumnRules
from tableferry.operators.frames import repartition_if_configured, with_computed
from tableferry.operators.keys import latest_per_key, filter_to_key_range
from tableferry.sinks.parquet import ParquetTable
from tableferry.storage import ScratchSpace

LOADED = "loaded"
REMOVED = "removed"
QUARANTINED = "quarantined"

_ROW_KEY = ["sync_id", "stream", "row_key"]


def stream_records(lines: DataFrame, stream: str) -> DataFrame:
    """Return the stream's RECORD messages with their ``record`` member."""
    candidates = lines if stream == DEFAULT_STREAM else prefilter_by_word(lines, stream)
    return classify_lines(repartition_if_configured(candidates), "record").filter(
        is_type(RECORD) & (col("stream") == stream)
    )


def decode_records(
    lines: DataFrame,
    stream: str,
    schema: Mapping[str, Any],
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode each of the stream's RECORD messages into a typed row, with the ``keep`` columns first.

    ``schema`` is the stream's JSON Schema. Values that don't match it become null; no rows are dropped.
    """
    return stream_records(lines, stream).select(
        *keep, *decode_fields(col("record"), from_json_schema(schema))
    )


class LogTables:
    """Store for the current rows of every sync and stream, loaded from their logs.

    All streams share one Parquet table, since a directory per stream would create millions of small
    files. The table is sorted by sync and stream, so reading one stream skips unrelated files and row
    groups. Deletes are kept as tombstones, so loads are idempotent and can run in any order. A load
    rewrites only the files that contain one of its keys.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = ParquetTable(spark, path)

    def load(self, lines: DataFrame, runs: DataFrame) -> None:
        """Atomically upsert the records from successful runs.

        Keeps the latest record per key, ordered by run start time, job and line. Streams without a key
        are append-only. Records missing a schema or a key value are quarantined.
        """
        records = _keyed_records(lines, runs)
        order_cols = ["started_at", *LINE_ID]
        latest = latest_per_key(records, _ROW_KEY, order_cols)
        if not self._table.exists():
            self._table.append(latest.orderBy(*_ROW_KEY))
            return
        with ScratchSpace(lines.sparkSession, "log-load") as scratch:
            latest = scratch.materialize(latest)
            existing = filter_to_key_range(self._table.read(), latest, _ROW_KEY)
            joined = latest.join(
                existing.select(*_ROW_KEY, struct(*order_cols).alias("stored")),
                _ROW_KEY,
                "left",
            )
            updates = joined.filter(
                isnull("stored") | (struct(*order_cols) > col("stored"))
            ).drop("stored")
            self._table.merge(scratch.materialize(updates), _ROW_KEY)

    def rows(self) -> DataFrame:
        """Return the loaded records for all syncs and streams."""
        return self._with_status(LOADED, "field_names", "record_json")

    def table(self, sync_id: int, stream: str) -> DataFrame:
        """Return the loaded records for one sync and stream."""
        return self.rows().filter(
            (col("sync_id") == sync_id) & (col("stream") == stream)
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records with their rejection reason."""
        return self._with_status(QUARANTINED, "reason", "record_json")

    def _with_status(self, status: str, *columns: str) -> DataFrame:
        return (
            self._table.read()
            .filter(col("status") == status)
            .select(*LINE_ID, "sync_id", "stream", *columns)
        )


def _keyed_records(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the records from successful runs. ``row_key`` falls back to the line ID if there is no usable key."""
    records = records_with_schema(
        lines.join(
            runs.filter(is_successful()).select("job_id", "sync_id", "started_at"),
            "job_id",
        ),
        struct_of(key=jsons.string_items(col("key_properties"))),
        whole_records=True,
        fields=record_texts(),
        sync_id=col("sync_id"),
        started_at=col("started_at"),
    )
    fields = col("fields")
    key_names = col("declared.key")
    keyed = with_computed(
        records,
        key=key_identity(fields, key_names),
        data=ColumnRules().apply_to_members(fields),
    )
    reason = first_matching_label(
        {NO_SCHEMA: isnull("declared"), NO_KEY: (size(key_names) > 0) & isnull("key")}
    )
    return keyed.select(
        "sync_id",
        "stream",
        coalesce("key", concat_ws(":", *LINE_ID)).alias("row_key"),
        "started_at",
        *LINE_ID,
        sort_array(map_keys("data")).alias("field_names"),
        json_text.render_object(col("data")).alias("record_json"),
        reason.alias("reason"),
        first_matching_label(
            {QUARANTINED: isnotnull(reason), REMOVED: has_delete_marker(fields)}, LOADED
        ).alias("status"),
    )
