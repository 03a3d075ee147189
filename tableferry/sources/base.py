"""The source interface used by syncs, plus stream lookup and catalog discovery."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tableferry.functions.json_schema import to_json_schema
from tableferry.functions.options import LOG_BASED, stream_match_rule
from tableferry.operators.changes import ENVELOPE, is_change_feed
from tableferry.operators.columns import METADATA_PREFIX, data_columns, drop_columns
from tableferry.operators.frames import local_table
from tableferry.operators.outcomes import TAG_COLUMNS

Catalog = str | Mapping[str, Any]


class UnknownStreamError(LookupError):
    """Raised when a requested name matches no stream or is ambiguous."""


@dataclass(frozen=True)
class Stream:
    """A source table, either a snapshot or a change feed. Unreadable rows may be tagged as rejected.

    ``key_is_unique`` means key uniqueness is already enforced, so a sync can skip the check.
    ``repeatable`` means recomputing ``rows`` is cheap and deterministic, unlike parsing a log
    or querying a live database. ``settings`` are stored in the catalog and passed back on read.
    """

    name: str
    rows: DataFrame
    key: Sequence[str] = ()
    key_is_unique: bool = False
    repeatable: bool = True
    settings: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a stream. Sources ignore options that don't apply to them.

    ``key`` and ``settings`` come from the caller's catalog, so the source doesn't have to discover them.
    """

    as_changes: bool = False
    partition_column: str | None = None
    readers: int | None = None
    key: Sequence[str] | None = None
    settings: Mapping[str, Any] = field(default_factory=dict)


class Source(Protocol):
    """A collection of streams, each named ``schema-table``. ``identity`` namespaces the source's bookmarks."""

    spark: SparkSession
    identity: str | None

    def stream_names(self) -> list[str]:
        """Return the names of all streams."""

    def open(self, name: str, options: ReadOptions = ReadOptions()) -> Stream:
        """Open the stream with this exact name. Rows are read lazily."""


def open_stream(
    source: Source,
    requested_name: str,
    options: ReadOptions = ReadOptions(),
    catalog: Catalog | None = None,
) -> Stream:
    """Open the stream that best matches ``requested_name``, allowing inexact matches.

    If a ``catalog`` from ``discover`` is provided, the name is resolved against it instead of listing the
    source's streams. The stream then uses the catalog's key and is pruned to the catalog's columns.
    """
    if catalog is None:
        return source.open(
            _find_best_match(source.spark, source.stream_names(), requested_name),
            options,
        )
    catalog_streams = (json.loads(catalog) if isinstance(catalog, str) else catalog)[
        "streams"
    ]
    entries = {
        entry.get("tap_stream_id") or entry["stream"]: entry
        for entry in catalog_streams
    }
    name = _find_best_match(source.spark, list(entries), requested_name)
    entry = entries[name]
    key = entries[name].get("key_properties") or ()
    settings = next(
        (
            item["metadata"]
            for item in entry.get("metadata", ())
            if not item["breadcrumb"]
        ),
        {},
    )
    stream = source.open(name, replace(options, key=key, settings=settings))
    catalog_cols = entry["schema"]["properties"]
    source_cols = stream.rows.columns
    if missing := [
        col
        for col in catalog_cols
        if col not in source_cols and not col.startswith(METADATA_PREFIX)
    ]:
        raise LookupError(f"The catalog is stale: {name} has no columns {missing}.")
    required_cols = {*catalog_cols, *(ENVELOPE if options.as_changes else ())}
    return replace(
        stream,
        rows=drop_columns(stream.rows, set(data_columns(stream.rows)) - required_cols),
        key=key,
    )


def _find_best_match(
    spark: SparkSession, names: Sequence[str], requested_name: str
) -> str:
    if requested_name in names:
        return requested_name
    name = F.col("name")
    df = local_table(spark, ([candidate] for candidate in names), "name string")
    ranks = dict(
        df.select(
            name, stream_match_rule(name, name, lit(requested_name)).alias("rule")
        )
        .dropna()
        .collect()
    )
    matches = sorted(
        candidate for candidate, rank in ranks.items() if rank == min(ranks.values())
    )
    if len(matches) != 1:
        raise UnknownStreamError(
            f"{requested_name!r} matches {'several streams: ' + ', '.join(matches) if matches else 'no stream'}."
        )
    return matches[0]


def discover(source: Source) -> str:
    """Return the source's catalog as JSON, with each stream's JSON Schema, key and replication settings."""

    def build_entry(stream: Stream) -> dict:
        method = (
            {"replication-method": LOG_BASED} if is_change_feed(stream.rows) else {}
        )
        return {
            "tap_stream_id": stream.name,
            "stream": stream.name,
            "schema": to_json_schema(drop_columns(stream.rows, TAG_COLUMNS).schema),
            "key_properties": list(stream.key),
            "metadata": [{"breadcrumb": [], "metadata": {**stream.settings, **method}}],
        }

    return json.dumps(
        {"streams": [build_entry(source.open(name)) for name in source.stream_names()]}
    )
