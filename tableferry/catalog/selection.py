"""Select the catalog streams that match a request's stream name, allowing inexact matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrays_zip,
    col,
    get,
    isnotnull,
    posexplode,
    to_json,
    transform,
    transform_values,
    when,
)

from tableferry.catalog.discovery import CatalogEntry, parse_valid_catalogs
from tableferry.functions import json_text, jsons
from tableferry.functions.expressions import bind, is_distinct_from, upper
from tableferry.functions.options import METHODS, stream_match_rule
from tableferry.operators.frames import with_computed


def select_streams(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """For each request with a valid method, return one row per catalog stream with a ``selected`` flag.

    ``match_rule`` indicates how closely the stream matches the requested name. A name is unambiguous if
    one stream is its ``sole_best`` match. ``settings_json`` holds the table settings for the source
    reader, with the selection flag and replication method set.
    """
    valid_requests = requests.withColumn(
        "method", upper(col("replication_method"))
    ).filter(col("method").isin(*METHODS))
    match_rules = transform(
        "streams",
        lambda entry: stream_match_rule(
            entry["id"], entry["name"], col("source_stream")
        ),
    )
    matches = with_computed(
        valid_requests.join(
            parse_valid_catalogs(catalogs, _extract_stream_metadata), "catalog_id"
        ),
        rules=match_rules,
    )
    resolved_matches = with_computed(
        matches, sole_rule=bind(array_sort("rules"), _first_unless_tied)
    )
    streams = resolved_matches.select(
        "job_id", "method", "sole_rule", posexplode(arrays_zip("streams", "rules"))
    )

    stream = col("col.streams")
    match_rule = col("col.rules")
    is_selected = isnotnull(match_rule)
    method = when(is_selected, col("method"))
    overrides = {
        "selected": is_selected.cast("string"),
        "replication-method": json_text.quote(method),
    }
    return streams.select(
        "job_id",
        (col("pos") + 1).alias("stream_position"),
        stream["id"].alias("tap_stream_id"),
        match_rule.alias("match_rule"),
        is_selected.alias("selected"),
        method.alias("method"),
        (is_selected & match_rule.eqNullSafe(col("sole_rule"))).alias("sole_best"),
        json_text.render_object(
            json_text.with_members(stream["settings"], overrides)
        ).alias("settings_json"),
    )


def _extract_stream_metadata(entry: CatalogEntry) -> dict[str, Column]:
    settings = transform_values(
        jsons.members(entry.settings), lambda _, value: to_json(value)
    )
    return {"id": entry.id, "name": entry.name, "settings": settings}


def _first_unless_tied(ascending: Column) -> Column:
    first = get(ascending, 0)
    second = get(ascending, 1)
    return when(is_distinct_from(first, second), first)
