"""Derive each request's output schema and key from its options and its source's catalog entry.

A request's source is the first stream whose normalized id or name equals the normalized requested name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_min,
    coalesce,
    col,
    explode,
    inline,
    lit,
    map_contains_key,
    map_from_arrays,
    map_keys,
    map_values,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    transform_values,
    try_element_at,
    when,
)

from tableferry.catalog.discovery import (
    EntryExtractor,
    CatalogEntry,
    parse_valid_catalogs,
)
from tableferry.catalog.requests import (
    apply_column_rules,
    is_script_free,
    get_latest_requests,
)
from tableferry.functions import json_schema, jsons
from tableferry.functions.expressions import (
    bind,
    first_matching_label,
    null_safe_contains,
    lower,
    or_empty,
    struct_of,
)
from tableferry.functions.options import normalize_stream, parse_option_map
from tableferry.functions.sql_types import SQL_TYPE
from tableferry.operators.frames import prepare_for_skew_join, with_computed


def derive_output_schemas(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return one row per script-free request and output column, with the source column and its type."""
    requests_with_outputs = _with_output_columns(
        requests, catalogs, _extract_typed_columns
    )
    sql_type = coalesce(try_element_at("overrides", col("output_column")), "sql_type")
    return (
        with_computed(
            requests_with_outputs,
            overrides=parse_option_map(col("output_column_sql_types")),
        )
        .select(
            "job_id", "overrides", explode("outputs").alias("output_column", "facts")
        )
        .select("job_id", "overrides", "output_column", "facts.*")
        .withColumn("sql_type", sql_type)
        .drop("overrides")
    )


def _extract_typed_columns(entry: CatalogEntry) -> dict[str, Column]:
    def extract_columns(required_names: Column) -> Column:
        def extract_column_metadata(name: Column, definition: Column) -> Column:
            return struct_of(
                source_column=name,
                json_type=json_schema.primary_type(definition),
                json_format=jsons.as_string(jsons.member(definition, "format")),
                is_required=null_safe_contains(required_names, name)
                & ~json_schema.allows_null(json_schema.declared_types(definition)),
                sql_type=jsons.as_string(jsons.member(definition, SQL_TYPE)),
            )

        return transform_values(entry.columns, extract_column_metadata)

    return {"columns": bind(json_schema.required_names(entry.schema), extract_columns)}


def derive_output_keys(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return each script-free request's output key and whether it is still complete after drops and renames."""

    def extract_fields(entry: CatalogEntry) -> dict[str, Column]:
        return {
            "key": entry.key,
            "columns": transform_values(entry.columns, lambda name, _: name),
        }

    has_upsert_key = size(or_empty(col("upsert_key"))) > 0
    upsert_key = F.filter("upsert_key", lambda name: map_contains_key("outputs", name))
    source_to_output = map_from_arrays(map_values("outputs"), map_keys("outputs"))
    inherited_key = array_compact(
        transform("source.key", lambda name: try_element_at(source_to_output, name))
    )
    requests_with_keys = with_computed(
        _with_output_columns(requests, catalogs, extract_fields),
        wanted_key=when(has_upsert_key, col("upsert_key")).otherwise(col("source.key")),
        output_key=when(has_upsert_key, upsert_key).otherwise(inherited_key),
    )
    status_conditions = {
        "none": size("output_key") == 0,
        "partial": size("output_key") < size("wanted_key"),
    }
    return requests_with_keys.select(
        "job_id",
        first_matching_label({"chosen": has_upsert_key}, "inherited").alias(
            "key_origin"
        ),
        "output_key",
        first_matching_label(status_conditions, "complete").alias("key_status"),
    )


def find_stale_options(requests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Find drops and renames in each sync's latest request whose column is missing from the latest source catalog.

    A sync ignores these silently, so a misspelled drop leaks a column. ``suggestion`` is a source
    column that differs only in case.
    """
    parsed_catalogs = _with_named_streams(
        catalogs, lambda entry: {"columns": map_keys(entry.columns)}
    )
    latest_agg = max_by(
        struct("catalog_id", "streams"), struct("discovered_at", "catalog_id")
    ).alias("newest")
    latest_catalogs = (
        parsed_catalogs.groupBy("connection_id")
        .agg(latest_agg)
        .select("connection_id", "newest.*")
    )
    syncs = (
        get_latest_requests(requests)
        .drop("catalog_id")
        .withColumnRenamed("source_connection_id", "connection_id")
    )

    def find_unknown_columns(option: str, names: Column) -> Column:
        return struct_of(
            option_name=lit(option), names=array_except(names, "source.columns")
        )

    def find_case_insensitive_match(lowercase_name: Column) -> Column:
        return array_min(
            F.filter("source.columns", lambda name: lower(name) == lowercase_name)
        )

    stale_drops = find_unknown_columns("drop_columns", array_compact("drop_columns"))
    stale_renames = find_unknown_columns(
        "column_map", map_keys(parse_option_map(col("column_map")))
    )
    return (
        _join_source_stream(syncs, latest_catalogs, on="connection_id")
        .select("*", inline(array(stale_drops, stale_renames)))
        .withColumn("column_name", explode("names"))
        .withColumn(
            "suggestion", bind(lower(col("column_name")), find_case_insensitive_match)
        )
        .select(
            "sync_id",
            "option_name",
            "column_name",
            "job_id",
            "source.catalog_id",
            "suggestion",
        )
    )


def _with_output_columns(
    requests: DataFrame, catalogs: DataFrame, extract_fields: EntryExtractor
) -> DataFrame:
    """Join script-free requests to their ``source`` and add ``outputs``, its ``columns`` after drops and renames."""
    parsed_catalogs = _with_named_streams(catalogs, extract_fields, in_order=True)
    requests_with_source = _join_source_stream(
        requests.filter(is_script_free()), parsed_catalogs, on="catalog_id"
    )
    return with_computed(
        requests_with_source, outputs=apply_column_rules(col("source.columns"))
    )


def _with_named_streams(
    catalogs: DataFrame, extract_fields: EntryExtractor, in_order: bool = False
) -> DataFrame:
    return parse_valid_catalogs(
        catalogs,
        lambda entry: {"names": array(entry.id, entry.name), **extract_fields(entry)},
        in_order,
    )


def _join_source_stream(
    requests: DataFrame, parsed_catalogs: DataFrame, on: str
) -> DataFrame:
    """Join each request to its ``source`` metadata, using ``on`` and the normalized stream name as join keys."""
    sources = (
        parsed_catalogs.select("*", posexplode("streams").alias("position", "stream"))
        .withColumn("name", explode("stream.names"))
        .groupBy(on, normalize_stream(col("name")).alias("loose_name"))
        .agg(
            min_by(
                col("stream").withField("catalog_id", col("catalog_id")), "position"
            ).alias("source")
        )
    )
    normalized_requests = requests.withColumn(
        "loose_name", normalize_stream(col("source_stream"))
    )
    return normalized_requests.join(prepare_for_skew_join(sources), [on, "loose_name"])
