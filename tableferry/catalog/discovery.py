"""Parse catalog documents, each the result of one schema discovery run against a database.

A catalog is ``{"streams": [...]}``, where each entry has an id, a name, a JSON Schema, a primary key
and metadata. Each document is parsed once and immediately projected to the fields a job needs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_position,
    coalesce,
    col,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    posexplode,
    size,
    transform,
    when,
    zip_with,
)

from tableferry.functions import json_schema, jsons
from tableferry.functions.expressions import (
    bind,
    is_distinct_from,
    first_matching_label,
    first_where,
    struct_of,
)
from tableferry.functions.options import FULL_TABLE, LOG_BASED
from tableferry.operators.frames import repartition_if_configured, with_computed
from tableferry.operators.timeline import Timeline, previous_row


class CatalogEntry:
    """Column expressions for one entry in a catalog's ``streams`` array."""

    def __init__(self, value: Column, text: Column | None = None) -> None:
        self._value = value
        self._text = text

    @property
    def id(self) -> Column:
        return self._text_member("tap_stream_id")

    @property
    def name(self) -> Column:
        return self._text_member("stream")

    @property
    def key(self) -> Column:
        return jsons.string_items(jsons.member(self._value, "key_properties"))

    @property
    def schema(self) -> Column:
        return jsons.member(self._value, "schema")

    @property
    def columns(self) -> Column:
        """A map from column name to definition, in document order if the raw JSON ``text`` was provided."""
        if self._text is None:
            return json_schema.properties(self.schema)
        return jsons.ordered_members(
            when(jsons.has_value(self.schema), self._text), "schema", "properties"
        )

    @property
    def settings(self) -> Column:
        """Table-level settings, taken from the first metadata item with an empty breadcrumb."""
        items = jsons.as_array(jsons.member(self._value, "metadata"))
        root = first_where(
            items,
            lambda item: size(jsons.as_array(jsons.member(item, "breadcrumb"))) == 0,
        )
        return jsons.member(root, "metadata")

    def _text_member(self, name: str) -> Column:
        return coalesce(jsons.as_string(jsons.member(self._value, name)), lit(""))


EntryExtractor = Callable[[CatalogEntry], dict[str, Column]]


def parse_catalogs(
    catalogs: DataFrame, extract_fields: EntryExtractor, in_order: bool = False
) -> DataFrame:
    """Replace ``catalog_json`` with ``streams``: one struct of extracted fields per entry, or null if malformed.

    ``in_order`` preserves document order in ``CatalogEntry.columns``, at the cost of a second parse.
    """
    catalog_json = col("catalog_json")
    entries = jsons.as_array(jsons.parse_members(catalog_json, "streams")["streams"])
    if in_order:
        raw_entries = from_json(
            jsons.trim_document(catalog_json), "streams array<string>"
        )["streams"]
        streams = zip_with(
            entries,
            raw_entries,
            lambda value, text: struct_of(**extract_fields(CatalogEntry(value, text))),
        )
    else:
        streams = transform(
            entries, lambda value: struct_of(**extract_fields(CatalogEntry(value)))
        )
    return with_computed(
        repartition_if_configured(catalogs, "catalog_id"), streams=streams
    ).drop("catalog_json")


def parse_valid_catalogs(
    catalogs: DataFrame, extract_fields: EntryExtractor, in_order: bool = False
) -> DataFrame:
    """Run ``parse_catalogs`` and drop any catalog that isn't a JSON object with a ``streams`` array."""
    return parse_catalogs(catalogs, extract_fields, in_order).filter(
        isnotnull("streams")
    )


def replication_methods(settings: Column) -> Column:
    """Return the replication methods a table supports.

    A forced method excludes all others. Otherwise, full-table replication is always supported, and
    log-based replication is supported if the table has replication keys or already uses that method.
    """
    forced_method = jsons.as_string(jsons.member(settings, "forced-replication-method"))
    has_replication_keys = (
        size(jsons.as_array(jsons.member(settings, "valid-replication-keys"))) > 0
    )
    is_log_based = (
        jsons.as_string(jsons.member(settings, "replication-method")) == LOG_BASED
    )
    return (
        when(forced_method != "", array(forced_method))
        .when(has_replication_keys | is_log_based, lit([FULL_TABLE, LOG_BASED]))
        .otherwise(lit([FULL_TABLE]))
    )


def build_stream_inventory(catalogs: DataFrame) -> DataFrame:
    """Each catalog with the name, key and replication methods of its tables as ``streams``, null if unreadable."""

    def extract_fields(entry: CatalogEntry) -> dict[str, Column]:
        return {
            "stream_name": entry.name,
            "tap_stream_id": entry.id,
            "primary_keys": entry.key,
            "column_count": size(entry.columns),
            "replication_methods": bind(entry.settings, replication_methods),
        }

    return parse_catalogs(catalogs, extract_fields)


def discover_streams(
    inventory: DataFrame, schema_filter: str | None = None
) -> DataFrame:
    """Explode an inventory into one row per table. ``schema_filter`` is a substring filter on the name or id."""
    streams = inventory.select(
        "catalog_id", "connection_id", posexplode("streams")
    ).select(
        "catalog_id",
        (col("pos") + 1).alias("stream_position"),
        "connection_id",
        "col.*",
        array_contains("col.replication_methods", LOG_BASED).alias(
            "log_based_eligible"
        ),
    )
    if not schema_filter:
        return streams
    return streams.filter(
        col("stream_name").contains(schema_filter)
        | col("tap_stream_id").contains(schema_filter)
    )


def discover_columns(catalogs: DataFrame) -> DataFrame:
    """Return one row per catalog, table and column, in document order, with its type and primary key flag.

    A column can be nullable only if its type is declared as a *list*.
    """

    def extract_column_metadata(member: Column) -> Column:
        listed_types = jsons.string_items(jsons.member(member["value"], "type"))
        return struct_of(
            column_name=member["key"],
            column_type=json_schema.primary_type(member["value"]),
            nullable=json_schema.allows_null(listed_types),
        )

    parsed_catalogs = parse_valid_catalogs(
        catalogs,
        lambda entry: {
            "id": entry.id,
            "key": entry.key,
            "columns": transform(map_entries(entry.columns), extract_column_metadata),
        },
        in_order=True,
    )
    streams = parsed_catalogs.select(
        "catalog_id", posexplode("streams").alias("stream_index", "stream")
    )
    columns = streams.select(
        "catalog_id",
        "stream_index",
        "stream.id",
        "stream.key",
        posexplode("stream.columns"),
    )
    return columns.select(
        "catalog_id",
        (col("stream_index") + 1).alias("stream_position"),
        (col("pos") + 1).alias("column_position"),
        col("id").alias("tap_stream_id"),
        "col.*",
        array_contains("key", col("col.column_name")).alias("is_primary_key"),
    )


def catalog_drift(catalogs: DataFrame) -> DataFrame:
    """Detect added or removed tables and columns, and type changes, since each connection's previous catalog."""
    parsed_catalogs = parse_valid_catalogs(
        catalogs,
        lambda entry: {
            "key": entry.id,
            "value": json_schema.type_signatures(entry.schema),
        },
    )
    deduplicated_streams = bind(
        col("streams.key"),
        lambda ids: F.filter(
            "streams",
            lambda stream, index: array_position(ids, stream["key"]) == index + 1,
        ),
    )
    tables = parsed_catalogs.withColumn(
        "tables", map_from_entries(deduplicated_streams)
    ).drop("streams")
    timeline = Timeline(catalogs, ["connection_id"], ["discovered_at", "catalog_id"])
    catalog_pairs = timeline.scan(tables, before=previous_row("catalog_id", "tables"))
    schema_diffs = flatten(
        map_values(map_zip_with("before.tables", "tables", _diff_table_schemas))
    )
    return catalog_pairs.select("*", inline(schema_diffs)).select(
        "catalog_id",
        "tap_stream_id",
        "column_name",
        "connection_id",
        col("before.catalog_id").alias("previous_catalog_id"),
        "drift_kind",
        "old_type",
        "new_type",
    )


def _diff_table_schemas(stream_id: Column, old: Column, new: Column) -> Column:
    """Diff two versions of a table schema. Each is a map from column name to type, or null if the table is absent."""

    def build_diff(
        name: Column, kind: Column, old_type: Column, new_type: Column
    ) -> Column:
        return struct_of(
            tap_stream_id=stream_id,
            column_name=name,
            drift_kind=kind,
            old_type=old_type,
            new_type=new_type,
        )

    def diff_column(name: Column, old_type: Column, new_type: Column) -> Column:
        kind = first_matching_label(
            {"column_added": isnull(old_type), "column_removed": isnull(new_type)},
            "type_changed",
        )
        return when(
            is_distinct_from(old_type, new_type),
            build_diff(name, kind, old_type, new_type),
        )

    null_type = lit(None).cast("string")
    table_diff = build_diff(
        lit(""),
        first_matching_label({"stream_added": isnull(old)}, "stream_removed"),
        null_type,
        null_type,
    )
    return coalesce(
        array_compact(map_values(map_zip_with(old, new, diff_column))),
        array(table_diff),
    )
