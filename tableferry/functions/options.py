"""Constants for sync request options, and Column expressions for parsing requests stored in a table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    element_at,
    get,
    lit,
    nullif,
    regexp_replace,
    replace,
    split,
    try_element_at,
    when,
)

from tableferry.functions import jsons
from tableferry.functions.expressions import (
    first_matching_label,
    lower,
    string_map,
    trim,
)

DEFAULT_SCHEMA = "public"

# Replication methods. INCREMENTAL is recognized but rejected.
FULL_TABLE = "FULL_TABLE"
LOG_BASED = "LOG_BASED"
INCREMENTAL = "INCREMENTAL"
METHODS = (FULL_TABLE, LOG_BASED)

# Load methods, and the mapping from write mode to load method.
APPEND = "append-only"
UPSERT = "upsert"
OVERWRITE = "overwrite"
LOAD_METHODS = {
    "append": APPEND,
    "upsert": UPSERT,
    "replace": OVERWRITE,
    "overwrite": OVERWRITE,
}

# The supported connector, optional connector name prefixes, and connector aliases.
POSTGRES = "postgres"
CONNECTOR_PREFIXES = ("source-", "target-", "destination-")
CONNECTOR_ALIASES = {
    "postgresql": "postgres",
    "pg": "postgres",
    "pgvector": "postgres",
    "redshift": "postgres",
    "sqlserver": "mssql",
}


def normalize_connector(name: Column) -> Column:
    """Return the canonical connector name, defaulting to PostgreSQL if the name is null or blank."""
    normalized = coalesce(nullif(lower(trim(name)), lit("")), lit(POSTGRES))
    base_name = regexp_replace(
        normalized,
        r"\A" + "".join(f"(?:{prefix})?" for prefix in CONNECTOR_PREFIXES),
        "",
    )
    return coalesce(try_element_at(string_map(CONNECTOR_ALIASES), base_name), base_name)


def load_method(write_mode: Column) -> Column:
    """Map a write mode to its load method. Unknown modes default to append."""
    return coalesce(
        try_element_at(string_map(LOAD_METHODS), lower(trim(write_mode))), lit(APPEND)
    )


def schema_or_default(schema: Column) -> Column:
    """Return the schema name, or the default schema if it is null."""
    return coalesce(schema, lit(DEFAULT_SCHEMA))


def parse_option_map(text: Column) -> Column:
    """Parse an option holding a JSON object of strings into a map. Null or malformed input gives an empty map."""
    return jsons.string_members(jsons.parse_object(text))


def normalize_stream(name: Column) -> Column:
    """Normalize a stream name for matching by lowercasing it and replacing dots with dashes."""
    return replace(lower(name), lit("."), lit("-"))


def stream_match_rule(
    stream_id: Column, stream_name: Column, requested_name: Column
) -> Column:
    """Return the first rule (1 to 4) by which a stream matches the requested name, or null if none applies.

    1. The stream ID or name equals the requested name.
    2. The stream ID or name equals the requested name after normalization.
    3. The stream ID ends with the normalized requested name, which allows a database prefix.
    4. The normalized stream name ends with the requested table and contains the requested schema.
    """
    normalized_name = normalize_stream(stream_name)
    normalized_request = normalize_stream(requested_name)
    parts = split(normalized_request, "-", 2)
    dash = lit("-")
    return first_matching_label(
        {
            1: requested_name.isin(stream_id, stream_name),
            2: normalized_request.isin(normalize_stream(stream_id), normalized_name),
            3: stream_id.endswith(concat(dash, normalized_request)),
            4: normalized_name.contains(get(parts, 0))
            & normalized_name.endswith(concat(dash, element_at(parts, -1))),
        }
    )


def split_stream(stream: Column) -> tuple[Column, Column]:
    """Split a stream into schema and table at the first dash, else the first dot. Falls back to the default schema."""
    parts = (
        when(stream.contains("-"), split(stream, "-", 2))
        .when(stream.contains("."), split(stream, r"\.", 2))
        .otherwise(array(lit(DEFAULT_SCHEMA), stream))
    )
    return get(parts, 0), get(parts, 1)
