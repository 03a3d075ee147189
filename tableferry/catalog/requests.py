"""Operations on sync request DataFrames, which hold one row per requested job, including invalid requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, max_by, struct

from tableferry.functions import options
from tableferry.functions.expressions import (
    bind,
    first_matching_label,
    struct_of,
    upper,
)
from tableferry.operators.columns import project_members
from tableferry.operators.frames import with_computed

ACCEPTED = "accepted"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's validation ``verdict`` and normalized connectors, method, load method and destination."""
    normalized_requests = with_computed(
        requests,
        source_connector=options.normalize_connector(col("source_type")),
        dest_connector=options.normalize_connector(col("dest_type")),
        method=upper(col("replication_method")),
    )
    rejection_rules = {
        "bad_source_type": col("source_connector") != options.POSTGRES,
        "bad_dest_type": col("dest_connector") != options.POSTGRES,
        "incremental": col("method") == options.INCREMENTAL,
        "bad_method": ~col("method").isin(*options.METHODS),
    }
    return normalized_requests.select(
        "job_id",
        "source_connector",
        "dest_connector",
        "method",
        first_matching_label(rejection_rules, ACCEPTED).alias("verdict"),
        options.load_method(col("emit_method")).alias("load_method"),
        concat_ws(
            ".", options.schema_or_default(col("dest_schema")), "dest_table"
        ).alias("destination"),
        coalesce("hard_delete", lit(False)).alias("hard_delete"),
    )


def get_latest_requests(requests: DataFrame) -> DataFrame:
    """Return each sync's latest request, i.e. its current config. Unused columns are pruned from the scan."""
    ordering_key = struct("requested_at", "job_id")
    latest_values = (
        max_by(name, ordering_key).alias(name)
        for name in requests.columns
        if name != "sync_id"
    )
    return requests.groupBy("sync_id").agg(*latest_values)


def is_script_free() -> Column:
    """Return whether a request has no row script, so its output can be derived from its options alone."""
    return coalesce("transform_script", lit("")) == ""


def apply_column_rules(columns: Column) -> Column:
    """Apply the request's drops and renames to a map keyed by source column, in source order."""
    renames = options.parse_option_map(col("column_map"))
    return bind(
        renames,
        lambda rename_map: project_members(columns, col("drop_columns"), rename_map),
    )


def source_table() -> Column:
    """Return a request's source table as a struct of ``connection_id``, ``table_schema`` and ``table_name``."""
    return _table(
        col("source_connection_id"), *options.split_stream(col("source_stream"))
    )


def destination_table() -> Column:
    """Return a request's destination table as a struct with the same schema as ``source_table``."""
    return _table(
        col("dest_connection_id"),
        options.schema_or_default(col("dest_schema")),
        col("dest_table"),
    )


def _table(connection_id: Column, schema: Column, name: Column) -> Column:
    return struct_of(connection_id=connection_id, table_schema=schema, table_name=name)
