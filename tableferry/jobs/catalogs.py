"""Jobs that process sync requests, catalogs, column metadata and connection settings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tableferry.catalog import (
    connections,
    discovery,
    introspection,
    outputs,
    selection,
    suggestions,
    topology,
)
from tableferry.catalog.requests import ACCEPTED, validate_requests
from tableferry.functions.expressions import first_matching_label
from tableferry.jobs.inputs import read, read_tables
from tableferry.jobs.outputs import new_output_path, save_result
from tableferry.operators import transforms
from tableferry.sinks.parquet import ParquetTable
from tableferry.storage import save_table


def validate_sync_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and validate sync requests, writing accepted and rejected ones to separate partitions."""
    validated_df = validate_requests(read(spark, data_dir, "sync_requests"))
    table = ParquetTable(
        spark, new_output_path(spark, "checked-requests"), partition_by=["decision"]
    )
    table.overwrite(
        validated_df.withColumn(
            "decision",
            first_matching_label({ACCEPTED: col("verdict") == ACCEPTED}, "refused"),
        )
    )
    return table.read().drop("decision")


def resolve_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored connection's canonical settings, for auditing encryption and pooling."""
    return connections.resolve_connections(read(spark, data_dir, "db_connections"))


def discover_streams(
    spark: SparkSession, data_dir: str, schema_filter: str | None = "public"
) -> DataFrame:
    """The tables of every catalog with their keys and replication methods. Unreadable catalogs are listed apart."""
    output_path = new_output_path(spark, "discovery")
    inventory_df = save_table(
        discovery.build_stream_inventory(read(spark, data_dir, "catalog_docs")),
        f"{output_path}/inventory",
    )
    save_table(
        inventory_df.filter(isnull("streams")).drop("streams"),
        f"{output_path}/unreadable",
    )
    return discovery.discover_streams(inventory_df, schema_filter)


def discover_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each catalog's columns with their types, nullability and key membership."""
    return discovery.discover_columns(read(spark, data_dir, "catalog_docs"))


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect additions, removals and type changes between consecutive catalog snapshots of each database."""
    return discovery.catalog_drift(read(spark, data_dir, "catalog_docs"))


def select_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the streams matching each requested name, exactly or loosely, and save their settings for the readers."""
    selections_df = selection.select_streams(
        *read_tables(spark, data_dir, "sync_requests", "catalog_docs")
    )
    return save_table(selections_df, new_output_path(spark, "selected-streams")).drop(
        "settings_json"
    )


def derive_output_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the output schema of each request that has no transform script."""
    return outputs.derive_output_schemas(
        *read_tables(spark, data_dir, "sync_requests", "catalog_docs")
    )


def derive_output_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the output key of each request that has no transform script."""
    return outputs.derive_output_keys(
        *read_tables(spark, data_dir, "sync_requests", "catalog_docs")
    )


def stale_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find drop and rename options that reference columns missing from the source."""
    return outputs.find_stale_options(
        *read_tables(spark, data_dir, "sync_requests", "catalog_docs")
    )


def script_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transform script's outputs to the source columns they copy, without running the scripts."""
    return transforms.script_lineage(
        read(spark, data_dir, "sync_requests").select("job_id", "transform_script"),
        "transform_script",
    )


def introspect_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the native columns of each requested destination table and report missing tables."""
    return introspection.introspect_destinations(
        *read_tables(spark, data_dir, "sync_requests", "db_columns")
    )


def destination_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find issues that would fail the next load of each sync that has no transform script."""
    return introspection.destination_preflight(
        *read_tables(spark, data_dir, "sync_requests", "db_columns")
    )


def suggest_column_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest source-to-destination column mappings for each sync, based on the other syncs."""
    requests_df, columns_df = read_tables(
        spark, data_dir, "sync_requests", "db_columns"
    )
    return save_result(
        spark,
        "suggested-renames",
        partial(suggestions.suggest_column_maps, requests_df, columns_df),
    )


def sync_run_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group chained syncs into topologically ordered waves and identify dependency cycles."""
    return save_result(
        spark,
        "run-order",
        partial(topology.run_order, read(spark, data_dir, "sync_requests")),
    )


def downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find syncs whose data goes stale because an upstream sync is broken."""
    requests_df, runs_df = read_tables(spark, data_dir, "sync_requests", "sync_runs")
    return save_result(
        spark,
        "downstream-impact",
        partial(topology.downstream_impact, requests_df, runs_df),
    )


def trace_column_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each column's lineage to all downstream copies, for erasure requests and access audits."""
    requests_df, columns_df = read_tables(
        spark, data_dir, "sync_requests", "db_columns"
    )
    return save_result(
        spark, "column-copies", partial(topology.column_copies, requests_df, columns_df)
    )
