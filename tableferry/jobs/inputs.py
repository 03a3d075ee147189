"""Input tables for the jobs. Each is stored as ``NAME.parquet`` in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.sources.files import FolderSource

_LOCATION_SCHEMA = """
    location_id bigint, company_id bigint, parent_id bigint, site_code string, location_name string, status string,
    contact_email string, capacity int, monthly_rent decimal(12,2), latitude double, opened_on date,
    tags array<string>, address struct<street: string, city: string, postcode: string>, attrs_json string,
    notes string, updated_at timestamp_ntz, _sdc_extracted_at timestamp_ntz
"""

SCHEMAS = {
    # A snapshot of a source table, its change feed, and its stale destination.
    "source_locations": f"{_LOCATION_SCHEMA}, _sdc_table_version int",
    "location_changes": f"""
        lsn bigint, op string, committed_at timestamp_ntz, {_LOCATION_SCHEMA}, _sdc_deleted_at timestamp_ntz
    """,
    "dim_locations": """
        id bigint, company_id bigint, site_code string, site_name string, status string, monthly_rent decimal(12,2),
        updated_at timestamp_ntz
    """,
    # A legacy table that stores its values as strings, and weekly snapshots of a table without a primary key.
    "source_companies": """
        company_id bigint, company_uuid string, company_name string, employees string, revenue string,
        is_active string, founded_on string, signed_up_at string
    """,
    "stock_extracts": """
        extract_date date, location_id bigint, sku string, quantity int, unit_cost decimal(10,4),
        counted_at timestamp_ntz, _sdc_batched_at timestamp_ntz
    """,
    # Job requests, raw run results, tap output, and each sync's saved state.
    "sync_requests": """
        job_id bigint, sync_id bigint, organization_id bigint, requested_at timestamp_ntz, source_connection_id bigint,
        dest_connection_id bigint, catalog_id bigint, source_type string, dest_type string, replication_method string,
        source_stream string, dest_schema string, dest_table string, column_map string, drop_columns array<string>,
        transform_script string, output_column_sql_types string, emit_method string, upsert_key array<string>,
        hard_delete boolean
    """,
    "sync_runs": """
        job_id bigint, sync_id bigint, organization_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz,
        tap_exit int, transformer_exit int, target_exit int, tap_stderr string, transformer_stderr string,
        target_stderr string, target_stdout string
    """,
    "tap_lines": "job_id bigint, line_no bigint, captured_at timestamp_ntz, line_text string",
    "saved_states": "sync_id bigint, saved_at timestamp_ntz, state_json string",
    # Each database's connection config, discovered catalogs, and column metadata.
    "db_connections": "connection_id bigint, organization_id bigint, config_json string",
    "catalog_docs": "catalog_id bigint, connection_id bigint, discovered_at timestamp_ntz, catalog_json string",
    "db_columns": """
        connection_id bigint, table_schema string, table_name string, column_name string, ordinal_position int,
        data_type string, udt_name string, is_nullable string, column_default string, is_identity string,
        identity_generation string, character_maximum_length int, numeric_precision int, numeric_scale int
    """,
    # Other tables in the source database.
    "orders": """
        o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderdate timestamp_ntz,
        o_orderpriority string
    """,
    "lineitem": """
        l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double,
        l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string,
        l_shipdate timestamp_ntz
    """,
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Cutoff date for the first run of jobs that load in two runs.
MIDPOINT_DATE = "2025-03-15"

PRIMARY_KEYS = {
    "source_locations": ["location_id"],
    "location_changes": ["location_id"],
    "source_companies": ["company_id"],
    "orders": ["o_orderkey"],
}


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read(spark, data_dir, table) for table in tables]


def source(spark: SparkSession, data_dir: str, *tables: str) -> FolderSource:
    """Create a source that exposes the given tables as streams with their declared schemas."""
    return FolderSource(
        spark, data_dir, keys=PRIMARY_KEYS, schemas=SCHEMAS, tables=tables
    )
