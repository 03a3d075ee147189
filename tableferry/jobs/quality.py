"""Data quality jobs that validate and prepare tables before a load and reconcile them afterwards."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.jobs.inputs import read
from tableferry.jobs.locations import DIM_COLUMNS, EXCLUDED_COLUMNS, RENAMES
from tableferry.jobs.outputs import new_output_path, save_result
from tableferry.operators import graph, limits, sketches, snapshots
from tableferry.operators.columns import ColumnRules, strip_metadata
from tableferry.operators.keys import audit_key
from tableferry.sinks.parquet import Warehouse
from tableferry.storage import save_table

STOCK_KEY = ["location_id", "sku"]
STOCK_VALUE_COLUMNS = ["quantity", "unit_cost", "counted_at"]

STRICT_LOCATION_LIMITS = (
    limits.NotNull("code_null", "site_code"),
    limits.MaxLength("name_too_long", "location_name", chars=40),
    limits.FitsDecimal("rent_overflow", "monthly_rent", precision=6, scale=1),
    limits.ForeignKey("parent_unknown", "parent_id", target="location_id"),
)


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether location and SKU form a valid upsert key in each stock snapshot."""
    return audit_key(
        read(spark, data_dir, "stock_extracts"),
        STOCK_KEY,
        STOCK_VALUE_COLUMNS,
        per=["extract_date"],
    )


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change feed derived from the stock snapshots, for a source without log-based CDC."""
    extracts = read(spark, data_dir, "stock_extracts")
    feed = snapshots.diff_snapshots(
        extracts,
        "extract_date",
        STOCK_KEY,
        STOCK_VALUE_COLUMNS,
        ["counted_at", "quantity", "unit_cost"],
    )
    return save_table(feed, new_output_path(spark, "stock-changes"))


def quarantine_misfits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load locations that meet stricter destination constraints, and return quarantined rows with all violations."""
    warehouse = Warehouse(spark, new_output_path(spark, "strict-warehouse"))
    destination = warehouse.table("public", "locations")
    quarantine = warehouse.table("quarantine", "locations")
    limits.load_with_constraints(
        strip_metadata(read(spark, data_dir, "source_locations")),
        STRICT_LOCATION_LIMITS,
        destination,
        quarantine,
    )
    return quarantine.read().select(
        "location_id",
        "site_code",
        "location_name",
        "monthly_rent",
        "parent_id",
        "reasons",
    )


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations that differ between source and destination, with their mismatched columns."""
    return snapshots.reconcile_rows(
        *_read_source_and_destination(spark, data_dir), ["id"], DIM_COLUMNS[1:]
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and destination control totals per company, and flag the companies that match exactly."""
    rent = col("monthly_rent").cast("decimal(38,2)")
    source_and_dest = (
        df.withColumn("monthly_rent", rent)
        for df in _read_source_and_destination(spark, data_dir)
    )
    totals = snapshots.reconcile_totals(
        *source_and_dest, "company_id", ["id"], DIM_COLUMNS[2:], "monthly_rent"
    )
    return totals.withColumnsRenamed(
        {"source_total": "source_rent", "dest_total": "dest_rent"}
    )


def parent_first_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into topologically ordered batches so that parents load before their children."""
    locations = read(spark, data_dir, "source_locations")
    return save_result(
        spark,
        "load-order",
        partial(graph.parent_first_waves, locations, "location_id", "parent_id"),
    )


def approx_read_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the locations into 16 key ranges of roughly equal size, for a parallel or resumable read."""
    return sketches.compute_read_ranges(
        read(spark, data_dir, "source_locations"), "location_id", 16
    )


def _read_source_and_destination(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = ColumnRules(EXCLUDED_COLUMNS, RENAMES).apply(
        read(spark, data_dir, "source_locations")
    )
    return source, read(spark, data_dir, "dim_locations")
