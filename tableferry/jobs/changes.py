"""Jobs that derive tables and audits from the locations change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.jobs.inputs import read
from tableferry.jobs.locations import DIM_LOADED_ON
from tableferry.jobs.outputs import new_output_path
from tableferry.operators import changes, sketches
from tableferry.operators.columns import strip_metadata
from tableferry.storage import save_table

KEY = ["location_id"]
AUDIT_DAYS = ("2025-03-05", "2025-03-12", "2025-03-19", "2025-03-26")

# Midpoint between 5% of a day's rows (definitely a hot key) and 4% (definitely not).
HOT_KEY_SHARE = 0.045


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes after the ``dim_locations`` bookmark, deduplicated by LSN. Older row groups are skipped."""
    feed = _read_change_feed(spark, data_dir)
    (bookmark,) = changes.positions_before(feed, [DIM_LOADED_ON])
    return strip_metadata(changes.changes_after(feed, bookmark)).dropDuplicates(
        [changes.LSN]
    )


def compact_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted feed with only the latest change per location, so that replays are cheap."""
    compacted = save_table(
        changes.compact(_read_change_feed(spark, data_dir), KEY),
        new_output_path(spark, "compacted-changes"),
    )
    return compacted.select(
        *KEY,
        *changes.ENVELOPE,
        "location_name",
        "status",
        "monthly_rent",
        "change_count",
        "first_lsn",
    )


def change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history of each location's company, status and rent."""
    versions = changes.build_scd2_history(
        _read_change_feed(spark, data_dir),
        KEY,
        ["company_id", "status", "monthly_rent"],
    )
    return save_table(versions, new_output_path(spark, "location-history"))


def table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time snapshots of the locations in the feed as of the start of each audit day."""
    return changes.snapshot_as_of(
        _read_change_feed(spark, data_dir),
        KEY,
        ["company_id", "location_name", "status", "monthly_rent"],
        AUDIT_DAYS,
    )


def changed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns whose values changed in each update, and whether the update affects the destination."""
    feed = _read_change_feed(spark, data_dir)
    compared_columns = feed.columns[
        feed.columns.index("company_id") : feed.columns.index("updated_at")
    ]
    return changes.changed_columns(
        feed,
        KEY,
        compared_columns,
        ["company_id", "site_code", "location_name", "status", "monthly_rent"],
    )


def change_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence anomalies that indicate missing, duplicate or out-of-order changes."""
    return changes.find_sequence_anomalies(_read_change_feed(spark, data_dir), KEY)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hot location keys in each day of the feed, which would skew a merge."""
    hot_keys = sketches.find_hot_keys(
        _read_change_feed(spark, data_dir),
        "location_id",
        col(changes.COMMITTED_AT).cast("date"),
        HOT_KEY_SHARE,
    )
    return hot_keys.withColumnRenamed("day", "commit_date")


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations changed per day, per week and overall, to choose a sync frequency."""
    counts = sketches.distinct_keys_over_time(
        _read_change_feed(spark, data_dir),
        "location_id",
        col(changes.COMMITTED_AT).cast("date"),
    )
    return counts.withColumnRenamed("day", "commit_date")


def _read_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "location_changes")
