"""Shared configuration and helpers for jobs that sync the locations table into ``dim_locations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.jobs import inputs
from tableferry.jobs.outputs import create_replicator
from tableferry.operators.changes import positions_before
from tableferry.operators.transforms import RowScript
from tableferry.plans.bookmarks import with_bookmark
from tableferry.plans.request import SyncRequest
from tableferry.sinks.base import DEFAULT_COMMIT, Commit

SNAPSHOT_STREAM = "public-source_locations"
CHANGES_STREAM = "public-location_changes"
SYNC_ID = "locations"

RENAMES = {"location_id": "id", "location_name": "site_name"}
EXCLUDED_COLUMNS = (
    "parent_id",
    "contact_email",
    "capacity",
    "latitude",
    "opened_on",
    "tags",
    "address",
    "attrs_json",
    "notes",
)
DIM_COLUMNS = (
    "id",
    "company_id",
    "site_code",
    "site_name",
    "status",
    "monthly_rent",
    "updated_at",
)

# ``dim_locations`` reflects the changes committed before this date.
DIM_LOADED_ON = "2025-03-08"

FILTER_SCRIPT = """
def transform(record):
    if record["status"] == "draft":
        return None
    if (record["monthly_rent"] or 0) < 0:
        raise ValueError("monthly_rent is negative")
    return {**record, "is_active": record["status"] == "active"}
"""
FILTER_ROW_SCRIPT = RowScript(
    FILTER_SCRIPT, columns={**dict.fromkeys(DIM_COLUMNS), "is_active": "boolean"}
)


def get_columns_except(*keep_columns: str) -> list[str]:
    """Return the ``source_locations`` columns not in ``keep_columns``, for use as a drop list."""
    return [
        name
        for name in StructType.fromDDL(inputs.SCHEMAS["source_locations"]).names
        if name not in keep_columns
    ]


def build_snapshot_request(**options) -> SyncRequest:
    """Build a request that copies the snapshot, mapped to the ``dim_locations`` schema."""
    defaults = {
        "dest_table": "dim_locations",
        "drop_columns": EXCLUDED_COLUMNS,
        "column_map": RENAMES,
        "sync_id": SYNC_ID,
    }
    return SyncRequest(**{"stream": SNAPSHOT_STREAM, **defaults, **options})


def build_changes_request(**options) -> SyncRequest:
    """Build a request that applies the change feed, mapped to the ``dim_locations`` schema."""
    return build_snapshot_request(stream=CHANGES_STREAM, method="LOG_BASED", **options)


def get_dim_bookmark(spark: SparkSession, data_dir: str) -> Commit:
    """Return the sync state of ``dim_locations``, bookmarked at the last LSN committed before it was loaded."""
    (last_lsn,) = positions_before(
        inputs.read(spark, data_dir, "location_changes"), [DIM_LOADED_ON]
    )
    return Commit(with_bookmark({}, SYNC_ID, last_lsn))


def sync_into_dim_copy(
    spark: SparkSession,
    data_dir: str,
    request: SyncRequest,
    state: Commit = DEFAULT_COMMIT,
    runs: int = 1,
) -> DataFrame:
    """Run the request against a new copy of ``dim_locations`` and return the resulting table."""
    replicator = create_replicator(
        inputs.source(spark, data_dir, "source_locations", "location_changes")
    )
    destination = replicator.destination(request)
    destination.overwrite(inputs.read(spark, data_dir, "dim_locations"), state)
    for _ in range(runs):
        replicator.run(request).raise_unless_completed()
    return destination.read()
