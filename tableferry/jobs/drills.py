"""Recovery drills that inject a failure or cancellation just before a sync commits and report the resulting state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tableferry.jobs import inputs
from tableferry.jobs.locations import (
    CHANGES_STREAM,
    FILTER_ROW_SCRIPT,
    build_snapshot_request,
)
from tableferry.jobs.outputs import create_replicator
from tableferry.operators.changes import LSN, positions_before
from tableferry.operators.frames import local_table
from tableferry.plans.request import SyncRequest
from tableferry.plans.sync import Replicator, StopSignal
from tableferry.sinks.base import Destination
from tableferry.sources.base import Stream
from tableferry.sources.files import FrameSource

SCHEDULED_DAYS = ("2025-03-08", "2025-03-15", "2025-03-22")


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on a successful, a failed and a cancelled upsert of the locations. Only the first modifies its table."""
    replicator = create_replicator(inputs.source(spark, data_dir, "source_locations"))
    signal = StopSignal(spark)
    scenarios = {
        "clean": {},
        "broken_write": {"before_commit": _simulate_destination_outage},
        "cancelled": {"before_commit": signal.stop, "stop": signal},
    }
    row_counts = []
    for name, run_options in scenarios.items():
        request = build_snapshot_request(
            dest_table=name, write_mode="upsert", transform=FILTER_ROW_SCRIPT
        )
        destination = replicator.destination(request)
        destination.overwrite(inputs.read(spark, data_dir, "dim_locations"))
        replicator.run(request, job_id=name, **run_options)
        row_counts.append((name, _size(destination)))
    return _get_reports_with_row_counts(replicator, row_counts).select(
        col("job_id").alias("run_name"),
        "status",
        "rows_read",
        "rows_upserted",
        "rows_dropped",
        "rows_deleted",
        "dest_rows",
        "error",
        "duration_seconds",
    )


def sync_changes_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on five scheduled runs over a growing feed. The second fails; the third resumes from the last bookmark."""
    feed = inputs.read(spark, data_dir, "location_changes")
    partial_feeds = [
        feed.filter(col(LSN) <= lit(cutoff_lsn))
        for cutoff_lsn in positions_before(feed, SCHEDULED_DAYS)
    ]
    request = SyncRequest(
        stream=CHANGES_STREAM,
        dest_table="locations",
        method="LOG_BASED",
        write_mode="upsert",
        hard_delete=True,
        sync_id=1,
    )
    base_replicator = create_replicator(FrameSource(spark, []))
    row_counts = []
    for run_no, run_feed in enumerate([*partial_feeds, feed, feed], start=1):
        replicator = Replicator(
            FrameSource(spark, [Stream(CHANGES_STREAM, run_feed, ["location_id"])]),
            base_replicator.target,
            base_replicator.journal,
        )
        replicator.run(
            request,
            job_id=str(run_no),
            before_commit=_simulate_destination_outage if run_no == 2 else None,
        )
        row_counts.append((str(run_no), _size(replicator.destination(request))))
    return _get_reports_with_row_counts(base_replicator, row_counts).select(
        col("job_id").cast("int").alias("run_no"),
        "status",
        "rows_read",
        "rows_upserted",
        "rows_deleted",
        col("lsn_end").alias("bookmark"),
        "dest_rows",
    )


def _simulate_destination_outage() -> None:
    raise OSError("Drill: the destination became unreachable just before the commit.")


def _size(destination: Destination) -> int:
    return destination.read().count() if destination.exists() else 0


def _get_reports_with_row_counts(
    replicator: Replicator, row_counts: list[tuple[str, int]]
) -> DataFrame:
    """Join the run reports to the destination row count recorded after each job."""
    return replicator.journal.runs().join(
        local_table(
            replicator.source.spark, row_counts, "job_id string, dest_rows bigint"
        ),
        "job_id",
    )
