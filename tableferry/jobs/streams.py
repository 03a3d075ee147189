"""Streaming tables, backfilled from the stored inputs.

Each job replays its input in several micro-batches, stops after the first, and resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tableferry.jobs.inputs import SCHEMAS, read
from tableferry.jobs.locations import (
    CHANGES_STREAM,
    DIM_COLUMNS,
    RENAMES,
    build_changes_request,
)
from tableferry.jobs.outputs import new_output_path
from tableferry.operators.changes import ENVELOPE
from tableferry.plans.journal import Journal
from tableferry.sinks.parquet import ParquetTable
from tableferry.sources.base import Stream
from tableferry.storage import Location
from tableferry.streaming import changes, logs, requests
from tableferry.streaming.replay import ReplaySource, backfill
from tableferry.streaming.tables import new_ledger


def stream_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the CDC feed to a copy of ``dim_locations``, handling hard deletes and late-arriving changes."""
    output_dir = new_output_path(spark, "mirror")
    replicated_columns = [*ENVELOPE, *RENAMES, *DIM_COLUMNS]
    source = _replay(
        spark,
        data_dir,
        "location_changes",
        changes.CAPTURED_AT,
        output_dir,
        replicated_columns,
    )
    destination = ParquetTable(spark, f"{output_dir}/dim_locations")
    positions = ParquetTable(spark, f"{output_dir}/positions")
    destination.overwrite(read(spark, data_dir, "dim_locations"))
    request = build_changes_request(write_mode="upsert", hard_delete=True)
    journal = Journal(spark, f"{output_dir}/journal")

    def build_writer(df: DataFrame) -> DataStreamWriter:
        return changes.mirror_changes(
            Stream(CHANGES_STREAM, df, ["location_id"]),
            request,
            destination,
            positions,
            journal,
        )

    backfill(build_writer, [source], f"{output_dir}/checkpoint")
    return destination.read()


def stream_changes_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the CDC feed by commit date, writing each change exactly once."""
    output_dir = new_output_path(spark, "archive")
    source = _replay(
        spark, data_dir, "location_changes", changes.CAPTURED_AT, output_dir
    )
    archive = changes.change_archive(spark, f"{output_dir}/archive")
    backfill(
        partial(changes.archive_changes, archive=archive),
        [source],
        f"{output_dir}/checkpoint",
    )
    payload_columns = ("location_id", "location_name", "status", "monthly_rent")
    return archive.read().select(*ENVELOPE, changes.COMMIT_DATE, *payload_columns)


def stream_replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the volume and capture lag of the CDC feed by commit hour."""
    output_dir = new_output_path(spark, "lag")
    source = _replay(
        spark, data_dir, "location_changes", changes.CAPTURED_AT, output_dir, ENVELOPE
    )
    ledger = new_ledger(spark, f"{output_dir}/ledger")
    totals = ParquetTable(spark, f"{output_dir}/hourly")
    backfill(
        partial(changes.track_lag, ledger=ledger, totals=totals),
        [source],
        f"{output_dir}/checkpoint",
    )
    return changes.hourly_lag(totals.read())


def stream_log_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route log lines to per-stream records, control messages and dead letters, then summarize the stored lines."""
    output_dir = new_output_path(spark, "routing")
    routed_logs = logs.RoutedLogs(spark, f"{output_dir}/routed")
    backfill(
        routed_logs.writer,
        [_replay(spark, data_dir, "tap_lines", "captured_at", output_dir)],
        f"{output_dir}/checkpoint",
    )
    return (
        routed_logs.lines()
        .groupBy("job_id", "route", "stream")
        .agg(
            count("*").alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.sum(length("line_text")).alias("total_chars"),
        )
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table of the records read and the latest reported log position for each job."""
    output_dir = new_output_path(spark, "progress")
    source = _replay(spark, data_dir, "tap_lines", "captured_at", output_dir)
    ledger = new_ledger(spark, f"{output_dir}/ledger")
    progress = ParquetTable(spark, f"{output_dir}/progress")
    backfill(
        partial(logs.track_progress, ledger=ledger, progress=progress),
        [source],
        f"{output_dir}/checkpoint",
    )
    return logs.job_progress(progress.read())


def stream_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sync requests to completed runs to find late or unfulfilled requests."""
    output_dir = new_output_path(spark, "open-requests")
    request_source = _replay(
        spark,
        data_dir,
        "sync_requests",
        "requested_at",
        output_dir,
        ["job_id", "sync_id"],
    )
    run_source = _replay(
        spark, data_dir, "sync_runs", "ended_at", output_dir, ["job_id"]
    )
    statuses = ParquetTable(spark, f"{output_dir}/statuses")
    backfill(
        partial(requests.track_requests, statuses=statuses),
        [request_source, run_source],
        f"{output_dir}/checkpoint",
    )
    return requests.classify_requests(statuses.read())


def _replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    arrived_at: str,
    folder: str,
    needed: Collection[str] = (),
) -> ReplaySource:
    """Create a replay source from a table's arrival-time column and the ``needed`` columns (all by default)."""
    fields = (
        field
        for field in StructType.fromDDL(SCHEMAS[table])
        if not needed or field.name in (*needed, arrived_at)
    )
    input_location = Location(spark, f"{data_dir}/{table}.parquet")
    return ReplaySource.of(
        input_location, StructType(list(fields)), arrived_at, f"{folder}/{table}"
    )
