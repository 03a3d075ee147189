"""Syncs that apply a change feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tableferry.jobs import inputs
from tableferry.jobs.locations import (
    CHANGES_STREAM,
    EXCLUDED_COLUMNS,
    FILTER_ROW_SCRIPT,
    get_columns_except,
    build_changes_request,
    get_dim_bookmark,
    build_snapshot_request,
    sync_into_dim_copy,
)
from tableferry.jobs.outputs import create_replicator
from tableferry.operators.changes import LSN, positions_before, snapshot_bookmark
from tableferry.operators.frames import local_table
from tableferry.plans.sync import Replicator
from tableferry.sources.base import Stream
from tableferry.sources.files import FrameSource


def sync_changes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changes after the destination's bookmark. Deletes are ignored, which is the default."""
    return sync_into_dim_copy(
        spark,
        data_dir,
        build_changes_request(write_mode="upsert"),
        get_dim_bookmark(spark, data_dir),
    )


def sync_changes_hard_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changes after the destination's bookmark and hard-delete rows deleted in the source."""
    request = build_changes_request(write_mode="upsert", hard_delete=True)
    return sync_into_dim_copy(
        spark, data_dir, request, get_dim_bookmark(spark, data_dir)
    )


def sync_changes_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every row version since the bookmark. A second run resumes from the new bookmark and adds nothing."""
    return sync_into_dim_copy(
        spark,
        data_dir,
        build_changes_request(),
        get_dim_bookmark(spark, data_dir),
        runs=2,
    )


def sync_changes_scripted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the whole feed through a filter script. Deletes bypass the script, and dropped changes are not applied."""
    return sync_into_dim_copy(
        spark,
        data_dir,
        build_changes_request(
            write_mode="upsert", hard_delete=True, transform=FILTER_ROW_SCRIPT
        ),
    )


def sync_snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a replica from a snapshot extracted over several hours, then replay changes since extraction began."""
    snapshot, feed = inputs.read_tables(
        spark, data_dir, "source_locations", "location_changes"
    )
    extra_columns = ("capacity", "tags", "address")
    common_options = {
        "dest_table": "locations",
        "drop_columns": [
            name for name in EXCLUDED_COLUMNS if name not in extra_columns
        ],
    }
    replicator = create_replicator(
        inputs.source(spark, data_dir, "source_locations", "location_changes")
    )

    start_bookmark = snapshot_bookmark(snapshot.select("_sdc_extracted_at"), feed)
    replicator.run(
        build_snapshot_request(write_mode="replace", **common_options),
        snapshot_bookmark=start_bookmark,
    ).raise_unless_completed()
    changes_request = build_changes_request(
        write_mode="upsert", hard_delete=True, **common_options
    )
    replicator.run(changes_request).raise_unless_completed()

    replica = replicator.destination(changes_request).read()
    return replica.select(
        *(name for name in replica.columns if name not in extra_columns), *extra_columns
    )


def sync_shared_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate two syncs into one table, each with its own feed and bookmark, and return their run reports."""
    feed = inputs.read(spark, data_dir, "location_changes")
    base_replicator = create_replicator(FrameSource(spark, []))
    is_even = col("location_id") % 2 == 0
    even_feed = feed.filter(is_even)
    odd_feed = feed.filter(~is_even)
    request = build_changes_request(
        write_mode="upsert", hard_delete=True, organization_id=10
    )
    destination = base_replicator.destination(request)
    totals = []
    destination.overwrite(inputs.read(spark, data_dir, "dim_locations"))
    for job_id, (sync_id, run_feed) in enumerate(
        [
            (1, even_feed),
            (2, _filter_to_midpoint(odd_feed)),
            (1, even_feed),
            (2, odd_feed),
        ],
        start=1,
    ):
        _build_feed_replicator(run_feed, base_replicator).run(
            replace(request, sync_id=sync_id), job_id=str(job_id)
        ).raise_unless_completed()
        totals.append(
            (
                job_id,
                *destination.read()
                .select(count("*"), zeroifnull(F.sum("monthly_rent")))
                .first(),
            )
        )
    id_columns = (
        col(name).cast("bigint") for name in ("job_id", "sync_id", "organization_id")
    )
    bookmark = col("lsn_end").alias("bookmark")
    reports = base_replicator.journal.runs().select(
        *id_columns, "status", "rows_read", "rows_deleted", bookmark
    )
    return reports.join(
        local_table(
            spark, totals, "job_id long, dest_rows long, dest_rent decimal(38,2)"
        ),
        "job_id",
    )


def sync_changes_moving_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the feed in two runs, keyed on company and site code. Updates can change this key and deletes omit it."""
    feed = inputs.read(spark, data_dir, "location_changes")
    base_replicator = create_replicator(FrameSource(spark, []))
    columns = [
        "company_id",
        "site_code",
        "location_id",
        "location_name",
        "status",
        "monthly_rent",
        "updated_at",
    ]
    request = build_changes_request(
        dest_table="sites",
        write_mode="upsert",
        hard_delete=True,
        upsert_key=["company_id", "site_code"],
        drop_columns=get_columns_except(*columns),
        column_map={},
    )
    for run_feed in (_filter_to_midpoint(feed), feed):
        _build_feed_replicator(run_feed, base_replicator).run(
            request
        ).raise_unless_completed()
    return base_replicator.destination(request).read().select(columns)


def _filter_to_midpoint(feed: DataFrame) -> DataFrame:
    """Return the feed up to the last LSN committed before ``MIDPOINT_DATE``."""
    (cutoff_lsn,) = positions_before(feed, [inputs.MIDPOINT_DATE])
    return feed.filter(col(LSN) <= lit(cutoff_lsn))


def _build_feed_replicator(feed: DataFrame, base_replicator: Replicator) -> Replicator:
    source = FrameSource(
        feed.sparkSession, [Stream(CHANGES_STREAM, feed, ["location_id"])]
    )
    return Replicator(source, base_replicator.target, base_replicator.journal)
