"""Streaming queries over a change data capture (CDC) feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hour, lit, make_dt_interval, unix_date
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.expressions import seconds_between
from tableferry.functions.options import UPSERT
from tableferry.operators.changes import COMMITTED_AT, LSN, is_delete
from tableferry.operators.columns import strip_metadata
from tableferry.plans.batch import prepare_batch
from tableferry.plans.journal import Journal
from tableferry.plans.positions import PositionStore
from tableferry.plans.request import InvalidRequestError, SyncRequest
from tableferry.sinks.base import Destination
from tableferry.sinks.parquet import ParquetTable
from tableferry.sources.base import Stream
from tableferry.storage import ScratchSpace
from tableferry.streaming.tables import BUCKET, aggregate_incrementally, filter_new_rows

COMMIT_DATE = "commit_date"
CAPTURED_AT = "_sdc_extracted_at"


def mirror_changes(
    feed: Stream,
    request: SyncRequest,
    destination: Destination,
    positions: Destination,
    journal: Journal,
) -> DataStreamWriter:
    """Upsert a streaming change feed into a destination, handling out-of-order changes.

    ``positions`` stores the last applied LSN per key, including deleted keys, so a late change can't
    overwrite a newer one or reinsert a deleted row. It is written after the destination, so a batch
    retried after a crash between the two writes reapplies the same changes.
    """
    if not request.reads_changes or request.load_method != UPSERT:
        raise InvalidRequestError(
            "A mirror needs the LOG_BASED method and the upsert mode."
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchSpace(spark, "mirror") as scratch:
            batch = prepare_batch(replace(feed, rows=batch_df), request, scratch)
            if batch.moving_key:
                raise InvalidRequestError(
                    "Changes that may come late can only be mirrored on the source's own key."
                )
            if (stats := batch.tally).rejected:
                # Batch IDs reset with a new checkpoint, so the name also includes the row count and last position.
                name = f"{feed.name}-batch-{batch_id}-of-{stats.read}-to-{stats.last_position}"
                journal.quarantine(name, request.sync_id, batch.rejects(), once=True)
            if not (stats.kept or batch.has_deletes):
                return
            position_store = PositionStore(positions, batch.key)
            changes = scratch.materialize(
                position_store.newer(batch.net_changes(destination))
            )
            if batch.knows_columns or destination.exists():
                destination.merge(changes, batch.key)
            position_store.record(changes)

    spark = feed.rows.sparkSession
    return feed.rows.writeStream.foreachBatch(upsert_batch)


def change_archive(spark: SparkSession, path: str) -> ParquetTable:
    """Return the target table for ``archive_changes``, partitioned by commit date."""
    return ParquetTable(spark, path, partition_by=[COMMIT_DATE])


def archive_changes(feed: DataFrame, archive: ParquetTable) -> DataStreamWriter:
    """Append every change to the archive exactly once, dropping the reader's metadata columns."""

    def append_batch(batch_df: DataFrame, _batch_id: int) -> None:
        new_changes = filter_new_rows(batch_df, archive, [LSN], COMMIT_DATE)
        archive.append(
            new_changes.hint("rebalance", COMMIT_DATE).sortWithinPartitions(
                COMMIT_DATE, LSN
            )
        )

    return (
        strip_metadata(feed)
        .withColumn(COMMIT_DATE, col(COMMITTED_AT).cast("date"))
        .writeStream.foreachBatch(append_batch)
    )


def track_lag(
    feed: DataFrame,
    ledger: ParquetTable,
    totals: Destination,
    late_after_seconds: int = 3600,
) -> DataStreamWriter:
    """Aggregate change counts and capture lag by commit hour. ``ledger`` records the processed changes by day."""
    commit_ts = col(COMMITTED_AT)
    lag = col("lag_seconds")
    hour_start = commit_ts.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(commit_ts)
    )
    events_df = feed.select(
        LSN,
        unix_date(commit_ts.cast("date")).alias(BUCKET),
        hour_start.alias("hour_start"),
        is_delete().alias("is_delete"),
        seconds_between(commit_ts, col(CAPTURED_AT)).alias("lag_seconds"),
    )

    def compute_metrics(changes: DataFrame) -> DataFrame:
        return changes.select(
            "hour_start",
            lit(1).alias("change_count"),
            col("is_delete").cast("int").alias("delete_count"),
            lag.cast("decimal(38,6)").alias("total_lag_seconds"),
            lag.alias("max_lag_seconds"),
            (lag > late_after_seconds).cast("int").alias("late_count"),
        )

    def aggregate_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ledger.append(
            filter_new_rows(batch_df, ledger, [LSN], BUCKET).hint("rebalance", BUCKET)
        )
        sum_aggs = dict.fromkeys(
            ("change_count", "delete_count", "total_lag_seconds", "late_count"), F.sum
        )
        aggregate_incrementally(
            ledger,
            totals,
            compute_metrics,
            ["hour_start"],
            {**sum_aggs, "max_lag_seconds": F.max},
        )

    return events_df.writeStream.foreachBatch(aggregate_batch)


def hourly_lag(totals: DataFrame) -> DataFrame:
    """Return the hourly aggregates from ``track_lag``, with mean lag instead of total lag."""
    return totals.select(
        "hour_start",
        "change_count",
        "delete_count",
        (col("total_lag_seconds").cast("double") / col("change_count")).alias(
            "mean_lag_seconds"
        ),
        col("max_lag_seconds").cast("double"),
        "late_count",
    )
