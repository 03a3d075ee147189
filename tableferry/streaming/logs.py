"""Streaming writers for log routing and job progress tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    isnotnull,
    left,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.expressions import first_matching_label, is_blank, struct_of
from tableferry.logs.messages import LINE_ID, RECORD, STATE, classify_lines, is_type
from tableferry.logs.states import end_bookmark, extract_state
from tableferry.operators.frames import with_computed
from tableferry.session import session_settings
from tableferry.sinks.base import Destination
from tableferry.sinks.parquet import ParquetTable
from tableferry.streaming.tables import BUCKET, aggregate_incrementally, filter_new_rows

RECORDS = "records"
CONTROL = "control"
DEAD_LETTER = "dead_letter"

# Number of consecutive job IDs per bucket. A bucket is the smallest unit a batch scans to deduplicate lines.
JOBS_PER_BUCKET = 1024

# AQE coalesces partitions by size, which would make a single task write the files for all small streams.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class RoutedLogs:
    """Log lines partitioned by route: records (one folder per stream), control messages and dead letters.

    Each batch writes about one file per partition regardless of its job count, or more for large partitions.
    Files are sorted by job, so later batches can use file statistics to skip buckets they have no lines for.
    """

    def __init__(
        self, spark: SparkSession, path: str, jobs_per_bucket: int = JOBS_PER_BUCKET
    ) -> None:
        self._table = ParquetTable(spark, path, partition_by=["route", "folder"])
        self._jobs_per_bucket = jobs_per_bucket

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that stores each non-blank line unchanged and exactly once."""
        return lines.filter(~is_blank(col("line_text"))).writeStream.foreachBatch(
            self._store_batch
        )

    def lines(self) -> DataFrame:
        """Return all stored lines with their ``route`` and ``stream``."""
        return self._table.read().drop("folder", BUCKET)

    def records(self, stream: str) -> DataFrame:
        """Return the records of one stream, reading only its partitions."""
        partition_filter = (col("route") == RECORDS) & (
            col("folder") == _stream_folder_name(lit(stream))
        )
        return (
            self._table.read()
            .filter(partition_filter & (col("stream") == stream))
            .drop("folder", BUCKET)
        )

    def _store_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = _with_bucket(batch_df, self._jobs_per_bucket)
        partition_cols = self._table.partition_by
        new_df = classify_lines(filter_new_rows(batch_df, self._table, LINE_ID, BUCKET))
        routed_df = new_df.select(
            *batch_df.columns,
            coalesce("stream", lit("")).alias("stream"),
            first_matching_label(
                {RECORDS: is_type(RECORD), CONTROL: isnotnull("message_type")},
                DEAD_LETTER,
            ).alias("route"),
            when(is_type(RECORD), _stream_folder_name(col("stream")))
            .otherwise("all")
            .alias("folder"),
        )
        with session_settings(batch_df.sparkSession, _NO_COALESCE_SETTINGS):
            self._table.append(
                routed_df.hint("rebalance", *partition_cols).sortWithinPartitions(
                    *partition_cols, *LINE_ID
                )
            )


def _with_bucket(lines: DataFrame, jobs_per_bucket: int) -> DataFrame:
    return lines.withColumn(BUCKET, floor(col("job_id") / jobs_per_bucket))


def _stream_folder_name(stream: Column) -> Column:
    """Build a folder name that is valid on any file system and distinct for names that differ only in case."""
    return concat_ws(
        "-",
        left(regexp_replace(stream, r"[^\w-]", "_"), lit(100)),
        F.hex(crc32(stream)),
    )


def track_progress(
    lines: DataFrame,
    ledger: ParquetTable,
    progress: Destination,
    jobs_per_bucket: int = JOBS_PER_BUCKET,
) -> DataStreamWriter:
    """Track each job's last line, record count and latest state. The ledger stores the lines already processed."""

    def update_progress(batch_df: DataFrame, _batch_id: int) -> None:
        new_df = filter_new_rows(
            _with_bucket(batch_df, jobs_per_bucket),
            ledger,
            LINE_ID,
            BUCKET,
            describe=_extract_progress_fields,
        )
        ledger.append(new_df.hint("rebalance", BUCKET))
        aggregations = {
            "last_line": F.max,
            "last_seen_at": F.max,
            "rows_read": F.sum,
            "state": F.max,
        }
        aggregate_incrementally(
            ledger, progress, _to_progress_rows, ["job_id"], aggregations
        )

    return lines.writeStream.foreachBatch(update_progress)


def _extract_progress_fields(lines: DataFrame) -> DataFrame:
    parsed_df = with_computed(
        classify_lines(lines),
        state_json=when(is_type(STATE), extract_state(col("line_text"))),
    )
    state = struct_of(
        state_line="line_no", state_lsn=end_bookmark(col("state_json"))["lsn"]
    )
    is_record = col("message_type").eqNullSafe(RECORD)
    return parsed_df.select(
        *LINE_ID,
        BUCKET,
        "captured_at",
        is_record.alias("is_record"),
        when(is_type(STATE), state).alias("state"),
    )


def _to_progress_rows(facts: DataFrame) -> DataFrame:
    """Map each line to a partial progress row, ready to be aggregated by job."""
    return facts.select(
        "job_id",
        col("line_no").alias("last_line"),
        col("captured_at").alias("last_seen_at"),
        col("is_record").cast("int").alias("rows_read"),
        "state",
    )


def job_progress(progress: DataFrame) -> DataFrame:
    """Return the ``track_progress`` table with the latest state flattened into line number and end LSN columns."""
    return progress.select(
        "job_id", "last_line", "last_seen_at", "rows_read", "state.*"
    )
