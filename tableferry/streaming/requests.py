"""Match the stream of requests with the stream of finished runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.expressions import first_matching_label, seconds_between
from tableferry.operators.frames import union_all
from tableferry.sinks.base import Destination
from tableferry.streaming.tables import upsert_aggregates


def track_requests(
    requests: DataFrame, runs: DataFrame, statuses: Destination
) -> DataStreamWriter:
    """Maintain one row per job with the request and run data received so far.

    A stream-stream join would only emit an unmatched request after the watermark had passed it.
    Instead, each stream upserts its own columns, regardless of arrival order or delay.
    """
    events_df = union_all(
        [
            requests.select("job_id", "sync_id", "requested_at"),
            runs.select("job_id", "ended_at"),
        ]
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_aggregates(
            statuses,
            batch_df,
            ["job_id"],
            dict.fromkeys(("sync_id", "requested_at", "ended_at"), F.max),
        )

    return events_df.writeStream.foreachBatch(upsert_batch)


def classify_requests(statuses: DataFrame, deadline_minutes: int = 15) -> DataFrame:
    """Label each request in the ``track_requests`` table as ``open``, ``on_time`` or ``late``."""
    latency_seconds = seconds_between(col("requested_at"), col("ended_at"))
    label = first_matching_label(
        {
            "open": isnull("ended_at"),
            "on_time": latency_seconds <= 60 * deadline_minutes,
        },
        "late",
    )
    return statuses.filter(isnotnull("requested_at")).withColumn("answer", label)
