"""Reports on run outcomes, sync health, usage and data volumes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    floor,
    lit,
    percentile_approx,
    size,
    sort_array,
    substring,
    when,
)

from tableferry.functions.expressions import (
    bind,
    first_matching_label,
    seconds_between,
    upper,
)
from tableferry.functions.options import FULL_TABLE
from tableferry.functions.runs import (
    MAX_ERROR_CHARS,
    duration_seconds,
    first_failure,
    status,
    is_successful,
)
from tableferry.logs.profile import read_volumes
from tableferry.operators.frames import union_all
from tableferry.operators.sketches import QUANTILE_ACCURACY
from tableferry.operators.timeline import Timeline, last_n_before, sum_before

RUN_ORDER = ["started_at", "job_id"]


def with_volumes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``rows_read`` and ``record_bytes`` from each run's log, defaulting to 0 if it has no records."""
    return runs.join(read_volumes(lines), "job_id", "left").fillna(
        0, ["rows_read", "record_bytes"]
    )


def run_outcomes(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each run's status, failed stage with its exit code and error text, rows read and duration."""
    return with_volumes(runs.withColumn("failure", first_failure()), lines).select(
        "job_id",
        "sync_id",
        status().alias("status"),
        col("failure.stage").alias("failed_stage"),
        "failure.exit_code",
        substring("failure.stderr", 1, MAX_ERROR_CHARS).alias("error_text"),
        "rows_read",
        duration_seconds().cast("decimal(18,2)").alias("duration_seconds"),
    )


def sync_health(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each sync's request, run and success counts, failure streaks and time since its last success.

    Staleness is measured against the latest run end time across all syncs.
    """
    is_success = col("is_good")
    flagged = runs.select(
        "sync_id", *RUN_ORDER, "ended_at", is_successful().alias("is_good")
    )
    # Gaps and islands: the count of prior successes groups consecutive unsuccessful runs with the next success.
    with_streak_id = Timeline(runs, ["sync_id"], RUN_ORDER).scan(
        flagged, streak=sum_before(is_success.cast("bigint"))
    )
    streaks = with_streak_id.groupBy("sync_id", "streak").agg(
        count_if(~is_success).alias("bad"),
        count_if(is_success).alias("good"),
        F.max(when(is_success, col("ended_at"))).alias("success_at"),
    )
    request_counts = requests.select("sync_id", lit(1).alias("asked"))
    counts = union_all([streaks, request_counts]).fillna(0, ["asked", "bad", "good"])
    latest_end = runs.agg(F.max("ended_at")).scalar()
    health = counts.groupBy("sync_id").agg(
        F.sum("asked").alias("request_count"),
        F.sum(col("bad") + col("good")).alias("run_count"),
        F.sum("good").alias("success_count"),
        F.max("bad").alias("longest_bad_streak"),
        F.max(when(col("good") == 0, col("bad")).otherwise(0)).alias(
            "current_bad_streak"
        ),
        F.max("success_at").alias("last_success_at"),
    )
    return health.withColumn(
        "stale_seconds",
        floor(seconds_between(col("last_success_at"), latest_end)).cast("bigint"),
    )


def daily_usage(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate metered usage (runs, records, bytes and run time) by organization and run start date."""
    run_usage = with_volumes(runs, lines).withColumn(
        "run_date", col("started_at").cast("date")
    )
    return run_usage.groupBy("organization_id", "run_date").agg(
        count("*").alias("run_count"),
        count_if(is_successful()).alias("success_count"),
        count_distinct("sync_id").alias("sync_count"),
        F.sum("rows_read").alias("records_read"),
        F.sum("record_bytes").alias("record_bytes"),
        F.sum(duration_seconds()).cast("double").alias("run_seconds"),
    )


def detect_volume_anomalies(
    runs: DataFrame,
    requests: DataFrame,
    lines: DataFrame,
    window_size: int = 5,
    min_history: int = 3,
    factor: float = 2.0,
) -> DataFrame:
    """Compare each successful snapshot's row count with the median of up to ``window_size`` previous ones.

    A run is ``low`` if its count is below that baseline divided by ``factor``, and ``high`` if it is
    above the baseline multiplied by ``factor``.
    """
    snapshot_jobs = requests.filter(upper(col("replication_method")) == FULL_TABLE)
    snapshots = with_volumes(
        runs.filter(is_successful()).join(snapshot_jobs, "job_id", "left_semi"), lines
    )
    rows_read = col("rows_read")
    baseline = col("baseline")
    label = first_matching_label(
        {"low": rows_read < baseline / factor, "high": rows_read > baseline * factor},
        "normal",
    )
    return (
        Timeline(runs, ["sync_id"], RUN_ORDER)
        .scan(snapshots, earlier=last_n_before(rows_read, window_size))
        .filter(size("earlier") >= min_history)
        .select(
            "job_id",
            "sync_id",
            "rows_read",
            bind(sort_array("earlier"), _median).alias("baseline"),
        )
        .withColumn("verdict", label)
    )


def _median(ascending: Column) -> Column:
    middle = ceil(size(ascending) / 2).cast("int")
    return (element_at(ascending, middle) + element_at(ascending, -middle)) / 2


def duration_percentiles(
    runs: DataFrame, requests: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Per organization and replication method: estimated percentiles of the durations of successful runs."""
    methods = requests.select(
        "job_id", upper(col("replication_method")).alias("method")
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        duration_seconds().cast("double"), quantiles, QUANTILE_ACCURACY
    )
    return (
        runs.filter(is_successful())
        .join(methods, "job_id")
        .groupBy("organization_id", "method")
        .agg(
            count("*").alias("run_count"),
            *(
                estimates[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
