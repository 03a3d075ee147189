"""Jobs that report on the runs of all syncs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.inputs import read, read_tables
from tableferry.jobs.outputs import new_output_path, save_result
from tableferry.monitoring import failures, forecasts, overlap, runs
from tableferry.sources.jdbc import MAX_READERS
from tableferry.storage import save_table

FORECAST_START_DATE = "2025-03-22"


def report_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's result to a run table: status, failed stage, error, rows read and duration."""
    return save_table(
        runs.run_outcomes(*read_tables(spark, data_dir, "sync_runs", "tap_lines")),
        new_output_path(spark, "run-outcomes"),
    )


def sync_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sync's successes, consecutive unsuccessful runs and time since its last successful run."""
    return runs.sync_health(*read_tables(spark, data_dir, "sync_requests", "sync_runs"))


def daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate runs, records, bytes and run time per organization and day."""
    return runs.daily_usage(*read_tables(spark, data_dir, "sync_runs", "tap_lines"))


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag successful snapshots whose row count is far below or above that of the sync's recent snapshots."""
    return runs.detect_volume_anomalies(
        *read_tables(spark, data_dir, "sync_runs", "sync_requests", "tap_lines")
    )


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and tail durations of successful runs per organization and replication method."""
    return runs.duration_percentiles(
        *read_tables(spark, data_dir, "sync_runs", "sync_requests")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by the responsible database and the cause found in their error output."""
    return failures.failure_causes(
        *read_tables(spark, data_dir, "sync_runs", "sync_requests")
    )


def cluster_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the errors of unclassified failures to find recurring problems."""
    return save_result(
        spark,
        "error-clusters",
        partial(failures.cluster_errors, read(spark, data_dir, "sync_runs")),
    )


def source_load_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent runs per source database against the limit of three readers."""
    return overlap.source_load_peaks(
        *read_tables(spark, data_dir, "sync_runs", "sync_requests"), MAX_READERS
    )


def destination_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that wrote to the same destination table concurrently."""
    return overlap.destination_conflicts(
        *read_tables(spark, data_dir, "sync_runs", "sync_requests")
    )


def predict_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the run duration of each recent request, for scheduling and timeouts."""
    history = read_tables(spark, data_dir, "sync_runs", "sync_requests")
    return forecasts.forecast_durations(
        *history, FORECAST_START_DATE, new_output_path(spark, "duration-forecast")
    ).predictions


def predict_run_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure probability of each recent request, so that its owner can be warned in advance."""
    history = read_tables(spark, data_dir, "sync_runs", "sync_requests")
    return forecasts.forecast_failures(
        *history, FORECAST_START_DATE, new_output_path(spark, "failure-forecast")
    ).predictions
