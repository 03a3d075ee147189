"""Spark session configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every Column makes large expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CASE_SETTING = "spark.sql.caseSensitive"
_case_sensitivity_state: dict[SparkSession, tuple[int, str]] = {}
_case_sensitivity_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for this library. Any other session produces the same results."""
    builder = SparkSession.builder.appName("tableferry")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within the block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def exact_column_names(spark: SparkSession) -> Iterator[None]:
    """Enable case-sensitive column names, restoring the original setting when the last thread exits the context."""
    with _case_sensitivity_lock:
        ref_count, original_value = _case_sensitivity_state.get(spark) or (
            0,
            spark.conf.get(_CASE_SETTING),
        )
        _case_sensitivity_state[spark] = ref_count + 1, original_value
        spark.conf.set(_CASE_SETTING, "true")
    try:
        yield
    finally:
        with _case_sensitivity_lock:
            ref_count, original_value = _case_sensitivity_state.pop(spark)
            if ref_count > 1:
                _case_sensitivity_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_CASE_SETTING, original_value)
