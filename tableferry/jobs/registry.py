"""Registry for looking up jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import (
    catalogs,
    change_syncs,
    changes,
    drills,
    logs,
    monitoring,
    quality,
    repairs,
    sales,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    change_syncs,
    drills,
    repairs,
    sales,
    catalogs,
    logs,
    changes,
    quality,
    monitoring,
    streams,
)


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
