"""Column expressions over raw run results, which hold an exit code and stderr for each stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from tableferry.functions.expressions import (
    all_of,
    any_of,
    first_matching_label,
    seconds_between,
)

# Pipeline stages in failure attribution order: reader, transformer, writer.
STAGES = ("tap", "transformer", "target")

# Terminal run statuses, and the length at which error text is truncated in run reports.
COMPLETED = "completed"
FAILED = "failed"
INTERRUPTED = "interrupted"
MAX_ERROR_CHARS = 8000


def is_successful() -> Column:
    """Check whether every stage exited with code 0. Never returns null."""
    return all_of(col(f"{stage}_exit").eqNullSafe(0) for stage in STAGES)


def status() -> Column:
    """Return the run status: interrupted if any stage has no exit code, otherwise completed or failed."""
    is_interrupted = any_of(isnull(f"{stage}_exit") for stage in STAGES)
    return first_matching_label(
        {INTERRUPTED: is_interrupted, COMPLETED: is_successful()}, FAILED
    )


def first_failure() -> Column:
    """Return the first failed ``stage`` with its ``exit_code`` and ``stderr``, or null unless the status is failed."""

    def get_stage_failure(stage: str) -> Column:
        code = col(f"{stage}_exit")
        stderr = coalesce(f"{stage}_stderr", lit(""))
        return when(
            code != 0,
            struct(
                lit(stage).alias("stage"),
                code.alias("exit_code"),
                stderr.alias("stderr"),
            ),
        )

    return when(status() == FAILED, coalesce(*map(get_stage_failure, STAGES)))


def duration_seconds() -> Column:
    """Return the run duration in exact decimal seconds."""
    return seconds_between(col("started_at"), col("ended_at"))
