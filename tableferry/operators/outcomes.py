"""Track the processing outcome of each row in a sync.

Steps tag rows instead of dropping them, so every input row is accounted for and rejected rows can be
repaired. Tags are metadata columns, which can't collide with data and are never written to a destination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when

from tableferry.functions.expressions import column
from tableferry.functions.json_schema import LOSSLESS_JSON
from tableferry.operators.columns import data_columns, strip_metadata

OUTCOME = "_sdc_outcome"
DETAIL = "_sdc_detail"
REJECTED_INPUT = "_sdc_input"
TAG_COLUMNS = (OUTCOME, DETAIL, REJECTED_INPUT)
_PASSES_FILTER = "_sdc_passes"

KEPT = "kept"
DELETE = "delete"
FILTERED = "filtered"
ERROR = "error"
BAD_RETURN = "bad_return"
UNCONVERTIBLE = "unconvertible"
NULL_KEY = "null_key"

LIVE = (KEPT, DELETE)
REJECTED = (ERROR, BAD_RETURN, UNCONVERTIBLE, NULL_KEY)


def with_outcomes(df: DataFrame) -> DataFrame:
    """Add any missing tag columns. The outcome defaults to ``KEPT``."""
    defaults = {OUTCOME: KEPT, DETAIL: None, REJECTED_INPUT: None}
    missing_cols = [
        lit(value).cast("string").alias(name)
        for name, value in defaults.items()
        if name not in df.columns
    ]
    return df.select("*", *missing_cols) if missing_cols else df


def rejection_tags(
    df: DataFrame, condition: Column, outcome: str, detail: Column
) -> dict[str, Column]:
    """Build tag columns that reject ``LIVE`` rows matching the condition and record their values as JSON."""
    should_reject = col(OUTCOME).isin(*LIVE) & condition
    record_json = to_json(struct(*map(column, data_columns(df))), LOSSLESS_JSON)
    tags = {OUTCOME: lit(outcome), DETAIL: detail, REJECTED_INPUT: record_json}
    return {
        name: when(should_reject, tag).otherwise(col(name))
        for name, tag in tags.items()
    }


def with_filter(tagged_df: DataFrame, condition: Column) -> DataFrame:
    """Tag ``KEPT`` rows as ``FILTERED`` where the condition is false or null.

    The predicate is also stored in its own column, since Spark can push down only that form to a scan.
    """
    checked_df = tagged_df.withColumn(
        _PASSES_FILTER, (col(OUTCOME) != KEPT) | condition
    )
    return checked_df.withColumn(
        OUTCOME, when(col(_PASSES_FILTER), col(OUTCOME)).otherwise(FILTERED)
    )


def kept_rows(tagged_df: DataFrame) -> DataFrame:
    """Return the rows to write, without metadata columns."""
    passing_df = (
        tagged_df.filter(_PASSES_FILTER)
        if _PASSES_FILTER in tagged_df.columns
        else tagged_df
    )
    return strip_metadata(passing_df.filter(col(OUTCOME) == KEPT))


def rejected_rows(tagged_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return the rejected rows with the reason, the detail and the failed step's input as JSON."""
    return tagged_df.filter(col(OUTCOME).isin(*REJECTED)).select(
        *extra_cols,
        col(OUTCOME).alias("reason"),
        col(DETAIL).alias("detail"),
        col(REJECTED_INPUT).alias("record_json"),
    )
