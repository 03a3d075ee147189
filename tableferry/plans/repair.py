"""Reconcile a destination with a source snapshot by applying only the differences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, first, lit, struct, when

from tableferry.functions.expressions import (
    column,
    is_distinct_from,
    first_matching_label,
)
from tableferry.operators.columns import ColumnRules
from tableferry.operators.keys import has_null
from tableferry.sinks.base import DELETED, Destination, conform_to_schema, evolve_schema
from tableferry.storage import save_table

INSERTED = "inserted"
UPDATED = "updated"
REMOVED = "deleted"
UNCHANGED = "unchanged"

_UNMATCHABLE = "unmatchable"
_ACTION = "_sdc_action"


@dataclass(frozen=True)
class RepairPlan:
    """The ``action`` for each source or destination key, with counts of inserted, updated and deleted keys."""

    actions: DataFrame
    rows_inserted: int
    rows_updated: int
    rows_deleted: int

    @property
    def changed_anything(self) -> bool:
        return bool(self.rows_inserted or self.rows_updated or self.rows_deleted)


def repair_table(
    snapshot_df: DataFrame,
    rules: ColumnRules,
    key: Sequence[str],
    destination: Destination,
    diff_path: str,
) -> RepairPlan:
    """Atomically insert, update and delete rows so that the destination matches the source snapshot.

    Unlike an upsert, this propagates deletes. Unlike an overwrite, it doesn't rewrite files that hold only
    unchanged rows. Comparisons are null-safe, and duplicate keys in the destination are replaced. A null
    key, or a duplicate key in the source, raises ``ValueError`` before the destination is modified. The
    diff is saved to a new directory at ``diff_path``.
    """
    source_df = rules.apply(snapshot_df)
    dest_df = destination.read()
    schema = evolve_schema(dest_df.schema, source_df)
    diff_df = save_table(
        _diff_by_key(
            conform_to_schema(source_df, schema),
            conform_to_schema(dest_df, schema),
            key,
        ),
        diff_path,
    )
    counts = dict(diff_df.groupBy(_ACTION).count().collect())
    if _UNMATCHABLE in counts:
        raise ValueError(
            f"The key {list(key)} holds a null, or repeats in the source, so rows can't be matched on it."
        )
    actions_df = diff_df.select(*map(column, key), col(_ACTION).alias("action"))
    plan = RepairPlan(
        actions_df, *(counts.get(action, 0) for action in (INSERTED, UPDATED, REMOVED))
    )
    if plan.changed_anything:
        projection = (
            column(name) if name in key else col("_sdc_wanted")[name].alias(name)
            for name in schema.names
        )
        changes_df = diff_df.filter(col(_ACTION) != UNCHANGED)
        destination.merge(
            changes_df.select(*projection, (col(_ACTION) == REMOVED).alias(DELETED)),
            key,
        )
    return plan


def _diff_by_key(
    source_df: DataFrame, dest_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the action for each key, along with the source row for inserts and updates."""
    row = col("_sdc_row")
    is_source = col("_sdc_is_wanted")
    key_cols = list(map(column, key))
    tagged_source_df, tagged_dest_df = (
        df.select(
            *key_cols,
            struct("*").alias("_sdc_row"),
            lit(df is source_df).alias("_sdc_is_wanted"),
        )
        for df in (source_df, dest_df)
    )
    source_row, dest_row = (
        first(when(condition, row), ignorenulls=True)
        for condition in (is_source, ~is_source)
    )
    source_count = count_if(is_source)
    dest_count = count_if(~is_source)
    action_conditions = {
        _UNMATCHABLE: has_null(key) | (source_count > 1),
        INSERTED: dest_count == 0,
        REMOVED: source_count == 0,
        UPDATED: (dest_count > 1) | is_distinct_from(source_row, dest_row),
    }
    action = first_matching_label(action_conditions, UNCHANGED)
    grouped = tagged_source_df.union(tagged_dest_df).groupBy(*key_cols)
    return grouped.agg(
        action.alias(_ACTION),
        when(action != UNCHANGED, source_row).alias("_sdc_wanted"),
    )
