"""Full-table comparisons: snapshot diffs and source-to-destination reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    col,
    collect_set,
    count,
    equal_null,
    inline,
    isnull,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from tableferry.functions.expressions import (
    all_matching_labels,
    column,
    is_distinct_from,
    first_matching_label,
    or_empty,
    struct_of,
)
from tableferry.operators.changes import DELETE_OP, INSERT_OP, OP, UPDATE_OP
from tableferry.operators.keys import has_null, latest_per_key


def diff_snapshots(
    df: DataFrame,
    snapshot_col: str,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots, starting from an empty table.

    ``snapshot_col`` identifies and orders the snapshots. Rows with a null key column are ignored, and
    duplicate keys keep the row with the highest ``order_by`` values. After deduplication a key has at
    most one row per snapshot, so window partitions stay small.
    """
    valid_df = df.select(snapshot_col, *key_cols, *value_cols).filter(
        ~has_null(key_cols)
    )
    snapshot_ids = df.agg(sort_array(collect_set(snapshot_col))).scalar()
    snapshot_no = col("number")
    content = col("content")
    versions_df = latest_per_key(valid_df, [snapshot_col, *key_cols], order_by).select(
        struct(*key_cols).alias("key"),
        array_position(snapshot_ids, col(snapshot_col)).cast("int").alias("number"),
        struct(*value_cols).alias("content"),
    )

    key_window = Window.partitionBy("key").orderBy(snapshot_no)
    is_new = is_distinct_from(lag(snapshot_no).over(key_window), snapshot_no - 1)
    has_changed = is_distinct_from(lag(content).over(key_window), content)
    is_deleted_next = is_distinct_from(
        lead(snapshot_no).over(key_window), snapshot_no + 1
    )
    upsert_event = struct_of(
        number=snapshot_no,
        op=first_matching_label({INSERT_OP: is_new, UPDATE_OP: has_changed}),
        content=content,
    )
    delete_event = struct_of(
        number=snapshot_no + 1, op=when(is_deleted_next, DELETE_OP), content=lit(None)
    )
    return (
        versions_df.select("key", array(upsert_event, delete_event).alias("changes"))
        .select("key", inline("changes"))
        .select(
            try_element_at(snapshot_ids, snapshot_no).alias(snapshot_col),
            "key.*",
            OP,
            "content.*",
        )
        .dropna(subset=[snapshot_col, OP])
    )


def reconcile_rows(
    source_df: DataFrame,
    dest_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the mismatched keys: ``missing`` from the destination, ``extra`` in it, or ``different``."""
    source_row = col("_source")
    dest_row = col("_destination")
    finding = first_matching_label(
        {"missing": isnull(dest_row), "extra": isnull(source_row)}, "different"
    )
    differing_cols = all_matching_labels(
        {
            name: is_distinct_from(source_row[name], dest_row[name])
            for name in compare_cols
        }
    )
    return (
        _full_outer_join_by_key(source_df, dest_df, key_cols, compare_cols)
        .filter(is_distinct_from(source_row, dest_row))
        .select(
            *key_cols,
            finding.alias("finding"),
            or_empty(when(finding == "different", differing_cols)).alias(
                "differing_columns"
            ),
        )
    )


def reconcile_totals(
    source_df: DataFrame,
    dest_df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Return both tables' row counts and ``amount_col`` totals per group, and whether their rows match.

    Rows are joined by key before aggregation, so ``in_sync`` is exact and doesn't rely on a checksum.
    ``amount_col`` must be one of ``compare_cols``.
    """
    source_row = col("_source")
    dest_row = col("_destination")
    joined_df = _full_outer_join_by_key(
        source_df, dest_df, [group_col, *key_cols], compare_cols
    )
    return joined_df.groupBy(group_col).agg(
        count(source_row).alias("source_rows"),
        count(dest_row).alias("dest_rows"),
        zeroifnull(F.sum(source_row[amount_col])).alias("source_total"),
        zeroifnull(F.sum(dest_row[amount_col])).alias("dest_total"),
        bool_and(equal_null(source_row, dest_row)).alias("in_sync"),
    )


def _full_outer_join_by_key(
    source_df: DataFrame,
    dest_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Full outer join on the key, with each side's values in a struct that is null if that side has no match."""
    key_struct = struct(*map(column, key_cols)).alias("_key")
    value_struct = struct(*map(column, compare_cols))
    keyed_source_df = source_df.select(key_struct, value_struct.alias("_source"))
    keyed_dest_df = dest_df.select(key_struct, value_struct.alias("_destination"))
    return keyed_source_df.join(keyed_dest_df, "_key", "full").select(
        "_key.*", "_source", "_destination"
    )
