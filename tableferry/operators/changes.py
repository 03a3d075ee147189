"""Operators for change data capture (CDC) feeds.

A feed has one row per change, containing ``lsn`` (the position in the source log and the only reliable
ordering), ``op``, ``committed_at`` and the row's full after-image, or just its key for a delete. Rows
with the same ``lsn`` are duplicate deliveries of the same change.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count_distinct,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tableferry.functions.expressions import (
    all_matching_labels,
    column,
    is_distinct_from,
    string_array,
)
from tableferry.operators.timeline import Timeline, next_row, previous_row, sum_before

LSN = "lsn"
OP = "op"
COMMITTED_AT = "committed_at"
ENVELOPE = (LSN, OP, COMMITTED_AT)

INSERT_OP = "insert"
UPDATE_OP = "update"
DELETE_OP = "delete"


def is_change_feed(df: DataFrame) -> bool:
    """Check whether the DataFrame has the ``lsn`` and ``op`` columns."""
    return LSN in df.columns and OP in df.columns


def is_delete(op_col: str = OP) -> Column:
    """Check whether the given operation column marks the change as a delete."""
    return col(op_col) == DELETE_OP


def changes_after(feed: DataFrame, bookmark: int | None) -> DataFrame:
    """Return the changes after the bookmark, or all changes if it is None. The filter is pushed down to the scan."""
    return feed if bookmark is None else feed.filter(col(LSN) > bookmark)


def positions_before(feed: DataFrame, timestamps: Sequence[str]) -> list[int | None]:
    """Return the highest LSN committed before each timestamp."""
    conditions = (
        col(COMMITTED_AT) < _to_commit_timestamp(feed, timestamp)
        for timestamp in timestamps
    )
    return list(
        feed.agg(
            *(F.max(when(condition, col(LSN))) for condition in conditions)
        ).first()
    )


def snapshot_bookmark(read_times: DataFrame, feed: DataFrame) -> int | None:
    """Return the bookmark to resume from after a snapshot, given a single-column DataFrame of its row read times.

    The bookmark is one below the lowest LSN committed since the read started, or the feed's highest LSN
    if there is none. Returns None for an empty snapshot, which needs the entire feed.
    """
    snapshot_start = read_times.agg(
        F.min(read_times.columns[0]).cast("string")
    ).first()[0]
    if snapshot_start is None:
        return None
    first_replay_lsn = F.min(
        when(col(COMMITTED_AT) >= _to_commit_timestamp(feed, snapshot_start), col(LSN))
    )
    return feed.agg(coalesce(first_replay_lsn - 1, F.max(LSN))).first()[0]


def _to_commit_timestamp(feed: DataFrame, timestamp: str) -> Column:
    return lit(timestamp).cast(feed.schema[COMMITTED_AT].dataType)


def get_latest_changes(
    feed: DataFrame, key: Sequence[str], order_col: str = LSN, **extra_aggs: Column
) -> DataFrame:
    """Return the latest change per key by ``order_col``, plus any extra aggregates over the key's changes.

    Partial aggregation before the shuffle reduces a hot key to one row per task.
    """
    latest_values = (
        max_by(column(field.name), order_col).alias(field.name, metadata=field.metadata)
        for field in feed.schema
        if field.name not in key
    )
    latest = feed.groupBy(*map(column, key)).agg(
        *latest_values, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return latest.select(*map(column, feed.columns), *extra_aggs)


def compact(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compact the feed to the latest change per key, including deletes, and add ``change_count`` and ``first_lsn``."""
    # The count needs every distinct LSN, so compute it separately on just the key and LSN columns.
    counts = feed.groupBy(*key).agg(
        count_distinct(LSN).alias("change_count"), F.min(LSN).alias("first_lsn")
    )
    return get_latest_changes(feed, key).join(counts, list(key))


def snapshot_as_of(
    feed: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    timestamps: Sequence[str],
) -> DataFrame:
    """Build a point-in-time snapshot per timestamp from each key's latest change committed strictly before it.

    Deleted keys are excluded. All snapshots are computed in a single aggregation.
    """
    change = struct(LSN, OP, *columns)

    def get_version_at(timestamp: str) -> Column:
        cutoff = _to_commit_timestamp(feed, timestamp)
        latest_change = max_by(change, when(col(COMMITTED_AT) < cutoff, col(LSN)))
        return struct(cutoff.alias("as_of"), latest_change.alias("change"))

    versions = feed.groupBy(*key).agg(
        array(*map(get_version_at, timestamps)).alias("versions")
    )
    return (
        versions.select(*key, inline("versions"))
        .filter(~is_delete(f"change.{OP}"))
        .select(
            "as_of",
            *key,
            *(col("change")[name].alias(name) for name in (LSN, *columns)),
        )
    )


def build_scd2_history(
    feed: DataFrame, key: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per version of the tracked columns, with its valid LSN and time range.

    A version starts when a key first appears, is reinserted after a delete or has a tracked column
    change. It ends at the key's next version or delete.
    """
    timeline = Timeline(feed, key, [LSN])
    values = struct(*tracked_cols)
    changes = timeline.scan(
        _select_distinct(feed, *key, *ENVELOPE, *tracked_cols),
        before=previous_row(OP, values.alias("values")),
    )
    is_boundary = (
        is_delete()
        | isnull("before")
        | is_delete(f"before.{OP}")
        | is_distinct_from(values, col("before.values"))
    )
    boundaries = timeline.scan(
        changes.filter(is_boundary).drop("before"),
        closing=next_row(LSN, COMMITTED_AT),
        earlier_versions=sum_before((~is_delete()).cast("bigint")),
    )
    return boundaries.filter(~is_delete()).select(
        *key,
        col(LSN).alias("from_lsn"),
        col("closing")[LSN].alias("to_lsn"),
        (col("earlier_versions") + 1).alias("version_no"),
        col(COMMITTED_AT).alias("valid_from"),
        col("closing")[COMMITTED_AT].alias("valid_to"),
        isnull("closing").alias("is_current"),
        *tracked_cols,
    )


def changed_columns(
    feed: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
    replicated_cols: Collection[str],
) -> DataFrame:
    """For each update to an existing row, list the columns that differ from the key's previous change.

    ``affects_destination`` is true if any of them is in ``replicated_cols``.
    """
    changes = Timeline(feed, key, [LSN]).scan(
        _select_distinct(feed, *key, LSN, OP, *compare_cols),
        before=previous_row(LSN, OP, *compare_cols),
    )
    before = col("before")
    updates = changes.filter(
        (col(OP) == UPDATE_OP) & ~is_delete(f"before.{OP}")
    ).select(
        LSN,
        *key,
        before[LSN].alias("previous_lsn"),
        all_matching_labels(
            {name: is_distinct_from(col(name), before[name]) for name in compare_cols}
        ).alias("changed"),
    )
    return updates.withColumn(
        "affects_destination", arrays_overlap("changed", string_array(replicated_cols))
    )


def find_sequence_anomalies(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find signs of missing, duplicate or out-of-order changes, returning one row per change and anomaly."""
    delivery_counts = feed.groupBy(*key, *ENVELOPE).count()
    changes = Timeline(feed, key, [LSN]).scan(
        delivery_counts, before=previous_row(*ENVELOPE)
    )
    before = col("before")
    is_insert = col(OP) == INSERT_OP
    follows_delete = is_delete(f"before.{OP}")
    anomalies = all_matching_labels(
        {
            "redelivered": col("count") > 1,
            "insert_on_live_row": is_insert & ~follows_delete,
            "change_after_delete": ~is_insert & follows_delete,
            "time_reversed": col(COMMITTED_AT) < before[COMMITTED_AT],
        }
    )
    return changes.select(
        LSN, explode(anomalies).alias("fault"), *key, before[LSN].alias("previous_lsn")
    )


def _select_distinct(feed: DataFrame, *columns: str) -> DataFrame:
    return feed.select(*columns).distinct()
