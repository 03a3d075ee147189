"""Skew-tolerant window functions over the ordered rows of each key.

A standard window sends all rows of a key to one task. A ``Timeline`` first detects hot keys and
splits each into segments at quantiles of the sort order. Windows are evaluated within each segment,
and state from the key's other segments is merged in through one summary row per segment. Results
match those of a standard window, and without hot keys the query plan is identical too.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    reverse,
    sequence,
    sort_array,
    struct,
    when,
)

from tableferry.functions.expressions import column, or_empty, bucket_index, struct_of

SEGMENT_ROWS_SETTING = "spark.tableferry.minSegmentRows"
DEFAULT_SEGMENT_ROWS = 20_000
SEGMENTS_PER_PARTITION = 4
SAMPLES_PER_SEGMENT = 20

_SEGMENT = "_segment"
_BOUNDARIES = "_cuts"
_ROWS = "_rows"
_CARRY_IN = "_carried"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be evaluated segment by segment.

    ``over(value, window)`` reads preceding or following rows, never the current row. It is applied
    to the rows of a segment, and again to the segment summaries. ``summarize(value, local, order)``
    aggregates a segment, and ``merge(local, carry_in)`` combines a row's segment-local result
    with the result from the other segments.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def previous_row(*columns: str | Column) -> WindowScan:
    """Build a scan for the previous row's columns as a struct, or null for a key's first row."""
    return WindowScan(
        struct(*columns),
        over=lambda value, window: lag(value).over(window),
        summarize=lambda value, _, order: max_by(value, order),
        merge=coalesce,
    )


def next_row(*columns: str | Column) -> WindowScan:
    """Build a scan for the next row's columns as a struct, or null for a key's last row."""
    return WindowScan(
        struct(*columns),
        over=lambda value, window: lead(value).over(window),
        summarize=lambda value, _, order: min_by(value, order),
        merge=coalesce,
    )


def last_before(expression: Column) -> WindowScan:
    """Build a scan for the last non-null value in the preceding rows."""
    return WindowScan(
        expression,
        over=lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda value, _, order: max_by(value, when(value.isNotNull(), order)),
        merge=coalesce,
    )


def max_before(expression: Column) -> WindowScan:
    """Build a scan for the running maximum of the preceding rows."""
    return WindowScan(
        expression,
        over=lambda value, window: F.max(value).over(_preceding_frame(window)),
        summarize=lambda value, _local, _order: F.max(value),
        merge=greatest,
    )


def sum_before(expression: Column) -> WindowScan:
    """Build a scan for the running sum of the preceding rows, or 0 for a key's first row."""
    return WindowScan(
        expression,
        over=lambda value, window: coalesce(
            F.sum(value).over(_preceding_frame(window)), lit(0)
        ),
        summarize=lambda value, _local, _order: F.sum(value),
        merge=lambda local, carry_in: local + coalesce(carry_in, lit(0)),
    )


def last_n_before(expression: Column, n: int) -> WindowScan:
    """Build a scan that collects the values of up to ``n`` immediately preceding rows, oldest first."""

    def merge(local: Column, carry_in: Column) -> Column:
        return reverse(F.slice(reverse(concat(or_empty(carry_in), local)), 1, n))

    return WindowScan(
        array(expression),
        over=lambda value, window: flatten(
            collect_list(value).over(window.rowsBetween(-n, -1))
        ),
        summarize=lambda value, local, order: max_by(merge(value, local), order),
        merge=merge,
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Timeline:
    """A window's partition keys and sort order, with the segment boundaries of its hot keys.

    ``rows`` is only used to find hot keys and their boundaries. It can be a cheaper DataFrame than the
    ones scanned later, such as unparsed log lines.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys = list(keys)
        self.order = list(order)
        self._cuts = _split_large_keys(rows, self.keys, self.order)

    @property
    def marks(self) -> list[str]:
        """The helper columns added by ``deal`` and ``join``."""
        return [_SEGMENT] if self._cuts else []

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition ahead of a scan so its shuffle also balances intermediate steps, which must keep ``marks``."""
        return (self._with_segment(rows) if self._cuts else rows).repartition(
            *self.keys, *self.marks
        )

    def join(self, rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Combine ``deal`` and an inner join on the keys in one shuffle, replicating ``lookup_df`` per segment."""
        if self._cuts is None:
            return self.deal(rows).join(lookup_df, self.keys)

        segment_ids = explode(
            sequence(lit(0), coalesce(array_size(_BOUNDARIES), lit(0)))
        )
        replicated_df = (
            lookup_df.join(self._cuts.broadcast(), self.keys, "left")
            .withColumn(_SEGMENT, segment_ids)
            .drop(_BOUNDARIES)
        )
        partitioned_df = (
            self._with_segment(rows)
            .fillna(0, [_SEGMENT])
            .repartition(*self.keys, _SEGMENT)
        )
        return partitioned_df.join(replicated_df, [*self.keys, _SEGMENT])

    def scan(
        self, rows: DataFrame, within: Sequence[str] = (), **scans: WindowScan
    ) -> DataFrame:
        """Add one column per scan. ``within`` lists additional partition columns, which must be non-null."""
        partition_cols = [*self.keys, *within]
        if self._cuts is None:
            return self._scan_locally(rows, partition_cols, scans)

        segmented_df = rows if _SEGMENT in rows.columns else self._with_segment(rows)
        local_df = self._scan_locally(segmented_df, [*partition_cols, _SEGMENT], scans)
        merged_cols = (
            scan.merge(col(name), col(_CARRY_IN)[name]).alias(name)
            for name, scan in scans.items()
        )
        joined_df = local_df.join(
            self._carries(local_df, partition_cols, scans),
            [*partition_cols, _SEGMENT],
            "left",
        )
        return joined_df.select(*map(column, rows.columns), *merged_cols).drop(_SEGMENT)

    def _scan_locally(
        self, rows: DataFrame, partition_cols: list[str], scans: dict[str, WindowScan]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        return rows.withColumns(
            {name: scan.over(scan.value, window) for name, scan in scans.items()}
        )

    def _with_segment(self, rows: DataFrame) -> DataFrame:
        """Assign a segment ID to each row of a hot key. Rows of other keys get null."""
        max_boundaries = max(map(len, self._cuts.values[_BOUNDARIES]))
        segment_id = when(
            isnotnull(_BOUNDARIES),
            bucket_index(struct(*self.order), col(_BOUNDARIES), max_boundaries),
        )
        return (
            rows.join(self._cuts.broadcast(), self.keys, "left")
            .withColumn(_SEGMENT, segment_id)
            .drop(_BOUNDARIES)
        )

    def _carries(
        self,
        local_df: DataFrame,
        partition_cols: list[str],
        scans: dict[str, WindowScan],
    ) -> DataFrame:
        """Return one row per segment with each scan's carry-in value from the key's other segments."""
        order = struct(*self.order)
        segment_window = Window.partitionBy(*partition_cols).orderBy(_SEGMENT)
        summaries_df = (
            local_df.filter(self._cuts.may_hold(self.keys[0]) & isnotnull(_SEGMENT))
            .groupBy(*partition_cols, _SEGMENT)
            .agg(
                *(
                    scan.summarize(scan.value, col(name), order).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carry_in = struct_of(
            **{
                name: scan.over(col(name), segment_window)
                for name, scan in scans.items()
            }
        )
        return summaries_df.select(*partition_cols, _SEGMENT, carry_in.alias(_CARRY_IN))


class _LargeKeys:
    """A table with one row per hot key, collected to the driver so that every use sees the same rows.

    Its size is bounded by the number of shuffle partitions, not by the data volume.
    """

    def __init__(self, rows: DataFrame) -> None:
        self.values = rows.toArrow()
        self._rows = rows

    def broadcast(self) -> DataFrame:
        return F.broadcast(
            self._rows.sparkSession.createDataFrame(
                self.values, self._rows.schema.toNullable()
            )
        )

    def may_hold(self, key_col: str) -> Column:
        """Return a coarse filter on one key column, which Spark can push down to the scan."""
        return col(key_col).isin(self.values[key_col].unique().to_pylist())


def _split_large_keys(
    rows: DataFrame, keys: list[str], order: list[str]
) -> _LargeKeys | None:
    """Return the hot keys with their segment boundaries, or ``None`` if there are none.

    A key outside the ``target_segments`` largest has less than one segment's share of all rows.
    Sampling only affects where the boundaries fall, not the scan results.
    """
    conf = rows.sparkSession.conf
    min_rows = int(conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    target_segments = SEGMENTS_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias(_ROWS))
    hot_keys = _LargeKeys(
        key_counts_df.filter(col(_ROWS) > min_rows)
        .orderBy(desc(_ROWS))
        .limit(target_segments)
    )
    if not hot_keys.values:
        return None

    segment_rows = max(
        min_rows, sum(hot_keys.values[_ROWS].to_pylist()) // target_segments
    )
    stride = min(SAMPLES_PER_SEGMENT, segment_rows)
    sorted_samples = sort_array(collect_set(struct(*order)))
    boundaries = _LargeKeys(
        rows.filter(hot_keys.may_hold(keys[0]))
        .join(hot_keys.broadcast(), keys, "left_semi")
        .select(*keys, *order)
        .sample(stride / segment_rows, seed=0)
        .groupBy(*keys)
        .agg(
            F.filter(sorted_samples, lambda _, index: (index + 1) % stride == 0).alias(
                _BOUNDARIES
            )
        )
    )
    return boundaries if boundaries.values else None
