"""Approximate statistics for sync planning. Each task shuffles one small sketch per group instead of its rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    when,
)

from tableferry.functions.expressions import bucket_index
from tableferry.operators.frames import local_table

# Quantile rank error is within 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000
# Rank error is within 0.1% of the row count. Unlike double-based quantiles, the KLL sketch keeps 64-bit keys exact.
RANK_SKETCH_SIZE = 4096
# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8%.
KEY_SKETCH_BITS = 14
# With this many counters, the error in a key's count is below 0.2% of the row count.
TRACKED_KEYS = 2_000


def compute_read_ranges(df: DataFrame, key_col: str, num_ranges: int) -> DataFrame:
    """Split an integer key into contiguous ranges with nearly equal row counts, even if the key is sparse.

    A range runs from ``lower_id`` (inclusive) to ``upper_id`` (exclusive), where null means unbounded. The
    bounds are approximate, but each ``row_count`` is exact. An empty table produces no ranges.
    """
    probabilities = lit([i / num_ranges for i in range(1, num_ranges + 1)])
    sketch = kll_sketch_agg_bigint(key_col, RANK_SKETCH_SIZE)
    quantiles = df.agg(
        when(count(key_col) > 0, kll_sketch_get_quantile_bigint(sketch, probabilities))
    ).first()[0]
    split_points = (quantiles or [])[:-1]
    bounds = (
        zip(range(1, num_ranges + 1), [None, *split_points], [*split_points, None])
        if quantiles
        else []
    )
    ranges_df = local_table(
        df.sparkSession, bounds, "range_no int, lower_id bigint, upper_id bigint"
    )
    range_no = (
        bucket_index(col(key_col), lit(split_points).cast("array<bigint>"), num_ranges)
        + 1
    )
    counts_df = df.groupBy(range_no.alias("range_no")).agg(
        count("*").alias("row_count")
    )
    return ranges_df.join(counts_df, "range_no", "left").fillna({"row_count": 0})


def find_hot_keys(
    df: DataFrame, key_col: str, day: Column, min_share: float
) -> DataFrame:
    """Return the keys estimated to account for at least ``min_share`` of each day's rows, with approximate counts."""
    # Upper bound on the number of keys that can reach min_share.
    max_candidates = math.ceil(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k",
        col(key_col),
        lit(max_candidates),
        lit(max(TRACKED_KEYS, max_candidates)),
    )
    daily_df = df.groupBy(day.alias("day")).agg(
        top_k.alias("top"), count("*").alias("day_rows")
    )
    candidates_df = daily_df.select(
        "day", inline("top").alias(key_col, "rows_estimate"), "day_rows"
    )
    return candidates_df.filter(col("rows_estimate") >= min_share * col("day_rows"))


def distinct_keys_over_time(df: DataFrame, key_col: str, day: Column) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct key counts for each ``day`` with data.

    The input is scanned once to build one sketch per day. Longer periods union those sketches
    in a window that scales with the number of days rather than the number of rows.
    """
    daily_df = df.groupBy(day.alias("day")).agg(
        hll_sketch_agg(key_col, KEY_SKETCH_BITS).alias("sketch")
    )
    day_window = Window.orderBy(unix_date("day"))
    windows = {
        "keys_week": day_window.rangeBetween(-6, 0),
        "keys_to_date": day_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    return daily_df.select(
        "day",
        hll_sketch_estimate("sketch").alias("keys_day"),
        *(
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )
