"""Co-locate rows that share a key without materializing candidate pairs.

Similar rows share many keys, so a self-join on the key would produce each pair many times. Instead, all
keys with the same minimum member, their *leader*, form one *neighbourhood*, and a row is shuffled once
to each of the few neighbourhoods it belongs to. Large neighbourhoods are split into *blocks*, and a
*tile* is a pair of blocks, so the work per task is bounded regardless of group size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tableferry.llm.arrays import expand_group_indices
from tableferry.llm.batches import map_groups
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.storage import ScratchSpace


def build_neighbourhoods(postings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map (``key``, ``member``) rows to (``leader``, ``member``) rows. Members that share a key share a leader."""
    member_ranges = postings.groupBy("key").agg(
        F.min("member").alias("leader"), F.max("member").alias("last")
    )
    leaders = scratch.materialize(
        member_ranges.filter("leader != last").select("key", "leader")
    )
    return postings.join(leaders, "key").select("leader", "member").distinct()


def block_of_member(n_blocks: Column) -> Column:
    """Hash a row's ``member`` into one of ``n_blocks`` blocks."""
    return pmod(xxhash64("member"), n_blocks)


def required_block_count(block_weight: int, condition: Column) -> Column:
    """Return an aggregate for the number of blocks needed to hold the ``weight`` of members matching ``condition``."""
    return least(
        ceil(F.sum(when(condition, col("weight")).otherwise(0)) / block_weight),
        count_if(condition),
    )


def assign_cross_class_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles that cover every member pair in a neighbourhood, except pairs within its largest class.

    Members have a ``weight`` and a ``class``, and members of the same class need no comparison. A
    single-class neighbourhood therefore has no tiles, and one dominated by a single class has a tile
    count linear in its size. Returns ``leader``, ``member`` and ``tiles``.
    """
    largest_class = F.max(struct("count", "class"))["class"].alias("largest")
    largest_classes = (
        members.groupBy("leader", "class").count().groupBy("leader").agg(largest_class)
    )
    members = members.join(prepare_for_skew_join(largest_classes), "leader")
    is_major = col("class") == col("largest")
    n_minor_blocks = col("minor")
    n_major_blocks = col("major")
    block_counts = members.groupBy("leader").agg(
        required_block_count(block_weight, ~is_major).alias("minor"),
        required_block_count(block_weight, is_major).alias("major"),
    )
    block = when(is_major, n_minor_blocks + block_of_member(n_major_blocks)).otherwise(
        block_of_member(n_minor_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_major, n_minor_blocks).otherwise(n_minor_blocks + n_major_blocks) - 1,
    )
    tiles = transform(
        paired_blocks, lambda other_block: tile(block, other_block)
    ).alias("tiles")
    return members.join(
        prepare_for_skew_join(block_counts.filter(n_minor_blocks > 0)), "leader"
    ).select("leader", "member", tiles)


def tile(block: Column, other_block: Column) -> Column:
    """Build the tile struct that pairs a row's own ``block`` with ``other_block``."""
    return struct(
        col("leader"),
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
        block.alias("block"),
    )


def map_tiles(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Sequence],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, left, right)`` per tile, with the row indices of its two blocks, which may be the same.

    ``df`` must have the fields of ``tile`` as columns.
    """

    def apply_to_tile(batch: pa.RecordBatch) -> Sequence:
        block, low, high = (batch[name].to_numpy() for name in ("block", "low", "high"))
        return func(batch, np.flatnonzero(block == low), np.flatnonzero(block == high))

    return map_groups(df, ["leader", "low", "high"], apply_to_tile, schema)


def group_tiles_by_member(tile_assignments: DataFrame) -> DataFrame:
    """Aggregate (``leader``, ``member``, ``tiles``) rows by ``member``, collecting its ``leaders`` and ``tiles``."""
    return tile_assignments.groupBy("member").agg(
        collect_list("leader").alias("leaders"),
        flatten(collect_list("tiles")).alias("tiles"),
    )


def deduplicate_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Mask a tile's adjacency matrix so that each linked pair is reported only once across all tiles.

    A pair is assigned to the shared neighbourhood with the smallest leader. ``batch`` must have a ``leaders`` column.
    """
    if np.array_equal(left, right):
        adjacency = np.triu(adjacency, 1)
    if not adjacency.any():
        return adjacency
    leaders = batch["leaders"].flatten().to_numpy()
    row_indices, _ = expand_group_indices(np.diff(batch["leaders"].offsets))
    is_smaller = leaders < batch["leader"][0].as_py()
    smaller_leaders, col_indices = np.unique(leaders[is_smaller], return_inverse=True)
    membership = np.zeros((batch.num_rows, len(smaller_leaders)), np.float32)
    membership[row_indices[is_smaller], col_indices] = 1
    return adjacency & (membership[left] @ membership[right].T == 0)


def link_counts(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Count each row's links, weighted by the linked row's ``copies``. ``adjacency`` must hold each pair only once."""
    copies = batch["copies"].to_numpy()
    counts = np.zeros(batch.num_rows, np.int64)
    if adjacency.any():
        counts[left] += adjacency @ copies[right]
        counts[right] += copies[left] @ adjacency
    return counts
