"""Connected components of a graph given as edges between integer IDs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tableferry.operators.frames import prepare_for_skew_join
from tableferry.storage import ScratchSpace


def connected_components(links_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``member`` to its ``component``, the smallest reachable ID. The component roots are omitted.

    ``links_df`` has two ID columns. Large-star and small-star steps (Kiveris et al., 2014) alternate until
    only stars remain, which takes few iterations even for long chains and never increases the edge count.
    Each step is a min aggregation and a join, so a high-degree node's edges don't all end up in one task.
    """
    pairs_df = links_df.toDF("a", "b").filter("a != b")
    edges_df = scratch.materialize(
        pairs_df.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("target")
        )
    )
    while True:
        edges_df = scratch.materialize(_small_star(_large_star(edges_df)))
        if edges_df.filter("moved").isEmpty():
            return edges_df.select(
                col("node").alias("member"), col("target").alias("component")
            )


def _get_min_targets(edges_df: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges_df.groupBy("node").agg(F.min("target").alias("lowest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest neighbour, if that is smaller than the target."""
    joined_df = edges_df.join(
        _get_min_targets(edges_df).withColumnRenamed("node", "target"), "target", "left"
    )
    is_redirected = col("lowest").isNotNull()
    return joined_df.select(
        "node",
        coalesce("lowest", "target").alias("target"),
        is_redirected.alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest target, and connect its other targets to that target."""
    is_non_min_target = col("target") != col("lowest")
    relinked_df = edges_df.join(_get_min_targets(edges_df), "node").select(
        when(is_non_min_target, col("target")).otherwise(col("node")).alias("node"),
        col("lowest").alias("target"),
        (col("moved") | is_non_min_target).alias("moved"),
    )
    return relinked_df.groupBy("node", "target").agg(F.max("moved").alias("moved"))


def union_components(roots: np.ndarray, members: np.ndarray) -> None:
    """Merge the components of ``members`` in place within a task. ``roots`` maps rows to their component's first row."""
    member_roots = roots[members]
    if (member_roots != member_roots[0]).any():
        merge_mask = np.zeros(len(roots), bool)
        merge_mask[member_roots] = True
        roots[merge_mask[roots]] = member_roots.min()
