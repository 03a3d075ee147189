"""Algorithms for directed graphs stored as edge lists with ``src`` and ``dst`` columns.

Each iteration is a join that is materialized to a ``ScratchSpace`` table, so query plans stay small and
losing an executor recomputes only part of one iteration. Chains are traversed by pointer doubling, in a
logarithmic number of iterations. No operator enumerates neighbour pairs or builds the transitive closure.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    xxhash64,
)

from tableferry.functions.expressions import is_distinct_from, struct_of
from tableferry.operators.frames import prepare_for_skew_join, union_all
from tableferry.storage import ScratchSpace

TraverseFn = Callable[[DataFrame], DataFrame]
ComposeFn = Callable[[Column, Column], Column]

# Shortcut edges cost one job per iteration, which only pays off in graphs deeper than this.
PASSES_WITHOUT_SHORTCUTS = 6

# Path lengths on a cycle double indefinitely. They are meaningless there, so this cap only prevents overflow.
_INFINITE_LENGTH = 2**61


def longest_paths(
    nodes: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``node`` with the length (``depth``) and ``root`` of the longest path to it.

    Nodes on a cycle, or reachable from one, have no longest path and are excluded. Both endpoints of
    every edge must appear in the single-column ``nodes`` DataFrame.

    Each iteration contracts paths through nodes with in-degree 1 and keeps the longest of any
    parallel edges. An edge with a null ``src`` represents a finished path from a root. The edge count
    never grows.
    """
    roots = nodes.toDF("dst").join(edges.select("dst").distinct(), "dst", "left_anti")
    root_paths = roots.withColumns(
        {"length": lit(0), "root": col("dst"), "just_finished": lit(True)}
    )
    paths = union_all(
        [edges.select("src", "dst", lit(1).cast("bigint").alias("length")), root_paths]
    )
    while True:
        paths, counts = scratch.measure(
            _merge_parallel_paths(paths),
            finished=count_if("just_finished"),
            open=count("src"),
        )
        single_incoming = _single_incoming_paths(paths)
        if not counts["finished"] or not counts["open"]:
            return single_incoming.filter(isnull("way.src")).select(
                "node", col("way.length").alias("depth"), "way.root"
            )
        finished_paths = paths.filter(isnull("src")).drop("just_finished")
        paths = union_all([finished_paths, _contract_paths(paths, single_incoming)])


def _merge_parallel_paths(paths: DataFrame) -> DataFrame:
    longest = F.max(struct("length", "root")).alias("longest")
    merged_paths = paths.groupBy("src", "dst").agg(
        longest, bool_or("just_finished").alias("just_finished")
    )
    return merged_paths.select("src", "dst", "longest.*", "just_finished")


def _single_incoming_paths(paths: DataFrame) -> DataFrame:
    """Return each ``node`` that has exactly one incoming path, with that path in the ``way`` column."""
    path = F.max(struct("src", "length", "root")).alias("way")
    incoming_paths = paths.groupBy(col("dst").alias("node")).agg(
        count("*").alias("ways"), path
    )
    return incoming_paths.filter(col("ways") == 1).drop("ways")


def _contract_paths(paths: DataFrame, single_incoming: DataFrame) -> DataFrame:
    """Return the unfinished paths, extending each backwards if its source node has in-degree 1."""
    joined_df = paths.filter(isnotnull("src")).join(
        prepare_for_skew_join(single_incoming), col("src") == col("node"), "left"
    )
    new_src = nvl2("way", "way.src", "src")
    return joined_df.select(
        new_src.alias("src"),
        "dst",
        least(
            col("length") + coalesce("way.length", lit(0)), lit(_INFINITE_LENGTH)
        ).alias("length"),
        "way.root",
        isnull(new_src).alias("just_finished"),
    )


def propagate_min_values(
    initial_df: DataFrame,
    edges: DataFrame,
    traverse: TraverseFn,
    compose: ComposeFn,
    scratch: ScratchSpace,
) -> DataFrame:
    """Propagate rows from their ``node`` along the edges, keeping the minimum ``value`` per key (all other columns).

    Each edge has a ``via`` attribute, such as a weight. ``traverse`` applies it to rows that have just
    traversed the edge, and ``compose`` combines the ``via`` of two consecutive edges. In deep graphs, each
    iteration adds longer shortcut edges. These represent real paths, so the result stays exact.
    """
    key_cols = [name for name in initial_df.columns if name != "value"]
    key_struct = struct(*key_cols).alias("identity")
    min_value = F.min("value").alias("value")
    # Each iteration materializes only the rows that are new or have a lower value.
    updates = [scratch.materialize(initial_df)]
    for active_edges in _links_per_pass(edges, compose, scratch):
        messages_df = (
            updates[-1]
            .join(active_edges, col("node") == col("src"))
            .withColumn("node", col("dst"))
        )
        candidates_df = traverse(messages_df).groupBy(key_struct).agg(min_value)
        previous_df = (
            union_all(updates)
            .select(key_struct, col("value").alias("before"))
            .alias("old")
        )
        not_improved = (col("new.identity") == col("old.identity")) & (
            col("before") <= col("value")
        )
        improved_df = (
            candidates_df.alias("new")
            .join(previous_df, not_improved, "left_anti")
            .select("identity.*", "value")
        )
        updates.append(scratch.materialize(improved_df))
        if updates[-1].isEmpty():
            break
    return union_all(updates).groupBy(*key_cols).agg(min_value)


def _links_per_pass(
    edges: DataFrame, compose: ComposeFn, scratch: ScratchSpace
) -> Iterator[DataFrame]:
    """Yield each iteration's edges indefinitely. Later iterations add a shortcut per node spanning 2, 4, 8... hops."""
    yield from repeat(edges, PASSES_WITHOUT_SHORTCUTS)
    non_root_nodes = prepare_for_skew_join(
        edges.select(col("dst").alias("src")).distinct()
    )
    extendable_edges = edges.filter(col("src") != col("dst")).join(
        non_root_nodes, "src", "left_semi"
    )
    shortcuts = scratch.materialize(extendable_edges.dropDuplicates(["dst"]))
    for _ in range(shortcuts.count().bit_length()):
        first_hop = shortcuts.select(
            "src", col("dst").alias("middle"), col("via").alias("first")
        )
        second_hop = shortcuts.select(
            col("src").alias("middle"), "dst", col("via").alias("second")
        )
        doubled = first_hop.join(second_hop, "middle").select(
            "src", "dst", compose(col("first"), col("second")).alias("via")
        )
        shortcuts = scratch.materialize(doubled)
        edges = edges.unionByName(shortcuts)
        yield edges
    yield from repeat(edges)


def shortest_hop_counts(
    origins: DataFrame, edges: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the minimum ``hops`` from each ``origin`` to every reachable ``node``, including itself."""

    def add_edge_weight(messages_df: DataFrame) -> DataFrame:
        return messages_df.withColumn("value", col("value") + col("via"))

    initial_df = origins.toDF("origin").withColumns(
        {"node": col("origin"), "value": lit(0).cast("bigint")}
    )
    weighted_edges = edges.select("src", "dst", lit(1).cast("bigint").alias("via"))
    return propagate_min_values(
        initial_df, weighted_edges, add_edge_weight, operator.add, scratch
    ).withColumnRenamed("value", "hops")


def cycle_edges(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the distinct edges that are part of a cycle.

    Each node is labelled with its minimum ancestor and minimum descendant in hash order. All nodes
    on a cycle share the same labels, so an edge whose endpoint labels differ is not on a cycle.
    If both labels are the same node, the edge is on a cycle through it. Remaining edges are relabelled.
    """
    pending_edges = edges.select("src", "dst").distinct()
    results = []
    while True:
        labels = prepare_for_skew_join(_reachability_labels(pending_edges, scratch))
        same_label_edges = (
            pending_edges.join(labels.toDF("src", "at_src"), "src")
            .join(labels.toDF("dst", "at_dst"), "dst")
            .filter(col("at_src") == col("at_dst"))
            .select(
                "src",
                "dst",
                is_distinct_from(
                    col("at_src.upstream"), col("at_src.downstream")
                ).alias("undecided"),
            )
        )
        candidate_edges, counts = scratch.measure(
            same_label_edges, undecided=count_if("undecided")
        )
        results.append(candidate_edges.filter(~col("undecided")).drop("undecided"))
        if not counts["undecided"]:
            return union_all(results)
        pending_edges = candidate_edges.filter("undecided").drop("undecided")


def _reachability_labels(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each node with a struct of its lowest-hash ``upstream`` and ``downstream`` nodes, including itself."""
    combined_edges = with_reversed_graph(edges)
    node_id = col("node.id")
    initial_df = distinct_nodes(combined_edges).withColumn(
        "value", struct_of(rank=xxhash64(node_id), id=node_id)
    )
    min_labels_df = propagate_min_values(
        initial_df,
        combined_edges.withColumn("via", lit(0)),
        lambda df: df,
        operator.add,
        scratch,
    )
    labels = struct_of(
        upstream=max_by("value", "node.forward"),
        downstream=min_by("value", "node.forward"),
    )
    return min_labels_df.groupBy(node_id).agg(labels.alias("labels"))


def with_reversed_graph(edges: DataFrame) -> DataFrame:
    """Union the graph with its reverse to process both at once. Each node is a struct of ``forward`` and ``id``."""

    def make_node(endpoint: str, forward: bool) -> Column:
        return struct_of(forward=lit(forward), id=endpoint)

    forward_edge = struct_of(
        src=make_node("src", forward=True), dst=make_node("dst", forward=True)
    )
    reverse_edge = struct_of(
        src=make_node("dst", forward=False), dst=make_node("src", forward=False)
    )
    return edges.select(inline(array(forward_edge, reverse_edge)))


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a ``node`` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def parent_first_waves(
    rows: DataFrame, key: str, parent: str, scratch: ScratchSpace
) -> DataFrame:
    """Return the topological load order (``wave``) and ``root_id`` for each row of a self-referencing table.

    A row with a null or missing parent is a root, in wave 0. Rows on or downstream of a cycle are ``blocked``.
    """
    nodes = rows.select(key)
    edges = rows.select(col(parent).alias("src"), col(key).alias("dst")).join(
        nodes.toDF("src"), "src", "left_semi"
    )
    depths = longest_paths(nodes, edges, scratch)
    return nodes.join(depths, col(key) == col("node"), "left").select(
        key,
        col("depth").cast("int").alias("wave"),
        col("root").alias("root_id"),
        isnull("depth").alias("blocked"),
    )
