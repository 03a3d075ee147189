"""Sync dependencies and lineage. A sync is upstream of another if its destination is the other's source.

The graph uses tables as nodes and syncs as edges. A table with M writers and N readers therefore
needs M + N edges, rather than the M * N it would need if syncs were the nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    map_contains_key,
    map_from_arrays,
    map_zip_with,
    max_by,
    struct,
    when,
)

from tableferry.catalog.introspection import TABLE_ID
from tableferry.catalog.requests import (
    destination_table,
    is_script_free,
    get_latest_requests,
    source_table,
)
from tableferry.functions.expressions import lower, or_empty, struct_of
from tableferry.functions.options import parse_option_map
from tableferry.functions.runs import is_successful
from tableferry.operators import graph
from tableferry.operators.columns import is_data_name
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.storage import ScratchSpace


def build_sync_edges(requests: DataFrame) -> DataFrame:
    """Build one edge per sync from its latest request. Schema and table names are case-insensitive."""

    def build_node(table: Column) -> Column:
        return struct_of(
            connection=table["connection_id"],
            schema=lower(table["table_schema"]),
            name=lower(table["table_name"]),
        )

    endpoints = build_node(source_table()).alias("src"), build_node(
        destination_table()
    ).alias("dst")
    return get_latest_requests(requests).select("sync_id", *endpoints)


def run_order(requests: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each sync's direct upstream count, cycle flag (``in_loop``) and topological level (``wave``).

    A sync runs after all its upstream syncs. ``wave`` is null for syncs in or downstream of a cycle.
    """
    syncs = scratch.materialize(build_sync_edges(requests))
    bidirectional_edges = graph.with_reversed_graph(syncs)
    depths = graph.longest_paths(
        graph.distinct_nodes(bidirectional_edges), bidirectional_edges, scratch
    )

    # A cycle can only include tables that have no longest path in either direction.
    acyclic_nodes = depths.select("node.id")
    candidate_edges = syncs.join(acyclic_nodes.toDF("src"), "src", "left_anti").join(
        acyclic_nodes.toDF("dst"), "dst", "left_anti"
    )
    cycle_edges = graph.cycle_edges(
        scratch.materialize(candidate_edges), scratch
    ).withColumn("in_loop", lit(True))

    waves = depths.filter("node.forward").select(
        col("node.id").alias("src"), col("depth").cast("int").alias("wave")
    )
    upstream_counts = syncs.groupBy(col("dst").alias("src")).agg(
        count("*").alias("feeder_count")
    )
    dest_tables = prepare_for_skew_join(upstream_counts.join(waves, "src", "left"))
    return (
        syncs.join(dest_tables, "src", "left")
        .join(cycle_edges, ["src", "dst"], "left")
        .fillna({"feeder_count": 0, "in_loop": False})
        .withColumn("wave", when(col("feeder_count") == 0, 0).otherwise(col("wave")))
        .select("sync_id", "feeder_count", "in_loop", "wave")
    )


def downstream_impact(
    requests: DataFrame, runs: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """For each sync whose latest run was unsuccessful, return all other downstream syncs with minimum hop counts."""
    latest_run_failed = max_by(~is_successful(), struct("started_at", "job_id"))
    sync_status = runs.groupBy("sync_id").agg(latest_run_failed.alias("is_broken"))
    syncs = scratch.materialize(
        build_sync_edges(requests).join(sync_status, "sync_id", "left")
    )

    failed_syncs = syncs.filter("is_broken").select(
        col("sync_id").alias("broken_sync_id"), col("dst").alias("origin")
    )
    readers = syncs.select(
        col("sync_id").alias("affected_sync_id"), col("src").alias("node")
    )
    edges = scratch.materialize(syncs.select("src", "dst").distinct())
    stale_tables = graph.shortest_hop_counts(
        failed_syncs.select("origin").distinct(), edges, scratch
    )
    return (
        failed_syncs.join(stale_tables.join(readers, "node"), "origin")
        .filter(col("broken_sync_id") != col("affected_sync_id"))
        .select(
            "broken_sync_id",
            "affected_sync_id",
            (col("hops") + 1).cast("int").alias("hops"),
        )
    )


def column_copies(
    requests: DataFrame, listing: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Trace column lineage through script-free syncs to find every downstream copy of each column in ``listing``."""
    endpoints = _build_table_node(source_table()).alias("src"), _build_table_node(
        destination_table()
    ).alias("dst")
    sync_configs = (
        get_latest_requests(requests)
        .filter(is_script_free())
        .select(*endpoints, "drop_columns", "column_map")
        .distinct()
    )
    edges = scratch.materialize(
        sync_configs.select(
            "src",
            "dst",
            struct_of(hops=lit(1).cast("bigint"), fates=_build_column_mapping()).alias(
                "via"
            ),
        )
    )

    table = _build_table_node(struct(*TABLE_ID))
    name = col("column_name")
    origins = listing.select(
        table.alias("origin"),
        name.alias("origin_column"),
        table.alias("node"),
        name.alias("copy_column"),
    )
    source_tables = edges.select(col("src").alias("node")).distinct()
    initial_state = origins.join(source_tables, "node", "left_semi").withColumn(
        "value", lit(0).cast("bigint")
    )
    lineage = graph.propagate_min_values(
        initial_state, edges, _propagate_columns, _compose_sync_edges, scratch
    )
    return lineage.filter(col("value") > 0).select(
        col("origin.connection_id").alias("origin_connection_id"),
        col("origin.table").alias("origin_table"),
        "origin_column",
        col("node.connection_id").alias("copy_connection_id"),
        col("node.table").alias("copy_table"),
        "copy_column",
        col("value").cast("int").alias("hops"),
    )


def _build_table_node(table: Column) -> Column:
    qualified_name = lower(concat_ws(".", table["table_schema"], table["table_name"]))
    return struct_of(connection_id=table["connection_id"], table=qualified_name)


def _build_column_mapping() -> Column:
    """Map a request's renamed columns to their new names and its dropped columns to null."""
    dropped_columns = array_distinct(array_compact(or_empty(col("drop_columns"))))
    drops = map_from_arrays(dropped_columns, dropped_columns)
    renames = parse_option_map(col("column_map"))
    return map_zip_with(
        drops,
        renames,
        lambda _, dropped_name, new_name: when(isnull(dropped_name), new_name),
    )


def _map_column_name(name: Column, edge: Column) -> Column:
    """Return a column's name at the edge's destination, or null if the column is not replicated."""
    new_name = when(
        map_contains_key(edge["fates"], name), edge["fates"][name]
    ).otherwise(name)
    return when(is_data_name(name), new_name)


def _propagate_columns(arrived: DataFrame) -> DataFrame:
    edge = col("via")
    propagated = arrived.withColumns(
        {
            "copy_column": _map_column_name(col("copy_column"), edge),
            "value": col("value") + edge["hops"],
        }
    )
    return propagated.filter(isnotnull("copy_column"))


def _compose_sync_edges(first: Column, second: Column) -> Column:
    column_mapping = map_zip_with(
        first["fates"],
        second["fates"],
        lambda name, _a, _b: _map_column_name(_map_column_name(name, first), second),
    )
    return struct_of(hops=first["hops"] + second["hops"], fates=column_mapping)
