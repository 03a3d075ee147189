"""Test graph operators against brute-force reference results on cyclic graphs and long chains."""

import random
from datetime import datetime
from functools import cache
from itertools import pairwise

import pytest

from tableferry.jobs.registry import get_all_jobs
from tableferry.operators import graph
from tableferry.storage import ScratchSpace
from tests import awkward_tables
from tests.brute_force import catalogs as brute_force
from tests.support import InputTables, assert_rows_equal, create_df, group_by_key

EDGES_SCHEMA = "src bigint, dst bigint"


class CountingScratch(ScratchSpace):
    passes = 0

    def measure(self, rows, **metrics):
        self.passes += 1
        return super().measure(rows, **metrics)


@pytest.fixture
def scratch(spark):
    with CountingScratch(spark, "graph") as scratch_space:
        yield scratch_space


def make_cyclic_graph():
    """Return random forward edges, a few back edges, a self-loop, and two cycles linked by a path outside both."""
    rng = random.Random(1)
    forward_edges = [
        (node, node + rng.randint(1, 9)) for node in rng.choices(range(60), k=110)
    ]
    bridged_cycles = [
        (100, 101),
        (101, 100),
        (101, 102),
        (102, 103),
        (103, 104),
        (104, 103),
        (105, 105),
    ]
    return [
        *forward_edges,
        *((dst, src) for src, dst in forward_edges if src > 45 and dst % 3 == 0),
        *bridged_cycles,
    ]


def expected_reachability(edges):
    edges_by_src = group_by_key(edges, lambda edge: edge[0])
    return {
        node: brute_force.shortest_path_lengths(
            node, lambda src: [dst for _, dst in edges_by_src[src]]
        )
        for edge in edges
        for node in edge
    }


def test_longest_paths_match_brute_force_on_cyclic_graph(spark, scratch):
    edges = make_cyclic_graph()
    reachable = expected_reachability(make_cyclic_graph())
    blocked_nodes = {
        descendant
        for node in reachable
        if node in reachable[node]
        for descendant in reachable[node]
    }

    @cache
    def get_depth(node):
        return max((get_depth(src) + 1 for src, dst in edges if dst == node), default=0)

    edges_df = create_df(spark, EDGES_SCHEMA, *edges)
    actual_df = graph.longest_paths(graph.distinct_nodes(edges_df), edges_df, scratch)
    assert_rows_equal(
        actual_df.select("node", "depth"),
        [(node, get_depth(node)) for node in reachable.keys() - blocked_nodes],
    )


def test_cycle_edges_match_brute_force(spark, scratch):
    reachable = expected_reachability(make_cyclic_graph())
    assert_rows_equal(
        graph.cycle_edges(
            create_df(spark, EDGES_SCHEMA, *make_cyclic_graph()), scratch
        ),
        {edge for edge in make_cyclic_graph() if edge[0] in reachable[edge[1]]},
    )


def test_parent_first_waves_converge_in_few_passes_on_long_chain(spark, scratch):
    hierarchy_df = create_df(
        spark,
        "id bigint, parent bigint",
        *((node, node - 1) for node in range(3000)),
        (-5, -6),
        (-6, -7),
        (-7, -5),
    )
    expected = [
        *((node, node, 0, False) for node in range(3000)),
        *((node, None, None, True) for node in (-5, -6, -7)),
    ]
    assert_rows_equal(
        graph.parent_first_waves(hierarchy_df, "id", "parent", scratch), expected
    )
    assert scratch.passes <= 15


def test_shortest_hop_counts_converge_in_few_passes_on_long_chain_with_shortcut(
    spark, scratch
):
    edges = [*pairwise(range(400)), (100, 300)]
    actual_df = graph.shortest_hop_counts(
        create_df(spark, "origin bigint", (0,), (250,)),
        create_df(spark, EDGES_SCHEMA, *edges),
        scratch,
    )
    reachable = expected_reachability(edges)
    assert_rows_equal(
        actual_df,
        [
            (origin, node, hops)
            for origin in (0, 250)
            for node, hops in {origin: 0, **reachable[origin]}.items()
        ],
    )
    assert scratch.passes <= 30


def test_cycle_detection_converges_in_few_passes_on_long_cycle(spark, scratch):
    edges = [*pairwise(range(300)), (299, 0)]
    assert_rows_equal(
        graph.cycle_edges(create_df(spark, EDGES_SCHEMA, *edges), scratch), edges
    )
    assert scratch.passes <= 20


@pytest.fixture(scope="module")
def long_chain(spark, tmp_path_factory):
    """Return input tables for 80 chained syncs that swap, rename and drop columns. The last 20 form a cycle."""
    overrides = {
        7: {"column_map": '{"a": "b", "b": "a"}'},
        20: {"column_map": '{"a": "c", "c": "_sdc_c"}'},
        41: {"drop_columns": ["b"], "column_map": '{"b": "z"}'},
        70: {"column_map": '{"c": "d", "d": "e"}'},
        79: {"dest_table": "t60"},
    }
    timestamp = datetime(2025, 3, 1)
    common_fields = {
        "requested_at": timestamp,
        "source_connection_id": 1,
        "dest_connection_id": 1,
    }
    rows_by_table = {
        "sync_requests": [
            {
                **common_fields,
                "job_id": n,
                "sync_id": n,
                "source_stream": f"t{n}",
                "dest_table": f"t{n + 1}",
                **overrides.get(n, {}),
            }
            for n in range(80)
        ],
        "sync_runs": [
            {"job_id": n, "sync_id": n, "started_at": timestamp} for n in (0, 65)
        ],
        "db_columns": [
            {
                "connection_id": 1,
                "table_schema": "public",
                "table_name": table,
                "column_name": name,
            }
            for table in ("t0", "t62")
            for name in "abcd"
        ],
    }
    folder = tmp_path_factory.mktemp("chain")
    for name, rows in rows_by_table.items():
        awkward_tables.write_table(folder, name, rows)
    return InputTables(folder)


@pytest.mark.parametrize(
    "job", ["sync_run_order", "downstream_impact", "trace_column_copies"]
)
def test_job_matches_brute_force_on_long_sync_chain(spark, long_chain, job):
    assert_rows_equal(
        get_all_jobs()[job](spark, long_chain.folder),
        getattr(brute_force, job)(long_chain),
    )
