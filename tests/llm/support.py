"""Helpers for generating synthetic text and DataFrames whose columns collide with the operators' internal names."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tableferry.operators.frames import local_table

CLASHING_NAMES = "block content count digest doc id key kept line member origin rank row score tokens vector _metadata".split()


def data_dir(scale="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def read_stored_rows(table, *columns, scale="sf0.01"):
    """Read the given columns of a Parquet table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir(scale)}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def create_df_with_clashing_columns(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns to check that operators handle name collisions."""
    return (
        local_table(spark, rows, schema)
        .repartition(3)
        .withColumns(dict.fromkeys(CLASHING_NAMES, lit("x")))
    )


def words(count, seed, vocab_size=5000):
    """Generate a reproducible list of random synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_text(word_count, seed):
    return " ".join(words(word_count, seed))


def expected_components(ids, edges):
    """Map each ID to the smallest ID in its connected component."""
    parents = {node: node for node in ids}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in ids}


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
