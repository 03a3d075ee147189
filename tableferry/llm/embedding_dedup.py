"""Near-duplicate embedding detection using spherical-cap filters and exact cosine similarity verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    inline,
    lit,
    reverse,
    size,
    struct,
    when,
    xxhash64,
)

from tableferry.llm.arrays import expand_group_indices, to_list_array
from tableferry.llm.batches import map_batches
from tableferry.llm.components import connected_components, union_components
from tableferry.llm.neighbourhoods import (
    deduplicate_links,
    link_counts,
    map_tiles,
    build_neighbourhoods,
    group_tiles_by_member,
    assign_cross_class_tiles,
)
from tableferry.llm.product_code import SphericalCapFilters
from tableferry.llm.tables import persist_result, workspace
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.storage import ScratchSpace

_DECODE_BATCH_ROWS = 4096
_ROUNDING_MARGIN = 1e-12


def dedup_embeddings(
    embeddings_df: DataFrame,
    threshold: float = 0.95,
    *,
    miss_rate: float = 1e-4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine in double precision is at least ``threshold``, and keep one of each component.

    Takes ``vec_id`` and ``embedding``, and gives ``vec_id``, ``n_links``, ``component_id`` (the smallest id
    that links reach) and ``kept``. No link is false. A pair right at the threshold is missed with a
    probability of about ``miss_rate``, and a closer one far less often. Equal vectors are searched once,
    and a tight cluster's links are counted without comparing its members. All others are counted inside
    tiles of ``block_rows`` squared. No link is ever written out.

    Vectors that are null, empty or zero, or hold a null or non-finite component, link with nothing, and
    vectors of different lengths don't link. Rows without an id are left out. Rows that share an id are
    one vector, the greatest usable one. No rows give no rows.
    """
    input_df = embeddings_df.filter("vec_id is not null").select(
        col("vec_id").cast("bigint"), _valid_vector_or_null().alias("vector")
    )
    with workspace(embeddings_df.sparkSession, "embeddings") as scratch:
        input_df = scratch.materialize(
            input_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )
        valid_df = input_df.filter("vector is not null").withColumn("digest", _digest())
        vectors_df = valid_df.groupBy("digest").agg(
            first("vector").alias("vector"),
            F.min("vec_id").alias("member"),
            count("*").alias("copies"),
        )
        vectors_df = scratch.materialize(vectors_df)
        n_vectors, dimensions = vectors_df.select(
            count("*"), F.max(size("vector"))
        ).first()
        filters = SphericalCapFilters.design(
            dimensions or 0, n_vectors, threshold, miss_rate, seed
        )
        links_df = scratch.materialize(
            _find_similarity_links(vectors_df, filters, threshold, block_rows, scratch)
        )
        components_df = connected_components(links_df.select("member", "root"), scratch)
        degrees_df = links_df.groupBy("member").agg(F.sum("n_links").alias("n_others"))
        labelled_df = vectors_df.join(degrees_df, "member", "left").join(
            components_df, "member", "left"
        )
        valid_result_df = valid_df.join(labelled_df, "digest").select(
            "vec_id",
            (col("copies") - 1 + coalesce("n_others", lit(0))).alias("n_links"),
            coalesce("component", "member").alias("component_id"),
        )
        result_df = valid_result_df.union(
            input_df.filter("vector is null").select("vec_id", lit(0), "vec_id")
        )
        return persist_result(
            result_df.withColumn("kept", col("vec_id") == col("component_id")),
            "embedding-classes",
        )


def _valid_vector_or_null() -> Column:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _digest() -> Column:
    """Return a 128-bit hash of the vector, which is much cheaper to compare than its elements."""
    return struct(xxhash64("vector"), xxhash64(lit(1), reverse("vector")))


def _find_similarity_links(
    vectors_df: DataFrame,
    filters: SphericalCapFilters,
    threshold: float,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return rows with a ``member``, a partial ``n_links`` count, and the ``root`` those links connect it to."""
    compute_keys = partial(_compute_filter_keys, filters=filters)
    filter_keys_df = map_batches(
        vectors_df.select("member", "vector"),
        compute_keys,
        "member bigint, keys array<bigint>",
    )
    postings_df = scratch.materialize(filter_keys_df).select(
        "member", explode("keys").alias("key")
    )
    members_df = scratch.materialize(build_neighbourhoods(postings_df, scratch))
    clusters_df = scratch.materialize(
        _cluster_by_leader(members_df, vectors_df, threshold)
    )
    cluster_sizes_df = prepare_for_skew_join(
        clusters_df.groupBy("class").agg(F.sum("copies").alias("total"))
    )
    intra_cluster_links_df = clusters_df.join(cluster_sizes_df, "class").select(
        "member", col("total") - col("copies"), "class"
    )

    clustered_members_df = scratch.materialize(
        members_df.join(clusters_df, "member").withColumn("weight", lit(1))
    )
    member_tiles_df = group_tiles_by_member(
        assign_cross_class_tiles(clustered_members_df, block_rows)
    )
    candidates_df = (
        vectors_df.select("member", "vector")
        .join(clusters_df, "member")
        .join(member_tiles_df, "member")
    )
    candidates_df = candidates_df.select(
        "member", "vector", "copies", "class", "leaders", inline("tiles")
    )
    verify = partial(_verify_candidates, threshold=threshold)
    return map_tiles(
        candidates_df, verify, "member bigint, n_links bigint, root bigint"
    ).union(intra_cluster_links_df)


def _cluster_by_leader(
    members_df: DataFrame, vectors_df: DataFrame, threshold: float
) -> DataFrame:
    """Set each member's ``class`` to its lowest-ID leader if within half the threshold angle, or else to its own ID.

    By the triangle inequality, all members of a cluster are linked to each other.
    """
    first_leaders_df = (
        members_df.groupBy("member")
        .agg(F.min("leader").alias("leader"))
        .join(vectors_df.drop("digest"), "member")
    )
    centres_df = vectors_df.select(
        col("member").alias("leader"), col("vector").alias("centre")
    )
    assign_clusters = partial(
        _assign_leader_clusters, min_cosine=sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    )
    return map_batches(
        first_leaders_df.join(centres_df, "leader"),
        assign_clusters,
        "member bigint, copies bigint, class bigint",
    )


def _assign_leader_clusters(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[list]:
    for batch in batches:
        unit_vectors, dimensions = _normalize_vectors(
            pa.concat_arrays([batch["vector"], batch["centre"]])
        )
        is_near_leader = (
            np.multiply(*np.split(unit_vectors, 2)).sum(axis=1) >= min_cosine
        ) & np.equal(*np.split(dimensions, 2))
        yield [
            batch["member"],
            batch["copies"],
            np.where(is_near_leader, batch["leader"], batch["member"]),
        ]


def _normalize_vectors(
    vectors: pa.ListArray, min_width: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix of L2-normalized row vectors, and each vector's original dimension."""
    dimensions = np.diff(vectors.offsets)
    matrix = np.zeros((len(vectors), max(min_width, dimensions.max())))
    matrix[expand_group_indices(dimensions)] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


def _compute_filter_keys(
    batches: Iterator[pa.RecordBatch], filters: SphericalCapFilters
) -> Iterator[list]:
    for batch in batches:
        for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
            chunk = batch.slice(start, _DECODE_BATCH_ROWS)
            row_indices, keys = filters.decode(
                _normalize_vectors(chunk["vector"], filters.dimensions)[0]
            )
            order = np.argsort(row_indices, kind="stable")
            yield [
                chunk["member"],
                to_list_array(
                    keys[order],
                    np.searchsorted(row_indices[order], np.arange(chunk.num_rows + 1)),
                ),
            ]


def _verify_candidates(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> list:
    (unit_vectors, dimensions), cluster_ids = (
        _normalize_vectors(rows["vector"]),
        rows["class"].to_numpy(),
    )
    is_candidate = (dimensions[left, None] == dimensions[right]) & (
        cluster_ids[left, None] != cluster_ids[right]
    )
    is_linked = deduplicate_links(
        rows,
        left,
        right,
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= threshold),
    )
    members = rows["member"].to_numpy()
    roots = np.arange(rows.num_rows)
    for row in np.flatnonzero(is_linked.any(axis=1)):
        union_components(roots, np.append(right[is_linked[row]], left[row]))
    n_links = link_counts(rows, left, right, is_linked)
    linked_indices = np.flatnonzero(n_links)
    return [
        members[linked_indices],
        n_links[linked_indices],
        members[roots[linked_indices]],
    ]
