from functools import reduce

import numpy as np

from tableferry.llm import jobs
from tableferry.llm.embedding_dedup import dedup_embeddings
from tableferry.llm.product_code import SphericalCapFilters
from tests.llm.support import (
    create_df_with_clashing_columns,
    expected_components,
    data_dir,
    sort_rows,
    read_stored_rows,
)

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_with_similarity(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - vectors * (vectors * noise).sum(1, keepdims=True)
    )


def brute_force_dedup(rows):
    ids, vectors = zip(*rows)
    unit_vectors = l2_normalize(np.array(vectors))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    roots = expected_components(
        ids, ((ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency)))
    )
    return sort_rows(
        (vec_id, int(links.sum()), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, links in zip(ids, adjacency)
    )


def test_list_decoding_matches_brute_force_filter_counts():
    filters = SphericalCapFilters.design(66, 1000, 0.95, 0.1, seed=1)
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(30, 66)))
    codes = list(map(filters.words, filters.seeds))
    expected = [
        sum(
            (reduce(np.add.outer, vector @ code) >= filters.height).sum()
            for code in codes
        )
        for vector in vectors
    ]
    assert np.bincount(filters.decode(vectors)[0], minlength=30).tolist() == expected


def test_recall_at_threshold_holds_across_filter_sizes():
    rng = np.random.default_rng(3)
    for n_vectors in (10**3, 10**8, 10**10):
        filters = SphericalCapFilters.design(64, n_vectors, 0.95, 1e-4, seed=4)
        vectors = l2_normalize(rng.normal(size=(1000, filters.dimensions)))
        collisions = set(zip(*filters.decode(vectors))) & set(
            zip(*filters.decode(make_vectors_with_similarity(vectors, 0.95, rng)))
        )
        assert len({row for row, _ in collisions}) >= 998


def test_dedup_handles_clusters_chains_duplicates_and_borderline_pairs(spark):
    rng = np.random.default_rng(5)
    base_vectors = l2_normalize(rng.normal(size=(200, 24)))
    cluster = make_vectors_with_similarity(
        np.repeat(base_vectors[:1], 150, axis=0), 0.975, rng
    )
    cluster = np.vstack(
        [
            cluster,
            *(
                make_vectors_with_similarity(
                    np.repeat(base_vectors[i : i + 1], 90, axis=0), 0.995, rng
                )
                for i in (0, 2)
            ),
        ]
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(make_vectors_with_similarity(chain[-1], 0.96, rng))
    borderline = [
        make_vectors_with_similarity(base_vectors[10:40], 0.950001, rng),
        make_vectors_with_similarity(base_vectors[40:70], 0.949999, rng),
    ]
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, cluster[:20], 3 * cluster[:5], *chain, *borderline]
        )
    )
    rows = list(enumerate(vectors.tolist(), start=-100))
    result_df = dedup_embeddings(
        create_df_with_clashing_columns(spark, rows, VECTORS_SCHEMA), block_rows=32
    )
    assert sort_rows(result_df.collect()) == brute_force_dedup(rows)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [1e-300, 1e-300]),
    ]
    rows += [(22, [1.0, 1.0, 0.0]), (None, [1.0, 1.0])]
    expected = [
        *((vec_id, 0, vec_id, True) for vec_id in [*range(12), 22]),
        (20, 1, 20, True),
        (21, 1, 20, False),
    ]
    assert sort_rows(
        dedup_embeddings(
            create_df_with_clashing_columns(spark, rows, VECTORS_SCHEMA)
        ).collect()
    ) == sort_rows(expected)
    assert dedup_embeddings(
        create_df_with_clashing_columns(spark, [], VECTORS_SCHEMA)
    ).isEmpty()


def test_job_matches_brute_force(spark):
    expected = brute_force_dedup(
        read_stored_rows("embeddings", "vec_id", "embedding", scale="sf0.1")
    )
    assert (
        sort_rows(jobs.embedding_dedup(spark, data_dir("sf0.1")).collect()) == expected
    )
