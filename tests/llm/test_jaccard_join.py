import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations, pairwise
from math import ceil

import numpy as np
import pytest

from tableferry.llm import jobs
from tableferry.llm.components import connected_components
from tableferry.llm.jaccard_join import (
    ShingleMatchConfig,
    drop_near_duplicates,
    find_jaccard_components,
)
from tableferry.llm.set_trie import SetTrie
from tableferry.llm.shingles import blocking_keys
from tableferry.operators.frames import local_table
from tableferry.storage import ScratchSpace
from tests.llm.support import (
    create_df_with_clashing_columns,
    expected_components,
    data_dir,
    sort_rows,
    generate_text,
    read_stored_rows,
    words,
)


def brute_force_jaccard(docs, count_links=False):
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 0
        < 4 * len(shingle_sets[a])
        <= 5 * len(shingle_sets[b])
        <= 7 * len(shingle_sets[a])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = expected_components(shingle_sets, edges)
    degrees = Counter(chain(*edges))
    rows = (
        (doc_id, len(shingles), roots[doc_id], degrees[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )
    return sort_rows(row if count_links else row[:-1] for row in rows)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_trie_join_matches_brute_force(threshold):
    rng = random.Random(1)
    base_sets = [set(rng.sample(range(400), size)) for size in (1, 4, 5, 10, 64, 200)]
    sets = [
        base ^ set(rng.sample(range(400), rng.randrange(len(base) // 4 + 2)))
        for base in base_sets * 15
    ]
    trie = SetTrie([np.array(sorted(elements)) for elements in sets])
    actual = {
        (a, b)
        for a, matches in trie.join(np.arange(60), np.arange(30, 90), threshold)
        for b in matches
    }
    pairs = ((a, b) for a in range(60) for b in range(30, 90) if a != b)
    assert actual == {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(7, 10), Fraction(4, 5), Fraction(19, 20)]
)
def test_sets_at_threshold_share_blocking_key_across_sizes(threshold):
    rng = np.random.default_rng(1)
    for union_size in [*range(1, 330), 1000, 1100, 1280]:
        shingles = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_shared = ceil(threshold * union_size)
        # Make the shared shingles frequent so that blocking keys are built from the unshared ones first.
        counts = np.ones(2**16, np.uint32)
        counts[shingles[:n_shared] % 2**16] = 1000
        for n_left_only in (0, (union_size - n_shared) // 2):
            sets = shingles[: n_shared + n_left_only], np.delete(
                shingles, slice(n_shared, n_shared + n_left_only)
            )
            assert len(
                np.intersect1d(
                    *(
                        blocking_keys(np.sort(shingle_set), counts, threshold)
                        for shingle_set in sets
                    )
                )
            )


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(200)), *pairwise(rng.sample(range(200, 400), 200)), (7, 7)]
    edges += [(599, leaf) for leaf in range(400, 599)] + [
        rng.sample(range(600, 900), 2) for _ in range(200)
    ]
    with ScratchSpace(spark, "test") as scratch:
        actual = connected_components(
            local_table(spark, edges, "a bigint, b bigint"), scratch
        ).collect()
    assert sort_rows(actual) == sort_rows(
        pair
        for pair in expected_components(range(900), edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize("block_shingles", [2**18, 2000])
def test_clusters_near_threshold_match_brute_force_across_block_sizes(
    spark, block_shingles
):
    rng = random.Random(3)
    texts = []
    for seed, cluster_size in [(1, 120), (2, 30), (3, 2)]:
        for _ in range(cluster_size):
            tokens = words(100, seed)
            for pos in rng.sample(range(0, 100, 10), rng.randint(1, 4)):
                tokens[pos] = "changed"
            texts.append(" ".join(tokens))
    texts += [
        " ".join(words(400, 4)[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += [None, "", "", "alone", "twice", "twice", "TWICE"]
    docs = list(enumerate(rng.sample(texts, len(texts))))
    result_df = find_jaccard_components(
        create_df_with_clashing_columns(spark, docs),
        ShingleMatchConfig(block_shingles=block_shingles),
        count_links=True,
    )
    assert sort_rows(result_df.drop("n_rows").collect()) == brute_force_jaccard(
        docs, count_links=True
    )


def test_edge_case_documents(spark):
    long_text = generate_text(300_000, 1)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one\t TWO ",
        "one two three",
        "Ä b",
        "ä b",
        "a " * 50,
        "a " * 5,
    ]
    texts += [
        generate_text(8, 2),
        generate_text(9, 2),
        generate_text(7, 3),
        generate_text(8, 3),
        long_text,
        f"new {long_text[:-1000]}",
        generate_text(100, 1),
    ]
    docs = [*enumerate(texts), (3, texts[3]), (4, texts[4])]
    docs_df = create_df_with_clashing_columns(spark, [*docs, (None, "one two")])
    expected = brute_force_jaccard(docs)
    assert (
        sort_rows(find_jaccard_components(docs_df).drop("n_rows").collect()) == expected
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sort_rows(deduped_df.select("doc_id").collect()) == sort_rows(
        [(None,), *{(root,) for *_, root in expected}]
    )


def test_empty_input_has_no_links(spark):
    assert (
        find_jaccard_components(
            create_df_with_clashing_columns(spark, []), count_links=True
        )
        .select("n_links")
        .isEmpty()
    )


def test_job_matches_brute_force(spark):
    expected = brute_force_jaccard(read_stored_rows("documents", "doc_id", "text"))
    assert sort_rows(jobs.jaccard_join(spark, data_dir()).collect()) == expected
