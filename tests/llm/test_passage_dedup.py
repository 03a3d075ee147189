import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tableferry.llm import jobs
from tableferry.llm.passage_dedup import remove_repeated_passages
from tableferry.llm.suffix_array import lcp_array, suffix_array
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    sort_rows,
    generate_text,
    read_stored_rows,
)


def brute_force_passage_dedup(docs, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    window_counts = Counter(
        data[start : start + window_size]
        for _, data in encoded_docs
        for start in range(len(data) - window_size + 1)
    )
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if window_counts[data[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        yield doc_id, len(data), sum(duplicate_mask), spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, docs, window_size, **options):
    rows = remove_repeated_passages(
        create_df_with_clashing_columns(spark, docs), window_size, **options
    ).collect()
    actual = [
        (*row[:3], list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(brute_force_passage_dedup(docs, window_size))


@pytest.mark.parametrize("alphabet", [1, 2, 3, 30, 257])
def test_suffix_and_lcp_arrays_match_brute_force(alphabet):
    rng = random.Random(alphabet)
    for _ in range(100):
        runs = [
            [rng.randint(1, alphabet)] * rng.choice([1, 1, 1, 2, 15])
            for _ in range(rng.randrange(40))
        ]
        symbols = (
            sum(runs, []) * rng.randint(1, 3)
            + sum(sorted(runs, reverse=True), [])
            + [0]
        )
        expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
        text = np.array(symbols, np.uint16)
        suffixes = suffix_array(text)
        assert suffixes.tolist() == expected
        expected_lcp = [
            len(os.path.commonprefix([symbols[a:], symbols[b:]]))
            for a, b in pairwise(expected)
        ]
        assert lcp_array(text, suffixes).tolist() == [0, *expected_lcp]


def test_edge_case_documents(spark):
    passage = generate_text(200, 1)
    other_passage = generate_text(200, 2)
    long_text = generate_text(50_000, 3)
    docs = [
        (1, None),
        (2, ""),
        (3, f"a{passage[:400]}b"),
        (4, f"c{passage[:400]}d"),
        (5, f"e{other_passage[:399]}f"),
        (6, f"g{other_passage[:399]}h"),
        (7, "z" * 400),
        (8, "y" * 401),
        (9, "aé" * 30_000),
        (10, f"é{passage[500:1000]}é and then ©{passage[500:1000]}è"),
        (11, long_text),
        (
            12,
            long_text[100_000:170_000] + "#" + long_text[:1000] + long_text[5000:6000],
        ),
        (13, other_passage[500:750]),
        (14, other_passage[750:1000]),
        (15, other_passage[500:1000]),
        (16, generate_text(100, 4)),
        (16, generate_text(100, 4)),
        (16, generate_text(100, 5)),
        (None, long_text[-500:]),
    ]
    assert_matches_brute_force(spark, docs, 400)
    assert_matches_brute_force(spark, [], 400)


@pytest.mark.parametrize(("size", "max_excerpts"), [(1, 2048), (12, 2048), (40, 2)])
def test_repetitive_texts_and_skewed_anchors(spark, size, max_excerpts):
    rng = random.Random(size)
    parts = ["".join(rng.choices("ab", k=rng.choice([1, 5, 30]))) for _ in range(20)]
    docs = [
        (doc_id, "".join(rng.choices(parts, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    assert_matches_brute_force(
        spark, [*docs, (300, "aXb")], size, max_excerpts=max_excerpts
    )


def test_job_matches_brute_force(spark):
    deduped_rows = brute_force_passage_dedup(
        read_stored_rows("documents", "doc_id", "text", scale="sf0.001"), 400
    )
    expected = [
        (*counts, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *counts, spans, retained_bytes in deduped_rows
    ]
    assert sort_rows(
        jobs.passage_dedup(spark, data_dir("sf0.001")).collect()
    ) == sort_rows(expected)
