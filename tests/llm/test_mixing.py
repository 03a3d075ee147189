import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tableferry.llm import jobs
from tableferry.llm.mixing import MixTarget, mix_sources, solve_exponent, word_count
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    sort_rows,
    generate_text,
    read_stored_rows,
)

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, size int"
SIZES = np.array([1e3, 1e5, 1e8])
COUNTS = np.array([3.0, 2.0, 1.0])


def weights(exponent):
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def make_corpus():
    rng = random.Random(1)
    sources = ["web"] * 3000 + ["books"] * 400 + [None] * 100
    return [
        (doc_id, source, rng.randint(1, 50)) for doc_id, source in enumerate(sources)
    ]


def test_exponent_meets_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, COUNTS, MixTarget(entropy=0.6, max_epochs=1e9))
    )
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.6 * np.log(6)
    )
    assert solve_exponent(SIZES, COUNTS, MixTarget(entropy=0)) == 1
    assert solve_exponent(SIZES, COUNTS, MixTarget(max_epochs=1e9)) == pytest.approx(
        0, abs=1e-6
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    source_weights = weights(
        solve_exponent(SIZES, COUNTS, MixTarget(budget=2, entropy=0.9, max_epochs=5))
    )
    assert (2 * source_weights / weights(1)).max() == pytest.approx(5)
    with pytest.raises(ValueError, match="at most max_epochs"):
        MixTarget(budget=2, max_epochs=1)


def test_sampling_fills_quotas_evenly_regardless_of_partitioning(spark):
    docs = make_corpus()
    target = MixTarget(budget=0.8, max_epochs=3.5)
    docs_df = create_df_with_clashing_columns(spark, docs, SIZED_DOCS_SCHEMA)
    mixture = mix_sources(docs_df, col("size"), target)
    samples = mixture.draws.collect()
    sources = mixture.sources.collect()
    assert sum(source.quota for source in sources) == pytest.approx(
        0.8 * sum(size for *_, size in docs), abs=2
    )
    sample_counts = Counter(sample.doc.doc_id for sample in samples)
    for source in sources:
        source_samples = [
            sample for sample in samples if sample.doc.source == source.source
        ]
        expected_weight = source.n_tokens**mixture.exponent / sum(
            other.n_tokens**mixture.exponent for other in sources
        )
        assert source.weight == pytest.approx(expected_weight)
        assert (
            source.quota - 50
            < sum(sample.doc.size for sample in source_samples)
            <= source.quota
        )
        full_epochs = source.quota // source.n_tokens
        assert {
            sample_counts[doc_id] for doc_id, name, _ in docs if name == source.source
        } == {full_epochs, full_epochs + 1}
        assert sum(
            sample.doc.size for sample in source_samples if sample.progress < 0.5
        ) == pytest.approx(source.quota / 2, rel=0.12)
    assert max(sample_counts.values()) == 4
    assert sort_rows(
        mix_sources(docs_df.repartition(7), col("size"), target).draws.collect()
    ) == sort_rows(samples)


def test_edge_case_documents(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", generate_text(200_000, 1)),
        (4, None, "x y"),
        (4, None, "x y"),
    ]
    rows += [(None, "b", "x"), (None, "b", "y z")]
    schema = "doc_id bigint, source string, text string"
    docs_df = create_df_with_clashing_columns(
        spark, [*rows, (5, "wordless", " ")], schema
    )
    sampled_df = mix_sources(
        docs_df, word_count("text"), MixTarget(budget=2, entropy=0)
    ).draws.select("doc.*")
    assert sampled_df.dtypes == docs_df.dtypes
    assert sort_rows(row[:3] for row in sampled_df.collect()) == sort_rows(rows * 2)
    empty_mixture = mix_sources(
        create_df_with_clashing_columns(spark, [], schema), word_count("text")
    )
    assert empty_mixture.exponent == 1 and empty_mixture.draws.isEmpty()


def test_job_counts_all_tokens_and_stays_within_budget(spark):
    token_counts = {
        doc_id: len(text.encode().split())
        for doc_id, text in read_stored_rows("documents", "doc_id", "text")
    }
    samples = jobs.source_mixing(spark, data_dir()).collect()
    assert all(sample.n_tokens == token_counts[sample.doc_id] for sample in samples)
    assert (
        0.9 * sum(token_counts.values())
        < sum(sample.n_tokens for sample in samples)
        <= sum(token_counts.values())
    )
