"""Toxicity scoring with a factorization machine over hashed terms.

A term is a lowercased word or a short byte prefix of one, so inflected forms share features. A term's
count is the number of distinct words that produce it, capped at a small limit, so an insult is neither
diluted by a long text nor inflated by repetition. Each term has a weight and a latent factor vector,
which lets the model detect pairs of terms that are harmless alone but toxic together.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from tableferry.llm.arrays import (
    expand_group_indices,
    find_words,
    hash_slices,
    to_list_array,
)
from tableferry.llm.batches import make_text_udf
from tableferry.llm.factorization import FactorizationMachine
from tableferry.llm.tables import text_or_empty, workspace

TOXICITY_THRESHOLD = 0.7

_STEM_BYTES = (4, 5, 6, 7, 8)
_MAX_COUNT = 4
_WORD_BYTES = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pN\pM]"
# G-test critical value for p = 1e-5, assuming independent counts that are unrelated to the label.
_MIN_G_STATISTIC = 19.5
_PREFILTER_MASK = 2**20 - 1


@dataclass(frozen=True)
class ToxicityModel:
    """The selected term hashes, in ascending order, and the factorization machine that uses them as features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored as having no terms."""

        def score_batch(texts: pa.Array) -> pa.Array:
            row_indices, features = _lookup_terms(self.terms, *_hash_terms(texts))
            return pa.array(self.machine.predict(row_indices, features, len(texts)))

        return make_text_udf(lambda: score_batch, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 30_000,
    max_terms: int = 8192,
    rank: int = 4,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on at most ``max_examples`` labeled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Spark hashes the examples and selects up to ``max_terms``
    terms associated with the label; examples are collected to the driver only as indices of those terms.
    ``rank`` is the number of latent factors per term, and 0 gives a purely additive model.

    Null labels, labels with no matching document and documents with a null id are ignored. An id with
    multiple labels is toxic if any of them is, and an id with multiple rows produces one example. Examples
    are deduplicated by terms and label. If no term is significant, every text is scored with the smoothed
    fraction of toxic examples, which is 0.5 if there are no examples.
    """
    valid_labels = labels.filter("doc_id is not null and toxic is not null")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id", lit(seed)), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    texts = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with workspace(docs.sparkSession, "toxicity") as scratch:
        hashed = texts.select(
            "toxic",
            make_text_udf(lambda: _term_lists, "array<int>")("text").alias("terms"),
        )
        examples = scratch.materialize(hashed.distinct())
        terms = _select_informative_terms(examples, max_terms)
        features = arrow_udf(_feature_lists(terms), "array<int>")("terms").alias(
            "features"
        )
        training_set = examples.select(
            xxhash64("terms", "toxic").alias("order"), "toxic", features
        ).toArrow()
    training_set = training_set.sort_by("order")
    feature_lists = training_set["features"].combine_chunks()
    targets = training_set["toxic"].to_numpy().astype(float)
    sparse_features = feature_lists.values.to_numpy(), feature_lists.offsets.to_numpy()
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(*sparse_features, targets, len(terms), rank, seed),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold. Rows are scored independently and keep all their columns."""
    return docs.filter(model.score(text_or_empty()) < threshold)


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most strongly associated with the label, using the G-test."""
    n_total, n_toxic = (
        lit(_MAX_COUNT * n_rows)
        for n_rows in examples.select(F.count("*"), count_if("toxic")).first()
    )
    occurrences = examples.select("toxic", explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        F.count("*").alias("all"), count_if("toxic").alias("toxic")
    )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    split_log_likelihood = log_likelihood(col("toxic"), col("all"))
    split_log_likelihood += log_likelihood(n_toxic - col("toxic"), n_total - col("all"))
    term_scores = counts.select(
        "term",
        (2 * (split_log_likelihood - log_likelihood(n_toxic, n_total))).alias(
            "evidence"
        ),
    )
    top_terms = (
        term_scores.filter(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "term")
        .limit(max_terms)
    )
    return np.array(sorted(row.term for row in top_terms.collect()), np.int64)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and 31-bit term hashes, with one pair per term of each distinct word in a text."""
    words = find_words(
        pc.utf8_lower(pc.replace_substring_regex(texts, _OTHER_PUNCTUATION, " ")),
        _WORD_BYTES,
    )
    word_rows = expand_group_indices(np.diff(words.bounds))[0]
    word_hashes = hash_slices(words.data, words.starts, words.lengths)
    _, word_indices = np.unique(
        word_hashes + word_rows.view(np.uint64), return_index=True
    )
    row_indices = [word_rows[word_indices]]
    hashes = [word_hashes[word_indices]]
    for stem_length in _STEM_BYTES:
        word_indices = word_indices[words.lengths[word_indices] >= stem_length]
        row_indices.append(word_rows[word_indices])
        hashes.append(
            ~hash_slices(
                words.data,
                words.starts[word_indices],
                np.full(len(word_indices), stem_length),
            )
        )
    return np.concatenate(row_indices), (np.concatenate(hashes) >> 33).view(np.int64)


def _cap_term_counts(
    row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the (row index, hash) pairs and keep at most ``_MAX_COUNT`` occurrences of each."""
    pairs = np.sort(row_indices << 32 | hashes)
    pairs = np.delete(pairs, np.flatnonzero(pairs[_MAX_COUNT:] == pairs[:-_MAX_COUNT]))
    return pairs >> 32, pairs.astype(np.int32)


def _lookup_terms(
    terms: np.ndarray, row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and term indices of the hashes found in ``terms``, with counts capped."""
    prefilter = np.zeros(_PREFILTER_MASK + 1, bool)
    prefilter[terms & _PREFILTER_MASK] = True
    candidates = np.flatnonzero(prefilter[hashes & _PREFILTER_MASK])
    row_indices, hashes = _cap_term_counts(row_indices[candidates], hashes[candidates])
    term_indices = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    is_match = terms[term_indices] == hashes
    return row_indices[is_match], term_indices[is_match]


def _to_list_array(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> pa.Array:
    return to_list_array(
        values.astype(np.int32), np.searchsorted(row_indices, np.arange(n_rows + 1))
    )


def _term_lists(texts: pa.Array) -> pa.Array:
    return _to_list_array(*_cap_term_counts(*_hash_terms(texts)), len(texts))


def _feature_lists(terms: np.ndarray) -> Callable[[pa.Array], pa.Array]:
    def to_feature_lists(term_lists: pa.Array) -> pa.Array:
        row_indices = np.repeat(np.arange(len(term_lists)), np.diff(term_lists.offsets))
        return _to_list_array(
            *_lookup_terms(terms, row_indices, term_lists.flatten().to_numpy()),
            len(term_lists),
        )

    return to_feature_lists
