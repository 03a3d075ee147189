"""64-bit word shingle hashes, their document frequencies, and blocking keys for similarity joins."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    distinct,
    find_words,
    hash_slices,
    mix64,
)
from tableferry.llm.batches import map_batches, iter_text_blocks

_SLICES = 256
# Number of hash buckets per shingle by which the largest set in a size class may differ from a match.
_PARTS_PER_DIFFERENCE = 1.6
# Below this size class or threshold, empty buckets would often have to be used as blocking keys.
_MIN_CLASS_FOR_PARTS = 6
_MIN_THRESHOLD_FOR_PARTS = 0.7


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    A text shorter than ``n_words`` produces one shingle, and a text with no words produces none.
    """
    words = find_words(pc.ascii_lower(texts))
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that a short one still fills a single shingle.
    padding = np.arange(len(texts)) * (n_words - 1)
    word_hashes = np.zeros(
        len(words.starts) + (len(texts) + 1) * (n_words - 1), np.uint64
    )
    positions = np.arange(len(words.starts)) + np.repeat(padding, word_counts)
    word_hashes[positions] = hash_slices(words.data, words.starts, words.lengths)
    hashes = np.zeros(len(word_hashes) - n_words + 1, np.uint64)
    for offset in range(n_words):
        hashes *= GOLDEN_GAMMA
        hashes += word_hashes[offset : offset + len(hashes)]
    hashes, starts = mix64(hashes), words.bounds[:-1] + padding
    ends = starts + np.maximum(word_counts - n_words + 1, word_counts > 0)
    return [
        distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def count_shingles(docs: DataFrame, n_words: int, counter_bits: int) -> np.ndarray:
    """Estimate each shingle's document frequency using ``2 ** counter_bits`` hash-indexed counters.

    Collisions inflate the counts, which only makes the frequency ordering less selective. Any ordering
    produces the same pairs, as long as all documents use the same one.
    """
    schema = "slice int, counts binary"
    partial_counts = map_batches(
        docs.select("text"),
        partial(_count_partition_shingles, n_words=n_words, bits=counter_bits),
        schema,
    )
    totals = np.zeros((_SLICES, 2**counter_bits // _SLICES), np.uint32)
    for row in map_batches(
        partial_counts.repartition("slice"), _merge_counts, schema
    ).collect():
        totals[row.slice] = np.frombuffer(row.counts, np.uint32)
    return totals.ravel()


def blocking_keys(
    shingles: np.ndarray, counts: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return blocking keys for a sorted shingle set. Any two sets that meet the threshold share at least one key.

    Single shingles are not selective keys, because unrelated documents share more of them as the corpus
    grows. Instead, the hash range is split into buckets, and each key covers all of a set's shingles in one
    bucket. Sets that differ by ``d`` shingles differ in at most ``d`` buckets, so under a global ordering their
    first ``d + 1`` keys overlap. The bucket count depends on the smaller set's size class (its size's bit length).
    """
    size = len(shingles)
    frequencies = counts[_counter_indices(shingles, len(counts))]
    numerator, denominator = threshold.as_integer_ratio()
    keys = []
    for size_class in range(
        (-(-size * numerator // denominator)).bit_length(), size.bit_length() + 1
    ):
        if (
            size_class < _MIN_CLASS_FOR_PARTS
            or numerator < _MIN_THRESHOLD_FOR_PARTS * denominator
        ):
            keys = [
                shingles[
                    np.argsort(frequencies, kind="stable")[
                        : size * (denominator - numerator) // denominator + 1
                    ]
                ]
            ]
            continue
        max_match_size = (
            size * denominator // numerator
            if size_class == size.bit_length()
            else 2**size_class - 1
        )
        max_differences = (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        n_buckets = (
            ceil(
                _PARTS_PER_DIFFERENCE
                * 2**size_class
                * (denominator - numerator)
                / numerator
            )
            + 1
        )
        keys.append(
            _parts_by_rarity(shingles, frequencies, n_buckets)[: max_differences + 1]
        )
    return np.concatenate(keys)


def _parts_by_rarity(
    shingles: np.ndarray, frequencies: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return one hash per bucket, ordered by the frequency of the bucket's rarest shingle.

    Single-shingle buckets are penalized so that they sort after larger buckets of similar frequency.
    """
    buckets = ((shingles >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
    starts = np.flatnonzero(differs_from_previous(buckets))
    keys = (
        np.arange(n_buckets, dtype=np.uint64) + np.uint64(n_buckets << 32)
    ) * GOLDEN_GAMMA
    scores = np.full(n_buckets, np.inf)
    keys[buckets[starts]] += np.add.reduceat(shingles, starts)
    scores[buckets[starts]] = np.sqrt(np.minimum.reduceat(frequencies, starts))
    return keys[
        np.argsort(
            scores + 3 * (np.bincount(buckets, minlength=n_buckets) == 1), kind="stable"
        )
    ]


def _counter_indices(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return shingles.view(np.int64) & (n_counters - 1)


def _count_partition_shingles(
    batches: Iterator[pa.RecordBatch], n_words: int, bits: int
) -> Iterator[list]:
    counts = np.zeros(2**bits, np.uint32)
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            shingles = np.concatenate(shingle_sets(batch["text"][block], n_words))
            np.add.at(counts, _counter_indices(shingles, len(counts)), np.uint32(1))
    for slice_id, slice_counts in enumerate(np.split(counts, _SLICES)):
        if slice_counts.any():
            yield [[slice_id], [slice_counts.tobytes()]]


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for slice_id, slice_counts in zip(batch["slice"].to_pylist(), batch["counts"]):
            totals[slice_id] = totals.get(slice_id, np.int64(0)) + np.frombuffer(
                slice_counts.as_buffer(), np.uint32
            )
    for slice_id, total in totals.items():
        yield [[slice_id], [np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()]]
