"""Exact substring deduplication: use suffix arrays to remove every long passage repeated in a corpus.

A single suffix array over the whole corpus is infeasible, so the work is sharded by content. A *window*
is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest hash among its
substrings of a shorter length. Identical windows have the same anchor. Consecutive windows with the same
anchor form an *excerpt*. All excerpts for an anchor go into one suffix array, where identical windows
are adjacent.

Hashes are only used to partition excerpts, so the result is exact. An anchor that occurs once can't be
part of a duplicate, which keeps most text out of the shuffle. Excerpts are deduplicated before sorting,
and skewed anchors with too many distinct excerpts are repartitioned using longer anchors, up to the full
window length if necessary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    pmod,
    xxhash64,
)

from tableferry.llm.arrays import (
    GOLDEN_GAMMA,
    differs_from_previous,
    expand_group_indices,
    flatten_text_bytes,
)
from tableferry.llm.batches import map_batches, map_groups, iter_text_blocks
from tableferry.llm.suffix_array import lcp_array, suffix_array
from tableferry.llm.tables import fingerprint, persist_result, text_or_empty, workspace
from tableferry.operators.frames import (
    prepare_for_skew_join,
    broadcast_if_small,
    with_computed,
)
from tableferry.storage import ScratchSpace

_SCAN_BYTES = 2**15
_SHARD_BYTES = 2**17
_SPANS_SCHEMA = "text_id binary, start int, end int"
_RESULT_SCHEMA = """
    doc_id bigint, n_bytes bigint, n_removed bigint, removed array<struct<start: int, end: int>>, kept binary
"""


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 400, max_excerpts: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once.

    Texts are compared as UTF-8 bytes. All occurrences are removed, including overlapping ones and repeats
    within a document. Matches never span document boundaries. ``max_excerpts`` bounds per-task memory and
    doesn't affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (maximal removed byte
    ranges, ``start`` inclusive and ``end`` exclusive) and ``kept``. ``kept`` is binary because a range may
    split a multibyte character. Null text is treated as empty. IDs are passed through, so they may be null
    or duplicated, and a duplicate row counts as another occurrence. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    df = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    df = with_computed(
        df, text_id=fingerprint(concat(text_or_empty("doc_id"), lit(" "), "text"))
    )
    texts = df.select("doc_id", "text_id", col("text").cast("binary").alias("data"))
    with workspace(docs.sparkSession, "passages") as scratch:
        spans = _find_repeated_spans(
            texts.drop("doc_id"), min_bytes, min_bytes * 3 // 4, max_excerpts, scratch
        )
        spans = persist_result(
            spans.groupBy("text_id").agg(
                collect_set(array("start", "end")).alias("spans")
            ),
            "passages",
        )
    return map_batches(
        texts.join(spans, "text_id", "left").drop("text_id"),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, slack: int, max_excerpts: int, scratch: ScratchSpace
) -> DataFrame:
    """Find the possibly overlapping spans of repeated windows. Anchors are ``slack`` bytes shorter than windows."""
    find_runs = partial(_find_anchor_runs, window=window, slack=slack)
    runs = map_batches(
        texts,
        find_runs,
        "text_id binary, anchor bigint, start int, end int, weight int",
    )
    runs = scratch.materialize(runs)
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
        .select("anchor")
    )
    candidate_runs = runs.join(
        prepare_for_skew_join(repeated_anchors), "anchor"
    ).groupBy("text_id")
    candidate_runs = scratch.materialize(
        candidate_runs.agg(collect_set(array("start", "end", "anchor")).alias("runs"))
    )
    candidate_texts = texts.join(
        broadcast_if_small(candidate_runs.select("text_id")), "text_id", "left_semi"
    ).join(candidate_runs, "text_id")
    raw_excerpts = map_batches(
        candidate_texts,
        _extract_excerpts,
        "owner binary, offset int, anchor bigint, data binary",
    )
    occurrences = scratch.materialize(
        raw_excerpts.withColumn("text_id", fingerprint(col("data")))
    )
    excerpts = occurrences.groupBy("text_id", "anchor", "data").agg(
        (count("*") > 1).alias("has_copies")
    )
    excerpt_spans = _search_excerpts(
        scratch.materialize(excerpts), window, slack, max_excerpts, scratch
    )
    occurrence_spans = occurrences.select("text_id", "owner", "offset").join(
        excerpt_spans, "text_id"
    )
    return occurrence_spans.selectExpr(
        "owner as text_id", "offset + start as start", "offset + end as end"
    )


def _search_excerpts(
    excerpts: DataFrame,
    window: int,
    slack: int,
    max_excerpts: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find the spans of repeated windows in deduplicated excerpts."""
    is_skewed = (col("count") > max_excerpts) & lit(slack > 0)
    skewed_anchors = broadcast_if_small(
        scratch.materialize(
            excerpts.groupBy("anchor").count().filter(is_skewed).select("anchor")
        )
    )
    n_shards = max(1, ceil(excerpts.count() * (window + slack / 2) / _SHARD_BYTES))
    sharded_excerpts = excerpts.join(skewed_anchors, "anchor", "left_anti").withColumn(
        "shard", pmod(xxhash64("anchor"), n_shards)
    )
    spans = map_groups(
        sharded_excerpts,
        ["shard"],
        partial(_search_shard, window=window),
        _SPANS_SCHEMA,
    )
    if skewed_anchors.isEmpty():
        return spans
    skewed_excerpts = excerpts.join(skewed_anchors, "anchor", "left_semi")
    duplicate_excerpt_spans = skewed_excerpts.filter("has_copies").select(
        "text_id", lit(0), length("data")
    )
    recursive_spans = _find_repeated_spans(
        skewed_excerpts.select("text_id", "data"),
        window,
        slack // 16,
        max_excerpts,
        scratch,
    )
    return spans.union(duplicate_excerpt_spans).union(recursive_spans)


def _find_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, slack: int
) -> Iterator[list]:
    """Yield runs of consecutive windows with the same anchor, with weight 2 if the anchor is already known to repeat."""
    powers = np.cumprod(np.full(_SCAN_BYTES + window, GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(_SCAN_BYTES + window, pow(int(GOLDEN_GAMMA), -1, 2**64), np.uint64)
    )
    for batch in batches:
        data, bounds = flatten_text_bytes(batch["data"])
        for offset in range(0, len(data) - window + 1, _SCAN_BYTES):
            chunk = data[offset : offset + _SCAN_BYTES + window - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * powers[1 : len(chunk) + 1], out=prefix_sums[1:])
            hashes = prefix_sums[window - slack :] - prefix_sums[: slack - window]
            hashes *= inverse_powers[: len(hashes)]
            hashes = hashes.view(np.int64)
            anchors = _rolling_extreme(np.minimum, hashes, slack + 1)
            text_indices, starts, ends = _runs_within_texts(
                anchors, bounds - offset, window
            )
            weights = 1 + np.isin(
                anchors[starts], _find_repeated_anchors(hashes, anchors, slack)
            )
            shift = offset - bounds[text_indices]
            yield [
                batch["text_id"].take(text_indices),
                anchors[starts],
                starts + shift,
                ends + shift,
                weights,
            ]


def _rolling_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum or maximum over ``width`` values by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_repeated_anchors(
    hashes: np.ndarray, anchors: np.ndarray, slack: int
) -> np.ndarray:
    """Find anchors that occur at multiple positions, as in periodic text, where a single run can contain a repeat."""
    max_anchors = _rolling_extreme(
        np.maximum, np.pad(anchors, slack, mode="edge"), slack + 1
    )
    anchor_hashes = np.sort(hashes[hashes == max_anchors])
    return anchor_hashes[~differs_from_previous(anchor_hashes)]


def _runs_within_texts(
    anchors: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each run of equal anchors, excluding windows that span a text boundary."""
    is_start = differs_from_previous(anchors)
    is_start[bounds[slice(*np.searchsorted(bounds, [0, len(anchors)]))]] = True
    starts = np.flatnonzero(is_start)
    # Only periodic text has runs of more than ``window`` windows. Split those runs to bound excerpt length.
    run_indices, part_indices = expand_group_indices(
        -(-np.diff(starts, append=len(anchors)) // window)
    )
    starts = starts[run_indices] + part_indices * window
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(anchors)) + window - 1, bounds[text_indices + 1]
    )
    has_full_window = ends - starts >= window
    return text_indices[has_full_window], starts[has_full_window], ends[has_full_window]


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for block in iter_text_blocks(batch["data"]):
            excerpts = [
                (row["text_id"], start, anchor, row["data"][start:end])
                for row in batch[block].to_pylist()
                for start, end, anchor in sorted(row["runs"])
            ]
            yield [list(column) for column in zip(*excerpts)]


def _search_shard(excerpts: pa.RecordBatch, window: int) -> list:
    """Build a suffix array over the excerpts and find repeated windows by comparing adjacent suffixes."""
    data, bounds = flatten_text_bytes(excerpts["data"])
    text = np.insert(data.astype(np.uint16) + 2, bounds[1:], 1)
    text[-1] = 0
    sizes = np.diff(bounds) + 1
    excerpt_indices, offsets = expand_group_indices(sizes)
    suffixes = suffix_array(text)
    match_indices = np.flatnonzero(lcp_array(text, suffixes) >= window)
    is_repeated = excerpts["has_copies"].to_numpy(zero_copy_only=False)[excerpt_indices]
    is_repeated[suffixes[match_indices]] = is_repeated[suffixes[match_indices - 1]] = (
        True
    )
    is_repeated &= offsets + window < sizes[excerpt_indices]
    starts, ends = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    return [
        excerpts["text_id"].take(excerpt_indices[starts]),
        offsets[starts],
        offsets[ends - 1] + window,
    ]


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        for block in iter_text_blocks(batch["data"]):
            texts = batch["data"][block].to_pylist()
            removed_spans = [
                _merge_spans(spans or []) for spans in batch["spans"][block].to_pylist()
            ]
            cleaned_texts = [
                _bytes_outside_spans(text, spans)
                for text, spans in zip(texts, removed_spans)
            ]
            n_removed = [
                len(text) - len(cleaned_text)
                for text, cleaned_text in zip(texts, cleaned_texts)
            ]
            yield [
                batch["doc_id"][block],
                [len(text) for text in texts],
                n_removed,
                removed_spans,
                cleaned_texts,
            ]


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _bytes_outside_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
