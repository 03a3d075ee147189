"""Temperature mixing: sample each source in proportion to a power of its size.

An exponent of 1 keeps the natural proportions, and 0 weights all sources equally. Each source's
documents are hashed into blocks. Each *epoch*, or pass over a source, reads the blocks in a new order
until the source's token quota is reached, so documents are sampled without replacement within an epoch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tableferry.llm.arrays import find_words
from tableferry.llm.batches import make_text_udf
from tableferry.llm.tables import persist_result, workspace
from tableferry.operators.frames import broadcast_if_small
from tableferry.storage import ScratchSpace

_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class MixTarget:
    """Token budget and sampling constraints for a mixture.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus size. The exponent is lowered
    until the weights' entropy is ``entropy`` times that of uniform weights, but never so far that a source
    would be read more than ``max_epochs`` times.
    """

    budget: float = 1.0
    entropy: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs or not 0 <= self.entropy <= 1:
            raise ValueError(
                "budget must be positive and at most max_epochs, and entropy between 0 and 1."
            )


class Mixture(NamedTuple):
    """Mixing result: the exponent, per-source ``n_tokens``, ``weight`` and token ``quota``, and the sampled rows."""

    exponent: float
    sources: DataFrame
    draws: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, as a tokenizer-free token count. Null counts as 0."""

    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(find_words(texts).bounds))

    return make_text_udf(lambda: count_words, "bigint")(text)


def solve_exponent(sizes: np.ndarray, counts: np.ndarray, target: MixTarget) -> float:
    """Find the exponent that meets the target, where ``counts[i]`` sources have ``sizes[i]`` tokens each."""
    proportions = sizes / (sizes @ counts)

    def compute_weights(exponent: float) -> np.ndarray:
        return proportions**exponent / (proportions**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy >= target.entropy * np.log(counts.sum())

    def within_max_epochs(exponent: float) -> bool:
        return (
            target.budget * (compute_weights(exponent) / proportions).max()
            <= target.max_epochs
        )

    return max(
        _bisect(meets_entropy_target, safe=0.0, wanted=1.0),
        _bisect(within_max_epochs, safe=1.0, wanted=0.0),
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Find the value closest to ``wanted`` that satisfies ``predicate``, assuming ``safe`` satisfies it."""
    if predicate(wanted):
        return wanted
    for _ in range(60):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def mix_sources(
    docs: DataFrame, tokens: Column, target: MixTarget = MixTarget()
) -> Mixture:
    """Sample documents from each ``source`` up to its quota, where ``tokens`` is a document's token count.

    Each sampled row has the input row as the struct ``doc``, its zero-based ``epoch``, its ``block``, and
    ``progress``: the fraction of the source's quota consumed before the block. When ordered by ``progress``,
    any contiguous range of rows has roughly the same mixture. A source never exceeds its quota. Documents
    are not truncated, so it may fall short by less than one document.

    A null source is treated as its own source. Null or negative token counts are treated as 0. Such
    documents are sampled with adjacent ones at no cost, unless the whole source has no tokens and therefore
    no weight. Rows within a source that have the same ``doc_id``, including null, are sampled together.
    Empty input returns no sampled rows and an exponent of 1.
    """
    # Wrap the source in a struct to make the join key null-safe.
    key_cols = struct("source").alias("origin"), xxhash64(
        "doc_id", lit(target.seed)
    ).alias("rank")
    with workspace(docs.sparkSession, "mixture") as scratch:
        doc_sizes = scratch.materialize(
            docs.select(
                *key_cols, greatest(tokens.cast("bigint"), lit(0)).alias("tokens")
            )
        )
        exponent, sources = _compute_source_weights(doc_sizes, target, scratch)
        sources = persist_result(sources, "mixture-sources")
        block_counts = broadcast_if_small(sources.select("origin", "n_blocks"))
        plan = persist_result(
            _plan_blocks(
                _assign_blocks(doc_sizes, block_counts), sources, target, scratch
            ),
            "mixture-blocks",
        )
    docs_with_blocks = _assign_blocks(
        docs.select(*key_cols, struct("*").alias("doc")), block_counts
    )
    samples = docs_with_blocks.join(
        broadcast_if_small(plan), ["origin", "block"]
    ).filter("rank <= last_rank")
    weights = sources.select("origin.source", "n_tokens", "weight", "quota")
    return Mixture(
        exponent, weights, samples.select("doc", "epoch", "block", "progress")
    )


def _compute_source_weights(
    doc_sizes: DataFrame, target: MixTarget, scratch: ScratchSpace
) -> tuple[float, DataFrame]:
    """Compute the exponent and each source's weight, token quota and block count.

    A source with n documents gets about sqrt(n) blocks, so both the block count and the block size
    stay small enough for one task.
    """
    sources = doc_sizes.groupBy("origin").agg(
        F.sum("tokens").alias("n_tokens"), ceil(sqrt(count("*"))).alias("n_blocks")
    )
    sources = scratch.materialize(sources.filter("n_tokens > 0"))
    # Safe to collect: n tokens allow at most sqrt(2n) distinct source sizes, however many sources there are.
    histogram = sources.groupBy("n_tokens").count().toArrow().sort_by("n_tokens")
    sizes, counts = (column.to_numpy().astype(float) for column in histogram.columns)
    exponent = solve_exponent(sizes, counts, target) if len(sizes) else 1.0
    weight = F.pow("n_tokens", exponent) / float(sizes**exponent @ counts)
    quota = F.round(weight * float(target.budget * (sizes @ counts))).cast("bigint")
    return exponent, sources.withColumns({"weight": weight, "quota": quota})


def _assign_blocks(df: DataFrame, block_counts: DataFrame) -> DataFrame:
    return df.join(block_counts, "origin").withColumn("block", pmod("rank", "n_blocks"))


def _plan_blocks(
    docs: DataFrame, sources: DataFrame, target: MixTarget, scratch: ScratchSpace
) -> DataFrame:
    """Select the blocks to sample in each epoch, with ``last_rank`` as each block's inclusive rank cutoff."""
    blocks = docs.groupBy("origin", "block").agg(F.sum("tokens").alias("size"))
    epochs = sequence(lit(0), ceil(col("quota") / col("n_tokens")).cast("int") - 1)
    blocks = blocks.join(sources.filter("quota > 0"), "origin").withColumn(
        "epoch", explode(epochs)
    )
    sort_key = xxhash64("origin", "epoch", "block", lit(target.seed))
    preceding_tokens = F.sum("size").over(
        Window.partitionBy("origin", "epoch").orderBy(sort_key, "block")
    ) - col("size")
    blocks = blocks.withColumn(
        "room", col("quota") - col("epoch") * col("n_tokens") - preceding_tokens
    )
    progress = (1 - col("room") / col("quota")).alias("progress")
    blocks = scratch.materialize(
        blocks.filter("room >= 0").select(
            "origin", "block", "epoch", progress, "size", "room"
        )
    )

    plan_cols = ["origin", "block", "epoch", "progress"]
    partial_block_docs = docs.join(
        broadcast_if_small(blocks.filter("size > room")), ["origin", "block"]
    )
    cumulative_tokens = F.sum("tokens").over(
        Window.partitionBy("origin", "block", "epoch").orderBy("rank")
    )
    docs_within_quota = partial_block_docs.withColumn("used", cumulative_tokens).filter(
        "used <= room"
    )
    partial_blocks = docs_within_quota.groupBy(*plan_cols).agg(
        F.max("rank").alias("last_rank")
    )
    return partial_blocks.union(
        blocks.filter("size <= room").select(*plan_cols, lit(_MAX_RANK))
    )
