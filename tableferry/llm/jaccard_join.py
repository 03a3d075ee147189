"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Each shingle set has blocking keys, and similar sets always share at least one. Documents that share a key
are grouped and joined using a prefix tree. Each task emits only enough links to connect its documents,
so the output grows linearly with the size of a near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from tableferry.llm.arrays import counts_to_offsets, to_list_array
from tableferry.llm.batches import map_batches, iter_text_blocks
from tableferry.llm.components import connected_components, union_components
from tableferry.llm.neighbourhoods import (
    block_of_member,
    required_block_count,
    deduplicate_links,
    link_counts,
    map_tiles,
    build_neighbourhoods,
    group_tiles_by_member,
    tile,
    assign_cross_class_tiles,
)
from tableferry.llm.set_trie import SetTrie
from tableferry.llm.shingles import count_shingles, blocking_keys, shingle_sets
from tableferry.llm.tables import (
    fingerprint,
    filter_by_ids,
    persist_result,
    text_or_empty,
    exclude_ids,
    workspace,
)
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.storage import ScratchSpace

# Each document counts as at least this many shingles, which also caps the number of documents per block.
_MIN_WEIGHT = 256
_PROFILE_SCHEMA = "doc_id bigint, digest binary, n_shingles bigint, keys array<bigint>"


@dataclass(frozen=True)
class ShingleMatchConfig:
    """Documents match if the Jaccard similarity of their ``n_words``-word shingle sets is at least ``threshold``.

    The other fields only affect performance. A task holds at most about ``2 * block_shingles`` shingles, and
    ``2 ** counter_bits`` four-byte counters are broadcast; use more counters for a larger corpus.
    """

    n_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**18
    counter_bits: int = 21

    def __post_init__(self) -> None:
        if (
            self.n_words < 1
            or not 0 < self.threshold <= 1
            or not 8 <= self.counter_bits <= 28
        ):
            raise ValueError(
                "n_words must be positive, threshold in (0, 1] and counter_bits from 8 to 28."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so borderline pairs are compared with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_jaccard_components(
    docs: DataFrame,
    match: ShingleMatchConfig = ShingleMatchConfig(),
    *,
    count_links: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``n_rows`` per document.

    The full text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer
    than ``n_words`` words forms one shingle. Null, empty and blank texts have no shingles and never
    match. Rows with a null id are dropped. The ``n_rows`` rows that share an id count as one document,
    using the text with the smallest digest. Empty input produces empty output.

    ``count_links`` adds ``n_links``, the number of other documents that match directly. Pairs are still not
    materialized, but all distinct texts in a group must be compared, which clustering alone doesn't require.
    """
    spark = docs.sparkSession
    texts = docs.filter("doc_id is not null").select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    texts = texts.withColumn("digest", fingerprint(col("text")))
    with workspace(spark, "shingles") as scratch:
        counts = spark.sparkContext.broadcast(
            count_shingles(texts, match.n_words, match.counter_bits)
        )
        profiles = scratch.materialize(
            map_batches(
                texts,
                partial(_build_shingle_profiles, counts=counts, match=match),
                _PROFILE_SCHEMA,
            )
        )
        counts.destroy()
        canonical_profile = F.min(struct("digest", "n_shingles")).alias("chosen")
        documents = profiles.groupBy("doc_id").agg(
            canonical_profile, count("*").alias("n_rows")
        )
        documents = documents.select("doc_id", "chosen.*", "n_rows")
        canonical_ids = (
            documents.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("member"))
        )
        documents = scratch.materialize(
            documents.join(prepare_for_skew_join(canonical_ids), "digest", "left")
        )

        canonical_docs = documents.filter("doc_id = member").select(
            "doc_id", "digest", "member", "n_shingles"
        )
        deduped_profiles = exclude_ids(
            profiles, documents.filter("doc_id != member").select("doc_id")
        )
        postings = deduped_profiles.select(
            col("doc_id").alias("member"), explode("keys").alias("key")
        )
        members = build_neighbourhoods(postings, scratch).join(
            canonical_docs.select("member", "n_shingles"), "member"
        )
        members = scratch.materialize(members).withColumn(
            "weight", greatest("n_shingles", lit(_MIN_WEIGHT))
        )
        candidates = filter_by_ids(texts, members.select("member").distinct()).join(
            canonical_docs, ["doc_id", "digest"]
        )
        candidates = scratch.materialize(
            candidates.dropDuplicates(["doc_id", "digest"]).select("member", "text")
        )

        components = documents.join(
            _find_components(members, candidates, match, scratch), "member", "left"
        )
        component_id = coalesce("component", "member", "doc_id").alias("component_id")
        columns = ["doc_id", "n_shingles", component_id, "n_rows"]
        if count_links:
            components = components.join(
                prepare_for_skew_join(
                    _count_links_per_text(
                        documents, members, candidates, match, scratch
                    )
                ),
                "member",
                "left",
            )
            columns.append(coalesce("n_links", lit(0)).alias("n_links"))
        return persist_result(components.select(*columns), "shingle-classes")


def drop_near_duplicates(
    docs: DataFrame, match: ShingleMatchConfig = ShingleMatchConfig()
) -> DataFrame:
    """Keep one full row for the smallest id in each component. All rows with a null id are kept."""
    components = find_jaccard_components(docs, match)
    is_canonical = col("doc_id") == col("component_id")
    duplicate_id_rows = filter_by_ids(
        docs, components.filter(is_canonical & (col("n_rows") > 1)).select("doc_id")
    )
    canonical_row = min_by(struct("*"), fingerprint(text_or_empty())).alias("row")
    deduped_rows = (
        duplicate_id_rows.groupBy("doc_id").agg(canonical_row).select("row.*")
    )
    return exclude_ids(
        docs, components.filter(~is_canonical | (col("n_rows") > 1)).select("doc_id")
    ).union(deduped_rows)


def _build_shingle_profiles(
    batches: Iterator[pa.RecordBatch], counts: Broadcast, match: ShingleMatchConfig
) -> Iterator[list]:
    threshold = match.ratio
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            sets = shingle_sets(batch["text"][block], match.n_words)
            keys = [
                blocking_keys(shingles, counts.value, threshold) for shingles in sets
            ]
            key_lists = to_list_array(
                np.concatenate(keys).view(np.int64),
                counts_to_offsets([len(doc_keys) for doc_keys in keys]),
            )
            yield [
                batch["doc_id"][block],
                batch["digest"][block],
                [len(shingles) for shingles in sets],
                key_lists,
            ]


def _find_components(
    members: DataFrame,
    texts: DataFrame,
    match: ShingleMatchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Join within each neighbourhood's blocks, then across blocks wherever components could still merge."""
    block_counts = members.groupBy("leader").agg(
        required_block_count(match.block_shingles, lit(True)).alias("blocks")
    )
    members = scratch.materialize(
        members.join(prepare_for_skew_join(block_counts), "leader")
    )
    n_blocks = col("blocks")
    # Replicate the leader to every block to connect a near-duplicate cluster that spans blocks.
    leader_blocks = when(col("member") == col("leader"), sequence(lit(0), n_blocks - 1))
    diagonal_tiles = transform(
        leader_blocks.otherwise(array(block_of_member(n_blocks))),
        lambda block: tile(block, block),
    )
    components = connected_components(
        _find_links(members, diagonal_tiles, texts, match), scratch
    )
    multi_block_members = members.filter("blocks > 1")
    if multi_block_members.isEmpty():
        return components
    labelled_members = multi_block_members.join(
        components, "member", "left"
    ).withColumn("class", coalesce("component", "member"))
    cross_tiles = assign_cross_class_tiles(
        scratch.materialize(labelled_members), match.block_shingles
    )
    cross_links = scratch.materialize(
        _find_links(cross_tiles, col("tiles"), texts, match)
    )
    return (
        components
        if cross_links.isEmpty()
        else connected_components(components.union(cross_links), scratch)
    )


def _find_links(
    members: DataFrame, tiles: Column, texts: DataFrame, match: ShingleMatchConfig
) -> DataFrame:
    rows = members.select("member", inline(tiles)).join(texts, "member")
    return map_tiles(
        rows, partial(_join_tile, match=match), "member bigint, root bigint"
    )


def _join_tile(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, match: ShingleMatchConfig
) -> list:
    members = rows["member"].to_numpy()
    roots = np.arange(rows.num_rows)
    for indexed_row, matching_rows in SetTrie(
        shingle_sets(rows["text"], match.n_words)
    ).join(left, right, match.ratio):
        union_components(roots, np.append(matching_rows, indexed_row))
    is_non_root = members != members[roots]
    return [members[is_non_root], members[roots][is_non_root]]


def _count_links_per_text(
    documents: DataFrame,
    members: DataFrame,
    texts: DataFrame,
    match: ShingleMatchConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute ``n_links`` per distinct text: its exact duplicates plus all copies of the texts it matches."""
    copy_counts = (
        documents.filter("member is not null")
        .groupBy("member")
        .agg(count("*").alias("copies"))
    )
    copy_counts = scratch.materialize(copy_counts)
    member_tiles = group_tiles_by_member(
        assign_cross_class_tiles(
            members.withColumn("class", col("member")), match.block_shingles
        )
    )
    rows = member_tiles.join(copy_counts, "member").join(texts, "member")
    rows = rows.select("member", "text", "copies", "leaders", inline("tiles"))
    near_counts = map_tiles(
        rows, partial(_count_tile_links, match=match), "member bigint, n_links bigint"
    )
    exact_counts = copy_counts.select("member", col("copies") - 1)
    return (
        near_counts.union(exact_counts)
        .groupBy("member")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _count_tile_links(
    rows: pa.RecordBatch, left: np.ndarray, right: np.ndarray, match: ShingleMatchConfig
) -> list:
    adjacency = np.zeros((rows.num_rows, rows.num_rows), bool)
    for indexed_row, matching_rows in SetTrie(
        shingle_sets(rows["text"], match.n_words)
    ).join(left, right, match.ratio):
        adjacency[indexed_row, matching_rows] = True
    n_links = link_counts(
        rows,
        left,
        right,
        deduplicate_links(rows, left, right, adjacency[np.ix_(left, right)]),
    )
    linked_indices = np.flatnonzero(n_links)
    return [rows["member"].take(linked_indices), n_links[linked_indices]]
