"""Jaccard similarity join over a bounded number of sets, using a prefix tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np

from tableferry.llm.arrays import expand_group_indices


class SetTrie:
    """A trie that stores each set as a path of elements, ordered globally by ascending frequency.

    Elements unique to one set cannot contribute to an overlap, so they count toward the set's size but
    are omitted from its path. The trie is compressed and implicit: a node is a range of the sorted paths,
    and its edge is derived from the common prefix of the first and last paths in that range.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(elements) for elements in sets])
        _, elements, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        shared = np.flatnonzero(counts > 1)
        ranks = np.full(len(counts), -1)
        ranks[shared[np.argsort(counts[shared], kind="stable")]] = np.arange(
            len(shared)
        )
        set_ids = expand_group_indices(self._sizes)[0]
        ranks = ranks[elements]
        packed = np.sort((set_ids << 32 | ranks)[ranks >= 0])
        set_ids, ranks = packed >> 32, packed & 0xFFFFFFFF
        self._lengths = np.bincount(set_ids, minlength=len(sets))
        self._paths = np.split(ranks, np.cumsum(self._lengths)[:-1])
        self._bits = np.zeros((len(sets), len(shared) // 64 + 1), np.uint64)
        np.add.at(
            self._bits.ravel(),
            set_ids * self._bits.shape[1] + (ranks >> 6),
            1 << (ranks & 63).view(np.uint64),
        )

    def join(
        self, indexed_ids: np.ndarray, probe_ids: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set_id, matching_probe_ids)`` for each indexed set with a match. Ids are positions in ``sets``.

        All probes traverse the trie together. Each edge's overlap is computed once for its whole subtree.
        A probe is pruned from a subtree when even matching all remaining elements would miss the threshold.
        """
        numerator, denominator = threshold.as_integer_ratio()

        def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
            return overlap * (denominator + numerator) >= numerator * size_sums

        indexed_ids, probe_ids = (
            ids[self._lengths[ids] * denominator >= numerator * self._sizes[ids]]
            for ids in (indexed_ids, probe_ids)
        )
        sorted_ids = sorted(
            indexed_ids.tolist(),
            key=lambda set_id: self._paths[set_id].astype(">u4").tobytes(),
        )
        stack = (
            [
                (
                    sorted_ids,
                    0,
                    probe_ids,
                    np.zeros(len(probe_ids), np.int64),
                    self._lengths[probe_ids],
                )
            ]
            if sorted_ids
            else []
        )
        while stack:
            subtree, depth, candidates, overlap, remaining = stack.pop()
            path = self._paths[subtree[0]]
            end = _common_prefix_length(path, self._paths[subtree[-1]])
            if end > depth:
                matched, consumed = self._read(
                    subtree[0],
                    candidates,
                    path[depth - 1] + 1 if depth else 0,
                    path[end - 1],
                )
                overlap, remaining = overlap + matched, remaining - consumed
            max_overlap = overlap + np.minimum(
                remaining, self._lengths[subtree].max() - end
            )
            can_match = meets_threshold(
                max_overlap, self._sizes[candidates] + self._sizes[subtree].min()
            )
            candidates, overlap, remaining = (
                candidates[can_match],
                overlap[can_match],
                remaining[can_match],
            )
            if not len(candidates):
                continue
            for next_element, branch in groupby(
                subtree, key=lambda set_id: self._paths[set_id][end : end + 1].tolist()
            ):
                if next_element:
                    stack.append((list(branch), end, candidates, overlap, remaining))
                    continue
                for set_id in branch:
                    matches = candidates[
                        meets_threshold(
                            overlap, self._sizes[candidates] + self._sizes[set_id]
                        )
                        & (candidates != set_id)
                    ]
                    if len(matches):
                        yield set_id, matches

    def _read(
        self, set_id: int, probe_ids: np.ndarray, min_rank: int, max_rank: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's overlap with ``set_id`` and its element count within the inclusive rank range."""
        words = slice(min_rank >> 6, (max_rank >> 6) + 1)
        bits = self._bits[probe_ids, words]
        bits[:, 0] &= np.uint64(2**64 - 2 ** int(min_rank & 63))
        bits[:, -1] &= np.uint64(2 ** int((max_rank & 63) + 1) - 1)
        intersection = bits & self._bits[set_id, words]
        return np.bitwise_count(intersection).sum(
            axis=1, dtype=np.int64
        ), np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length
