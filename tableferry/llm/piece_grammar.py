"""Finite-state acceptor that constrains shortest-path tokenization to match byte-pair encoding (BPE).

BPE scores are merge priorities, so the highest-scoring path is not necessarily the BPE encoding.
However, a sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded in
isolation, yields the same two pieces. This is a finite-state constraint whose state is the previous piece.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from tableferry.llm.arrays import GOLDEN_GAMMA

_CACHE_BITS = 20


class MergeGrammar:
    """Validates adjacent piece pairs. Arcs are computed lazily because there are about a billion of them."""

    def __init__(self, vocab: dict[str, int], scores: list[float]) -> None:
        if not set("".join(vocab)) <= vocab.keys():
            raise ValueError(
                "Models with pieces whose characters aren't pieces too aren't supported."
            )
        self._size = len(scores)
        shape = (self._size, max(map(len, vocab)))
        # Indexed by piece and merge step: the first symbol, the last symbol and the score of the next merge.
        self._first = np.repeat(
            np.arange(self._size, dtype=np.int32), shape[1]
        ).reshape(shape)
        self._last = self._first.copy()
        self._next_score = np.full(shape, -np.inf, np.float32)
        piece_scores = {piece: scores[piece_id] for piece, piece_id in vocab.items()}
        self.reachable = {
            piece_id
            for piece, piece_id in vocab.items()
            if self._trace(piece, vocab, piece_scores)
        }
        merges = {
            vocab[piece[:split]] * self._size + vocab[piece[split:]]: score
            for piece, score in piece_scores.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        merges[self._size**2] = -np.inf
        self._merge_keys = np.array(sorted(merges))
        self._merge_scores = np.array(
            [merges[key] for key in sorted(merges)], np.float32
        )
        self._cache: np.ndarray | None = None

    def _trace(
        self, piece: str, vocab: dict[str, int], piece_scores: dict[str, float]
    ) -> bool:
        """Record the merge steps for a piece's characters and return whether they produce that piece."""
        symbols, piece_id = list(piece), vocab[piece]
        for step in range(len(piece) - 1):
            pair_scores = [
                piece_scores.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(pair_scores)
            if best_score == -np.inf:
                return False
            self._first[piece_id, step], self._last[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            self._next_score[piece_id, step] = best_score
            merge_index = pair_scores.index(best_score)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]
        return True

    def allows(self, previous_ids: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        """Return whether each piece may follow the corresponding previous piece."""
        if self._cache is None:
            self._cache = np.full(2**_CACHE_BITS, -1)
        pair_keys = previous_ids.astype(np.int64) * self._size + piece_ids
        slots = ((pair_keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - _CACHE_BITS)).view(
            np.int64
        )
        entries = self._cache[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            missing_keys, inverse_indices = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            entries[cache_misses] = (
                missing_keys << 1
                | self._stay_apart(*np.divmod(missing_keys, self._size))
            )[inverse_indices]
            self._cache[slots[cache_misses]] = entries[cache_misses]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges by priority, leftmost first, and return True where none crosses the piece boundary."""
        is_valid = np.ones(len(left), bool)
        active_indices, left_step, right_step = (
            np.arange(len(left)),
            np.zeros_like(left),
            np.zeros_like(left),
        )
        while len(active_indices):
            left_scores = self._next_score[left, left_step]
            right_scores = self._next_score[right, right_step]
            boundary_keys = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            merge_indices = np.searchsorted(self._merge_keys, boundary_keys)
            boundary_scores = np.where(
                self._merge_keys[merge_indices] == boundary_keys,
                self._merge_scores[merge_indices],
                -np.inf,
            )
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            is_valid[active_indices[crosses_boundary]] = False
            left_step, right_step = left_step + (
                left_scores >= right_scores
            ), right_step + (left_scores < right_scores)
            is_active = ~crosses_boundary & (
                np.maximum(left_scores, right_scores) > -np.inf
            )
            active_indices, left, right, left_step, right_step = (
                values[is_active]
                for values in (active_indices, left, right, left_step, right_step)
            )
        return is_valid
