"""A SentencePiece model compiled to a weighted finite-state transducer from bytes to piece IDs.

The transducer is a cascade. The *normaliser* is deterministic, so it is applied directly to the input.
The *lexicon* is the closure of a byte trie that emits a piece at each final state, with a higher-cost
arc from every byte to its fallback piece. For BPE models, a *grammar* rejects piece pairs that BPE would
never produce. Composing an input with the cascade gives a lattice over its byte positions, and the
encoding is the shortest path in the tropical semiring, i.e. the path with the minimum total weight.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_group_indices,
    to_list_array,
    flatten_text_bytes,
)
from tableferry.llm.character_map import CharacterMap
from tableferry.llm.piece_grammar import MergeGrammar
from tableferry.llm.piece_model import BYTE, NORMAL, SPACE_MARK, UNKNOWN, PieceModel

_END = 256
_DEAD, _ROOT = 0, 1
# Unigram penalty for an unknown character, added to the cost of the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Below this many active lattices, vectorized processing is slower than handling them one at a time.
_FEW_LATTICES = 16
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}")


class PieceTransducer:
    """Encodes and decodes Arrow arrays."""

    def __init__(self, model: PieceModel) -> None:
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        self._character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        kinds = np.array(model.kinds)
        surfaces = [model.surface(piece_id) for piece_id in range(len(kinds))]
        normal_ids = np.flatnonzero(kinds == NORMAL).tolist()
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._unknown = model.kinds.index(UNKNOWN)
        self._fallback = np.array(
            sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__), np.int32
        )
        if model.is_bpe:
            self._grammar = MergeGrammar(
                {model.pieces[piece_id]: piece_id for piece_id in normal_ids},
                model.scores,
            )
            self._weights = (kinds == BYTE).astype(float)
            normal_ids = sorted(self._grammar.reachable)
        else:
            self._grammar = None
            self._weights = -np.array(model.scores)
            is_leading_byte = np.arange(256) >> 6 != 2
            self._weights[self._fallback] = (
                self._weights[normal_ids].max() + _UNKNOWN_PENALTY
            ) * is_leading_byte
        self._compile_lexicon({surfaces[piece_id]: piece_id for piece_id in normal_ids})
        strip_space_mask = (kinds == NORMAL) & (
            model.adds_prefix or model.squeezes_spaces
        )
        stripped_surfaces = [
            text.removeprefix(b" ") if should_strip else text
            for text, should_strip in zip(surfaces, strip_space_mask)
        ]
        self._outputs = pa.array(surfaces + stripped_surfaces, pa.large_binary())
        self._opens_text = np.array(
            [
                bool(text)
                for text in (stripped_surfaces if model.squeezes_spaces else surfaces)
            ]
        )

    def _compile_lexicon(self, vocab: dict[bytes, int]) -> None:
        arcs: dict[tuple[int, int], int] = {}
        final_states = {}
        # Whether any arc can span a pair of adjacent bytes. Never split before a UTF-8 continuation byte.
        self._spanned = np.zeros((256, 256), bool)
        self._spanned[:, 0x80:0xC0] = True
        for surface, piece_id in vocab.items():
            state = _ROOT
            for byte in surface:
                state = arcs.setdefault((state, byte), len(arcs) + 2)
            final_states[state] = piece_id
            self._spanned[list(surface[:-1]), list(surface[1:])] = True
        self._emits = np.full(len(arcs) + 2, -1, np.int32)
        self._emits[list(final_states)] = list(final_states.values())
        self._arc_list = np.array([state * (_END + 1) + byte for state, byte in arcs])
        self._arc_table: np.ndarray | None = None

    @property
    def _arcs(self) -> np.ndarray:
        """Transition table indexed by state and byte. It is mostly empty, so it is built lazily where it is used."""
        if self._arc_table is None:
            n_states = len(self._emits)
            self._arc_table = np.zeros(
                n_states * (_END + 1), np.min_scalar_type(n_states)
            )
            self._arc_table[self._arc_list] = np.arange(2, n_states)
        return self._arc_table

    def normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        is_empty = pc.equal(texts, "")
        if self._character_map:
            texts = self._character_map.apply(texts)
        if self._squeezes_spaces:
            texts = pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        if self._adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        return pc.utf8_rtrim(texts, " ") if self._squeezes_spaces else texts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as piece IDs, splitting at boundaries no arc can span and encoding each distinct segment once."""
        data, bounds = flatten_text_bytes(self.normalise(texts))
        is_split_point = np.ones(len(data) + 1, bool)
        is_split_point[1:-1] = ~self._spanned.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)
        segments = to_binary_array(data, split_points).dictionary_encode()
        paths = self._shortest_paths(*flatten_text_bytes(segments.dictionary)).take(
            segments.indices
        )
        return to_list_array(
            paths.values,
            paths.offsets.to_numpy()[np.searchsorted(split_points, bounds)],
        )

    def _shortest_paths(self, data: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
        """Run Viterbi on all lattices: relax arcs in position order, then backtrack to recover the best paths.

        One state per position is enough. Without a grammar there is only one, and with a grammar the best
        path to a position is the encoding of that prefix, which any complete path through it must extend.
        """
        symbols = np.insert(data.astype(np.int16), bounds[1:], _END)
        starts = bounds + np.arange(len(bounds))
        costs = np.full(len(symbols), np.inf)
        costs[starts[:-1]] = 0
        backpointers = np.full(len(symbols), self._unknown, np.int32)
        positions = starts[:-1]
        while len(positions) >= _FEW_LATTICES:
            self._relax_positions(symbols, positions, costs, backpointers)
            positions = positions[symbols[positions + 1] != _END] + 1
        self._relax_to_the_end(symbols, positions, costs, backpointers)

        on_path = np.zeros(len(symbols), bool)
        positions = starts[1:] - 1
        active_starts = starts[:-1]
        while len(positions):
            on_path[positions] = True
            positions = positions - self._sizes[backpointers[positions]]
            is_active = positions > active_starts
            positions = positions[is_active]
            active_starts = active_starts[is_active]
        ends = np.flatnonzero(on_path)
        return to_list_array(backpointers[ends], np.searchsorted(ends, starts))

    def _relax_positions(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        costs: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Relax all outgoing arcs from one position per lattice, vectorized across lattices."""

        def relax(sources: np.ndarray, size: int, piece_ids: np.ndarray) -> None:
            new_costs = costs[sources] + self._weights[piece_ids]
            improved_indices = np.flatnonzero(new_costs < costs[sources + size])
            ends = sources[improved_indices] + size
            costs[ends], backpointers[ends] = (
                new_costs[improved_indices],
                piece_ids[improved_indices],
            )

        relax(positions, 1, self._fallback[symbols[positions]])
        states, size = np.full(len(positions), _ROOT), 0
        while len(positions):
            states = self._arcs[states * (_END + 1) + symbols[positions + size]]
            active_indices = np.flatnonzero(states != _DEAD)
            positions, states, size = (
                positions[active_indices],
                states[active_indices].astype(np.int64),
                size + 1,
            )
            piece_ids = self._emits[states]
            match_indices = np.flatnonzero(piece_ids >= 0)
            if self._grammar:
                match_indices = match_indices[
                    self._grammar.allows(
                        backpointers[positions[match_indices]], piece_ids[match_indices]
                    )
                ]
            relax(positions[match_indices], size, piece_ids[match_indices])

    def _relax_to_the_end(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        costs: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Relax the remaining arcs of the longest lattices in a scalar loop."""
        symbols, costs, backpointers, arcs, emits, weights, fallback = map(
            memoryview,
            (
                symbols,
                costs,
                backpointers,
                self._arcs,
                self._emits,
                self._weights,
                self._fallback,
            ),
        )

        @lru_cache(maxsize=2**18)
        def is_allowed(previous_id: int, piece_id: int) -> bool:
            return (
                not self._grammar
                or self._grammar.allows(np.array([previous_id]), np.array([piece_id]))[
                    0
                ]
            )

        def relax(source: int, end: int, piece_id: int) -> None:
            if (new_cost := costs[source] + weights[piece_id]) < costs[end]:
                costs[end], backpointers[end] = new_cost, piece_id

        for source in positions.tolist():
            while symbols[source] != _END:
                relax(source, source + 1, fallback[symbols[source]])
                state, end = _ROOT, source
                while (state := arcs[state * (_END + 1) + symbols[end]]) != _DEAD:
                    end += 1
                    if emits[state] >= 0 and is_allowed(
                        backpointers[source], emits[state]
                    ):
                        relax(source, end, emits[state])
                source += 1

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Deterministically decode piece IDs to text, stripping the prefix space from each text's leading pieces."""
        bounds = counts_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._sizes)), ids, self._unknown)
        nonempty_indices = np.append(np.flatnonzero(self._opens_text[ids]), len(ids))
        first_nonempty = nonempty_indices[
            np.searchsorted(nonempty_indices, bounds[:-1])
        ]
        sequence_indices, positions = expand_group_indices(
            np.minimum(first_nonempty + 1, bounds[1:]) - bounds[:-1]
        )
        ids[bounds[sequence_indices] + positions] += len(self._sizes)
        data, offsets = flatten_text_bytes(self._outputs.take(ids))
        texts = to_binary_array(data, offsets[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            repaired_texts = [
                text.decode(errors="surrogateescape").translate(_INVALID_BYTES)
                for text in texts.to_pylist()
            ]
            return pa.array(repaired_texts, pa.string())
