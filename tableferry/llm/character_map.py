"""SentencePiece normalization rules, such as NFKC or case folding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tableferry.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_group_indices,
    flatten_text_bytes,
)

# Sentinel appended to each text. This byte never occurs in UTF-8, so no rule can match across texts.
_END = 0xFF
# Bit fields of a unit in the serialized double-array trie.
_LABEL = 0x800000FF
_IS_FINAL = 0x100
_IS_FAR = 0x200
_BASE_SHIFT = 10
_VALUE = 0x7FFFFFFF


class CharacterMap:
    """A deterministic transducer that replaces leftmost-longest rule matches and leaves other bytes unchanged.

    The serialized format is the trie size, a trie of the rule patterns, and their null-terminated replacements.
    """

    def __init__(self, serialized: bytes) -> None:
        trie_bytes = int.from_bytes(serialized[:4], "little")
        self._units = np.frombuffer(serialized, "<u4", trie_bytes // 4, 4)
        self._bases = np.where(
            self._units & _IS_FAR,
            self._units >> _BASE_SHIFT << 8,
            self._units >> _BASE_SHIFT,
        )
        self._outputs = np.frombuffer(serialized, np.uint8, offset=4 + trie_bytes)
        self._output_ends = np.flatnonzero(self._outputs == 0)

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the normalized texts. Nulls are treated as empty strings."""
        data, offsets = flatten_text_bytes(texts)
        buffer = np.insert(data, offsets[1:], _END)
        offsets = offsets + np.arange(len(offsets))
        starts, lengths, replacement_offsets = self._matches(buffer)
        # For each input byte, track the offset to copy its output from and the number of bytes to copy.
        source_offsets = np.arange(len(buffer))
        output_sizes = (buffer != _END).astype(np.int64)
        match_indices, positions = expand_group_indices(lengths)
        output_sizes[starts[match_indices] + positions] = 0
        output_sizes[starts] = (
            self._output_ends[np.searchsorted(self._output_ends, replacement_offsets)]
            - replacement_offsets
        )
        source_offsets[starts] = len(buffer) + replacement_offsets
        input_indices, positions = expand_group_indices(output_sizes)
        normalized = np.concatenate([buffer, self._outputs])[
            source_offsets[input_indices] + positions
        ]
        return to_binary_array(
            normalized, counts_to_offsets(output_sizes)[offsets]
        ).cast(pa.string())

    def _matches(self, buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each selected match's start, length and replacement offset, searching from all positions at once."""
        lengths = np.zeros(len(buffer), np.int32)
        replacement_offsets = np.zeros(len(buffer), np.int32)
        positions = np.arange(len(buffer))
        states = self._bases[:1]
        depth = 0
        while len(positions):
            next_bytes = buffer[positions + depth]
            states = states ^ next_bytes
            active = np.flatnonzero(self._units[states] & _LABEL == next_bytes)
            positions = positions[active]
            states = states[active]
            depth = depth + 1
            matched = np.flatnonzero(self._units[states] & _IS_FINAL)
            states = states ^ self._bases[states]
            lengths[positions[matched]], replacement_offsets[positions[matched]] = (
                depth,
                self._units[states[matched]] & _VALUE,
            )
        starts = np.flatnonzero(lengths)
        starts = starts[_select_leftmost_matches(starts, starts + lengths[starts])]
        return starts, lengths[starts], replacement_offsets[starts]


def _select_leftmost_matches(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping matches, excluding any that start inside an earlier selected match."""
    is_selected = np.ones(len(starts), bool)
    selected_ends = ends.copy()
    for i in (
        np.flatnonzero(starts[1:] < np.maximum.accumulate(ends)[:-1]) + 1
    ).tolist():
        if starts[i] < selected_ends[i - 1]:
            is_selected[i], selected_ends[i] = False, selected_ends[i - 1]
    return is_selected
