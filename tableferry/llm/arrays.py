"""Vectorized NumPy text operations for executor code where per-word loops would be too slow."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
WHITESPACE = " \t\n\v\f\r"
NON_WHITESPACE_MASK = np.array([chr(byte) not in WHITESPACE for byte in range(256)])

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


class WordSpans(NamedTuple):
    """Byte spans of the words in a batch of texts. Text ``i`` has the words at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to boundary offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def differs_from_previous(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[differs_from_previous(sorted_values)]


def find_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NON_WHITESPACE_MASK
) -> WordSpans:
    """Find the words in each text, defined as maximal runs of bytes allowed by ``word_byte_mask``."""
    data, offsets = flatten_text_bytes(texts)
    is_word_byte = word_byte_mask.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(data, starts, ends - starts, np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice, reading eight bytes at a time."""
    lanes = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, _LANE_BYTES)), strides=(1,)
    )

    def hash_lanes(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (lanes[offsets] & _LANE_MASKS[np.minimum(remaining, _LANE_BYTES)])
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_lanes(starts, lengths)
    multi_lane_indices = np.flatnonzero(lengths > _LANE_BYTES)
    slice_indices, lane_indices = expand_group_indices(
        (lengths[multi_lane_indices] - 1) // _LANE_BYTES
    )
    slice_indices = multi_lane_indices[slice_indices]
    lane_offsets = (lane_indices + 1) * _LANE_BYTES
    np.add.at(
        hashes,
        slice_indices,
        hash_lanes(
            starts[slice_indices] + lane_offsets, lengths[slice_indices] - lane_offsets
        ),
    )
    return hashes
