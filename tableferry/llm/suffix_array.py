"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999), and LCP arrays.

A text is an array of symbols below 512, terminated by a unique 0 sentinel. A suffix is *S-type* if it
sorts before the suffix that starts one symbol later, and *L-type* otherwise. Only S-type suffixes are
sorted directly; the order of the L-type suffixes is induced from them in one scan over the buckets.
"""

from __future__ import annotations

import numpy as np

from tableferry.llm.arrays import counts_to_offsets, differs_from_previous

_SYMBOL_BITS = 9


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    is_s_type = _s_type_mask(text)
    return _induced_sort(text, is_s_type, _sort_s_type_suffixes(text, is_s_type))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Mark the S-type positions: the sentinel and every run of equal symbols followed by a greater symbol."""
    run_starts = np.flatnonzero(differs_from_previous(text))
    symbols = text[run_starts]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], True),
        np.diff(run_starts, append=len(text)),
    )


def _pack_symbols(symbols: np.ndarray, bits: int) -> tuple[np.ndarray, int]:
    """Pack as many symbols as fit into an int64 at each position. Return the words and the symbols per word."""
    width = 63 // bits
    padded = np.pad(symbols.astype(np.int64), (0, width))
    words = np.zeros(len(symbols), np.int64)
    for offset in range(width):
        words <<= bits
        words |= padded[offset : offset + len(symbols)]
    return words, width


def _sort_s_type_suffixes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Sort S-type suffixes by their symbols up to the next S-type position, then break ties by prefix doubling."""
    starts = np.flatnonzero(is_s_type)
    distance_to_next = np.diff(starts, append=starts[-1])
    words, width = _pack_symbols(text * 2 + is_s_type, _SYMBOL_BITS + 1)
    order = np.argsort(words[starts])
    ranks = np.zeros(len(starts), np.int64)

    def assign_ranks(slots: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Rank each group of sorted slots by its first slot, and return the slots that are still tied."""
        ranks[order[slots]] = np.maximum.accumulate(slots * is_group_start)
        return slots[~(is_group_start & np.append(is_group_start[1:], True))]

    def refine_ranks(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        members = order[slots]
        composite_keys = ranks[members] * len(starts) + keys
        permutation = np.argsort(composite_keys, kind="stable")
        order[slots] = members[permutation]
        return assign_ranks(slots, differs_from_previous(composite_keys[permutation]))

    tied = assign_ranks(
        np.arange(len(starts)), differs_from_previous(words[starts[order]])
    )
    pending, depth = tied, width
    while len(pending := pending[distance_to_next[order[pending]] >= depth]):
        _, keys = np.unique(words[starts[order[pending]] + depth], return_inverse=True)
        pending = refine_ranks(pending, keys)
        depth = depth + width
    step = 1
    while len(tied):
        tied = refine_ranks(tied, ranks.take(order[tied] + step, mode="clip"))
        step = step * 2
    return starts[order]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Place the sorted S-type suffixes at their bucket ends, then induce the L-type suffixes left to right."""
    bounds = counts_to_offsets(np.bincount(text))
    n_symbols = len(bounds) - 1
    suffixes = np.empty(len(text), np.int64)
    s_type_ends = np.cumsum(np.bincount(text[s_suffixes], minlength=n_symbols))
    suffixes[
        (bounds[1:] - s_type_ends)[text[s_suffixes]] + np.arange(len(s_suffixes))
    ] = s_suffixes
    # The symbol before each suffix if that position is L-type and must be induced, otherwise 0.
    preceding = np.roll(np.where(is_s_type, 0, text), 1)
    next_free = bounds[:-1].copy()
    for symbol in np.flatnonzero(np.diff(bounds)).tolist():
        placed = suffixes[bounds[symbol] : next_free[symbol]]
        while len(placed := placed[preceding[placed] == symbol] - 1):
            suffixes[next_free[symbol] : next_free[symbol] + len(placed)] = placed
            next_free[symbol] += len(placed)
        bucket = suffixes[bounds[symbol] : bounds[symbol + 1]]
        induced = bucket[preceding[bucket] > symbol] - 1
        induced = induced[np.argsort(text[induced], kind="stable")]
        counts = np.bincount(text[induced], minlength=n_symbols)
        suffixes[
            np.repeat(next_free - counts_to_offsets(counts)[:-1], counts)
            + np.arange(len(induced))
        ] = induced
        next_free += counts
    return suffixes


def lcp_array(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and its predecessor.

    When both are preceded by the same symbol, the LCP is one less than at the previous text
    position (Kärkkäinen, Manzini and Puglisi, 2009), so long repeats are compared only once.
    """
    words, width = _pack_symbols(text, _SYMBOL_BITS)
    irreducible = np.flatnonzero(differs_from_previous(text[suffixes - 1]))[1:]
    current = suffixes[irreducible]
    previous = suffixes[irreducible - 1]
    for symbols, stride in ((words, width), (text, 1)):
        active = np.flatnonzero(symbols[current] == symbols[previous])
        while len(active):
            current[active] += stride
            previous[active] += stride
            active = active[symbols[current[active]] == symbols[previous[active]]]
    match_ends = np.arange(len(text))
    match_ends[suffixes[irreducible]] = current
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes
