"""Bounded edit distance as a Column expression, measured in code points."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    get,
    getbit,
    least,
    length,
    lit,
    reverse,
    shiftright,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

MAX_EDITS = 30


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance if it is at most ``max_edits``, or an arbitrary value above that limit.

    The common prefix and suffix are stripped first, so the cost scales with the length of the differing region.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"max_edits must be between 0 and {MAX_EDITS}, for its band to fit a machine word."
        )

    def strip_prefix_and_reverse(pair: Column) -> Column:
        """Strip the common prefix and reverse both strings. Applying this twice trims both ends."""
        return _let(
            _common_prefix_length(pair[0], pair[1]),
            lambda prefix_length: transform(
                pair, lambda text: reverse(substr(text, prefix_length + 1))
            ),
        )

    input_pair = array(left, right).cast("array<string>")
    trimmed_pair = aggregate(
        lit(["front", "back"]),
        input_pair,
        lambda pair, _: strip_prefix_and_reverse(pair),
    )
    return _let(
        transform(trimmed_pair, _split_characters),
        lambda pair: _banded_distance(pair[0], pair[1], max_edits),
    )


def _split_characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the common prefix using binary search."""

    def binary_search(min_length: Column) -> Column:
        def extend_prefix(prefix_length: Column, step: Column) -> Column:
            is_match = substr(left, prefix_length + 1, step) == substr(
                right, prefix_length + 1, step
            )
            return when(
                (step <= min_length - prefix_length) & is_match, prefix_length + step
            ).otherwise(prefix_length)

        return aggregate(
            lit([2**power for power in range(30, -1, -1)]), lit(0), extend_prefix
        )

    return _let(least(length(left), length(right)), binary_search)


def _banded_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the edit distance of two character arrays with Hyyrö's (2003) banded Myers bit-parallel algorithm.

    In the DP matrix column for text position ``j``, bit ``k`` represents pattern position ``j - max_edits + k``.
    ``up`` and ``down`` hold the positive and negative vertical delta vectors (VP and VN). The distance is
    tracked along the diagonal ending in the matrix's last cell, on which it never decreases.
    """
    band_mask = lit(2 ** (2 * max_edits + 1) - 1).cast("bigint")
    length_difference = size(pattern) - size(text)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(
            vp.bitwiseAND(band_mask).alias("up"),
            vn.bitwiseAND(band_mask).alias("down"),
            distance.alias("edits"),
        )

    def build_match_mask(position: Column) -> Column:
        return sum(
            when(
                get(pattern, position - max_edits + bit) == text[position],
                lit(2**bit).cast("bigint"),
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        )

    def advance(state: Column, position: Column) -> Column:
        vp, vn = state["up"], state["down"]

        def compute_diagonal_zero(match_mask: Column) -> Column:
            return (
                (match_mask.bitwiseAND(vp) + vp)
                .bitwiseXOR(vp)
                .bitwiseOR(match_mask)
                .bitwiseOR(vn)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(vp).bitwiseOR(bitwise_not(d0_shifted.bitwiseOR(hp))),
                d0_shifted.bitwiseAND(hp),
                state["edits"] + 1 - getbit(d0, length_difference + max_edits),
            )

        next_state = _let(
            _let(build_match_mask(position), compute_diagonal_zero), compute_next_state
        )
        return when(state["edits"] > max_edits, state).otherwise(next_state)

    top_padding_mask = lit(2**max_edits - 1).cast("bigint")
    initial_state = make_state(
        bitwise_not(top_padding_mask), top_padding_mask, F.abs(length_difference)
    )
    return aggregate(
        transform(text, lambda _, position: position), initial_state, advance
    )["edits"]


def parity_signature(text: Column) -> Column:
    """Compute two 64-bit masks marking the hashed characters and bigrams that occur an odd number of times."""

    def toggle_bit(mask: Column, bit: Column) -> Column:
        return mask.bitwiseXOR(call_function("shiftleft", lit(1).cast("bigint"), bit))

    def make_state(
        unigrams: Column, bigrams: Column, last_code_point: Column
    ) -> Column:
        return struct(
            unigrams.alias("singles"),
            bigrams.alias("pairs"),
            last_code_point.alias("last"),
        )

    def update_state(acc: Column, code_point: Column) -> Column:
        return make_state(
            toggle_bit(acc["singles"], code_point),
            toggle_bit(acc["pairs"], F.hash(acc["last"], code_point)),
            code_point,
        )

    empty_mask = lit(0).cast("bigint")
    code_points = transform(
        _split_characters(text), lambda character: F.ascii(character)
    )
    return aggregate(
        code_points, make_state(empty_mask, empty_mask, lit(0)), update_state
    )


def may_be_within_distance(
    left: Column, right: Column, length_difference: Column, max_edits: int
) -> Column:
    """Prefilter a pair by parity signature, returning false only if its edit distance exceeds ``max_edits``.

    A substitution changes two unigrams and four bigrams. An insertion changes one fewer of each, plus the length.
    """

    def count_differences(field: str) -> Column:
        return bit_count(left[field].bitwiseXOR(right[field])) + length_difference

    return (count_differences("singles") <= 2 * max_edits) & (
        count_differences("pairs") <= 4 * max_edits
    )
