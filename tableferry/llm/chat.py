"""Split conversations into training windows that fit a token budget."""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    least,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
)

from tableferry.llm.batches import map_batches, iter_text_blocks
from tableferry.llm.chat_template import parse_turns, render_turn, text_span, unescape
from tableferry.llm.tables import text_or_empty
from tableferry.llm.tokenizer import Tokenizer

_TURN_RANGE_BITS = 8
_WINDOW_SCHEMA = """
    conv_id bigint, first_turn bigint, n_repeated int, n_new int, n_tokens bigint, text string,
    loss_spans array<struct<start: int, end: int>>
"""
_SUMMARY_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint
"""


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: ``max_tokens`` in total, with up to ``history_turns`` earlier turns repeated as context.

    A new window also starts every ``section_turns`` turns, so very long conversations can be split across tasks.
    """

    max_tokens: int = 2048
    history_turns: int = 2
    section_turns: int = 256

    def __post_init__(self) -> None:
        if self.max_tokens < 1 or not 0 <= self.history_turns < self.section_turns:
            raise ValueError(
                "max_tokens must be positive, and history_turns from 0 to below section_turns."
            )


def format_chats(
    turns_df: DataFrame, tokenizer: Tokenizer, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Split conversations (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    Each turn is new in exactly one window. A window has ``n_repeated`` context turns (the opening system
    turn and as much history as fits), followed by ``n_new`` turns starting at position ``first_turn``.
    ``loss_spans`` are the code point ranges of ``text`` to train on. They cover only the content of new
    assistant turns, so no response is trained on twice. ``n_tokens`` is the sum of the per-turn counts.

    Turns are never truncated or dropped: an oversized turn gets its own window, whose ``n_tokens``
    exceeds the budget. A null role or text is treated as empty. Turns are ordered by ``turn`` (nulls
    last), then by role and text; duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Empty input produces no windows.
    """
    rendered_df = (
        _with_turn_positions(turns_df)
        .withColumn("rendered", render_turn(col("role"), col("text")))
        .drop("text")
    )
    counted_df = rendered_df.withColumn("n_tokens", tokenizer.count("rendered"))
    sectioned_df = counted_df.withColumn(
        "section", explode(_assign_sections(budget))
    ).drop("n_turns")
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", "position"
    )
    return map_batches(
        sorted_df, partial(_format_sections, budget=budget), _WINDOW_SCHEMA
    )


def _with_turn_positions(turns_df: DataFrame) -> DataFrame:
    """Add a zero-based ``position`` and the conversation's ``n_turns``, partitioning the ranking by turn range."""
    partition_key = struct(
        col("conv_id").cast("bigint").alias("conv_id"),
        shiftright(col("turn").cast("bigint"), _TURN_RANGE_BITS).alias("range"),
    )
    keyed_df = turns_df.select(
        partition_key.alias("part"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conversation_window = Window.partitionBy("part.conv_id")
    running_count = F.sum("count").over(
        conversation_window.orderBy(asc_nulls_last("part.range"))
    )
    offsets_df = keyed_df.groupBy("part").count()
    offsets_df = offsets_df.select(
        "part",
        (running_count - col("count")).alias("offset"),
        F.sum("count").over(conversation_window).alias("n_turns"),
    )
    rank = row_number().over(
        Window.partitionBy("part").orderBy(asc_nulls_last("turn"), "role", "text")
    )
    position = (col("offset") + rank - 1).alias("position")
    return keyed_df.join(offsets_df, "part").select(
        "part.conv_id", position, "n_turns", "role", "text"
    )


def _assign_sections(budget: WindowBudget) -> Column:
    """Return a turn's sections: its own, plus the next if needed as history, or all for the opening system turn."""
    position = col("position")
    last_position = col("n_turns") - 1
    is_system = (position == 0) & (col("role") == "system")
    needed_until = when(is_system, last_position).otherwise(
        least(position + budget.history_turns, last_position)
    )
    return sequence(
        floor(position / budget.section_turns),
        floor(needed_until / budget.section_turns),
    )


def _rows(batches: Iterator[pa.RecordBatch], text_column: str) -> Iterator[dict]:
    for batch in batches:
        for block in iter_text_blocks(batch[text_column]):
            yield from batch[block].to_pylist()


def _format_sections(
    batches: Iterator[pa.RecordBatch], budget: WindowBudget
) -> Iterator[list]:
    for _, turns in groupby(
        _rows(batches, "rendered"), itemgetter("conv_id", "section")
    ):
        windows = [
            _build_window(context_turns, new_turns)
            for context_turns, new_turns in _choose_spans(list(turns), budget)
        ]
        yield [list(column) for column in zip(*windows)]


def _choose_spans(
    turns: list[dict], budget: WindowBudget
) -> Iterator[tuple[list[dict], list[dict]]]:
    """Yield the context turns and new turns of each window in a section, using binary search on token prefix sums."""
    prefix_sums = [0, *accumulate(turn["n_tokens"] for turn in turns)]
    has_system = turns[0]["position"] == 0 and turns[0]["role"] == "system"
    start = bisect_left(
        turns, turns[0]["section"] * budget.section_turns, key=itemgetter("position")
    )
    while start < len(turns):
        n_system_turns = 1 if has_system and start else 0
        available_tokens = budget.max_tokens - prefix_sums[n_system_turns]
        history_start = max(n_system_turns, start - budget.history_turns)
        history_start = bisect_left(
            prefix_sums, prefix_sums[start + 1] - available_tokens, history_start, start
        )
        end = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield turns[:n_system_turns] + turns[history_start:start], turns[start:end]
        start = end


def _build_window(context_turns: list[dict], new_turns: list[dict]) -> tuple:
    offset = sum(len(turn["rendered"]) for turn in context_turns)
    loss_spans = []
    for turn in new_turns:
        if turn["role"] == "assistant":
            start, end = text_span(turn["rendered"])
            loss_spans.append((offset + start, offset + end))
        offset += len(turn["rendered"])
    turns = context_turns + new_turns
    n_tokens = sum(turn["n_tokens"] for turn in turns)
    text = "".join(turn["rendered"] for turn in turns)
    return (
        new_turns[0]["conv_id"],
        new_turns[0]["position"],
        len(context_turns),
        len(new_turns),
        n_tokens,
        text,
        loss_spans,
    )


def audit_windows(windows_df: DataFrame) -> DataFrame:
    """Summarize each conversation from its window text and loss spans, to check for lost or duplicated content.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of all ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans, and ``formatted_chars``
    is the total length of all ``n_windows`` windows. Hashing is order-dependent, so a single task processes
    all of a conversation's windows, one block at a time.
    """
    sorted_df = windows_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_batches(sorted_df, _audit_batches, _SUMMARY_SCHEMA)


def _audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for conv_id, windows in groupby(_rows(batches, "text"), itemgetter("conv_id")):
        yield [[value] for value in (conv_id, *_summarize_conversation(windows))]


def _summarize_conversation(windows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for window in windows:
        for role, text in parse_turns(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(window["text"])
        n_windows += 1
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        n_windows,
    )
