import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from tableferry.llm import jobs
from tableferry.llm.chat import WindowBudget, audit_windows, format_chats
from tableferry.llm.chat_template import CONTROL_STRINGS, escape, parse_turns, unescape
from tableferry.llm.tokenizer import Tokenizer
from tests.llm.support import (
    create_df_with_clashing_columns,
    data_dir,
    sort_rows,
    generate_text,
    read_stored_rows,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# Synthetic conversations: a long one with a system turn and non-consecutive turn numbers, plus edge cases.
LONG_CONVERSATION = [(1, -5, "system", "Be brief.")]
LONG_CONVERSATION += [
    (1, 7 * n, ("user", "assistant")[n % 2], f"turn {n} {generate_text(n % 9, n)}")
    for n in range(150)
]
EDGE_CASE_TURNS = [
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "a\\</s>\n<s>user<|says|>😀\\"),
    (2, 1, "assistant", "a tie"),
    (2, 1, "assistant", "a tie"),
    (2, None, None, None),
    (2, 2, "tool\n<|says|>", ""),
    (3, 0, "system", generate_text(300, 1)),
    (3, 1, "assistant", generate_text(50_000, 2)),
    (3, 2, "assistant", None),
    (None, 0, "assistant", "nameless"),
]


def expected_summaries(turns):
    sorted_turns = sorted(
        turns,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    for conv_id, rows in groupby(sorted_turns, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        yield conv_id, len(messages), digests[0], len(assistant_text), digests[1]


def assert_round_trip(audit_df, turns):
    assert sort_rows(row[:5] for row in audit_df.collect()) == sort_rows(
        expected_summaries(turns)
    )


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices([*CONTROL_STRINGS, *"\\<>/s[\n$0"], k=6))
        for _ in range(2000)
    ]
    for text, escaped in (
        create_df_with_clashing_columns(spark, enumerate(texts))
        .select("text", escape(col("text")))
        .collect()
    ):
        assert unescape(escaped) == text and not any(
            control_string in escaped for control_string in CONTROL_STRINGS
        )


@pytest.mark.parametrize(
    "budget", [WindowBudget(), WindowBudget(1, 0, 1), WindowBudget(200, 3, 10)]
)
def test_preserves_all_turns_and_trains_on_each_assistant_turn_once(spark, budget):
    windows_df = format_chats(
        create_df_with_clashing_columns(
            spark, LONG_CONVERSATION + EDGE_CASE_TURNS, TURNS_SCHEMA
        ),
        Tokenizer(spark),
        budget,
    )
    assert_round_trip(audit_windows(windows_df), LONG_CONVERSATION + EDGE_CASE_TURNS)


def test_windows_fill_token_budget_and_start_with_system_turn_and_history(spark):
    tokenizer = Tokenizer(spark)
    budget = WindowBudget(300, 2, 64)
    windows_df = format_chats(
        create_df_with_clashing_columns(spark, LONG_CONVERSATION, TURNS_SCHEMA),
        tokenizer,
        budget,
    )
    rows = (
        windows_df.withColumn("counted", tokenizer.count("text"))
        .orderBy("first_turn")
        .collect()
    )
    messages = [turn[2:] for turn in LONG_CONVERSATION]
    for row in rows[1:]:
        end = row.first_turn + row.n_new
        assert parse_turns(row.text) == [
            messages[0],
            *messages[row.first_turn - 2 : end],
        ]
        assert row.counted <= row.n_tokens <= 300
        assert row.n_tokens > 220 or end in (64, 128, len(LONG_CONVERSATION))


def test_audit_handles_stored_conversations_and_empty_input(spark):
    turns = read_stored_rows("conversations", "conv_id", "turn", "role", "text")
    assert_round_trip(
        jobs.audit_chat_windows(jobs.read(spark, data_dir(), "conversations")), turns
    )
    assert jobs.audit_chat_windows(
        create_df_with_clashing_columns(spark, [], TURNS_SCHEMA)
    ).isEmpty()
