"""Chat template rendering and parsing, with reversible escaping of control strings in turn content."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

BEGIN, SAYS, END = "<s>", "<|says|>", "</s>"
# Special tokens from this template and from other common templates that a model may have been trained on.
CONTROL_STRINGS = (
    BEGIN,
    SAYS,
    END,
    "<unk>",
    "[INST]",
    "[/INST]",
    "<|im_start|>",
    "<|im_end|>",
    "<|endoftext|>",
)
CLOSING = f"{END}\n"

_NEEDS_BACKSLASH = "|".join(
    [
        r"\\",
        *(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in CONTROL_STRINGS
        ),
    ]
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: Column) -> Column:
    """Insert a backslash after every backslash and after the first character of every control string."""
    return regexp_replace(text, _NEEDS_BACKSLASH, r"$0\\")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def render_turn(role: Column, text: Column) -> Column:
    return concat(lit(BEGIN), escape(role), lit(SAYS), escape(text), lit(CLOSING))


def text_span(rendered: str) -> tuple[int, int]:
    """Return the start and end offsets of the text within a rendered turn."""
    return rendered.index(SAYS) + len(SAYS), len(rendered) - len(CLOSING)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse rendered turns into unescaped ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(BEGIN).split(SAYS) for turn in formatted.split(CLOSING)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]
