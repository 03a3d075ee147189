"""Read and update bookmarks in a destination's state: ``{"bookmarks": {NAME: {"lsn": POSITION}}}``."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any


class UnreadableStateError(ValueError):
    """Raised when saved state is corrupt, since resetting it would duplicate or skip changes."""


def read_bookmark(state: Any, name: str) -> int | None:
    """Return the LSN saved under ``name``, or ``None`` if there is none. 0 is a valid LSN."""
    value = state
    for key in ("bookmarks", name, "lsn"):
        if not isinstance(value, Mapping):
            raise UnreadableStateError(
                f"The saved state holds {value!r} where {key!r} should be found."
            )
        if (value := value.get(key)) is None:
            return None
    if not re.fullmatch(r"-?[0-9]+", str(value)):
        raise UnreadableStateError(
            f"The bookmark of {name} is {value!r}, which is no log position."
        )
    return int(value)


def with_bookmark(
    state: Mapping[str, Any], name: str, lsn: int | None
) -> dict[str, Any]:
    """Return a copy of the state with the named bookmark set to ``lsn``."""
    return {
        **state,
        "bookmarks": {**(state.get("bookmarks") or {}), name: {"lsn": lsn}},
    }
