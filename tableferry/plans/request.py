"""Sync request definition and validation."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from tableferry.functions.options import (
    DEFAULT_SCHEMA,
    FULL_TABLE,
    LOAD_METHODS,
    LOG_BASED,
    METHODS,
    UPSERT,
)
from tableferry.operators.columns import ColumnRules
from tableferry.operators.transforms import RowScript, SqlTransform
from tableferry.scripting.runner import Transform
from tableferry.sources.base import Catalog, ReadOptions


class InvalidRequestError(ValueError):
    """Raised when a sync request is invalid or unsupported."""


@dataclass(frozen=True, kw_only=True)
class SyncRequest:
    """Configuration for a sync: the source stream, transformations and destination table.

    A sync drops the ``_sdc_`` columns and ``drop_columns``, renames columns using ``column_map``, applies
    ``transform`` and casts to ``sql_types``, in that order. An unknown method or write mode, or a script
    that fails to load, raises an error at construction, before any data is read.

    Attributes:
        stream: The source table, such as ``public-orders``, ``Public.Orders`` or ``orders``.
        method: ``FULL_TABLE`` copies a snapshot. ``LOG_BASED`` applies a change feed from the saved
            bookmark. Case-insensitive.
        write_mode: ``append`` (the default), ``upsert``, or ``replace`` (alias ``overwrite``).
        transform: Script source code, a function, a ``RowScript`` or a ``SqlTransform``.
        sql_types: Destination SQL types by output column.
        upsert_key: Output columns to upsert on, overriding the source key.
        order_by: Output columns used to deduplicate a snapshot. The row with the highest values per key is kept.
        hard_delete: Whether a ``LOG_BASED`` upsert removes deleted rows. Otherwise deletes are ignored.
        sync_id: Identifies the recurring sync that the request belongs to. Used as the bookmark name and
            reported with ``organization_id``. Defaults to the source identity plus the stream.
        catalog: A source catalog previously returned by ``discover``, used to skip discovery. Columns
            removed from it aren't read.
        partition_column: The column used to partition a database read across ``readers``, instead of the key.
        replayable: Whether a ``LOG_BASED`` upsert tracks each key's LSN, so that rejected rows can be replayed.
    """

    stream: str
    dest_table: str
    dest_schema: str = DEFAULT_SCHEMA
    method: str = FULL_TABLE
    write_mode: str | None = None
    drop_columns: Collection[str] = ()
    column_map: Mapping[str, str] = field(default_factory=dict)
    transform: str | Transform | RowScript | SqlTransform | None = None
    sql_types: Mapping[str, str] = field(default_factory=dict)
    upsert_key: Sequence[str] = ()
    order_by: Sequence[str] = ()
    hard_delete: bool = False
    sync_id: str | int | None = None
    organization_id: str | int | None = None
    catalog: Catalog | None = None
    partition_column: str | None = None
    readers: int | None = None
    replayable: bool = False

    def __post_init__(self) -> None:
        method = self.method.upper()
        if method not in METHODS:
            raise InvalidRequestError(
                f"The replication method must be {' or '.join(METHODS)}, not {self.method!r}."
            )
        write_mode = (self.write_mode or "").strip().lower() or "append"
        if write_mode not in LOAD_METHODS:
            raise InvalidRequestError(
                f"The write mode must be one of {list(LOAD_METHODS)}, not {self.write_mode!r}."
            )
        for name in ("drop_columns", "upsert_key", "order_by"):
            if isinstance(getattr(self, name), str):
                raise InvalidRequestError(
                    f"{name} must be a list of names, not one string."
                )
        if self.readers is not None and self.readers < 1:
            raise InvalidRequestError("A table needs at least one reader.")
        normalized = {
            "method": method,
            "write_mode": write_mode,
            "transform": as_transform(self.transform),
        }
        for name in ("sync_id", "organization_id"):
            normalized[name] = (
                None if getattr(self, name) is None else str(getattr(self, name))
            )
        for name, value in normalized.items():
            object.__setattr__(self, name, value)
        if self.replayable and not self.upserts_changes:
            raise InvalidRequestError(
                "Only the rejects of a LOG_BASED upsert can be replayed."
            )

    @property
    def load_method(self) -> str:
        return LOAD_METHODS[self.write_mode]

    @property
    def reads_changes(self) -> bool:
        return self.method == LOG_BASED

    @property
    def upserts_changes(self) -> bool:
        return self.reads_changes and self.load_method == UPSERT

    @property
    def applies_deletes(self) -> bool:
        return self.hard_delete and self.upserts_changes

    @property
    def read_options(self) -> ReadOptions:
        return ReadOptions(self.reads_changes, self.partition_column, self.readers)

    @property
    def column_rules(self) -> ColumnRules:
        return ColumnRules(self.drop_columns, self.column_map)


def as_transform(
    transform: str | Transform | RowScript | SqlTransform | None,
) -> RowScript | SqlTransform | None:
    """Wrap script source code or a function in a ``RowScript``. Return ``None`` for an empty or missing script."""
    if isinstance(transform, (RowScript, SqlTransform)):
        return transform
    return RowScript(transform) if transform else None
