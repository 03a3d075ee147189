"""Destination interfaces and schema evolution helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, raise_error, to_json, when
from pyspark.sql.types import (
    DataType,
    DecimalType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from tableferry.functions.expressions import column
from tableferry.functions.inference import widen_field
from tableferry.functions.json_schema import LOSSLESS_JSON
from tableferry.functions.sql_types import SqlType, is_nested, sql_type_name
from tableferry.operators.columns import METADATA_PREFIX

# Optional boolean column in the input to ``merge``. If true, rows with the matching key are deleted.
DELETED = "_sdc_deleted"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer modified the destination first. Nothing was written."""


@dataclass(frozen=True)
class Commit:
    """The state update and pre-commit checks that accompany a write.

    ``state`` replaces the destination's state only if the current state still equals ``expected_state``.
    ``guard`` is called when the write is staged but not yet visible. If it raises, the write is aborted.
    """

    state: Mapping[str, Any] | None = None
    expected_state: Mapping[str, Any] | None = None
    guard: Callable[[], None] = lambda: None

    def next_state(self, current_state: Mapping[str, Any]) -> Mapping[str, Any]:
        if self.expected_state is not None and current_state != self.expected_state:
            raise ConcurrentWriteError(
                "Another run has moved the destination's state since this one read it."
            )
        return current_state if self.state is None else self.state


DEFAULT_COMMIT = Commit()


class Destination(Protocol):
    """A table that is created on first write. New columns are added as nullable."""

    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the latest committed version of the table."""

    def state(self) -> Mapping[str, Any]:
        """Return the latest committed state, which is initially empty."""

    def append(self, df: DataFrame, commit: Commit = DEFAULT_COMMIT) -> None:
        """Append all rows to the table."""

    def overwrite(self, df: DataFrame, commit: Commit = DEFAULT_COMMIT) -> None:
        """Replace all rows. File sinks also drop columns missing from ``df``; database tables keep their definition."""

    def merge(
        self,
        changes_df: DataFrame,
        key_columns: Sequence[str],
        commit: Commit = DEFAULT_COMMIT,
    ) -> int:
        """Apply one upsert or delete per non-null key and return the number of deleted rows.

        An upsert replaces all rows with the same key, or is inserted if none match. Missing columns become
        null in file sinks, while a database may populate them itself. ``changes_df`` may be
        evaluated more than once.
        """

    def save_state(self, commit: Commit) -> None:
        """Commit the state without modifying any rows."""


class Target(Protocol):
    """A collection of destinations, identified by schema and table name."""

    def table(self, schema: str, name: str) -> Destination:
        """Return the named destination table, which may not exist yet."""


def evolve_schema(existing_schema: StructType | None, df: DataFrame) -> StructType:
    """Return the existing schema with inferred types widened to fit ``df`` and new data columns appended."""
    fields = {field.name: field for field in existing_schema or ()}
    for field in df.schema.toNullable():
        if not field.name.startswith(METADATA_PREFIX):
            fields[field.name] = (
                widen_field(fields[field.name], field)
                if field.name in fields
                else field
            )
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the schema, filling missing columns with null and preserving the delete flag."""
    source_types = {field.name: field.dataType for field in df.schema}
    columns = (
        _cast_or_fail(field, source_types.get(field.name)).alias(
            field.name, metadata=field.metadata
        )
        for field in schema
    )
    return df.select(*columns, *([DELETED] if DELETED in source_types else []))


def _cast_or_fail(field: StructField, source_type: DataType | None) -> Column:
    """Cast a column to the field's type. An invalid or lossy cast fails the write."""
    value = column(field.name)
    target_type = field.dataType
    if source_type in (None, NullType()):
        return lit(None).cast(target_type)
    if source_type.simpleString() == target_type.simpleString():
        return value
    cast_error = raise_error(
        f"A value of {field.name} doesn't fit the type {target_type.simpleString()}."
    )
    return coalesce(
        _try_cast_lossless(value, source_type, target_type),
        when(value.isNotNull(), cast_error),
    )


def _try_cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast losslessly or return null. Strings are parsed strictly, and other values must round-trip unchanged."""
    if isinstance(target_type, StringType):
        return (
            to_json(value, LOSSLESS_JSON)
            if is_nested(source_type)
            else value.cast("string")
        )
    if isinstance(source_type, StringType) and (
        type_name := sql_type_name(target_type)
    ):
        exceeds_scale = (
            value.rlike(rf"\.\d{{{target_type.scale}}}0*[1-9]")
            if isinstance(target_type, DecimalType)
            else lit(False)
        )
        return when(~exceeds_scale, SqlType.named(type_name).parse(value))
    converted = value.try_cast(target_type)
    original, round_tripped = (
        to_json(expr, LOSSLESS_JSON) if is_nested(source_type) else expr
        for expr in (value, converted.try_cast(source_type))
    )
    return when(original == round_tripped, converted)
