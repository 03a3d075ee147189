"""Column rules: strip the reader's metadata columns, then drop and rename columns.

Name matching is always case-sensitive. ``DataFrame.drop`` ignores case and ``withColumnsRenamed`` cascades
renames, so the rules are resolved to a single projection, which Spark pushes down to the scan.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    map_filter,
    map_keys,
    map_values,
    transform,
    try_element_at,
)

from tableferry.functions.expressions import (
    bind,
    null_safe_contains,
    map_from_arrays_last_wins,
    string_array,
    string_map,
)

METADATA_PREFIX = "_sdc_"


@dataclass(frozen=True)
class ColumnRules:
    """Source columns to drop, and renames to apply simultaneously to the remaining columns.

    Names can be swapped, chained renames don't cascade and unknown names are ignored. On a name
    collision, the later source column takes precedence.
    """

    drop: Collection[str] = ()
    rename: Mapping[str, str] = field(default_factory=dict)

    def resolve(self, source_names: Iterable[str]) -> dict[str, str]:
        """Return an ordered mapping from output column name to source column name."""
        retained_names = (
            name
            for name in source_names
            if not name.startswith(METADATA_PREFIX) and name not in self.drop
        )
        return {self.rename.get(name, name): name for name in retained_names}

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the rules to a DataFrame's columns."""
        return select_exactly(df, self.resolve(df.columns))

    def apply_to_names(self, names: Column) -> Column:
        """Apply the rules to an array of column names, such as a list of key columns."""
        retained_names = F.filter(
            names,
            lambda name: is_data_name(name)
            & ~null_safe_contains(string_array(self.drop), name),
        )
        renames = string_map(self.rename)
        return array_distinct(
            transform(
                retained_names,
                lambda name: coalesce(try_element_at(renames, name), name),
            )
        )

    def apply_to_members(self, record: Column) -> Column:
        """Apply the rules to the keys of a map, for records without a fixed schema."""
        if not self.rename:
            return _filter_members(record, string_array(self.drop))
        return project_members(record, string_array(self.drop), string_map(self.rename))


def select_exactly(df: DataFrame, output_to_source: Mapping[str, str]) -> DataFrame:
    """Select one column per output name, matching source column names case-sensitively."""
    aliases = {name: f"_{index}" for index, name in enumerate(df.columns)}
    aliased = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return aliased.select(
        *(aliases[source] for source in output_to_source.values())
    ).toDF(*output_to_source)


def data_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-metadata columns."""
    return list(ColumnRules().resolve(df.columns))


def strip_metadata(df: DataFrame) -> DataFrame:
    """Drop the columns whose names start with ``_sdc_``."""
    return ColumnRules().apply(df)


def drop_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Drop the given columns, matching names case-sensitively."""
    return select_exactly(df, {name: name for name in df.columns if name not in names})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. On a name collision, the later column takes precedence."""
    return select_exactly(df, {mapping.get(name, name): name for name in df.columns})


def is_data_name(name: Column) -> Column:
    """Check whether a string value names a data column rather than a metadata column."""
    return ~name.startswith(METADATA_PREFIX)


def project_members(record: Column, drop: Column, rename: Column) -> Column:
    """Apply per-row column rules to the keys of a map, preserving entry order.

    ``drop`` is an array of names and ``rename`` is a map from old name to new name.
    """

    def rename_keys(members: Column) -> Column:
        new_names = transform(
            map_keys(members), lambda name: coalesce(try_element_at(rename, name), name)
        )
        return bind(
            new_names,
            lambda names: map_from_arrays_last_wins(names, map_values(members)),
        )

    return bind(_filter_members(record, drop), rename_keys)


def _filter_members(record: Column, drop: Column) -> Column:
    return map_filter(
        record, lambda name, _: is_data_name(name) & ~null_safe_contains(drop, name)
    )
