"""Helpers for building small tables and comparing results."""

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal
from functools import cached_property
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from tableferry.operators.frames import local_table

# Disable auto-broadcast and partition coalescing so that small tables get the same query plans as large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class InputTables:
    """A directory of Parquet input tables, readable as Python rows or through DuckDB."""

    def __init__(self, folder: Path, is_made_up: bool = False):
        self.folder = str(folder)
        self.is_made_up = is_made_up
        self._rows = {}

    def __getitem__(self, name):
        if name not in self._rows:
            rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
            self._rows[name] = [SimpleNamespace(**row) for row in rows]
        return self._rows[name]

    @cached_property
    def database(self):
        connection = duckdb.connect()
        for file in Path(self.folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection


class ComparableJson:
    """A JSON value whose equality ignores formatting. Integers, floats and booleans are treated as distinct."""

    def __init__(self, value, ordered=False):
        self._text = json.dumps(value, sort_keys=not ordered)

    def __eq__(self, other):
        return isinstance(other, ComparableJson) and self._text == other._text

    def __hash__(self):
        return hash(self._text)

    def __repr__(self):
        return self._text


def create_df(spark, schema, *rows):
    return local_table(spark, rows, schema)


def collect_rows(df, **converters):
    """Collect rows as tuples, applying each named column's converter to its non-null values."""
    return [
        tuple(
            (
                converters[name](value)
                if name in converters and value is not None
                else value
            )
            for name, value in row.items()
        )
        for row in df.toArrow().to_pylist()
    ]


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = Counter(
        map(
            _to_comparable, actual if isinstance(actual, list) else collect_rows(actual)
        )
    )
    expected_counts = Counter(map(_to_comparable, expected))
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _to_comparable(value):
    match value:
        case dict():
            return tuple(map(_to_comparable, value.values()))
        case list() | tuple():
            return tuple(map(_to_comparable, value))
        case float():
            return "NaN" if math.isnan(value) else value
        case bool():
            return str(value)
        case Decimal():
            return value.normalize() if len(value.as_tuple().digits) < 28 else value
    return value


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
