"""Parquet destinations with atomic writes.

Spark can't overwrite a directory it is reading from, and a failed overwrite loses the existing data. So
every write goes to a new directory and becomes visible only when a small, versioned manifest is published.
The manifest holds the table's paths, schema and state, so all three are committed together.
Data is never modified or deleted in place. Publishing relies on the file system's atomic rename.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, substring_index
from pyspark.sql.types import StructType

from tableferry.functions.expressions import column
from tableferry.operators.frames import local_table, broadcast_if_small
from tableferry.operators.keys import latest_per_key, filter_to_key_range
from tableferry.sinks.base import (
    DELETED,
    DEFAULT_COMMIT,
    Commit,
    ConcurrentWriteError,
    conform_to_schema,
    evolve_schema,
)
from tableferry.storage import Location

# Uses Hive-style partition naming so Spark can read the partitioned output of several writes in one scan.
_FOLDER_PREFIX = "_sdc_write=v"
# Shuffled rows take eight bytes per column, even for nulls. Above this limit, clustering by key isn't worth the cost.
MAX_SORTED_COLUMNS = 100


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version.

    ``paths`` are directories or files relative to the table's data directory. If the version is an append,
    ``appended`` is the directory it added.
    """

    version: int = 0
    schema: StructType | None = None
    paths: Sequence[str] = ()
    state: Mapping[str, Any] = field(default_factory=dict)
    appended: str | None = None


class ParquetTable:
    """A ``Destination`` backed by a Parquet directory. Tables with ``partition_by`` don't support merges."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = list(partition_by)
        self._data = f"{self.path}/data"
        self._manifests = Location(spark, f"{self.path}/manifests")

    def manifest(self, version: int | None = None) -> Manifest:
        """Load the manifest for the given version, defaulting to the latest."""
        if version is None:
            version = int(
                (self._manifests.last_name("[0-9]*.json") or "0").removesuffix(".json")
            )
        if version == 0:
            return Manifest()
        payload = json.loads(self._manifest_file(version).read_text())
        schema = payload["schema"] and StructType.fromJson(payload["schema"])
        return Manifest(
            version, schema, payload["paths"], payload["state"], payload["appended"]
        )

    def exists(self) -> bool:
        return self.manifest().schema is not None

    def state(self) -> Mapping[str, Any]:
        return self.manifest().state

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        manifest = self.manifest(version)
        if manifest.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        return self._scan(manifest.paths, manifest.schema)

    def read_appended(self, after_version: int, end_manifest: Manifest) -> DataFrame:
        """Read the rows appended between two versions, ignoring rewrites from compaction."""
        folders = (
            self.manifest(version).appended
            for version in range(after_version + 1, end_manifest.version + 1)
        )
        return self._scan([folder for folder in folders if folder], end_manifest.schema)

    def append(self, df: DataFrame, commit: Commit = DEFAULT_COMMIT) -> None:
        base = self.manifest()
        schema = evolve_schema(base.schema, df)
        folder = self._write(base, df, schema)
        self._publish(
            base,
            commit,
            schema,
            [*self._widened_paths(base, schema), folder],
            appended=folder,
        )

    def overwrite(self, df: DataFrame, commit: Commit = DEFAULT_COMMIT) -> None:
        base = self.manifest()
        schema = evolve_schema(None, df)
        self._publish(base, commit, schema, [self._write(base, df, schema)])

    def merge(
        self, changes: DataFrame, key: Sequence[str], commit: Commit = DEFAULT_COMMIT
    ) -> int:
        """Apply upserts and deletes, and return the number of deleted rows.

        Only files containing a changed key are rewritten, range-partitioned to keep the data clustered by key.
        Tables wider than ``MAX_SORTED_COLUMNS`` skip the sort, and only their keys are shuffled
        as long as the set of replaced keys is small enough to broadcast.
        """
        if self.partition_by:
            raise ValueError(
                "A partitioned table can only be appended to or overwritten."
            )
        base = self.manifest()
        if base.schema and (
            missing := [name for name in key if name not in base.schema.names]
        ):
            raise ValueError(
                f"The table lacks the key columns {missing}, so no change could match its rows."
            )
        schema = evolve_schema(base.schema, changes)
        key_needs_cast = any(
            changes.schema[name].dataType != schema[name].dataType for name in key
        )
        changes = conform_to_schema(changes, schema)
        if key_needs_cast:
            # Deduplicate: distinct keys such as "7" and "07" can collide once cast to the table's type.
            changes = latest_per_key(changes, key)
        output_df = (
            changes.filter(~col(DELETED)).drop(DELETED)
            if DELETED in changes.columns
            else changes
        )
        touched, untouched, deleted_count = self._split_files(
            self._widened_paths(base, schema), schema, changes, key
        )
        if touched:
            output_df = _merge_rows(
                self._scan(touched, schema),
                changes.select(*map(column, key)),
                output_df,
            )
        self._publish(
            base, commit, schema, [*untouched, self._write(base, output_df, schema)]
        )
        return deleted_count

    def save_state(self, commit: Commit) -> None:
        base = self.manifest()
        self._publish(base, commit, base.schema, base.paths)

    def compact(self) -> None:
        """Compact small files by rewriting the table into evenly sized files."""
        base = self.manifest()
        df = self.read(base.version).hint("rebalance", *self.partition_by)
        self._publish(
            base, DEFAULT_COMMIT, base.schema, [self._write(base, df, base.schema)]
        )

    def unused_folders(self) -> list[str]:
        """List data directories used only by old versions or aborted writes, for a retention job to delete."""
        latest = self.manifest()
        in_use = {path.partition("/")[0] for path in latest.paths}
        names = Location(self.spark, self._data).names(f"{_FOLDER_PREFIX}*")
        # Skip directories for later versions, since those writes may still be in progress.
        candidates = (
            n
            for n in names
            if int(n.removeprefix(_FOLDER_PREFIX).partition("-")[0]) <= latest.version
        )
        return [f"{self._data}/{name}" for name in candidates if name not in in_use]

    def _widened_paths(self, base: Manifest, schema: StructType) -> Sequence[str]:
        """Return the table's paths, first rewriting the data if the schema widens a column type."""
        if all(
            existing.dataType == schema[existing.name].dataType
            for existing in base.schema or ()
        ):
            return base.paths
        return [self._write(base, self._scan(base.paths, base.schema), schema)]

    def _split_files(
        self,
        paths: Sequence[str],
        schema: StructType,
        changes: DataFrame,
        key: Sequence[str],
    ) -> tuple[Sequence[str], Sequence[str], int]:
        """Return the files containing a changed key, the untouched paths, and the count of rows matched by deletes.

        Only directories with a touched file are expanded, so the manifest doesn't grow to list every file.
        """
        if not paths:
            return [], [], 0
        target_df = filter_to_key_range(self._scan(paths, schema), changes, key)
        key_cols = list(map(column, key))
        relative_path = substring_index(
            target_df.metadataColumn("_metadata")["file_path"], "/", -2
        )
        stored = target_df.select(*key_cols, relative_path.alias("_sdc_file"))
        changed = changes.select(
            *key_cols,
            DELETED if DELETED in changes.columns else lit(False).alias(DELETED),
        )
        deleted_per_file = dict(
            stored.join(changed, list(key))
            .groupBy("_sdc_file")
            .agg(count_if(DELETED))
            .collect()
        )
        touched_folders = {name.partition("/")[0] for name in deleted_per_file}
        entries = (
            entry
            for path in paths
            for entry in (self._files_in(path) if path in touched_folders else [path])
        )
        untouched = [entry for entry in entries if entry not in deleted_per_file]
        return list(deleted_per_file), untouched, sum(deleted_per_file.values())

    def _files_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in Location(self.spark, f"{self._data}/{folder}").names(
                "*.parquet"
            )
        ]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return local_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema)
        locations = [f"{self._data}/{path}" for path in paths]
        if not self.partition_by:
            return reader.parquet(*locations)
        return (
            reader.option("basePath", self._data)
            .parquet(*locations)
            .select(*map(column, schema.names))
        )

    def _write(self, base: Manifest, df: DataFrame, schema: StructType) -> str:
        """Write the DataFrame to a new, uncommitted directory and return the directory name."""
        folder = f"{_FOLDER_PREFIX}{base.version + 1}-{uuid.uuid4().hex}"
        conform_to_schema(df, schema).write.partitionBy(*self.partition_by).parquet(
            f"{self._data}/{folder}"
        )
        return folder

    def _publish(
        self,
        base: Manifest,
        commit: Commit,
        schema: StructType | None,
        paths: Sequence[str],
        appended: str | None = None,
    ) -> None:
        payload = {
            "schema": schema and schema.jsonValue(),
            "paths": list(paths),
            "state": commit.next_state(base.state),
            "appended": appended,
        }
        commit.guard()
        try:
            self._manifest_file(base.version + 1).publish_text(json.dumps(payload))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another writer committed to {self.path} first."
            ) from error

    def _manifest_file(self, version: int) -> Location:
        return self._manifests / f"{version:012d}.json"


class Warehouse:
    """A ``Target`` with one directory per schema and one ``ParquetTable`` per table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, schema: str, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.path}/{_folder_name(schema)}/{_folder_name(name)}"
        )


def _merge_rows(
    target_df: DataFrame, changed_keys: DataFrame, upserts_df: DataFrame
) -> DataFrame:
    """Union the upserts with the existing rows whose keys are not in ``changed_keys``."""
    key = changed_keys.columns
    if len(target_df.columns) <= MAX_SORTED_COLUMNS:
        return (
            target_df.join(changed_keys, key, "left_anti")
            .unionByName(upserts_df)
            .orderBy(*map(column, key))
        )
    matched_keys = changed_keys.join(
        target_df.select(*map(column, key)), key, "left_semi"
    )
    return target_df.join(
        broadcast_if_small(matched_keys), key, "left_anti"
    ).unionByName(upserts_df)


def _folder_name(name: str) -> str:
    """Percent-encode an identifier as a directory name, preventing path traversal."""
    if not name:
        raise ValueError("Schema and table names can't be empty.")
    return quote(name, safe="").replace(".", "%2E")
