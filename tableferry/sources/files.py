"""Sources backed by files, Spark catalog tables or DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tableferry.functions.options import DEFAULT_SCHEMA
from tableferry.sources.base import ReadOptions, Stream
from tableferry.storage import Location


class FolderSource:
    """A source that exposes each ``TABLE.FORMAT`` file or subdirectory of ``folder`` as a stream.

    Files don't declare keys, so ``keys`` maps table names to key columns. ``schemas`` maps table names
    to known schemas, skipping schema inference. ``tables`` restricts which tables are listed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        keys: Mapping[str, Sequence[str]] | None = None,
        schemas: Mapping[str, StructType | str] | None = None,
        tables: Collection[str] | None = None,
        schema_name: str = DEFAULT_SCHEMA,
        file_format: str = "parquet",
        read_options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Location(spark, folder)
        self.identity = self._folder.path
        self._keys = keys or {}
        self._schemas = schemas or {}
        self._tables = tables
        self._prefix = f"{schema_name}-"
        self._format = file_format
        self._read_options = read_options or {}

    def stream_names(self) -> list[str]:
        table_names = (
            name.removesuffix(f".{self._format}")
            for name in self._folder.names(f"*.{self._format}")
        )
        return [
            self._prefix + table
            for table in table_names
            if self._tables is None or table in self._tables
        ]

    def open(self, name: str, options: ReadOptions = ReadOptions()) -> Stream:
        table = name.removeprefix(self._prefix)
        path = f"{self._folder.path}/{table}.{self._format}"
        df = self.spark.read.load(
            path, self._format, self._schemas.get(table), **self._read_options
        )
        return Stream(name, df, self._keys.get(table, ()))


class CatalogSource:
    """A source for the tables of one Spark catalog database. ``keys`` maps table names to key columns."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.identity = f"catalog:{database}"
        self._database = database
        self._keys = keys or {}

    def stream_names(self) -> list[str]:
        tables = self.spark.catalog.listTables(self._database)
        return [
            f"{self._database}-{table.name}"
            for table in tables
            if not table.isTemporary
        ]

    def open(self, name: str, options: ReadOptions = ReadOptions()) -> Stream:
        table = name.removeprefix(f"{self._database}-")
        return Stream(
            name,
            self.spark.table(f"{self._database}.`{table}`"),
            self._keys.get(table, ()),
        )


class FrameSource:
    """A source that wraps existing DataFrames, for any other input Spark can read."""

    def __init__(
        self,
        spark: SparkSession,
        streams: Iterable[Stream],
        identity: str | None = None,
    ) -> None:
        self.spark = spark
        self.identity = identity
        self._streams = {stream.name: stream for stream in streams}

    def stream_names(self) -> list[str]:
        return list(self._streams)

    def open(self, name: str, options: ReadOptions = ReadOptions()) -> Stream:
        return self._streams[name]
