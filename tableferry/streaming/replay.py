"""Replay a stored table as a stream to backfill a streaming table from historical data."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tableferry.storage import ALL_FILES_OPTIONS, Location

BATCHES = 3
_FILES = "*.parquet"


@dataclass(frozen=True)
class ReplaySource:
    """A folder of Parquet files, streamed in place with an explicit schema."""

    folder: Location
    schema: StructType

    @classmethod
    def of(
        cls, table: Location, schema: StructType, order_col: str, staging_path: str
    ) -> ReplaySource:
        """Create a source. Streams read whole files, so a single-file table is first split into ``staging_path``."""
        if table.count(_FILES) > 1:
            return cls(table, schema)
        df = table.spark.read.schema(schema).parquet(table.path)
        df.repartitionByRange(BATCHES, order_col).write.parquet(staging_path)
        return cls(Location(table.spark, staging_path), schema)

    def stream(self, *, first_file_only: bool = False) -> DataFrame:
        reader = self.folder.spark.readStream.schema(self.schema).options(
            **ALL_FILES_OPTIONS
        )
        reader = reader.option(
            "maxFilesPerTrigger", ceil(self.folder.count(_FILES) / BATCHES)
        )
        file_glob = self.folder.first_name(_FILES) if first_file_only else _FILES
        return reader.parquet(self.folder.path, pathGlobFilter=file_glob)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start from the checkpoint, process all available data, and stop."""
    writer.option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start().awaitTermination()


def backfill(
    build_writer: Callable[..., DataStreamWriter],
    sources: Sequence[ReplaySource],
    checkpoint: str,
) -> None:
    """Stream the first file of each source, then resume from the checkpoint with the remaining files."""
    for first_file_only in (True, False):
        run_available_now(
            build_writer(
                *(source.stream(first_file_only=first_file_only) for source in sources)
            ),
            checkpoint,
        )
