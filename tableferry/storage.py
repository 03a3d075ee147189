"""Path utilities for Hadoop-compatible file systems, and scratch directories on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tableferry.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# By default, a streaming file source skips files more than a week older than the newest file it has seen.
ALL_FILES_OPTIONS = {"maxFileAge": "36500d"}


class Location:
    """A file or directory accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of directory entries matching a glob pattern."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def count(self, pattern: str = "*") -> int:
        """Count matching entries without fetching their names from the JVM."""
        return len(self._glob(pattern))

    def first_name(self, pattern: str = "*") -> str | None:
        """Return the first matching name in sort order, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[0].getPath().getName() if statuses else None

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last matching name in sort order, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                Location(self.spark, f"{escape_glob(self.path)}/{pattern}")._path
            )
            or []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        parent, _, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{parent}/_{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename without overwriting. Raises ``FileExistsError`` if the target already exists."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}," else char for char in path)


def stream_path(path: str) -> str:
    """Convert a table path to a glob, since a streaming file source only accepts a single file as a pattern."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{escape_glob(parent)}/{{{escape_glob(name)}}}"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate tables, which is accessible to all executors and outlives them.

    Uses the cluster's ``spark.checkpoint.dir``. Only a local session may have no checkpoint directory,
    in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
    return sc.getCheckpointDir()


def unique_folder_path(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Generate a unique path under ``parent``, defaulting to the shared directory."""
    return f"{(parent or shared_folder(spark)).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame as Parquet and read it back. The path must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Intermediate tables for one run, stored in the shared directory so they survive executor loss.

    When used as a context manager, it deletes its directory on exit. Otherwise the
    tables are retained so results can be read later.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = unique_folder_path(spark, label)
        self._tables = 0

    def new_path(self) -> str:
        """Allocate an unused path that is cleaned up with the scratch directory."""
        self._tables += 1
        return f"{self._folder}/{self._tables}"

    def materialize(self, rows: DataFrame) -> DataFrame:
        """Compute the DataFrame once and truncate its lineage."""
        path = self.new_path()
        rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def measure(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize the DataFrame and collect aggregate metrics in the same pass."""
        observation = Observation()
        df = self.materialize(
            rows.observe(
                observation, *(metric.alias(name) for name, metric in metrics.items())
            )
        )
        return df, observation.get

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self._tables:
            folder = Location(self._spark, self._folder)
            folder._files.delete(folder._path, True)
