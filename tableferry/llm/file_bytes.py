"""Stream the raw bytes of arbitrarily large files into Python tasks, from any file system Spark supports.

Spark's binary reader loads a whole file into one value. Its text reader streams, and with Hadoop's
pass-through codec it neither decompresses nor splits a file, so rejoining the lines reconstructs the file.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

_CODEC = "org.apache.hadoop.io.compress.PassthroughCodec"
# CRLF terminates every WARC header line and occurs about once per 64 KiB of compressed data.
_SEPARATOR = b"\r\n"


def read_file_chunks(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Read files with the given extension as chunks, which must reach ``iter_file_streams`` without a shuffle.

    Chunks are delimited by CRLF, so a byte range without one is loaded into memory in full.
    """
    # The option name differs between Hadoop builds.
    options = {
        "io.compression.codecs": _CODEC,
        getattr(spark._jvm, _CODEC).OPT_EXTENSION: extension,
    }
    lines = spark.read.options(**options).text(
        path,
        lineSep=_SEPARATOR.decode(),
        pathGlobFilter=f"*{extension}",
        recursiveFileLookup=True,
    )
    return lines.select(
        "_metadata.file_path",
        "_metadata.file_size",
        col("value").cast("binary").alias("piece"),
    )


def iter_file_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, Iterator[bytes]]]:
    """Yield each file's path, size and ordered chunks within a task. A leading byte order mark is not preserved."""
    for (path, size), runs in groupby(_runs(batches), itemgetter(0, 1)):
        yield path, size, _chunks(path, size, map(itemgetter(2), runs))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, bytes]]:
    """Yield the path, size and joined chunks of each file in each batch."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["file_path"]).run_ends.to_pylist()
        for start, end in zip([0, *run_ends], run_ends):
            joined = _SEPARATOR.join(batch["piece"][start:end].to_pylist())
            yield batch["file_path"][start].as_py(), batch["file_size"][
                start
            ].as_py(), joined


def _chunks(path: str, size: int, runs: Iterable[bytes]) -> Iterator[bytes]:
    """Yield the runs with separators restored. A trailing separator can only be inferred from the file size."""
    remaining_bytes = size
    for index, run in enumerate(runs):
        chunk = _SEPARATOR + run if index else run
        remaining_bytes -= len(chunk)
        yield chunk
    if remaining_bytes - len(_SEPARATOR) in (0, len(BOM_UTF8)):
        yield _SEPARATOR
    elif remaining_bytes not in (0, len(BOM_UTF8)):
        raise OSError(
            f"{size - remaining_bytes} bytes were read from {path}, which has {size}."
        )
