"""Helpers for running vectorized code in Spark tasks over size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.llm.arrays import differs_from_previous

BLOCK_BYTES = 2**19
_OUTPUT_BYTES = 2**21
_INPUT_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_INPUT_BYTES = "4m"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless the session already configures it.

    Text data fills default-sized batches, and executors hold several off-heap copies of each batch.
    The setting must remain in place because results are evaluated lazily.
    """
    if spark.conf.get(_INPUT_BYTES_SETTING, None) is None:
        spark.conf.set(_INPUT_BYTES_SETTING, _INPUT_BYTES)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices of about ``block_bytes`` each, without splitting any text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    block_starts = np.flatnonzero(
        differs_from_previous(end_offsets // block_bytes)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*block_starts, len(texts)]))


def make_text_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF for a text column. ``func_factory`` runs once per task to build the per-block function."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                yield func(texts[block])
            pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns in schema order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for columns in func(batch for batch in batches if batch.num_rows):
            buffer.append(pa.record_batch(list(columns), schema=arrow_schema))
            buffered_bytes += buffer[-1].get_total_buffer_size() + 1024
            if buffered_bytes >= _OUTPUT_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
) -> DataFrame:
    """Group rows by integer keys and apply ``func`` to each group. The caller must bound the group size.

    Each Arrow batch holds many groups, which makes small groups much cheaper than with ``applyInArrow``.
    """
    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys)
    return map_batches(
        sorted_df,
        lambda batches: map(func, _align_batches_to_groups(batches, keys)),
        schema,
    )


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    group_slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[key].to_numpy() for key in keys]
        group_starts = np.flatnonzero(
            np.any([differs_from_previous(column) for column in key_columns], axis=0)
        ).tolist()
        for start, end in pairwise([*group_starts, batch.num_rows]):
            key = [column[start] for column in key_columns]
            if group_slices and key != current_key:
                yield pa.concat_batches(group_slices)
                group_slices = []
            group_slices.append(batch[start:end])
            current_key = key
    if group_slices:
        yield pa.concat_batches(group_slices)
