"""DataFrame helpers that control partitioning, join strategy and expression evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    inline,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REPARTITION_SETTING = "spark.tableferry.spreadPartitions"
MAX_BROADCAST_BYTES_SETTING = "spark.tableferry.maxLookupBytes"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 2**20


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how they are used downstream.

    Catalyst inlines a regular column's expression into every filter that references it, which would
    parse a document once per reference. Generator output is never inlined.
    """
    fields = (expression.alias(name) for name, expression in columns.items())
    return rows.select("*", inline(array(struct(*fields))))


def repartition_if_configured(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the partition count in ``REPARTITION_SETTING`` before expensive per-row work.

    This is a no-op if the setting is unset. The shuffle pays off for non-splittable inputs, such as a single gzip file.
    """
    num_partitions = rows.sparkSession.conf.get(REPARTITION_SETTING, None)
    return rows.repartition(int(num_partitions), *keys) if num_partitions else rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is within the configured limit."""
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )
    size_bytes = df.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed DataFrame.

    Adaptive query execution splits a skewed partition only if both sides are shuffled for the join
    itself. This hides the aggregate's output partitioning, which Spark would otherwise reuse.
    """
    return aggregated_df.select(inline(array(struct("*"))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame via Arrow, so reading it doesn't require a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
