"""Helpers for building idempotent micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.sinks.base import DEFAULT_COMMIT, Commit, Destination
from tableferry.sinks.parquet import ParquetTable
from tableferry.storage import ScratchSpace

BUCKET = "bucket"

_AGGREGATED_VERSION = "folded_version"


def new_ledger(spark: SparkSession, path: str) -> ParquetTable:
    """Return a table for the rows a stream has already processed, partitioned by ``BUCKET``."""
    return ParquetTable(spark, path, partition_by=[BUCKET])


def filter_new_rows(
    batch_df: DataFrame,
    table: Destination,
    key_cols: Sequence[str],
    partition_col: str,
    describe: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the deduplicated batch rows not yet in the table, projected by ``describe`` before the shuffle.

    Duplicates are assumed to match in every column, so only the table partitions present in the batch
    are read. A late row adds one partition to the scan, rather than every partition after it.
    """
    deduplicated_df = describe(batch_df).dropDuplicates(list(key_cols))
    if not table.exists():
        return deduplicated_df
    partition_values = [
        value for (value,) in batch_df.select(partition_col).distinct().collect()
    ]
    existing_df = table.read().filter(col(partition_col).isin(partition_values))
    return deduplicated_df.join(existing_df, list(key_cols), "left_anti").select(
        *deduplicated_df.columns
    )


def upsert_aggregates(
    table: Destination,
    updates_df: DataFrame,
    key_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
    commit: Commit = DEFAULT_COMMIT,
) -> None:
    """Aggregate the updates by key, together with the table's existing rows for those keys, and upsert the result."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols).agg(
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
        )

    if not table.exists():
        table.merge(aggregate_by_key(updates_df), key_cols, commit)
        return
    existing_df = table.read().join(
        updates_df.select(*key_cols).distinct(), list(key_cols), "left_semi"
    )
    with ScratchSpace(updates_df.sparkSession, "fold") as scratch:
        table.merge(
            scratch.materialize(aggregate_by_key(updates_df.unionByName(existing_df))),
            key_cols,
            commit,
        )


def aggregate_incrementally(
    ledger: ParquetTable,
    summary: Destination,
    to_metrics: Callable[[DataFrame], DataFrame],
    key_cols: Sequence[str],
    aggregations: Mapping[str, Callable[[str], Column]],
) -> None:
    """Update the summary with the ledger rows that have not been aggregated yet.

    The ledger version is committed together with the aggregates, so each row is counted exactly once,
    no matter when a crash occurs.
    """
    state = summary.state()
    manifest = ledger.manifest()
    appended_df = ledger.read_appended(state.get(_AGGREGATED_VERSION, 0), manifest)
    upsert_aggregates(
        summary,
        to_metrics(appended_df),
        key_cols,
        aggregations,
        Commit({_AGGREGATED_VERSION: manifest.version}, state),
    )
