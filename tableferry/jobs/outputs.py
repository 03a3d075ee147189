"""Output paths and write helpers for the jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.frames import local_table
from tableferry.plans.journal import Journal
from tableferry.plans.request import SyncRequest
from tableferry.plans.sync import Replicator
from tableferry.sinks.parquet import Warehouse
from tableferry.sources.base import Source
from tableferry.storage import ScratchSpace, unique_folder_path, save_table

OUTPUT_FOLDER_SETTING = "spark.tableferry.outputDir"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the folder set by ``OUTPUT_FOLDER_SETTING``, defaulting to the shared folder."""
    return unique_folder_path(spark, label, spark.conf.get(OUTPUT_FOLDER_SETTING, None))


def create_replicator(source: Source) -> Replicator:
    """Create a replicator from the source into a new, empty warehouse."""
    folder = new_output_path(source.spark, "warehouse")
    return Replicator(
        source,
        Warehouse(source.spark, f"{folder}/tables"),
        Journal(source.spark, f"{folder}/journal"),
    )


def sync_into_new_table(
    source: Source, *requests: SyncRequest, if_absent: str = ""
) -> DataFrame:
    """Run the requests in order against a new warehouse and return the last request's destination table.

    A script without declared columns creates no table unless it outputs at least one row. If no table was
    created, return an empty DataFrame with the schema ``if_absent``.
    """
    replicator = create_replicator(source)
    for request in requests:
        replicator.run(request).raise_unless_completed()
    destination = replicator.destination(requests[-1])
    return (
        destination.read()
        if destination.exists()
        else local_table(source.spark, [], if_absent)
    )


def save_result(
    spark: SparkSession, label: str, compute: Callable[[ScratchSpace], DataFrame]
) -> DataFrame:
    """Run ``compute`` with a scratch space, save its result, and clean up the intermediate tables."""
    with ScratchSpace(spark, f"{label}-work") as scratch:
        return save_table(compute(scratch), new_output_path(spark, label))
