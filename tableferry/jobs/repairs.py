"""Jobs that repair or rebuild a destination after a load."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit, when

from tableferry.jobs import inputs
from tableferry.jobs.locations import (
    CHANGES_STREAM,
    EXCLUDED_COLUMNS,
    RENAMES,
    get_columns_except,
)
from tableferry.jobs.outputs import create_replicator, new_output_path
from tableferry.logs.rebuild import rebuild_destinations
from tableferry.operators.columns import ColumnRules
from tableferry.operators.frames import union_all
from tableferry.operators.transforms import RowScript
from tableferry.plans.positions import REPLAYED
from tableferry.plans.repair import repair_table
from tableferry.plans.request import SyncRequest
from tableferry.sinks.parquet import ParquetTable

logger = logging.getLogger(__name__)

SEAT_COLUMNS = {"location_id": None, "status": None, "rent_per_seat": "double"}
SEAT_SCRIPT = """
def transform(record):
    if record["status"] == "draft":
        return None
    seats = record["capacity"]
    rent_per_seat = record["monthly_rent"] / seats
    return {"location_id": record["location_id"], "status": record["status"], "rent_per_seat": rent_per_seat}
"""
CORRECTED_SEAT_SCRIPT = SEAT_SCRIPT.replace(
    'record["capacity"]', 'record["capacity"] or 1'
)


def repair_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of ``dim_locations`` by applying only its diff against the snapshot, and return each row's action."""
    folder = new_output_path(spark, "repair")
    rules = ColumnRules(EXCLUDED_COLUMNS, RENAMES)
    source, stale_dim = inputs.read_tables(
        spark, data_dir, "source_locations", "dim_locations"
    )
    destination = ParquetTable(spark, f"{folder}/dim_locations")
    destination.overwrite(stale_dim)
    repair = repair_table(source, rules, ["id"], destination, f"{folder}/findings")
    logger.info(
        "Inserted %d, updated %d, deleted %d.",
        repair.rows_inserted,
        repair.rows_updated,
        repair.rows_deleted,
    )
    if repair_table(
        source, rules, ["id"], destination, f"{folder}/recheck"
    ).changed_anything:
        raise RuntimeError(
            "The destination still differed from its source after the repair."
        )
    return repair.actions.join(destination.read(), "id", "left")


def replay_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the feed with a faulty script, replay rejected rows with a corrected one, and report row outcomes."""
    replicator = create_replicator(inputs.source(spark, data_dir, "location_changes"))
    request = SyncRequest(
        stream=CHANGES_STREAM,
        dest_table="seats",
        method="LOG_BASED",
        write_mode="upsert",
        hard_delete=True,
        drop_columns=get_columns_except(
            "location_id", "status", "monthly_rent", "capacity"
        ),
        transform=RowScript(SEAT_SCRIPT, SEAT_COLUMNS),
        sync_id="seats",
        replayable=True,
    )
    replicator.run(request).raise_unless_completed()
    corrected_request = replace(
        request, transform=RowScript(CORRECTED_SEAT_SCRIPT, SEAT_COLUMNS)
    )
    replicator.replay_rejects(corrected_request).raise_unless_completed()
    if (
        replicator.replay_rejects(corrected_request)
        .raise_unless_completed()
        .rows_upserted
    ):
        raise RuntimeError("A second replay loaded rows.")

    positions = replicator.positions(request, "seats", ["location_id"]).latest()
    outcome = when(col(REPLAYED), "replayed").otherwise("loaded")
    loaded = (
        replicator.destination(request)
        .read()
        .join(positions, "location_id")
        .withColumn("outcome", outcome)
    )
    record_fields = inline(
        array(from_json("record_json", "location_id bigint, status string"))
    )
    rejected = replicator.journal.rejects().select(
        "lsn", lit("rejected").alias("outcome"), record_fields
    )
    return union_all([loaded, rejected]).select(
        "lsn", "location_id", "outcome", "status", "rent_per_seat"
    )


def run_stored_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every destination from the stored requests that have no transform script, using their tap output."""
    tables = inputs.read_tables(
        spark, data_dir, "sync_requests", "sync_runs", "tap_lines"
    )
    return rebuild_destinations(*tables, new_output_path(spark, "rebuilt")).rows
