"""Jobs that process message logs and the sync states they contain."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    inline,
    isnotnull,
    json_object_keys,
    length,
    lit,
    struct,
    to_json,
    try_element_at,
    try_parse_json,
)

from tableferry.functions import jsons
from tableferry.functions.expressions import column
from tableferry.jobs.inputs import MIDPOINT_DATE, read, read_tables
from tableferry.jobs.outputs import new_output_path, save_result
from tableferry.logs import profile, records, rewrite, states, validation
from tableferry.logs.changes import LINEAGE_COLUMNS, StreamMirror, stream_bookmark
from tableferry.logs.messages import LINE_ID, classify_lines, deduplicate_by_line_id
from tableferry.logs.tables import LogTables, decode_records
from tableferry.operators import conversion
from tableferry.operators.columns import ColumnRules
from tableferry.operators.frames import broadcast_if_small, repartition_if_configured
from tableferry.operators.outcomes import kept_rows
from tableferry.operators.transforms import RowScript
from tableferry.plans.preview import DEFAULT_PREVIEW_ROWS
from tableferry.session import exact_column_names
from tableferry.sinks.log_files import export_table, write_job_logs
from tableferry.sinks.parquet import ParquetTable
from tableferry.sources.log_files import LogSource, read_job_logs
from tableferry.storage import save_table

logger = logging.getLogger(__name__)

INVOICES_STREAM = "public-invoices"
INVOICE_SCHEMA = {
    "properties": {
        "id": {"type": "integer"},
        "company_id": {"type": "integer"},
        "status": {"type": "string"},
        "amount": {"type": "number"},
        "paid": {"type": "boolean"},
        "due_on": {"type": "string", "format": "date"},
        "tags": {"type": "array", "items": {"type": "string"}},
        "updated_at": {"type": "string", "format": "date-time"},
    },
    "required": ["id", "company_id", "status", "amount"],
}

DESTINATION_COLUMN_RULES = ColumnRules(
    drop=("email", "memo"),
    rename={"id": "source_id", "company_id": "id", "updated_at": "modified_at"},
)

LIVENESS_SCRIPT = """
def transform(record):
    if "id" not in record or record.get("status") == "draft":
        return None
    return {"source_id": record["id"], "is_live": record.get("status") == "active"}
"""


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logs as text files, read them back in line order, and classify every line."""
    folder = new_output_path(spark, "log-files")
    write_job_logs(read(spark, data_dir, "tap_lines"), folder)
    return classify_lines(read_job_logs(spark, folder)).select(
        "job_id",
        col("line_no").alias("seq"),
        isnotnull("message_type").alias("is_message"),
        "message_type",
        "stream",
        length("line_text").alias("line_chars"),
    )


def export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the locations as a message log, then decode the files using their embedded schema."""
    folder = new_output_path(spark, "exported-log")
    stream = "public-locations"
    export_table(
        repartition_if_configured(read(spark, data_dir, "source_locations")),
        stream,
        ["location_id"],
        folder,
    )
    decoded = kept_rows(LogSource(spark, folder).records(stream, keep=["line_text"]))
    return decoded.select(*decoded.columns[1:], "line_text")


def decode_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the invoice records of all jobs as a typed table."""
    invoices = decode_records(
        read(spark, data_dir, "tap_lines"),
        INVOICES_STREAM,
        INVOICE_SCHEMA,
        keep=LINE_ID,
    )
    return save_table(
        deduplicate_by_line_id(invoices), new_output_path(spark, "invoices")
    )


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count decoded invoices with a missing or invalid value in each required column, by destination column name."""
    invoices = deduplicate_by_line_id(
        decode_records(
            read(spark, data_dir, "tap_lines"),
            INVOICES_STREAM,
            INVOICE_SCHEMA,
            keep=LINE_ID,
        )
    )
    return conversion.check_required(
        ColumnRules(rename={"id": "invoice_id"}).apply(invoices)
    )


def load_log_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logs of successful runs into one table per sync and stream, using the keys declared in the logs."""
    tables = LogTables(spark, new_output_path(spark, "log-tables"))
    tables.load(*read_tables(spark, data_dir, "tap_lines", "sync_runs"))
    return tables.rows()


def sync_log_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all syncs' invoices from saved bookmarks into one typed table in two loads, with schema evolution."""
    folder = new_output_path(spark, "invoices")
    lines, runs, saved_states = read_tables(
        spark, data_dir, "tap_lines", "sync_runs", "saved_states"
    )
    table, bookmarks, rejects = (
        ParquetTable(spark, f"{folder}/{name}")
        for name in ("rows", "positions", "rejects")
    )
    bookmarks.overwrite(
        saved_states.select(
            "sync_id",
            stream_bookmark(col("state_json"), INVOICES_STREAM).alias("bookmark"),
        )
    )
    mirror = StreamMirror(INVOICES_STREAM, ["id"], table, bookmarks, rejects)
    is_before_midpoint = col("started_at") < lit(MIDPOINT_DATE).cast("timestamp_ntz")
    for run_batch in (
        runs.filter(is_before_midpoint),
        runs.filter(~is_before_midpoint),
    ):
        mirror.load(lines, run_batch)

    with exact_column_names(spark):
        invoices = table.read()
        fields = (
            column(name)
            for name in sorted(set(invoices.columns) - LINEAGE_COLUMNS.keys())
        )
        record_json = to_json(struct(*fields), {"ignoreNullFields": "true"}).alias(
            "record_json"
        )
        serialized = invoices.select(
            *(
                col(internal_name).alias(name)
                for internal_name, name in LINEAGE_COLUMNS.items()
            ),
            "id",
            record_json,
        )
        serialized = save_table(
            serialized.join(broadcast_if_small(bookmarks.read()), "sync_id", "left"),
            f"{folder}/described",
        )
    field_names = json_object_keys("record_json").alias("field_names")
    return serialized.select(
        "sync_id", "id", *LINE_ID, "bookmark", field_names, "record_json"
    )


def transform_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the logs to strip metadata, use company and id as the upsert key, and type amounts as decimals."""
    options = rewrite.LogOptions(
        upsert_key=["company_id", "id"], sql_types={"amount": "numeric(12,2)"}
    )
    rewritten = rewrite.transform_log(read(spark, data_dir, "tap_lines"), options)
    return save_table(rewritten, new_output_path(spark, "rewritten-logs"))


def transform_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rename columns in the logs, updating each schema's columns, required fields and key to match."""
    rewritten = rewrite.transform_log(
        read(spark, data_dir, "tap_lines"), rewrite.LogOptions(DESTINATION_COLUMN_RULES)
    )
    return save_table(rewritten, new_output_path(spark, "rewritten-logs"))


def transform_log_scripted(
    spark: SparkSession, data_dir: str, script: str = LIVENESS_SCRIPT
) -> DataFrame:
    """Apply a row script to the logs, updating each schema to match the script's output."""
    lines = read(spark, data_dir, "tap_lines")
    row_script = RowScript(script, inherit_by_name=False)
    rewrite_logs = partial(
        rewrite.transform_log_with_script,
        lines,
        rewrite.LogOptions(shorten_keys=True),
        row_script,
    )
    return save_result(spark, "rewritten-logs", rewrite_logs)


def project_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop PII fields and apply the destination column names to every record, regardless of its schema."""
    modified_at = jsons.as_string(
        try_parse_json(try_element_at("fields", lit("modified_at")))
    )
    projected = records.project_records(
        read(spark, data_dir, "tap_lines"), DESTINATION_COLUMN_RULES
    )
    return projected.select(
        *LINE_ID,
        "stream",
        "field_names",
        modified_at.alias("modified_at"),
        "record_json",
    )


def preview_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 non-draft records of each job, with the email field dropped."""

    def is_not_draft(record: Column) -> Column:
        return ~jsons.as_string(try_element_at(record, lit("status"))).eqNullSafe(
            "draft"
        )

    return records.preview_records(
        read(spark, data_dir, "tap_lines"),
        ColumnRules(drop=["email"]),
        is_not_draft,
        DEFAULT_PREVIEW_ROWS,
    )


def validate_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that violate the active schema and return their validation errors."""
    result = validation.quarantine_invalid_records(
        read(spark, data_dir, "tap_lines"), new_output_path(spark, "invalid-records")
    )
    logger.info(
        "%d records are valid and %d quarantined.",
        result.valid_records,
        result.quarantined_records,
    )
    return result.quarantine.select(*LINE_ID, inline("faults"), "stream")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the schema's required fields, per job and stream."""
    return validation.check_required_fields(read(spark, data_dir, "tap_lines"))


def count_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, deletes and schema messages per job and stream."""
    return profile.count_records(read(spark, data_dir, "tap_lines"))


def observed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns observed in each job's records."""
    return profile.observed_columns(read(spark, data_dir, "tap_lines"))


def infer_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's JSON type from all of a sync's records, and report it with the type of its first value."""
    return profile.infer_field_types(
        *read_tables(spark, data_dir, "tap_lines", "sync_runs")
    )


def approx_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's cardinality to help choose upsert keys."""
    return profile.field_profile(read(spark, data_dir, "tap_lines"))


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column and type changes in the schemas emitted by each sync's tap."""
    return profile.schema_drift(*read_tables(spark, data_dir, "tap_lines", "sync_runs"))


def last_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last state acknowledged by each run's target, with its end position."""
    return states.last_run_state(read(spark, data_dir, "sync_runs"))


def state_bookmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each sync's saved state into one row per bookmark."""
    return states.state_bookmarks(read(spark, data_dir, "saved_states"))


def commit_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each sync's latest acknowledged state into a copy of the state store."""
    store = ParquetTable(spark, new_output_path(spark, "state-store"))
    store.overwrite(read(spark, data_dir, "saved_states"))
    states.commit_states(store, read(spark, data_dir, "sync_runs"))
    return store.read().select("sync_id", "job_id", "saved_at", "state_json")


def bookmark_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs that acknowledged a bookmark earlier than one their sync had already reached."""
    return states.find_bookmark_regressions(read(spark, data_dir, "sync_runs"))


def changes_after_bookmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sync's logged changes as new or replayed, and compute its next bookmark."""
    return states.changes_after_bookmark(
        *read_tables(spark, data_dir, "tap_lines", "sync_runs", "saved_states")
    )
