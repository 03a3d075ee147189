"""Rebuild destinations by replaying stored requests against their recorded reader output.

All requests run as one job, with their options represented as columns. A record inserts a row, deletes
earlier rows with the same key, or both, so a row is retained unless a later record removes it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from tableferry.functions import json_text, jsons, options
from tableferry.functions.expressions import first_matching_label, or_empty, struct_of
from tableferry.functions.runs import is_successful
from tableferry.logs.messages import (
    LINE_ID,
    key_identity,
    has_delete_marker,
    record_texts,
    records_with_schema,
)
from tableferry.operators.columns import project_members
from tableferry.operators.frames import prepare_for_skew_join, with_computed
from tableferry.storage import ScratchSpace, save_table

DESTINATION = ["dest_connection_id", "dest_schema", "dest_table"]


@dataclass(frozen=True)
class RebuildResult:
    """Rebuilt ``rows`` sorted by destination, rejected records in ``quarantine``, and per-job counts in ``reports``."""

    rows: DataFrame
    quarantine: DataFrame
    reports: DataFrame

    def table(self, connection_id: int, schema: str, table: str) -> DataFrame:
        """Return one destination's rows, pruning the files and row groups of other destinations."""
        rows = self.rows
        for name, value in zip(DESTINATION, (connection_id, schema, table)):
            rows = rows.filter(col(name) == value)
        return rows


def rebuild_destinations(
    requests: DataFrame, runs: DataFrame, lines: DataFrame, path: str
) -> RebuildResult:
    """Replay successful requests that have no transform script, in start-time order, into a new directory."""
    with ScratchSpace(lines.sparkSession, "rebuild") as scratch:
        jobs = scratch.materialize(_select_replayable_jobs(requests, runs))
        records = scratch.materialize(_records(jobs, lines))
        payload_columns = {
            "field_names": sort_array(map_keys("members")),
            "record_json": json_text.render_object(col("members")),
        }
        rows = (
            _get_current_rows(records)
            .withColumns(payload_columns)
            .select(*LINE_ID, *DESTINATION, *payload_columns)
        )
        rejected = records.filter(isnotnull("reason")).withColumns(payload_columns)
        return RebuildResult(
            save_table(
                scratch.materialize(rows).orderBy(*DESTINATION, *LINE_ID),
                f"{path}/rows",
            ),
            save_table(
                rejected.select(*LINE_ID, *DESTINATION, "reason", "record_json"),
                f"{path}/quarantine",
            ),
            save_table(_build_job_reports(jobs, records), f"{path}/reports"),
        )


def _select_replayable_jobs(requests: DataFrame, runs: DataFrame) -> DataFrame:
    script_free = requests.filter(coalesce("transform_script", lit("")) == "")
    return script_free.join(
        runs.filter(is_successful()).select("job_id", "started_at"), "job_id"
    ).select(
        "job_id",
        "sync_id",
        "organization_id",
        "started_at",
        "dest_connection_id",
        options.schema_or_default(col("dest_schema")).alias("dest_schema"),
        "dest_table",
        options.normalize_stream(col("source_stream")).alias("wanted_stream"),
        options.load_method(col("emit_method")).alias("method"),
        options.parse_option_map(col("column_map")).alias("renames"),
        "drop_columns",
        or_empty(col("upsert_key")).alias("upsert_key"),
        col("hard_delete").eqNullSafe(True).alias("hard_delete"),
    )


def _records(jobs: DataFrame, lines: DataFrame) -> DataFrame:
    """Apply job options to the requested records. ``adds`` flags inserts and ``key`` identifies the rows to remove."""
    schema_expr = struct_of(key=jsons.string_items(col("key_properties")))
    job_lines = lines.join(jobs, "job_id", "left_semi")
    records = records_with_schema(
        job_lines, schema_expr, whole_records=True, texts=record_texts()
    )
    requested = records.join(jobs, "job_id").filter(
        options.normalize_stream(col("stream")) == col("wanted_stream")
    )
    inherited_key = transform(
        "declared.key", lambda name: coalesce(try_element_at("renames", name), name)
    )
    projected = with_computed(
        requested,
        members=project_members(col("texts"), col("drop_columns"), col("renames")),
        key_names=when(size("upsert_key") > 0, col("upsert_key")).otherwise(
            or_empty(inherited_key)
        ),
        is_delete=has_delete_marker(col("texts")),
    )
    is_upsert = col("method") == options.UPSERT
    is_delete = col("is_delete")
    keyed = with_computed(
        projected, key=when(is_upsert, key_identity(col("members"), col("key_names")))
    )
    reason = when(
        is_upsert,
        first_matching_label(
            {"no_key": size("key_names") == 0, "incomplete_key": isnull("key")}
        ),
    )
    return keyed.select(
        *LINE_ID,
        *DESTINATION,
        struct_of(run=struct("started_at", "job_id"), line_no="line_no").alias("place"),
        "method",
        "members",
        "key_names",
        when(~is_delete | col("hard_delete"), col("key")).alias("key"),
        (isnull(reason) & ~is_delete).alias("adds"),
        reason.alias("reason"),
    )


def _get_current_rows(records: DataFrame) -> DataFrame:
    """Return inserted rows not superseded by a later overwrite or upsert, checking every key used on their table."""
    inserts = records.filter("adds").select(
        *LINE_ID, *DESTINATION, "place", "method", "members"
    )
    overwrites = inserts.filter(col("method") == options.OVERWRITE).groupBy(
        *DESTINATION
    )
    inserts = inserts.join(
        prepare_for_skew_join(overwrites.agg(F.max("place.run").alias("replaced_by"))),
        DESTINATION,
        "left",
    )
    inserts = inserts.filter(
        isnull("replaced_by") | (col("place.run") >= col("replaced_by"))
    )

    upserts = records.filter(isnotnull("key"))
    upsert_keys = prepare_for_skew_join(
        upserts.select(*DESTINATION, "key_names").distinct()
    )
    latest_upserts = prepare_for_skew_join(
        upserts.groupBy(*DESTINATION, "key").agg(F.max("place").alias("last_place"))
    )
    keyed = inserts.join(upsert_keys, DESTINATION)
    keyed = with_computed(
        keyed, key=key_identity(col("members"), col("key_names"))
    ).drop("members")
    superseded = (
        keyed.join(latest_upserts, [*DESTINATION, "key"])
        .filter("last_place > place")
        .select(*LINE_ID)
    )
    return inserts.join(superseded, LINE_ID, "left_anti")


def _build_job_reports(jobs: DataFrame, records: DataFrame) -> DataFrame:
    counts = {
        "rows_read": F.count("*"),
        "rows_written": count_if("adds"),
        "rows_quarantined": F.count("reason"),
    }
    job_counts = records.groupBy("job_id").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        jobs.select("job_id", "sync_id", "organization_id")
        .join(job_counts, "job_id", "left")
        .fillna(0, list(counts))
    )
