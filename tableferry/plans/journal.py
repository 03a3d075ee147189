"""Run history: run reports and quarantined rows."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.functions.runs import COMPLETED
from tableferry.operators.frames import local_table
from tableferry.storage import Location

REPORT_SCHEMA = """
    job_id string, method string, destination string, stream string, status string, rows_read bigint,
    rows_upserted bigint, rows_dropped bigint, rows_rejected bigint, rows_deleted bigint, lsn_end bigint,
    error string, duration_seconds double, sync_id string, organization_id string
"""
REJECT_SCHEMA = "job_id string, lsn bigint, reason string, detail string, record_json string, sync_id string"
_RELEASE_SCHEMA = "job_id string, lsn bigint"


@dataclass
class RunReport:
    """The result of one run.

    Attributes:
        stream: The stream that the requested name resolved to.
        rows_upserted: Rows sent to the destination, in any write mode; 0 unless the run completed.
        rows_dropped: Rows filtered out or rejected. Includes ``rows_rejected``, which are quarantined.
        rows_deleted: Rows deleted from the destination.
        lsn_end: The bookmark after the run.
        sync_id: The request's sync ID, defaulting to the source identity plus the stream. Names the bookmark.
    """

    job_id: str
    method: str
    destination: str
    stream: str | None = None
    status: str = COMPLETED
    rows_read: int = 0
    rows_upserted: int = 0
    rows_dropped: int = 0
    rows_rejected: int = 0
    rows_deleted: int = 0
    lsn_end: int | None = None
    error: str | None = None
    duration_seconds: float = 0.0
    sync_id: str | None = None
    organization_id: str | None = None

    def raise_unless_completed(self) -> RunReport:
        if self.status != COMPLETED:
            raise RuntimeError(
                f"The sync into {self.destination} {self.status}: {self.error}"
            )
        return self


class Journal:
    """A run table and a quarantine table in one directory. Supports concurrent writes from any number of runs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._runs = Location(spark, folder) / "runs"
        self._rejects = Location(spark, folder) / "rejects"
        self._releases = Location(spark, folder) / "releases"
        self._drafts = Location(spark, folder) / "drafts"

    def record(self, report: RunReport) -> None:
        (self._runs / f"{uuid.uuid4().hex}.json").publish_text(
            json.dumps(asdict(report))
        )

    def quarantine(
        self,
        job_id: str,
        sync_id: str | None,
        rejects_df: DataFrame,
        *,
        once: bool = False,
    ) -> None:
        """Atomically write a job's rejected rows. With ``once``, the write is idempotent across job retries."""
        write_id = (
            uuid.uuid5(uuid.NAMESPACE_OID, json.dumps([sync_id, job_id]))
            if once
            else uuid.uuid4()
        )
        id_cols = lit(job_id).alias("job_id"), lit(sync_id).cast("string").alias(
            "sync_id"
        )
        self._publish(rejects_df.select("*", *id_cols), self._rejects / write_id.hex)

    def release(self, rejects_df: DataFrame) -> None:
        """Mark rejected changes as released from quarantine."""
        self._publish(
            rejects_df.select("job_id", "lsn"), self._releases / uuid.uuid4().hex
        )

    def _publish(self, df: DataFrame, target: Location) -> None:
        if not target.exists():
            staging_dir = self._drafts / uuid.uuid4().hex
            df.write.parquet(staging_dir.path)
            staging_dir.move_to(target)

    def runs(self) -> DataFrame:
        """Return one row per run report."""
        return self._read(self._runs, "json", REPORT_SCHEMA)

    def rejects(self) -> DataFrame:
        """Return one row per run and record still in quarantine, with the reason and the record as JSON."""
        rejects_df = self._read(self._rejects, "parquet", REJECT_SCHEMA)
        released_df = self._read(self._releases, "parquet", _RELEASE_SCHEMA)
        return rejects_df.join(released_df, released_df.columns, "left_anti").select(
            rejects_df.columns
        )

    def _read(self, folder: Location, file_format: str, schema: str) -> DataFrame:
        if not folder.exists():
            return local_table(self._spark, [], schema)
        return self._spark.read.load(
            folder.path, file_format, schema, recursiveFileLookup=True
        )
