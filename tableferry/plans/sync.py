"""Sync orchestration."""

from __future__ import annotations

import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from tableferry.functions.options import APPEND, OVERWRITE
from tableferry.functions.runs import FAILED, INTERRUPTED, MAX_ERROR_CHARS
from tableferry.operators.changes import LSN, OP, UPDATE_OP, changes_after
from tableferry.operators.columns import select_exactly
from tableferry.operators.keys import inherit_key
from tableferry.operators.outcomes import BAD_RETURN, ERROR, KEPT, OUTCOME
from tableferry.operators.transforms import RowScript
from tableferry.plans.batch import (
    POSITION,
    Batch,
    RowCounts,
    input_columns,
    prepare_batch,
)
from tableferry.plans.bookmarks import read_bookmark, with_bookmark
from tableferry.plans.journal import Journal, RunReport
from tableferry.plans.positions import PositionStore
from tableferry.plans.request import InvalidRequestError, SyncRequest
from tableferry.session import exact_column_names
from tableferry.sinks.base import Commit, Destination, Target
from tableferry.sources.base import Source, Stream, open_stream
from tableferry.storage import ScratchSpace

logger = logging.getLogger(__name__)


class RunStopped(Exception):
    """Raised when a run detects a stop request."""


class StopSignal:
    """Cancellation token usable from any thread. Stopping cancels the runs' Spark jobs and prevents their commits."""

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._tag = f"sync-{uuid.uuid4().hex}"
        self.is_set = False

    def stop(self) -> None:
        self.is_set = True
        self._context.cancelJobsWithTag(self._tag)

    def check(self) -> None:
        if self.is_set:
            raise RunStopped

    @contextmanager
    def watching(self) -> Iterator[None]:
        """Tag the Spark jobs this thread starts within the block so they can be cancelled."""
        self.check()
        self._context.addJobTag(self._tag)
        try:
            yield
        finally:
            self._context.removeJobTag(self._tag)


class Replicator:
    """Runs syncs from one source to one target, recording run reports and rejected records in a journal."""

    def __init__(self, source: Source, target: Target, journal: Journal) -> None:
        self.source = source
        self.target = target
        self.journal = journal

    def destination(self, request: SyncRequest) -> Destination:
        """Return the request's destination table."""
        return self.target.table(request.dest_schema, request.dest_table)

    def run(
        self,
        request: SyncRequest,
        *,
        job_id: str | None = None,
        snapshot_bookmark: int | None = None,
        before_commit: Callable[[], None] | None = None,
        stop: StopSignal | None = None,
    ) -> RunReport:
        """Run one sync and return its report.

        Failures and cancellations are reported rather than raised, and leave the data and bookmark unchanged.

        Args:
            job_id: Run identifier in the journal. Defaults to a new unique ID.
            snapshot_bookmark: Committed with a snapshot as the starting point for a later ``LOG_BASED`` run.
            before_commit: Hook called when the write is staged but not yet visible. If it raises, the run fails.
            stop: Signal that lets another thread cancel the run.
        """
        sync = partial(self._sync, snapshot_bookmark=snapshot_bookmark)
        return self._reported(sync, request, job_id, before_commit, stop)

    def replay_rejects(
        self,
        request: SyncRequest,
        *,
        job_id: str | None = None,
        before_commit: Callable[[], None] | None = None,
        stop: StopSignal | None = None,
    ) -> RunReport:
        """Reprocess the changes that failed in a ``replayable`` sync's script, using the request's corrected script.

        Changes that now succeed are merged, unless their key has a newer change, and released from quarantine.
        No source rows are read and the bookmark is unchanged. See ``run`` for the other arguments.
        """
        return self._reported(self._replay, request, job_id, before_commit, stop)

    def positions(
        self, request: SyncRequest, sync_id: str, key_columns: Sequence[str]
    ) -> PositionStore:
        """Return the store of log positions that a ``replayable`` sync maintains alongside its destination."""
        table_suffix = uuid.uuid5(
            uuid.NAMESPACE_OID, f"{request.dest_table} {sync_id}"
        ).hex
        return PositionStore(
            self.target.table(request.dest_schema, f"_sdc_positions_{table_suffix}"),
            key_columns,
        )

    def _reported(
        self,
        operation: Callable[[SyncRequest, RunReport, Commit, ScratchSpace], None],
        request: SyncRequest,
        job_id: str | None,
        before_commit: Callable[[], None] | None,
        stop: StopSignal | None,
    ) -> RunReport:
        start_time = time.monotonic()
        spark = self.source.spark
        stop = stop or StopSignal(spark)
        report = RunReport(
            job_id or uuid.uuid4().hex,
            request.method,
            f"{request.dest_schema}.{request.dest_table}",
        )
        report.sync_id, report.organization_id = (
            request.sync_id,
            request.organization_id,
        )
        # A script may return column names that differ only in case, which can't be detected in advance.
        case_context = (
            exact_column_names(spark)
            if isinstance(request.transform, RowScript)
            else nullcontext()
        )
        try:
            with stop.watching(), case_context, ScratchSpace(spark, "sync") as scratch:
                operation(
                    request,
                    report,
                    Commit(guard=partial(_run_pre_commit_checks, before_commit, stop)),
                    scratch,
                )
        except Exception as error:
            if stop.is_set:
                report = replace(
                    report,
                    status=INTERRUPTED,
                    rows_read=0,
                    rows_dropped=0,
                    rows_rejected=0,
                )
                report.error = "The run was stopped before it committed."
            else:
                logger.debug("Job %s failed.", report.job_id, exc_info=True)
                report.status, report.error = (
                    FAILED,
                    f"{type(error).__name__}: {error}"[:MAX_ERROR_CHARS],
                )
        report.duration_seconds = round(time.monotonic() - start_time, 2)
        logger.info(
            "Job %s into %s %s.", report.job_id, report.destination, report.status
        )
        self.journal.record(report)
        return report

    def run_all(
        self,
        requests: Sequence[SyncRequest],
        *,
        at_once: int = 1,
        stop: StopSignal | None = None,
    ) -> list[RunReport]:
        """Run all requests, even if some fail, and return their reports in request order.

        Up to ``at_once`` syncs run concurrently. Syncs with the same destination run sequentially in list order.
        """
        queues: dict[tuple[str, str], list[int]] = defaultdict(list)
        for index, request in enumerate(requests):
            queues[request.dest_schema, request.dest_table].append(index)

        def run_queue(indexes: list[int]) -> dict[int, RunReport]:
            return {index: self.run(requests[index], stop=stop) for index in indexes}

        inherit_session = inheritable_thread_target(self.source.spark)
        with ThreadPoolExecutor(at_once) as pool:
            futures = [
                pool.submit(inherit_session(run_queue), indexes)
                for indexes in queues.values()
            ]
        reports = {
            index: report
            for future in futures
            for index, report in future.result().items()
        }
        return [reports[index] for index in range(len(requests))]

    def _open(self, request: SyncRequest, report: RunReport) -> Stream:
        stream = open_stream(
            self.source, request.stream, request.read_options, request.catalog
        )
        report.stream = stream.name
        if report.sync_id is None and self.source.identity:
            report.sync_id = f"{self.source.identity} {stream.name}"
        return stream

    def _sync(
        self,
        request: SyncRequest,
        report: RunReport,
        commit: Commit,
        scratch: ScratchSpace,
        snapshot_bookmark: int | None,
    ) -> None:
        """Read and transform the stream, quarantine rejected rows, write the batch and update the report."""
        stream = self._open(request, report)
        destination = self.destination(request)
        if report.sync_id is None and (
            request.reads_changes or snapshot_bookmark is not None
        ):
            raise InvalidRequestError(
                "A bookmark needs an owner: a sync_id, or a source with an identity."
            )
        state = destination.state()
        if request.reads_changes:
            report.lsn_end = read_bookmark(state, report.sync_id)
            if report.lsn_end is not None and request.load_method == OVERWRITE:
                raise InvalidRequestError(
                    "Replacing a table with only its new changes would lose all other rows."
                )
            stream = replace(stream, rows=changes_after(stream.rows, report.lsn_end))

        batch = prepare_batch(stream, request, scratch)
        counts = _count_batch_rows(batch, report)
        if counts.rejected:
            self.journal.quarantine(report.job_id, report.sync_id, batch.rejects())
        bookmark = counts.last_position if request.reads_changes else snapshot_bookmark
        if bookmark is not None:
            commit = replace(
                commit,
                state=with_bookmark(state, report.sync_id, bookmark),
                expected_state=state,
            )
        position_store = (
            self.positions(request, report.sync_id, batch.key)
            if request.replayable
            else None
        )
        report.rows_deleted = _load(batch, destination, commit, scratch, position_store)
        report.rows_upserted = counts.kept
        report.lsn_end = report.lsn_end if bookmark is None else bookmark

    def _replay(
        self,
        request: SyncRequest,
        report: RunReport,
        commit: Commit,
        scratch: ScratchSpace,
    ) -> None:
        stream = self._open(request, report)
        destination = self.destination(request)
        state = destination.state()
        report.lsn_end = read_bookmark(state, report.sync_id)
        # Skip records that a failed run quarantined past the bookmark, since the next run will reread them.
        is_replayable = (col("sync_id") == report.sync_id) & (
            col(LSN) <= lit(report.lsn_end)
        )
        rejects_df = scratch.materialize(
            self.journal.rejects().filter(
                is_replayable & col("reason").isin(ERROR, BAD_RETURN)
            )
        )
        replay_request = replace(request, drop_columns=(), column_map={})
        batch = prepare_batch(
            _rejects_to_change_feed(rejects_df, stream, request),
            replay_request,
            scratch,
        )
        if not request.replayable or batch.moving_key:
            raise InvalidRequestError(
                "Only the rejects of a replayable sync on the source's own key can be replayed."
            )
        if not _count_batch_rows(batch, report).kept:
            return
        position_store = self.positions(request, report.sync_id, batch.key)
        changes_df = scratch.materialize(
            position_store.newer(scratch.materialize(batch.net_changes(destination)))
        )
        destination.merge(
            changes_df, batch.key, replace(commit, state=state, expected_state=state)
        )
        position_store.record(changes_df, by_replay=True)
        replayed_lsns_df = batch.rows.filter(col(OUTCOME) == KEPT).select(
            col(POSITION).alias(LSN)
        )
        self.journal.release(rejects_df.join(replayed_lsns_df, LSN, "left_semi"))
        report.rows_upserted = changes_df.count()


def _rejects_to_change_feed(
    rejects_df: DataFrame, stream: Stream, request: SyncRequest
) -> Stream:
    """Build a change feed from the original script inputs of quarantined changes."""
    source_columns = input_columns(stream, request)
    parsed_record = from_json(
        "record_json",
        select_exactly(stream.rows, source_columns).schema,
        {"mode": "FAILFAST"},
    )
    changes_df = rejects_df.select(
        LSN, lit(UPDATE_OP).alias(OP), inline(array(parsed_record))
    )
    return Stream(stream.name, changes_df, inherit_key(stream.key, source_columns))


def _count_batch_rows(batch: Batch, report: RunReport) -> RowCounts:
    counts = batch.tally
    report.rows_read, report.rows_rejected = counts.read, counts.rejected
    report.rows_dropped = counts.read - counts.kept - counts.deletes
    return counts


def _run_pre_commit_checks(
    before_commit: Callable[[], None] | None, stop: StopSignal
) -> None:
    if before_commit:
        before_commit()
    stop.check()


def _load(
    batch: Batch,
    destination: Destination,
    commit: Commit,
    scratch: ScratchSpace,
    position_store: PositionStore | None,
) -> int:
    """Write a batch using the request's load method and return the number of deleted rows."""
    request = batch.request
    if not batch.tally.kept and not _needs_write_without_rows(batch, destination):
        destination.save_state(commit)
    elif request.load_method == APPEND:
        destination.append(batch.kept(), commit)
    elif request.load_method == OVERWRITE:
        destination.overwrite(batch.kept(), commit)
    else:
        changes_df = batch.net_changes(destination)
        changes_df = (
            changes_df if batch.has_unique_key else scratch.materialize(changes_df)
        )
        if position_store:
            # Recording positions first is safe: if the merge fails, the next run applies the same changes.
            position_store.record(changes_df)
        return destination.merge(changes_df, batch.key, commit)
    return 0


def _needs_write_without_rows(batch: Batch, destination: Destination) -> bool:
    """Return whether a run with no output rows must still create or truncate the table, add columns or delete rows.

    Only an empty source snapshot may truncate a table.
    """
    request = batch.request
    if not destination.exists():
        return batch.knows_columns
    if request.load_method == OVERWRITE:
        return not (batch.tally.read or request.reads_changes or request.transform)
    adds_columns = batch.knows_columns and not set(batch.kept().columns) <= set(
        destination.read().columns
    )
    return batch.has_deletes or adds_columns
