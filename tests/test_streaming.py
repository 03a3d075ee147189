"""Tests for exactly-once stream processing after mid-batch failures and full replays."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tableferry import Journal, ParquetTable, Stream, SyncRequest
from tableferry.storage import Location
from tableferry.streaming import changes, logs
from tableferry.streaming.replay import ReplaySource, backfill, run_available_now
from tableferry.streaming.tables import BUCKET, new_ledger, filter_new_rows
from tests.support import assert_rows_equal, create_df, collect_rows

NOON = datetime(2025, 3, 1, 12)
FEED_SCHEMA = "lsn bigint, op string, id bigint, name string, committed_at timestamp_ntz, _sdc_extracted_at timestamp_ntz"


class FileStreamInput:
    """A file-based streaming source where each `deliver` call produces one micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self.stream = (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(self._folder)
        )

    def deliver(self, *rows):
        create_df(self._spark, self._schema, *rows).coalesce(1).write.mode(
            "append"
        ).parquet(self._folder)


class CrashingTable(ParquetTable):
    """A table whose next write fails when `crash_next` is set."""

    crash_next = False

    def _write(self, *args):
        if self.crash_next:
            self.crash_next = False
            raise OSError("crash")
        return super()._write(*args)


def make_change(lsn, op, key, name=None):
    return lsn, op, key, name, NOON, NOON


def crash_then_resume(table, writer, checkpoint):
    table.crash_next = True
    with pytest.raises(StreamingQueryException):
        run_available_now(writer, checkpoint)
    run_available_now(writer, checkpoint)


def test_late_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    source = FileStreamInput(spark, tmp_path / "inbox", FEED_SCHEMA)
    checkpoint = str(tmp_path / "checkpoint")
    destination = ParquetTable(spark, tmp_path / "t")
    positions = CrashingTable(spark, tmp_path / "positions")
    uppercase_script = "def transform(record):\n    return {'id': record['id'], 'name': record['name'].upper()}"
    request = SyncRequest(
        stream="s",
        dest_table="t",
        method="LOG_BASED",
        write_mode="upsert",
        hard_delete=True,
        transform=uppercase_script,
    )
    journal = Journal(spark, str(tmp_path / "journal"))
    writer = changes.mirror_changes(
        Stream("s", source.stream, ["id"]), request, destination, positions, journal
    )

    source.deliver(
        make_change(5, "delete", 1),
        make_change(6, "update", 2, "new"),
        make_change(7, "update", 2, None),
    )
    crash_then_resume(positions, writer, checkpoint)
    source.deliver(
        make_change(1, "insert", 1, "old"),
        make_change(2, "insert", 2, "old"),
        make_change(3, "insert", 3, "late"),
    )
    run_available_now(writer, checkpoint)
    assert_rows_equal(destination.read(), [(2, "NEW"), (3, "LATE")])
    assert_rows_equal(journal.rejects().select("lsn", "reason"), [(7, "error")])


def test_totals_are_correct_after_crash_compaction_and_checkpoint_loss(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "inbox", FEED_SCHEMA)
    totals = CrashingTable(spark, tmp_path / "totals")
    ledger = new_ledger(spark, tmp_path / "ledger")
    writer = changes.track_lag(source.stream, ledger, totals)
    source.deliver(
        make_change(1, "insert", 1),
        make_change(2, "delete", 1),
        make_change(2, "delete", 1),
    )
    crash_then_resume(totals, writer, str(tmp_path / "checkpoint"))
    ledger.compact()
    run_available_now(writer, str(tmp_path / "new checkpoint"))
    assert_rows_equal(changes.hourly_lag(totals.read()), [(NOON, 2, 1, 0.0, 0.0, 0)])


def test_late_row_lookup_prunes_unrelated_buckets(spark, tmp_path):
    ledger = new_ledger(spark, tmp_path)
    schema = f"id int, {BUCKET} int"
    ledger.append(create_df(spark, schema, *((key, key // 10) for key in range(100))))
    # Corrupt the partitions that should be pruned, so the test fails if any of them is read.
    for file in tmp_path.glob(f"data/*/{BUCKET}=[1-8]/*.parquet"):
        file.write_bytes(b"?" * file.stat().st_size)
    batch_df = create_df(spark, schema, (3, 0), (99, 9), (100, 10))
    assert_rows_equal(filter_new_rows(batch_df, ledger, ["id"], BUCKET), [(100, 10)])


def test_archive_is_idempotent_on_batch_replay(spark, tmp_path):
    source = FileStreamInput(spark, tmp_path / "inbox", FEED_SCHEMA)
    archive = changes.change_archive(spark, str(tmp_path / "archive"))
    source.deliver(make_change(1, "insert", 1), make_change(1, "insert", 1))
    for checkpoint in ("first", "second"):
        run_available_now(
            changes.archive_changes(source.stream, archive), str(tmp_path / checkpoint)
        )
    assert_rows_equal(archive.read(), [(1, "insert", 1, None, NOON, NOON.date())])
    assert all(
        "/commit_date=2025-03-01/" in file for file in archive.read().inputFiles()
    )


def test_routed_streams_can_be_read_separately_regardless_of_name(spark, tmp_path):
    source = FileStreamInput(
        spark, tmp_path / "inbox", "job_id bigint, line_no bigint, line_text string"
    )
    routed_logs = logs.RoutedLogs(spark, tmp_path / "t")
    stream_names = ["a", "A", "../é", "x" * 300]
    source.deliver(
        *(
            (1, line_no, f'{{"type":"RECORD","stream":"{name}"}}')
            for line_no, name in enumerate(stream_names)
        )
    )
    run_available_now(routed_logs.writer(source.stream), str(tmp_path / "checkpoint"))
    for line_no, name in enumerate(stream_names):
        assert_rows_equal(
            routed_logs.records(name).select("line_no", "stream"), [(line_no, name)]
        )


def test_batch_writes_one_file_per_stream_regardless_of_job_count(spark, tmp_path):
    source = FileStreamInput(
        spark, tmp_path / "inbox", "job_id bigint, line_no bigint, line_text string"
    )
    routed_logs = logs.RoutedLogs(spark, tmp_path / "t")
    checkpoint = str(tmp_path / "checkpoint")
    messages = [f'{{"type":"RECORD","stream":"{name}"}}' for name in "ab"]
    lines = [
        (bucket * logs.JOBS_PER_BUCKET, *line)
        for bucket in range(10)
        for line in enumerate(messages)
    ]
    source.deliver(*lines)
    run_available_now(routed_logs.writer(source.stream), checkpoint)
    assert len(routed_logs.lines().inputFiles()) == 2

    late_line = (0, 2, messages[0])
    source.deliver(lines[0], lines[-1], late_line)
    run_available_now(routed_logs.writer(source.stream), checkpoint)
    assert_rows_equal(
        routed_logs.lines().select("job_id", "line_no", "line_text"),
        [*lines, late_line],
    )


@pytest.mark.parametrize("files", [1, 7])
def test_backfill_delivers_rows_exactly_once_across_batches_and_restart(
    spark, tmp_path, files
):
    source_df = spark.range(300, numPartitions=files)
    batches = {}
    source_df.write.parquet(str(tmp_path / "table"))
    replay_source = ReplaySource.of(
        Location(spark, tmp_path / "table"),
        source_df.schema,
        "id",
        str(tmp_path / "copy"),
    )
    assert (tmp_path / "copy").exists() == (files == 1)

    def capture_batch(batch_df, batch_id):
        (active_query,) = spark.streams.active
        batches[batch_id] = active_query.runId, collect_rows(batch_df)

    backfill(
        lambda df: df.writeStream.foreachBatch(capture_batch),
        [replay_source],
        str(tmp_path / "checkpoint"),
    )
    assert (
        list(batches) == [0, 1, 2] and batches[0][0] != batches[1][0] == batches[2][0]
    )
    assert_rows_equal(
        [row for _, rows in batches.values() for row in rows], zip(range(300))
    )
