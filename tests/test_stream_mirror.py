"""Tests that StreamMirror splits large jobs across tasks and matches escaped or default stream names."""

import json
from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from tableferry import ParquetTable
from tableferry.logs.changes import StreamMirror
from tableferry.logs.messages import DEFAULT_STREAM
from tableferry.operators.timeline import SEGMENT_ROWS_SETTING
from tableferry.session import exact_column_names, session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    create_df,
    get_physical_plan,
)
from tests.test_logs import (
    LINES_SCHEMA,
    RUNS_SCHEMA,
    make_schema_message,
    create_log_df,
    record,
)

RUN = (1, 7, datetime(2025, 3, 1), 0, 0, 0)


def max_partition_size(df):
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


class SpyMirror(StreamMirror):
    """A mirror that tracks the maximum number of lines parsed and records validated by a single task."""

    def _messages(self, lines):
        self.most_parsed = max_partition_size(lines)
        return super()._messages(lines)

    def _checked_records(self, messages, runs):
        records_df = super()._checked_records(messages, runs)
        self.most_checked = max_partition_size(records_df)
        return records_df


def test_large_job_is_parsed_and_validated_across_tasks(spark, tmp_path):
    table, positions, quarantine = (
        ParquetTable(spark, tmp_path / name) for name in "abc"
    )
    mirror = SpyMirror("s", ["id"], table, positions, quarantine)
    lines_df = create_log_df(
        spark,
        make_schema_message(id="integer", n="integer"),
        *(record(id=n % 100, n=n) for n in range(600)),
    )
    with session_settings(spark, {**LARGE_DATA_SETTINGS, SEGMENT_ROWS_SETTING: "20"}):
        mirror.load(lines_df, create_df(spark, RUNS_SCHEMA, RUN))
    assert mirror.most_parsed < 300 and mirror.most_checked < 300
    assert_rows_equal(
        table.read().select("id", "n"), [(key, 500 + key) for key in range(100)]
    )


@pytest.mark.parametrize(
    ("stream", "spelled"), [("größe", json.dumps("größe")), (DEFAULT_STREAM, "null")]
)
def test_matches_escaped_or_null_stream_names(spark, tmp_path, stream, spelled):
    table, positions, quarantine = (
        ParquetTable(spark, tmp_path / name) for name in "abc"
    )
    stream_lines = [
        json.dumps(message).replace('"s"', spelled)
        for message in (make_schema_message(id="integer"), record(id=1))
    ]
    lines_df = create_df(
        spark,
        LINES_SCHEMA,
        *((1, *line) for line in enumerate([*stream_lines, json.dumps(record(id=2))])),
    )
    StreamMirror(stream, ["id"], table, positions, quarantine).load(
        lines_df, create_df(spark, RUNS_SCHEMA, RUN)
    )
    assert_rows_equal(table.read().select("id"), [(1,)])


class SpyTable(ParquetTable):
    """A table that captures the physical plan of its most recent write."""

    def _write(self, base, df, schema):
        self.last_plan = get_physical_plan(df)
        return super()._write(base, df, schema)


def test_wide_rows_are_merged_without_shuffle(spark, tmp_path):
    table, positions, quarantine = (SpyTable(spark, tmp_path / name) for name in "abc")
    mirror = StreamMirror("s", ["id"], table, positions, quarantine)
    edge_case_fields = {"a.b": 'say "é"', "N1": "upper", "_corrupt_record": "kept"}
    schema = make_schema_message(
        id="integer",
        **dict.fromkeys(edge_case_fields, "string"),
        **{f"n{i}": "integer" for i in range(110)},
    )
    logs = [
        [record(id=1, n1=1, **edge_case_fields), record(id=2, n1=2), record(id=3)],
        [record(id=2, n2=2), record(id=3, _sdc_deleted_at="now")],
    ]
    with session_settings(spark, LARGE_DATA_SETTINGS), exact_column_names(spark):
        for job_id, messages in enumerate(logs):
            mirror.load(
                create_log_df(spark, schema, *messages, job_id=job_id),
                create_df(spark, RUNS_SCHEMA, (job_id, *RUN[1:])),
            )
        stored_df = table.read().select(
            "id", "n1", "n2", *(f"`{name}`" for name in edge_case_fields)
        )
        assert_rows_equal(
            stored_df,
            [(1, 1, None, *edge_case_fields.values()), (2, None, 2, None, None, None)],
        )
    assert (
        "rangepartitioning" not in table.last_plan
        and "BroadcastHashJoin" in table.last_plan
    )
