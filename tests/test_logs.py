"""Tests for reading log files, rewriting logs with column rules, and loading logs incrementally."""

import json
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql.functions import map_contains_key, spark_partition_id

from tableferry import (
    ColumnRules,
    Journal,
    LogSource,
    ParquetTable,
    Replicator,
    RowScript,
    SyncRequest,
    Warehouse,
)
from tableferry.logs import rewrite, validation
from tableferry.logs.changes import StreamMirror
from tableferry.logs.records import preview_records
from tableferry.logs.tables import LogTables
from tableferry.operators.timeline import SEGMENT_ROWS_SETTING
from tableferry.session import session_settings
from tableferry.sources.log_files import read_job_logs
from tableferry.storage import ScratchSpace
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
)

LINES_SCHEMA = "job_id bigint, line_no bigint, line_text string"
RUNS_SCHEMA = "job_id bigint, sync_id bigint, started_at timestamp_ntz, tap_exit int, transformer_exit int, target_exit int"
RULES = ColumnRules(["secret"], {"id": "key"})
SCHEMA = {
    "type": "SCHEMA",
    "stream": "s",
    "schema": {
        "properties": {
            "id": {"type": "integer"},
            "secret": {"type": "string"},
            "n": {},
        },
        "required": ["id", "secret"],
    },
    "key_properties": ["id"],
}


def record(**members):
    return {"type": "RECORD", "stream": "s", "record": members}


def create_log_df(spark, *messages, job_id=1):
    return create_df(
        spark,
        LINES_SCHEMA,
        *(
            (job_id, line_no, json.dumps(message))
            for line_no, message in enumerate(messages, start=1)
        ),
    )


def test_log_source_returns_final_table_state(spark, tmp_path):
    earlier_messages = [
        SCHEMA,
        record(id=1, n="z"),
        record(id=2),
        record(id=None),
        record(id=None),
    ]
    later_messages = [
        record(id=1, n="y"),
        record(id=1, n="a"),
        record(id=2, _sdc_deleted_at="now"),
    ]
    for name, messages in {"log-9": earlier_messages, "log-10": later_messages}.items():
        (tmp_path / name).write_text("\n".join(map(json.dumps, messages)))
    assert_rows_equal(
        LogSource(spark, str(tmp_path)).open("s").rows.select("id", "n"),
        [(1, "a"), (None, None), (None, None)],
    )


def test_transform_log_handles_duplicate_json_keys(spark):
    log_df = create_df(
        spark,
        LINES_SCHEMA,
        (1, 1, '{"type":"RECORD","x":1,"x":2,"record":{"id":1,"id":2}}'),
    )
    ((text,),) = collect_rows(
        rewrite.transform_log(log_df, rewrite.LogOptions(RULES)).select("line_out")
    )
    assert json.loads(text)["record"] == {"key": 2}


def test_large_file_lines_are_numbered_across_multiple_partitions(spark, tmp_path):
    (tmp_path / "log").write_text("\n".join(map(str, range(1, 100_001))))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        matching_df = read_job_logs(spark, str(tmp_path)).filter("line_no = line_text")
        partition_sizes = [
            size
            for _, size in matching_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 100_000 and len(partition_sizes) > 1


def test_log_files_are_read_in_natural_sort_order(spark, tmp_path):
    for name, text in {
        "job-7.log.10": "third\r\n",
        "job-7.log.9": "first\n \nsecond",
        "job-8.log": "other\n",
    }.items():
        (tmp_path / name).write_text(text)
    log_df = read_job_logs(spark, str(tmp_path), job_in_path=r"/job-(\d+)\.log")
    assert_rows_equal(
        log_df, [(7, 1, "first"), (7, 2, "second"), (7, 3, "third"), (8, 1, "other")]
    )


def test_column_drops_and_renames_update_schema_and_keys(spark):
    log_df = create_log_df(spark, SCHEMA, record(id=10**45, secret="x", n=1.0))
    rewritten_df = rewrite.transform_log(
        log_df, rewrite.LogOptions(RULES, sql_types={"key": "numeric"})
    )
    schema_line, record_line = (
        text for (text,) in collect_rows(rewritten_df.select("line_out"))
    )
    assert json.loads(schema_line) == {
        **SCHEMA,
        "schema": {
            "properties": {
                "key": {"type": "integer", "x-sql-datatype": "numeric"},
                "n": {},
            },
            "required": ["key"],
        },
        "key_properties": ["key"],
    }
    assert record_line == json.dumps(record(key=10**45, n=1.0), separators=(",", ":"))


def test_transform_log_preserves_json_literals_at_any_nesting_depth(spark):
    values = [
        "1e400",
        "-0.10",
        '[0.1234567890123456789012345678901234567890,{"b":"] \\"}","a":2}]',
        '{"z":[' * 200 + "1.0," + "1" * 41 + '],"a":0}' * 200,
    ]
    expected_lines = [
        f'{{"type":"RECORD","record":{{"a\\\\":{value},"z":"{"x" * 100_000}"}}}}'
        for value in values
    ]
    padded_lines = (
        text.replace('"record":{', ' "record" :\t{ "_sdc_x" : [ 1 ] , ')
        for text in expected_lines
    )
    rewritten_df = rewrite.transform_log(
        create_df(
            spark, LINES_SCHEMA, *((1, *line) for line in enumerate(padded_lines))
        ),
        rewrite.LogOptions(),
    )
    assert [
        text for (text,) in collect_rows(rewritten_df.select("line_out"))
    ] == expected_lines


def test_script_receives_renamed_columns_and_preserves_key_by_name(spark):
    log_df = create_log_df(
        spark, SCHEMA, record(id=1, secret="x", n=0), record(id=2, secret="x", n=4)
    )
    script = RowScript(
        "def transform(record):\n    return {**record, 'share': 1 / record['n']}"
    )
    with ScratchSpace(spark, "log") as scratch:
        rewritten_df = rewrite.transform_log_with_script(
            log_df, rewrite.LogOptions(RULES), script, scratch
        )
        messages = [
            json.loads(text)
            for _, text in sorted(
                collect_rows(rewritten_df.select("out_no", "line_out"))
            )
        ]
    properties = {
        "key": {"type": "integer"},
        "n": {},
        "share": {"type": ["number", "null"]},
    }
    assert messages == [
        {**SCHEMA, "schema": {"properties": properties}, "key_properties": ["key"]},
        record(key=2, n=4, share=0.25),
    ]


def test_deduplicated_records_are_split_into_valid_and_quarantined(spark, tmp_path):
    log_df = create_log_df(
        spark, record(id=1), SCHEMA, record(id=1), record(id="1", other=1), record(id=2)
    )
    result = validation.quarantine_invalid_records(
        log_df.union(log_df), str(tmp_path / "quarantine")
    )
    assert (result.valid_records, result.quarantined_records) == (2, 2)
    assert_rows_equal(
        result.quarantine.select("line_text"),
        [(json.dumps(record(id=1)),), (json.dumps(record(id="1", other=1)),)],
    )


def test_log_loads_are_idempotent_and_order_independent(spark, tmp_path):
    runs_df = create_df(
        spark,
        RUNS_SCHEMA,
        (1, 7, datetime(2025, 3, 1), 0, 0, 0),
        (2, 7, datetime(2025, 3, 2), 0, 0, 0),
    )
    older_df = create_log_df(
        spark,
        record(id=9),
        SCHEMA,
        record(id=1),
        record(id=2),
        record(id=3),
        record(id=None),
    )
    newer_df = create_log_df(
        spark, SCHEMA, record(id=1, _sdc_deleted_at="now"), record(id=2, n=1), job_id=2
    )
    tables = LogTables(spark, str(tmp_path / "tables"))
    for log_df in (newer_df, older_df, older_df):
        tables.load(log_df, runs_df)
    assert_rows_equal(
        tables.table(7, "s").select("record_json"), [('{"id":2,"n":1}',), ('{"id":3}',)]
    )
    assert_rows_equal(
        tables.quarantine().select("line_no", "reason"),
        [(1, "no_schema"), (6, "no_key")],
    )


def test_incremental_load_does_not_rewrite_files_of_other_syncs(spark, tmp_path):
    runs_df = create_df(
        spark,
        RUNS_SCHEMA,
        *((job_id, job_id % 8, datetime(2025, 3, 1), 0, 0, 0) for job_id in range(9)),
    )
    messages = list(map(json.dumps, [SCHEMA, *(record(id=key) for key in range(50))]))
    log_df = create_df(
        spark,
        LINES_SCHEMA,
        *((job_id, *line) for job_id in range(9) for line in enumerate(messages)),
    )
    tables = LogTables(spark, str(tmp_path))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        tables.load(log_df.filter("job_id < 8"), runs_df)
        files_before = set(tables.rows().inputFiles())
        tables.load(log_df.filter("job_id = 8"), runs_df)
    assert (
        len(files_before) == 8
        and len(files_before - set(tables.rows().inputFiles())) <= 2
    )
    assert_rows_equal(tables.table(0, "s").groupBy("job_id").count(), [(8, 50)])


def test_dropping_key_column_clears_composite_key_unless_shorten_keys_is_set(spark):
    log_df = create_log_df(spark, {**SCHEMA, "key_properties": ["id", "secret"]})
    for shorten_keys, expected in {False: [], True: ["key"]}.items():
        rewritten_df = rewrite.transform_log(
            log_df, rewrite.LogOptions(RULES, shorten_keys=shorten_keys)
        )
        assert rewritten_df.first().key_columns == expected


def test_segmented_job_preserves_output_order_across_files(spark, tmp_path):
    log_df = create_log_df(spark, SCHEMA, *(record(id=key) for key in range(300)))
    script = RowScript(lambda row: row)
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, SEGMENT_ROWS_SETTING: "20"}
    ), ScratchSpace(spark, "log") as scratch:
        rewritten_df = rewrite.transform_log_with_script(
            log_df, rewrite.LogOptions(), script, scratch
        )
        rewritten_df.write.parquet(str(tmp_path / "out"))
    out_nos_per_file = [
        pq.read_table(file)["out_no"].to_pylist()
        for file in sorted(tmp_path.glob("out/*.parquet"))
    ]
    assert len(out_nos_per_file) > 1 and sum(out_nos_per_file, []) == list(
        range(1, 302)
    )


def make_schema_message(**types):
    return {
        **SCHEMA,
        "schema": {
            "properties": {
                name: {"type": json_type} for name, json_type in types.items()
            }
        },
    }


def test_log_source_widens_column_types_and_deletes_previously_synced_rows(
    spark, tmp_path
):
    def run_sync(name, *messages, **options):
        (tmp_path / "log" / name).write_text("\n".join(map(json.dumps, messages)))
        replicator = Replicator(
            LogSource(spark, str(tmp_path / "log")),
            Warehouse(spark, tmp_path / "tables"),
            journal,
        )
        request = SyncRequest(
            stream="s", write_mode="upsert", hard_delete=True, **options
        )
        replicator.run(request, job_id=name).raise_unless_completed()
        return replicator.destination(request).read()

    (tmp_path / "log").mkdir()
    journal = Journal(spark, str(tmp_path / "journal"))
    mirror_options = {"dest_table": "mirror", "method": "LOG_BASED"}
    initial_messages = [
        make_schema_message(
            id="integer", code="integer", size="integer", gone="boolean"
        ),
        record(id=1, code=5, size=2, gone=True, _sdc_lsn=1),
        make_schema_message(id="integer", code="string", size="number"),
        record(id=2, code="x", size=0.5, _sdc_lsn=2),
        record(id=2, size="large", _sdc_lsn=3),
    ]
    assert_rows_equal(
        run_sync("1", *initial_messages, **mirror_options),
        [(1, "5", 2.0, True), (2, "x", 0.5, None)],
    )
    assert_rows_equal(
        run_sync("2", dest_table="snapshot"), [(1, "5", 2.0, True), (2, "x", 0.5, None)]
    )
    assert_rows_equal(
        run_sync(
            "3", record(id=1, _sdc_deleted_at="now", _sdc_lsn=4), **mirror_options
        ),
        [(2, "x", 0.5, None)],
    )
    rejects_df = journal.rejects().select("job_id", "detail", "record_json")
    assert_rows_equal(
        rejects_df,
        [(job_id, "size", json.dumps(initial_messages[-1])) for job_id in "12"],
    )


def test_stream_mirror_widens_column_types_between_loads(spark, tmp_path):
    table, positions, quarantine = (
        ParquetTable(spark, tmp_path / name) for name in "abc"
    )
    mirror = StreamMirror("s", ["id"], table, positions, quarantine)
    state = {"type": "STATE", "value": {"bookmarks": {"s": {"lsn": 5}}}}
    logs = [
        [
            make_schema_message(id="integer", n="integer"),
            record(id=1, n=2),
            record(id=2),
            record(id=3, n="x"),
            state,
        ],
        [
            make_schema_message(id="integer", n="number"),
            record(id=1, n=9, _sdc_lsn=5),
            record(id=2, _sdc_deleted_at="now"),
        ],
    ]
    for job_id, (messages, expected_type) in enumerate(zip(logs, ("bigint", "double"))):
        runs_df = create_df(
            spark, RUNS_SCHEMA, (job_id, 7, datetime(2025, 3, 1), 0, 0, 0)
        )
        mirror.load(create_log_df(spark, *messages, job_id=job_id), runs_df)
        assert dict(table.read().dtypes)["n"] == expected_type
    assert_rows_equal(table.read().select("_sync_id", "id", "n"), [(7, 1, 2.0)])
    assert_rows_equal(
        quarantine.read().select("reason", "line_text"),
        [("breaks_schema", json.dumps(record(id=3, n="x")))],
    )


def test_preview_with_high_limit_splits_large_job_into_segments(spark):
    large_df = create_log_df(
        spark,
        SCHEMA,
        *(record(id=key, **({"n": 1} if key % 2 else {})) for key in range(3000)),
    )
    log_df = large_df.union(large_df).union(
        create_log_df(spark, SCHEMA, record(id=1), job_id=2)
    )
    with session_settings(spark, {SEGMENT_ROWS_SETTING: "500"}):
        previews_df = preview_records(
            log_df, RULES, lambda fields: map_contains_key(fields, "n"), limit=1200
        )
    assert "_segment" in get_physical_plan(previews_df)
    assert_rows_equal(
        previews_df.select("job_id", "total", "line_nos"),
        [(1, 1200, list(range(3, 2403, 2))), (2, 0, [])],
    )
