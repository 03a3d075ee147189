"""Tests for sync runs: write modes, keys, bookmarks, failure handling and cancellation."""

import json
import os
import threading
import time
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from tableferry import (
    CatalogSource,
    ColumnRules,
    FrameSource,
    InvalidRequestError,
    Journal,
    Replicator,
    RowScript,
    SqlTransform,
    StopSignal,
    Stream,
    SyncRequest,
    Warehouse,
    discover,
    preview,
)
from tableferry.functions.sql_types import SQL_TYPE
from tableferry.plans.bookmarks import UnreadableStateError, read_bookmark
from tableferry.plans.repair import repair_table
from tableferry.scripting.runner import ScriptError
from tableferry.session import exact_column_names
from tableferry.sinks.base import Commit
from tableferry.sources.base import UnknownStreamError, open_stream
from tableferry.storage import Location, shared_folder
from tests.support import assert_rows_equal, create_df, collect_rows

ROWS_SCHEMA = "id bigint, name string"
FEED_SCHEMA = "lsn bigint, op string, id bigint, name string"
CHANGES = [
    (0, "insert", 1, "a"),
    (1, "insert", 2, "b"),
    (2, "delete", 1, None),
    (2, "delete", 1, None),
    (3, "update", 2, None),
    (4, "delete", 9, None),
    (5, "delete", 3, None),
    (6, "update", 3, "back"),
]
OLD_ROWS = [(1, "old"), (3, "old"), (4, "old")]
DROP_ALL_SCRIPT = "def transform(record):\n    return None"


class SyncHarness:
    """A test harness that syncs arbitrary rows using a single destination table and journal."""

    source_identity = "shop"

    def __init__(self, spark, folder):
        self.spark = spark
        self.warehouse = Warehouse(spark, f"{folder}/tables")
        self.journal = Journal(spark, f"{folder}/journal")
        self.table = self.warehouse.table("public", "copy")

    def seed(self):
        self.table.overwrite(create_df(self.spark, ROWS_SCHEMA, *OLD_ROWS))
        return self

    def replicator(self, rows, key=("id",)):
        source = FrameSource(
            self.spark, [Stream("public-things", rows, key)], self.source_identity
        )
        return Replicator(source, self.warehouse, self.journal)

    def snapshot(self, schema, rows, key=("id",), run=None, **options):
        request = SyncRequest(stream="public-things", dest_table="copy", **options)
        return self.replicator(create_df(self.spark, schema, *rows), key).run(
            request, **(run or {})
        )

    def changes(self, rows, **options):
        return self.snapshot(
            FEED_SCHEMA,
            rows,
            **{"method": "log_based", "write_mode": "upsert", **options},
        )


@pytest.fixture
def bench(spark, tmp_path):
    return SyncHarness(spark, tmp_path)


def fail():
    raise OSError("x" * 9000)


def counts(report):
    return (
        report.status,
        report.rows_read,
        report.rows_upserted,
        report.rows_dropped,
        report.rows_deleted,
    )


@pytest.mark.parametrize(
    "options",
    [
        {"method": "INCREMENTAL"},
        {"method": "FULL_TABLE "},
        {"write_mode": "merge"},
        {"upsert_key": "id"},
    ],
)
def test_request_rejects_invalid_options(options):
    with pytest.raises(InvalidRequestError):
        SyncRequest(stream="s", dest_table="t", **options)


@pytest.mark.parametrize(
    "script",
    ["def transform(:", "transform = 5", "import no_such_module", "raise SystemExit"],
)
def test_request_rejects_script_that_fails_to_load(script):
    with pytest.raises(ScriptError):
        SyncRequest(stream="s", dest_table="t", transform=script)


def test_write_modes_are_normalized():
    expected = {
        None: "append-only",
        " ": "append-only",
        " Upsert\t": "upsert",
        "REPLACE": "overwrite",
        "overwrite": "overwrite",
    }
    assert {
        mode: SyncRequest(stream="s", dest_table="t", write_mode=mode).load_method
        for mode in expected
    } == expected


def test_open_stream_selects_best_match_and_rejects_ambiguous_names(spark):
    stream_names = [
        "public-orders",
        "public_old-orders",
        "shop-sales-items",
        "public-backorders",
    ]
    source = FrameSource(spark, [Stream(name, spark.range(0)) for name in stream_names])
    assert open_stream(source, "Public.Orders").name == "public-orders"
    assert open_stream(source, "sales.items").name == "shop-sales-items"
    assert open_stream(source, "old-orders").name == "public_old-orders"
    for requested_name, error_pattern in {
        "orders": "several",
        "sales-orders": "no stream",
    }.items():
        with pytest.raises(UnknownStreamError, match=error_pattern):
            open_stream(source, requested_name)


def test_catalog_source_exposes_tables_as_streams(spark, bench):
    create_df(spark, ROWS_SCHEMA, (1, "new")).write.saveAsTable("things")
    replicator = Replicator(
        CatalogSource(spark, "default", {"things": ["id"]}),
        bench.seed().warehouse,
        bench.journal,
    )
    assert (
        replicator.run(
            SyncRequest(stream="things", dest_table="copy", write_mode="upsert")
        ).stream
        == "default-things"
    )
    assert_rows_equal(bench.table.read(), [(1, "new"), *OLD_ROWS[1:]])


def test_upsert_evolves_schema_and_is_idempotent(bench):
    bench.seed()
    for _ in range(2):
        report = bench.snapshot(
            f"{ROWS_SCHEMA}, extra int, _sdc_x int",
            [(1, None, 5, 0), (2, "new", 6, 0)],
            write_mode="upsert",
        )
        assert counts(report) == ("completed", 2, 2, 0, 0)
        assert_rows_equal(
            bench.table.read(),
            [(1, None, 5), (2, "new", 6), (3, "old", None), (4, "old", None)],
        )


def test_key_lineage_is_tracked_through_column_map_and_script(bench):
    script = "def transform(record):\n    key = record.get('code')\n    return {'id': key, 'name': record['id']}"
    column_map = {"number": "code", "label": "id"}
    bench.seed().snapshot(
        "number bigint, label string",
        [(1, "new")],
        ["number"],
        write_mode="upsert",
        column_map=column_map,
        transform=script,
    )
    assert_rows_equal(bench.table.read(), [(1, "new"), *OLD_ROWS[1:]])


@pytest.mark.parametrize(
    "options",
    [
        {"key": ()},
        {"key": ("id", "name"), "drop_columns": ["name"]},
        {"column_map": {"id": "name"}},
        {"upsert_key": ["ID"]},
    ],
)
def test_upsert_fails_when_key_columns_are_missing(bench, options):
    report = bench.snapshot(ROWS_SCHEMA, [(1, "a")], write_mode="upsert", **options)
    assert report.status == "failed" and "key" in report.error
    assert not bench.table.exists()


def test_upsert_deduplicates_keys_that_collide_after_transform_or_cast(bench):
    bench.snapshot(
        ROWS_SCHEMA,
        [(2, "a"), (3, "b")],
        write_mode="upsert",
        transform=lambda row: {**row, "id": row["id"] // 2},
    )
    bench.snapshot(
        "id string, name string",
        [("7", "a"), ("07", "b")],
        write_mode="upsert",
        sql_types={"id": "bigint"},
    )
    bench.snapshot(
        "id string, name string", [("8", "a"), ("08", "b")], write_mode="upsert"
    )
    assert_rows_equal(bench.table.read(), [(1, "b"), (7, "b"), (8, "b")])


def test_rows_and_counts_are_correct_after_task_retries(bench):
    def crash_on_first_attempt(record):
        if TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return {**record, "share": 6 // record["id"]}

    report = bench.snapshot(
        ROWS_SCHEMA, [(0, "a"), (2, "b"), (3, "c")], transform=crash_on_first_attempt
    )
    assert (
        counts(report) == ("completed", 3, 2, 1, 0)
        and bench.journal.rejects().count() == 1
    )
    assert_rows_equal(bench.table.read(), [(2, "b", 3), (3, "c", 2)])


def test_upsert_quarantines_null_keys_and_removes_duplicates(bench):
    rows = [(1, "a"), (3, "a"), (2, "a"), (4, None)]
    report = bench.snapshot(
        ROWS_SCHEMA,
        rows,
        write_mode="upsert",
        upsert_key=["name"],
        order_by=["id"],
        run={"job_id": "j"},
    )
    assert counts(report) == ("completed", 4, 3, 1, 0)
    assert_rows_equal(bench.table.read(), [(3, "a")])
    assert_rows_equal(
        bench.journal.rejects().select("job_id", "reason", "record_json"),
        [("j", "null_key", '{"id":4,"name":null}')],
    )


def test_type_overrides_cast_values_quarantine_failures_and_preserve_sql_type(bench):
    uuid = "0A1B2C3D-0000-4000-8000-00000000000F"
    sql_types = {
        "code": "uuid",
        "price": "NUMERIC(5, 1)",
        "at": "timestamp",
        "size": "int",
        "unknown": "date",
    }
    rows = [
        (1, uuid, " 1.25", "2025-01-01 01:00:00+01:00", 2.0),
        (2, "x", "", None, 2.5),
    ]
    bench.snapshot(
        "id bigint, code string, price string, at string, size double",
        rows,
        sql_types=sql_types,
    )
    assert_rows_equal(
        bench.table.read(), [(1, uuid.lower(), Decimal("1.3"), datetime(2025, 1, 1), 2)]
    )
    assert bench.table.read().schema["code"].metadata[SQL_TYPE] == "uuid"
    expected_rejects = [
        (
            "unconvertible",
            "code, price, size",
            '{"id":2,"code":"x","price":"","at":null,"size":2.5}',
        )
    ]
    assert_rows_equal(
        bench.journal.rejects().select("reason", "detail", "record_json"),
        expected_rejects,
    )


def test_destination_is_truncated_only_when_source_is_empty(bench):
    bench.seed().snapshot(
        ROWS_SCHEMA, [(1, "a")], write_mode="replace", transform=DROP_ALL_SCRIPT
    ).raise_unless_completed()
    bench.snapshot(
        ROWS_SCHEMA, [(1, "a")], write_mode="replace", sql_types={"name": "date"}
    ).raise_unless_completed()
    bench.snapshot(
        ROWS_SCHEMA,
        [(1, "a")],
        write_mode="upsert",
        upsert_key=["computed"],
        transform=DROP_ALL_SCRIPT,
    ).raise_unless_completed()
    assert_rows_equal(bench.table.read(), OLD_ROWS)
    bench.snapshot(ROWS_SCHEMA, [], write_mode="replace")
    assert_rows_equal(bench.table.read(), [])


@pytest.mark.parametrize("write_mode", ["append", "upsert", "replace"])
def test_failed_commit_is_reported_and_leaves_table_unchanged(bench, write_mode):
    report = bench.seed().snapshot(
        ROWS_SCHEMA, [(1, "a")], write_mode=write_mode, run={"before_commit": fail}
    )
    assert counts(report) == ("failed", 1, 0, 0, 0) and len(report.error) == 8000
    assert_rows_equal(bench.table.read(), OLD_ROWS)
    assert_rows_equal(
        bench.journal.runs().select("job_id", "status"), [(report.job_id, "failed")]
    )


@pytest.mark.parametrize(
    ("id_type", "ids"), [("string", ("7", "seven")), ("double", (7.0, 7.5))]
)
def test_run_fails_when_value_is_incompatible_with_destination_type(
    bench, id_type, ids
):
    report = bench.seed().snapshot(
        f"id {id_type}, name string", zip(ids, ("fits", "does not"))
    )
    assert report.status == "failed" and "id" in report.error
    assert_rows_equal(bench.table.read(), OLD_ROWS)


def test_stop_signal_cancels_running_sync(spark, bench):
    slow_script = (
        "import time\ndef transform(record):\n    time.sleep(1)\n    return record"
    )
    stop_signal = StopSignal(spark)
    start_time = time.monotonic()
    threading.Timer(2, stop_signal.stop).start()
    report = bench.snapshot(
        ROWS_SCHEMA,
        [(key, "a") for key in range(2000)],
        transform=slow_script,
        run={"stop": stop_signal},
    )
    assert counts(report) == ("interrupted", 0, 0, 0, 0)
    assert time.monotonic() - start_time < 60 and not bench.table.exists()


def test_run_cleans_up_intermediate_tables(spark, bench):
    shared_dir = Location(spark, shared_folder(spark))
    entries_before = shared_dir.names("sync-*")
    bench.snapshot(
        ROWS_SCHEMA, [(1, "a")], write_mode="upsert", transform=lambda record: record
    ).raise_unless_completed()
    assert shared_dir.names("sync-*") == entries_before


def test_run_all_preserves_order_per_destination_and_isolates_failures(spark, bench):
    append_request = SyncRequest(stream="things", dest_table="copy")
    requests = [
        append_request,
        replace(append_request, stream="absent"),
        replace(append_request, write_mode="replace"),
        append_request,
        replace(append_request, dest_table="other"),
    ]
    reports = bench.replicator(create_df(spark, ROWS_SCHEMA, (1, "a"))).run_all(
        requests, at_once=4
    )
    assert [report.status for report in reports] == [
        "completed",
        "failed",
        "completed",
        "completed",
        "completed",
    ]
    assert bench.table.read().count() == 2


@pytest.mark.parametrize("split", [1, 4, 7])
def test_change_feed_split_across_runs_produces_same_table(bench, split):
    bench.seed().changes(CHANGES[:split], hard_delete=True)
    report = bench.changes(CHANGES, hard_delete=True)
    assert (report.rows_read, report.lsn_end) == (6 - CHANGES[split - 1][0], 6)
    assert_rows_equal(bench.table.read(), [(2, None), (3, "back"), (4, "old")])


def test_deletes_are_ignored_by_default_but_advance_bookmark(bench):
    report = bench.seed().changes(CHANGES[:7])
    assert (counts(report), report.lsn_end) == (("completed", 6, 3, 0, 0), 5)
    assert_rows_equal(bench.table.read(), [(1, "a"), (2, None), (3, "old"), (4, "old")])


def test_changes_are_appended_exactly_once_after_failure_and_rerun(bench):
    assert (
        bench.changes(CHANGES, write_mode="append", run={"before_commit": fail}).lsn_end
        is None
    )
    reports = [bench.changes(CHANGES, write_mode="append") for _ in range(2)]
    assert [(report.rows_read, report.lsn_end) for report in reports] == [
        (7, 6),
        (0, 6),
    ]
    assert_rows_equal(bench.table.read(), [(1, "a"), (2, "b"), (2, None), (3, "back")])


def test_only_one_concurrent_run_commits(bench):
    concurrent_run_hook = {
        "before_commit": lambda: bench.changes(
            CHANGES, write_mode="append"
        ).raise_unless_completed()
    }
    assert (
        "ConcurrentWriteError"
        in bench.changes(CHANGES, write_mode="append", run=concurrent_run_hook).error
    )
    assert bench.table.read().count() == 4


@pytest.mark.parametrize(
    ("transform", "declared_columns"),
    [
        (DROP_ALL_SCRIPT, []),
        (SqlTransform(where="false", columns={"extra": "1 / 0"}), ["unseen", "extra"]),
    ],
)
def test_deletes_bypass_transform_that_drops_all_rows(
    bench, transform, declared_columns
):
    report = bench.seed().changes(
        CHANGES, hard_delete=True, column_map={"name": "unseen"}, transform=transform
    )
    assert (counts(report), report.lsn_end) == (("completed", 7, 0, 4, 2), 6)
    assert bench.table.read().toArrow().to_pylist() == [
        {"id": 4, "name": "old", **dict.fromkeys(declared_columns)}
    ]


def test_deletes_are_applied_when_script_declares_different_columns(bench):
    script = RowScript(
        "def transform(record):\n    return {'key': record['id']}", {"key": None}
    )
    assert bench.changes(CHANGES, hard_delete=True, transform=script).rows_rejected == 0
    assert_rows_equal(bench.table.read(), [(2,), (3,)])


def test_hard_delete_fails_with_computed_key(bench):
    report = bench.changes(
        CHANGES,
        hard_delete=True,
        upsert_key=["code"],
        transform=lambda record: {"code": str(record["id"])},
    )
    assert report.status == "failed" and "computed" in report.error


def test_unreadable_state_fails_cdc_sync_but_not_snapshot(bench):
    bench.table.save_state(
        Commit({"bookmarks": {"shop public-things": {"lsn": "0/16B"}}})
    )
    assert "UnreadableStateError" in bench.changes(CHANGES).error
    assert bench.snapshot(ROWS_SCHEMA, [(1, "a")]).status == "completed"


def test_read_bookmark_parses_lsn_and_rejects_malformed_state():
    parsed_lsns = [
        read_bookmark({"bookmarks": {"s": {"lsn": lsn}}}, "s")
        for lsn in (0, "12", 2**60 + 1, None)
    ]
    assert parsed_lsns == [0, 12, 2**60 + 1, None]
    assert read_bookmark({}, "s") is None
    for state in (
        [],
        {"bookmarks": []},
        {"bookmarks": {"s": 5}},
        {"bookmarks": {"s": {"lsn": True}}},
    ):
        with pytest.raises(UnreadableStateError):
            read_bookmark(state, "s")


@pytest.mark.parametrize("declared", [None, {"key": None, "even": "boolean"}])
def test_preview_counts_output_rows_and_writes_nothing(spark, declared):
    script = "def transform(record):\n    return {'key': record['id'], 'even': 10 % (record['id'] - 1) == 0}"
    source = FrameSource(
        spark,
        [
            Stream(
                "s",
                create_df(spark, ROWS_SCHEMA, *((key, "a") for key in range(9, 0, -1))),
                ["id"],
            )
        ],
    )
    entries_before = Location(spark, shared_folder(spark)).names()
    result = preview(source, "s", limit=3, transform=RowScript(script, declared))
    assert (collect_rows(result.rows), result.columns, result.total) == (
        [(2, True), (3, True), (4, False)],
        ["even", "key"],
        3,
    )
    assert Location(spark, shared_folder(spark)).names() == entries_before
    assert (
        preview(source, "s", limit=-1).total
        == preview(source, "s", limit=0, transform=script).rows.count()
        == 0
    )


def test_preview_reaches_limit_with_highly_selective_transform(spark):
    source = FrameSource(spark, [Stream("s", spark.range(5000), ["id"])])
    result = preview(
        source,
        "s",
        limit=2,
        transform=lambda record: record if record["id"] % 2000 == 3 else None,
    )
    assert collect_rows(result.rows) == [(3,), (2003,)]


def test_preview_matches_synced_rows_and_types(spark, bench):
    script = "def transform(record):\n    return {'id': record['id'], 'x': 'text' if record['id'] > 400 else 1}"
    options = {"transform": script, "sql_types": {"id": "int"}}
    replicator = bench.replicator(spark.range(500))
    replicator.run(SyncRequest(stream="things", dest_table="copy", **options))
    preview_df = preview(replicator.source, "things", limit=2, **options).rows
    synced_df = bench.table.read()
    assert preview_df.dtypes == synced_df.dtypes and collect_rows(
        preview_df
    ) == collect_rows(synced_df.orderBy("id").limit(2))


def test_sources_with_same_stream_name_sync_to_one_table(bench):
    bench.changes([(100, "insert", 1, "a")])
    bench.source_identity = "other shop"
    assert bench.changes([(7, "insert", 2, "b")]).rows_read == 1
    bench.source_identity = None
    assert "owner" in bench.changes([(3, "insert", 3, "c")]).error
    bench.changes([(3, "insert", 3, "c")], sync_id=5, organization_id=6)
    assert_rows_equal(bench.table.read(), [(1, "a"), (2, "b"), (3, "c")])
    assert_rows_equal(
        bench.journal.runs()
        .filter("sync_id = '5'")
        .select("organization_id", "lsn_end"),
        [("6", 3)],
    )


@pytest.mark.parametrize(
    ("last_change", "options"),
    [
        (
            (3, "delete", 2, None),
            {"transform": lambda record: {**record, "id": record["id"] + 1}},
        ),
        ((3, "delete", 2, None), {"upsert_key": ["name"], "drop_columns": ["id"]}),
        ((3, "delete", 2, None), {"upsert_key": ["name"], "key": ()}),
        ((3, "delete", None, None), {}),
    ],
)
def test_unmatchable_deletes_fail_run_without_advancing_bookmark(
    bench, last_change, options
):
    feed = [(1, "insert", 1, "a"), (2, "insert", 2, "b"), last_change]
    report = bench.seed().changes(feed, hard_delete=True, **options)
    assert (report.status, report.lsn_end) == (
        "failed",
        None,
    ) and "Deletes" in report.error
    assert_rows_equal(bench.table.read(), OLD_ROWS)


@pytest.mark.parametrize("split", [0, 2, 4])
def test_upsert_key_changes_are_applied_regardless_of_batch_boundaries(bench, split):
    updates = [(1, "a"), (2, "b"), (3, "a"), (3, "c"), (2, None), (4, "d")]
    feed = [
        *((lsn, "update", *update) for lsn, update in enumerate(updates)),
        (9, "delete", 4, None),
    ]
    for available_changes in (feed[:split], feed):
        bench.changes(
            available_changes, hard_delete=True, upsert_key=["name"]
        ).raise_unless_completed()
    assert_rows_equal(bench.table.read().select("id", "name"), [(2, "b"), (3, "c")])
    assert_rows_equal(
        bench.journal.rejects().select("lsn", "reason"), [(4, "null_key")]
    )


def test_cdc_replace_fails_once_bookmark_exists(bench):
    bench.seed().changes(CHANGES[:2], write_mode="replace").raise_unless_completed()
    assert bench.changes(CHANGES, write_mode="replace").status == "failed"
    assert_rows_equal(bench.table.read(), [(1, "a"), (2, "b")])


def test_upsert_deduplicates_when_primary_key_is_not_enforced(bench):
    bench.snapshot(
        f"{ROWS_SCHEMA}, age int",
        [(1, "z", 1), (1, "a", 2)],
        write_mode="upsert",
        order_by=["age"],
    )
    assert_rows_equal(bench.table.read(), [(1, "a", 2)])


def test_any_finite_double_converts_to_numeric(bench):
    values = [12345678.5, 0.0005, 1e17, 1e-300, 2.5, float("nan")]
    assert (
        bench.snapshot(
            "id long, x double", enumerate(values), sql_types={"x": "numeric"}
        ).rows_rejected
        == 1
    )
    assert_rows_equal(
        bench.table.read(),
        enumerate(["12345678.5", "0.0005", "1" + "0" * 17, "1.0E-300", "2.5"]),
    )


@pytest.mark.parametrize(
    ("write_mode", "values", "stored"),
    [
        ("upsert", [None, 0, 1.5], [None, 0.0, 1.5]),
        ("append", [2**53 + 1, 1.5], ["9007199254740993", "1.5"]),
        ("upsert", [[1], True, "x"], ["[1]", "true", "x"]),
    ],
)
def test_incremental_type_widening_matches_single_batch_inference(
    spark, bench, tmp_path, write_mode, values, stored
):
    feed = [(i, "insert", i, json.dumps(value)) for i, value in enumerate(values)]
    script = "import json\ndef transform(record):\n    return {'id': record['id'], 'x': json.loads(record['name'])}"
    for last_index in range(len(feed)):
        bench.changes(
            feed[: last_index + 1], transform=script, write_mode=write_mode
        ).raise_unless_completed()
    single_batch_harness = SyncHarness(spark, tmp_path / "at once")
    single_batch_harness.changes(feed, transform=script, write_mode=write_mode)
    assert bench.table.read().schema == single_batch_harness.table.read().schema
    for table in (bench.table, single_batch_harness.table):
        assert_rows_equal(table.read(), enumerate(stored))


def test_script_can_return_column_names_differing_only_in_case(spark, bench):
    bench.snapshot(
        ROWS_SCHEMA, [(1, "a")], transform=lambda _: {"Color": 1, "color": "x"}
    ).raise_unless_completed()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
    with exact_column_names(spark):
        assert bench.table.read().toArrow().to_pylist() == [{"Color": 1, "color": "x"}]


def test_supplied_catalog_determines_columns_and_key(spark, bench):
    catalog = json.loads(
        discover(bench.replicator(create_df(spark, ROWS_SCHEMA), key=["name"]).source)
    )
    rows = [(1, "a", "secret"), (2, "a", "secret")]
    bench.snapshot(
        f"{ROWS_SCHEMA}, hidden string", rows, write_mode="upsert", catalog=catalog
    )
    assert_rows_equal(bench.table.read(), [(2, "a")])
    assert (
        "stale"
        in bench.snapshot("id bigint", [(1,)], catalog=json.dumps(catalog)).error
    )


def test_replay_rejects_loads_valid_rows_without_reverting_newer_changes(spark, bench):
    def make_script(get_divisor):
        return RowScript(
            lambda row: {**row, "share": 6 // get_divisor(row)},
            {"id": None, "x": None, "share": "bigint"},
        )

    precise_decimal = Decimal("12345678901234567890.12")
    feed = [
        (1, "insert", 1, precise_decimal),
        (2, "insert", 2, precise_decimal),
        (3, "delete", 2, None),
        (4, "insert", 3, precise_decimal),
    ]
    feed += [(5, "update", 3, None), (6, "insert", 0, precise_decimal)]
    replicator = bench.replicator(
        create_df(spark, "lsn bigint, op string, id bigint, x decimal(30,2)", *feed)
    )
    options = {
        "method": "LOG_BASED",
        "write_mode": "upsert",
        "hard_delete": True,
        "replayable": True,
    }
    request = SyncRequest(
        stream="things",
        dest_table="copy",
        transform=make_script(lambda row: not row["x"]),
        **options,
    )
    assert replicator.run(request).rows_rejected == 4
    fixed_request = replace(request, transform=make_script(lambda row: row["id"]))
    assert (
        replicator.replay_rejects(fixed_request, before_commit=fail).status == "failed"
    )
    assert bench.journal.rejects().count() == 4
    assert [
        replicator.replay_rejects(fixed_request).raise_unless_completed().rows_upserted
        for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(bench.table.read(), [(1, precise_decimal, 6), (3, None, 6)])
    assert_rows_equal(bench.journal.rejects().select("lsn"), [(6,)])


def test_repair_applies_only_differences(spark, bench, tmp_path):
    def run_repair(dir_name, *rows):
        result = repair_table(
            create_df(spark, ROWS_SCHEMA, *rows),
            ColumnRules(),
            ["id"],
            bench.table,
            str(tmp_path / dir_name),
        )
        return result.rows_inserted, result.rows_updated, result.rows_deleted

    bench.seed().table.append(create_df(spark, ROWS_SCHEMA, (5, "twice"), (5, "twice")))
    expected_rows = [(1, "old"), (2, "new"), (3, None), (5, "twice")]
    assert [
        run_repair(dir_name, *expected_rows) for dir_name in ("first", "second")
    ] == [(1, 2, 1), (0, 0, 0)]
    with pytest.raises(ValueError, match="repeats"):
        run_repair("third", (1, "a"), (1, "b"))
    assert_rows_equal(bench.table.read(), expected_rows)
    assert run_repair("fourth") == (0, 0, 4) and bench.table.read().isEmpty()
