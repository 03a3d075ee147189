"""Test the invariants of jobs whose output contains free-form text or durations."""

import json
import re

from tableferry.jobs import catalogs, change_syncs, drills, inputs, logs, sales
from tableferry.operators.columns import strip_metadata
from tableferry.scripting.lineage import copied_columns
from tests.brute_force.documents import parse_object
from tests.brute_force.logs import by_value, mirrored_invoices
from tests.support import assert_rows_equal, collect_rows


def test_sync_run_report_has_expected_statuses_and_row_counts(spark, tables):
    source_count = len(tables["source_locations"])
    existing_ids = {row.id for row in tables["dim_locations"]}
    valid_ids = {
        row.location_id
        for row in tables["source_locations"]
        if row.status != "draft" and (row.monthly_rent or 0) >= 0
    }
    reports = collect_rows(
        drills.sync_run_report(spark, tables.folder),
        error=lambda text: 0 < len(text) <= 8000,
        duration_seconds=lambda seconds: 0 <= seconds == round(seconds, 2),
    )
    assert_rows_equal(
        reports,
        [
            (
                "clean",
                "completed",
                source_count,
                len(valid_ids),
                source_count - len(valid_ids),
                0,
                len(existing_ids | valid_ids),
                None,
                True,
            ),
            (
                "broken_write",
                "failed",
                source_count,
                0,
                source_count - len(valid_ids),
                0,
                len(existing_ids),
                True,
                True,
            ),
            ("cancelled", "interrupted", 0, 0, 0, 0, len(existing_ids), True, True),
        ],
    )


def test_log_export_is_lossless(spark, tables):
    source_df = strip_metadata(inputs.read(spark, tables.folder, "source_locations"))
    exported_rows = collect_rows(
        logs.export_log(spark, tables.folder),
        line_text=lambda line: list(json.loads(line)["record"]),
    )
    assert_rows_equal(
        exported_rows, [(*row, source_df.columns) for row in collect_rows(source_df)]
    )


def test_script_lineage_covers_all_requests(spark, tables):
    expected = [
        (row.job_id, *mapping)
        for row in tables["sync_requests"]
        for mapping in copied_columns(row.transform_script).items()
    ]
    assert_rows_equal(catalogs.script_lineage(spark, tables.folder), expected)


def test_script_lineage_mappings_appear_in_script_source(spark, tables):
    script_by_job = {
        row.job_id: row.transform_script for row in tables["sync_requests"]
    }
    for job_id, output_column, source_column in collect_rows(
        catalogs.script_lineage(spark, tables.folder)
    ):
        script = script_by_job[job_id].replace("'", '"')
        escaped_name = re.escape(source_column)
        access_pattern = rf'record(?:\["{escaped_name}"\]|\.get\("{escaped_name}"|\.{escaped_name}\b)'
        value_pattern = "|".join(
            [access_pattern, *re.findall(rf"(\w+) = {access_pattern}", script)]
        )
        assert re.search(
            rf'"{re.escape(output_column)}": (?:{value_pattern})', script
        ), script


def test_orders_round_trip_through_log(spark, tables):
    assert_rows_equal(
        sales.read_messages(spark, tables.folder),
        [tuple(vars(row).values()) for row in tables["orders"]],
    )


def test_cdc_sync_with_mutable_key_matches_sequential_replay(spark, tables):
    latest_by_site, site_by_location = {}, {}
    for _, change in sorted(
        {change.lsn: change for change in tables["location_changes"]}.items()
    ):
        site_key = change.company_id, change.site_code
        if change.op != "delete" and None in site_key:
            continue
        latest_by_site.pop(site_by_location.pop(change.location_id, None), None)
        if change.op != "delete":
            if site_key in latest_by_site:
                del site_by_location[latest_by_site[site_key].location_id]
            latest_by_site[site_key], site_by_location[change.location_id] = (
                change,
                site_key,
            )
    actual_df = change_syncs.sync_changes_moving_key(spark, tables.folder)
    assert_rows_equal(
        actual_df,
        [
            [getattr(change, name) for name in actual_df.columns]
            for change in latest_by_site.values()
        ],
    )


def test_mirrored_invoices_preserve_all_values(spark, tables):
    def values_match(stored_value, source_value):
        is_widened = isinstance(stored_value, str) and not isinstance(source_value, str)
        return by_value(
            json.loads(stored_value) if is_widened else stored_value
        ) == by_value(source_value)

    expected, bookmarks = mirrored_invoices(tables)
    rows = collect_rows(
        logs.sync_log_changes(spark, tables.folder), record_json=json.loads
    )
    assert_rows_equal(
        [row[:-1] for row in rows],
        [
            (*key, *line.id, bookmarks.get(key[0]), sorted(fields))
            for key, (line, fields) in expected.items()
        ],
    )
    value_pairs = (
        (row[-1][name], value)
        for row in rows
        for name, value in expected[row[:2]][1].items()
    )
    assert [pair for pair in value_pairs if not values_match(*pair)] == []
