"""Test that sketches stay within their error bounds and that models generalize to held-out data."""

import math
import os
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tableferry.catalog.suggestions import suggest_column_maps
from tableferry.jobs import catalogs, changes, inputs, logs, monitoring, quality
from tableferry.monitoring import failures, forecasts
from tableferry.operators import sketches
from tableferry.storage import ScratchSpace
from tests.brute_force.documents import succeeded
from tests.brute_force.logs import get_lines_of_type
from tests.support import (
    InputTables,
    assert_rows_equal,
    create_df,
    group_by_key,
    collect_rows,
)

CUTOFF = datetime.fromisoformat(monitoring.FORECAST_START_DATE)


@pytest.fixture(scope="module")
def history():
    """Return input tables with enough run history to train the models."""
    return InputTables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


def seconds(run):
    return (run.ended_at - run.started_at).total_seconds()


def test_approx_field_profile_is_within_error_bounds(spark, tables):
    entries = [
        (line.job_id, line.stream, *item)
        for line in get_lines_of_type(tables, "RECORD")
        for item in line.data.items()
    ]
    entries_by_field = group_by_key(
        (entry for entry in entries if type(entry[3]) in (str, int)),
        lambda entry: entry[:3],
    )
    profile = collect_rows(logs.approx_field_profile(spark, tables.folder))
    assert_rows_equal(
        [row[:4] for row in profile],
        [(*field, len(values)) for field, values in entries_by_field.items()],
    )
    for *field, count, estimate in profile:
        distinct_count = len(set(entries_by_field[tuple(field)]))
        assert 1 <= estimate <= count and abs(estimate - distinct_count) <= max(
            2, 0.05 * distinct_count
        )


def check_ranges(ranges, keys):
    assert [key_range[0] for key_range in ranges] == list(range(1, 17))[
        : 16 * bool(keys)
    ]
    assert all(
        upper == lower
        for (*_, upper, _), (_, lower, *_) in pairwise([*ranges, *ranges[:1]])
    )
    for _, lower, upper, count in ranges:
        assert count == sum(
            (lower is None or lower <= key) and (upper is None or key < upper)
            for key in keys
        )
        assert abs(count - len(keys) / 16) <= 0.01 * len(keys) + 2


def test_read_ranges_are_contiguous_and_balanced(spark, tables):
    keys = [row.location_id for row in tables["source_locations"]]
    check_ranges(
        sorted(collect_rows(quality.approx_read_ranges(spark, tables.folder))), keys
    )


@pytest.mark.parametrize(
    "keys", [[], [5], [*range(-50, 50), *range(2**62, 2**62 + 700)]]
)
def test_read_ranges_handle_small_inputs_and_keys_beyond_double_precision(spark, keys):
    df = create_df(spark, "id bigint", *((key,) for key in keys))
    check_ranges(sorted(collect_rows(sketches.compute_read_ranges(df, "id", 16))), keys)


def test_approx_hot_keys_are_within_error_bounds(spark, tables):
    hot_keys = {
        row[:2]: row[2:]
        for row in collect_rows(changes.approx_hot_keys(spark, tables.folder))
    }
    for day, rows in group_by_key(
        tables["location_changes"], lambda row: row.committed_at.date()
    ).items():
        for key, count in Counter(row.location_id for row in rows).items():
            if (day, key) in hot_keys:
                estimate, daily_count = hot_keys.pop((day, key))
                assert (
                    daily_count == len(rows)
                    and count >= 0.04 * daily_count
                    and abs(estimate - count) <= 0.01 * daily_count
                )
            else:
                assert count < 0.05 * len(rows)
    assert not hot_keys


def test_approx_changed_keys_are_within_error_bounds(spark, tables):
    changed_keys = {
        (row.committed_at.date(), row.location_id) for row in tables["location_changes"]
    }
    actual = collect_rows(changes.approx_changed_keys(spark, tables.folder))
    assert sorted(row[0] for row in actual) == sorted({day for day, _ in changed_keys})
    for day, *estimates in actual:
        for window_days, estimate in zip((1, 7, 10_000), estimates):
            exact_count = len(
                {
                    key
                    for change_date, key in changed_keys
                    if day - timedelta(window_days) < change_date <= day
                }
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_duration_percentiles_are_within_error_bounds(spark, tables):
    method_by_job = {
        request.job_id: request.replication_method.upper()
        for request in tables["sync_requests"]
    }
    successful_runs = (
        run
        for run in tables["sync_runs"]
        if succeeded(run) and run.job_id in method_by_job
    )
    groups = group_by_key(
        successful_runs, lambda run: (run.organization_id, method_by_job[run.job_id])
    )
    actual = collect_rows(monitoring.approx_duration_percentiles(spark, tables.folder))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*group, len(runs)) for group, runs in groups.items()],
    )
    for organization, method, count, *estimates in actual:
        durations = sorted(map(seconds, groups[organization, method]))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert durations[min_rank - 1] <= estimate <= durations[max_rank - 1]


def test_every_request_since_cutoff_gets_valid_prediction(spark, tables):
    holdout_keys = [
        (request.job_id, request.sync_id)
        for request in tables["sync_requests"]
        if request.requested_at >= CUTOFF
    ]
    for job, upper_bound in (
        (monitoring.predict_run_duration, math.inf),
        (monitoring.predict_run_failure, 1),
    ):
        predictions = collect_rows(job(spark, tables.folder))
        assert_rows_equal([row[:2] for row in predictions], holdout_keys)
        assert all(0 < row[2] < upper_bound for row in predictions)


def test_duration_forecast_beats_median_baseline_without_data_leakage(
    spark, history, tmp_path
):
    runs_df, requests_df = inputs.read_tables(
        spark, history.folder, "sync_runs", "sync_requests"
    )
    forecast = forecasts.forecast_durations(
        runs_df, requests_df, monitoring.FORECAST_START_DATE, str(tmp_path / "all")
    )
    predictions = {
        job_id: value for job_id, _, value in collect_rows(forecast.predictions)
    }
    valid_runs = [
        run for run in history["sync_runs"] if succeeded(run) and seconds(run) > 0
    ]
    mean_abs_log_error = statistics.mean(
        abs(math.log(predictions[run.job_id] / seconds(run)))
        for run in valid_runs
        if run.job_id in predictions
    )
    assert forecast.quality["error"] == pytest.approx(mean_abs_log_error)
    assert mean_abs_log_error <= 0.85 * forecast.quality["baseline_error"]

    train_df = runs_df.filter(f"ended_at < TIMESTAMP_NTZ '{CUTOFF}'").repartition(5)
    train_only_forecast = forecasts.forecast_durations(
        train_df, requests_df, monitoring.FORECAST_START_DATE, str(tmp_path / "earlier")
    )
    assert_rows_equal(
        train_only_forecast.predictions, collect_rows(forecast.predictions)
    )


def test_failure_forecast_ranks_unsuccessful_runs_higher(spark, history, tmp_path):
    runs_df, requests_df = inputs.read_tables(
        spark, history.folder, "sync_runs", "sync_requests"
    )
    forecast = forecasts.forecast_failures(
        runs_df, requests_df, monitoring.FORECAST_START_DATE, str(tmp_path / "model")
    )
    predictions = {
        job_id: value for job_id, _, value in collect_rows(forecast.predictions)
    }
    runs_by_outcome = group_by_key(
        (run for run in history["sync_runs"] if run.job_id in predictions), succeeded
    )
    success_scores, failure_scores = (
        [predictions[run.job_id] for run in runs_by_outcome[is_success]]
        for is_success in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in failure_scores
        for neg in success_scores
    )
    assert forecast.quality["area_under_roc"] == pytest.approx(auc) and auc >= 0.6
    assert (
        abs(forecast.quality["mean_probability"] - forecast.quality["bad_share"]) <= 0.1
    )


def test_errors_are_clustered_by_template(spark):
    # The stderr output is synthetic test data.
    template_by_format = {
        "  at a.py:{number}\nINFO retry\nLoadError: key {number} twice in {table}\n": "LoadError: key <*> twice in <*>",
        'CastError: "{table} x" is no uuid (row {number})\r\n': "CastError: <*> is no uuid (row <*>)",
        "CastError: row {number} is no date": "CastError: row <*> is no date",
        "SlotError: slot_{number} isn't free": "SlotError: <*> isn't free",
        "WARNING slow\n": "(no message, exit code 1)",
        "LinkError: connection refused on attempt {number}": None,
    }
    random_choice = random.Random(0).choice
    stderr_outputs = [
        stderr_format.format(
            number=number, table=random_choice(["orders", "items", "sites", "dim_a"])
        )
        for stderr_format in template_by_format
        for number in range(20)
    ]
    rows = [
        (job_id, job_id % 2, 1, CUTOFF, CUTOFF, 0, 0, 1, None, None, stderr, None)
        for job_id, stderr in enumerate(stderr_outputs)
    ]
    with ScratchSpace(spark, "clusters") as scratch:
        clusters_df = failures.cluster_errors(
            create_df(spark, inputs.SCHEMAS["sync_runs"], *rows), scratch
        )
        expected = [
            ("target", template, 20, 2)
            for template in template_by_format.values()
            if template
        ]
        assert_rows_equal(
            clusters_df.select("stage", "template", "failed_runs", "sync_count"),
            expected,
        )


def test_error_clusters_cover_all_unclassified_failures(spark, tables):
    failed_df = failures.failed_runs(inputs.read(spark, tables.folder, "sync_runs"))
    unclassified_count = failed_df.filter(
        failures.classify_cause(col("stderr")) == failures.OTHER_CAUSE
    ).count()
    assert (
        sum(
            count
            for (count,) in collect_rows(
                monitoring.cluster_run_errors(spark, tables.folder).select(
                    "failed_runs"
                )
            )
        )
        == unclassified_count
    )


def test_renames_are_learned_from_other_syncs_only(spark):
    column_maps = {
        1: '{"id": "row_key", "a": "a_src"}',
        2: '{"id": "row_key", "b": "b_src"}',
        3: '{"own": "mine"}',
        4: "{",
    }
    schema = """
        job_id int, sync_id int, requested_at int, source_connection_id int, dest_connection_id int,
        source_stream string, dest_schema string, dest_table string, column_map string, drop_columns array<string>
    """
    requests_df = create_df(
        spark,
        schema,
        *(
            (sync_id, sync_id, 0, sync_id, sync_id, "from", None, "to", map_json, None)
            for sync_id, map_json in column_maps.items()
        ),
    )
    columns_by_table = {
        "from": ["id", "name", "own", "same"],
        "to": ["row_key", "name_src", "mine", "same", "same_src"],
    }
    db_columns_df = create_df(
        spark,
        "connection_id int, table_schema string, table_name string, column_name string, "
        "ordinal_position int, udt_name string",
        *(
            (3, "public", table, name, 1, "text")
            for table, names in columns_by_table.items()
            for name in names
        ),
    )
    with ScratchSpace(spark, "suggestions") as scratch:
        suggestions_df = suggest_column_maps(
            requests_df, db_columns_df, scratch
        ).select("sync_id", "source_column", "dest_column", "basis", "supporting_syncs")
        assert_rows_equal(
            suggestions_df,
            [
                (3, "id", "row_key", "same_rename", 2),
                (3, "name", "name_src", "same_affix", 2),
            ],
        )


def test_most_suggested_renames_match_existing_column_maps(spark, history):
    suggestions = catalogs.suggest_column_maps(spark, history.folder).collect()
    assert (
        len(suggestions) > 300
        and statistics.fmean(row.already_mapped for row in suggestions) > 0.75
    )
    for column in ("source_column", "dest_column"):
        assert len({(row.sync_id, row[column]) for row in suggestions}) == len(
            suggestions
        )
