"""Tests for the physical plan properties that the jobs rely on to scale."""

import os
import re

import pytest
from pyspark.sql.functions import struct

from tableferry import ParquetTable, SqlTransform, SyncRequest
from tableferry.jobs import inputs
from tableferry.jobs.registry import get_all_jobs
from tableferry.logs import messages, rewrite, validation
from tableferry.plans.batch import prepare_batch
from tableferry.sources.log_files import read_job_logs
from tableferry.storage import ScratchSpace
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture
def plan(spark, data_dir):
    return lambda job: get_physical_plan(get_all_jobs()[job](spark, data_dir))


def scanned_columns(plan_text):
    return [
        sorted(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan_text)
    ]


def test_sync_without_transform_uses_single_pruned_scan(spark, data_dir, tmp_path):
    destination = ParquetTable(spark, tmp_path)
    stream = inputs.source(spark, data_dir, "orders").open("public-orders")
    request = SyncRequest(
        stream=stream.name,
        dest_table="t",
        write_mode="upsert",
        drop_columns=stream.rows.columns[2:],
    )
    plan_text = get_physical_plan(
        prepare_batch(stream, request, ScratchSpace(spark, "plan")).net_changes(
            destination
        )
    )
    assert scanned_columns(plan_text) == [["o_custkey", "o_orderkey"]]
    assert "Exchange" not in plan_text


def test_sql_filter_is_pushed_down(spark, data_dir):
    stream = inputs.source(spark, data_dir, "orders").open("public-orders")
    total_filter = SqlTransform(where="total > 5")
    request = SyncRequest(
        stream=stream.name,
        dest_table="t",
        column_map={"o_totalprice": "total"},
        transform=total_filter,
    )
    plan_text = get_physical_plan(
        prepare_batch(stream, request, ScratchSpace(spark, "plan")).kept()
    )
    assert re.search(r"PushedFilters: \[.*GreaterThan\(o_totalprice,5", plan_text)


def test_bookmark_filter_is_pushed_down(plan):
    assert re.search(r"PushedFilters: \[.*GreaterThan\(lsn,", plan("scan_changes"))


@pytest.mark.parametrize(
    "job",
    ["count_log_records", "observed_columns", "check_required_fields", "catalog_drift"],
)
def test_json_is_parsed_once_without_python_udfs(plan, job):
    plan_text = plan(job)
    assert plan_text.count("from_json(") == 1 and len(scanned_columns(plan_text)) == 1
    assert "Python" not in plan_text and "Arrow" not in plan_text


def test_table_as_of_uses_single_shuffle_with_partial_aggregation(plan):
    plan_text = plan("table_as_of")
    assert plan_text.count("Exchange") == 1 and "partial_max_by" in plan_text


def test_preview_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 50, Partial", plan("preview_logs"))


@pytest.mark.parametrize("job", ["destination_conflicts", "source_load_peaks"])
def test_overlap_jobs_use_single_join(plan, job):
    assert len(re.findall(r"\w+Join ", plan(job))) == 1


def test_log_rewrite_shuffles_and_parses_once(spark, data_dir):
    plan_text = get_physical_plan(
        rewrite.transform_log(
            inputs.read(spark, data_dir, "tap_lines"), rewrite.LogOptions()
        )
    )
    assert plan_text.count("Exchange") == plan_text.count("from_json(") == 1


def test_record_validation_does_not_shuffle_line_text(spark, data_dir):
    plan_text = get_physical_plan(
        validation.validate_records(inputs.read(spark, data_dir, "tap_lines"))
    )
    assert "line_text" not in plan_text.rpartition("Exchange")[0]


def test_whole_records_are_parsed_after_single_shuffle(spark, data_dir):
    lines_df = inputs.read(spark, data_dir, "tap_lines")
    fields = messages.record_texts()
    records_df = messages.records_with_schema(
        lines_df, struct("stream"), whole_records=True, fields=fields
    )
    after_shuffle, before_shuffle = get_physical_plan(records_df).split("Exchange")
    assert "from_json(" in after_shuffle and "from_json(" not in before_shuffle


def test_log_files_are_scanned_once(spark, tmp_path):
    (tmp_path / "log").write_text("one\ntwo")
    lines_df = read_job_logs(spark, str(tmp_path))
    assert len(lines_df.collect()) == 2
    assert (
        get_physical_plan(lines_df).partition("Initial Plan")[0].count("FileScan") == 1
    )
