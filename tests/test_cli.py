"""Tests for the command-line interface."""

import json

import pytest

from tableferry import Warehouse
from tableferry.cli import main
from tests.support import assert_rows_equal


@pytest.fixture
def write_setup(tmp_path):
    (tmp_path / "source").mkdir()
    (tmp_path / "source" / "items.csv").write_text("id,name\n1,a\n2,b\n")
    source_config = {
        "folder": str(tmp_path / "source"),
        "file_format": "csv",
        "read_options": {"header": "true"},
        "keys": {"items": ["id"]},
    }

    def write_config(*syncs):
        config = {
            "source": source_config,
            "target": {"folder": str(tmp_path / "tables")},
            "journal": str(tmp_path / "journal"),
            "syncs": syncs,
        }
        (tmp_path / "setup.json").write_text(json.dumps(config))
        return str(tmp_path / "setup.json")

    return write_config


def test_sync_reports_each_request_and_exits_nonzero_on_failure(
    spark, write_setup, tmp_path, capsys
):
    valid_request = {
        "stream": "items",
        "dest_table": "items",
        "write_mode": "upsert",
        "sql_types": {"id": "bigint"},
    }
    assert (
        main(
            ["sync", write_setup(valid_request, {**valid_request, "stream": "absent"})]
        )
        == 1
    )
    assert [
        json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
    ] == ["completed", "failed"]
    assert main(["sync", write_setup(valid_request)]) == 0
    assert_rows_equal(
        Warehouse(spark, tmp_path / "tables").table("public", "items").read(),
        [(1, "a"), (2, "b")],
    )


def test_discover_and_preview_are_read_only(spark, write_setup, tmp_path, capsys):
    config_path = write_setup(
        {"stream": "items", "dest_table": "items", "drop_columns": ["name"]}
    )
    assert main(["discover", config_path]) == 0
    assert [
        entry["stream"] for entry in json.loads(capsys.readouterr().out)["streams"]
    ] == ["public-items"]
    assert main(["preview", config_path, "--limit", "1"]) == 0
    assert "1 rows with the columns ['id']" in capsys.readouterr().out
    assert not (tmp_path / "tables").exists()


def test_invalid_request_exits_with_usage_error(write_setup, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "sync",
                write_setup(
                    {"stream": "items", "dest_table": "items", "method": "INCREMENTAL"}
                ),
            ]
        )
    assert "replication method" in capsys.readouterr().err


def test_jobs_command_lists_each_job_with_description(capsys):
    assert main(["jobs"]) == 0
    assert all(len(line.split()) > 3 for line in capsys.readouterr().out.splitlines())
