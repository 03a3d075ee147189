"""Tests for Parquet destination tables and the warehouse."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tableferry import ParquetTable, Warehouse
from tableferry.session import session_settings
from tableferry.sinks.base import DELETED
from tests.support import LARGE_DATA_SETTINGS, assert_rows_equal, create_df

ROWS_SCHEMA = "id bigint, name string"
CHANGES_SCHEMA = f"{ROWS_SCHEMA}, {DELETED} boolean"


def raise_os_error():
    raise OSError("no")


def test_merge_rewrites_only_files_with_changed_keys(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "a table")
    table.overwrite(spark.range(200, numPartitions=20).withColumn("name", lit("old")))
    files_before = set(table.read().inputFiles())
    table.merge(create_df(spark, ROWS_SCHEMA, (5, "new"), (500, "new")), ["id"])
    assert len(files_before & set(table.read().inputFiles())) == 19
    assert table.unused_folders() == []

    table.compact()
    assert len(table.unused_folders()) == 2
    assert len(table.read().inputFiles()) == 1
    assert_rows_equal(
        table.read(),
        [(key, "new" if key in (5, 500) else "old") for key in (*range(200), 500)],
    )
    assert table.read(version=1).count() == 200


def test_merge_of_scattered_keys_preserves_key_clustering(spark, tmp_path):
    table = ParquetTable(spark, tmp_path / "t")
    table.overwrite(spark.range(16_000, numPartitions=16))
    with session_settings(spark, LARGE_DATA_SETTINGS):
        table.merge(spark.range(0, 16_000, 100), ["id"])
        files_before = set(table.read().inputFiles())
        table.merge(spark.range(5000, 5100), ["id"])
    assert (
        len(files_before) >= 8
        and len(files_before - set(table.read().inputFiles())) <= 2
    )
    assert_rows_equal(table.read(), zip(range(16_000)))


def test_warehouse_prevents_path_traversal_in_table_names(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "warehouse").table("..", "../é *")
    table.append(spark.range(2))
    assert table.read().count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["warehouse"]
