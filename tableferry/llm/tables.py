"""Helpers for intermediate tables, and joins that avoid shuffling document text where possible."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex

from tableferry.operators.frames import broadcast_if_small
from tableferry.session import session_settings
from tableferry.storage import ScratchSpace, unique_folder_path, save_table

_WORK_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Provide scratch space in the shared folder for temporary tables that are deleted on exit.

    Each table's shuffle files are cleaned up as soon as the table is written.
    """
    with session_settings(spark, _WORK_SETTINGS), ScratchSpace(
        spark, f"{label}-work"
    ) as scratch:
        yield scratch


def persist_result(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder so that it remains available after its workspace is cleaned up."""
    return save_table(df, unique_folder_path(df.sparkSession, label))


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in the single-column DataFrame ``ids``."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in the single-column DataFrame ``ids``."""
    return _join_ids(docs, ids, "left_anti")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    id_lookup = broadcast_if_small(ids.toDF("id"))
    return docs.join(id_lookup, docs["doc_id"].eqNullSafe(id_lookup["id"]), how)


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def fingerprint(value: Column) -> Column:
    """Return a 16-byte fingerprint of a text: the first half of its SHA-256 digest."""
    return unhex(substring(sha2(value, 256), 1, 32))
