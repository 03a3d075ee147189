"""Test that every job with equivalent SQL returns the same columns and rows as DuckDB."""

import pytest

from tableferry.jobs import get_equivalent_sql, list_jobs_with_sql
from tableferry.jobs.registry import get_all_jobs
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", list_jobs_with_sql())
def test_job_matches_equivalent_sql(spark, tables, name):
    expected = tables.database.sql(get_equivalent_sql(name))
    actual_df = get_all_jobs()[name](spark, tables.folder)
    assert actual_df.columns == expected.columns
    assert_rows_equal(actual_df, expected.fetchall())
