"""Test the JSON and graph jobs against pure-Python reference implementations."""

import json

import pytest

from tableferry.jobs.registry import get_all_jobs
from tests.brute_force import catalogs, logs
from tests.brute_force.documents import parse_object
from tests.support import ComparableJson, assert_rows_equal, collect_rows

EXPECTED = {
    name: function
    for module in (catalogs, logs)
    for name, function in vars(module).items()
    if name in get_all_jobs()
}

# Normalize JSON string columns before comparing, since their formatting is unspecified.
JSON_COLUMNS = {
    "record_json": lambda text: ComparableJson(json.loads(text)),
    "records": lambda texts: [ComparableJson(json.loads(text)) for text in texts],
    "line_out": lambda text: (
        text
        if parse_object(text) is None
        else logs.to_comparable_message(json.loads(text))
    ),
    "state_json": logs.state_text,
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_brute_force(spark, tables, name):
    assert_rows_equal(
        collect_rows(get_all_jobs()[name](spark, tables.folder), **JSON_COLUMNS),
        EXPECTED[name](tables),
    )
