"""Tests for column rules, row scripts and type propagation."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, to_json

from tableferry import ColumnRules, RowScript
from tableferry.functions.json_schema import JSON_TYPE, from_json_schema, to_json_schema
from tableferry.operators.columns import drop_columns, rename_columns
from tableferry.operators.conversion import check_required
from tableferry.operators.keys import inherit_key, latest_per_key
from tableferry.operators.outcomes import OUTCOME, kept_rows, rejected_rows
from tableferry.operators.transforms import script_lineage
from tableferry.scripting.lineage import copied_columns
from tests.support import assert_rows_equal, create_df, collect_rows

ALL_TYPES_SCHEMA = """
    big bigint, small smallint, ratio double, price decimal(12,2), exact decimal(38,10), flag boolean, day date,
    local timestamp_ntz, instant timestamp, raw binary, tags array<string>, spot struct<on: date, cost: decimal(20,2)>,
    counts map<string,int>, `a.b` string
"""
ALL_TYPES_ROW = (
    2**62 + 1,
    -3,
    0.1 + 0.2,
    Decimal("9999999999.99"),
    Decimal("1234567890123456789012345678.0123456789"),
    True,
    date(1500, 3, 1),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 3, 9, 2, 30, 0, 1, tzinfo=UTC),
    b"\x00\xff",
    ["", None],
    {"on": date(2025, 1, 1), "cost": Decimal("123456789012345678.91")},
    [("a", 1)],
    "é\n😀",
)


def make_script(body):
    return "def transform(record):\n    " + body.replace("\n", "\n    ")


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (ColumnRules(), {"a": 1, "b": 2}),
        (ColumnRules(rename={"a": "b", "b": "a"}), {"b": 1, "a": 2}),
        (ColumnRules(rename={"a": "b", "b": "c"}), {"b": 1, "c": 2}),
        (ColumnRules(rename={"a": "b"}), {"b": 2}),
        (ColumnRules(["b"], {"a": "b"}), {"b": 1}),
        (ColumnRules(["A", "missing"], {"_sdc_x": "x"}), {"a": 1, "b": 2}),
        (ColumnRules(rename={"a": "x.`y", "b": "X.`Y"}), {"x.`y": 1, "X.`Y": 2}),
    ],
)
def test_column_rules_apply_consistently_to_tables_and_schemaless_records(
    spark, rules, expected
):
    result_df = rules.apply(create_df(spark, "a int, b int, _sdc_x int", (1, 2, 3)))
    assert list(zip(result_df.columns, result_df.first())) == list(expected.items())
    record_col = rules.apply_to_members(expr("map('a', 1, 'b', 2, '_sdc_x', 3)"))
    assert collect_rows(spark.range(1).select(record_col)) == [
        (list(expected.items()),)
    ]


def test_drop_and_rename_preserve_metadata_columns_and_are_case_sensitive(spark):
    df = create_df(spark, "a int, b int, _sdc_x int", (1, 2, 3))
    assert drop_columns(df, ["A", "b"]).columns == ["a", "_sdc_x"]
    assert rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a", "_sdc_x"]


@pytest.mark.parametrize("code", [make_script("return record"), lambda record: record])
def test_identity_script_preserves_all_types_and_values(spark, code):
    df = create_df(
        spark, ALL_TYPES_SCHEMA, ALL_TYPES_ROW, (None,) * len(ALL_TYPES_ROW)
    ).coalesce(1)
    result_df = kept_rows(RowScript(code).apply(df))
    assert result_df.dtypes == df.dtypes
    assert_rows_equal(result_df, collect_rows(df))


def test_text_script_receives_json_values_and_callable_receives_native_values(spark):
    df = create_df(spark, ALL_TYPES_SCHEMA, ALL_TYPES_ROW).select(
        "price", "exact", "day", "local", "instant", "spot"
    )
    json_df = kept_rows(
        RowScript(
            "import json\n" + make_script("return {'seen': json.dumps(record)}"),
            {"seen": "string"},
        ).apply(df)
    )
    assert json.loads(json_df.first().seen) == {
        "price": 9999999999.99,
        "exact": 1.2345678901234569e27,
        "day": "1500-03-01",
        "local": "2025-03-09T02:30:00.000001",
        "instant": "2025-03-09T02:30:00.000001+00:00",
        "spot": {"on": "2025-01-01", "cost": 1.2345678901234568e17},
    }
    callable_script = RowScript(
        lambda record: {"seen": [type(value).__name__ for value in record.values()]},
        {"seen": "array<string>"},
    )
    assert kept_rows(callable_script.apply(df)).first().seen == [
        "Decimal",
        "Decimal",
        "date",
        "datetime",
        "datetime",
        "dict",
    ]


def test_tags_each_row_with_outcome_and_preserves_rejected_input(spark):
    outputs = "[{'n': 2.0, '_sdc_x': 1}, None, {}, [], {'n': 2.5}, {'n': '2'}, {'n': True}, {'n': 2**31}, {'other': 1}]"
    df = create_df(spark, "id int", *((row_id,) for row_id in range(10))).coalesce(1)
    tagged_df = RowScript(
        make_script(f"return {outputs}[record.pop('id')]"), {"n": "int"}
    ).apply(df)
    assert [row[0] for row in tagged_df.select(OUTCOME).collect()] == [
        "kept",
        "filtered",
        "kept",
        *["bad_return"] * 6,
        "error",
    ]
    assert_rows_equal(kept_rows(tagged_df), [(2,), (None,)])
    assert_rows_equal(
        rejected_rows(tagged_df).filter("detail <> ''").select("record_json"),
        [(f'{{"id":{row_id}}}',) for row_id in range(3, 10)],
    )


def test_infers_undeclared_column_types_from_all_rows(spark):
    outputs = [
        {"late": None, "mixed": 1, "number": 1, "empty": None, "huge": 1},
        {
            "late": True,
            "mixed": "a",
            "number": 1.5,
            "huge": 10**30,
            "list": [1, {"a": None}],
        },
        {"unwritable": {1, 2}},
    ]
    result_df = kept_rows(
        RowScript(make_script(f"return {outputs}[record['id']]")).apply(spark.range(3))
    )
    assert {field.name: field.metadata[JSON_TYPE] for field in result_df.schema} == {
        "late": "boolean",
        "mixed": "string",
        "number": "number",
        "empty": "string",
        "huge": "integer",
        "list": "array",
    }
    expected = [
        (None, "1", 1.0, None, "1", None),
        (True, "a", 1.5, None, str(10**30), '[1,{"a":null}]'),
    ]
    assert_rows_equal(result_df.withColumn("list", to_json("list")), expected)


def test_unserializable_value_does_not_reject_other_rows_with_same_columns(spark):
    outputs = [{"n": 1.5, "v": "a,b"}, {"n": None, "v": {1}}, {"n": 2, "v": "c"}]
    tagged_df = RowScript(make_script(f"return {outputs}[record['id']]")).apply(
        spark.range(3, numPartitions=1)
    )
    assert_rows_equal(kept_rows(tagged_df), [(1.5, "a,b"), (2.0, "c")])
    assert rejected_rows(tagged_df).count() == 1


def test_script_runs_once_per_row_with_inferred_schema(spark):
    result_df = kept_rows(
        RowScript(
            "import uuid\n" + make_script("return {'token': uuid.uuid4()}")
        ).apply(spark.range(5))
    )
    assert_rows_equal(result_df, collect_rows(result_df))


def test_types_annotations_and_required_flags_propagate_through_lineage(spark):
    input_schema = {
        "properties": {
            "code": {"type": "string", "format": "uuid"},
            "id": {"type": "integer"},
        },
        "required": ["code", "id"],
    }
    code = make_script(
        "return {'site': record.get('code'), 'id': record['id'] + 1, 'is_active': True}"
    )
    result_df = kept_rows(
        RowScript(code).apply(
            create_df(spark, from_json_schema(input_schema), (None, 1))
        )
    )
    output_schema = to_json_schema(result_df.schema)
    assert output_schema["properties"]["site"] == {
        "type": ["string"],
        "x-sql-datatype": "uuid",
    }
    assert output_schema["properties"]["is_active"]["type"] == ["boolean", "null"]
    assert output_schema["required"] == ["site"]
    assert_rows_equal(check_required(result_df), [("site", 1, 1)])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            make_script(
                "return {'a': record['x'], 'b': record.get(\"y\", 0), 'c': record.z}"
            ),
            {"a": "x", "b": "y", "c": "z"},
        ),
        (
            make_script(
                "v = record['x']\nw = v\nreturn {'a': v, 'b': w, v: v, 1: v, **record}"
            ),
            {"a": "x"},
        ),
        (
            make_script(
                "return {'a': record['x'] or '', 'b': {'c': record['x']}, 'd': record[name], 'e': row['x']}"
            ),
            {},
        ),
        (
            make_script(
                "if record:\n    return {'a': record['deep']}\nreturn {'a': record['late']}"
            ),
            {"a": "deep"},
        ),
        (
            make_script(
                "v = record['first']\nv = record['last']\nv = 1\nreturn {'a': v}"
            ),
            {"a": "last"},
        ),
        (
            make_script(
                "out = {'a': record['x']}\n# return {'b': record['x']}\nreturn out"
            ),
            {},
        ),
        (
            make_script("return {'a': record['x']}")
            + "\n"
            + make_script("return {'b': record['x']}"),
            {"a": "x"},
        ),
        ("def convert(record):\n    return {'a': record['x']}", {}),
        ("def transform(record:\n\x00", {}),
        (None, {}),
    ],
)
def test_extracts_copied_columns_from_script_source(text, expected):
    assert copied_columns(text) == expected


def test_lineage_extraction_does_not_execute_scripts(spark, tmp_path):
    marker_path = tmp_path / "ran"
    code = f"open({str(marker_path)!r}, 'w')\n" + make_script(
        "return {'é': record['x']}"
    )
    scripts_df = create_df(
        spark, "id int, text string", (1, code), (2, None), (3, code), (4, "(")
    ).coalesce(1)
    assert_rows_equal(
        script_lineage(scripts_df, "text"), [(1, "é", "x"), (3, "é", "x")]
    )
    assert not marker_path.exists()


def test_inherit_key_requires_all_key_columns():
    assert inherit_key(["b", "a"], {"x": "a", "y": "b", "z": "a"}) == ["y", "z"]
    assert inherit_key(["a", "b"], {"x": "a"}) == []


@pytest.mark.parametrize("partitions", [1, 3])
def test_latest_per_key_breaks_ties_deterministically_with_map_columns(
    spark, partitions
):
    df = create_df(
        spark,
        "k int, at int, m map<string,int>",
        (1, 5, [("a", 1)]),
        (1, 5, [("b", 1)]),
        (1, None, [("c", 1)]),
    )
    assert_rows_equal(
        latest_per_key(df.repartition(partitions), ["k"], ["at"]), [(1, 5, [("b", 1)])]
    )
