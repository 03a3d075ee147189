"""Tests for the core column expressions, DataFrame utilities and storage helpers."""

from datetime import UTC, date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnotnull, lower, upper

from tableferry.functions import expressions, json_text, jsons
from tableferry.functions.sql_types import SqlType
from tableferry.operators.frames import (
    MAX_BROADCAST_BYTES_SETTING,
    REPARTITION_SETTING,
    broadcast_if_small,
    repartition_if_configured,
)
from tableferry.session import session_settings
from tableferry.storage import Location, ScratchSpace, shared_folder
from tests.support import create_df, group_by_key, get_physical_plan, collect_rows


def evaluate_expression(spark, build_expression, texts):
    return dict(
        collect_rows(
            create_df(spark, "text string", *([text] for text in texts)).select(
                "text", build_expression(col("text")).alias("result")
            )
        )
    )


def test_lower_and_upper_match_spark_for_all_code_points(spark):
    code_points_df = spark.range(0x110000).filter("id NOT BETWEEN 55296 AND 57343")
    text_df = code_points_df.selectExpr(
        "concat('aZ', decode(unhex(lpad(hex(id), 8, '0')), 'UTF-32')) AS text"
    )
    text_col = col("text")
    assert (
        text_df.filter(
            (expressions.lower(text_col) != lower(text_col))
            | (expressions.upper(text_col) != upper(text_col))
        ).take(5)
        == []
    )


def test_json_parsers_accept_only_a_single_valid_object(spark):
    # The malformed documents are synthetic test data.
    valid = [
        "{}",
        '\v {"seal": 1, "items": [], "corrupt": "x"}\f',
        '{"a": {"b": "]}"}}',
    ]
    invalid = [
        "",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}]}",
        '{}],"seal":0}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"b": [tru], "a": 1}',
    ]
    expected = {text: text in valid for text in valid + invalid}
    assert (
        evaluate_expression(
            spark, lambda text: isnotnull(jsons.parse_object(text)), expected
        )
        == expected
    )
    assert (
        evaluate_expression(
            spark, lambda text: isnotnull(jsons.parse_members(text, "a")), expected
        )
        == expected
    )


def test_json_type_is_inferred_from_literal_syntax(spark):
    expected = {
        "1": "integer",
        "9" * 38: "integer",
        "1.0": "number",
        "1e2": "number",
        '"1"': "string",
        "null": "null",
    }
    expected.update(
        {
            "false": "boolean",
            "[]": "array",
            "{}": "object",
            "9" * 60: "integer",
            "9" * 20 + ".0": "number",
        }
    )
    assert evaluate_expression(spark, json_text.kind, expected) == expected


def test_json_identity_matches_only_for_equal_values(spark):
    equal_groups = [
        ["1", "1.0", "1e0", "0.10E+1"],
        ["0", "-0.0", "0e7"],
        ["10", "1e1"],
        ["-1"],
        ["0.1", "1e-1"],
        ["1" * 40],
        ["1" * 39 + "2"],
        ['"1"', '"\\u0031"'],
        ['"n1e1"'],
        ["true"],
        ['{"a":[1,"é"],"b":false}', '{ "b": false, "a": [1.0, "\\u00e9"] }'],
    ]
    identities = evaluate_expression(
        spark, json_text.identity, dict.fromkeys(sum(equal_groups, []))
    )
    assert list(group_by_key(identities, identities.get).values()) == equal_groups


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        ("SMALLINT", {" -32768 ": -32768, "32768": None, "1.0": None}),
        ("numeric(3, 1)", {"-1.25": Decimal("-1.3"), "99.95": None}),
        ("numeric", {" " + "9" * 50: "9" * 50, "1e3": None}),
        ("double  precision", {"1e3": 1000.0, "1d": None}),
        ("character varying(2)", {"😀 ": "😀 ", "abc": None}),
        ("date", {"2024-02-29": date(2024, 2, 29), "2024-02": None}),
        (
            "timestamp(3) with time zone",
            {
                "2025-01-01 00:00:00-00:30": datetime(2025, 1, 1, 0, 30, tzinfo=UTC),
                "now": None,
            },
        ),
        ("jsonb", {" as it is ": " as it is "}),
    ],
)
def test_sql_type_parses_strings_strictly(spark, sql_type, expected):
    assert (
        evaluate_expression(spark, SqlType.named(sql_type).parse, expected) == expected
    )


def test_repartitions_only_when_configured(spark):
    df = spark.range(100, numPartitions=1)
    assert "Exchange" not in get_physical_plan(repartition_if_configured(df))
    with session_settings(spark, {REPARTITION_SETTING: "5"}):
        assert repartition_if_configured(df).rdd.getNumPartitions() == 5


def test_broadcasts_lookup_only_below_size_threshold(spark):
    with session_settings(
        spark,
        {
            MAX_BROADCAST_BYTES_SETTING: "1000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        plans = [
            get_physical_plan(
                spark.range(9).join(broadcast_if_small(spark.range(size)), "id")
            )
            for size in (10, 1000)
        ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    file = Location(spark, tmp_path / "odd [name]") / "1.json"
    file.publish_text("é")
    with pytest.raises(FileExistsError):
        file.publish_text("other")
    assert (
        file.read_text() == "é"
        and Location(spark, tmp_path / "odd [name]").last_name("*.json") == "1.json"
    )


def test_intermediate_tables_are_materialized_in_checkpoint_dir(spark):
    with ScratchSpace(spark, "test") as scratch:
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
