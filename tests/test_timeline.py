"""Tests that segmented window functions match unsegmented ones and split skewed keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

from tableferry.operators import timeline
from tableferry.operators.timeline import SEGMENT_ROWS_SETTING, Timeline
from tableferry.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows_equal,
    create_df,
    group_by_key,
    get_physical_plan,
    collect_rows,
)


def expected_scans(rows):
    for group in group_by_key(
        sorted(rows, key=lambda row: row[2:4]), lambda row: row[:2]
    ).values():
        values = [row[4] for row in group]
        for index, row in enumerate(group):
            prior_non_null = [value for value in values[:index] if value is not None]
            previous = values[max(index - 1, 0) : index]
            following = values[index + 1 : index + 2]
            yield (
                *row,
                previous or None,
                following or None,
                (prior_non_null or [None])[-1],
                max(prior_non_null, default=None),
                sum(prior_non_null),
                values[:index][-3:],
            )


@pytest.mark.parametrize("segment_rows", [1, 25, 10_000])
def test_scans_match_reference_regardless_of_segment_size(spark, segment_rows):
    choice = random.Random(segment_rows).choice
    rows = [
        (
            choice([1, 1, 1, 2, None, number]),
            choice("aaaaaaab"),
            choice([0, 0, 5, 2**62]),
            number,
            choice([None] * 6 + [-1, 2, number]),
        )
        for number in range(400)
    ]
    df = create_df(
        spark, "key int, part string, at bigint, number int, value bigint", *rows
    )
    value_col = col("value")
    with session_settings(spark, {SEGMENT_ROWS_SETTING: str(segment_rows)}):
        result_df = Timeline(df, ["key"], ["at", "number"]).scan(
            df,
            within=["part"],
            previous=timeline.previous_row(value_col),
            following=timeline.next_row(value_col),
            last=timeline.last_before(value_col),
            highest=timeline.max_before(value_col),
            total=timeline.sum_before(value_col),
            recent=timeline.last_n_before(value_col, 3),
        )
    assert_rows_equal(result_df, expected_scans(rows))


def test_skewed_key_is_split_across_tasks(spark):
    df = spark.range(600_000).select(
        expr("if(id % 3 = 0, 0, id) AS key"), expr("id * id AS at")
    )
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        result_df = Timeline(df, ["key"], ["at"]).scan(
            df, number=timeline.sum_before(lit(1))
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("number"))
            .collect()
        )
    assert max(stats[2] for stats in partition_stats) == 199_999
    assert max(stats[1] for stats in partition_stats) < 100_000


def test_scan_without_skew_uses_single_shuffle_and_no_join(spark):
    df = spark.range(100).select(expr("id % 7 AS key"), "id")
    plan_text = get_physical_plan(
        Timeline(df, ["key"], ["id"]).scan(df, before=timeline.previous_row("id"))
    )
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text


@pytest.mark.parametrize("segment_rows", [25, 10_000])
def test_prepartitioned_rows_are_scanned_without_extra_shuffle(spark, segment_rows):
    df = spark.range(400).select(expr("if(id % 3 = 0, 0, id % 50) AS key"), "id")
    with session_settings(spark, {SEGMENT_ROWS_SETTING: str(segment_rows)}):
        key_timeline = Timeline(df, ["key"], ["id"])
    baseline_df, prepartitioned_df = (
        key_timeline.scan(
            input_df.withColumn("part", col("id") % 2),
            ["part"],
            before=timeline.sum_before(col("id")),
        )
        for input_df in (df, key_timeline.deal(df))
    )
    assert get_physical_plan(prepartitioned_df).count(
        "Exchange hash"
    ) <= get_physical_plan(baseline_df).count("Exchange hash")
    assert_rows_equal(prepartitioned_df, collect_rows(baseline_df))


@pytest.mark.parametrize("segment_rows", [25, 10_000])
def test_segmented_join_matches_regular_join_and_supports_scan(spark, segment_rows):
    df = spark.range(400).select(
        expr("if(id % 3 = 0, 0, nullif(id % 50, 4)) AS key"), "id"
    )
    names_df = create_df(
        spark,
        "key bigint, name string",
        (0, "large"),
        (0, "twice"),
        (1, "small"),
        (None, "no"),
        (99, "no"),
    )
    with session_settings(
        spark, {**LARGE_DATA_SETTINGS, SEGMENT_ROWS_SETTING: str(segment_rows)}
    ):
        key_timeline = Timeline(df, ["key"], ["id"])
        baseline_df, segmented_df = (
            key_timeline.scan(input_df, ["name"], before=timeline.sum_before(col("id")))
            for input_df in (df.join(names_df, "key"), key_timeline.join(df, names_df))
        )
        assert_rows_equal(segmented_df, collect_rows(baseline_df))
