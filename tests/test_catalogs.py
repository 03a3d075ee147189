"""Tests for catalog discovery and stream selection, using hand-written expected results."""

import json

from pyspark.sql.functions import col

from tableferry import FrameSource, Stream, discover
from tableferry.catalog import discovery, selection
from tableferry.functions.options import stream_match_rule
from tests.support import assert_rows_equal, create_df, collect_rows


def create_catalogs_df(spark, *documents):
    rows = (
        (catalog_id, 1, catalog_json)
        for catalog_id, catalog_json in enumerate(documents, start=1)
    )
    return create_df(
        spark, "catalog_id bigint, connection_id bigint, catalog_json string", *rows
    )


def test_stream_match_rule_precedence(spark):
    cases = [
        ("public-orders", "public-orders", 1),
        ("public-orders", "Public.Orders", 2),
        ("shop-public-orders", "public.orders", 3),
        ("sales-orders", "orders", 3),
        ("public_old-orders", "public-orders", 4),
        ("sales-orders", "public-orders", None),
        ("public-backorders", "orders", None),
    ]
    rule = stream_match_rule(col("name"), col("name"), col("wanted"))
    assert_rows_equal(
        create_df(spark, "name string, wanted string", *cases).withColumn("rule", rule),
        cases,
    )


def test_select_streams_upserts_table_metadata(spark):
    metadata = [
        {
            "breadcrumb": [],
            "metadata": {
                "selected": True,
                "replication-method": "FULL_TABLE",
                "row-count": 5,
            },
        }
    ]
    entries = [
        {"stream": name, **settings}
        for name in ("a", "b")
        for settings in ({"metadata": metadata}, {})
    ]
    requests_df = create_df(
        spark,
        "job_id int, catalog_id int, source_stream string, replication_method string",
        (1, 1, "A", "log_based"),
    )
    selected_df = selection.select_streams(
        requests_df, create_catalogs_df(spark, json.dumps({"streams": entries}))
    )
    assert dict(
        collect_rows(
            selected_df.select("stream_position", "settings_json"),
            settings_json=json.loads,
        )
    ) == {
        1: {"selected": True, "replication-method": "LOG_BASED", "row-count": 5},
        2: {"selected": True, "replication-method": "LOG_BASED"},
        3: {"selected": False, "replication-method": "FULL_TABLE", "row-count": 5},
        4: {"selected": False},
    }


def test_stream_inventory_distinguishes_malformed_from_empty_catalogs(spark):
    # The truncated document is synthetic test data.
    inventory_df = discovery.build_stream_inventory(
        create_catalogs_df(
            spark, '{"streams": []}', '{"streams": [{"stream": "a"}', "{}"
        )
    )
    assert_rows_equal(
        inventory_df.select("catalog_id", "streams"), [(1, []), (2, None), (3, None)]
    )


def test_discovered_catalog_lists_streams_and_columns(spark):
    items_df = create_df(spark, "id bigint not null, price decimal(5,2)")
    changes_df = create_df(spark, "lsn bigint, op string")
    catalogs_df = create_catalogs_df(
        spark,
        discover(
            FrameSource(
                spark,
                [
                    Stream("shop-items", items_df, ["id"]),
                    Stream("log-items", changes_df),
                ],
            )
        ),
    )
    streams_df = discovery.discover_streams(
        discovery.build_stream_inventory(catalogs_df)
    )
    assert_rows_equal(
        streams_df.select("stream_name", "primary_keys", "replication_methods"),
        [
            ("shop-items", ["id"], ["FULL_TABLE"]),
            ("log-items", [], ["FULL_TABLE", "LOG_BASED"]),
        ],
    )
    columns_df = discovery.discover_columns(catalogs_df).filter("stream_position = 1")
    assert_rows_equal(
        columns_df.select("column_name", "column_type", "nullable", "is_primary_key"),
        [("id", "integer", False, True), ("price", "number", True, False)],
    )
