"""Sync jobs for the two large sales tables, one per row transform and key resolution strategy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs import inputs
from tableferry.jobs.outputs import new_output_path, sync_into_new_table
from tableferry.operators.frames import repartition_if_configured
from tableferry.operators.transforms import RowScript, SqlTransform
from tableferry.plans.request import SyncRequest
from tableferry.sinks.log_files import export_table
from tableferry.sources.log_files import LogSource

ORDER_LINES_REQUEST = SyncRequest(
    stream="public-lineitem",
    dest_schema="sales",
    dest_table="order_lines",
    write_mode="replace",
    drop_columns=("l_partkey", "l_suppkey", "l_tax", "l_linestatus"),
    column_map={
        "l_orderkey": "order_id",
        "l_linenumber": "line_no",
        "l_quantity": "quantity",
        "l_extendedprice": "price",
        "l_discount": "discount",
        "l_returnflag": "return_flag",
        "l_shipdate": "shipped_at",
    },
)

REVENUE_SCRIPT = """
def transform(record):
    if record["return_flag"] == "R":
        return None
    return {
        "order_id": record["order_id"],
        "line_no": record["line_no"],
        "booked_at": record["shipped_at"],
        "revenue": record["price"] * (1 - record["discount"]),
    }
"""


def sync_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the order lines, only dropping and renaming columns. Requires one scan and no shuffle."""
    return _sync_order_lines(spark, data_dir)


def row_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue for non-returned order lines using a row script with declared output columns."""
    columns = {
        "order_id": None,
        "line_no": None,
        "booked_at": None,
        "revenue": "double",
    }
    return _sync_order_lines(
        spark, data_dir, transform=RowScript(REVENUE_SCRIPT, columns)
    )


def conform_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the revenue script without a declared schema: copied columns keep their types, and revenue's is inferred."""
    request = replace(ORDER_LINES_REQUEST, transform=REVENUE_SCRIPT)
    fallback_schema = (
        "order_id bigint, line_no int, booked_at timestamp_ntz, revenue double"
    )
    return sync_into_new_table(
        inputs.source(spark, data_dir, "lineitem"), request, if_absent=fallback_schema
    )


def row_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select returned order lines and compute their refunds, using SQL to keep processing in the JVM."""
    refund_transform = SqlTransform(
        where="return_flag = 'R'", columns={"refund": "price * (1 - discount)"}
    )
    return _sync_order_lines(spark, data_dir, transform=refund_transform)


def rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the keyless order lines on order ID and line number, keeping the latest shipped row per key."""
    return _sync_order_lines(
        spark,
        data_dir,
        write_mode="upsert",
        upsert_key=["order_id", "line_no"],
        order_by=["shipped_at"],
    )


def write_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unfinished orders, then upsert non-pending orders with an additional ``is_open`` column."""
    request = SyncRequest(
        stream="public-orders", dest_table="orders", write_mode="upsert"
    )
    initial_request = replace(
        request, transform=SqlTransform(where="o_orderstatus <> 'F'")
    )
    upsert_request = replace(
        request,
        transform=SqlTransform(
            "o_orderstatus <> 'P'", {"is_open": "o_orderstatus = 'O'"}
        ),
    )
    return sync_into_new_table(
        inputs.source(spark, data_dir, "orders"), initial_request, upsert_request
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders to a message log, then upsert it into a table using the log's declared key and schema."""
    log_path = new_output_path(spark, "orders-log")
    export_table(
        repartition_if_configured(inputs.read(spark, data_dir, "orders")),
        "public-orders",
        ["o_orderkey"],
        log_path,
    )
    request = SyncRequest(
        stream="public-orders",
        dest_table="orders",
        write_mode="upsert",
        column_map={"o_orderkey": "order_id"},
    )
    return sync_into_new_table(LogSource(spark, log_path), request)


def _sync_order_lines(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return sync_into_new_table(
        inputs.source(spark, data_dir, "lineitem"),
        replace(ORDER_LINES_REQUEST, **options),
    )
