"""Read message logs from text files in parallel while preserving line order.

Files are ordered by a natural sort of their paths, so ``log-9`` comes before ``log-10``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    broadcast,
    coalesce,
    collect_list,
    count,
    expr,
    inline,
    isnotnull,
    length,
    lit,
    lpad,
    map_filter,
    map_from_entries,
    map_keys,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tableferry.functions import json_text, jsons
from tableferry.functions.expressions import (
    column,
    first_matching_label,
    is_blank,
    string_array,
    struct_of,
)
from tableferry.functions.json_schema import decode, from_json_schema
from tableferry.functions.sql_types import SQL_TYPE
from tableferry.logs.messages import (
    CHANGE_POSITION,
    SCHEMA,
    classify_lines,
    is_delete,
    is_type,
    prefilter_schema_lines,
    record_texts,
)
from tableferry.logs.tables import stream_records
from tableferry.operators.changes import DELETE_OP, ENVELOPE, LSN, OP, UPDATE_OP
from tableferry.operators.columns import is_data_name
from tableferry.operators.frames import with_computed
from tableferry.operators.keys import has_null, latest_per_key
from tableferry.operators.outcomes import (
    DETAIL,
    KEPT,
    OUTCOME,
    REJECTED_INPUT,
    UNCONVERTIBLE,
)
from tableferry.sinks.log_files import JOB_SEPARATOR, PACKED_FOLDER
from tableferry.sources.base import ReadOptions, Stream, UnknownStreamError
from tableferry.storage import unique_folder_path, save_table

# Extracts the job ID from the path of a file in a per-job partition directory.
JOB_FOLDER = r"/job_id=(-?\d+)/[^/]*\z"

# Field metadata key for columns that were widened because the stream's schemas have conflicting types.
_WIDENED = "widened"
_LONGEST_FILE_NAME = 255
# Maximum lines per block. A block is a run of consecutive lines within one file split.
_BLOCK_LINES = 2**14
_BLOCK = ["file", "offset", "block"]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read lines as ``line_text``. ``offset`` and ``scan_order`` give their order within each ``file``."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line_text"),
    )


def _natural_sort_keys() -> list[Column]:
    """Return sort keys for file paths that compare digit runs numerically and other text lexicographically."""
    parts = regexp_extract_all("file", lit(r"\d+|\D+"), 0)
    padded = transform(
        parts,
        lambda part: when(part.rlike(r"\A\d"), lpad(part, _LONGEST_FILE_NAME, "0")),
    )
    return [
        zip_with(padded, parts, lambda number, text: coalesce(number, text)),
        F.col("file"),
    ]


def read_job_logs(
    spark: SparkSession, path: str, job_in_path: str = JOB_FOLDER
) -> DataFrame:
    """Read non-blank lines as ``job_id``, ``line_no`` and ``line_text``, numbered from 1 per job.

    Files written by ``write_job_logs`` prefix each line with its job ID. For other files, the first capture
    group of the ``job_in_path`` regex extracts the ID from the path. Lines without one get a null ``job_id``.
    Lines are numbered within each block of a file, then offset by the sizes of the job's preceding blocks,
    so no single task has to process an entire job.
    """
    lines = _with_job_id(read_text_lines(spark, path), job_in_path).filter(
        ~is_blank(F.col("line_text"))
    )
    lines = lines.withColumn("block", expr(f"scan_order div {_BLOCK_LINES}"))
    line = struct_of(order="scan_order", text="line_text").alias("line")
    # Block sizes and line numbering reuse this shuffle, so the files are scanned only once.
    lines = lines.select(*_BLOCK, "job_id", line).repartition(*_BLOCK)
    numbered = lines.withColumn(
        "in_block",
        row_number().over(Window.partitionBy(*_BLOCK, "job_id").orderBy("line")),
    )
    block_sizes = numbered.groupBy(*_BLOCK, "job_id").agg(
        F.max("in_block").alias("size")
    )
    joined = numbered.join(_compute_block_offsets(block_sizes), _BLOCK, "left")
    offset = coalesce(try_element_at("shifts", struct("job_id")), lit(0))
    return joined.select(
        "job_id",
        (offset + F.col("in_block")).alias("line_no"),
        F.col("line.text").alias("line_text"),
    )


def _with_job_id(lines: DataFrame, job_in_path: str) -> DataFrame:
    """Add ``job_id`` and strip the job ID prefix from lines that have one."""
    is_packed = substring_index("file", "/", -2).startswith(f"{PACKED_FOLDER}/")
    prefix = substring_index("line_text", JOB_SEPARATOR, 1)
    job_id = when(is_packed, prefix).otherwise(regexp_extract("file", job_in_path, 1))
    text = when(is_packed, substr("line_text", length(prefix) + 2)).otherwise(
        F.col("line_text")
    )
    return lines.withColumns(
        {"job_id": nullif(job_id, lit("")).try_cast("bigint"), "line_text": text}
    )


def _compute_block_offsets(block_sizes: DataFrame) -> DataFrame:
    """For each block, map every job that spans multiple blocks to its line count in the preceding blocks.

    Map keys are wrapped in structs because ``job_id`` can be null.
    """
    job_window = Window.partitionBy("job_id")
    multi_block_df = block_sizes.withColumn(
        "blocks", count("*").over(job_window)
    ).filter("blocks > 1")
    cum_size = F.sum("size").over(
        job_window.orderBy(*_natural_sort_keys(), "offset", "block")
    )
    offsets = map_from_entries(collect_list(struct(struct("job_id"), "shift")))
    return (
        multi_block_df.withColumn("shift", cum_size - F.col("size"))
        .groupBy(*_BLOCK)
        .agg(offsets.alias("shifts"))
    )


class LogSource:
    """A source that reads each stream of a plain message log as a final snapshot or as changes by ``_sdc_lsn``.

    A stream's schema is the union of its SCHEMA messages. Conflicting types are widened: integer and
    number to double, anything else to string. A record with a value that doesn't fit its column type, or
    that has no declared column, is quarantined with its raw line.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.identity = path.rstrip("/")
        self._lines = read_text_lines(spark, path)
        self._declared: dict[str, list[dict]] = {}

    def stream_names(self) -> list[str]:
        return sorted(
            name for (name,) in self._schema_lines.select("stream").distinct().collect()
        )

    def records(self, name: str, keep: Sequence[Column | str] = ()) -> DataFrame:
        """Return the stream's records as typed rows with outcome tags, preceded by each line's ``keep`` columns."""
        return self._decoded(self._lines, name, keep)

    def open(self, name: str, options: ReadOptions = ReadOptions()) -> Stream:
        keys = {
            tuple(message.get("key_properties") or ())
            for message in self._declarations(name)
        }
        if options.key is None and len(keys) > 1:
            raise ValueError(
                f"The log declares several keys for {name}: {sorted(keys)}. Give one in a catalog."
            )
        key = list(keys.pop() if options.key is None else options.key)
        df = self._changes(name) if options.as_changes else self._snapshot(name, key)
        return Stream(name, df, key, key_is_unique=True, repeatable=False)

    def _changes(self, name: str) -> DataFrame:
        if conflicts := set(ENVELOPE) & set(self._schema(name).names):
            raise ValueError(
                f"{name} can't be read as changes, as its columns {sorted(conflicts)} are a feed's own."
            )
        lsn_error = raise_error(
            f"A record of {name} has no integer {CHANGE_POSITION}, so the log is no change feed."
        )
        lsn = coalesce(
            jsons.as_integer(jsons.member(F.col("record"), CHANGE_POSITION)), lsn_error
        )
        operation = when(is_delete(F.col("record")), DELETE_OP).otherwise(UPDATE_OP)
        return self.records(
            name, [inline(array(struct_of(**{LSN: lsn, OP: operation})))]
        )

    def _snapshot(self, name: str, key: Sequence[str]) -> DataFrame:
        """Return the latest record per key, dropping keys whose latest record is a delete."""
        # The listing has one row per file, the same scale as the query plan of any scan over these files.
        files = self.spark.read.load(
            self.identity, "binaryFile", recursiveFileLookup=True
        )
        files = files.select(F.col("_metadata.file_path").alias("file"))
        files = files.withColumn(
            "file_no", row_number().over(Window.orderBy(*_natural_sort_keys()))
        )
        line_order = struct("file_no", "offset", "scan_order")
        is_deleted = is_delete(F.col("record"))
        lines = self._lines.join(broadcast(files), "file", "left")
        df = self._decoded(
            lines,
            name,
            [line_order.alias("_sdc_place"), is_deleted.alias("_sdc_is_delete")],
        )
        is_rejected = F.col(OUTCOME) != KEPT
        if key:
            # Exempt rejected and null-key records from deduplication by giving each its own group.
            df = df.withColumn(
                "_sdc_alone", when(has_null(key) | is_rejected, F.col("_sdc_place"))
            )
            df = latest_per_key(df, [*key, "_sdc_alone"], ["_sdc_place"])
        return df.filter(is_rejected | ~F.col("_sdc_is_delete")).drop(
            "_sdc_place", "_sdc_is_delete", "_sdc_alone"
        )

    def _decoded(
        self, lines: DataFrame, name: str, keep: Sequence[Column | str]
    ) -> DataFrame:
        schema = self._schema(name)
        df = with_computed(
            stream_records(lines, name), members=jsons.members(F.col("record"))
        )
        if any(_WIDENED in field.metadata for field in schema):
            df = with_computed(df, texts=record_texts())
        temp_cols = [f"_sdc_value_{i}" for i in range(len(schema))]
        df = (
            with_computed(df, **dict(zip(temp_cols, map(_extract_typed_field, schema))))
            if temp_cols
            else df
        )
        populated = map_keys(
            map_filter(
                "members", lambda key, value: is_data_name(key) & jsons.has_value(value)
            )
        )
        decoded = [
            when(isnotnull(col), field.name) for col, field in zip(temp_cols, schema)
        ]
        df = with_computed(
            df,
            _sdc_lost=array_except(
                populated, array(*decoded) if decoded else string_array([])
            ),
        )
        is_unconvertible = size("_sdc_lost") > 0
        return df.select(
            *keep,
            *(
                column(col).alias(field.name, metadata=field.metadata)
                for col, field in zip(temp_cols, schema)
            ),
            first_matching_label({UNCONVERTIBLE: is_unconvertible}, KEPT).alias(
                OUTCOME
            ),
            when(is_unconvertible, array_join("_sdc_lost", ", ")).alias(DETAIL),
            when(is_unconvertible, F.col("line_text")).alias(REJECTED_INPUT),
        )

    def _schema(self, name: str) -> StructType:
        fields: dict[str, StructField] = {}
        for message in self._declarations(name):
            for field in from_json_schema(message.get("schema") or {}):
                types = {fields.setdefault(field.name, field).dataType, field.dataType}
                if len(types) > 1:
                    common_type = (
                        DoubleType()
                        if types == {LongType(), DoubleType()}
                        else StringType()
                    )
                    fields[field.name] = StructField(
                        field.name, common_type, True, {_WIDENED: True}
                    )
        return StructType(list(fields.values()))

    def _declarations(self, name: str) -> list[dict]:
        """Return the stream's distinct SCHEMA messages in order of first appearance."""
        if name not in self._declared:
            rows = sorted(
                self._schema_lines.filter(F.col("stream") == name)
                .select("place", "line_text")
                .collect()
            )
            if not rows:
                raise UnknownStreamError(f"The log has no SCHEMA for {name!r}.")
            self._declared[name] = [json.loads(line.strip()) for _, line in rows]
        return self._declared[name]

    @cached_property
    def _schema_lines(self) -> DataFrame:
        """Distinct SCHEMA lines with their first positions, materialized so all streams share one scan."""
        df = classify_lines(prefilter_schema_lines(self._lines)).filter(is_type(SCHEMA))
        min_pos = F.min(struct(*_natural_sort_keys(), "offset", "scan_order")).alias(
            "place"
        )
        return save_table(
            df.groupBy("stream", "line_text").agg(min_pos),
            unique_folder_path(self.spark, "log-schemas"),
        )


def _extract_typed_field(field: StructField) -> Column:
    """Extract a JSON field as its column's type, or null if it can't be converted.

    Widened string columns accept any value, and widened double columns accept any number they can represent.
    """
    if _WIDENED not in field.metadata:
        return decode(
            try_element_at("members", lit(field.name)),
            field.dataType,
            SQL_TYPE in field.metadata,
        )
    text = json_text.member_text(F.col("texts"), field.name)
    json_type = json_text.kind(text)
    if isinstance(field.dataType, StringType):
        return when(json_type != "null", json_text.unquote(text))
    return when(
        (json_type == "number") | text.try_cast("bigint").between(-(2**53), 2**53),
        text.try_cast("double"),
    )
