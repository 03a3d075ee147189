"""User-defined transforms: a Python row script, or native Spark SQL expressions.

Both take a DataFrame and return it tagged with row outcomes (see ``outcomes``). Both also expose
column lineage, so that types and keys propagate to the output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    from_json,
    inline,
    lit,
    posexplode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tableferry.functions.inference import infer_field
from tableferry.functions.json_schema import REQUIRED
from tableferry.operators.columns import METADATA_PREFIX, data_columns, select_exactly
from tableferry.operators.frames import repartition_if_configured, with_computed
from tableferry.operators.outcomes import KEPT, OUTCOME, with_filter, with_outcomes
from tableferry.scripting.lineage import copied_columns
from tableferry.scripting.runner import (
    SHAPE,
    UNTYPED_VALUES,
    TableMapper,
    Transform,
    load_script,
)
from tableferry.storage import ScratchSpace

MaterializeFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RowScript:
    """A Python transform that maps each row to a new row, or to ``None`` to filter it out.

    ``code`` is either source code that defines ``transform(record)`` and receives JSON-compatible values,
    or a function that receives native Python values. It is loaded eagerly, so an invalid script fails
    before any data is read. An exception or an invalid return value rejects only the affected row.

    ``columns`` declares the output schema, mapping each name to a Spark type, or to ``None`` to inherit
    one. If omitted, the schema is inferred from the entire output. An output column inherits from the
    input named in ``lineage``, falling back to the input that the script's source code copies, and then
    to the input of the same name if ``inherit_by_name`` is enabled.
    """

    code: str | Transform
    columns: Mapping[str, str | DataType | None] | None = None
    lineage: Mapping[str, str] = field(default_factory=dict)
    inherit_by_name: bool = True

    repeatable = False

    def __post_init__(self) -> None:
        load_script(self.code)

    @property
    def declares_columns(self) -> bool:
        return self.columns is not None

    @property
    def copies(self) -> dict[str, str]:
        """Output columns known to be direct copies, mapped to their input columns."""
        return {
            **({} if callable(self.code) else copied_columns(self.code)),
            **self.lineage,
        }

    @property
    def declared_types(self) -> dict[str, DataType]:
        dtypes = {
            name: dtype
            for name, dtype in (self.columns or {}).items()
            if dtype is not None
        }
        return {
            name: DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype
            for name, dtype in dtypes.items()
        }

    def sources(self, inputs: Sequence[str]) -> dict[str, str]:
        """Map each potential output column to the input it would inherit from. Known copies come last."""
        copies = {
            output: source for output, source in self.copies.items() if source in inputs
        }
        return {
            **{
                name: name
                for name in inputs
                if self.inherit_by_name and name not in copies
            },
            **copies,
        }

    def apply(
        self, df: DataFrame, materialize: MaterializeFn | None = None
    ) -> DataFrame:
        """Run the script once per row and tag each row with its outcome.

        ``materialize`` persists the output for callers that evaluate it more than once. If no columns are
        declared, the output is always materialized, by default as a table in the shared directory.
        """
        df = with_outcomes(df)
        inherited = self._inherited_fields(df)
        if self.columns is not None:
            output_df = self._map(df, self._declared_fields(inherited))
            return materialize(output_df) if materialize else output_df
        inference_fields = [
            StructField(name, StringType()) for name in (UNTYPED_VALUES, SHAPE)
        ]
        materialize = (
            materialize or ScratchSpace(df.sparkSession, "script-output").materialize
        )
        return _with_inferred_columns(
            materialize(self._map(df, [*inherited.values(), *inference_fields]))
        )

    def _inherited_fields(self, df: DataFrame) -> dict[str, StructField]:
        schema = df.schema.toNullable()
        copies = self.copies
        fields = {}
        for output, source in self.sources(data_columns(df)).items():
            metadata = {
                key: value
                for key, value in schema[source].metadata.items()
                if key != REQUIRED or output in copies
            }
            fields[output] = StructField(
                output, schema[source].dataType, True, metadata
            )
        return {
            name: f
            for name, f in fields.items()
            if not name.startswith(METADATA_PREFIX)
        }

    def _declared_fields(
        self, inherited: Mapping[str, StructField]
    ) -> list[StructField]:
        fields = {
            **inherited,
            **{
                name: StructField(name, dtype)
                for name, dtype in self.declared_types.items()
            },
        }
        if untyped_cols := [name for name in self.columns if name not in fields]:
            raise ValueError(
                f"Declare a type for {untyped_cols}: they copy no input column."
            )
        return [fields[name] for name in self.columns]

    def _map(self, df: DataFrame, fields: list[StructField]) -> DataFrame:
        metadata_fields = [
            f for f in df.schema.toNullable() if f.name.startswith(METADATA_PREFIX)
        ]
        schema = StructType([*fields, *metadata_fields])
        sources = {
            name: source
            for name, source in self.sources(data_columns(df)).items()
            if name in schema.names
        }
        mapper = TableMapper(self.code, df.columns, to_arrow_schema(schema), sources)
        positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
        return positional_df.mapInArrow(mapper, schema)


def _with_inferred_columns(df: DataFrame) -> DataFrame:
    """Select the columns present in any kept row, inferring the types of new columns from all their values."""
    typed_cols = data_columns(df)
    json_types = _json_types_by_column(df)
    output_cols = typed_cols if json_types is None else list(json_types)
    new_fields = [
        infer_field(name, json_types[name])
        for name in output_cols
        if name not in typed_cols
    ]
    metadata_cols = [
        name for name in df.columns if name not in (*typed_cols, UNTYPED_VALUES, SHAPE)
    ]
    if new_fields:
        values = from_json(coalesce(UNTYPED_VALUES, lit("{}")), StructType(new_fields))
        df = df.select("*", inline(array(values)))
    return select_exactly(df, {name: name for name in (*output_cols, *metadata_cols)})


def _json_types_by_column(df: DataFrame) -> dict[str, list[str]] | None:
    """Return the JSON types observed in each column of the kept rows, in column order, or ``None`` if empty."""
    shapes_df = df.where(col(OUTCOME) == KEPT).select(SHAPE).distinct()
    types_df = (
        shapes_df.select(posexplode(from_json(SHAPE, "map<string,string>")))
        .groupBy("key")
        .agg(F.max("pos").alias("pos"), collect_set("value").alias("kinds"))
    )
    return {
        row["key"]: row["kinds"]
        for row in sorted(types_df.collect(), key=itemgetter("pos", "key"))
    } or None


@dataclass(frozen=True)
class SqlTransform:
    """A filter and computed columns, given as SQL strings or Columns and evaluated entirely in the JVM.

    Rows for which ``where`` isn't true are filtered out. ``columns`` are added, or replace input columns
    of the same name. Both are evaluated against the input row. If ``repeatable`` is true, a sync
    re-evaluates them as needed and pushes the filter down to the scan. It must be false for
    non-deterministic expressions, such as those that use random values or the current time.
    """

    where: str | Column | None = None
    columns: Mapping[str, str | Column] = field(default_factory=dict)
    repeatable: bool = True

    declares_columns = True

    def sources(self, inputs: Sequence[str]) -> dict[str, str]:
        """Return an identity mapping of the input columns that pass through unchanged."""
        return {name: name for name in inputs if name not in self.columns}

    def apply(
        self, df: DataFrame, materialize: MaterializeFn | None = None
    ) -> DataFrame:
        """Apply the transform and tag each row with its outcome. ``materialize`` persists the result."""
        out_df = with_outcomes(df)
        is_kept = col(OUTCOME) == KEPT
        if self.where is not None:
            out_df = with_filter(out_df, _to_column(self.where))
        out_df = out_df.withColumns(
            {
                name: when(is_kept, _to_column(expr))
                for name, expr in self.columns.items()
            }
        )
        return materialize(out_df) if materialize else out_df


def _to_column(expr: str | Column) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def script_lineage(scripts_df: DataFrame, script_column: str) -> DataFrame:
    """Replace a column of scripts with one row per ``output_column`` that copies a ``source_column``.

    Scripts are analyzed statically and never executed. Each distinct script is parsed once per Arrow batch.
    """

    @arrow_udf("map<string,string>")
    def extract_lineage(scripts: pa.Array) -> pa.Array:
        encoded = scripts.dictionary_encode()
        mappings = [
            [
                (output.encode(errors="replace"), source.encode(errors="replace"))
                for output, source in lineage.items()
            ]
            for lineage in map(copied_columns, encoded.dictionary.to_pylist())
        ]
        return pa.array(mappings, pa.map_(pa.string(), pa.string())).take(
            encoded.indices
        )

    non_empty_df = repartition_if_configured(scripts_df.where(col(script_column) != ""))
    lineage_df = with_computed(non_empty_df, _copies=extract_lineage(script_column))
    column_pairs = explode("_copies").alias("output_column", "source_column")
    return lineage_df.select("*", column_pairs).drop(script_column, "_copies")
