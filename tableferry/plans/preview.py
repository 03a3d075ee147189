"""Preview a sync's output without writing it."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tableferry.operators.columns import ColumnRules, select_exactly, strip_metadata
from tableferry.operators.conversion import override_types
from tableferry.operators.outcomes import KEPT, OUTCOME, TAG_COLUMNS
from tableferry.operators.transforms import RowScript, SqlTransform
from tableferry.plans.request import as_transform
from tableferry.scripting.runner import Transform
from tableferry.session import exact_column_names
from tableferry.sources.base import Source, open_stream

DEFAULT_PREVIEW_ROWS = 50


@dataclass(frozen=True)
class Preview:
    """The previewed rows, their sorted column names and the row count."""

    rows: DataFrame
    columns: list[str]
    total: int


def preview(
    source: Source,
    stream: str,
    *,
    limit: int = DEFAULT_PREVIEW_ROWS,
    drop_columns: Collection[str] = (),
    column_map: Mapping[str, str] | None = None,
    transform: str | Transform | RowScript | SqlTransform | None = None,
    sql_types: Mapping[str, str] | None = None,
    in_key_order: bool = True,
) -> Preview:
    """Return the first ``limit`` rows that a sync with these options would write, with its output types.

    Nothing is written, and the transform runs once per row. With ``in_key_order`` the result is
    deterministic, at the cost of a full scan in which each task keeps only its top rows. Otherwise reading
    stops at the limit, unless a script declares no columns: schema inference needs its entire output.
    """
    transform = as_transform(transform) or SqlTransform()
    source_stream = open_stream(source, stream)
    sort_cols = {
        f"_sdc_order_{index}": name
        for index, name in enumerate(source_stream.key if in_key_order else ())
    }
    column_sources = ColumnRules(drop_columns, column_map or {}).resolve(
        source_stream.rows.columns
    )
    tag_cols = {tag: tag for tag in TAG_COLUMNS if tag in source_stream.rows.columns}
    with ExitStack() as stack:

        def cache_output(output_df: DataFrame) -> DataFrame:
            stack.callback(output_df.unpersist)
            return output_df.persist()

        if isinstance(transform, RowScript):
            stack.enter_context(exact_column_names(source.spark))
        df = select_exactly(
            source_stream.rows, {**column_sources, **sort_cols, **tag_cols}
        )
        df = override_types(
            transform.apply(df, None if transform.declares_columns else cache_output),
            sql_types or {},
        )
        kept_df = df.filter(col(OUTCOME) == KEPT)
        limited_df = strip_metadata(
            (kept_df.orderBy(*sort_cols) if sort_cols else kept_df).limit(max(limit, 0))
        )
        arrow_table = limited_df.toArrow()
        preview_df = source.spark.createDataFrame(arrow_table, limited_df.schema)
    return Preview(
        preview_df,
        sorted(preview_df.columns) if len(arrow_table) else [],
        len(arrow_table),
    )
