"""Type conversion and required-column checks for typed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from tableferry.functions.expressions import any_of, column
from tableferry.functions.inference import KINDS_METADATA_KEY
from tableferry.functions.json_schema import REQUIRED
from tableferry.functions.sql_types import SQL_TYPE, SqlType
from tableferry.operators.columns import data_columns
from tableferry.operators.frames import with_computed
from tableferry.operators.outcomes import UNCONVERTIBLE, rejection_tags, with_outcomes


def override_types(df: DataFrame, sql_types: Mapping[str, str]) -> DataFrame:
    """Convert columns to the given SQL types and tag each row with its outcome.

    Unknown columns are ignored. A row that fails conversion is rejected, recording its raw values
    and the failed columns. Each type name is stored in the field metadata, so types that Spark
    doesn't support, such as uuid, are still passed on to the destination database.
    """
    df = with_outcomes(df)
    target_types = {
        name: SqlType.named(sql_types[name])
        for name in data_columns(df)
        if name in sql_types
    }
    if not target_types:
        return df
    temp_cols = {
        name: f"_sdc_converted_{index}" for index, name in enumerate(target_types)
    }
    converted_df = with_computed(
        df,
        **{
            temp_cols[name]: sql_type.convert(column(name), df.schema[name].dataType)
            for name, sql_type in target_types.items()
        },
    )
    cast_failures = {
        name: isnotnull(column(name)) & isnull(temp_col)
        for name, temp_col in temp_cols.items()
    }
    failed_cols = concat_ws(
        ", ", *(when(failed, lit(name)) for name, failed in cast_failures.items())
    )
    tags = rejection_tags(
        df, any_of(cast_failures.values()), UNCONVERTIBLE, failed_cols
    )

    output_cols = {name: tag.alias(name) for name, tag in tags.items()}
    for name, sql_type in target_types.items():
        metadata = {
            key: value
            for key, value in df.schema[name].metadata.items()
            if key != KINDS_METADATA_KEY
        }
        output_cols[name] = col(temp_cols[name]).alias(
            name, metadata={**metadata, SQL_TYPE: sql_type.name}
        )
    return converted_df.select(
        *(output_cols.get(name, column(name)) for name in df.columns)
    )


def check_required(df: DataFrame) -> DataFrame:
    """Return the null count and number of rows checked for each required column, in a single pass."""
    required_cols = [field.name for field in df.schema if field.metadata.get(REQUIRED)]
    null_counts = array(
        *(count_if(isnull(column(name))) for name in required_cols)
    ).cast("array<bigint>")
    col_names = array(*map(lit, required_cols)).cast("array<string>")
    totals_df = df.agg(
        count("*").alias("checked"),
        map_from_arrays(col_names, null_counts).alias("nulls"),
    )
    return totals_df.select(
        explode("nulls").alias("column_name", "null_values"), "checked"
    )
