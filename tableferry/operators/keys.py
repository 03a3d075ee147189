"""Key propagation through transforms, deduplication by key, and candidate key validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from tableferry.functions.expressions import any_of, column


def inherit_key(source_key: Sequence[str], lineage: Mapping[str, str]) -> list[str]:
    """Map the source key columns to their output names, or return an empty list if any is missing.

    ``lineage`` maps output columns to the source columns they copy. For multiple copies, the last is used.
    A partial key is never returned, because upserting on it would merge distinct rows.
    """
    output_names = {source: output for output, source in lineage.items()}
    return (
        [output_names[name] for name in source_key]
        if all(name in output_names for name in source_key)
        else []
    )


def has_null(key_cols: Sequence[str]) -> Column:
    """Return a condition that is true if any key column is null."""
    return any_of(isnull(column(name)) for name in key_cols)


def filter_to_key_range(
    df: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the min/max range of the first key column in ``keys_df``, enabling row group pruning."""
    leading_col = column(key_cols[0])
    data_type = keys_df.schema[key_cols[0]].dataType
    if not isinstance(
        data_type, (IntegralType, DecimalType, StringType, DateType, TimestampNTZType)
    ):
        return df
    bounds = keys_df.select(
        F.min(leading_col).cast("string"), F.max(leading_col).cast("string")
    ).first()
    return df.filter(
        leading_col.between(*(lit(bound).cast(data_type) for bound in bounds))
    )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_by`` values. Nulls sort lowest.

    Ties are broken on the remaining columns, so the result never depends on row order or partitioning.
    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    fields = {field.name: field for field in df.schema}
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *fields]) if name not in key_cols
    ]
    if not sort_cols:
        return df.distinct()
    value_struct = struct(
        *(column(name).alias(f"_{index}") for index, name in enumerate(sort_cols))
    )
    if all(_is_orderable(fields[name].dataType) for name in sort_cols):
        latest = F.max(value_struct)
    else:
        latest = max_by(
            value_struct, struct(*(_to_orderable(fields[name]) for name in sort_cols))
        )
    latest_df = df.groupBy(*map(column, key_cols)).agg(latest.alias("_sdc_winner"))
    unpacked_cols = {
        name: col(f"_sdc_winner._{index}").alias(name, metadata=fields[name].metadata)
        for index, name in enumerate(sort_cols)
    }
    return latest_df.select(*(unpacked_cols.get(name, column(name)) for name in fields))


def _to_orderable(field: StructField) -> Column:
    return (
        column(field.name)
        if _is_orderable(field.dataType)
        else to_json(column(field.name))
    )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def audit_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Count null, duplicate and conflicting keys, and report whether the key is safe to upsert on.

    A key conflicts if its rows differ in ``value_cols``. Returns one row for each ``per`` group.
    """
    value_struct = struct(*map(column, value_cols))
    key_stats_df = df.groupBy(*per, *map(column, key_cols)).agg(
        count("*").alias("_rows"),
        (F.min(value_struct) != F.max(value_struct)).alias("_conflicts"),
    )
    is_valid_key = ~has_null(key_cols)
    row_count = col("_rows")
    totals_df = key_stats_df.groupBy(*per).agg(
        coalesce(F.sum(row_count), lit(0)).alias("row_count"),
        coalesce(F.sum(when(~is_valid_key, row_count)), lit(0)).alias("null_key_rows"),
        count_if(is_valid_key).alias("distinct_keys"),
        count_if(is_valid_key & (row_count > 1)).alias("repeated_keys"),
        count_if(is_valid_key & col("_conflicts")).alias("conflicting_keys"),
        coalesce(F.max(when(is_valid_key, row_count)), lit(0)).alias(
            "max_rows_per_key"
        ),
    )
    return totals_df.withColumn(
        "is_safe", (col("null_key_rows") == 0) & (col("conflicting_keys") == 0)
    )
