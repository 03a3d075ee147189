"""Column type inference from observed values, with type widening as new values arrive."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql.types import StringType, StructField

from tableferry.functions.json_schema import JSON_TYPE, SPARK_TYPES, common_type

# Field metadata key for the value kinds observed in an inferred column.
KINDS_METADATA_KEY = "json-kinds"

# Kinds beyond the JSON types: integers that don't fit a double, and values that don't fit their default Spark type.
LONG_INTEGER = "long_integer"
WIDE_PREFIX = "wide_"
WIDE_INTEGER = f"{WIDE_PREFIX}integer"


def infer_field(name: str, kinds: Collection[str]) -> StructField:
    """Infer a field with the narrowest type that stores all the value kinds losslessly, falling back to string."""
    json_type = common_type([kind.rpartition("_")[2] for kind in kinds])
    is_too_wide = (
        any(kind.startswith(WIDE_PREFIX) for kind in kinds)
        or json_type == "number"
        and LONG_INTEGER in kinds
    )
    spark_type = StringType() if is_too_wide else SPARK_TYPES[json_type]
    return StructField(
        name,
        spark_type,
        True,
        {JSON_TYPE: json_type, KINDS_METADATA_KEY: " ".join(sorted(set(kinds)))},
    )


def widen_field(existing: StructField, incoming: StructField) -> StructField:
    """Widen the existing field to cover both fields' value kinds. It is unchanged if either type is declared."""
    if (
        KINDS_METADATA_KEY not in existing.metadata
        or KINDS_METADATA_KEY not in incoming.metadata
    ):
        return existing
    return infer_field(
        existing.name,
        f"{existing.metadata[KINDS_METADATA_KEY]} {incoming.metadata[KINDS_METADATA_KEY]}".split(),
    )
