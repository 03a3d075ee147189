"""Suggest column mappings from a source table to an existing destination, based on other syncs' renames.

Each rename yields an exact pattern (source name to target name) and, if the target contains the
source, an affix pattern that adds the same prefix and suffix to any name. A pattern's confidence is
the fraction of syncs that use it among those that rename the same name (or any name, for affix
patterns). Patterns below ``min_confidence`` are discarded as noise. This also leaves only a few
candidates per column, which avoids a pairwise comparison of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    map_values,
    position,
    row_number,
    size,
    struct,
    substr,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from tableferry.catalog.introspection import with_native_columns
from tableferry.catalog.requests import get_latest_requests
from tableferry.functions.expressions import (
    first_matching_label,
    null_safe_contains,
    struct_of,
)
from tableferry.functions.options import parse_option_map
from tableferry.operators.columns import is_data_name
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.storage import ScratchSpace

# Sentinel ``subject`` for patterns that apply to any name. Safe because column names are never empty.
_WILDCARD_NAME = ""
_RENAME_PATTERN_COLUMNS = ["subject", "prefix", "suffix"]


def suggest_column_maps(
    requests: DataFrame,
    listing: DataFrame,
    scratch: ScratchSpace,
    min_confidence: float = 0.05,
) -> DataFrame:
    """For each sync, suggest renames from source-only columns to destination-only columns.

    A sync's own renames are excluded from its scores, so ``already_mapped`` can be used to measure precision.
    Each source and each destination column is suggested at most once.
    """
    renames = map_filter(
        parse_option_map(col("column_map")),
        lambda old, new: (old != new) & (old != _WILDCARD_NAME),
    )
    latest_requests = get_latest_requests(requests.drop("transform_script")).withColumn(
        "renames", renames
    )
    syncs = scratch.materialize(
        latest_requests.withColumn("habits", _extract_rename_patterns(col("renames")))
    )

    candidates = _candidates(
        _find_unmapped_columns(syncs, listing),
        _find_frequent_rename_patterns(syncs, min_confidence),
    )
    # Require matching types unless the destination name contains the source name.
    is_related = col("same_type") | col("dest_column").contains(col("source_column"))
    valid_candidates = candidates.filter(
        is_related & (col("confidence") >= min_confidence)
    ).repartition("sync_id")
    return _select_best_candidates(
        _select_best_candidates(valid_candidates, "source_column"), "dest_column"
    )


def _find_frequent_rename_patterns(
    syncs: DataFrame, min_confidence: float
) -> DataFrame:
    """Return patterns that could reach ``min_confidence``, with their ``support`` and per-subject ``total``."""
    support = (
        syncs.select(inline("habits"))
        .groupBy(*_RENAME_PATTERN_COLUMNS)
        .agg(count("*").alias("support"))
    )
    totals = support.groupBy("subject").agg(F.sum("support").alias("total"))
    return support.join(prepare_for_skew_join(totals), "subject").filter(
        col("support") >= min_confidence * (col("total") - 1)
    )


def _candidates(unmapped_columns: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match source columns to destination-only columns by pattern, scoring each match using only other syncs."""
    source_name = col("source_column")
    is_affix = col("subject") == _WILDCARD_NAME
    dest_name = concat("prefix", when(is_affix, source_name).otherwise(""), "suffix")
    support = col("support") - null_safe_contains(
        col("habits"), struct(*_RENAME_PATTERN_COLUMNS)
    ).cast("int")
    total = col("total") - size(
        F.filter("habits", lambda pattern: pattern["subject"] == col("subject"))
    )
    return (
        unmapped_columns.withColumn(
            "subject", explode(array(source_name, lit(_WILDCARD_NAME)))
        )
        .join(prepare_for_skew_join(patterns), "subject")
        .filter(map_contains_key("unfilled", dest_name))
        .select(
            "sync_id",
            source_name,
            dest_name.alias("dest_column"),
            first_matching_label({"same_affix": is_affix}, "same_rename").alias(
                "basis"
            ),
            support.alias("supporting_syncs"),
            try_divide(support, total).alias("confidence"),
            (try_element_at("unfilled", dest_name) == col("udt_name")).alias(
                "same_type"
            ),
            try_element_at("renames", source_name)
            .eqNullSafe(dest_name)
            .alias("already_mapped"),
        )
    )


def _extract_rename_patterns(renames: Column) -> Column:
    """Return the distinct patterns in a rename map. Exact patterns store the full target name in ``prefix``."""

    def derive_patterns(rename: Column) -> Column:
        old, new = rename["key"], rename["value"]
        match_pos = position(old, new)
        exact_pattern = struct_of(subject=old, prefix=new, suffix=lit(""))
        affix_pattern = struct_of(
            subject=lit(_WILDCARD_NAME),
            prefix=left(new, match_pos - 1),
            suffix=substr(new, match_pos + length(old)),
        )
        return array(exact_pattern, when(match_pos > 0, affix_pattern))

    return array_distinct(
        array_compact(flatten(transform(map_entries(renames), derive_patterns)))
    )


def _find_unmapped_columns(syncs: DataFrame, listing: DataFrame) -> DataFrame:
    """Return source-only columns that aren't dropped, with the destination-only columns as ``unfilled``."""
    name = col("column_name")
    dest_only_columns = map_filter(
        "dest_columns",
        lambda dest_name, _: ~map_contains_key("source_columns", dest_name),
    )
    return (
        with_native_columns(syncs, listing, "udt_name")
        .withColumn(
            "unfilled",
            transform_values(
                dest_only_columns, lambda _, metadata: metadata["udt_name"]
            ),
        )
        .select("*", inline(map_values("source_columns")))
        .filter(
            is_data_name(name)
            & ~map_contains_key("dest_columns", name)
            & ~null_safe_contains(col("drop_columns"), name)
        )
        .select(
            "sync_id",
            "renames",
            "habits",
            "unfilled",
            name.alias("source_column"),
            "udt_name",
        )
    )


def _select_best_candidates(candidates: DataFrame, partition_column: str) -> DataFrame:
    """Keep the top candidate per sync and ``partition_column``, ranked by type match and then by confidence."""
    rank_window = Window.partitionBy("sync_id", partition_column).orderBy(
        desc("same_type"), desc("confidence"), "source_column", "dest_column", "basis"
    )
    return (
        candidates.withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .drop("place")
    )
