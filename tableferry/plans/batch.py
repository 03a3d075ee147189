"""Batch preparation: transform one run's rows according to a sync request and tag their outcomes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from tableferry.functions.expressions import any_of, column, is_distinct_from
from tableferry.functions.options import UPSERT
from tableferry.operators import changes
from tableferry.operators.columns import data_columns, select_exactly
from tableferry.operators.conversion import override_types
from tableferry.operators.frames import repartition_if_configured, union_all
from tableferry.operators.keys import has_null, inherit_key, latest_per_key
from tableferry.operators.outcomes import (
    BAD_RETURN,
    DELETE,
    KEPT,
    LIVE,
    NULL_KEY,
    OUTCOME,
    REJECTED,
    TAG_COLUMNS,
    kept_rows,
    rejected_rows,
    rejection_tags,
    with_outcomes,
)
from tableferry.operators.transforms import RowScript, SqlTransform
from tableferry.plans.request import InvalidRequestError, SyncRequest
from tableferry.sinks.base import DELETED, Destination
from tableferry.sources.base import Stream
from tableferry.storage import ScratchSpace

# Metadata column holding a change's log position (LSN).
POSITION = "_sdc_lsn"

_IS_DELETE = "_sdc_is_delete"
_INPUT_KEY = "_sdc_input_key"
# Flags rows whose altered or unusable key would make deletes match no row, or the wrong one.
_OVERRIDES_DELETES = "_sdc_defeats_deletes"


@dataclass(frozen=True)
class RowCounts:
    """Counts of the rows read, in total and by outcome. A redelivered change is counted once."""

    read: int
    kept: int
    deletes: int
    rejected: int
    last_position: int | None
    unmatchable: int


@dataclass(frozen=True)
class Batch:
    """Rows tagged with their outcomes, together with the upsert key.

    ``holds_source_key`` means the key includes the source key and so is likely unique in a snapshot;
    ``key_is_enforced`` means the source guarantees that uniqueness. A batch that applies deletes merges
    on the source key. If its upsert key is different, the upsert key is stored in ``moving_key``.
    """

    request: SyncRequest
    rows: DataFrame
    key: Sequence[str] = ()
    holds_source_key: bool = False
    key_is_enforced: bool = False
    moving_key: Sequence[str] = ()

    @cached_property
    def tally(self) -> RowCounts:
        """Row counts by outcome, computed on first access. Reads only the columns that determine the outcomes."""
        is_unmatchable = (
            col(_OVERRIDES_DELETES)
            if _OVERRIDES_DELETES in self.rows.columns
            else lit(False)
        )
        df = self.rows.select(
            self._position.alias(POSITION),
            OUTCOME,
            is_unmatchable.alias(_OVERRIDES_DELETES),
        )
        df = df.distinct() if self.request.reads_changes else df
        counts = (
            count_if(col(OUTCOME).isin(*outcomes))
            for outcomes in ([KEPT], [DELETE], REJECTED)
        )
        return RowCounts(
            *df.agg(
                count("*"), *counts, F.max(POSITION), count_if(_OVERRIDES_DELETES)
            ).first()
        )

    @property
    def has_deletes(self) -> bool:
        """Whether there are deletes to apply."""
        return self.request.applies_deletes and self.tally.deletes > 0

    @property
    def knows_columns(self) -> bool:
        """False if a script declares no columns and there are no kept rows to infer the schema from."""
        transform = self.request.transform
        return transform is None or transform.declares_columns or self.tally.kept > 0

    @cached_property
    def has_unique_key(self) -> bool:
        """Whether the kept rows are known to be unique by key, which avoids a deduplication shuffle.

        If the key isn't enforced, or a transform or type conversion may have changed it, uniqueness is
        checked using only the key columns.
        """
        if not self.holds_source_key or self.request.reads_changes:
            return False
        if (
            self.key_is_enforced
            and not self.request.transform
            and self.request.sql_types.keys().isdisjoint(self.key)
        ):
            return True
        key_counts_df = (
            self.kept()
            .groupBy(*map(column, self.key))
            .agg(count("*").alias("_sdc_copies"))
        )
        return key_counts_df.filter(col("_sdc_copies") > 1).isEmpty()

    def kept(self) -> DataFrame:
        """Return the rows to write in append or replace mode."""
        return kept_rows(self.rows)

    def rejects(self) -> DataFrame:
        """Return the rejected rows to quarantine."""
        rejects_df = rejected_rows(self.rows, self._position.alias("lsn"))
        return rejects_df.distinct() if self.request.reads_changes else rejects_df

    def net_changes(self, destination: Destination) -> DataFrame:
        """Return the changes to merge into the destination, deduplicated to one row per key."""
        if not self.request.reads_changes:
            return (
                self.kept()
                if self.has_unique_key
                else latest_per_key(self.kept(), self.key, self.request.order_by)
            )
        data_cols = data_columns(self.rows) if self.knows_columns else self.key
        changes_df = self.rows.filter(col(OUTCOME).isin(*LIVE))
        changes_df = changes_df.select(
            *map(column, data_cols), POSITION, (col(OUTCOME) == DELETE).alias(DELETED)
        )
        if self.moving_key:
            return _with_displaced_key_deletes(
                changes_df, self.key, self.moving_key, destination
            )
        if not self.has_deletes:
            changes_df = changes_df.filter(~col(DELETED)).drop(DELETED)
        return changes.get_latest_changes(changes_df, self.key, POSITION)

    @property
    def _position(self) -> Column:
        return (col(POSITION) if self.request.reads_changes else lit(None)).cast(
            "bigint"
        )


def _with_displaced_key_deletes(
    df: DataFrame,
    key: Sequence[str],
    upsert_key: Sequence[str],
    destination: Destination,
) -> DataFrame:
    """Return the latest change per source key, plus deletes for rows whose upsert key a later change reuses."""
    max_lsn_df = (
        df.filter(~col(DELETED))
        .groupBy(*map(column, upsert_key))
        .agg(F.max(POSITION).alias(POSITION))
    )
    active_lsn_df = max_lsn_df.select(POSITION, lit(False).alias(DELETED))
    latest_df = changes.get_latest_changes(df.drop(DELETED), key, POSITION).join(
        active_lsn_df, POSITION, "left"
    )
    latest_df = latest_df.withColumn(DELETED, isnull(DELETED))
    if not destination.exists():
        return latest_df
    stale_df = (
        destination.read()
        .join(max_lsn_df, list(upsert_key), "left_semi")
        .join(df, list(key), "left_anti")
    )
    return union_all(
        [
            latest_df,
            stale_df.select(*map(column, key), lit(True).alias(DELETED)).distinct(),
        ]
    )


def prepare_batch(stream: Stream, request: SyncRequest, scratch: ScratchSpace) -> Batch:
    """Apply a request's column rules, transform, type overrides and key to a stream's rows.

    A batch is evaluated several times, so script output (expensive and possibly non-deterministic)
    and rows from a mutable source are first materialized to ``scratch``.
    """
    column_sources = input_columns(stream, request)
    df, input_key = _apply_column_rules(stream, request, column_sources), inherit_key(
        stream.key, column_sources
    )
    transform = request.transform or SqlTransform()
    lineage = transform.sources(list(column_sources))
    if request.applies_deletes:
        delete_key = (
            input_key
            if stream.key
            else [lineage[name] for name in request.upsert_key if name in lineage]
        )
        df = _prepare_deletes(df, list(dict.fromkeys(delete_key)))
    materialize = (
        None if stream.repeatable and transform.repeatable else scratch.materialize
    )
    df = transform.apply(
        repartition_if_configured(df) if isinstance(transform, RowScript) else df,
        materialize,
    )
    if request.load_method != UPSERT:
        return Batch(request, override_types(df, request.sql_types))

    lineage = {
        output: source for output, source in lineage.items() if output in df.columns
    }
    source_key = inherit_key(input_key, lineage)
    key = list(dict.fromkeys(request.upsert_key)) or source_key
    if not key:
        raise InvalidRequestError(
            "An upsert needs a key, but the source's key is absent or lost. Give an upsert_key."
        )
    missing_cols = [
        name for name in (*key, *request.order_by) if name not in data_columns(df)
    ]
    if missing_cols and Batch(request, df).knows_columns:
        raise InvalidRequestError(
            f"The upsert key and order must name output columns, unlike {missing_cols}."
        )
    if request.applies_deletes:
        return _build_mirror_batch(
            request,
            df,
            source_key if stream.key else key,
            [] if missing_cols else key,
            lineage,
        )
    if missing_cols:
        return Batch(request, df)
    df = _reject_null_keys(
        override_types(df, request.sql_types), key, col(OUTCOME) == KEPT
    )
    return Batch(
        request,
        df,
        key,
        bool(source_key) and set(source_key) <= set(key),
        stream.key_is_unique,
    )


def input_columns(stream: Stream, request: SyncRequest) -> dict[str, str]:
    """Map each of the transform's input columns to its source column."""
    if request.reads_changes and not changes.is_change_feed(stream.rows):
        raise InvalidRequestError(
            f"{stream.name} is no change feed: it needs {changes.LSN} and {changes.OP} columns."
        )
    envelope_cols = changes.ENVELOPE if request.reads_changes else ()
    return request.column_rules.resolve(
        name for name in stream.rows.columns if name not in envelope_cols
    )


def _apply_column_rules(
    stream: Stream, request: SyncRequest, column_sources: Mapping[str, str]
) -> DataFrame:
    """Select and rename the stream's columns according to the column rules.

    A change's LSN and operation are moved to metadata columns, so that deletes bypass the transform.
    """
    column_sources = {
        **column_sources,
        **{tag: tag for tag in TAG_COLUMNS if tag in stream.rows.columns},
    }
    if not request.reads_changes:
        return select_exactly(stream.rows, column_sources)
    df = with_outcomes(
        select_exactly(
            stream.rows,
            {**column_sources, POSITION: changes.LSN, _IS_DELETE: changes.OP},
        )
    )
    is_delete = changes.is_delete(_IS_DELETE) & (col(OUTCOME) == KEPT)
    df = df.withColumns(
        {
            _IS_DELETE: is_delete,
            OUTCOME: when(is_delete, DELETE).otherwise(col(OUTCOME)),
        }
    )
    # An upsert with no transform is deduplicated by key later, so skip the extra shuffle for redelivered changes.
    is_plain_upsert = request.load_method == UPSERT and not request.transform
    return df if is_plain_upsert else df.dropDuplicates([POSITION])


def _prepare_deletes(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Save the pre-transform key, and null out non-key values in deletes so they can't cause a rejection later."""
    if not key:
        return df
    non_keys = {
        field.name: field
        for field in df.schema
        if field.name in set(data_columns(df)) - set(key)
    }
    not_delete = col(OUTCOME) != DELETE
    projection = (
        (
            when(not_delete, column(c)).alias(c, metadata=non_keys[c].metadata)
            if c in non_keys
            else column(c)
        )
        for c in df.columns
    )
    return df.select(*projection, struct(*map(column, key)).alias(_INPUT_KEY))


def _build_mirror_batch(
    request: SyncRequest,
    df: DataFrame,
    key: Sequence[str],
    upsert_key: Sequence[str],
    lineage: Mapping[str, str],
) -> Batch:
    """Build a batch that applies deletes. Deletes bypass the transform, so it must leave ``key`` unchanged."""
    if not key or not set(key) <= lineage.keys():
        raise InvalidRequestError(
            "Deletes carry only the source's key, which the output lacks or has computed anew."
        )
    is_key_changed = any_of(
        is_distinct_from(
            column(c), col(_INPUT_KEY)[lineage[c]].try_cast(df.schema[c].dataType)
        )
        for c in key
    )
    is_kept = col(OUTCOME) == KEPT
    df = override_types(
        df.withColumn(_OVERRIDES_DELETES, is_kept & is_key_changed), request.sql_types
    )
    moving_key = upsert_key if set(upsert_key) != set(key) else ()
    df = _reject_null_keys(df, key, lit(True))
    df = _reject_null_keys(df, moving_key, is_kept) if moving_key else df
    is_rejected_delete = col(_IS_DELETE) & col(OUTCOME).isin(NULL_KEY, BAD_RETURN)
    df = df.withColumn(_OVERRIDES_DELETES, col(_OVERRIDES_DELETES) | is_rejected_delete)
    batch = Batch(request, df, key, moving_key=moving_key)
    if batch.tally.unmatchable:
        raise InvalidRequestError(
            f"Deletes can't be matched on {key}: in {batch.tally.unmatchable} changes, "
            "the transform alters that key or a delete has no usable value for it."
        )
    return batch


def _reject_null_keys(
    df: DataFrame, key: Sequence[str], condition: Column
) -> DataFrame:
    return df.withColumns(
        rejection_tags(
            df, has_null(key) & condition, NULL_KEY, lit(f"The key {key} holds a null.")
        )
    )
