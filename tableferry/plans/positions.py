"""Track the last applied log position (LSN) per key to detect stale changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from tableferry.functions.expressions import column
from tableferry.operators.changes import LSN, get_latest_changes
from tableferry.operators.keys import filter_to_key_range
from tableferry.plans.batch import POSITION
from tableferry.sinks.base import Destination

REPLAYED = "replayed"


class PositionStore:
    """An append-only table of keys, applied LSNs and whether a replay applied them. Deleted keys are retained."""

    def __init__(self, table: Destination, key: Sequence[str]) -> None:
        self._table = table
        self._key = list(key)

    def record(self, df: DataFrame, *, by_replay: bool = False) -> None:
        key_cols = list(map(column, self._key))
        applied_df = df.select(
            *key_cols, col(POSITION).alias(LSN), lit(by_replay).alias(REPLAYED)
        )
        self._table.append(applied_df.sortWithinPartitions(*key_cols))

    def latest(self) -> DataFrame:
        """Return the latest entry for each key."""
        return get_latest_changes(self._table.read(), self._key)

    def newer(self, df: DataFrame) -> DataFrame:
        """Return the changes that are newer than their key's last applied LSN. Expects one change per key."""
        if not self._table.exists():
            return df
        matched_df = filter_to_key_range(self._table.read(), df, self._key).join(
            df, self._key, "left_semi"
        )
        applied_df = matched_df.groupBy(*map(column, self._key)).agg(
            F.max(LSN).alias("_sdc_applied")
        )
        is_newer = isnull("_sdc_applied") | (col(POSITION) > col("_sdc_applied"))
        return (
            df.join(applied_df, self._key, "left")
            .filter(is_newer)
            .select(*map(column, df.columns))
        )
