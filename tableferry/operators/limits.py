"""Validate a destination's constraints before loading, so that one invalid row doesn't fail the load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, length, size
from pyspark.sql.types import DecimalType

from tableferry.functions.expressions import all_matching_labels, column
from tableferry.operators.frames import prepare_for_skew_join
from tableferry.sinks.base import Destination
from tableferry.storage import ScratchSpace


@dataclass(frozen=True)
class Constraint:
    """A single-column constraint and the ``reason`` recorded for rows that violate it."""

    reason: str
    column_name: str

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column ``flag_col`` that is true where the constraint is violated."""
        raise NotImplementedError


@dataclass(frozen=True)
class NotNull(Constraint):
    """The column must not be null."""

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, isnull(column(self.column_name)))


@dataclass(frozen=True)
class MaxLength(Constraint):
    """A string must not exceed ``chars`` code points."""

    chars: int

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        return df.withColumn(flag_col, length(column(self.column_name)) > self.chars)


@dataclass(frozen=True)
class FitsDecimal(Constraint):
    """A number must fit ``precision`` after rounding to ``scale`` (half away from zero)."""

    precision: int
    scale: int

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        value = column(self.column_name)
        return df.withColumn(
            flag_col,
            isnotnull(value)
            & isnull(value.try_cast(DecimalType(self.precision, self.scale))),
        )


@dataclass(frozen=True)
class ForeignKey(Constraint):
    """A non-null value must exist in the ``target`` column of ``parents``, which defaults to the table itself."""

    target: str
    parents: DataFrame | None = None

    def flag(self, df: DataFrame, flag_col: str) -> DataFrame:
        value = column(self.column_name)
        parent_df = df if self.parents is None else self.parents
        parent_keys_df = prepare_for_skew_join(
            parent_df.select(column(self.target).alias(flag_col)).distinct()
        )
        return df.join(parent_keys_df, value == col(flag_col), "left").withColumn(
            flag_col, isnotnull(value) & isnull(flag_col)
        )


def check_constraints(df: DataFrame, constraints: Sequence[Constraint]) -> DataFrame:
    """Add a ``reasons`` column listing each row's violations, in the order of ``constraints``."""
    flagged_df = df
    for index, constraint in enumerate(constraints):
        flagged_df = constraint.flag(flagged_df, f"_sdc_broken_{index}")
    reasons = all_matching_labels(
        {
            constraint.reason: col(f"_sdc_broken_{index}")
            for index, constraint in enumerate(constraints)
        }
    )
    return flagged_df.select(*map(column, df.columns), reasons.alias("reasons"))


def load_with_constraints(
    df: DataFrame,
    constraints: Sequence[Constraint],
    destination: Destination,
    quarantine: Destination,
) -> None:
    """Append valid rows to ``destination``, and invalid rows with their violation reasons to ``quarantine``."""
    with ScratchSpace(df.sparkSession, "limits") as scratch:
        checked_df = scratch.materialize(check_constraints(df, constraints))
        quarantine.append(checked_df.filter(size("reasons") > 0))
        destination.append(checked_df.filter(size("reasons") == 0).drop("reasons"))
