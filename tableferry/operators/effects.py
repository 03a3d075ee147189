"""Additive group-effects model for predicting a numeric target from high-cardinality categorical features.

A prediction is the global mean plus one effect per factor, such as the database or the sync. Each
effect is the group's mean residual, shrunk towards zero for groups with few training examples.
Fitting takes one aggregation per factor and scoring one join, so the model is a set of tables that never
has to fit on one machine. Sums use exact decimals, so the same training data always gives the same model.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit

from tableferry.storage import Location, save_table

PREDICTION = "prediction"
_EXACT_DECIMAL_TYPE = "decimal(24,12)"
_SUMMARY_FILE = "model.json"


@dataclass(frozen=True)
class EffectsModel:
    """The global mean and, for each factor column, a lookup table from value to ``effect``."""

    mean: float
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target_col: str,
        shrinkage: Mapping[str, float],
        path: str,
    ) -> EffectsModel:
        """Fit the factors sequentially and save the model to a new directory.

        ``shrinkage`` maps each factor column to the group size at which the mean residual is shrunk by half.
        """
        mean = float(
            train_df.agg(avg(col(target_col).cast(_EXACT_DECIMAL_TYPE))).first()[0] or 0
        )
        model = cls(mean, {})
        for factor, prior_count in shrinkage.items():
            residual_sum = F.sum(
                (col(target_col) - col(PREDICTION)).cast(_EXACT_DECIMAL_TYPE)
            ).cast("double")
            effects_df = (
                model.score(train_df)
                .groupBy(factor)
                .agg((residual_sum / (count("*") + prior_count)).alias("effect"))
            )
            model = cls(
                mean,
                {**model.effects, factor: save_table(effects_df, f"{path}/{factor}")},
            )
        summary = {
            "mean": mean,
            "factors": {
                factor: df.schema.toDDL() for factor, df in model.effects.items()
            },
        }
        (Location(train_df.sparkSession, path) / _SUMMARY_FILE).publish_text(
            json.dumps(summary)
        )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> EffectsModel:
        summary = json.loads((Location(spark, path) / _SUMMARY_FILE).read_text())
        effects = {
            factor: spark.read.schema(schema).parquet(f"{path}/{factor}")
            for factor, schema in summary["factors"].items()
        }
        return cls(summary["mean"], effects)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column. Unseen factor values contribute an effect of zero."""
        df = df.withColumn(PREDICTION, lit(self.mean))
        for factor, effects_df in self.effects.items():
            prediction = col(PREDICTION) + coalesce("effect", lit(0.0))
            df = (
                df.join(effects_df, factor, "left")
                .withColumn(PREDICTION, prediction)
                .drop("effect")
            )
        return df
