"""Forecast the duration and failure probability of sync requests from historical runs.

Each forecast trains only on runs that ended before a cutoff, saves its model, and uses the saved model
to score requests made at or after the cutoff. Later runs are used only for evaluation.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
)

from tableferry.catalog.requests import is_script_free
from tableferry.functions.expressions import upper
from tableferry.functions.options import LOG_BASED
from tableferry.functions.runs import duration_seconds, is_successful
from tableferry.operators.effects import PREDICTION, EffectsModel
from tableferry.operators.sketches import QUANTILE_ACCURACY
from tableferry.storage import Location, ScratchSpace, save_table

logger = logging.getLogger(__name__)

# Duration depends mostly on the sync, so a single run is already informative. Failures are rare, so
# each group needs many runs before its own failure rate is reliable.
DURATION_SHRINKAGE = {"kind": 3.0, "source_connection_id": 20.0, "sync_id": 0.3}
FAILURE_SHRINKAGE = {
    "kind": 20.0,
    "source_connection_id": 10.0,
    "dest_connection_id": 10.0,
    "sync_id": 5.0,
}

# Probabilities are rounded to this many decimals and clipped to [margin, 1 - margin].
PROBABILITY_DECIMALS = 4
PROBABILITY_MARGIN = 0.01


@dataclass(frozen=True)
class Forecast:
    """One prediction per request since the cutoff, with evaluation metrics from the actual runs."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def forecast_durations(
    runs: DataFrame, requests: DataFrame, cutoff: str, path: str
) -> Forecast:
    """Predict each request's duration in seconds. Evaluated by mean absolute log error against a median baseline."""
    labelled = runs.filter(is_successful() & (duration_seconds() > 0)).withColumn(
        "outcome", log(duration_seconds())
    )
    scored = _fit_and_score(labelled, requests, cutoff, DURATION_SHRINKAGE, path)
    predictions = save_table(
        scored.select("job_id", "sync_id", exp(PREDICTION).alias("predicted_seconds")),
        f"{path}/predictions",
    )

    median = (
        labelled.filter(_is_before("ended_at", cutoff))
        .agg(percentile_approx("outcome", 0.5, QUANTILE_ACCURACY))
        .scalar()
    )
    metrics = predictions.join(
        labelled.select("job_id", "outcome", median.alias("median")), "job_id"
    ).agg(
        count("*").alias("runs"),
        avg(F.abs(log("predicted_seconds") - col("outcome"))).alias("error"),
        avg(F.abs(col("median") - col("outcome"))).alias("baseline_error"),
    )
    return _reported(predictions, metrics.first().asDict(), path)


def forecast_failures(
    runs: DataFrame, requests: DataFrame, cutoff: str, path: str
) -> Forecast:
    """Predict the probability that each request fails or is interrupted. Evaluated by ROC AUC."""
    labelled = runs.withColumn("outcome", (~is_successful()).cast("int"))
    clipped = least(
        greatest(PREDICTION, lit(PROBABILITY_MARGIN)), lit(1 - PROBABILITY_MARGIN)
    )
    scored = _fit_and_score(labelled, requests, cutoff, FAILURE_SHRINKAGE, path)
    probability = F.round(clipped, PROBABILITY_DECIMALS).alias("failure_probability")
    predictions = save_table(
        scored.select("job_id", "sync_id", probability), f"{path}/predictions"
    )

    # Safe to collect: there is at most one row per rounded probability.
    histogram = (
        predictions.join(labelled, "job_id")
        .groupBy("failure_probability")
        .agg(F.sum("outcome"), count("*"))
    )
    return _reported(predictions, _ranking_metrics(sorted(histogram.collect())), path)


def _fit_and_score(
    runs: DataFrame,
    requests: DataFrame,
    cutoff: str,
    shrinkage: Mapping[str, float],
    path: str,
) -> DataFrame:
    kind = concat_ws(
        "/", upper(col("replication_method")) == LOG_BASED, is_script_free()
    )
    features = requests.withColumn("kind", kind).select(
        "job_id", "requested_at", *shrinkage
    )
    training_runs = runs.filter(_is_before("ended_at", cutoff)).select(
        "job_id", "sync_id", "outcome"
    )
    with ScratchSpace(runs.sparkSession, "examples") as scratch:
        training_data = scratch.materialize(
            training_runs.join(features.drop("sync_id"), "job_id", "left")
        )
        EffectsModel.fit(training_data, "outcome", shrinkage, f"{path}/model")
    return EffectsModel.load(runs.sparkSession, f"{path}/model").score(
        features.filter(~_is_before("requested_at", cutoff))
    )


def _is_before(timestamp_col: str, cutoff: str) -> Column:
    return col(timestamp_col) < lit(cutoff).cast("timestamp_ntz")


def _ranking_metrics(
    histogram: list[tuple[float, int, int]],
) -> dict[str, float | None]:
    """Compute metrics from ascending (probability, failure count, run count) bins. Ties count as 0.5 in the AUC."""
    negatives = positives = 0
    concordant_pairs = expected_positives = 0.0
    for probability, bin_positives, bin_total in histogram:
        concordant_pairs += bin_positives * (
            negatives + (bin_total - bin_positives) / 2
        )
        expected_positives += probability * bin_total
        negatives = negatives + bin_total - bin_positives
        positives = positives + bin_positives
    total = negatives + positives
    return {
        "runs": total,
        "area_under_roc": (
            concordant_pairs / (negatives * positives)
            if negatives and positives
            else None
        ),
        "mean_probability": expected_positives / total if total else None,
        "bad_share": positives / total if total else None,
    }


def _reported(
    predictions: DataFrame, metrics: Mapping[str, float | None], path: str
) -> Forecast:
    (Location(predictions.sparkSession, path) / "quality.json").publish_text(
        json.dumps(metrics)
    )
    logger.info("Forecast in %s: %s", path, metrics)
    return Forecast(predictions, metrics)
