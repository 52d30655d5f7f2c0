"""Evaluation of many candidate models on held-out data in one job."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.evaluation.ranking import (
    COMPARISON_DECIMALS,
    range_edges,
    ranking_metrics,
)
from tabwright.evaluation.regression import error_metrics
from tabwright.functions.numbers import sigmoid
from tabwright.models.linear import LinearModel, predict_all
from tabwright.models.logistic import LogisticParams, fit_logistic
from tabwright.operators.splitting import SPLIT
from tabwright.runtime.storage import stored_for_passes


class RegressionMetrics(NamedTuple):
    """Regression metrics for one split; the metrics are None if the split is empty."""

    n: int = 0
    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


class SplitMetrics(NamedTuple):
    """Regression metrics for the train, validation and test splits."""

    train: RegressionMetrics = RegressionMetrics()
    validation: RegressionMetrics = RegressionMetrics()
    test: RegressionMetrics = RegressionMetrics()


class Trial(NamedTuple):
    """A fitted classifier and its validation metrics, which are None where undefined."""

    model: LinearModel
    avg_precision: float | None = None
    log_loss: float | None = None


def evaluate_regressions(
    rows: DataFrame, target: str, predictions: Column, n_models: int
) -> list[SplitMetrics]:
    """Compute metrics per model and split. `predictions` is an array with one entry per model."""
    exploded = rows.select(
        SPLIT, target, F.posexplode(predictions).alias("model", "predicted")
    )
    metrics_by_model = [{} for _ in range(n_models)]
    for model_idx, split, *metrics in error_metrics(
        exploded, ["model", SPLIT], target
    ).collect():
        metrics_by_model[model_idx][split] = RegressionMetrics(*metrics)
    return [SplitMetrics(**by_split) for by_split in metrics_by_model]


def tune_logistic(
    train: DataFrame,
    validation: DataFrame,
    names: Sequence[str],
    label: str,
    settings: Sequence[LogisticParams],
) -> list[Trial]:
    """Fit all settings together, then compute exact metrics on the full validation set."""
    models = fit_logistic(train, names, label, settings).models
    predictions = validation.select(label, predict_all(models).alias("all_log_odds"))
    with stored_for_passes(predictions) as scored:
        random_model_idx = (F.rand(seed=1) * len(models)).cast("int")
        edges = range_edges(
            scored, sigmoid(F.get("all_log_odds", random_model_idx)), len(models)
        )
        scores = scored.select(
            label, F.posexplode("all_log_odds").alias("model", "log_odds")
        )
        scores = scores.withColumn("probability", sigmoid(F.col("log_odds")))
        metrics = ranking_metrics(
            scores, ["model"], label, "probability", edges=edges
        ).select("model", F.round("avg_precision", COMPARISON_DECIMALS), "log_loss")
        metrics_by_model = {
            model_idx: values for model_idx, *values in metrics.collect()
        }
    return [
        Trial(model, *metrics_by_model.get(i, ())) for i, model in enumerate(models)
    ]


def argsort_best_first(
    values: Sequence[float | None], highest: bool = False
) -> list[int]:
    """Return the indices of `values` from best to worst. The sort is stable; None comes last."""
    sign = -1 if highest else 1
    return sorted(
        range(len(values)), key=lambda i: (values[i] is None, sign * (values[i] or 0))
    )
