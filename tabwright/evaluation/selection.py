"""Classifier selection from logged validation scores, with metrics reported for all splits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.evaluation.probabilities import best_threshold
from tabwright.evaluation.ranking import (
    COMPARISON_DECIMALS,
    METRIC_COLUMNS,
    ranking_metrics,
)
from tabwright.operators.lookup import LookupTable, join_lookups
from tabwright.operators.splitting import SPLIT, VALIDATION, filter_splits


def select_best_classifier(
    scores_df: DataFrame, model: str, actual: str, score: str
) -> str | None:
    """Return the model with the highest validation average precision (first by name on ties)."""
    metrics_df = ranking_metrics(
        filter_splits(scores_df, VALIDATION), [model], actual, score
    )
    ranked_df = metrics_df.filter(F.col("avg_precision").isNotNull()).orderBy(
        F.round("avg_precision", COMPARISON_DECIMALS).desc(), model
    )
    best_row = ranked_df.first()
    return best_row and best_row[model]


def metrics_at_tuned_threshold(
    scores_df: DataFrame, model: str, actual: str, score: str
) -> DataFrame:
    """Compute metrics per model and split, tuning each threshold on validation rows only.

    A model without validation rows has a null threshold and null confusion counts.
    """
    thresholds_df = best_threshold(
        filter_splits(scores_df, VALIDATION), [model], actual, score
    )
    threshold_lookup = LookupTable.measured(
        thresholds_df, F.col(model), F.col("threshold")
    )
    joined_df = join_lookups(scores_df, {"threshold": (F.col(model), threshold_lookup)})
    metrics_df = ranking_metrics(
        joined_df, [SPLIT, model, "threshold"], actual, score, "threshold"
    )
    return metrics_df.select(SPLIT, model, *METRIC_COLUMNS)
