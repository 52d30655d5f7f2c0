"""Queries over the `default_backtest` (classification) and `price_backtest` (regression) logs.

Rows are not deduplicated, except in the per-case model comparisons.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.evaluation import (
    agreement,
    classification,
    probabilities,
    regression,
    selection,
)
from tabwright.evaluation.ranking import approximate_ranking_metrics, ranking_metrics
from tabwright.operators.splitting import SPLIT, VALIDATION, filter_splits
from tabwright.operators.validation import score_checks, validate_schema
from tabwright.sources.reports import Reports
from tabwright.sources.tables import read_table

KEY, MODEL = "case_id", "model_name"
ACTUAL = "actual"
PREDICTED = "predicted"
SCORE = "probability_1"
GROUPS = (MODEL, SPLIT)


def validate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each model logged one row per case, with valid labels and probabilities."""
    predictions_df = _read_classifier_backtest(spark, data_dir)
    validate_schema(predictions_df, required=[KEY])
    return score_checks(
        predictions_df,
        predictions_df.select(KEY).distinct().count(),
        PREDICTED,
        [MODEL],
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and positive-class metrics per model and split."""
    counts_df = classification.confusion_counts(
        _read_classifier_backtest(spark, data_dir), GROUPS
    )
    return classification.with_scores(counts_df)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, with macro and weighted averages."""
    counts_df = classification.confusion_counts(
        _read_classifier_backtest(spark, data_dir), GROUPS
    )
    return classification.per_class_report(counts_df)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split."""
    metrics_df = ranking_metrics(
        _read_classifier_backtest(spark, data_dir), GROUPS, ACTUAL, SCORE
    )
    return metrics_df.select(*GROUPS, "positives", "negatives", "auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact step-wise area under the precision-recall curve per model and split."""
    metrics_df = ranking_metrics(
        _read_classifier_backtest(spark, data_dir), GROUPS, ACTUAL, SCORE
    )
    return metrics_df.select(*GROUPS, "n", "positives", "avg_precision")


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC and average precision to within 0.005 without sorting the scores."""
    return approximate_ranking_metrics(
        _read_classifier_backtest(spark, data_dir), GROUPS, ACTUAL, SCORE
    )


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log loss of the predicted probabilities per model and split."""
    return probabilities.log_loss_metrics(
        _read_classifier_backtest(spark, data_dir), GROUPS, ACTUAL, SCORE
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision threshold that maximizes each model's validation macro F1."""
    validation_df = filter_splits(
        _read_classifier_backtest(spark, data_dir), VALIDATION
    )
    return probabilities.best_threshold(validation_df, [MODEL], ACTUAL, SCORE)


def metrics_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per split at the threshold tuned on its validation rows."""
    return selection.metrics_at_tuned_threshold(
        _read_classifier_backtest(spark, data_dir), MODEL, ACTUAL, SCORE
    )


def select_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a model and threshold on the validation split, then evaluate on every split."""
    predictions_df = _read_classifier_backtest(spark, data_dir)
    best_model = selection.select_best_classifier(predictions_df, MODEL, ACTUAL, SCORE)
    best_model_df = predictions_df.filter(F.col(MODEL) == F.lit(best_model))
    return selection.metrics_at_tuned_threshold(best_model_df, MODEL, ACTUAL, SCORE)


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of classifiers predicts the same class for the same case."""
    return agreement.class_agreement(
        _read_classifier_backtest(spark, data_dir), KEY, MODEL
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE and R squared per price model and split."""
    return regression.error_metrics(_read_regression_backtest(spark, data_dir), GROUPS)


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each price model's largest over- and under-prediction and residual statistics."""
    return regression.residual_extremes(
        _read_regression_backtest(spark, data_dir), GROUPS, KEY
    )


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate residuals into 20 predicted-price bins to show bias and heteroscedasticity."""
    return regression.residual_bins(_read_regression_backtest(spark, data_dir), GROUPS)


def price_agreement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check whether pairs of price models agree within 1e-6 and write the per-case differences."""
    paired_df = agreement.pair_predictions(
        _read_regression_backtest(spark, data_dir), KEY, MODEL
    )
    reports = Reports(spark, "price-agreement", output_dir)
    differences_df = reports.table(
        "differences", agreement.prediction_differences(paired_df)
    )
    return agreement.numeric_agreement(differences_df)


def _read_classifier_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "default_backtest")


def _read_regression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_backtest")
