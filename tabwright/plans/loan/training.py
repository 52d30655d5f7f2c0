"""End-to-end training job: train, evaluate and save a loan default model from typed loan data."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.evaluation.classification import CONFUSION_CELLS
from tabwright.evaluation.probabilities import best_threshold
from tabwright.evaluation.ranking import ranking_metrics
from tabwright.features.matrix import FeatureMatrix
from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.models.bundle import ModelBundle, Classifier, save_bundle
from tabwright.models.linear import LinearModel, coefficient_table, rank_coefficients
from tabwright.models.tuning import argsort_best_first
from tabwright.operators.splitting import SPLIT, TEST, filter_splits
from tabwright.operators.validation import validate_schema
from tabwright.plans.loan import records
from tabwright.plans.loan.grids import (
    GLM_GRID,
    LOGISTIC_GRID,
    GridSearchResult,
    run_grid_search,
)
from tabwright.plans.loan.preparation import feature_matrix
from tabwright.plans.loan.records import NUMERIC_COLUMNS, PREDICTORS, TARGET
from tabwright.runtime.parallel import run_concurrently
from tabwright.runtime.storage import freeze
from tabwright.sources.reports import Reports

# Used only when there are no validation rows to tune a threshold on.
DEFAULT_THRESHOLD = 0.5
NUM_TOP_COEFFICIENTS = 15


def run_training(
    loans: DataFrame,
    keys: Sequence[str],
    reports: Reports,
    bundle_dir: str | None = None,
    categories: Sequence[str] = (),
) -> DataFrame:
    """Run the training pipeline, write its reports, and return the final model's per-split metrics.

    The best models of the two grids are compared by validation average precision, and the better
    one becomes the final model without refitting. Both are saved in the bundle, which defaults to
    `bundle` in the reports folder. `categories` lists numeric columns, such as postal codes, to
    treat as categorical and target-encode.
    """
    spark, loans = loans.sparkSession, _validate_loans(loans, keys)
    matrix, *_ = run_concurrently(
        spark,
        lambda: feature_matrix(
            records.with_split(loans, keys), keys, categories
        ).stored(),
        lambda: records.write_missingness(loans, reports, keys),
        lambda: records.write_quality_report(loans, reports, keys),
    )
    logistic, glm = results = run_grid_search(matrix, [LOGISTIC_GRID, GLM_GRID])
    best_result = results[
        argsort_best_first([r.winner.avg_precision for r in results], highest=True)[0]
    ]
    best_models = {result.grid.model_name: result.winner.model for result in results}
    bundle = make_bundle(
        matrix, best_models, best_result.grid.model_name, grid_no=best_result.winner_no
    )

    metrics, *_ = run_concurrently(
        spark,
        lambda: _evaluate(bundle, matrix, best_result.grid.model_name, reports),
        lambda: save_bundle(
            spark, bundle, bundle_dir or reports.folder.child("bundle")
        ),
        lambda: logistic.write(spark, reports),
        lambda: glm.write(spark, reports),
        lambda: reports.summary(
            "coefficients", compute_odds_ratios(spark, logistic.winner.model)
        ),
        lambda: _write_risk_drivers(spark, logistic, reports),
    )
    return metrics


def run_risk_drivers(
    loans: DataFrame, keys: Sequence[str], reports: Reports
) -> DataFrame:
    """Search only the logistic grid, then write and return the best model's ranked coefficients."""
    matrix = feature_matrix(
        records.with_split(_validate_loans(loans, keys), keys), keys
    ).stored()
    (search_result,) = run_grid_search(matrix, [LOGISTIC_GRID])
    search_result.write(loans.sparkSession, reports)
    return _write_risk_drivers(loans.sparkSession, search_result, reports)


def make_bundle(
    matrix: FeatureMatrix,
    models: Mapping[str, LinearModel],
    final_name: str,
    **extra_metadata: Any,
) -> ModelBundle:
    """Bundle the fitted layout and models, tuning each threshold on the validation split."""
    probability_by_model = F.map_from_arrays(
        F.lit(list(models)),
        F.array(*[model.probability() for model in models.values()]),
    )
    scores = matrix.validation.select(
        TARGET, F.explode(probability_by_model).alias("model", "probability")
    )
    thresholds_df = best_threshold(scores, ["model"], TARGET, "probability").select(
        "model", "threshold"
    )
    thresholds = dict.fromkeys(models, DEFAULT_THRESHOLD) | dict(
        thresholds_df.collect()
    )
    return ModelBundle(
        layout=matrix.preprocessor.stages[-1],
        classifiers={
            name: Classifier(model, thresholds[name], thresholds[final_name])
            for name, model in models.items()
        },
        metadata={
            "final_model": final_name,
            "threshold": thresholds[final_name],
            "target": TARGET,
            "seed": DEFAULT_SEED,
            **extra_metadata,
        },
    )


def compute_odds_ratios(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return the model's coefficients with the odds ratio of default per unit increase."""
    return coefficient_table(spark, model).withColumn(
        "odds_ratio", F.exp("coefficient")
    )


def rank_odds_ratios(
    coefficients: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank each model's `feature, coefficient, intercept` rows and flag the top coefficients."""
    return rank_coefficients(coefficients, NUM_TOP_COEFFICIENTS, group_cols).select(
        *group_cols,
        "ordinal",
        "feature",
        "coefficient",
        F.exp("coefficient").alias("odds_ratio"),
        "abs_coefficient",
        "top_positive",
        "top_negative",
        "intercept",
        "n_nonzero",
    )


def _validate_loans(loans: DataFrame, keys: Sequence[str]) -> DataFrame:
    validate_schema(
        loans, required=[*keys, *PREDICTORS], numeric=[*NUMERIC_COLUMNS, TARGET]
    )
    if records.filter_labelled(loans).isEmpty():
        raise MissingInputError(
            f"there is no labelled input: no loan has a {TARGET} of 0 or 1"
        )
    return loans.select(*keys, *PREDICTORS, TARGET)


def _write_risk_drivers(
    spark: SparkSession, search_result: GridSearchResult, reports: Reports
) -> DataFrame:
    model = search_result.winner.model
    coefficients = coefficient_table(spark, model).filter("ordinal > 0")
    ranked = rank_odds_ratios(
        coefficients.withColumn("intercept", F.lit(model.intercept))
    )
    other_cols = ranked.drop("feature").columns
    ranked = ranked.select(
        "feature", *other_cols, F.lit(search_result.winner_no).alias("grid_no")
    )
    ranked = reports.summary("ranked_coefficients", ranked, "ordinal")
    reports.summary("raising_risk", ranked.filter("top_positive"), "ordinal")
    reports.summary("lowering_risk", ranked.filter("top_negative"), F.desc("ordinal"))
    return ranked


def _evaluate(
    bundle: ModelBundle, matrix: FeatureMatrix, final_name: str, reports: Reports
) -> DataFrame:
    """Write per-split metrics for every model in the bundle and return the final model's."""
    scores = freeze(bundle.score_vectors(matrix.rows, [SPLIT, TARGET]))
    group_cols = [SPLIT, "model_name", "threshold"]
    metrics = ranking_metrics(scores, group_cols, TARGET, "probability_1", "threshold")
    summary = reports.summary("metric_summary", metrics, "model_name", SPLIT)
    final_metrics = summary.filter(F.col("model_name") == final_name)
    reports.summary(
        "test_confusion",
        filter_splits(final_metrics, TEST).select(*group_cols, *CONFUSION_CELLS),
    )
    return final_metrics.select(
        SPLIT,
        "model_name",
        "n",
        "positives",
        "threshold",
        "auc",
        "avg_precision",
        "log_loss",
    )
