"""Price regression experiments. Models are fitted on train rows and selected on validation rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.errors import MissingInputError
from tabwright.evaluation.agreement import prediction_differences, numeric_agreement
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.scaling import ImputingStandardizer
from tabwright.features.stages import Preprocessor
from tabwright.functions.vectors import FEATURES
from tabwright.models.factors import FactorModels, fit_factor_models
from tabwright.models.least_squares import LeastSquares
from tabwright.models.linear import LinearModel, predict_all
from tabwright.models.tuning import (
    SplitMetrics,
    argsort_best_first,
    evaluate_regressions,
)
from tabwright.operators.splitting import SPLIT, TRAIN, VALIDATION, filter_splits
from tabwright.plans.listing.adverts import CATEGORIES, NUMERIC, PRICE
from tabwright.plans.listing.preparation import ENGINEERED, missing_category_imputer
from tabwright.runtime.small import create_local_df
from tabwright.sources.reports import Reports

# Regularization strengths to sweep for both ridge and lasso.
ALPHAS = (0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
# Candidate factor models. Ties are resolved in favour of the first entry.
FACTOR_PENALTIES = {"ridge": 0.001, "unpenalised": 0.0}


class Candidate(NamedTuple):
    """A fitted model's name, penalty and metrics for the splits evaluated so far."""

    model_name: str
    penalty: float
    errors: SplitMetrics


def build_normal_equations(matrix: FeatureMatrix) -> LeastSquares:
    """Build the normal equations for all linear price models in one scan of the train split."""
    return LeastSquares.scan(matrix.train, matrix.names, PRICE)


@dataclass(frozen=True)
class LinearSweep:
    """Fitted OLS, ridge and lasso models, in tie-breaking order."""

    candidates: list[Candidate]
    models: list[LinearModel]

    @classmethod
    def run(
        cls,
        matrix: FeatureMatrix,
        equations: LeastSquares,
        alphas: Sequence[float] = ALPHAS,
    ) -> LinearSweep:
        fits = {("ols", 0.0): equations.ols()}
        fits |= {("ridge", alpha): equations.ridge(alpha) for alpha in sorted(alphas)}
        fits |= {("lasso", alpha): equations.lasso(alpha) for alpha in sorted(alphas)}
        models = list(fits.values())
        eval_df = filter_splits(matrix.rows, TRAIN, VALIDATION)
        results = evaluate_regressions(eval_df, PRICE, predict_all(models), len(models))
        return cls(
            [Candidate(*params, metrics) for params, metrics in zip(fits, results)],
            models,
        )

    @property
    def selected(self) -> int:
        return _best_candidate_index(self.candidates)

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            [
                (
                    name,
                    alpha,
                    train.mae,
                    train.rmse,
                    train.r2,
                    val.mae,
                    val.rmse,
                    val.r2,
                )
                + (self.models[i].n_zero, i == self.selected)
                for i, (name, alpha, (train, val, _)) in enumerate(self.candidates)
            ],
            "model_name string, alpha double, train_mae double, train_rmse double, train_r2 double,"
            " val_mae double, val_rmse double, val_r2 double, n_zero int, selected boolean",
        )


@dataclass(frozen=True)
class FactorFits:
    """Split adverts and a fitted pipeline whose last stage holds one factor model per penalty."""

    adverts: DataFrame
    steps: Preprocessor

    @classmethod
    def fit(cls, adverts: DataFrame, penalties: Sequence[float]) -> FactorFits:
        train = filter_splits(adverts, TRAIN)
        stages = [missing_category_imputer(), ImputingStandardizer(NUMERIC, ddof=1)]
        pipeline = Preprocessor.learn(train, stages)
        models = fit_factor_models(
            pipeline.transform(train), NUMERIC, CATEGORIES, PRICE, penalties
        )
        return cls(adverts, Preprocessor([*pipeline.stages, models]))

    @property
    def models(self) -> FactorModels:
        return self.steps.stages[-1]

    def errors(self, *splits: str) -> list[SplitMetrics]:
        scored = self.steps.transform(filter_splits(self.adverts, *splits))
        return evaluate_regressions(
            scored, PRICE, F.col("predictions"), len(self.models.baselines)
        )


@dataclass(frozen=True)
class FactorSelection:
    """Ridge and unpenalised factor models, compared on the validation split."""

    candidates: list[Candidate]
    fits: FactorFits

    @classmethod
    def run(cls, adverts: DataFrame) -> FactorSelection:
        fits = FactorFits.fit(adverts, list(FACTOR_PENALTIES.values()))
        results = zip(FACTOR_PENALTIES.items(), fits.errors(TRAIN, VALIDATION))
        return cls([Candidate(*params, metrics) for params, metrics in results], fits)

    @property
    def selected(self) -> int:
        return _best_candidate_index(self.candidates)

    def table(self, spark: SparkSession) -> DataFrame:
        n_features = self.fits.models.n_features
        return create_local_df(
            spark,
            [
                (
                    name,
                    penalty,
                    n_features,
                    train.rmse,
                    val.mae,
                    val.rmse,
                    val.r2,
                    i == self.selected,
                )
                for i, (name, penalty, (train, val, _)) in enumerate(self.candidates)
            ],
            "model_name string, penalty double, n_features int, train_rmse double, val_mae double,"
            " val_rmse double, val_r2 double, selected boolean",
        )


def feature_ablation(matrix: FeatureMatrix, equations: LeastSquares) -> DataFrame:
    """Compare OLS validation metrics with and without the engineered features."""
    feature_sets = {
        "with_engineered": matrix.names,
        "without_engineered": [name for name in matrix.names if name not in ENGINEERED],
    }
    models = [equations.ols(only=names) for names in feature_sets.values()]
    results = evaluate_regressions(
        matrix.validation, PRICE, predict_all(models), len(models)
    )
    return create_local_df(
        matrix.rows.sparkSession,
        [
            (feature_set, len(names), metrics.validation.mae, metrics.validation.rmse)
            for (feature_set, names), metrics in zip(feature_sets.items(), results)
        ],
        "feature_set string, n_features int, mae double, rmse double",
    )


def check_mllib_parity(matrix: FeatureMatrix, reports: Reports) -> DataFrame:
    """Compare this library's OLS price predictions with MLlib's on the validation split.

    Writes both predictions for every row and returns the differences in predictions and error
    metrics. Features must not be collinear, or the models may legitimately differ on unusual rows.
    """
    equations = build_normal_equations(matrix)
    if not equations.n:
        raise MissingInputError("there are no train adverts to fit an equation to")
    vectors = matrix.rows.withColumn("vector", array_to_vector(FEATURES))
    estimator = LinearRegression(featuresCol="vector", labelCol=PRICE, solver="normal")
    mllib_model = estimator.fit(filter_splits(vectors, TRAIN))
    paired = mllib_model.transform(filter_splits(vectors, VALIDATION)).select(
        *matrix.rows.drop(FEATURES, SPLIT).columns,
        F.lit("equation").alias("model_a"),
        F.lit("mllib").alias("model_b"),
        equations.ols().predict().alias("predicted_a"),
        F.col("prediction").alias("predicted_b"),
    )
    return numeric_agreement(
        reports.table("predictions", prediction_differences(paired)), actual=PRICE
    )


def _best_candidate_index(candidates: Sequence[Candidate]) -> int:
    return argsort_best_first(
        [candidate.errors.validation.rmse for candidate in candidates]
    )[0]
