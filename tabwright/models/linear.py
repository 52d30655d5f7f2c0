"""Prediction and coefficient reporting for fitted linear models."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabwright.functions.numbers import sigmoid
from tabwright.functions.vectors import FEATURES, weighted_sum
from tabwright.runtime.arrays import to_matrix, to_vectors
from tabwright.runtime.small import create_local_df

INTERCEPT = "(intercept)"
# Coefficients with an absolute value below this count as zero.
ZERO_COEFFICIENT_TOLERANCE = 1e-8


@dataclass(frozen=True, eq=False)
class LinearModel:
    """An intercept and one weight per named entry of the feature vector."""

    names: list[str]
    intercept: float
    weights: np.ndarray

    @property
    def n_zero(self) -> int:
        return int((np.abs(self.weights) < ZERO_COEFFICIENT_TOLERANCE).sum())

    def predict(self, features_col: str = FEATURES) -> Column:
        """Return the linear predictor: a regression's prediction or a classifier's log-odds."""
        return weighted_sum(features_col, self.weights, self.intercept)

    def probability(self, features_col: str = FEATURES) -> Column:
        return sigmoid(self.predict(features_col))

    def term(self, name: str, features_col: str = FEATURES) -> Column:
        """Return one feature's contribution to the linear predictor."""
        index = self.names.index(name)
        return F.col(features_col)[index] * float(self.weights[index])


def predict_all(models: Sequence[LinearModel], features_col: str = FEATURES) -> Column:
    """Return an array of every model's linear predictor, using one matrix product per batch."""
    weights = np.column_stack([model.weights for model in models])
    intercepts = np.array([model.intercept for model in models])

    @F.arrow_udf("array<double>")
    def predict_batch(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors) @ weights + intercepts)

    return predict_batch(features_col)


def coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return `ordinal, feature, coefficient` rows, with the intercept at ordinal 0."""
    terms = zip(
        [INTERCEPT, *model.names],
        [model.intercept, *model.weights.tolist()],
        strict=True,
    )
    return create_local_df(
        spark,
        [(ordinal, name, value) for ordinal, (name, value) in enumerate(terms)],
        "ordinal int, feature string, coefficient double",
    )


def rank_coefficients(
    coefficients: DataFrame, top_n: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank each model's `feature, coefficient` rows descending and flag the `top_n` at each end."""
    coefficient = F.col("coefficient")
    model_window = Window.partitionBy(*group_cols)
    ordinal = F.row_number().over(model_window.orderBy(coefficient.desc(), "feature"))
    return coefficients.withColumns(
        {
            "ordinal": ordinal,
            "abs_coefficient": F.abs(coefficient),
            "top_positive": ordinal <= top_n,
            "top_negative": ordinal > F.count("*").over(model_window) - top_n,
            "n_nonzero": F.count_if(coefficient != 0).over(model_window).cast("int"),
        }
    )
