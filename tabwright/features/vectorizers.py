"""Estimators that fit a `FeatureLayout` from explicit or inferred column roles."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from tabwright.features.encoding import TargetEncoder
from tabwright.features.layout import NUMERIC, ONE_HOT, TARGET, Feature, FeatureLayout
from tabwright.features.levels import LevelCounts, count_levels
from tabwright.features.scaling import (
    ImputingStandardizer,
    Standardizer,
    get_scaling_params,
)
from tabwright.features.stages import DataclassEstimator
from tabwright.features.together import SharedScanEstimator
from tabwright.operators.distributions import Moments
from tabwright.runtime.parallel import run_concurrently


@dataclass(eq=False)
class Vectorizer(DataclassEstimator):
    """Assembles standardized `numeric` columns, followed by indicators for the `one_hot` columns.

    Scaling uses the population standard deviation. Each training level gets an indicator named
    `column_level`, sorted by code point. No level is dropped, and unseen or null levels set no
    indicator.
    """

    numeric: Sequence[str]
    one_hot: Sequence[str] = ()
    numeric_from: Sequence[Estimator] = ()
    """Estimators that impute or derive the numeric columns, fitted by `SharedScanEstimator`."""
    scale_indicators: bool = False

    def _fit(self, train: DataFrame) -> PipelineModel:
        numeric_model, counts = SharedScanEstimator(self.numeric_from).fit_and_count(
            train, self.one_hot
        )
        scaler, one_hot_counts = run_concurrently(
            train.sparkSession,
            lambda: Standardizer(self.numeric).fit(numeric_model.transform(train)),
            lambda: counts.collect(self.one_hot),
        )
        features = [
            Feature(c, NUMERIC, c, None, None, *scaler.scales[c]) for c in self.numeric
        ]
        for name in self.one_hot:
            for level, n in one_hot_counts[name].items():
                indicator = Feature(f"{name}_{level}", ONE_HOT, name, level)
                moments = Moments(n, 1.0).with_copies(0.0, counts.n_rows - n)
                features.append(
                    _standardize_feature(indicator, moments)
                    if self.scale_indicators
                    else indicator
                )
        return PipelineModel([numeric_model, FeatureLayout(features)])


class ColumnRole(NamedTuple):
    """A column's encoding and, for categorical columns, its cardinality."""

    column_name: str
    kind: str
    n_levels: int | None


@dataclass(eq=False)
class AutoVectorizer(DataclassEstimator):
    """Infers each column's encoding from its data type and training cardinality.

    The vector has three blocks. Numeric columns are median-imputed and standardized with the
    sample standard deviation. Categorical columns with up to `max_one_hot_levels` distinct values
    are one-hot encoded as `column__level`. The rest get a smoothed target encoding, `column__te`.
    """

    columns: Sequence[str]
    target: str
    max_one_hot_levels: int = 15
    smoothing: float = 50.0
    missing_level: str = "MISSING"
    as_categories: Sequence[str] = ()
    """Numeric columns to treat as categorical, such as postal codes."""
    as_target_encoded: Sequence[str] = ()
    """Columns to target-encode regardless of data type or cardinality."""

    def roles(self, train: DataFrame) -> list[ColumnRole]:
        """Return the role that `fit` would assign to each column."""
        return self._roles(self._count_levels(train))

    def _fit(self, train: DataFrame) -> FeatureLayout:
        numeric_model, counts = run_concurrently(
            train.sparkSession,
            lambda: ImputingStandardizer(self._numeric_columns(train), ddof=1).fit(
                train
            ),
            lambda: self._count_levels(train),
        )
        imputer, scaler = numeric_model.stages
        features = [
            Feature(name, NUMERIC, name, None, median, *scaler.scales[name])
            for name, median in imputer.values.items()
        ]
        roles = self._roles(counts)
        one_hot_counts = counts.collect(
            [name for name, kind, _ in roles if kind == ONE_HOT]
        )
        features += [
            Feature(f"{name}__{level}", ONE_HOT, name, level)
            for name, levels in one_hot_counts.items()
            for level in levels
        ]
        outputs = {name: f"{name}__te" for name, kind, _ in roles if kind == TARGET}
        target_encoder = TargetEncoder(
            outputs, self.target, self.smoothing
        ).from_counts(counts)
        features += [
            Feature(output_col, TARGET, name, fill_value=target_encoder.fallback)
            for name, output_col in outputs.items()
        ]
        return FeatureLayout(features, target_encoder.levels, self.missing_level)

    def _numeric_columns(self, train: DataFrame) -> list[str]:
        numeric_cols = {
            field.name
            for field in train.schema
            if isinstance(field.dataType, NumericType)
        }
        numeric_cols -= {*self.as_categories, *self.as_target_encoded}
        return [name for name in self.columns if name in numeric_cols]

    def _count_levels(self, train: DataFrame) -> LevelCounts:
        numeric_cols = self._numeric_columns(train)
        categorical_cols = [name for name in self.columns if name not in numeric_cols]
        return count_levels(train, categorical_cols, self.target, self.missing_level)

    def _roles(self, counts: LevelCounts) -> list[ColumnRole]:
        def infer_role(name: str) -> ColumnRole:
            if name not in counts.n_values:
                return ColumnRole(name, NUMERIC, None)
            cardinality = counts.n_values[name]
            use_one_hot = (
                cardinality <= self.max_one_hot_levels
                and name not in self.as_target_encoded
            )
            return ColumnRole(name, ONE_HOT if use_one_hot else TARGET, cardinality)

        return [infer_role(name) for name in self.columns]


def _standardize_feature(feature: Feature, moments: Moments) -> Feature:
    center, spread = get_scaling_params(moments, ddof=0)
    return feature._replace(center=center, spread=spread)
