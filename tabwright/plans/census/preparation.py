"""Census feature preprocessing. All features are scaled to contribute equally to distances."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.features.encoding import Encode, TargetEncoder
from tabwright.features.imputation import MedianImputer, ModeImputer
from tabwright.features.matrix import FeatureMatrix
from tabwright.features.stages import DataclassEstimator, Preprocessor
from tabwright.features.vectorizers import Vectorizer
from tabwright.functions.vectors import FEATURES
from tabwright.operators.splitting import SPLIT, TRAIN, filter_splits
from tabwright.plans.census.records import CATEGORIES, COUNTRY, KEY, LABEL, NUMERIC
from tabwright.runtime.small import create_local_df

ONE_HOT_COUNTRY, TARGET_COUNTRY = COUNTRY_STRATEGIES = ("onehot", "target")
_ENCODED_COUNTRY = f"{COUNTRY}_te"


def preprocessing_stages(*strategies: str) -> list[DataclassEstimator]:
    """Build stages to impute, encode (country per strategy, other categories one-hot) and scale."""
    for strategy in strategies:
        if strategy not in COUNTRY_STRATEGIES:
            raise ValueError(
                f"unknown strategy {strategy!r}; choose from {COUNTRY_STRATEGIES}"
            )
    numeric_cols = list(NUMERIC)
    one_hot_cols = list(CATEGORIES)
    estimators = [MedianImputer(NUMERIC)]
    if ONE_HOT_COUNTRY not in strategies:
        one_hot_cols.remove(COUNTRY)
    if TARGET_COUNTRY in strategies:
        numeric_cols.append(_ENCODED_COUNTRY)
        estimators.append(TargetEncoder({COUNTRY: _ENCODED_COUNTRY}, LABEL))
    return [
        ModeImputer(CATEGORIES),
        Vectorizer(numeric_cols, one_hot_cols, estimators, scale_indicators=True),
    ]


def feature_matrix(
    records_df: DataFrame, strategy: str = TARGET_COUNTRY
) -> FeatureMatrix:
    """Build the feature matrix from cleaned records with split assignments."""
    return feature_matrices(records_df, [strategy])[strategy]


def feature_matrices(
    records_df: DataFrame, strategies: Sequence[str]
) -> dict[str, FeatureMatrix]:
    """Build a matrix per strategy. Features are fitted independently, so strategies share scans."""
    shared_preprocessor = Preprocessor.learn(
        filter_splits(records_df, TRAIN), preprocessing_stages(*strategies)
    )
    *stages, layout = shared_preprocessor.stages

    def build_matrix(strategy: str) -> FeatureMatrix:
        use_target_encoding = strategy == TARGET_COUNTRY
        unused_col = COUNTRY if use_target_encoding else _ENCODED_COUNTRY
        strategy_layout = replace(
            layout,
            features=[f for f in layout.features if f.input_column != unused_col],
        )
        required_stages = [
            stage
            for stage in stages
            if use_target_encoding or not isinstance(stage, Encode)
        ]
        preprocessor = Preprocessor([*required_stages, strategy_layout])
        features_df = preprocessor.transform(records_df).select(
            KEY, SPLIT, LABEL, FEATURES
        )
        return FeatureMatrix(preprocessor, features_df)

    return {strategy: build_matrix(strategy) for strategy in strategies}


def encoding_examples(encoder: Encode, n: int = 6) -> DataFrame:
    """Return the encoded values of the first `n` countries and the fallback for unseen ones."""
    levels_df = encoder.levels.table
    examples_df = (
        levels_df.orderBy("level_name")
        .limit(n)
        .select("level_name", "encoded", F.lit(False))
    )
    fallback_df = create_local_df(
        levels_df.sparkSession,
        [(None, encoder.fallback, True)],
        f"{COUNTRY} string, encoded double, is_fallback boolean",
    )
    return fallback_df.union(examples_df)
